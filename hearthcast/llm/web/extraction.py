"""Train the extractor on labeled pages and apply it as a column function."""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.slices import map_slices, lengths_to_offsets, slice_batches
from hearthcast.llm.web.blocks import N_EDGE_KINDS, Page, read_page
from hearthcast.llm.web.crf import LinearChainCrf, Chains, fit_crf
from hearthcast.sources.folders import materialize

_INT_LIST_TYPE = pa.list_(pa.int32())


class Extractor(NamedTuple):
    """A model that classifies a page's blocks as article content or boilerplate."""

    model: LinearChainCrf

    def main_text(self, html: Column | str) -> Column:
        """Extract the article's blocks in document order, one per line.

        Scripts, styles, controls and hidden elements never yield text. Each page is parsed independently and
        in full, even if long or malformed, so identical pages give identical output. Null pages, empty pages
        and pages with no block classified as content give an empty string.
        """

        def extract_slice(markup: pa.Array) -> pa.Array:
            pages = list(map(read_page, markup.to_pylist()))
            chains = Chains.of(*_to_feature_arrays(pages), self.model.vocabulary)
            labels = np.split(
                self.model.best_labels(chains), lengths_to_offsets(chains.lengths)[1:-1]
            )
            return pa.array(
                [
                    "\n".join(compress(page.texts, mask))
                    for page, mask in zip(pages, labels)
                ],
                pa.string(),
            )

        return map_slices(extract_slice, html, "string")


def fit_extractor(labeled_df: DataFrame, max_pages: int = 50_000) -> Extractor:
    """Train an extractor on the ``html`` and ``main_text`` columns, where ``main_text`` has one block per line.

    Rows with a null in either column are skipped. Larger inputs are sampled by hash to about ``max_pages`` rows.
    """
    labeled_df = materialize(labeled_df.select("html", "main_text").dropna())
    if not (n_pages := labeled_df.count()):
        raise ValueError("There is no labelled page to learn from.")
    sample_df = labeled_df.filter(F.pmod(F.xxhash64("html"), n_pages) < max_pages)
    sequences_df = sample_df.mapInArrow(
        _to_labeled_sequences,
        "features array<array<string>>, edges array<int>, labels array<int>",
    )
    return Extractor(fit_crf(materialize(sequences_df), N_EDGE_KINDS))


def _to_feature_arrays(pages: list[Page]) -> tuple[pa.Array, pa.Array]:
    features = pa.array(
        [page.features for page in pages], pa.list_(pa.list_(pa.string()))
    )
    return features, pa.array([page.edges for page in pages], _INT_LIST_TYPE)


def _to_labeled_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        pages = list(map(read_page, batch["html"].to_pylist()))
        labels = pa.array(
            map(_label_blocks, pages, batch["main_text"].to_pylist()), _INT_LIST_TYPE
        )
        yield pa.record_batch(
            [*_to_feature_arrays(pages), labels], ["features", "edges", "labels"]
        )


def _label_blocks(page: Page, main_text: str) -> list[int]:
    """Label blocks by sequence alignment with the main text, so a menu entry matching the title stays negative."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = [0] * len(page.texts)
    for start, _, length in SequenceMatcher(
        None, page.texts, lines, autojunk=False
    ).get_matching_blocks():
        labels[start : start + length] = [1] * length
    return labels
