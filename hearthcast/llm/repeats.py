"""Hash-based deduplication of lines, paragraphs and passages across a corpus.

Each text unit is normalized and hashed, and only the first occurrence of each hash is kept. That alone
would miss a passage pasted into the middle of a line, so units are also hashed in parts: short sentences
in full, and longer ones as overlapping word windows. Long runs of duplicate parts are removed too.
Window selection depends only on nearby words, so a passage is detected regardless of its context, except
for at most ``WINDOW_WORDS + 1`` words at either end.

Only hashes are grouped, with map-side partial aggregation, and the first-occurrence positions are then
joined back to each document. Unit hashes are never used as join keys, so even a line shared by a third
of all documents causes no skew.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthcast.llm.slices import map_slices, slice_batches

# Delimiters for units and for the sentences within a unit.
_BREAK_PATTERNS = {"line": re.compile(r"\n"), "paragraph": re.compile(r"\n\s*\n")}
_SENTENCE_TERMINATORS = ".!?。！？"
_SENTENCE_END = re.compile(rf"[{_SENTENCE_TERMINATORS}](?:\s+|(?<=[。！？]))")
_WORD = re.compile(r"\S+\s*")

# Window size in words, and also the maximum stride between consecutive hashed windows.
WINDOW_WORDS = 12

_RESULT_SCHEMA = (
    "doc_id bigint, text string, removed array<struct<start: bigint, end: bigint>>, "
    "n_removed_chars bigint, n_removed_words bigint"
)


class TextUnit(NamedTuple):
    """A text span including its trailing delimiter: a whole line or paragraph, or part of one."""

    start: int
    end: int
    is_whole: bool


class Segmenter(NamedTuple):
    """Splits text into units and sets minimum duplicate lengths, since short duplicates occur by chance."""

    unit: str = "line"
    min_unit_chars: int = 20
    min_passage_words: int = 25

    def units(self, text: str) -> list[tuple[int, int, bool]]:
        """Split text into tuples of ``TextUnit`` fields, listing each whole unit before its parts."""
        units = []
        for start, end in _split_spans(_BREAK_PATTERNS[self.unit], text, 0, len(text)):
            unit_text = text[start:end]
            if len(unit_text.strip()) >= max(self.min_unit_chars, 1):
                units.append((start, end, True))
            parts = [
                part
                for span in _split_spans(_SENTENCE_END, text, start, end)
                for part in _winnow_windows(text, *span)
            ]
            if len(parts) > 1 or not units or units[-1][0] != start:
                units += parts
        return units

    def to_remove(
        self, text: str, duplicates: Iterable[TextUnit]
    ) -> list[tuple[int, int]]:
        """Return sorted, disjoint spans covering duplicate whole units and long runs of duplicate parts."""
        duplicates = list(duplicates)
        runs = _merge_spans(unit[:2] for unit in duplicates)
        passages = [
            _trim_span(text, *run)
            for run in runs
            if len(text[slice(*run)].split()) >= self.min_passage_words
        ]
        return _merge_spans(
            [*passages, *(unit[:2] for unit in duplicates if unit.is_whole)]
        )


def remove_repeats(
    docs: DataFrame, cutting: Segmenter = Segmenter(), rank: Column | None = None
) -> DataFrame:
    """Deduplicate text units across documents (``doc_id``, ``text``), keeping the first occurrence of each.

    Comparison ignores differences in case, whitespace and Unicode compatibility forms. Occurrences are
    ordered by ``rank`` (ascending, nulls last), ``doc_id`` and position, so duplicates within a document are
    also removed. The default segmenter detects every duplicate of 50 or more words within a line.

    Returns one row per input row with ``doc_id``, the remaining ``text``, the ``removed`` spans as code point
    offsets into the original text (``end`` exclusive), ``n_removed_chars`` and ``n_removed_words``.

    Null and empty texts are unchanged. Rows with the same id and text are treated as one document and get
    identical results, null ids sort first, and empty input gives empty output.
    """
    if cutting.unit not in _BREAK_PATTERNS:
        raise ValueError(f"unit must be one of {sorted(_BREAK_PATTERNS)}.")
    rank_cols = [] if rank is None else [F.struct(rank.isNull(), rank).alias("rank")]
    doc_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("variant")
    )
    docs = docs.select(*rank_cols, doc_key.alias("document"), "text")

    def hash_slice(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_hash_units(text or "", cutting) for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )

    order_cols = docs.columns[:-1]
    units_df = docs.select(
        *order_cols, F.posexplode_outer(map_slices(hash_slice, "text", "array<binary>"))
    )
    first_seen_df = units_df.groupBy("col").agg(
        F.min(F.struct(*order_cols, "pos")).alias("first")
    )
    positions_df = first_seen_df.groupBy("first.document").agg(
        F.sort_array(F.collect_list("first.pos")).alias("firsts")
    )
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.RecordBatch.from_pylist(
                [_remove_duplicate_spans(cutting, **row) for row in batch.to_pylist()],
                schema,
            )

    joined_df = docs.join(positions_df.hint("merge"), "document", "left")
    return joined_df.select("document.doc_id", "text", "firsts").mapInArrow(
        deduplicate_batches, _RESULT_SCHEMA
    )


def normalize_unit(unit: str) -> str:
    """Normalize a unit for comparison by applying NFKC, folding case and collapsing whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _hash_units(text: str, cutting: Segmenter) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(normalize_unit(text[start:end]).encode())
        for start, end, _ in cutting.units(text)
    ]


def _remove_duplicate_spans(
    cutting: Segmenter, doc_id: int | None, text: str | None, firsts: list[int] | None
) -> dict:
    original = text or ""
    first_positions = set(firsts or ())
    duplicates = (
        TextUnit(*unit)
        for pos, unit in enumerate(cutting.units(original))
        if pos not in first_positions
    )
    removed = cutting.to_remove(original, duplicates)
    boundaries = [0, *(offset for span in removed for offset in span), len(original)]
    return {
        "doc_id": doc_id,
        "text": text
        and "".join(
            original[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        "removed": removed,
        "n_removed_chars": sum(end - start for start, end in removed),
        "n_removed_words": sum(
            len(original[start:end].split()) for start, end in removed
        ),
    }


def _split_spans(
    separator: re.Pattern, text: str, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Split a text range into spans, each including its trailing separator."""
    boundaries = [
        start,
        *(match.end() for match in separator.finditer(text, start, end)),
    ]
    return zip(
        boundaries, boundaries[1:] if boundaries[-1] == end else [*boundaries[1:], end]
    )


def _winnow_windows(text: str, start: int, end: int) -> list[tuple[int, int, bool]]:
    """Select word windows that cover a sentence by winnowing (Schleimer, Wilkerson and Aiken, 2003).

    Always selects the first and last windows. From every ``WINDOW_WORDS`` consecutive windows in between,
    selects the one whose first word sorts last.
    """
    words = _WORD.findall(text, start, end)
    last_start = len(words) - WINDOW_WORDS
    if last_start <= 0:
        return [(start, end, False)]
    window_starts = {0, last_start}
    if last_start > WINDOW_WORDS:
        keys = [word.rstrip().casefold() for word in words[:last_start]]
        window_starts.update(
            keys.index(max(keys[i : i + WINDOW_WORDS]), i)
            for i in range(1, last_start - WINDOW_WORDS + 1)
        )
    boundaries = list(accumulate(map(len, words), initial=text.index(words[0], start)))
    boundaries[0] = start
    return [
        (boundaries[i], boundaries[i + WINDOW_WORDS], False)
        for i in sorted(window_starts)
    ]


def _trim_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Trim one word from each end of a span that falls mid-sentence, since a single word often matches by chance."""

    def is_mid_sentence(pos: int) -> bool:
        return (
            pos < len(text)
            and text[max(pos - 8, 0) : pos].rstrip(" \t")[-1:]
            not in f"{_SENTENCE_TERMINATORS}\n"
        )

    words = _WORD.findall(text, start, end)
    if len(words) < WINDOW_WORDS:
        return start, end
    return start + len(words[0]) * is_mid_sentence(start), end - len(
        words[-1]
    ) * is_mid_sentence(end)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
