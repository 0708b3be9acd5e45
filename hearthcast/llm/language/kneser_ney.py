"""Interpolated Kneser-Ney character models, built from Spark n-gram counts and stored in sorted hash arrays.

Let c be the count of an n-gram or, below the highest order, its continuation count (the number of
distinct characters that precede it). Then

    P(char | context) = max(c - D, 0) / total(context) + left_over(context) * P(char | shorter context)

where the discount D is estimated per language and order, and ``left_over`` is the backoff weight: the probability
mass not assigned by the first term (Chen and Goodman, "An empirical study of smoothing techniques", 1998).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.hashing import hash_rows
from hearthcast.llm.language.grams import extract_char_ngrams, ngrams_to_strings
from hearthcast.llm.slices import slice_batches
from hearthcast.operators.batches import chunks, groups
from hearthcast.operators.lookups import join_lookup
from hearthcast.sources.folders import materialize

# Unigrams back off to a uniform distribution over roughly the number of letters in Unicode.
ALPHABET_SIZE = 150_000

_MERGE_BATCH_SIZE = 1_000_000


class HashTable(NamedTuple):
    """Numeric rows keyed by sorted n-gram hashes. The last row holds the defaults for missing n-grams."""

    hashes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls, entries: pa.Table, columns: Sequence[str], defaults: Sequence[float]
    ) -> "HashTable":
        """Build a lookup table of the given columns, keyed by ``gram``."""
        ngrams = np.array(entries["gram"].to_pylist(), str)
        hashes = hash_rows(
            ngrams.view(np.uint32).reshape(len(ngrams), ngrams.itemsize // 4)
        )
        sort_order = np.argsort(hashes)
        rows = np.column_stack(
            [
                np.append(entries[name].to_numpy()[sort_order], default)
                for name, default in zip(columns, defaults)
            ]
        )
        return cls(np.append(hashes[sort_order], np.uint64(0)), rows)

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the column values for n-grams given as rows of code points."""
        query_hashes = hash_rows(ngrams)
        indices = np.searchsorted(self.hashes[:-1], query_hashes)
        return self.rows[np.where(self.hashes[indices] == query_hashes, indices, -1)].T


class CharacterModel(NamedTuple):
    """One language's discounted n-gram counts, with the total count and backoff weight of each context."""

    grams: HashTable
    contexts: HashTable

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for start in reversed(range(ngrams.shape[1])):
            [discounted] = self.grams.look_up(ngrams[:, start:])
            total, backoff_weight = self.contexts.look_up(ngrams[:, start:-1])
            probability = discounted / total + backoff_weight * probability
        return -np.log2(probability)


def count_ngrams(docs: DataFrame, keys: Sequence[str], order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` grouped by ``keys``, pre-aggregating within each task."""
    keys = list(keys)

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for _, row_indices in groups(pa.table(batch), keys):
                ngrams = extract_char_ngrams(
                    batch["text"].take(row_indices).to_pylist(), order
                )
                labels = batch.select(keys).take(
                    np.full(len(ngrams.distinct), row_indices[0])
                )
                counts = pa.array(np.bincount(ngrams.numbers))
                yield labels.append_column(
                    "gram", ngrams_to_strings(ngrams.distinct)
                ).append_column("count", counts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(count_slices(batches), _MERGE_BATCH_SIZE):
            yield from table.group_by([*keys, "gram"], use_threads=False).aggregate(
                [("count", "sum")]
            ).to_batches()

    schema = docs.select(
        *keys, F.lit("").alias("gram"), F.lit(0).cast("long").alias("count_sum")
    ).schema
    partial_counts = docs.select(*keys, "text").mapInArrow(
        count_partition, schema.toNullable()
    )
    return partial_counts.groupBy(*keys, "gram").agg(F.sum("count_sum").alias("count"))


def fit_models(
    counts: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel]:
    """Fit a compact model per ``lang`` from ``count_ngrams`` output, for cases where model size matters most.

    The models hold at most ``max_grams`` n-grams and as many contexts. Beyond that, the rarest n-grams are
    pruned and their probability mass goes to the shorter contexts. Totals and discounts still use all counts.
    """
    all_orders = count_all_orders(counts, order)
    return collect_models(
        *build_model_tables(all_orders, _find_pruning_threshold(all_orders, max_grams))
    )


def build_model_tables(
    all_orders: DataFrame, min_count: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Build the n-gram and context tables, both keyed by ``lang`` and ``gram``.

    N-grams have a ``discounted`` count; contexts have a ``total`` count and a backoff weight (``left_over``).
    """
    by_order = all_orders.groupBy("lang", "length")
    singletons, doubletons = (
        F.count_if(F.col("count") == frequency) + 1 for frequency in (1, 2)
    )
    discounts = by_order.agg(
        (singletons / (singletons + 2 * doubletons)).alias("discount")
    )

    meets_min_count = F.col("count") >= min_count
    ngrams = join_lookup(all_orders, discounts, ["lang", "length"])
    ngrams = ngrams.withColumn(
        "discounted", F.when(meets_min_count, F.expr("count - discount"))
    )
    # Integer sums are order-independent, so identical texts produce identical models.
    discounted_sum = F.sum(F.when(meets_min_count, F.col("count"))) - F.count(
        "discounted"
    ) * F.max("discount")
    contexts = ngrams.groupBy(
        "lang", F.expr("left(gram, length(gram) - 1)").alias("gram")
    ).agg(
        F.sum("count").cast("double").alias("total"),
        (1 - discounted_sum / F.sum("count")).alias("left_over"),
    )
    return ngrams, contexts


def collect_models(ngrams: DataFrame, contexts: DataFrame) -> dict[str, CharacterModel]:
    """Collect ``build_model_tables`` output into one model per language. The tables must fit in driver memory."""

    def collect_by_language(
        df: DataFrame, columns: Sequence[str], defaults: Sequence[float]
    ) -> dict[str, HashTable]:
        table = df.select("lang", "gram", *columns).dropna().toArrow()
        return {
            lang: HashTable.of(table.take(rows), columns, defaults)
            for (lang,), rows in groups(table, ["lang"])
        }

    ngram_tables = collect_by_language(ngrams, ["discounted"], [0])
    context_tables = collect_by_language(contexts, ["total", "left_over"], [1, 1])
    return {
        lang: CharacterModel(ngram_tables[lang], context_tables[lang])
        for lang in sorted(ngram_tables)
    }


def count_all_orders(counts: DataFrame, order: int) -> DataFrame:
    """Sum ``count_ngrams`` output per ``lang``, add continuation counts for all lower orders, and materialize it."""
    highest_order = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    suffixes = F.array(
        *(F.right("gram", F.lit(length)) for length in range(2, order + 1))
    )
    distinct_suffixes = highest_order.select(
        "lang", F.explode(suffixes).alias("gram")
    ).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        "lang", F.substr("gram", F.lit(2)).alias("gram")
    ).count()
    return materialize(
        highest_order.unionByName(continuation_counts).withColumn(
            "length", F.length("gram")
        )
    )


def _find_pruning_threshold(ngrams: DataFrame, max_grams: int) -> int:
    """Return the smallest power-of-two count threshold that retains at most ``max_grams`` n-grams."""
    histogram = (
        ngrams.groupBy(F.length(F.bin("count")).alias("n_bits")).count().collect()
    )
    n_retained = 0
    for n_bits, bin_count in sorted(histogram, reverse=True):
        n_retained += bin_count
        if n_retained > max_grams:
            return 1 << n_bits
    return 1
