"""Scoring texts exactly by models that are too large to travel with the tasks.

The models stay tables. Only the costs of the most frequent n-grams travel, and settle most of every text in its
task. The costs of its other n-grams are worked out by joins with the tables and added.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.language.grams import extract_char_ngrams, ngrams_to_strings
from hearthcast.llm.language.kneser_ney import (
    ALPHABET_SIZE,
    HashTable,
    build_model_tables,
)
from hearthcast.llm.slices import map_slices, lengths_to_offsets
from hearthcast.operators.lookups import join_lookup, join_stored_lookup
from hearthcast.sources.folders import materialize

_PARTIAL_SCORES_SCHEMA = (
    "struct<totals: array<double>, rest: array<struct<gram: string, times: bigint>>>"
)


class LargeModels(NamedTuple):
    """The ``entries`` of all languages by n-gram or context, and each language's bits for the ``frequent`` n-grams."""

    order: int
    languages: list[str]
    entries: DataFrame
    frequent: HashTable

    @classmethod
    def fit(cls, counts: DataFrame, order: int, max_grams: int) -> "LargeModels":
        """The models for a table of ``count_all_orders``. At most ``max_grams`` costs travel with the tasks."""
        languages = sorted(
            row.lang for row in counts.select("lang").distinct().collect()
        )
        grams, contexts = build_model_tables(counts)
        entry = F.struct("lang", F.struct("discounted", "total", "left_over"))
        by_gram = grams.join(contexts, ["lang", "gram"], "full").groupBy("gram")
        entries = materialize(
            by_gram.agg(F.map_from_entries(F.collect_list(entry)).alias("entry"))
        )

        overall = (
            counts.filter(F.col("length") == order)
            .groupBy("gram")
            .agg(F.sum("count").alias("count"))
        )
        common = materialize(
            overall.orderBy(F.desc("count"), "gram").limit(max_grams // len(languages))
        )
        columns = _bit_columns(languages)
        costs = _score_ngrams(
            common.select("gram"), entries, order, languages
        ).toArrow()
        return cls(
            order,
            languages,
            entries,
            HashTable.of(costs, columns, [np.nan] * len(columns)),
        )

    def with_totals(self, docs: DataFrame, text: str, output: str) -> DataFrame:
        """Add an array with the number of n-grams in the text and then each language's bits for all of them."""
        order = self.order
        frequent = self.frequent
        columns = _bit_columns(self.languages)
        parts = map_slices(
            lambda texts: _score_frequent_ngrams(texts.to_pylist(), order, frequent),
            text,
            _PARTIAL_SCORES_SCHEMA,
        )
        digest = F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))
        split = docs.select(digest.alias("digest"), parts.alias("parts"))
        texts = materialize(
            split.dropDuplicates(["digest"]).select("digest", "parts.*")
        )

        rest = texts.select("digest", F.inline("rest"))
        costs = _score_ngrams(
            materialize(rest.select("gram").distinct()),
            self.entries,
            order,
            self.languages,
        )
        # Decimals add up to the same in any order, so tied languages stay tied.
        sums = (
            F.sum((F.col("times") * F.col(name)).cast("decimal(28, 15)")).cast("double")
            for name in columns
        )
        added = (
            join_lookup(rest, costs, ["gram"])
            .groupBy("digest")
            .agg(F.array(F.lit(0.0), *sums).alias("added"))
        )
        total = F.coalesce(
            F.zip_with("totals", "added", lambda own, more: own + more), "totals"
        )
        key = f"_{output}_digest"
        totals = texts.join(added, "digest", "left").select(
            F.col("digest").alias(key), total.alias(output)
        )
        return join_lookup(
            docs.withColumn(key, digest).drop(output), totals, [key]
        ).drop(key)


def _bit_columns(languages: Sequence[str]) -> list[str]:
    return [f"bits_{number}" for number in range(len(languages))]


def _score_ngrams(
    grams: DataFrame, entries: DataFrame, order: int, languages: Sequence[str]
) -> DataFrame:
    """For each distinct ``gram``, what ``CharacterModel.bits`` gives in every language."""
    pieces = (
        F.substring("gram", order - size, size + own)
        for size in range(order)
        for own in (0, 1)
    )
    wanted = grams.select(
        F.col("gram").alias("whole"),
        F.posexplode(F.array(*pieces)).alias("place", "gram"),
    )
    found = F.map_from_entries(F.collect_list(F.struct("place", "entry"))).alias(
        "found"
    )
    gathered = join_stored_lookup(wanted, entries, ["gram"]).groupBy("whole").agg(found)

    def bits(lang: Column) -> Column:
        probability = F.lit(1 / ALPHABET_SIZE)
        for size in range(order):
            context, ending = (
                F.try_element_at(F.col("found")[2 * size + own], lang) for own in (0, 1)
            )
            total, left_over = (
                F.coalesce(context[name], F.lit(1.0)) for name in ("total", "left_over")
            )
            probability = (
                F.coalesce(ending["discounted"], F.lit(0.0)) / total
                + left_over * probability
            )
        return -F.log2(probability)

    costs = gathered.select(
        F.col("whole").alias("gram"), F.transform(F.lit(languages), bits).alias("bits")
    )
    return costs.select(
        "gram",
        *(
            F.col("bits")[at].alias(name)
            for at, name in enumerate(_bit_columns(languages))
        ),
    )


def _score_frequent_ngrams(
    texts: Sequence[str | None], order: int, frequent: HashTable
) -> pa.StructArray:
    """Each text's number of n-grams with the bits of the frequent ones, and how often it has each of the rest."""
    grams = extract_char_ngrams(texts, order)
    owners, costs = np.repeat(np.arange(len(texts)), grams.lengths), frequent.look_up(
        grams.distinct
    )
    sums = (
        np.bincount(owners, cost[grams.numbers], len(texts))
        for cost in np.nan_to_num(costs)
    )
    totals = pa.array(
        np.column_stack([grams.lengths, *sums]).tolist(), pa.list_(pa.float64())
    )

    is_rest = np.isnan(costs[0])[grams.numbers]
    n_distinct = max(len(grams.distinct), 1)
    pairs, times = np.unique(
        owners[is_rest] * n_distinct + grams.numbers[is_rest], return_counts=True
    )
    owners, numbers = np.divmod(pairs, n_distinct)
    counted = pa.StructArray.from_arrays(
        [ngrams_to_strings(grams.distinct[numbers]), times], ["gram", "times"]
    )
    rest = pa.ListArray.from_arrays(
        owners.searchsorted(np.arange(len(texts) + 1)), counted
    )
    return pa.StructArray.from_arrays([totals, rest], ["totals", "rest"])
