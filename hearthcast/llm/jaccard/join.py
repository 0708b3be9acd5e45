"""Near-duplicate document grouping, with the same results as an all-pairs comparison."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.columns import WORD_PATTERN, fingerprint
from hearthcast.llm.components import connected_components, with_component
from hearthcast.llm.jaccard.candidates import find_candidate_leaders
from hearthcast.llm.jaccard.shingles import shingle_sets
from hearthcast.llm.jaccard.verification import find_leader_edges, find_remaining_edges
from hearthcast.llm.slices import map_slices
from hearthcast.operators.lookups import broadcast_if_small, join_lookup
from hearthcast.sources.folders import materialize


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its
    connected component). There are no false negatives, barring 64-bit shingle hash collisions. Null texts
    and texts without words match nothing, nor do rows without an id, whose component is null. Rows that
    share an id form one node with the edges of all their texts. Empty input yields empty output.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must lie in (0, 1] and width must be at least 1.")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    docs = docs.select(
        F.col("doc_id").cast("long"), "text", fingerprint("text").alias("print")
    )
    is_valid = F.col("doc_id").isNotNull() & F.col("text").rlike(WORD_PATTERN)

    fingerprints = materialize(
        docs.filter(is_valid).select(
            "doc_id", "print", F.octet_length("text").alias("n_bytes")
        )
    )
    duplicates = broadcast_if_small(_find_exact_duplicates(fingerprints))
    deduplicated = docs.filter(is_valid).join(
        duplicates, ["doc_id", "print"], "left_anti"
    )
    leaders = find_candidate_leaders(
        deduplicated,
        fingerprints.agg(F.sum("n_bytes")).first()[0] or 0,
        width,
        exact_threshold,
    )

    # Recompute the shingles, because materializing all sets would take twice the space of the input.
    shingles = map_slices(partial(shingle_sets, width=width), "text", "array<bigint>")
    shingled = docs.join(broadcast_if_small(leaders), "doc_id", "left").withColumn(
        "shingles", shingles
    )
    candidate_shingles_expr = (
        "if(leaders IS NOT NULL AND size(shingles) > 0, shingles, NULL) AS shingles"
    )
    size_expr = "bigint(size(shingles)) AS n_shingles"
    features = materialize(
        shingled.selectExpr(
            "doc_id", size_expr, "ticket", "leaders", candidate_shingles_expr
        )
    )

    candidates = features.filter("shingles IS NOT NULL")
    leader_components = connected_components(
        find_leader_edges(candidates, exact_threshold)
    )
    edges = leader_components.union(
        find_remaining_edges(candidates, leader_components, exact_threshold)
    ).union(duplicates.select("doc_id", "original"))
    return with_component(
        features.select("doc_id", "n_shingles"), connected_components(edges), "doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the rows with the minimum id in each of the ``near_duplicate_groups``, plus rows with a null id."""
    groups = near_duplicate_groups(docs, threshold, width)
    duplicate_ids = broadcast_if_small(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(duplicate_ids, F.expr("row.doc_id = doc_id"), "left_anti").select(
        "row.*"
    )


def _find_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Return rows with the same text as an ``original`` with a smaller id. They need no signatures of their own."""
    groups = fingerprints.groupBy("print").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    joined = join_lookup(fingerprints, groups.filter("n > 1").drop("n"), ["print"])
    return joined.filter("doc_id != original").select("doc_id", "print", "original")
