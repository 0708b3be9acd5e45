"""Verify candidate pairs by Jaccard similarity, skipping pairs that cannot change the connected components.

Each document is first compared with a few of its leaders, which connects a near-duplicate cluster of any size
in linear time. After that, only pairs from different components matter. These are compared in cells (pairs of
blocks) of bounded size, and each cell emits a spanning forest instead of every similar pair.
"""

from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.components import union_sets, with_component
from hearthcast.llm.slices import lengths_to_offsets
from hearthcast.operators.lookups import (
    broadcast_if_small,
    join_lookup,
    join_stored_lookup,
)
from hearthcast.sources.folders import materialize

LEADERS_TRIED_FIRST = 3
BLOCK_SHINGLES = 1 << 17

Numbers = TypeVar("Numbers", Column, np.ndarray)


def find_leader_edges(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return similarity edges between candidates and their most frequent leaders.

    Followers are split into blocks, and each leader is replicated to every block of its followers.
    """
    top_leaders = F.slice(
        F.array_remove("leaders", F.col("ticket")), 1, LEADERS_TRIED_FIRST
    )
    followers = candidates.select(
        F.col("doc_id").alias("node"),
        "shingles",
        F.explode(top_leaders).alias("ticket"),
    )
    n_blocks = F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).alias("n_blocks")
    block_counts = materialize(followers.groupBy("ticket").agg(n_blocks))

    def assign_blocks(df: DataFrame, block_expr: str) -> DataFrame:
        return (
            join_stored_lookup(df, block_counts, ["ticket"])
            .withColumn("block", F.expr(block_expr))
            .drop("n_blocks")
        )

    leaders = candidates.selectExpr("doc_id AS parent", "shingles AS other", "ticket")
    replicated_leaders = assign_blocks(
        leaders, "explode(sequence(0, n_blocks - 1))"
    ).hint("merge")
    pairs = assign_blocks(followers, "pmod(xxhash64(node), n_blocks)").join(
        replicated_leaders, ["ticket", "block"]
    )
    overlap = F.size(F.array_intersect("shingles", "other"))
    total = F.size("shingles") + F.size("other")
    return pairs.filter(
        _meets_threshold(overlap.cast("long"), total.cast("long"), threshold)
    ).select("node", "parent")


def find_remaining_edges(
    candidates: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges connecting all components that still have a similar pair of documents between them."""
    cells = _assign_cells(_assign_comparison_groups(candidates, components))
    members = candidates.select("doc_id", "shingles").join(
        broadcast_if_small(cells), "doc_id"
    )
    cell_members = members.select("component_id", "shingles", F.inline("cells"))

    def compare_cell(cell: pa.Table) -> pa.Table:
        return _find_spanning_edges(cell, threshold)

    return cell_members.groupBy("arena", "low", "high").applyInArrow(
        compare_cell, "node bigint, parent bigint"
    )


def _meets_threshold(
    overlap: Numbers, total_size: Numbers, threshold: Fraction
) -> Numbers:
    """Check the Jaccard threshold in integer arithmetic, given the intersection size and the sum of both set sizes."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )


def _assign_comparison_groups(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign each document to the groups (``arena``) in which it still needs to be compared.

    Leaders whose followers are already connected are skipped. The followers of any other leader are grouped under
    their largest component, so a near-duplicate cluster with many leaders has its members assigned only once.
    """
    members = with_component(
        candidates.select("doc_id", "n_shingles", "leaders"), components, "doc_id"
    )
    followers = members.select(
        "doc_id", "n_shingles", "component_id", F.explode("leaders").alias("leader")
    )
    counts = followers.groupBy("leader", "component_id").count()
    largest = F.max(F.struct("count", "component_id"))["component_id"]
    groups = (
        counts.groupBy("leader")
        .agg(largest.alias("arena"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return materialize(
        join_lookup(followers, groups, ["leader"])
        .filter("arena IS NOT NULL")
        .drop("leader")
        .distinct()
    )


def _assign_cells(assignments: DataFrame) -> DataFrame:
    """Split each comparison group into blocks and list the cells (block pairs) each document belongs to.

    Documents outside the group's main component (``guests``) are compared with each other and with those inside
    it (``hosts``). Blocks within the main component are never paired, as they are already connected.
    """

    def count_blocks(condition: str) -> Column:
        return F.ceil(F.sum(F.expr(f"if({condition}, n_shingles, 0)")) / BLOCK_SHINGLES)

    block_counts = assignments.groupBy("arena").agg(
        count_blocks("component_id != arena").alias("guests"),
        count_blocks("component_id = arena").alias("hosts"),
    )
    block_expr = "if(component_id = arena, guests + pmod(xxhash64(doc_id), hosts), pmod(xxhash64(doc_id), guests))"
    blocked = join_lookup(assignments, block_counts, ["arena"]).withColumn(
        "block", F.expr(block_expr)
    )
    paired = blocked.withColumn(
        "other",
        F.expr("explode(sequence(0, guests - 1 + if(block < guests, hosts, 0)))"),
    )
    cell = F.expr(
        "struct(arena, block, least(block, other) AS low, greatest(block, other) AS high)"
    )
    return paired.groupBy("doc_id", "component_id").agg(
        F.collect_list(cell).alias("cells")
    )


def _find_spanning_edges(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare a cell's low and high blocks (possibly the same) and return a spanning forest of matched components."""
    shingle_sets = cell["shingles"].combine_chunks()
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    shingles = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)
    component_ids, component_indices = np.unique(
        cell["component_id"].to_numpy(), return_inverse=True
    )
    block, low, high = (cell[name].to_numpy() for name in ("block", "low", "high"))

    # Only shingles that occur at least twice can be in an intersection, so prune documents with too few of them.
    is_shared = np.bincount(shingles)[shingles] > 1
    n_shared = np.bincount(doc_indices[is_shared], minlength=len(sizes))
    can_match = _meets_threshold(n_shared, sizes + n_shared, threshold)
    is_right = can_match & (block == high)
    right = np.flatnonzero(is_right)
    right_shingles = shingles[is_shared & is_right[doc_indices]]
    offsets = lengths_to_offsets(sizes)
    right_offsets = lengths_to_offsets(n_shared[right])[:-1]

    roots = np.arange(len(component_ids))
    for left in np.flatnonzero(can_match & (block == low)):
        if (roots[component_indices[right]] != roots[component_indices[left]]).any():
            is_in_left = np.zeros(len(shingles), bool)
            is_in_left[shingles[offsets[left] : offsets[left + 1]]] = True
            overlap = np.add.reduceat(
                is_in_left[right_shingles], right_offsets, dtype=np.int64
            )
            matches = component_indices[
                right[_meets_threshold(overlap, sizes[left] + sizes[right], threshold)]
            ]
            union_sets(roots, np.full(len(matches), component_indices[left]), matches)
    is_merged = roots != np.arange(len(component_ids))
    return pa.table(
        {"node": component_ids[is_merged], "parent": component_ids[roots[is_merged]]}
    )
