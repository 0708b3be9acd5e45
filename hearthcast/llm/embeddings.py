"""Exact near-duplicate grouping of vectors by cosine similarity, prefiltered with tiled int8 matrix products.

Each unit vector is quantized to int8 codes, a scale, and the norm of its quantization error. The dot
product of two code vectors then bounds their cosine similarity. Each pair of blocks forms a *cell*, in
which tiled products select the candidates: vectors whose upper bound with any other reaches the threshold.
Only candidates are loaded at full precision, and only pairs whose bounds straddle the threshold are
recomputed in float64.

There are no false negatives, so compute is quadratic in the number of distinct vectors. Row counts and
memory are not: identical vectors are deduplicated, a task holds two blocks, and a cell emits one row per
matched vector instead of one per pair.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.columns import fingerprint
from hearthcast.llm.components import connected_components, union_sets, with_component
from hearthcast.operators.lookups import broadcast_if_small, join_lookup
from hearthcast.sources.folders import materialize

TILE_ROWS = 1024
BLOCK_VALUES = 1 << 22
MIN_BLOCKS = 8

# Well above the float32 rounding error of a similarity estimate.
_ROUNDING_TOLERANCE = 1e-5
# Up to this many dimensions, int8 dot products are integers that float32 represents exactly.
_MAX_EXACT_FLOAT32_DIMS = (1 << 24) // 127**2
_CELL_KEY = ("dimensions", "low", "high")
_EDGES_SCHEMA = "node bigint, parent bigint, n bigint"


class Quantized(NamedTuple):
    """Int8-quantized unit vectors, each within L2 distance ``errors`` of ``scales * codes``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantized":
        """Normalize and quantize non-zero vectors."""
        normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(normalized).max(axis=1) / 127
        codes = np.rint(normalized / scales[:, None]).astype(np.int8)
        return cls(
            codes, scales, np.linalg.norm(normalized - codes * scales[:, None], axis=1)
        )


def group_similar_embeddings(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Group rows (``vec_id``, ``embedding``) whose float64 cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (its degree), ``component_id`` (the minimum id
    in its connected component) and ``kept`` (whether it has that id). Vectors that are null, empty or zero,
    contain a null or non-finite value, or have no id match nothing, and only vectors of equal dimension are
    compared. Different vectors must have different ids; a duplicate row counts as an additional copy. Empty
    input yields empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1.")
    is_valid = F.expr(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    df = df.withColumn("print", F.when(is_valid, fingerprint("embedding")))
    by_fingerprint = df.filter(is_valid).groupBy("print")
    deduplicated = materialize(
        by_fingerprint.agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )

    candidates = deduplicated.drop("print").join(
        broadcast_if_small(_find_candidates(deduplicated, threshold)), "node"
    )
    cells = candidates.select("node", "copies", "embedding", F.inline("cells")).groupBy(
        *_CELL_KEY
    )
    edges = materialize(
        cells.applyInArrow(
            lambda cell: _find_cell_edges(cell, threshold), _EDGES_SCHEMA
        )
    )

    degrees = deduplicated.selectExpr("node", "copies - 1 AS n").union(
        edges.select("node", "n")
    )
    with_degrees = deduplicated.select("print", "node").join(
        degrees.groupBy("node").agg(F.sum("n").alias("n")), "node"
    )
    labelled = with_component(
        with_degrees.filter("n > 0"), connected_components(edges), "node"
    )
    result = join_lookup(df.select("vec_id", "print"), labelled, ["print"]).selectExpr(
        "vec_id",
        "coalesce(n, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def find_candidate_pairs(
    vectors: Quantized, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per tile, the index pairs (i < j) that may reach the threshold and a mask of guaranteed matches.

    Error bound: with x = a + e and y = b + f, x.y - a.b = e.y + a.f, which is at most |e| + (1 + |e|) |f|.
    """
    codes, scales, errors = vectors
    exact_dtype = (
        np.float32 if codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    )

    def error_bound(left_errors: np.ndarray, right_errors: np.ndarray) -> np.ndarray:
        return left_errors + (1 + left_errors) * right_errors + _ROUNDING_TOLERANCE

    for rows in np.split(left, range(TILE_ROWS, len(left), TILE_ROWS)):
        row_codes = codes[rows].astype(exact_dtype)
        cutoffs = (
            (threshold - error_bound(errors[rows], errors.max())) / scales[rows]
        ).astype(exact_dtype)
        remaining = right[right > rows.min(initial=len(codes))]
        for columns in np.split(remaining, range(TILE_ROWS, len(remaining), TILE_ROWS)):
            products = row_codes @ codes[columns].astype(exact_dtype).T
            products *= scales[columns].astype(exact_dtype)
            row_idx, col_idx = np.divmod(
                np.flatnonzero(products >= cutoffs[:, None]), max(len(columns), 1)
            )
            i, j = rows[row_idx], columns[col_idx]
            margin = products[row_idx, col_idx] * scales[i] - threshold
            max_error = error_bound(errors[i], errors[j])
            is_candidate = (margin >= -max_error) & (i < j)
            yield i[is_candidate], j[is_candidate], (margin >= max_error)[is_candidate]


def _find_candidates(deduplicated: DataFrame, threshold: float) -> DataFrame:
    """Return each candidate ``node`` with the ``cells`` in which it may have a match."""
    n_rows, n_values = deduplicated.agg(
        F.count("*"), F.sum(F.size("embedding"))
    ).first()
    n_blocks = max(
        1,
        min(ceil(n_rows / TILE_ROWS), MIN_BLOCKS),
        ceil((n_values or 0) / BLOCK_VALUES),
    )
    keyed = deduplicated.selectExpr(
        "node",
        "embedding",
        "size(embedding) AS dimensions",
        f"int(pmod(xxhash64(node), {n_blocks})) AS block",
    )
    blocks = keyed.groupBy("dimensions", "block").applyInArrow(
        _quantize_block, "dimensions int, block int, packed binary"
    )
    block_pairs = blocks.withColumn(
        "other", F.expr(f"explode(sequence(0, {n_blocks - 1}))")
    )
    cell_blocks = block_pairs.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    ).drop("other")
    # Cells are compute-heavy for their size, so set the partition count explicitly instead of relying on AQE.
    n_partitions = max(
        n_blocks * MIN_BLOCKS // 2,
        deduplicated.sparkSession.sparkContext.defaultParallelism,
    )
    cells = cell_blocks.repartition(
        min(n_partitions, n_blocks * n_blocks), *_CELL_KEY
    ).groupBy(*_CELL_KEY)
    schema = "dimensions int, low int, high int, block int, node bigint"
    candidates = cells.applyInArrow(
        lambda cell: _filter_cell_candidates(cell, threshold), schema
    )
    return candidates.groupBy("node").agg(
        F.collect_set(F.struct(*_CELL_KEY, "block")).alias("cells")
    )


def _quantized_dtype(dimensions: int) -> np.dtype:
    return np.dtype(
        [
            ("node", "i8"),
            ("codes", "i1", (dimensions,)),
            ("scale", "f4"),
            ("error", "f4"),
        ]
    )


def _quantize_block(block: pa.Table) -> pa.Table:
    records = np.empty(len(block), _quantized_dtype(block["dimensions"][0].as_py()))
    records["node"] = block["node"].to_numpy()
    records["codes"], records["scale"], records["error"] = Quantized.of(
        _to_scaled_matrix(block)
    )
    return (
        block.select(["dimensions", "block"])
        .slice(0, 1)
        .append_column("packed", [[records.tobytes()]])
    )


def _filter_cell_candidates(cell: pa.Table, threshold: float) -> pa.Table:
    blocks = [
        np.frombuffer(packed, _quantized_dtype(cell["dimensions"][0].as_py()))
        for packed in cell["packed"].to_pylist()
    ]
    records = np.concatenate(blocks)
    members = cell.drop_columns("packed").take(
        np.repeat(np.arange(len(blocks)), list(map(len, blocks)))
    )
    vectors = Quantized(
        records["codes"], records["scale"].astype(float), records["error"].astype(float)
    )
    is_candidate = np.zeros(len(records), bool)
    for i, j, _ in find_candidate_pairs(
        vectors, *_block_pair_indices(members), threshold
    ):
        is_candidate[i] = is_candidate[j] = True
    return members.append_column("node", [records["node"]]).filter(is_candidate)


def _find_cell_edges(cell: pa.Table, threshold: float) -> pa.Table:
    """Return each matched vector's degree in the cell, including duplicates, and its local component's minimum id."""
    cell = cell.sort_by([("block", "ascending"), ("node", "ascending")])
    nodes = cell["node"].to_numpy()
    copies = cell["copies"].to_numpy()
    vectors = _to_scaled_matrix(cell)
    norms = np.linalg.norm(vectors, axis=1)
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    batch_size = max(1, BLOCK_VALUES // vectors.shape[1])

    for i, j, is_match in find_candidate_pairs(
        Quantized.of(vectors), *_block_pair_indices(cell), threshold
    ):
        unverified = np.flatnonzero(~is_match)
        for batch in np.split(
            unverified, range(batch_size, len(unverified), batch_size)
        ):
            products = np.einsum("ij,ij->i", vectors[i[batch]], vectors[j[batch]])
            is_match[batch] = (
                products / (norms[i[batch]] * norms[j[batch]]) >= threshold
            )
        i, j = i[is_match], j[is_match]
        np.add.at(degrees, i, copies[j])
        np.add.at(degrees, j, copies[i])
        union_sets(roots, i, j)

    min_ids = nodes.copy()
    np.minimum.at(min_ids, roots, nodes)
    return pa.table({"node": nodes, "parent": min_ids[roots], "n": degrees}).filter(
        degrees > 0
    )


def _block_pair_indices(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a cell's two blocks, or all indices twice if a block is paired with itself."""
    block = members["block"].to_numpy()
    indices = np.arange(len(members))
    if members["low"][0] == members["high"][0]:
        return indices, indices
    return indices[block == block[0]], indices[block != block[0]]


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the embeddings as float64, each scaled by a power of two to avoid overflow or underflow when squared."""
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
