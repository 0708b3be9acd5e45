"""Uniform random shuffle into equal-sized shards without a global sort.

Rows move from source *blocks* to destination *segments*, which are slot ranges within a shard. A
communication matrix specifies how many rows each block sends to each segment. If the matrix is
multivariate hypergeometric, and rows are permuted within blocks before the exchange and within segments
after it, then every permutation of the rows is equally likely (Gustedt, "Efficient sampling of random
permutations", 2008).

Blocks and segments hold about ``4 * sqrt(row count)`` rows each, so no task sorts an entire shard. The
full matrix is never materialized: each task derives the matrix rows for its own blocks from the seed.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.limits import MAX_ROWS_PER_KEY
from hearthcast.llm.tickets import rehash_duplicate_rows
from hearthcast.operators.hot_keys import find_hot_keys, join_broadcast_or_salted

_DESTINATION_SCHEMA = "struct<shard: int, first_slot: bigint>"


def shuffle_into_shards(
    df: DataFrame, n_shards: int, key: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous ``slot`` within it, both zero-based.

    Shard sizes differ by at most one. The result depends only on the seed and row keys, not on partitioning
    or the cluster. The ``key`` columns (all columns by default) must uniquely identify distinct rows. Nulls
    are treated as regular values, each duplicate row gets its own slot, heavily duplicated rows are spread
    across all blocks, and empty input gives empty output. Existing ``shard`` and ``slot`` columns are
    overwritten; all other columns are passed through.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    df = df.drop("shard", "slot")
    shuffle_key = F.xxhash64(F.lit(seed), F.struct(*(key or ["*"])))
    keyed_df = df.select(F.struct("*").alias("row"), shuffle_key.alias("ticket"))
    n_blocks = max(1, ceil(sqrt(df.count()) / 4))
    blocks_df, block_sizes = _assign_blocks(keyed_df, n_blocks)
    if block_sizes.max() > block_sizes.mean() + MAX_ROWS_PER_KEY.of(df.sparkSession):
        blocks_df, block_sizes = _assign_blocks(_salt_hot_keys(keyed_df), n_blocks)

    permuted_df = blocks_df.withColumn(
        "place", F.row_number().over(Window.partitionBy("block").orderBy("ticket")) - 1
    )
    routed_df = permuted_df.select(
        "row",
        _destination(block_sizes, n_shards, seed).alias("to"),
        F.struct(F.xxhash64("ticket", "place"), "block", "place").alias("ticket"),
    ).select("row", "to.*", "ticket")
    segment_offset = (
        F.row_number().over(Window.partitionBy("shard", "first_slot").orderBy("ticket"))
        - 1
    )
    return routed_df.withColumn("slot", F.col("first_slot") + segment_offset).select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Each shard's files hold consecutive slots in filename order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def sample_block_allocation(
    block: int, block_sizes: np.ndarray, segment_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows a block sends to each segment.

    Repeatedly bisects the block range and samples the left half's share of the available slots. Each
    sample is seeded by its block range, so all tasks get the same result for the ranges they share.
    """
    low = 0
    high = len(block_sizes)
    capacity = segment_sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % (1 << 64), low, high])
        allocated = draw_without_replacement(
            rng, capacity, int(block_sizes[low:middle].sum())
        )
        low, high, capacity = (
            (low, middle, allocated)
            if block < middle
            else (middle, high, capacity - allocated)
        )
    return capacity


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, n_draws: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, even beyond NumPy's limit of one billion items.

    Bernoulli sampling selects roughly ``n_draws`` items, and further rounds add or remove items to correct
    the difference. Every step treats all items symmetrically, so the final subset is uniform.
    """
    sampled = np.zeros_like(counts)
    while remaining := n_draws - int(sampled.sum()):
        pool = counts - sampled if remaining > 0 else sampled
        sampled += np.sign(remaining) * rng.binomial(pool, abs(remaining) / pool.sum())
    return sampled


def _assign_blocks(keyed_df: DataFrame, n_blocks: int) -> tuple[DataFrame, np.ndarray]:
    """Assign each row a ``block`` from its shuffle key (``ticket``), returning the DataFrame and the block sizes."""
    blocks_df = keyed_df.withColumn("block", F.pmod("ticket", n_blocks))
    sizes = np.zeros(n_blocks, np.int64)
    for block, size in blocks_df.groupBy("block").count().collect():
        sizes[block] = size
    return blocks_df, sizes


def _salt_hot_keys(keyed_df: DataFrame) -> DataFrame:
    """Rehash rows with a hot shuffle key (``ticket``) using all their columns to reduce skew."""
    hot_keys = find_hot_keys(keyed_df, ["ticket"])
    if hot_keys is None:
        return keyed_df
    skewed_df = join_broadcast_or_salted(keyed_df, hot_keys, ["ticket"], "left_semi")
    salted_df = rehash_duplicate_rows(
        skewed_df.withColumn("ticket", F.xxhash64("ticket", F.to_json("row")))
    )
    return join_broadcast_or_salted(
        keyed_df, hot_keys, ["ticket"], "left_anti"
    ).unionByName(salted_df)


def _destination(block_sizes: np.ndarray, n_shards: int, seed: int) -> Column:
    """Return the segment the communication matrix assigns to a row, given its ``block`` and position (``place``)."""
    segments_per_shard = ceil(len(block_sizes) / n_shards)
    base_size, remainder = divmod(int(block_sizes.sum()), n_shards)
    bounds = (
        np.outer(
            base_size + (np.arange(n_shards) < remainder),
            np.arange(segments_per_shard + 1),
        )
        // segments_per_shard
    )
    first_slots = bounds[:, :-1].ravel()
    segment_sizes = np.diff(bounds).ravel()

    def assign_segments(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def get_cumulative_counts(block: int) -> np.ndarray:
            return np.cumsum(
                sample_block_allocation(block, block_sizes, segment_sizes, seed)
            )

        for batch in batches:
            blocks, positions = (column.to_numpy() for column in batch)
            segments = np.empty_like(blocks)
            for block in np.unique(blocks):
                mask = blocks == block
                segments[mask] = np.searchsorted(
                    get_cumulative_counts(block), positions[mask], side="right"
                )
            shards = (segments // segments_per_shard).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [shards, first_slots[segments]], ["shard", "first_slot"]
            )

    return F.arrow_udf(assign_segments, _DESTINATION_SCHEMA)("block", "place")
