"""Partitioning and caching for training data that an iterative fit scans repeatedly."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.operators.hot_keys import join_broadcast_or_salted
from hearthcast.sources.folders import materialize

MAX_DUPLICATES_PER_BUCKET = 10_000
SMALL_PARTITION_ROWS = 25_000
TARGET_ROWS_PER_PARTITION = 500_000
PARTITIONS_PER_SET = 8

# Above this limit, partition count hurts shuffle performance more than partition size does.
MAX_PARTITIONS = 65_536


def get_partition_count(n_rows: int) -> int:
    """Return the number of partitions to use for training.

    Small inputs get a few small partitions; larger ones get as many sets of full-size partitions as needed.
    The count is independent of the cluster, so that a fit is reproducible across clusters.
    """
    n_sets = ceil(n_rows / (PARTITIONS_PER_SET * TARGET_ROWS_PER_PARTITION))
    return max(
        1,
        min(
            ceil(n_rows / SMALL_PARTITION_ROWS),
            n_sets * PARTITIONS_PER_SET,
            MAX_PARTITIONS,
        ),
    )


def repartition_deterministically(rows: DataFrame) -> DataFrame:
    """Repartition and sort so that each row's partition and position depend only on the data.

    Spark ML seeds its sampling by partition and position, so a fit needs a fixed layout to be
    reproducible across file sizes and clusters. Rows are hash-partitioned in a single shuffle, except
    that heavily duplicated rows, detected from their hashes alone, are spread across all partitions.
    """
    columns = rows.columns
    hashed_df = rows.withColumn("_hash", F.xxhash64(*columns))
    counts_df = hashed_df.groupBy("_hash").count()
    n_rows, max_duplicates = (
        counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    n_partitions = get_partition_count(n_rows)
    bucketed_df = hashed_df.withColumn("_bundle", F.lit(0))
    if max_duplicates > MAX_DUPLICATES_PER_BUCKET:
        hot_hashes_df = materialize(
            counts_df.filter(F.col("count") > MAX_DUPLICATES_PER_BUCKET).select("_hash")
        )
        salted_df = _bucket_duplicates(
            join_broadcast_or_salted(hashed_df, hot_hashes_df, ["_hash"], "left_semi"),
            n_partitions,
        )
        bucketed_df = join_broadcast_or_salted(
            bucketed_df, hot_hashes_df, ["_hash"], "left_anti"
        ).unionByName(salted_df)
    partition_id = (
        (F.pmod("_hash", n_partitions) + F.col("_bundle")) % n_partitions
    ).cast("int")
    return (
        bucketed_df.repartitionById(n_partitions, partition_id)
        .select(*columns)
        .sortWithinPartitions(*columns)
    )


def _bucket_duplicates(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Distribute each row's duplicates evenly across buckets, adding the bucket ID as ``_bundle``."""
    counts_df = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    buckets_df = counts_df.withColumn(
        "_bundle", F.expr(f"explode(sequence(1, least(_copies, {n_buckets})))")
    )
    repeat_expr = F.expr(
        f"explode(array_repeat(true, int((_copies - _bundle) div {n_buckets}) + 1))"
    )
    return (
        buckets_df.repartition(n_buckets, "_hash", "_bundle")
        .withColumn("_copy", repeat_expr)
        .drop("_copies", "_copy")
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame in memory, spilling to disk, until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
