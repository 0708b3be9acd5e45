"""Detect hot keys, which have too many rows for one task, so that skew handling applies only to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.limits import MAX_BROADCAST_BYTES, MAX_ROWS_PER_KEY
from hearthcast.sources.folders import materialize


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return all keys with more than ``MAX_ROWS_PER_KEY`` rows, or ``None`` if there are none."""
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    hot_keys_df = materialize(
        counts_df.filter(F.col("_size") > MAX_ROWS_PER_KEY.of(df.sparkSession)).drop(
            "_size"
        )
    )
    return None if hot_keys_df.isEmpty() else hot_keys_df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits in ``MAX_BROADCAST_BYTES``. This triggers a scan, so materialize it first."""
    n_bytes = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return n_bytes <= MAX_BROADCAST_BYTES.of(df.sparkSession)


def join_broadcast_or_salted(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join to a table with a few rows per hot key, without shuffling a key's rows into one partition.

    ``small_df`` is broadcast if it fits. Otherwise ``df`` is salted by partition ID and
    ``small_df`` is replicated once per salt.
    """
    small_df = small_df.withColumnsRenamed({key: f"_small_{key}" for key in keys})
    join_condition = F.expr(" AND ".join(f"{key} <=> _small_{key}" for key in keys))
    if small_df.isEmpty() or fits_broadcast(small_df := materialize(small_df)):
        joined_df = df.join(F.broadcast(small_df), join_condition, how)
    else:
        n_salts = df.sparkSession.sparkContext.defaultParallelism
        salted_df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
        replicated_df = small_df.withColumn(
            "_small_salt", F.expr(f"explode(sequence(0, {n_salts - 1}))")
        )
        joined_df = salted_df.join(
            replicated_df.hint("merge"),
            join_condition & F.expr("_salt = _small_salt"),
            how,
        )
    return joined_df.drop("_salt", "_small_salt", *(f"_small_{key}" for key in keys))
