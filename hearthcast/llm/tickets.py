"""Random tickets that distinguish identical rows, so that heavy duplication does not skew a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.limits import MAX_ROWS_PER_KEY
from hearthcast.sources.folders import materialize


def rehash_duplicate_rows(df: DataFrame) -> DataFrame:
    """Give each duplicate row a new ``ticket`` derived from the ticket of the first occurrence.

    Duplicates are counted with map-side aggregation, and the materialized counts are expanded back into rows in
    chunks of bounded size. Duplicates are interchangeable, so the result does not depend on partitioning.
    """
    counts_df = materialize(df.groupBy(*df.columns).agg(F.count("*").alias("_times")))
    chunk_size = MAX_ROWS_PER_KEY.of(df.sparkSession)
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    duplicates_df = counts_df.filter("_times > 1")
    if duplicates_df.count() == 0:
        return counts_df.drop("_times")
    chunks_df = duplicates_df.withColumn(
        "_first", F.expr(f"explode(sequence(2, _times, {chunk_size}))")
    )
    duplicate_index = F.expr(
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, _times)))"
    )
    exploded_df = chunks_df.repartition(n_partitions, "ticket", "_first").withColumn(
        "_repeat", duplicate_index
    )
    return counts_df.drop("_times").union(
        exploded_df.withColumn("ticket", F.xxhash64("ticket", "_repeat"))[df.columns]
    )
