"""Streaming file sources and a micro-batch runner for exactly-once processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hearthcast.schema import TRACKER_SCHEMA
from hearthcast.sources.tables import RELEASES_TABLE, table_path


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet file or directory at ``path`` as a stream with an explicit schema."""
    # The streaming file source accepts a single file only if its path is a glob pattern.
    parent_dir, _, basename = path.rstrip("/").rpartition("/")
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent_dir}/{{{basename}}}")
    )


def stream_text(
    spark: SparkSession, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the text files that match a glob pattern as a stream of lines."""
    return _create_stream_reader(spark, files_per_batch).text(pattern)


def stream_releases(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the county releases in ``data_dir`` as a stream."""
    return stream_table(
        spark, table_path(data_dir, RELEASES_TABLE), TRACKER_SCHEMA, files_per_batch
    )


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
) -> None:
    """Pass all unprocessed files to ``process_batch`` in micro-batches, then stop.

    The checkpoint is stored under ``output_dir``. On restart, Spark replays the incomplete batch with the
    same batch ID, so ``process_batch`` is idempotent if it uses that ID as its commit number.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_dir}/progress"
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest one, which could drop late-arriving files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
