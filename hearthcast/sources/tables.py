"""Parquet I/O for the market source tables and job output tables."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthcast.schema import EXPORT_LINES_SCHEMA, LEVELS, TRACKER_SCHEMA
from hearthcast.sources.folders import glob_paths

RELEASES_TABLE = "county_releases"
CSV_LINES_TABLE = "tracker_csv_lines"


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def tracker_paths(data_dir: str) -> dict[str, str]:
    """Return the tracker path for each geographic level."""
    return {level: table_path(data_dir, f"{level}_tracker") for level in LEVELS}


def read_tracker(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    """Read one geographic level's tracker with all 25 columns; ``metro_id`` is null for states."""
    return spark.read.schema(TRACKER_SCHEMA).parquet(tracker_paths(data_dir)[level])


def read_trackers(
    spark: SparkSession, data_dir: str, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Read and union the trackers for ``levels``, tagging each with a leading ``geo_level`` column."""
    return union(
        with_level(read_tracker(spark, data_dir, level), level) for level in levels
    )


def read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the county releases delivered after the county tracker snapshot."""
    return spark.read.schema(TRACKER_SCHEMA).parquet(
        table_path(data_dir, RELEASES_TABLE)
    )


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered text lines of the raw CSV exports."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(
        table_path(data_dir, CSV_LINES_TABLE)
    )


def with_level(rows: DataFrame, level: str) -> DataFrame:
    """Prepend a ``geo_level`` column."""
    return rows.select(F.lit(level).alias("geo_level"), "*")


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one per model or coefficient."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write table ``name`` under ``folder``, overwriting any existing data, and read it back."""
    path = f"{folder}/{name}"
    writer = (
        rows.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("partitionOverwriteMode", "static")
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        path
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(_quote_identifier, rows.columns))
    )


def read_or_compute(
    spark: SparkSession, folder: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read table ``name`` if a previous run completed it; otherwise compute and write it.

    Spark writes the ``_SUCCESS`` marker only after all files are committed, so interrupted steps
    are rerun and completed steps are skipped.
    """
    if glob_paths(spark, f"{folder}/{name}/_SUCCESS"):
        return spark.read.parquet(f"{folder}/{name}")
    return write_table(compute(), folder, name)


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
