"""Import CSV trackers into a data folder that every report can run on."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hearthcast.schema import tracker_columns
from hearthcast.sources.console import show
from hearthcast.sources.inputs import load_tracker
from hearthcast.sources.tables import (
    read_tracker,
    create_small_dataframe,
    tracker_paths,
)
from hearthcast.threads import map_concurrently


def run(spark: SparkSession, sources: Mapping[str, str], output_dir: str) -> DataFrame:
    """Write each tracker as a typed Parquet table and print its row count. Fails if a table already exists."""

    def import_tracker(level: str) -> tuple[str, int]:
        load_tracker(spark, sources[level], tracker_columns(level)).write.parquet(
            tracker_paths(output_dir)[level]
        )
        return level, read_tracker(spark, output_dir, level).count()

    counts = map_concurrently(spark, import_tracker, sources)
    return show(
        "Imported rows",
        create_small_dataframe(spark, counts, "geo_level string, n_rows bigint"),
    )
