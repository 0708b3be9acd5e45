"""Clean the trackers and write a deterministic 15% sample of each as CSV for the model jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthcast.functions.splits import KEY_HASH, SAMPLE_PERCENT, in_sample, key_hash
from hearthcast.functions.values import all_finite
from hearthcast.operators.versions import deduplicate_versions
from hearthcast.schema import LABELS, TRACKER_SCHEMA, VERSION_KEY, tracker_columns
from hearthcast.sources.console import show
from hearthcast.sources.csv_files import read_csv, write_csv
from hearthcast.sources.folders import resolve_output_folder
from hearthcast.sources.inputs import load_tracker
from hearthcast.sources.tables import (
    read_tracker,
    create_small_dataframe,
    tracker_paths,
    union,
    with_level,
)
from hearthcast.threads import map_concurrently


def sample_dir_name(level: str) -> str:
    """Return the name of a level's CSV sample folder within the output folder."""
    return f"{level}_tracker_sample"


def clean_sample(
    tracker: DataFrame, level: str, percent: int = SAMPLE_PERCENT
) -> DataFrame:
    """Return a deduplicated sample of the labelled rows, with values unchanged.

    Duplicates share a key hash, so it is safe to sample first, which keeps most rows out of the shuffle.
    """
    labelled_df = tracker.filter(all_finite(LABELS[level]))
    return deduplicate_versions(
        labelled_df.withColumn(KEY_HASH, key_hash())
        .filter(in_sample(percent))
        .drop(KEY_HASH)
    )


def row_counts(
    trackers: Mapping[str, DataFrame], percent: int = SAMPLE_PERCENT
) -> DataFrame:
    """Count the input, unlabelled, duplicate, clean and sampled rows for each non-empty level."""
    keys_df = union(
        with_level(tracker, level).select(
            "geo_level", *VERSION_KEY, all_finite(LABELS[level]).alias("labelled")
        )
        for level, tracker in trackers.items()
    )
    version_counts = (
        keys_df.groupBy(*keys_df.columns)
        .agg(F.count("*").alias("n"))
        .withColumn(KEY_HASH, key_hash())
    )
    return version_counts.groupBy("geo_level").agg(
        F.expr("sum(n) AS n_read"),
        F.expr("sum(if(labelled, 0, n)) AS n_dropped_unlabelled"),
        F.expr("sum(if(labelled, n - 1, 0)) AS n_dropped_copies"),
        F.expr("count_if(labelled) AS n_clean"),
        F.count_if(F.col("labelled") & in_sample(percent)).alias("n_sampled"),
    )


def write_samples(
    spark: SparkSession, sources: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Write each level's sample and the ``row_counts`` as CSV under ``output_dir``; print and return the counts."""
    trackers = {
        level: load_tracker(spark, path, tracker_columns(level))
        for level, path in sources.items()
    }

    def write_sample(level: str) -> str:
        return write_csv(
            clean_sample(trackers[level], level), output_dir, sample_dir_name(level)
        )

    map_concurrently(spark, write_sample, sources)
    counts = row_counts(trackers)
    report = create_small_dataframe(spark, sorted(counts.collect()), counts.schema)
    write_csv(report.coalesce(1), output_dir, "cleaning_report")
    return show("Rows read, dropped and sampled", report)


def run(spark: SparkSession, sources: Mapping[str, str], output_dir: str) -> DataFrame:
    """Sample each level's tracker in ``sources`` and return the keys and labels read back from the output files."""
    write_samples(spark, sources, output_dir)

    def read_sample(level: str) -> DataFrame:
        schema = StructType([TRACKER_SCHEMA[name] for name in tracker_columns(level)])
        sample = with_level(
            read_csv(spark, f"{output_dir}/{sample_dir_name(level)}", schema), level
        )
        return sample.select(
            "geo_level", *VERSION_KEY, F.col(LABELS[level]).alias("label")
        )

    return union(map(read_sample, sources))


def job_clean_and_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the cleaning and sampling job on a data folder."""
    return run(
        spark,
        tracker_paths(data_dir),
        resolve_output_folder(spark, output_dir, "clean_and_sample"),
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows the cleaning job would drop and sample at each level, without writing output."""
    return row_counts({level: read_tracker(spark, data_dir, level) for level in LABELS})
