"""Upsert later releases into the stored tracker, and report on their revisions and publication lag."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.statistics import varies
from hearthcast.functions.values import finite_or_null, positive_or_null
from hearthcast.operators.ordering import with_previous
from hearthcast.operators.versions import keep_max_by, newest
from hearthcast.plans.datasets import load_county_with_releases
from hearthcast.schema import (
    LIST_PRICE,
    MEASURES,
    MONTH_KEY,
    SALE_PRICE,
    TRACKER_SCHEMA,
    VERSION_KEY,
)
from hearthcast.sources.commits import CommittedTable, collect_years
from hearthcast.sources.folders import materialize, resolve_output_folder
from hearthcast.sources.tables import read_releases, read_tracker, read_trackers

# Data for a month is due by the end of the following month.
LATE_AFTER_DAYS = 31


def upsert_report_columns() -> list[Column | str]:
    """Return the columns shown in upsert reports, with non-finite prices converted to null."""
    return [
        "region",
        "homes_sold",
        "inventory",
        *(finite_or_null(name).alias(name) for name in (LIST_PRICE, SALE_PRICE)),
    ]


def compare_releases(current: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the latest release for each month key, with its upsert ``outcome`` against the current rows.

    The outcome is ``inserted`` if the key is new, ``updated`` if the release is strictly newer, and ``stale`` otherwise.
    """
    stored = current.select(*MONTH_KEY, F.col("last_updated").alias("stored_at"))
    outcome = F.expr(
        "if(stored_at IS NULL, 'inserted', if(last_updated > stored_at, 'updated', 'stale'))"
    )
    return (
        newest(releases)
        .join(stored.hint("merge"), list(MONTH_KEY), "left")
        .withColumn("outcome", outcome)
    )


def merge_releases(table: CommittedTable, releases: DataFrame) -> None:
    """Upsert releases into a table of current rows, rewriting only the changed years in a single commit."""
    compared = compare_releases(
        table.latest_years(years=collect_years(releases)), releases
    )
    changes = materialize(
        compared.filter("outcome != 'stale'").select(*releases.columns)
    )
    if changed_years := collect_years(changes):
        unchanged = table.latest_years(years=changed_years).join(
            changes, list(MONTH_KEY), "left_anti"
        )
        table.commit_years(
            max(table.commits(), default=-1) + 1, unchanged.unionByName(changes)
        )


def release_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the releases into the stored county table and report the outcome for each month key.

    If the table does not exist, it is initialized from the tracker. The merge is atomic and idempotent:
    an interrupted merge leaves the table unchanged, and a rerun completes it and reports the same outcomes.
    """
    table = CommittedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'release_upsert')}/county_current",
        TRACKER_SCHEMA,
    )
    if not table.commits():
        table.commit_years(0, newest(read_tracker(spark, data_dir, "county")))
    releases = read_releases(spark, data_dir)
    merge_releases(table, releases)
    outcomes = compare_releases(
        table.latest_years(before=1, years=collect_years(releases)),
        releases.select(*VERSION_KEY),
    )
    merged = table.latest_years().join(
        outcomes.select(*MONTH_KEY, "outcome"), list(MONTH_KEY), "left"
    )
    return merged.select(
        *VERSION_KEY,
        F.expr("coalesce(outcome, 'untouched') AS outcome"),
        *upsert_report_columns(),
    )


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every revision of a county month with its changes from the previous version.

    If the tracker and a release have the same publication timestamp, the tracker takes precedence.
    """
    cleaned = load_county_with_releases(spark, data_dir).withColumns(
        {name: finite_or_null(name) for name in MEASURES}
    )
    versions = keep_max_by(cleaned, VERSION_KEY, "in_tracker", MEASURES)
    version_history = with_previous(
        versions, MONTH_KEY, "last_updated", ["last_updated", *MEASURES]
    )
    return version_history.filter("position > 1").select(
        *MONTH_KEY,
        F.expr("int(position) AS version_no"),
        "last_updated",
        F.expr("previous.last_updated AS previous_updated"),
        F.expr("homes_sold - previous.homes_sold AS homes_sold_change"),
        (
            positive_or_null(SALE_PRICE) / positive_or_null(f"previous.{SALE_PRICE}")
        ).alias("price_ratio"),
        F.expr(
            " + ".join(
                f"int({name} IS DISTINCT FROM previous.{name})" for name in MEASURES
            )
        ).alias("n_changed"),
        F.expr("position = group_size AS is_current"),
    )


def publication_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days from month end to first publication and to last revision, by level and year.

    This indicates how long a modelling job should wait before treating a month's data as final.
    """
    first_lag, final_lag = (
        F.date_diff(agg_func("last_updated"), F.last_day("period_begin"))
        for agg_func in (F.min, F.max)
    )
    return (
        read_trackers(spark, data_dir)
        .groupBy("geo_level", *MONTH_KEY)
        .agg(
            first_lag.alias("first_days"),
            final_lag.alias("final_days"),
            varies("last_updated").alias("is_restated"),
        )
        .groupBy("geo_level", F.year("period_begin").alias("year"))
        .agg(
            F.count("*").alias("n_months"),
            F.count_if(F.col("first_days") > LATE_AFTER_DAYS).alias("n_late"),
            F.count_if("is_restated").alias("n_restated"),
            F.avg("first_days").alias("mean_first_days"),
            F.avg("final_days").alias("mean_final_days"),
            F.max("final_days").alias("max_final_days"),
        )
    )
