"""Row- and month-level data quality checks: rule violations, gaps, outliers and stale year-over-year ratios."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.months import monthly_window, month_number, lag_by_range
from hearthcast.functions.statistics import median_of_sorted
from hearthcast.functions.values import all_finite, finite_or_null
from hearthcast.operators.reshape import name_at, posexplode_values
from hearthcast.operators.versions import newest
from hearthcast.schema import (
    COUNTS,
    LABELS,
    LEVELS,
    LIST_PRICE,
    MONTH_KEY,
    SALE_PRICE,
    SERIES_KEY,
    VERSION_KEY,
)
from hearthcast.sources.folders import resolve_output_folder
from hearthcast.sources.tables import read_trackers, union, with_level, write_table

LEVEL_SERIES_KEY = ("geo_level", *SERIES_KEY)
SHARE_COLUMNS = ("sold_above_list", "off_market_in_two_weeks", "price_drops")
YOY_MEASURES = ("inventory", SALE_PRICE, "new_listings", "pending_sales")

# Published year-over-year changes have four decimal places.
YOY_TOLERANCE = 0.0001

OUTLIER_MIN_MONTHS = 6
OUTLIER_MADS = 6


def broken_rules() -> Column:
    """Return the sorted, comma-separated names of the rules a row violates, or an empty string for a valid row."""
    rules = {
        "missing_label": [
            (F.col("geo_level") == level) & ~all_finite(label)
            for level, label in LABELS.items()
        ],
        "missing_region": [F.expr("coalesce(trim(region), '') = ''")],
        "bad_price": [finite_or_null(name) <= 0 for name in (LIST_PRICE, SALE_PRICE)],
        "negative_value": [
            finite_or_null(name) < 0 for name in (*COUNTS, "median_dom")
        ],
        "bad_share": [~finite_or_null(name).between(0, 1) for name in SHARE_COLUMNS],
    }
    return F.concat_ws(
        ",", *(F.when(reduce(or_, rules[name]), name) for name in sorted(rules))
    )


def validate_trackers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition all rows into ``checked/shelf=passed`` and ``checked/shelf=quarantine``, and return the failures.

    A single write produces both partitions, so every input row is in exactly one.
    """
    checked_df = read_trackers(spark, data_dir).withColumn(
        "broken_rules", broken_rules()
    )
    classified_df = checked_df.withColumn(
        "shelf", F.expr("if(broken_rules = '', 'passed', 'quarantine')")
    )
    stored_df = write_table(
        classified_df,
        resolve_output_folder(spark, output_dir, "validate_trackers"),
        "checked",
        ["shelf"],
    )
    grouped_failures = stored_df.filter("shelf = 'quarantine'").groupBy(
        "geo_level", *VERSION_KEY, "broken_rules"
    )
    return grouped_failures.agg(F.count("*").alias("n_occurrences"))


def yoy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published and recomputed year-over-year changes, counting matches, mismatches and missing values."""
    columns = [*YOY_MEASURES, *(f"{name}_yoy" for name in YOY_MEASURES)]
    cleaned_df = read_trackers(spark, data_dir).withColumns(
        {name: finite_or_null(name) for name in columns}
    )
    with_prior_year_df = union(
        with_level(
            _with_prior_year(cleaned_df.filter(F.col("geo_level") == level), columns),
            level,
        )
        for level in LEVELS
    )
    yoy_changes = [
        F.expr(
            f"struct({name}_yoy AS stated, if({name}_before > 0, {name} / {name}_before - 1, NULL) AS derived)"
        )
        for name in YOY_MEASURES
    ]
    abs_diff = "abs(value.stated - value.derived)"
    audit_df = (
        with_prior_year_df.select(
            "geo_level",
            F.expr("int(floor(month_no / 12)) AS year"),
            posexplode_values(yoy_changes),
        )
        .groupBy("geo_level", "year", "position")
        .agg(
            F.expr(f"count_if({abs_diff} <= {YOY_TOLERANCE}D) AS n_agree"),
            F.expr(f"count_if({abs_diff} > {YOY_TOLERANCE}D) AS n_differ"),
            F.expr(f"count(value.stated) - count({abs_diff}) AS n_stated_only"),
            F.expr(f"count(value.derived) - count({abs_diff}) AS n_derived_only"),
            F.expr(
                "count_if(value.stated IS NULL AND value.derived IS NULL) AS n_neither"
            ),
        )
    )
    return audit_df.withColumn("position", name_at(YOY_MEASURES)).withColumnRenamed(
        "position", "measure"
    )


def _with_prior_year(tracker_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return the latest version of ``columns`` per series and ``month_no``, with each measure's prior-year value."""
    # Pack the columns into a struct so last_updated is shuffled once rather than once per column.
    versions_df = tracker_df.select(*VERSION_KEY, F.struct(*columns).alias("figures"))
    # Tasks emit rows in key order, and runs of the same month and property type compress well.
    latest_df = newest(
        versions_df, ["figures"], within=["period_begin", "property_type"]
    )
    monthly_df = latest_df.select(
        month_number().alias("month_no"), "property_type", "region_id", "figures.*"
    )
    series_window = monthly_window(SERIES_KEY)
    return monthly_df.withColumns(
        {
            f"{name}_before": lag_by_range(name, 12, series_window)
            for name in YOY_MEASURES
        }
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every range of missing months between two reported months of a series."""
    reported_df = (
        read_trackers(spark, data_dir).select("geo_level", *MONTH_KEY).distinct()
    )
    gap_length = (
        F.col("month_no") - F.lag("month_no").over(monthly_window(LEVEL_SERIES_KEY)) - 1
    )
    after_gap_df = (
        reported_df.withColumn("month_no", month_number())
        .withColumn("n_months", gap_length)
        .filter("n_months > 0")
    )
    return after_gap_df.selectExpr(
        *LEVEL_SERIES_KEY,
        "add_months(period_begin, -n_months) AS gap_start",
        "add_months(period_begin, -1) AS gap_end",
        "n_months",
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zip and neighborhood price outliers per series and year using the median absolute deviation (MAD)."""
    trackers_df = read_trackers(spark, data_dir, ("zip", "neighborhood"))
    prices_df = newest(
        trackers_df.withColumn("price", finite_or_null(SALE_PRICE)), ["price"]
    ).filter("price IS NOT NULL")
    yearly_stats_df = (
        prices_df.groupBy(*LEVEL_SERIES_KEY, F.year("period_begin"))
        .agg(F.expr("sort_array(collect_list(struct(price, period_begin))) AS months"))
        .filter(F.size("months") >= OUTLIER_MIN_MONTHS)
        .withColumn("year_median", median_of_sorted("months.price"))
        .withColumn(
            "distances",
            F.expr(
                "sort_array(transform(months.price, price -> abs(price - year_median)))"
            ),
        )
        .withColumn("mad", median_of_sorted("distances"))
    )
    outliers_expr = f"inline(filter(months, m -> mad > 0 AND abs(m.price - year_median) > {OUTLIER_MADS} * mad))"
    return yearly_stats_df.selectExpr(
        *LEVEL_SERIES_KEY, outliers_expr, "year_median", "mad"
    ).selectExpr(
        "geo_level",
        *MONTH_KEY,
        "price",
        "year_median",
        "mad",
        "(price - year_median) / mad AS score",
    )
