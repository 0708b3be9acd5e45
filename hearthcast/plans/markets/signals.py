"""Market cycle phases, price downturns and leading indicators based on supply and buyer behavior."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.functions.months import monthly_window, lag_by_range
from hearthcast.functions.statistics import median_of_sorted, varies
from hearthcast.functions.values import finite_or_null
from hearthcast.operators.reshape import name_at, posexplode_values
from hearthcast.operators.versions import get_latest_prices
from hearthcast.schema import SERIES_KEY
from hearthcast.sources.tables import read_tracker

# Industry rule of thumb: a market with months of supply in this range favors neither buyers nor sellers.
BALANCED_SUPPLY = (4, 6)

MIN_LEVEL_MONTHS = 6
MIN_DOWNTURN_DEPTH = 0.05

INDICATORS = (
    "avg_sale_to_list",
    "sold_above_list",
    "median_dom",
    "off_market_in_two_weeks",
    "inventory_yoy",
    "new_listings_yoy",
    "pending_sales_yoy",
    "months_of_supply",
    "price_drops",
)
LEAD_MONTHS = 12


def market_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each county series into consecutive runs of a sellers', balanced or buyers' market, by months of supply.

    A month without a valid supply value ends a run. ``price_change`` compares the run's first and
    last priced months, and is null if it has fewer than two.
    """
    low, high = BALANCED_SUPPLY
    supply = F.col("months_of_supply")
    monthly_prices = get_latest_prices(
        read_tracker(spark, data_dir, "county"), "months_of_supply"
    )
    classified = monthly_prices.filter(
        finite_or_null("months_of_supply") >= 0
    ).withColumn(
        "phase",
        F.when(supply < low, "sellers")
        .when(supply > high, "buyers")
        .otherwise("balanced"),
    )
    # Gaps and islands: month_no minus the row number within a phase is constant across consecutive months.
    phase_window = Window.partitionBy(*SERIES_KEY, "phase").orderBy("month_no")
    priced_month_sql = "if(price IS NULL, NULL, month_no)"
    price_change_sql = (
        f"max_by(price, {priced_month_sql}) / min_by(price, {priced_month_sql}) - 1"
    )
    return (
        classified.withColumn(
            "spell", F.col("month_no") - F.row_number().over(phase_window)
        )
        .groupBy(*SERIES_KEY, "phase", "spell")
        .agg(
            F.min("period_begin").alias("first_month"),
            F.max("period_begin").alias("last_month"),
            F.count("*").alias("n_months"),
            F.avg(supply).alias("mean_supply"),
            F.expr(f"if(count(price) > 1, {price_change_sql}, NULL) AS price_change"),
        )
        .drop("spell")
    )


def price_downturns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every drawdown of 5% or more from a zip series' running peak, with its trough and recovery.

    Prices are smoothed with a trailing 12-month median (minimum six observations), so a single outlier
    cannot create a peak or trough. ``recovery_month`` is null until the price regains its peak.
    """
    series_window = monthly_window(SERIES_KEY)
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_peak = F.col("level") == F.max("level").over(cumulative_window)
    next_peak = F.lead("peak_month").over(
        Window.partitionBy(*SERIES_KEY).orderBy("peak_month")
    )
    return (
        get_latest_prices(read_tracker(spark, data_dir, "zip"))
        .filter("price IS NOT NULL")
        .withColumn(
            "prices",
            F.sort_array(
                F.collect_list("price").over(series_window.rangeBetween(-11, 0))
            ),
        )
        .filter(F.size("prices") >= MIN_LEVEL_MONTHS)
        .withColumn("level", median_of_sorted("prices"))
        .withColumn("record_month", F.when(is_peak, F.col("period_begin")))
        .withColumn("peak_month", F.max("record_month").over(cumulative_window))
        .groupBy(*SERIES_KEY, "peak_month")
        .agg(
            F.max("level").alias("peak_price"),
            F.min(F.struct("level", "period_begin"))["period_begin"].alias(
                "trough_month"
            ),
            (1 - F.min("level") / F.max("level")).alias("depth"),
        )
        .withColumn("recovery_month", next_peak)
        .filter(F.col("depth") >= MIN_DOWNTURN_DEPTH)
    )


def leading_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each county supply and demand indicator with the log price change over the next 12 months.

    The price models use features from the same month they predict. This shows which features would
    also help a forecast. ``slope`` is the log price change per unit of the indicator.
    """
    priced = get_latest_prices(
        read_tracker(spark, data_dir, "county"), *INDICATORS
    ).filter("price IS NOT NULL")
    future_price = lag_by_range("price", -LEAD_MONTHS, monthly_window(SERIES_KEY))
    pairs = (
        priced.withColumn("change", F.log(future_price) - F.log("price"))
        .select(
            "property_type",
            "change",
            posexplode_values([finite_or_null(name) for name in INDICATORS]),
        )
        .dropna(subset=["change", "value"])
    )
    correlation = F.expr(
        "try_divide(covar_pop(change, value), stddev_pop(change) * stddev_pop(value))"
    )
    indicator_stats = pairs.groupBy("property_type", "position").agg(
        F.count("*").alias("n_pairs"),
        F.when(varies("value") & varies("change"), correlation).alias("correlation"),
        F.when(varies("value"), F.regr_slope("change", "value")).alias("slope"),
    )
    return indicator_stats.withColumn(
        "position", name_at(INDICATORS)
    ).withColumnRenamed("position", "indicator")
