"""Trend metrics for individual time series.

After deduplicating to the latest version, a series has one row per month. Series windows and collected
arrays are therefore bounded by the number of months, however many duplicates or versions the input has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.functions.months import monthly_window, lag_by_range
from hearthcast.functions.statistics import median_of_sorted, sorted_values, varies
from hearthcast.operators.versions import get_latest_prices
from hearthcast.schema import MONTH_KEY, SERIES_KEY
from hearthcast.sources.tables import read_tracker, read_trackers

LEVEL_SERIES_KEY = ("geo_level", *SERIES_KEY)
MIN_SLOPE_MONTHS = 3
MIN_MOVER_MONTHS = 6
N_TOP_MOVERS = 5


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, median price and year-over-year price growth for each series and calendar year."""
    # Repartition by series so the yearly aggregation and the window share one shuffle.
    monthly_prices = get_latest_prices(
        read_trackers(spark, data_dir), "homes_sold"
    ).repartition(*LEVEL_SERIES_KEY)
    yearly_stats = monthly_prices.groupBy(
        *LEVEL_SERIES_KEY, F.year("period_begin").alias("year")
    ).agg(
        F.count("*").alias("n_months"),
        F.count("price").alias("n_priced"),
        F.sum("homes_sold").alias("homes_sold"),
        sorted_values("price").alias("prices"),
    )
    previous_year_price = lag_by_range(
        "median_price", 1, Window.partitionBy(*LEVEL_SERIES_KEY).orderBy("year")
    )
    yearly_medians = yearly_stats.withColumn(
        "median_price", median_of_sorted("prices")
    ).drop("prices")
    return yearly_medians.withColumn(
        "price_growth", F.col("median_price") / previous_year_price - 1
    )


def price_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear price trend over calendar time for each series."""
    priced = get_latest_prices(read_trackers(spark, data_dir)).filter(
        "price IS NOT NULL"
    )
    slope = F.when(varies("price"), F.regr_slope("price", "month_no")).otherwise(0.0)
    r2 = F.expr(
        "try_divide(pow(covar_pop(price, month_no), 2), var_pop(price) * var_pop(month_no))"
    )
    trends = priced.groupBy(*LEVEL_SERIES_KEY).agg(
        F.count("*").alias("n_months"),
        F.min("period_begin").alias("first_month"),
        F.max("period_begin").alias("last_month"),
        slope.alias("slope"),
        (F.avg("price") - slope * F.expr("avg(month_no) - min(month_no)")).alias(
            "start_price"
        ),
        F.when(varies("price"), F.least(r2, F.lit(1.0))).alias("r2"),
    )
    return trends.filter(F.col("n_months") >= MIN_SLOPE_MONTHS)


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighborhood series' month-over-month price change, trailing 12-month mean and drawdown."""
    priced = get_latest_prices(read_tracker(spark, data_dir, "neighborhood")).filter(
        "price IS NOT NULL"
    )
    series_window = monthly_window(SERIES_KEY)
    trailing_year_window = series_window.rangeBetween(-11, 0)
    momentum = priced.withColumns(
        {
            "monthly_change": F.col("price") / lag_by_range("price", 1, series_window)
            - 1,
            "trailing_mean": F.avg("price").over(trailing_year_window),
            "n_trailing": F.count("*").over(trailing_year_window),
            "earlier_peak": F.max("price").over(
                series_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    new_peak_month = F.expr("if(price <= earlier_peak, NULL, period_begin)")
    peak_price = F.greatest("price", "earlier_peak")
    return momentum.select(
        *MONTH_KEY,
        "price",
        "monthly_change",
        "trailing_mean",
        "n_trailing",
        peak_price.alias("peak_price"),
        F.max(new_peak_month)
        .over(series_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("peak_month"),
        (1 - F.col("price") / peak_price).alias("drawdown"),
    )


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly seasonal factors for price and sales relative to the yearly mean, using complete years only."""
    valid_sales = get_latest_prices(
        read_trackers(spark, data_dir), "homes_sold"
    ).filter("price IS NOT NULL AND homes_sold > 0")
    year_window = Window.partitionBy(*LEVEL_SERIES_KEY, "year")
    seasonal_factors = valid_sales.withColumn(
        "year", F.year("period_begin")
    ).withColumns(
        {
            "n_months": F.count("*").over(year_window),
            "price_factor": F.col("price") / F.avg("price").over(year_window),
            "sales_factor": F.col("homes_sold") / F.avg("homes_sold").over(year_window),
        }
    )
    return (
        seasonal_factors.filter("n_months = 12")
        .groupBy("geo_level", "property_type", F.month("period_begin").alias("month"))
        .agg(
            F.count("*").alias("n_years"),
            *(F.avg(name).alias(name) for name in ("price_factor", "sales_factor")),
        )
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five neighborhood series by yearly median price increase and by decrease, per state and year."""
    priced = get_latest_prices(
        read_tracker(spark, data_dir, "neighborhood"), "state_code"
    ).filter("price IS NOT NULL")
    previous_year_price = lag_by_range(
        "year_price", 1, Window.partitionBy(*SERIES_KEY).orderBy("year")
    )
    yearly_changes = (
        priced.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, F.year("period_begin").alias("year"))
        .agg(
            sorted_values("price").alias("prices"),
            F.expr(
                "max_by(state_code, if(state_code IS NULL, NULL, period_begin)) AS state_code"
            ),
        )
        .filter(F.size("prices") >= MIN_MOVER_MONTHS)
        .withColumn("year_price", median_of_sorted("prices"))
        .withColumn("previous_price", previous_year_price)
        .withColumn("growth", F.expr("year_price / previous_price - 1"))
        .filter("state_code IS NOT NULL AND growth != 0")
        .withColumn("direction", F.expr("if(growth > 0, 'up', 'down')"))
    )
    # Spark pushes down the rank limit, so each task shuffles only its top five rows per group.
    group_keys = ["state_code", "year", "direction"]
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.abs("growth").desc(), *SERIES_KEY)
    )
    ranked = yearly_changes.withColumn("place", rank).filter(
        F.col("place") <= N_TOP_MOVERS
    )
    return ranked.select(
        *group_keys, "place", *SERIES_KEY, "year_price", "previous_price", "growth"
    )
