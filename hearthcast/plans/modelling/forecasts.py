"""Price forecasts that use only data from before the forecast period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.months import monthly_window, month_number, lag_by_range
from hearthcast.functions.values import all_finite, finite_or_null
from hearthcast.models.linear import fit_least_squares, predict
from hearthcast.models.price_path import RECENT_MONTHS, PricePath
from hearthcast.operators.versions import get_latest_prices, keep_max_by, newest
from hearthcast.schema import SALE_FEATURES, SALE_PRICE, SERIES_KEY
from hearthcast.sources.folders import materialize, resolve_output_folder
from hearthcast.sources.tables import read_tracker, write_table

HORIZON_MONTHS = 12


def next_month_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each zip series' sale price one month ahead of its latest complete record, and write the forecasts."""
    feature_columns = [*SALE_FEATURES, SALE_PRICE]
    cleaned = read_tracker(spark, data_dir, "zip").withColumn(
        SALE_PRICE, finite_or_null(SALE_PRICE)
    )
    latest = newest(cleaned, feature_columns).withColumn("month_no", month_number())
    labelled = latest.withColumn(
        "label", lag_by_range(SALE_PRICE, -1, monthly_window(SERIES_KEY))
    )
    complete = materialize(labelled.filter(all_finite(*feature_columns)))

    scored = predict(
        fit_least_squares(complete.filter("label IS NOT NULL"), feature_columns),
        complete,
        feature_columns,
    )
    latest_predictions = keep_max_by(
        scored, SERIES_KEY, "period_begin", ["period_begin", SALE_PRICE, "prediction"]
    )
    forecasts = latest_predictions.selectExpr(
        *SERIES_KEY,
        "add_months(period_begin, 1) AS forecast_month",
        f"{SALE_PRICE} AS last_price",
        "prediction AS forecast",
    )
    return write_table(
        forecasts,
        resolve_output_folder(spark, output_dir, "next_month_forecast"),
        "forecasts",
    )


def year_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the tracker's last 12 months for each neighborhood series from its earlier history."""
    tracker = read_tracker(spark, data_dir, "neighborhood")
    cutoff = (tracker.agg(F.max(month_number())).first()[0] or 0) - HORIZON_MONTHS
    observation = F.struct("month_no", "price")
    is_history = F.col("month_no") <= cutoff
    series = materialize(
        get_latest_prices(tracker)
        .filter("price IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.when(is_history, observation))).alias(
                "known"
            ),
            F.map_from_entries(F.collect_list(F.when(~is_history, observation))).alias(
                "later"
            ),
        )
        .filter(F.size("known") >= RECENT_MONTHS)
    )
    model = PricePath.fit(series)
    return (
        model.with_levels(series)
        .withColumn("last_price", F.element_at("known", -1)["price"])
        .withColumn("horizon", F.expr(f"explode(sequence(1, {HORIZON_MONTHS}))"))
        .withColumn("month_no", F.col("horizon") + cutoff)
        .select(
            *SERIES_KEY,
            "horizon",
            F.expr(
                "make_date(month_no div 12, month_no % 12 + 1, 1) AS forecast_month"
            ),
            "last_price",
            F.try_element_at("later", "month_no").alias("actual"),
            model.forecast(F.col("month_no")).alias("forecast"),
        )
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the year-ahead forecast with a naive last-price baseline, by property type and horizon.

    Errors are absolute log ratios to the actual price, so 0.05 is an error of about 5%.
    """
    forecasts = year_ahead_forecast(spark, data_dir).filter("actual IS NOT NULL")
    log_error, naive_log_error = (
        F.log(F.col(predictor) / F.col("actual"))
        for predictor in ("forecast", "last_price")
    )
    return forecasts.groupBy("property_type", "horizon").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs(log_error)).alias("forecast_error"),
        F.avg(F.abs(naive_log_error)).alias("last_price_error"),
        F.avg(log_error).alias("bias"),
    )
