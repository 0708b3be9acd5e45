"""Error analysis for price predictions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.functions.months import monthly_window, month_number, lag_by_range
from hearthcast.functions.splits import HOLDOUT
from hearthcast.functions.statistics import error_metrics
from hearthcast.functions.values import finite_or_null
from hearthcast.models.linear import (
    fit_linear,
    fit_least_squares,
    predict,
    score_linear,
)
from hearthcast.operators.lookups import join_lookup
from hearthcast.operators.moments import Moments, collect_cell_moments
from hearthcast.operators.ordering import compute_cumulative_distribution, value_at_rank
from hearthcast.operators.reshape import name_at, posexplode_values
from hearthcast.operators.versions import newest
from hearthcast.plans.datasets import load_complete_sales
from hearthcast.schema import (
    LIST_PRICE,
    SALE_FEATURES,
    SALE_PRICE,
    SERIES_KEY,
    VERSION_KEY,
)
from hearthcast.sources.tables import read_trackers, create_small_dataframe

N_LARGEST_ERRORS = 10
INTERVAL_PERCENT = 90
MIN_BACKTEST_ROWS = 50


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for three naive baselines: list price, last month's price and last year's price."""
    prices = read_trackers(spark, data_dir).withColumns(
        {"label": finite_or_null(SALE_PRICE), "list_price": finite_or_null(LIST_PRICE)}
    )
    series_window = monthly_window(["geo_level", *SERIES_KEY])
    latest = newest(prices, ["label", "list_price"]).withColumn(
        "month_no", month_number()
    )
    lagged = latest.withColumns(
        {
            "last_month": lag_by_range("label", 1, series_window),
            "last_year": lag_by_range("label", 12, series_window),
        }
    )
    predictors = ("list_price", "last_month", "last_year")
    scored = lagged.select("geo_level", "label", posexplode_values(predictors)).dropna(
        subset=["label", "value"]
    )
    metrics = scored.groupBy("geo_level", "position").agg(
        *error_metrics(prediction="value")
    )
    return metrics.withColumn("position", name_at(predictors)).withColumnRenamed(
        "position", "predictor"
    )


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the linear neighborhood model's test error by state, property type and year."""
    segments = {
        "state_code": F.col("state_code"),
        "property_type": F.col("property_type"),
        "year": F.expr("string(year(period_begin))"),
        "all": F.expr("string(NULL)"),
    }
    scored = _predict_neighborhood_prices(spark, data_dir).select(
        "label", "prediction", posexplode_values([*segments.values()])
    )
    metrics = scored.groupBy("position", F.col("value").alias("segment")).agg(
        *error_metrics()
    )
    return metrics.withColumn("position", name_at([*segments])).withColumnRenamed(
        "position", "dimension"
    )


def largest_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten neighborhood test rows per state with the largest absolute error under the linear model."""
    scored = _predict_neighborhood_prices(spark, data_dir).filter(
        "state_code IS NOT NULL"
    )
    candidates = scored.select(
        "state_code", *VERSION_KEY, "label", "prediction"
    ).distinct()
    # Spark pushes down the rank limit, so each task shuffles only its top ten rows per state.
    error_window = Window.partitionBy("state_code").orderBy(
        F.expr("abs(label - prediction)").desc(), *VERSION_KEY
    )
    ranked = candidates.withColumn("place", F.row_number().over(error_window)).filter(
        F.col("place") <= N_LARGEST_ERRORS
    )
    return ranked.select("state_code", "place", *VERSION_KEY, "label", "prediction")


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% split-conformal interval for each zip test prediction, calibrated per property type.

    The half-width is an exact order statistic of the absolute errors on holdout rows excluded from training.
    """
    sales = load_complete_sales(spark, data_dir, "zip").withColumn(
        "calibrates", HOLDOUT.part().isin(*HOLDOUT.held_out)
    )
    scored = predict(
        fit_least_squares(sales.filter("is_train AND NOT calibrates"), SALE_FEATURES),
        sales,
        SALE_FEATURES,
    )
    scored = scored.withColumn("miss", F.expr("abs(label - prediction)"))

    rank_sql = f"({INTERVAL_PERCENT} * (weight_total + 1) + 99) div 100"
    error_distribution = compute_cumulative_distribution(
        scored.filter("is_train AND calibrates"), ["property_type"], "miss"
    )
    half_widths = error_distribution.groupBy("property_type").agg(
        value_at_rank("miss", rank_sql).alias("half_width")
    )
    return join_lookup(
        scored.filter("NOT is_train"), half_widths, ["property_type"]
    ).selectExpr(
        *VERSION_KEY,
        "label",
        "prediction",
        "half_width",
        "miss <= half_width AS covered",
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear zip model with an expanding window, testing on each year after training on all prior years."""
    sales = load_complete_sales(spark, data_dir, "zip").withColumn(
        "year", F.year("period_begin")
    )
    yearly_moments = collect_cell_moments(sales, ["year"], [*SALE_FEATURES, "label"])
    results = []
    train_moments = Moments.empty(yearly_moments.width)
    for (year,), test_moments in sorted(yearly_moments.by_key.items()):
        if train_moments.count >= MIN_BACKTEST_ROWS:
            model = fit_linear(train_moments)
            train_score = score_linear(model, train_moments)
            test_score = score_linear(model, test_moments)
            results.append(
                (
                    year,
                    train_moments.count,
                    test_moments.count,
                    train_score.rmse,
                    test_score.rmse,
                    model.bias(test_moments),
                    test_score.r2,
                )
            )
        train_moments += test_moments
    schema = "test_year int, n_train bigint, n_test bigint, train_rmse double, rmse double, bias double, r2 double"
    return create_small_dataframe(spark, results, schema)


def _predict_neighborhood_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = load_complete_sales(spark, data_dir, "neighborhood")
    return predict(
        fit_least_squares(sales.filter("is_train"), SALE_FEATURES),
        sales.filter("NOT is_train"),
        SALE_FEATURES,
    )
