"""State-level linear models: coefficients, predictions and elastic-net grid searches."""

from statistics import fmean, pstdev

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hearthcast.functions.splits import HOLDOUT, ValidationScheme, cross_validation
from hearthcast.models.linear import (
    fit_linear,
    fit_least_squares,
    objective,
    predict,
    score_linear,
)
from hearthcast.models.settings import STATE_GRID
from hearthcast.models.tuning import Search, search_linear
from hearthcast.operators.model_tables import LOG_TARGET, transform_label
from hearthcast.operators.moments import compute_total_moments
from hearthcast.plans.datasets import load_complete_sales
from hearthcast.schema import SALE_FEATURES, VERSION_KEY
from hearthcast.sources.tables import create_small_dataframe

GRID_POINT_SCHEMA = "grid_no int, reg_param double, elastic_net double"


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untuned state model's intercept and coefficients for unscaled and min-max scaled features."""
    train_moments = compute_total_moments(
        load_complete_sales(spark, data_dir, "state").filter("is_train"),
        [*SALE_FEATURES, "label"],
    )
    terms = []
    if model := fit_linear(train_moments):
        feature_min = train_moments.low[:-1]
        feature_max = train_moments.high[:-1]
        terms.append(
            (
                "intercept",
                model.intercept,
                model.intercept + model.coefficients @ feature_min,
            )
        )
        terms.extend(
            zip(
                SALE_FEATURES,
                model.coefficients,
                model.coefficients * (feature_max - feature_min),
            )
        )
    schema = (
        "term string, coefficient double, scaled_coefficient double, n_train bigint"
    )
    return create_small_dataframe(
        spark, [(*term, train_moments.count) for term in terms], schema
    )


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sale prices for the state test set with the untuned model."""
    sales_df = load_complete_sales(spark, data_dir, "state")
    model = fit_least_squares(sales_df.filter("is_train"), SALE_FEATURES)
    return predict(model, sales_df.filter("NOT is_train"), SALE_FEATURES).select(
        *VERSION_KEY, "label", "prediction"
    )


def elastic_net_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log price model on all state rows for each penalty in the grid, showing which coefficients stay nonzero."""
    moments = compute_total_moments(
        transform_label(load_complete_sales(spark, data_dir, "state"), LOG_TARGET),
        [*SALE_FEATURES, "label"],
    )
    rows = [
        (
            grid_no,
            *penalty,
            objective(model, moments, penalty),
            score_linear(model, moments).rmse,
            model.intercept,
            model.coefficients,
            np.count_nonzero(model.coefficients),
        )
        for grid_no, penalty in enumerate(STATE_GRID, 1)
        if (model := fit_linear(moments, penalty))
    ]
    fit_schema = "objective double, rmse double, intercept double, coefficients array<double>, n_nonzero int"
    return create_small_dataframe(spark, rows, f"{GRID_POINT_SCHEMA}, {fit_schema}")


def linear_holdout_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each penalty for the log price model on the holdout set and flag the best."""
    search = _search_log_price(spark, data_dir, HOLDOUT)
    best_penalty = search.best(STATE_GRID)
    rows = [
        (
            grid_no,
            *trial.setting,
            trial.n_fit,
            trial.score.n_rows,
            trial.score.rmse,
            trial.setting == best_penalty,
        )
        for grid_no, trial in enumerate(search.trials, 1)
        if search.is_complete
    ]
    return create_small_dataframe(
        spark,
        rows,
        f"{GRID_POINT_SCHEMA}, n_fit bigint, n_valid bigint, valid_rmse double, is_best boolean",
    )


def linear_cv_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each penalty for the log price model with five-fold cross-validation and flag the best."""
    search = _search_log_price(spark, data_dir, cross_validation("state"))
    best_penalty = search.best(STATE_GRID)
    rows = [
        (
            grid_no,
            *penalty,
            fmean(search.errors(penalty)),
            pstdev(search.errors(penalty)),
            penalty == best_penalty,
        )
        for grid_no, penalty in enumerate(STATE_GRID, 1)
        if search.is_complete
    ]
    return create_small_dataframe(
        spark,
        rows,
        f"{GRID_POINT_SCHEMA}, mean_rmse double, stddev_rmse double, is_best boolean",
    )


def _search_log_price(
    spark: SparkSession, data_dir: str, validation: ValidationScheme
) -> Search:
    train_df = transform_label(
        load_complete_sales(spark, data_dir, "state"), LOG_TARGET
    ).filter("is_train")
    return search_linear(train_df, SALE_FEATURES, STATE_GRID, validation)
