"""Gradient-boosted trees for neighborhood sale prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.splits import HOLDOUT, cross_validation
from hearthcast.functions.values import double_sql
from hearthcast.models.ensembles import Boosting
from hearthcast.models.learners import fit_model, importance_table, training_set
from hearthcast.models.settings import NEIGHBORHOOD_GRIDS, BoostingSetting
from hearthcast.models.tuning import search_rows
from hearthcast.operators.ordering import compute_cumulative_distribution, value_at_rank
from hearthcast.operators.reshape import posexplode_values
from hearthcast.plans.datasets import load_complete_sales
from hearthcast.plans.modelling.search_tables import (
    build_fold_details,
    build_grid_comparison,
)
from hearthcast.schema import SALE_FEATURES, VERSION_KEY
from hearthcast.sources.tables import create_small_dataframe

NEIGHBORHOOD_BOOSTING = Boosting(SALE_FEATURES)
DECILES = range(1, 10)


def boosting_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sale prices for the neighborhood test set with the untuned boosting model."""
    train, test = _load_train_test(spark, data_dir)
    model = fit_model(NEIGHBORHOOD_BOOSTING, train, BoostingSetting())
    return model.predict(test).select(*VERSION_KEY, "label", "prediction")


def boosting_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their share of the total split gain in the untuned model.

    Gain is the reduction in squared error on each tree's own targets: the labels for the first tree and twice
    the residuals for later ones. Gains are not scaled by the learning rate, so later trees have full weight.
    """
    train, _ = _load_train_test(spark, data_dir)
    return importance_table(
        spark,
        NEIGHBORHOOD_BOOSTING,
        fit_model(NEIGHBORHOOD_BOOSTING, train, BoostingSetting()),
    )


def boosting_holdout_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the simple and extended parameter grids on the holdout set, fitting one model per depth."""
    train, _ = _load_train_test(spark, data_dir)
    settings = [setting for grid in NEIGHBORHOOD_GRIDS.values() for setting in grid]
    search_results = search_rows(NEIGHBORHOOD_BOOSTING, train, settings, HOLDOUT)
    return build_grid_comparison(
        spark, search_results, NEIGHBORHOOD_GRIDS, BoostingSetting._fields
    )


def boosting_cv_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the simple parameter grid with three-fold cross-validation, reporting each fold."""
    train, _ = _load_train_test(spark, data_dir)
    grid = NEIGHBORHOOD_GRIDS["simple"]
    search_results = search_rows(
        NEIGHBORHOOD_BOOSTING, train, grid, cross_validation("neighborhood")
    )
    return build_fold_details(spark, search_results, grid, BoostingSetting._fields)


def boosting_error_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the untuned model's train and test RMSE after each boosting round, to help choose the number of trees."""
    train_df, test = _load_train_test(spark, data_dir)
    default_setting = BoostingSetting()
    stages = [
        default_setting._replace(n_rounds=n_rounds)
        for n_rounds in range(1, default_setting.n_rounds + 1)
    ]
    with training_set(NEIGHBORHOOD_BOOSTING, train_df) as train:
        model = NEIGHBORHOOD_BOOSTING.fit(train, default_setting)
        stage_scores = zip(
            stages, model.scores(train, stages), model.scores(test, stages)
        )
    return create_small_dataframe(
        spark,
        [
            (
                stage.n_rounds,
                train_score.n_rows,
                test_score.n_rows,
                train_score.rmse,
                test_score.rmse,
            )
            for stage, train_score, test_score in stage_scores
        ],
        "round_no int, n_train bigint, n_test bigint, train_rmse double, test_rmse double",
    )


def boosting_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the untuned model's partial dependence on the test set at each feature's training deciles.

    One feature is overridden at a time while the others keep their values, isolating its effect on the mean prediction.
    The modified rows are scored and averaged in one pass without being materialized.
    """
    train, test = _load_train_test(spark, data_dir)
    model = fit_model(NEIGHBORHOOD_BOOSTING, train, BoostingSetting())
    distributions = compute_cumulative_distribution(
        train.select(posexplode_values(SALE_FEATURES)), ["position"], "value"
    ).groupBy("position")
    deciles = distributions.agg(
        *(
            value_at_rank("value", f"(weight_total * {decile} + 9) div 10")
            for decile in DECILES
        )
    ).collect()
    grid_points = [
        (row.position, decile, row[decile])
        for row in sorted(deciles)
        for decile in DECILES
    ]

    overrides_sql = ", ".join(
        sorted(
            {f"({position}, {double_sql(value)})" for position, _, value in grid_points}
        )
    )
    inline_sql = f"inline(CAST(array({overrides_sql}) AS array<struct<position: int, value: double>>))"
    modified_test = test.selectExpr(*SALE_FEATURES, inline_sql).withColumns(
        {
            name: F.expr(f"if(position = {position}, value, {name})")
            for position, name in enumerate(SALE_FEATURES)
        }
    )
    averaged = (
        model.predict(modified_test)
        .groupBy("position", "value")
        .agg(F.count("*"), F.avg("prediction"))
    )
    stats_by_point = {row[:2]: row[2:] for row in averaged.collect()}
    return create_small_dataframe(
        spark,
        [
            (SALE_FEATURES[position], decile, value, *stats_by_point[position, value])
            for position, decile, value in grid_points
            if stats_by_point
        ],
        "feature string, decile int, feature_value double, n_test bigint, mean_prediction double",
    )


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    sales = load_complete_sales(spark, data_dir, "neighborhood")
    return sales.filter("is_train"), sales.filter("NOT is_train")
