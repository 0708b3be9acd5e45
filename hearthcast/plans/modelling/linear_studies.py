"""Least-squares experiments on target scale, regional effects, feature importance and sample size."""

from dataclasses import replace
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.splits import (
    N_FOLDS,
    cross_validation,
    in_sample,
    seeded_hash,
)
from hearthcast.models.linear import (
    COLLINEARITY_TOLERANCE,
    fit_linear,
    predict,
    score_linear,
)
from hearthcast.models.scores import score_pairs
from hearthcast.operators.model_tables import LOG_TARGET, TARGETS, transform_label
from hearthcast.operators.moments import (
    Cells,
    collect_cell_moments,
    compute_grouped_moments,
    merge_packed_moments,
    packed_count,
    compute_total_moments,
    unpack_moments,
)
from hearthcast.plans.datasets import load_complete_sales, load_county_listings
from hearthcast.schema import LEVELS, LIST_FEATURES, SALE_FEATURES
from hearthcast.sources.folders import materialize
from hearthcast.sources.tables import create_small_dataframe
from hearthcast.threads import map_concurrently

SALE_COLUMNS = (*SALE_FEATURES, "label")
MIN_LOCAL_TRAIN_ROWS = 30
SAMPLE_PERCENTS = (5, 15, 50, 100)


def raw_vs_log_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit raw and log county list price models on the same rows, and evaluate each in target and price units."""
    target_names = [target.name for target in TARGETS]
    labels = {target.name: target.from_price(F.col("label")) for target in TARGETS}
    listings_df = (
        load_county_listings(spark, data_dir)
        .withColumns(labels)
        .dropna(subset=target_names)
    )
    train_moments = compute_total_moments(
        listings_df.filter("is_train"), [*LIST_FEATURES, *target_names]
    )

    prediction_label_pairs = []
    for label_index, target in enumerate(TARGETS, len(LIST_FEATURES)):
        model = fit_linear(
            train_moments.select([*range(len(LIST_FEATURES)), label_index])
        )
        prediction = (
            model.prediction(LIST_FEATURES) if model else F.lit(None).cast("double")
        )
        prediction_label_pairs += [
            (prediction, target.name),
            (target.to_price(prediction), "label"),
        ]
    scores = score_pairs(listings_df.filter("NOT is_train"), prediction_label_pairs)
    return create_small_dataframe(
        spark,
        [
            (
                name,
                train_moments.count,
                target_score.n_rows,
                target_score.rmse,
                target_score.r2,
                price_score.rmse,
                price_score.r2,
            )
            for name, target_score, price_score in zip(
                target_names, scores[::2], scores[1::2]
            )
        ],
        "target string, n_train bigint, n_test bigint, rmse double, r2 double, price_rmse double, price_r2 double",
    )


def region_effects_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate county fixed effects on the log list price, with feature slopes shared across counties.

    The within estimator avoids a dummy column per county: slopes are fitted on deviations from
    the county means, whose scatter matrix is the total scatter minus the between-county scatter.
    """
    columns = [*LIST_FEATURES, "label"]
    listings_df = transform_label(load_county_listings(spark, data_dir), LOG_TARGET)
    means_df = listings_df.groupBy("region_id").agg(
        F.count("*").alias("n_rows"), *(F.expr(f"avg({c}) AS {c}") for c in columns)
    )
    total = compute_total_moments(listings_df, columns)
    between = compute_total_moments(means_df, columns, repeats="n_rows")
    within_scatter = total.scatter - between.scatter
    varies_within = np.diag(within_scatter) > COLLINEARITY_TOLERANCE * np.diag(
        total.scatter
    )
    model = fit_linear(
        replace(
            total,
            scatter=within_scatter,
            high=np.where(varies_within, total.high, total.low),
        )
    )

    # The intercept is the weighted mean of the county intercepts, so a county's mean residual is its fixed effect.
    residuals_df = predict(model, listings_df, LIST_FEATURES).withColumn(
        "residual", F.expr("label - prediction")
    )
    return residuals_df.groupBy("region_id").agg(
        F.count("*").alias("n_rows"),
        F.avg("label").alias("mean_label"),
        F.avg("residual").alias("effect"),
        F.stddev_pop("residual").alias("rmse"),
    )


def per_state_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test RMSE of per-state and pooled neighborhood models for each state.

    Each state is aggregated to its moments and fitted on the executors, so the job scales with
    both the size and the number of states.
    """
    n_columns = len(SALE_COLUMNS)
    sales_df = load_complete_sales(spark, data_dir, "neighborhood")
    moments_df = materialize(
        compute_grouped_moments(sales_df, ["state_code", "is_train"], SALE_COLUMNS)
    )
    pooled_model = fit_linear(
        merge_packed_moments(moments_df.filter("is_train"), n_columns)
    )

    @F.arrow_udf("struct<local_rmse: double, pooled_rmse: double>")
    def compute_test_rmse(packed_train: pa.Array, packed_test: pa.Array) -> pa.Array:
        models = map(fit_linear, unpack_moments(packed_train, n_columns))
        test_moments = unpack_moments(packed_test, n_columns)
        local_rmse = pa.array(
            [
                score_linear(model, moments).rmse
                for model, moments in zip(models, test_moments)
            ],
            pa.float64(),
        )
        pooled_rmse = pa.array(
            [score_linear(pooled_model, moments).rmse for moments in test_moments],
            pa.float64(),
        )
        return pa.StructArray.from_arrays(
            [local_rmse, pooled_rmse], ["local_rmse", "pooled_rmse"]
        )

    return (
        moments_df.filter("state_code IS NOT NULL")
        .groupBy("state_code")
        .agg(
            F.expr("first(moments) FILTER (WHERE is_train) AS train"),
            F.expr("first(moments) FILTER (WHERE NOT is_train) AS test"),
        )
        .withColumns({"n_train": packed_count("train"), "n_test": packed_count("test")})
        .filter(f"n_train >= {MIN_LOCAL_TRAIN_ROWS} AND n_test > 0")
        .withColumn("errors", compute_test_rmse("train", "test"))
        .select("state_code", "n_train", "n_test", "errors.*")
    )


def feature_drop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-column importance for the zip model by refitting without each feature and comparing test RMSE."""
    split_moments = collect_cell_moments(
        load_complete_sales(spark, data_dir, "zip"), ["is_train"], SALE_COLUMNS
    )
    train_moments = split_moments.within(True).total()
    test_moments = split_moments.within(False).total()

    def compute_rmse_without(feature: str | None) -> float | None:
        column_indices = [
            index for index, name in enumerate(SALE_COLUMNS) if name != feature
        ]
        return score_linear(
            fit_linear(train_moments.select(column_indices)),
            test_moments.select(column_indices),
        ).rmse

    full_rmse = compute_rmse_without(None)
    rows = [
        (feature, full_rmse, compute_rmse_without(feature))
        for feature in SALE_FEATURES
        if full_rmse is not None
    ]
    metrics_df = create_small_dataframe(
        spark, rows, "feature string, full_rmse double, rmse_without double"
    )
    return metrics_df.withColumn(
        "rmse_ratio", F.try_divide("rmse_without", "full_rmse")
    )


def sample_vs_full_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neighborhood model's learning curve over nested samples of the training set."""
    smallest_sample = F.coalesce(
        *(F.when(in_sample(percent), percent) for percent in SAMPLE_PERCENTS)
    )
    sales_df = load_complete_sales(spark, data_dir, "neighborhood").withColumn(
        "smallest_sample", smallest_sample
    )
    cells = collect_cell_moments(
        sales_df, ["is_train", "smallest_sample"], SALE_COLUMNS
    )
    train_buckets = cells.within(True).by(1)
    test_moments = cells.within(False).total()

    results = []
    for n_buckets, percent in enumerate(SAMPLE_PERCENTS, 1):
        sample = train_buckets.within(*SAMPLE_PERCENTS[:n_buckets]).total()
        model = fit_linear(sample)
        test_score = score_linear(model, test_moments)
        results.append(
            (
                percent,
                sample.count,
                test_moments.count,
                score_linear(model, sample).rmse,
                test_score.rmse,
                test_score.r2,
            )
        )
    schema = "sample_percent int, n_sample bigint, n_test bigint, train_rmse double, test_rmse double, test_r2 double"
    return create_small_dataframe(spark, results, schema)


def unseen_region_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each level's linear model with folds assigned by month and by region.

    The jobs test on held-out months of regions seen in training. An ``rmse_ratio`` well above
    1 indicates that this split overestimates performance on unseen regions.
    """

    def compare_fold_schemes(level: str) -> tuple:
        folds = {
            "by_month": cross_validation(level).part(),
            "by_region": seeded_hash(["region_id"]) % N_FOLDS[level],
        }
        cells = collect_cell_moments(
            load_complete_sales(spark, data_dir, level).withColumns(folds),
            list(folds),
            SALE_COLUMNS,
        )
        return (
            level,
            cells.total().count,
            _out_of_fold_rmse(cells.by(0)),
            _out_of_fold_rmse(cells.by(1)),
        )

    schema = "geo_level string, n_rows bigint, unseen_month_rmse double, unseen_region_rmse double"
    metrics_df = create_small_dataframe(
        spark, map_concurrently(spark, compare_fold_schemes, LEVELS), schema
    )
    return metrics_df.withColumn(
        "rmse_ratio", F.try_divide("unseen_region_rmse", "unseen_month_rmse")
    )


def _out_of_fold_rmse(folds: Cells) -> float | None:
    """Return the out-of-fold RMSE over all rows, or ``None`` if there are fewer than two folds."""
    if len(folds.by_key) < 2:
        return None
    fold_sse = (
        fit_linear(folds.without(*fold).total()).mse(held_out) * held_out.count
        for fold, held_out in folds.by_key.items()
    )
    return sqrt(sum(fold_sse) / folds.total().count)
