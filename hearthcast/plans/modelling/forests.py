"""Random forests for zip sale prices and county list prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.splits import HOLDOUT, cross_validation
from hearthcast.functions.statistics import error_metrics
from hearthcast.functions.values import all_finite
from hearthcast.models.ensembles import Forest
from hearthcast.models.learners import fit_model, importance_table
from hearthcast.models.region_forest import RegionForest, load_forest, save_forest
from hearthcast.models.settings import COUNTY_GRID, ZIP_GRIDS, ForestSetting
from hearthcast.models.tuning import search_rows
from hearthcast.operators.encoding import build_region_dictionary
from hearthcast.operators.lookups import join_lookup
from hearthcast.operators.model_tables import (
    LOG_TARGET,
    NULL_POLICIES,
    TARGETS,
    TargetTransform,
    build_complete_sales,
    build_list_price_inputs,
    transform_label,
    with_split,
    build_zero_filled_sales,
)
from hearthcast.operators.versions import deduplicate_versions
from hearthcast.plans.datasets import load_county_listings, load_filled_zip_sales
from hearthcast.plans.modelling.search_tables import (
    build_fold_summary,
    build_grid_comparison,
)
from hearthcast.schema import LIST_FEATURES, SALE_FEATURES, VERSION_KEY
from hearthcast.sources.csv_files import folder_name, write_csv
from hearthcast.sources.folders import materialize, resolve_output_folder
from hearthcast.sources.tables import (
    read_releases,
    read_tracker,
    union,
    with_level,
    write_table,
)
from hearthcast.threads import map_concurrently

ZIP_FOREST = Forest(SALE_FEATURES)
COUNTY_FOREST = RegionForest(LIST_FEATURES)


def zip_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sale prices for the zip test set with the untuned forest."""
    sales_df = load_filled_zip_sales(spark, data_dir)
    model = fit_model(ZIP_FOREST, sales_df.filter("is_train"), ForestSetting())
    return model.predict(sales_df.filter("NOT is_train")).select(
        *VERSION_KEY, "label", "prediction"
    )


def zip_forest_holdout_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the simple and extended zip grids on the holdout set, fitting their shared setting only once."""
    settings = [setting for grid in ZIP_GRIDS.values() for setting in grid]
    search = search_rows(
        ZIP_FOREST,
        load_filled_zip_sales(spark, data_dir).filter("is_train"),
        settings,
        HOLDOUT,
    )
    return build_grid_comparison(spark, search, ZIP_GRIDS, ["max_depth", "max_bins"])


def zip_forest_cv_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the simple zip grid with three-fold cross-validation."""
    train_df = load_filled_zip_sales(spark, data_dir).filter("is_train")
    search = search_rows(
        ZIP_FOREST, train_df, ZIP_GRIDS["simple"], cross_validation("zip")
    )
    return build_fold_summary(
        spark, search, ZIP_GRIDS["simple"], ["max_depth", "max_bins"]
    )


def zip_forest_null_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the untuned zip forest under each missing-value policy and evaluate on the same complete-case test set.

    The zip job trains on missing prices imputed as 0. ``bias`` measures the resulting underprediction.
    """
    tracker_df = with_split(read_tracker(spark, data_dir, "zip"), "zip")
    test_df = build_complete_sales(tracker_df).filter("NOT is_train")

    def evaluate_policy(policy: str) -> DataFrame:
        train_df = build_zero_filled_sales(
            tracker_df.filter(all_finite(*NULL_POLICIES[policy]))
        ).filter("is_train")
        model = fit_model(ZIP_FOREST, train_df, ForestSetting())
        metrics_df = (
            model.predict(test_df)
            .agg(*error_metrics())
            .withColumnRenamed("n_rows", "n_test")
        )
        return metrics_df.select(
            F.lit(policy).alias("policy"),
            F.lit(model.n_fit).cast("bigint").alias("n_train"),
            "*",
        )

    return union(map_concurrently(spark, evaluate_policy, NULL_POLICIES))


def county_forest_holdout_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the county grid on the holdout set for both raw and log list prices."""

    def run_grid_search(target: TargetTransform) -> DataFrame:
        search = search_rows(
            COUNTY_FOREST,
            _load_county_train(spark, data_dir, target),
            COUNTY_GRID,
            HOLDOUT,
        )
        return build_grid_comparison(
            spark, search, {target.name: COUNTY_GRID}, ["max_depth", "n_trees"]
        )

    return union(map_concurrently(spark, run_grid_search, TARGETS)).withColumnRenamed(
        "grid", "target"
    )


def county_forest_cv_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the county grid for the log list price with three-fold cross-validation."""
    search = search_rows(
        COUNTY_FOREST,
        _load_county_train(spark, data_dir, LOG_TARGET),
        COUNTY_GRID,
        cross_validation("county"),
    )
    return build_fold_summary(spark, search, COUNTY_GRID, ["max_depth", "n_trees"])


def county_forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the untuned log list price forest's features by importance, treating all region indicators as one."""
    model = fit_model(
        COUNTY_FOREST, _load_county_train(spark, data_dir, LOG_TARGET), ForestSetting()
    )
    return importance_table(spark, COUNTY_FOREST, model)


def write_county_predictions(predictions: DataFrame, output_dir: str, tag: str) -> str:
    """Write ``label`` and ``prediction`` as CSV to the folder named after the run's tag."""
    return write_csv(
        predictions.select("label", "prediction"),
        output_dir,
        f"county_rf_{folder_name(tag)}_predictions",
    )


def county_forest_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict on the county test set with the untuned raw and log forests, and write one CSV folder for each."""
    folder = resolve_output_folder(spark, output_dir, "county_forest_predictions")

    def predict_and_write(target: TargetTransform) -> DataFrame:
        listings_df = transform_label(load_county_listings(spark, data_dir), target)
        model = fit_model(
            COUNTY_FOREST, listings_df.filter("is_train"), ForestSetting()
        )
        test_df = listings_df.filter("NOT is_train")
        predictions = materialize(
            model.predict(test_df).select(*VERSION_KEY, "label", "prediction")
        )
        write_county_predictions(predictions, folder, target.tag)
        price_prediction = target.to_price(F.col("prediction")).alias(
            "price_prediction"
        )
        return predictions.select(
            F.lit(target.name).alias("target"), "*", price_prediction
        )

    return union(map_concurrently(spark, predict_and_write, TARGETS))


def save_county_model(listings_df: DataFrame, model_dir: str) -> None:
    """Fit the untuned forest on all rows and save it with its feature scaling and region dictionary."""
    write_table(
        build_region_dictionary(with_level(listings_df, "county")), model_dir, "regions"
    )
    save_forest(
        listings_df.sparkSession,
        fit_model(COUNTY_FOREST, listings_df, ForestSetting()),
        model_dir,
    )


def score_with_saved_model(tracker_df: DataFrame, model_dir: str) -> DataFrame:
    """Predict the list price of each deduplicated row and flag whether its region name was seen in training."""
    spark = tracker_df.sparkSession
    model = load_forest(spark, model_dir)
    inputs_df = deduplicate_versions(
        build_list_price_inputs(tracker_df).select(
            *VERSION_KEY, *COUNTY_FOREST.inputs, "label"
        )
    )
    regions_df = spark.read.parquet(f"{model_dir}/regions").select(
        "region", "region_index"
    )
    scored_df = model.predict(join_lookup(inputs_df, regions_df, ["region"]))
    return scored_df.selectExpr(
        *VERSION_KEY, "region_index IS NOT NULL AS region_known", "label", "prediction"
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a forest fitted on the county history, reload it and write its predictions for the releases."""
    folder = resolve_output_folder(spark, output_dir, "saved_model_scoring")
    save_county_model(load_county_listings(spark, data_dir), f"{folder}/model")
    return write_table(
        score_with_saved_model(read_releases(spark, data_dir), f"{folder}/model"),
        folder,
        "scored",
    )


def _load_county_train(
    spark: SparkSession, data_dir: str, target: TargetTransform
) -> DataFrame:
    return transform_label(load_county_listings(spark, data_dir), target).filter(
        "is_train"
    )
