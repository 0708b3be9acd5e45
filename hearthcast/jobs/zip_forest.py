"""Predict zip code sale prices with a random forest, filling missing values with zero."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthcast.functions.splits import HOLDOUT, cross_validation
from hearthcast.models.settings import ZIP_GRIDS, ForestSetting
from hearthcast.models.tuning import SUMMARY, Outcome, Variant, compare_trees
from hearthcast.operators.model_tables import (
    SALE_INPUTS,
    with_split,
    build_zero_filled_sales,
)
from hearthcast.plans.modelling.forests import ZIP_FOREST
from hearthcast.sources.console import show
from hearthcast.sources.inputs import load_for_fitting
from hearthcast.sources.tables import create_small_dataframe, tracker_paths

VARIANTS = (
    Variant("base", [ForestSetting()]),
    Variant("holdout", ZIP_GRIDS["simple"], HOLDOUT),
    Variant("cv", ZIP_GRIDS["simple"], cross_validation("zip")),
)


def model_table(tracker: DataFrame) -> DataFrame:
    """Fill missing values with zero and assign every row to the training or test set."""
    return with_split(build_zero_filled_sales(tracker), "zip")


def compare(df: DataFrame, variants: Sequence[Variant] = VARIANTS) -> list[Outcome]:
    """Tune, fit and score the variants on the output of ``model_table``."""
    return compare_trees(ZIP_FOREST, df, variants)


def run(spark: SparkSession, source: str) -> DataFrame:
    """Compare the variants on all rows of the zip tracker at ``source``; print and return the results."""
    df = model_table(load_for_fitting(spark, source, SALE_INPUTS))
    results = [
        (
            *outcome.summary(),
            *outcome.tuned("max_depth", "max_bins"),
            outcome.fit_seconds,
        )
        for outcome in compare(df)
    ]
    report = create_small_dataframe(
        spark, results, f"{SUMMARY}, max_depth int, max_bins int, fit_seconds double"
    )
    return show("Zip code sale price, random forest", report)


def job_zip_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the zip code job on a data folder."""
    return run(spark, tracker_paths(data_dir)["zip"])
