"""Test that results are unchanged after executor loss removes all cached blocks and shuffle files."""

import pytest
from pyspark.ml.regression import RandomForestRegressor

from hearthcast.models.region_forest import growing
from hearthcast.operators import layout
from hearthcast.plans.ingest.releases import release_revisions
from hearthcast.plans.markets.areas import metro_price_position
from hearthcast.plans.markets.similarity import comparable_markets
from hearthcast.plans.modelling.forests import (
    county_forest_feature_importance,
    zip_forest_predictions,
)
from tests.support import assert_tables_equal


def simulate_executor_loss(spark):
    """Simulate losing all executors by removing cached RDD blocks and unregistering shuffle outputs."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "report", [release_revisions, metro_price_position, comparable_markets]
)
def test_range_partitioned_reports_recover_from_executor_loss(
    spark, as_if_large, odd_dir, report
):
    result = report(spark, odd_dir)
    expected = result.select("*").toArrow()
    simulate_executor_loss(spark)
    assert_tables_equal(result, expected)


@pytest.mark.parametrize(
    ("report", "owner", "step"),
    [
        (zip_forest_predictions, RandomForestRegressor, "fit"),
        (county_forest_feature_importance, growing, "_deeper"),
    ],
)
def test_forests_recover_from_executor_loss_before_each_training_step(
    spark, odd_dir, monkeypatch, report, owner, step
):
    monkeypatch.setattr(layout, "SMALL_PARTITION_ROWS", 300)
    expected = report(spark, odd_dir).toArrow()
    original = getattr(owner, step)

    def run_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original(*args)

    monkeypatch.setattr(owner, step, run_after_executor_loss)
    assert_tables_equal(report(spark, odd_dir), expected)
