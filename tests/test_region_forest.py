"""Test the region-indicator forest against an exhaustive split search and Spark ML."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from hearthcast.functions.splits import KEY_HASH
from hearthcast.models.learners import fit_model, training_set
from hearthcast.models.region_forest import (
    RegionForest,
    growing,
    load_forest,
    save_forest,
    splitting,
    stretches,
)
from hearthcast.models.region_forest.draws import (
    bootstrap_counts,
    feature_subsets,
    is_region_split_candidate,
)
from hearthcast.models.region_forest.trees import REGION_FEATURE, to_bins
from hearthcast.models.settings import ForestSetting
from hearthcast.operators import layout
from hearthcast.plans.datasets import load_county_listings
from hearthcast.schema import LIST_FEATURES
from tests import made_up
from tests.support import configured, r2

FEATURES = ["step", "noise", "coarse", "constant"]
LEARNER = RegionForest(FEATURES)
SETTING = ForestSetting(max_depth=4, n_trees=6)


@pytest.fixture(scope="module")
def rows(spark):
    """Rows whose label is a step function of one feature plus a region effect; one region has a third of the rows."""
    rng, n = np.random.default_rng(3), 900
    region = np.where(
        rng.random(n) < 1 / 3, 0, rng.integers(len(made_up.REGION_NAMES), size=n)
    )
    features = {
        "step": rng.random(n),
        "noise": rng.random(n),
        "coarse": rng.integers(3, size=n) * 1.0,
        "constant": 1.0,
    }
    label = (
        10.0 * (features["step"] > 0.6)
        + 8 * np.sin(region * 2.0 + 1)
        + rng.normal(size=n)
    )
    pdf = pd.DataFrame(
        {
            KEY_HASH: range(n),
            **features,
            "region": [made_up.REGION_NAMES[r] for r in region],
            "label": label,
        }
    )
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


@pytest.fixture(scope="module")
def model(rows):
    """A forest fitted on eight multi-block partitions with a multi-step merge, so that regions span boundaries."""
    small_batches = configured(
        rows.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}
    )
    with pytest.MonkeyPatch.context() as patch, small_batches:
        patch.setattr(layout, "SMALL_PARTITION_ROWS", 1)
        patch.setattr(stretches, "STRETCH_ROWS", 40)
        patch.setattr(growing, "MERGE_FAN_IN", 3)
        patch.setattr(splitting, "_SUMS_MERGED_AT_ONCE", 1)
        return fit_model(LEARNER, rows, SETTING)


def predictions(model, rows):
    return model.predict(rows).orderBy(KEY_HASH).toPandas().prediction.to_numpy()


def test_every_split_matches_exhaustive_search_over_node_candidates(rows, model):
    hashed_df = rows.withColumns(
        {
            "row_hash": F.xxhash64(KEY_HASH, *LEARNER.inputs, "label"),
            **model.ranges.scaled(),
        }
    )
    pdf = (
        hashed_df.withColumn("region_hash", F.xxhash64("region"))
        .orderBy(KEY_HASH)
        .toPandas()
    )
    trees = model.trees
    bins = to_bins(pdf[FEATURES].to_numpy(), model.edges)
    label = pdf.label.to_numpy()
    region_names = pdf.region.to_numpy()
    regions = pdf.dropna(subset="region").drop_duplicates("region")

    def squared_error(weight):
        return (
            weight @ (label - np.average(label, weights=weight)) ** 2
            if weight.any()
            else 0.0
        )

    def split_error(weight, goes_right):
        return squared_error(weight * goes_right) + squared_error(weight * ~goes_right)

    forest_mean = np.zeros(len(pdf))
    for tree in range(SETTING.n_trees):
        sample_counts = bootstrap_counts(pdf.row_hash.to_numpy(), tree)
        node_ids = np.zeros(len(pdf), int)
        for depth in range(SETTING.max_depth):
            features = feature_subsets(tree, 2**depth, len(FEATURES))
            for leaf, node in enumerate(range(2**depth - 1, 2 ** (depth + 1) - 1)):
                weight, feature, cut = (
                    sample_counts * (node_ids == node),
                    trees.feature[tree, node],
                    trees.cut[tree, node],
                )
                is_candidate = is_region_split_candidate(
                    tree, 2**depth, np.array([leaf]), regions.region_hash.to_numpy()
                )
                candidate_splits = [
                    bins[:, f] > c
                    for f in features[leaf]
                    for c in range(SETTING.max_bins)
                ]
                candidate_splits += [
                    region_names == name for name in regions.region[is_candidate]
                ]
                min_error = min(
                    split_error(weight, split) for split in candidate_splits
                )
                goes_right = (
                    region_names == trees.regions[cut]
                    if feature == REGION_FEATURE
                    else bins[:, feature] > cut
                )
                assert split_error(weight, goes_right) == pytest.approx(
                    min_error, abs=1e-3
                )
                assert trees.gains()[tree, node] == pytest.approx(
                    squared_error(weight) - min_error, abs=1e-3
                )
                node_ids = np.where(
                    node_ids == node, 2 * node + 1 + goes_right, node_ids
                )
        for node in np.unique(node_ids):
            forest_mean[node_ids == node] += (
                np.average(label, weights=sample_counts * (node_ids == node))
                / SETTING.n_trees
            )
    assert (trees.feature == REGION_FEATURE).sum() > SETTING.n_trees
    assert predictions(model, rows) == pytest.approx(forest_mean)


def test_fit_is_independent_of_partitioning_and_row_order(rows, model):
    repartitioned_model = fit_model(
        LEARNER, rows.repartition(3).sortWithinPartitions("noise"), SETTING
    )
    assert predictions(repartitioned_model, rows) == pytest.approx(
        predictions(model, rows), rel=1e-10
    )


def test_bin_edges_are_the_quantiles_of_all_rows(spark):
    rng, n = np.random.default_rng(4), 60_000
    prices = np.append(rng.lognormal(12, 1, n - 2), [-1e12, 1e12])
    pdf = pd.DataFrame(
        {
            "price": prices,
            "change": rng.normal(size=n),
            "year": rng.integers(2014, 2025, n) * 1.0,
        }
    )
    df = spark.createDataFrame(
        pa.Table.from_pandas(pdf.assign(**{KEY_HASH: 0}, region="A", label=1.0))
    )
    model = fit_model(
        RegionForest(list(pdf)), df, ForestSetting(max_depth=0, n_trees=1)
    )
    for name, edges in zip(pdf, model.edges):
        low, high = model.ranges.bounds[name]
        quantiles = np.sort(pdf[name])[n // 32 - 1 : -1 : n // 32]
        assert low + edges * (high - low) == pytest.approx(
            quantiles, rel=1e-9 if name == "year" else 1e-3
        )


def test_task_emits_one_histogram_and_at_most_three_regions_per_leaf(rows, monkeypatch):
    emitted_sums = []
    original_deeper = growing._deeper

    def spy_deeper(packed_df, level, n_partitions):
        assert packed_df.count() > 5 * n_partitions
        emitted_sums.append(
            packed_df.mapInArrow(level.leaf_sums, splitting.LEAF_SUMS_SCHEMA)
            .drop("by_bin")
            .toPandas()
        )
        return original_deeper(packed_df, level, n_partitions)

    monkeypatch.setattr(growing, "_deeper", spy_deeper)
    monkeypatch.setattr(stretches, "STRETCH_ROWS", 100)
    with configured(
        rows.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}
    ):
        fit_model(LEARNER, rows, SETTING._replace(max_depth=2))
    assert all(
        sums.leaf.is_unique and sums.by_region.map(len).max() == 3
        for sums in emitted_sums
    )


def test_large_partition_is_packed_into_small_blocks_before_first_pass(
    spark, monkeypatch
):
    observed, original_roots = [], growing._roots

    def spy_roots(packed_df, *args):
        n_cached = len(
            {rdd.id() for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()}
            - initial_rdd_ids
        )
        observed.append(
            (n_cached, packed_df.agg(F.max(F.length("labels"))).first()[0] // 8)
        )
        return original_roots(packed_df, *args)

    monkeypatch.setattr(growing, "_roots", spy_roots)
    monkeypatch.setattr(layout, "SMALL_PARTITION_ROWS", 200_000)
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    large_df = spark.range(120_000).selectExpr(
        f"id AS {KEY_HASH}", "double(id % 9) AS x", "'A' AS region", "x AS label"
    )
    assert (
        fit_model(
            RegionForest(["x"]), large_df, ForestSetting(max_depth=0, n_trees=1)
        ).n_fit
        == 120_000
    )
    assert observed == [(2, 50_000)]


def test_jointly_fitted_forests_match_separate_fits(rows, model):
    subset_df = rows.where("noise < 0.5")
    with training_set(LEARNER, rows) as train:
        subset_model, empty_model, full_model = LEARNER.fit_each(
            [train.where("noise < 0.5"), train.where("false"), train], [SETTING]
        )
    assert (subset_model.n_fit, empty_model.n_fit, full_model.n_fit) == (
        subset_df.count(),
        0,
        rows.count(),
    )
    assert predictions(subset_model, rows) == pytest.approx(
        predictions(fit_model(LEARNER, subset_df, SETTING), rows), rel=1e-10
    )
    assert predictions(full_model, rows) == pytest.approx(
        predictions(model, rows), rel=1e-10
    )


def test_fit_rejects_input_without_required_layout(rows):
    with pytest.raises(PythonException, match="rows that it has arranged"):
        LEARNER.fit(rows, SETTING)


def test_samples_have_expected_distribution_and_are_uncorrelated():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, size=50_000)
    sample_counts = np.array([bootstrap_counts(hashes, tree) for tree in range(70)])
    is_candidate = np.array(
        [
            is_region_split_candidate(tree, 8, np.array([leaf]), hashes)
            for tree in range(9)
            for leaf in range(8)
        ]
    )
    assert (
        sample_counts.mean(),
        sample_counts.var(),
        is_candidate.mean(),
    ) == pytest.approx((1, 1, 1 / 3), abs=0.01)
    for samples in (sample_counts, is_candidate):
        assert np.corrcoef(samples) == pytest.approx(np.eye(len(samples)), abs=0.025)


def test_step_and_region_features_have_highest_importance(model):
    importances = model.importances()
    assert (
        sum(importances.values()) == pytest.approx(1) and importances["constant"] == 0
    )
    assert min(importances["step"], importances["region"]) > 5 * max(
        importances["noise"], importances["coarse"]
    )


def test_truncated_forest_matches_directly_fitted_smaller_forest(rows, model):
    smaller = ForestSetting(max_depth=2, n_trees=4)
    [truncated_score], [fitted_score] = model.scores(rows, [smaller]), fit_model(
        LEARNER, rows, smaller
    ).scores(rows, [smaller])
    assert truncated_score.rmse == pytest.approx(fitted_score.rmse, rel=1e-10)


def test_null_and_unseen_regions_set_no_indicator(rows, model):
    unseen_df, null_df = (
        rows.withColumn("region", F.lit(name).cast("string"))
        for name in ("Elsewhere", None)
    )
    assert (
        predictions(model, unseen_df).tolist()
        == predictions(model, null_df).tolist()
        != predictions(model, rows).tolist()
    )


def test_save_load_round_trip_preserves_predictions(spark, rows, model, tmp_path):
    save_forest(spark, model, str(tmp_path))
    assert (
        predictions(load_forest(spark, str(tmp_path)), rows).tolist()
        == predictions(model, rows).tolist()
    )


def test_fit_handles_heavily_duplicated_rows(spark):
    duplicates_df = spark.range(90_000).selectExpr(
        f"0L AS {KEY_HASH}", "double(id % 2) AS x", "'A' AS region", "x AS label"
    )
    assert (
        fit_model(
            RegionForest(["x"]), duplicates_df, ForestSetting(max_depth=1)
        ).edges.min()
        == 0
    )


def test_accuracy_matches_spark_ml_on_one_hot_vectors(spark, data_dir):
    listings = load_county_listings(spark, data_dir).withColumn(
        "name", F.concat(F.lit("_"), "region")
    )
    train = listings.where("is_train")
    test = listings.where("NOT is_train")
    stages = [
        StringIndexer(inputCol="name", outputCol="index", handleInvalid="keep"),
        OneHotEncoder(inputCol="index", outputCol="indicators"),
        VectorAssembler(inputCols=[*LIST_FEATURES, "indicators"], outputCol="features"),
        RandomForestRegressor(numTrees=60, seed=1),
    ]
    spark_ml_scored = (
        Pipeline(stages=stages)
        .fit(train)
        .transform(test)
        .select("prediction", "label")
        .toPandas()
    )
    setting = ForestSetting(n_trees=60)
    [score] = fit_model(RegionForest(LIST_FEATURES), train, setting).scores(
        test, [setting]
    )
    assert score.r2 == pytest.approx(
        r2(spark_ml_scored.prediction, spark_ml_scored.label), abs=0.02
    )
