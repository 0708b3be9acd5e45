"""Tests for gradient-boosted trees trained on packed blocks, using Spark ML as the reference."""

import gc

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from hearthcast.functions.splits import KEY_HASH, SEED
from hearthcast.models import boosted_trees
from hearthcast.models.ensembles import LEARNING_RATE, Boosting, _with_vector
from hearthcast.models.learners import fit_model, training_set
from hearthcast.models.settings import BoostingSetting
from hearthcast.operators.batches import freeze_imports
from tests.made_up import CURVE_FEATURES, make_curve_rows
from tests.support import configured
from tests.test_recovery import simulate_executor_loss

LEARNER = Boosting(CURVE_FEATURES)


@pytest.fixture(autouse=True)
def always_packed(spark):
    with configured(spark, {"spark.hearthcast.maxUnpackedRows": 0}):
        yield


def predictions(scored_df):
    return (
        scored_df.select(KEY_HASH, "prediction")
        .toArrow()
        .sort_by(KEY_HASH)["prediction"]
        .to_numpy()
    )


@pytest.mark.parametrize(
    ("n_rows", "max_depth"), [(1, 2), (20, 0), (20, 5), (900, 8), (120_000, 4)]
)
def test_trees_match_spark_ml(spark, monkeypatch, n_rows, max_depth):
    monkeypatch.setattr(boosted_trees, "MIN_TASK_ROWS", 50_000)
    with training_set(LEARNER, make_curve_rows(spark, n_rows)) as train_df:
        model = LEARNER.fit(train_df, BoostingSetting(max_depth, 3))
        estimator = GBTRegressor(
            maxDepth=max_depth, maxIter=3, stepSize=LEARNING_RATE, seed=SEED
        )
        reference_model = estimator.fit(_with_vector(train_df, model.ranges))
    test_df = make_curve_rows(spark, 2000)
    expected = predictions(
        reference_model.transform(_with_vector(test_df, model.ranges))
    )
    np.testing.assert_allclose(predictions(model.predict(test_df)), expected, rtol=1e-9)
    assert list(model.importances().values()) == pytest.approx(
        reference_model.featureImportances.toArray()
    )


def test_fit_recovers_from_losing_all_executors_before_each_tree(spark, monkeypatch):
    df = make_curve_rows(spark, 500)
    setting = BoostingSetting(2, 4)
    original_grow = boosted_trees._grow
    expected = predictions(fit_model(LEARNER, df, setting).predict(df))

    def grow_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_grow(*args)

    monkeypatch.setattr(boosted_trees, "_grow", grow_after_executor_loss)
    monkeypatch.setattr(boosted_trees, "ROUNDS_PER_CHECKPOINT", 2)
    assert (
        predictions(fit_model(LEARNER, df, setting).predict(df)).tolist()
        == expected.tolist()
    )


def test_fit_bounds_cache_size_and_unpersists_rdds(spark, monkeypatch):
    def get_cached_bytes():
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    def record_cache_size_and_grow(*args):
        cache_sizes.append(
            sum(
                size
                for rdd_id, size in get_cached_bytes().items()
                if rdd_id not in initial_rdd_ids
            )
        )
        return original_grow(*args)

    cache_sizes = []
    original_grow = boosted_trees._grow
    n_rows = 20_000
    monkeypatch.setattr(boosted_trees, "_grow", record_cache_size_and_grow)
    with training_set(LEARNER, make_curve_rows(spark, n_rows)) as train_df:
        initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
        LEARNER.fit(train_df, BoostingSetting(2, 4))
        assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
    assert 0 < max(cache_sizes) < n_rows * (len(CURVE_FEATURES) + 20)


def record_calls(monkeypatch, function_name):
    calls = []
    original = getattr(boosted_trees, function_name)

    def spy(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(boosted_trees, function_name, spy)
    return calls


def test_fit_time_includes_reused_trees(spark):
    with boosted_trees.packed_booster(
        make_curve_rows(spark, 500), CURVE_FEATURES, 500
    ) as booster:
        full_time, prefix_time, refit_time = (
            booster(BoostingSetting(1, n_rounds))[1] for n_rounds in (2, 1, 2)
        )
    assert 0 < prefix_time < full_time == refit_time


def test_tree_failure_propagates_to_all_dependent_fits(spark, monkeypatch):
    monkeypatch.setattr(boosted_trees, "_grow", lambda *_: 1 / 0)
    with boosted_trees.packed_booster(
        make_curve_rows(spark, 500), CURVE_FEATURES, 500
    ) as booster:
        for n_rounds in (1, 2):
            with pytest.raises(ZeroDivisionError):
                booster(BoostingSetting(1, n_rounds))


@pytest.mark.parametrize(
    ("n_leaves", "n_features", "n_bins"),
    [(1, 1, 2), (1, 2, 16), (3, 4, 7), (32, 13, 33)],
)
def test_histogram_sums_accumulate_by_row_then_by_block(n_leaves, n_features, n_bins):
    rng = np.random.default_rng(0)
    accumulator = boosted_trees._HistogramAccumulator(n_leaves, n_features, n_bins)
    expected = np.zeros((3, n_leaves, n_features, n_bins))
    for _ in range(3):
        bins = rng.integers(n_bins, size=(n_features, 5000), dtype=np.uint8)
        labels = rng.random(5000)
        offsets = rng.integers(n_leaves, size=5000) * n_bins
        accumulator.add(boosted_trees._Block(bins, labels), offsets)
        for hist, weights in zip(expected, (None, labels, labels * labels)):
            for feature, bin_ids in enumerate(bins):
                hist[:, feature] += np.bincount(
                    offsets + bin_ids, weights, n_leaves * n_bins
                ).reshape(n_leaves, n_bins)
    np.testing.assert_array_equal(accumulator.histograms(), expected)


@pytest.mark.parametrize(
    ("label", "n_bytes"), [(350_000.0, 4), (2.0**24 + 1, 8), (0.1, 8), (1e300, 8)]
)
def test_labels_are_downcast_only_when_lossless(label, n_bytes):
    stored = boosted_trees._downcast_if_lossless(np.array([1.0, label]))
    assert stored.tolist() == [1.0, label] and stored.itemsize == n_bytes


def test_frozen_imports_are_excluded_from_garbage_collection():
    try:
        freeze_imports()
        assert len(gc.get_objects()) < 1000
    finally:
        gc.unfreeze()
