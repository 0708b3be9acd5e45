"""Test forests and boosted trees for holdout accuracy, reproducibility and hyperparameter search results."""

import random
import time

import numpy as np
import pandas as pd
import pytest
from hearthcast.models.ensembles import LEARNING_RATE
from hearthcast.models.learners import fit_model
from hearthcast.models.settings import BoostingSetting
from hearthcast.plans.datasets import load_complete_sales
from hearthcast.plans.modelling import boosting, forests
from hearthcast.schema import SALE_PRICE, VERSION_KEY
from tests import made_up, support
from tests.support import (
    assert_tables_equal,
    load_list_price_inputs,
    load,
    r2,
    run_reports_concurrently,
)

KEY = list(VERSION_KEY)


@pytest.fixture(scope="module")
def reports(spark, data_dir):
    names = [
        *(
            f"boosting_{report}"
            for report in (
                "holdout_search",
                "cv_search",
                "predictions",
                "error_by_round",
            )
        ),
        *(f"county_forest_{report}" for report in ("cv_search", "feature_importance")),
        *(
            f"zip_forest_{report}"
            for report in ("holdout_search", "cv_search", "predictions")
        ),
    ]
    return run_reports_concurrently(spark, names, data_dir)


def marks_lowest_error_as_best(results, error_col="rmse"):
    return (
        results.is_best.tolist()
        == (results.index == results[error_col].idxmin()).tolist()
    )


def test_zip_forest_scores_all_test_rows_accurately(reports, data_dir):
    tracker = load(data_dir, "zip_tracker")
    tracker["label"] = tracker[SALE_PRICE].where(np.isfinite(tracker[SALE_PRICE]), 0)
    result = reports["zip_forest_predictions"].result()
    assert_tables_equal(
        result.drop_columns("prediction"),
        tracker[tracker.h % 100 >= 80][[*KEY, "label"]],
    )
    scored = result.to_pandas()
    assert r2(scored.prediction, scored.label) > 0.6
    assert scored.prediction.between(tracker.label.min(), tracker.label.max()).all()


@pytest.mark.parametrize(
    ("report", "level"),
    [
        (forests.zip_forest_predictions, "zip"),
        (boosting.boosting_predictions, "neighborhood"),
    ],
)
def test_predictions_are_independent_of_row_order_and_test_labels(
    spark, odd_dir, tmp_path, report, level
):
    table = f"{level}_tracker"
    rows = made_up.make_edge_case_tables()[table]
    is_test = load(odd_dir, table).h % 100 >= 80
    perturbed_rows = [
        (
            row | {SALE_PRICE: row[SALE_PRICE] * 3}
            if is_test_row and row[SALE_PRICE]
            else row
        )
        for row, is_test_row in zip(rows, is_test)
    ]
    for part in range(3):
        made_up.write_part_file(tmp_path, table, part, perturbed_rows[::-1][part::3])
    assert_tables_equal(
        report(spark, str(tmp_path)).drop("label"),
        report(spark, odd_dir).drop("label").toArrow(),
    )


def test_zip_forest_holdout_and_cv_searches(reports, data_dir):
    train = load(data_dir, "zip_tracker").query("h % 100 < 80")
    holdout_results = reports["zip_forest_holdout_search"].result().to_pandas()
    assert set(
        zip(holdout_results.n_fit + holdout_results.n_valid, holdout_results.n_valid)
    ) == {(len(train), (train.h // 100 % 5 == 0).sum())}
    assert (
        holdout_results.query("max_depth == 3 and max_bins == 10").rmse.nunique() == 1
        and holdout_results.rmse.nunique() == 7
    )
    assert (
        all(
            marks_lowest_error_as_best(grid)
            for _, grid in holdout_results.groupby("grid")
        )
        and holdout_results.r2.min() > 0.35
    )

    cv_results = reports["zip_forest_cv_search"].result().to_pandas()
    assert cv_results.n_train.tolist() == [len(train)] * 4
    assert (
        marks_lowest_error_as_best(cv_results, "mean_rmse")
        and cv_results.mean_r2.min() > 0.35
    )


def test_imputing_missing_prices_as_zero_causes_negative_bias(spark, tmp_path):
    rng = random.Random(0)
    valid_rows = [
        made_up.make_market_row(rng, region_id, month)
        for region_id in range(40)
        for month in range(30)
    ]
    missing_value_overrides = [{SALE_PRICE: None}, {"median_dom": float("nan")}, {}, {}]
    input_dir = made_up.write_tables(
        tmp_path,
        zip_tracker=[row | rng.choice(missing_value_overrides) for row in valid_rows],
    )
    results = (
        forests.zip_forest_null_policies(spark, input_dir)
        .toPandas()
        .set_index("policy")
    )

    train = load(input_dir, "zip_tracker").query("h % 100 < 80")
    complete = support.complete_sales(input_dir, "zip")
    expected_n_train = {
        "skip": complete.is_train.sum(),
        "fill_features": train[SALE_PRICE].count(),
        "fill_all": len(train),
    }
    assert results.n_train.to_dict() == expected_n_train and set(results.n_test) == {
        (~complete.is_train).sum()
    }
    relative_bias = (results.bias / complete.label.mean()).to_dict()
    assert relative_bias == pytest.approx(
        {"skip": 0, "fill_features": 0, "fill_all": -0.25}, abs=0.1
    )


def test_county_predictions_are_accurate_and_written(spark, data_dir, tmp_path):
    scored = forests.county_forest_predictions(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    test_labels = load_list_price_inputs(data_dir).query("not is_train").label.dropna()
    for target, labels, inverse_transform in (
        ("raw", test_labels, np.asarray),
        ("log", np.log1p(test_labels[test_labels > -1]), np.expm1),
    ):
        target_scored = scored[scored.target == target]
        assert sorted(target_scored.label) == pytest.approx(sorted(labels))
        assert r2(target_scored.prediction, target_scored.label) > 0.25
        assert target_scored.price_prediction.tolist() == pytest.approx(
            inverse_transform(target_scored.prediction).tolist()
        )
        written_df = spark.read.csv(
            f"{tmp_path}/county_rf_{target}_target_predictions",
            header=True,
            inferSchema=True,
        )
        assert_tables_equal(written_df, target_scored[["label", "prediction"]])


def test_county_cv_search(reports, data_dir):
    results = reports["county_forest_cv_search"].result().to_pandas()
    assert list(zip(results.max_depth, results.n_trees)) == [
        (depth, n) for depth in (4, 6, 8) for n in (30, 50, 70)
    ]
    assert set(results.n_train) == {
        len(load_list_price_inputs(data_dir).query("is_train and label > -1"))
    }
    assert (
        results.mean_rmse.nunique() == 9
        and marks_lowest_error_as_best(results, "mean_rmse")
        and results.mean_r2.min() > 0.25
    )


def test_county_holdout_search_on_edge_cases(spark, odd_dir):
    results = forests.county_forest_holdout_search(spark, odd_dir).toPandas()
    for target, label_filter in (("raw", "label == label"), ("log", "label > -1")):
        target_results = results[results.target == target]
        train = load_list_price_inputs(odd_dir).query(f"is_train and {label_filter}")
        assert set(
            zip(target_results.n_fit + target_results.n_valid, target_results.n_valid)
        ) == {(len(train), (train.h // 100 % 5 == 0).sum())}
        assert target_results.rmse.nunique() == 9 and marks_lowest_error_as_best(
            target_results
        )


def test_county_importances_favor_prices_per_square_foot(reports):
    importances = reports["county_forest_feature_importance"].result().to_pandas()
    assert set(importances.feature) == {
        *support.LIST_FEATURE_COLUMNS,
        "region",
    } and importances.importance.sum() == pytest.approx(1)
    assert importances.feature[0] in ("median_list_ppsf", "median_ppsf")


def test_saved_model_scores_each_release_once(spark, data_dir, tmp_path):
    known_regions = set(
        load_list_price_inputs(data_dir).dropna(subset=["label", "region"]).region
    )
    releases = load_list_price_inputs(data_dir, "county_releases").drop_duplicates(KEY)
    expected = releases[KEY].assign(
        region_known=releases.region.isin(known_regions), label=releases.label
    )
    result = forests.saved_model_scoring(spark, data_dir, str(tmp_path))
    assert_tables_equal(result.drop("prediction"), expected)
    assert not expected.region_known.all()
    scored = spark.read.parquet(f"{tmp_path}/scored").toPandas().dropna()
    assert r2(scored.prediction, scored.label) > 0.25


def test_final_boosting_round_rmse_matches_prediction_rmse(reports, data_dir):
    scored = reports["boosting_predictions"].result().to_pandas()
    assert (
        (scored.prediction - scored.label).abs() <= 0.15 * scored.label
    ).mean() > 0.5
    curve = reports["boosting_error_by_round"].result().to_pandas()
    train = support.complete_sales(data_dir, "neighborhood").query("is_train")
    assert curve.round_no.tolist() == list(range(1, 21))
    assert set(zip(curve.n_train, curve.n_test)) == {(len(train), len(scored))}
    assert (
        curve.train_rmse.is_monotonic_decreasing
        and curve.train_rmse.iloc[-1] < train.label.std() / 2
    )
    assert curve.test_rmse.iloc[-1] == pytest.approx(
        support.rmse(scored.prediction, scored.label)
    )


def test_importances_favor_prices_and_are_zero_for_constant_feature(spark, odd_dir):
    importances = (
        boosting.boosting_feature_importance(spark, odd_dir)
        .toPandas()
        .set_index("feature")
    )
    assert (
        importances.place.tolist() == list(range(1, 14))
        and importances.importance.is_monotonic_decreasing
    )
    assert (
        importances.importance.sum() == pytest.approx(1)
        and importances.importance["off_market_in_two_weeks"] == 0
    )
    assert importances.index[0] in ("median_list_price", "median_ppsf")


def test_split_gains_match_importances_and_training_error_reduction(
    spark, small_dir, tmp_path
):
    train = load_complete_sales(spark, small_dir, "neighborhood")
    setting = BoostingSetting(max_depth=3, n_rounds=4)
    model = fit_model(boosting.NEIGHBORHOOD_BOOSTING, train, setting)
    model.ensemble.save(f"{tmp_path}/model")
    nodes = (
        spark.read.parquet(f"{tmp_path}/model/data")
        .select("treeID", "nodeData.*")
        .where("leftChild >= 0")
    )
    splits = nodes.selectExpr(
        "treeID", "split.featureIndex AS feature", "gain * rawCount AS gain"
    ).toPandas()
    normalized_gains = (
        np.bincount(splits.feature, splits.gain, len(support.SALE_FEATURE_COLUMNS))
        / splits.gain.sum()
    )
    assert list(model.importances().values()) == pytest.approx(normalized_gains)

    [score], labels = model.scores(train, [setting]), train.toPandas().label
    error_reduction = splits.gain @ np.where(
        splits.treeID == 0, 1, LEARNING_RATE * (1 - LEARNING_RATE)
    )
    assert error_reduction == pytest.approx(
        len(labels) * (labels.var(ddof=0) - score.rmse**2)
    )


def test_price_response_computes_partial_dependence_at_feature_deciles(
    spark, odd_dir, monkeypatch
):
    class StubModel:
        def predict(self, df):
            return df.selectExpr("*", "median_dom * homes_sold AS prediction")

    monkeypatch.setattr(boosting, "fit_model", lambda *_: StubModel())
    sales = support.complete_sales(odd_dir, "neighborhood")
    train = sales[sales.is_train]
    test = sales[~sales.is_train]
    expected = []
    for feature in support.SALE_FEATURE_COLUMNS:
        for decile in range(1, 10):
            value = float(sorted(train[feature])[-(-len(train) * decile // 10) - 1])
            mean_prediction = (
                test.assign(**{feature: value}).eval("median_dom * homes_sold").mean()
            )
            expected.append((feature, decile, value, len(test), mean_prediction))
    result = boosting.boosting_price_response(spark, odd_dir)
    assert_tables_equal(result, pd.DataFrame(expected, columns=result.columns))


def test_boosting_cv_and_holdout_searches(reports, data_dir):
    train = support.complete_sales(data_dir, "neighborhood").query("is_train")
    cv_results = reports["boosting_cv_search"].result().to_pandas()
    assert (
        cv_results.n_valid.tolist()
        == (train.h // 500 % 3).value_counts().sort_index().tolist() * 4
    )
    assert set(cv_results.n_fit + cv_results.n_valid) == {len(train)}
    results_by_setting = cv_results.groupby(
        ["max_depth", "n_rounds"], as_index=False
    ).agg({"rmse": "mean", "is_best": "all"})
    assert (
        marks_lowest_error_as_best(results_by_setting) and cv_results.is_best.sum() == 3
    )

    holdout_results = reports["boosting_holdout_search"].result().to_pandas()
    assert len(holdout_results) == 8 and holdout_results.rmse.nunique() == 7
    assert all(
        marks_lowest_error_as_best(grid) for _, grid in holdout_results.groupby("grid")
    )
