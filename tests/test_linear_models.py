"""Test linear reports against row-level least squares, and the solver against Spark ML."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from hearthcast.models import linear
from hearthcast.models.linear import LinearModel, fit_linear, objective, score_linear
from hearthcast.models.settings import STATE_GRID, Penalty
from hearthcast.operators.moments import Moments
from hearthcast.plans.modelling import errors, forecasts, linear_fits, linear_studies
from hearthcast.schema import LEVELS, SALE_PRICE, SERIES_KEY, VERSION_KEY
from tests.support import (
    LIST_FEATURE_COLUMNS,
    SALE_FEATURE_COLUMNS,
    LeastSquares,
    assert_tables_equal,
    complete_sales,
    load_list_price_inputs,
    load,
    newest,
    r2,
    rmse,
    seeded_hash,
)

KEY_COLUMNS = list(VERSION_KEY)
LOOSE_TOLERANCE = {"rel": 1e-7, "abs": 1e-6}


def split(rows):
    return rows[rows.is_train], rows[~rows.is_train]


def load_log_sales(data_dir):
    rows = complete_sales(data_dir, "state").query("label > -1")
    return rows.assign(label=np.log1p(rows.label))


def penalized_rmse(train, validation, penalty):
    model = fit_linear(
        Moments.of(train[[*SALE_FEATURE_COLUMNS, "label"]].to_numpy(float)), penalty
    )
    return rmse(
        validation[SALE_FEATURE_COLUMNS].to_numpy(float) @ model.coefficients
        + model.intercept,
        validation.label,
    )


@pytest.mark.parametrize(
    "penalty", [Penalty(), Penalty(0.3, 0.0), Penalty(0.01, 0.5), Penalty(0.1, 1.0)]
)
def test_solver_matches_spark_ml(spark, data_dir, penalty):
    rows = load_log_sales(data_dir)[[*SALE_FEATURE_COLUMNS, "label"]]
    assembled = VectorAssembler(
        inputCols=SALE_FEATURE_COLUMNS, outputCol="features"
    ).transform(spark.createDataFrame(rows))
    estimator = LinearRegression(
        regParam=penalty.reg_param,
        elasticNetParam=penalty.elastic_net,
        tol=1e-14,
        maxIter=5000,
    )
    spark_model = estimator.fit(assembled)
    moments = Moments.of(rows.to_numpy(float))
    actual = fit_linear(moments, penalty)
    expected = LinearModel(spark_model.intercept, spark_model.coefficients.toArray())
    assert objective(actual, moments, penalty) <= objective(
        expected, moments, penalty
    ) * (1 + 1e-12)
    assert actual.coefficients == pytest.approx(
        expected.coefficients, rel=1e-3, abs=1e-9
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(2, 40),
    st.sampled_from(STATE_GRID),
    st.sampled_from([1.0, 1e5]),
)
def test_solver_meets_optimality_conditions_on_small_collinear_samples(
    seed, n_rows, penalty, label_scale
):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n_rows, 5))
    features = np.column_stack(
        [base, base[:, 0], base[:, 1] + 1e-3 * base[:, 2], base[:, 3] - base[:, 4]]
    )
    label = label_scale * (base @ rng.normal(size=5) + rng.normal(size=n_rows))
    model = fit_linear(Moments.of(np.column_stack([features, label])), penalty)

    scaled_coefs = model.coefficients * features.std(axis=0)
    residuals = label - features @ model.coefficients - model.intercept
    l2_gradient = (
        penalty.reg_param * (1 - penalty.elastic_net) * scaled_coefs / label.std()
    )
    neg_gradient = residuals @ features / n_rows / features.std(axis=0) - l2_gradient
    l1_weight = penalty.reg_param * penalty.elastic_net
    tolerance = 1e-8 * label.std()
    assert abs(residuals.mean()) <= tolerance
    assert np.all(
        np.where(
            scaled_coefs == 0,
            np.abs(neg_gradient) - l1_weight,
            np.abs(neg_gradient - l1_weight * np.sign(scaled_coefs)),
        )
        <= tolerance
    )


def test_exact_fit_has_zero_rmse_and_constant_feature_has_zero_coefficient():
    x = np.arange(20.0)
    moments = Moments.of(np.column_stack([x, np.full(20, 0.1), 3 * x + 1]))
    model = fit_linear(moments)
    assert (model.intercept, *model.coefficients) == (
        pytest.approx(1),
        pytest.approx(3),
        0,
    )
    assert score_linear(model, moments).rmse == pytest.approx(0, abs=1e-12)


def test_constant_label_gives_intercept_only_model_and_undefined_r2():
    moments = Moments.of(np.column_stack([np.arange(7.0), np.full(7, 0.1)]))
    model = fit_linear(moments, Penalty(0.1, 0.5))
    assert (model.intercept, *model.coefficients) == (pytest.approx(0.1), 0)
    assert score_linear(model, moments).r2 is None


def test_coefficients(spark, any_dir):
    train, _ = split(complete_sales(any_dir, "state"))
    model = LeastSquares(train, SALE_FEATURE_COLUMNS)
    low = train[SALE_FEATURE_COLUMNS].min().to_numpy()
    high = train[SALE_FEATURE_COLUMNS].max().to_numpy()
    expected = {
        "term": ["intercept", *SALE_FEATURE_COLUMNS],
        "coefficient": [model.intercept, *model.coefficients],
        "scaled_coefficient": [
            model.intercept + low @ model.coefficients,
            *(model.coefficients * (high - low)),
        ],
        "n_train": len(train),
    }
    assert_tables_equal(
        linear_fits.linear_coefficients(spark, any_dir),
        pd.DataFrame(expected),
        **LOOSE_TOLERANCE,
    )


def test_predictions(spark, any_dir):
    train, test = split(complete_sales(any_dir, "state"))
    expected = test[[*KEY_COLUMNS, "label"]].assign(
        prediction=LeastSquares(train, SALE_FEATURE_COLUMNS).predict(test)
    )
    assert_tables_equal(
        linear_fits.linear_predictions(spark, any_dir), expected, **LOOSE_TOLERANCE
    )


def test_elastic_net_metrics_match_reported_coefficients(spark, any_dir):
    rows = load_log_sales(any_dir)
    fits = linear_fits.elastic_net_fits(spark, any_dir).toPandas()
    assert list(zip(fits.grid_no, fits.reg_param, fits.elastic_net))[4:6] == [
        (5, 0.001, 1.0),
        (6, 0.01, 0.0),
    ]
    for fit in fits.itertuples():
        error = rmse(
            rows[SALE_FEATURE_COLUMNS].to_numpy(float) @ fit.coefficients
            + fit.intercept,
            rows.label,
        )
        scaled_coefs = (
            fit.coefficients * rows[SALE_FEATURE_COLUMNS].std(ddof=0).to_numpy()
        )
        penalty = np.sum(
            fit.elastic_net * np.abs(scaled_coefs)
            + (1 - fit.elastic_net) * scaled_coefs**2 / (2 * rows.label.std(ddof=0))
        )
        assert (fit.rmse, fit.objective) == pytest.approx(
            (error, error**2 / 2 + fit.reg_param * penalty)
        )
        assert fit.n_nonzero == np.count_nonzero(fit.coefficients)
    assert fits.groupby("elastic_net").objective.is_monotonic_increasing.all()


def test_holdout_search(spark, any_dir):
    train, _ = split(load_log_sales(any_dir))
    is_holdout = train.h // 100 % 5 == 0
    expected = pd.DataFrame(STATE_GRID).assign(
        n_fit=(~is_holdout).sum(), n_valid=is_holdout.sum()
    )
    expected.insert(0, "grid_no", range(1, 26))
    expected["valid_rmse"] = [
        penalized_rmse(train[~is_holdout], train[is_holdout], penalty)
        for penalty in STATE_GRID
    ]
    expected["is_best"] = expected.index == expected.valid_rmse.idxmin()
    assert_tables_equal(
        linear_fits.linear_holdout_search(spark, any_dir), expected, **LOOSE_TOLERANCE
    )


def test_cv_search(spark, any_dir):
    train, _ = split(load_log_sales(any_dir))
    fold = train.h // 500 % 5
    scores = np.array(
        [
            [penalized_rmse(train[fold != k], train[fold == k], p) for k in range(5)]
            for p in STATE_GRID
        ]
    )
    expected = pd.DataFrame(STATE_GRID).assign(
        mean_rmse=scores.mean(axis=1), stddev_rmse=scores.std(axis=1)
    )
    expected.insert(0, "grid_no", range(1, 26))
    expected["is_best"] = expected.index == expected.mean_rmse.idxmin()
    assert_tables_equal(
        linear_fits.linear_cv_search(spark, any_dir), expected, **LOOSE_TOLERANCE
    )


def test_raw_vs_log_target(spark, any_dir):
    train, test = split(load_list_price_inputs(any_dir).query("label > -1"))
    rows = []
    for target, transform, inverse in (
        ("raw", np.asarray, np.asarray),
        ("log", np.log1p, np.expm1),
    ):
        predictions = LeastSquares(
            train.assign(label=transform(train.label)), LIST_FEATURE_COLUMNS
        ).predict(test)
        target_pair = (predictions, transform(test.label))
        price_pair = (inverse(predictions), test.label)
        rows.append(
            (
                target,
                len(train),
                len(test),
                rmse(*target_pair),
                r2(*target_pair),
                rmse(*price_pair),
                r2(*price_pair),
            )
        )
    result = linear_studies.raw_vs_log_linear(spark, any_dir)
    assert_tables_equal(
        result, pd.DataFrame(rows, columns=result.columns), **LOOSE_TOLERANCE
    )


def test_region_effects_match_one_hot_encoded_fit(spark, any_dir):
    rows = load_list_price_inputs(any_dir).query("label > -1")
    label = np.log1p(rows.label)
    indicators = pd.get_dummies(rows.region_id, dtype=float)
    design = np.column_stack(
        [
            indicators,
            (rows[LIST_FEATURE_COLUMNS] - rows[LIST_FEATURE_COLUMNS].mean())
            / rows[LIST_FEATURE_COLUMNS].std(),
        ]
    )
    solution = np.linalg.lstsq(design, label)[0]
    intercepts = solution[: indicators.shape[1]]
    regions = label.groupby(rows.region_id)
    expected = {
        "n_rows": regions.size(),
        "mean_label": regions.mean(),
        "effect": intercepts - np.average(intercepts, weights=regions.size()),
        "rmse": ((design @ solution - label) ** 2).groupby(rows.region_id).mean()
        ** 0.5,
    }
    assert_tables_equal(
        linear_studies.region_effects_linear(spark, any_dir),
        pd.DataFrame(expected).reset_index(),
        **LOOSE_TOLERANCE,
    )


def test_per_state_models(spark, any_dir):
    train, test = split(complete_sales(any_dir, "neighborhood"))
    pooled = LeastSquares(train, SALE_FEATURE_COLUMNS)
    rows = [
        (
            state,
            len(state_train),
            len(state_test),
            LeastSquares(state_train, SALE_FEATURE_COLUMNS).rmse(state_test),
            pooled.rmse(state_test),
        )
        for state, state_test in test.groupby("state_code")
        if len(state_train := train[train.state_code == state]) >= 30
    ]
    result = linear_studies.per_state_linear(spark, any_dir)
    assert_tables_equal(
        result, pd.DataFrame(rows, columns=result.columns), **LOOSE_TOLERANCE
    )


def test_feature_drop_importance(spark, any_dir):
    train, test = split(complete_sales(any_dir, "zip"))
    rmse_without = np.array(
        [
            LeastSquares(train, [f for f in SALE_FEATURE_COLUMNS if f != dropped]).rmse(
                test
            )
            for dropped in SALE_FEATURE_COLUMNS
        ]
    )
    full_rmse = LeastSquares(train, SALE_FEATURE_COLUMNS).rmse(test)
    expected = pd.DataFrame(
        {
            "feature": SALE_FEATURE_COLUMNS,
            "full_rmse": full_rmse,
            "rmse_without": rmse_without,
            "rmse_ratio": rmse_without / full_rmse,
        }
    )
    assert_tables_equal(
        linear_studies.feature_drop_importance(spark, any_dir),
        expected,
        **LOOSE_TOLERANCE,
    )


def test_sample_vs_full_fit(spark, any_dir):
    train, test = split(complete_sales(any_dir, "neighborhood"))
    rows = []
    for percent in (5, 15, 50, 100):
        model = LeastSquares(
            sample := train[train.h // 7500 % 100 < percent], SALE_FEATURE_COLUMNS
        )
        test_metrics = model.rmse(test), r2(model.predict(test), test.label)
        rows.append(
            (percent, len(sample), len(test), model.rmse(sample), *test_metrics)
        )
    result = linear_studies.sample_vs_full_fit(spark, any_dir)
    assert_tables_equal(
        result, pd.DataFrame(rows, columns=result.columns), **LOOSE_TOLERANCE
    )


def test_errors_on_unseen_regions(spark, any_dir):
    def out_of_fold_rmse(sales, fold):
        fold_sse = (
            LeastSquares(sales[fold != k], SALE_FEATURE_COLUMNS).rmse(holdout) ** 2
            * len(holdout)
            for k, holdout in sales.groupby(fold)
        )
        return (sum(fold_sse) / len(sales)) ** 0.5

    rows = []
    for level in LEVELS:
        sales, n_folds = complete_sales(any_dir, level), 5 if level == "state" else 3
        by_month = out_of_fold_rmse(sales, sales.h // 500 % n_folds)
        by_region = out_of_fold_rmse(sales, sales.region_id.map(seeded_hash) % n_folds)
        rows.append((level, len(sales), by_month, by_region, by_region / by_month))
    result = linear_studies.unseen_region_errors(spark, any_dir)
    assert_tables_equal(
        result, pd.DataFrame(rows, columns=result.columns), **LOOSE_TOLERANCE
    )


def predict_neighborhood_prices(data_dir):
    train, test = split(complete_sales(data_dir, "neighborhood"))
    return test.assign(
        prediction=LeastSquares(train, SALE_FEATURE_COLUMNS).predict(test)
    )


def test_errors_by_segment(spark, any_dir):
    scored = predict_neighborhood_prices(any_dir)
    scored = scored.assign(
        year=[str(month.year) for month in scored.period_begin], all=None
    )
    rows = []
    for dimension in ("state_code", "property_type", "year", "all"):
        for _, segment in scored.groupby(dimension, dropna=False):
            error = segment.prediction - segment.label
            pair = (segment.prediction, segment.label)
            metrics = rmse(*pair), error.abs().mean(), error.mean(), r2(*pair)
            rows.append((dimension, segment[dimension].iloc[0], len(segment), *metrics))
    result = errors.errors_by_segment(spark, any_dir)
    assert_tables_equal(
        result, pd.DataFrame(rows, columns=result.columns), **LOOSE_TOLERANCE
    )


def test_largest_misses(spark, any_dir):
    scored = (
        predict_neighborhood_prices(any_dir)
        .dropna(subset="state_code")
        .drop_duplicates(KEY_COLUMNS)
    )
    ordered = scored.assign(
        closeness=-(scored.label - scored.prediction).abs()
    ).sort_values(["closeness", *KEY_COLUMNS])
    ranked = ordered.assign(place=ordered.groupby("state_code").cumcount() + 1).query(
        "place <= 10"
    )
    result = errors.largest_misses(spark, any_dir)
    assert_tables_equal(result, ranked[result.columns], **LOOSE_TOLERANCE)


def test_prediction_intervals(spark, any_dir):
    train, test = split(complete_sales(any_dir, "zip"))
    is_holdout = train.h // 100 % 5 == 0
    model = LeastSquares(train[~is_holdout], SALE_FEATURE_COLUMNS)
    half_widths = {}
    for property_type, calibration in train[is_holdout].groupby("property_type"):
        abs_errors = np.sort(np.abs(model.predict(calibration) - calibration.label))
        k = -(-9 * (len(calibration) + 1) // 10)
        half_widths[property_type] = (
            abs_errors[k - 1] if k <= len(calibration) else np.nan
        )
    expected = test[[*KEY_COLUMNS, "label"]].assign(
        prediction=model.predict(test), half_width=test.property_type.map(half_widths)
    )
    is_covered = (expected.label - expected.prediction).abs() <= expected.half_width
    expected["covered"] = is_covered.astype("boolean").mask(expected.half_width.isna())
    assert_tables_equal(
        errors.prediction_intervals(spark, any_dir), expected, **LOOSE_TOLERANCE
    )


def test_backtest(spark, any_dir):
    sales = complete_sales(any_dir, "zip")
    years = pd.to_datetime(sales.period_begin).dt.year
    rows = []
    for year, test in sales.groupby(years):
        if len(train := sales[years < year]) >= 50:
            model = LeastSquares(train, SALE_FEATURE_COLUMNS)
            predictions = model.predict(test)
            metrics = (
                model.rmse(train),
                model.rmse(test),
                (predictions - test.label).mean(),
                r2(predictions, test.label),
            )
            rows.append((year, len(train), len(test), *metrics))
    result = errors.yearly_backtest(spark, any_dir)
    assert_tables_equal(
        result, pd.DataFrame(rows, columns=result.columns), **LOOSE_TOLERANCE
    )


def test_next_month_forecast(spark, any_dir, tmp_path):
    rows = newest(load(any_dir, "zip_tracker"))
    feature_columns = [*SALE_FEATURE_COLUMNS, SALE_PRICE]
    next_months = [
        date(day.year + day.month // 12, day.month % 12 + 1, 1)
        for day in rows.period_begin
    ]
    complete = rows.assign(forecast_month=next_months)[
        np.isfinite(rows[feature_columns]).all(axis=1)
    ]
    priced = rows[np.isfinite(rows[SALE_PRICE])]
    labels = priced.rename(
        columns={"period_begin": "forecast_month", SALE_PRICE: "label"}
    )
    model = LeastSquares(
        complete.merge(labels[[*SERIES_KEY, "forecast_month", "label"]]),
        feature_columns,
    )
    latest = complete.sort_values("period_begin").drop_duplicates(
        list(SERIES_KEY), keep="last"
    )
    expected = latest[[*SERIES_KEY, "forecast_month"]].assign(
        last_price=latest[SALE_PRICE], forecast=model.predict(latest)
    )
    assert_tables_equal(
        forecasts.next_month_forecast(spark, any_dir, str(tmp_path)),
        expected,
        **LOOSE_TOLERANCE,
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/forecasts"), expected, **LOOSE_TOLERANCE
    )


def test_fit_raises_when_solver_does_not_converge(monkeypatch):
    monkeypatch.setattr(linear, "_MAX_SWEEPS", 0)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_linear(
            Moments.of(np.random.default_rng(0).normal(size=(20, 3))),
            Penalty(0.01, 1.0),
        )
