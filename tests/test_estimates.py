"""Tests for sketches, segments, comparable markets and the year-ahead forecast against exact reference values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearthcast.plans.markets.similarity import comparable_markets, market_segments
from hearthcast.plans.modelling.forecasts import forecast_accuracy, year_ahead_forecast
from hearthcast.plans.quality import sketches
from hearthcast.schema import LEVELS, MONTH_KEY, SALE_PRICE, SERIES_KEY
from tests import made_up
from tests.support import (
    SALE_FEATURE_COLUMNS,
    assert_tables_equal,
    complete_sales,
    load,
    newest,
)

SERIES_KEY_COLUMNS = list(SERIES_KEY)


def load_all_trackers(data_dir):
    df = pd.concat(
        load(data_dir, f"{level}_tracker").assign(geo_level=level) for level in LEVELS
    )
    return df.assign(year=pd.to_datetime(df.period_begin).dt.year)


def assert_near_rank(values, value, quantile, tolerance):
    """Assert that ``value`` occurs in ``values`` at a relative rank within ``tolerance`` of ``quantile``."""
    min_rank = (values < value).sum() + 1
    max_rank = (values <= value).sum()
    max_error = tolerance * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - max_error <= quantile * len(values) <= max_rank + max_error
    )


def test_price_quantiles(spark, any_dir):
    prices = (
        load_all_trackers(any_dir)
        .query(f"0 < {SALE_PRICE} < inf")
        .groupby(["geo_level", "year"])[SALE_PRICE]
    )
    estimates = sketches.approx_price_quantiles(spark, any_dir).collect()
    assert len(estimates) == 6 * prices.ngroups
    for row in estimates:
        values = prices.get_group((row.geo_level, row.year))
        assert row.n_values == len(values)
        assert_near_rank(values, row.price, row.percentile_no / 100, 0.001)


def test_region_counts_are_exact_on_small_tables(spark, any_dir):
    df = load_all_trackers(any_dir)
    spans = pd.concat(
        [df.assign(span=df.year.astype(str)), df.assign(span="all")]
    ).groupby(["geo_level", "span"])
    keys = [list(MONTH_KEY[:n]) for n in (1, 2, 3)]
    counts = [
        (*span, len(group), *(len(group.drop_duplicates(key)) for key in keys))
        for span, group in spans
    ]
    result = sketches.approx_region_counts(spark, any_dir)
    assert_tables_equal(result, pd.DataFrame(counts, columns=result.columns))


def test_large_region_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    df = spark.range(200_000).selectExpr(
        "id AS region_id",
        "'condo' AS property_type",
        "make_date(2020 + id % 2, 1, 1) AS period_begin",
    )
    estimates = []
    for name, input_df in (
        ("once", df),
        ("repeated", df.union(df.where("region_id % 3 = 0")).repartition(5)),
    ):
        input_df.write.parquet(f"{tmp_path}/{name}/zip_tracker.parquet")
        counts_df = sketches.approx_region_counts(
            spark, made_up.write_tables(tmp_path / name)
        )
        estimates.append(counts_df.drop("n_rows").orderBy("span").collect())
    assert estimates[0] == estimates[1]
    assert [row.n_series for row in estimates[0]] == pytest.approx(
        [100_000, 100_000, 200_000], rel=0.03
    )


def test_feature_bins(spark, any_dir):
    sales = complete_sales(any_dir, "neighborhood")
    bins = sketches.approx_feature_bins(spark, any_dir).toPandas()
    assert len(bins) == 10 * len(SALE_FEATURE_COLUMNS) and set(bins.n_total) == {
        len(sales)
    }
    for feature, feature_bins in bins.sort_values("bin_no").groupby("feature"):
        assert feature_bins.upper_edge.iloc[-1] == sales[feature].max()
        for lower_edge, row in zip(
            [-np.inf, *feature_bins.upper_edge], feature_bins.itertuples()
        ):
            assert_near_rank(sales[feature], row.upper_edge, row.bin_no / 10, 0.005)
            labels = sales.label[
                (sales[feature] > lower_edge) & (sales[feature] <= row.upper_edge)
            ]
            assert (row.n_rows, row.mean_label) == pytest.approx(
                (len(labels), labels.mean()), rel=1e-9, nan_ok=True
            )


def compute_expected_profiles(data_dir, level):
    df = newest(load(data_dir, f"{level}_tracker")).query(f"{SALE_PRICE} > 0")
    features = df[[SALE_PRICE, "median_dom", "sold_above_list", "avg_sale_to_list"]]
    features = features.assign(**{SALE_PRICE: np.log(df[SALE_PRICE])})
    means = features[np.isfinite(features).all(axis=1)].groupby(df.region_id).mean()
    return means, (means - means.mean()) / means.std(ddof=0)


def test_k_means_segments_converge_and_are_deterministic(spark, any_dir):
    means, points = compute_expected_profiles(any_dir, "zip")
    result = market_segments(spark, any_dir)
    actual = result.toPandas().set_index("region_id").loc[means.index]
    assert actual.iloc[:, :4].to_numpy() == pytest.approx(means.to_numpy())
    centers = points.groupby(actual.segment).mean()
    assert (
        centers.index.tolist() == [1, 2, 3, 4, 5]
        and centers[SALE_PRICE].is_monotonic_increasing
    )

    distances = np.linalg.norm(points.to_numpy()[:, None] - centers.to_numpy(), axis=2)
    assert actual.distance.tolist() == pytest.approx(
        distances[np.arange(len(actual)), actual.segment - 1], abs=1e-9
    )
    assert (distances.argmin(axis=1) + 1 == actual.segment).mean() >= 0.99
    assert (actual.distance**2).sum() < (points**2).to_numpy().sum() / 2
    assert_tables_equal(market_segments(spark, any_dir), result.toArrow())


@pytest.mark.parametrize("n_distinct", [1, 3, 5, 6])
def test_segments_with_few_distinct_profiles(spark, tmp_path, n_distinct):
    prices = [1e5] * 200 + [1e5 * (1 + i**4 / 100) for i in range(n_distinct)]
    rows = [
        made_up.make_tracker_row(region_id, median_sale_price=price)
        for region_id, price in enumerate(prices)
    ]
    segments_df = market_segments(
        spark, made_up.write_tables(tmp_path, zip_tracker=rows)
    )
    assert segments_df.agg(F.count("*"), F.max("segment")).first() == (
        len(rows),
        min(n_distinct, 5),
    )


def test_comparable_markets_are_exact_nearest_neighbors(spark, any_dir):
    _, points = compute_expected_profiles(any_dir, "neighborhood")
    expected = []
    for region_id, point in points.iterrows():
        nearest = (
            (((points - point) ** 2).sum(axis=1) ** 0.5).drop(region_id).nsmallest(5)
        )
        expected += [
            (region_id, rank, *neighbor)
            for rank, neighbor in enumerate(nearest.items(), 1)
        ]
    result = comparable_markets(spark, any_dir)
    assert_tables_equal(result, pd.DataFrame(expected, columns=result.columns))


def test_year_ahead_forecast_covers_eligible_series_and_beats_naive_baseline(
    spark, any_dir
):
    df = newest(load(any_dir, "neighborhood_tracker"))
    df["month"] = pd.to_datetime(df.period_begin).dt.to_period("M")
    cutoff, expected = df.month.max() - 12, []
    for key, series in df.query(f"0 < {SALE_PRICE} < inf").groupby(SERIES_KEY_COLUMNS):
        prices = series.set_index("month")[SALE_PRICE].sort_index()
        if len(history := prices[prices.index <= cutoff]) >= 12:
            for horizon in range(1, 13):
                month = cutoff + horizon
                expected.append(
                    (
                        *key,
                        horizon,
                        month.start_time.date(),
                        history.iloc[-1],
                        prices.get(month),
                    )
                )
    result = year_ahead_forecast(spark, any_dir)
    assert_tables_equal(
        result.drop("forecast"), pd.DataFrame(expected, columns=result.columns[:-1])
    )
    forecasts = result.toPandas()
    assert np.isfinite(np.log(forecasts.forecast)).all()
    error, naive_error = (
        np.log(forecasts[col] / forecasts.actual).abs().mean()
        for col in ("forecast", "last_price")
    )
    assert error < 0.9 * naive_error


def test_forecast_accuracy_of_steadily_rising_prices(spark, tmp_path):
    rows = [
        made_up.make_tracker_row(
            region_id,
            made_up.month_after(month),
            median_sale_price=region_id * 1e5 * np.exp(month / 100),
        )
        for region_id in (1, 2)
        for month in range(36 - region_id)
    ]
    result = forecast_accuracy(
        spark, made_up.write_tables(tmp_path, neighborhood_tracker=rows)
    )
    expected = [
        ("condo", horizon, 2 if horizon < 12 else 1, 0.0, horizon / 100, 0.0)
        for horizon in range(1, 13)
    ]
    assert_tables_equal(result, pd.DataFrame(expected, columns=result.columns))


def test_data_after_cutoff_does_not_leak_into_forecast(spark, odd_dir, tmp_path):
    rows = made_up.make_edge_case_tables()["neighborhood_tracker"]
    modified_rows = [
        (
            row | {SALE_PRICE: 1e9}
            if row["period_begin"] > made_up.month_after(25)
            else row
        )
        for row in rows
    ]
    result = year_ahead_forecast(
        spark, made_up.write_tables(tmp_path, neighborhood_tracker=modified_rows)
    )
    assert_tables_equal(
        result.drop("actual"),
        year_ahead_forecast(spark, odd_dir).drop("actual").toArrow(),
    )
