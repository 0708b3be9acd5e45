"""Test report edge cases on small datasets against hand-calculated expected values."""

from datetime import date, datetime
from math import e, inf, log, nan, sqrt

import pytest
from pytest import approx

from hearthcast.catalog import get_commands
from tests.made_up import (
    month_after,
    make_tracker_row,
    make_null_key_rows,
    write_tables,
)
from tests.test_markets import make_price_series

DEFAULT_FEATURE_VALUES = [5.0] * 4 + [210_000.0] + [0.5] * 8


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report, filters it and collects the selected columns as sorted tuples."""

    def run_report(name, columns, where="true", **tables):
        result_df = get_commands()[name](
            spark, write_tables(tmp_path, **tables)
        ).filter(where)
        return [
            tuple(row)
            for row in result_df.select(columns.split())
            .orderBy(columns.split())
            .collect()
        ]

    return run_report


def regions(**columns):
    """Build one tracker row per region from equal-length lists of column values."""
    return [
        make_tracker_row(n, **dict(zip(columns, values)))
        for n, values in enumerate(zip(*columns.values()))
    ]


def test_csv_infer_schema_fits_all_values_in_valid_lines(report):
    raw_lines = [
        'a,"B",c,d,e',
        "1,2,,2020-02-29,1",
        '-2,9223372036854775808,"",,NA',
        'a,"B",c,d,e',
        "x,x",
        'x,x,x,x,"x',
    ]
    rows = [
        dict(file_id=1, line_no=n, geo_level="zip", line_text=line)
        for n, line in enumerate(raw_lines, 1)
    ]
    columns = "column_no column_name inferred_type n_values n_empty n_not_numeric"
    assert report("csv_infer_schema", columns, tracker_csv_lines=rows) == [
        (1, "a", "bigint", 2, 0, 0),
        (2, "B", "double", 2, 0, 0),
        (3, "c", "string", 0, 2, 0),
        (4, "d", "date", 1, 1, 1),
        (5, "e", "string", 2, 0, 1),
    ]


def test_release_revisions_prefers_tracker_on_ties_and_treats_missing_values_as_equal(
    report,
):
    first = make_tracker_row(median_dom=None)
    second = make_tracker_row(
        days_late=1, median_dom=nan, homes_sold=8, median_sale_price=3e5
    )
    third = make_tracker_row(
        days_late=2, median_dom=inf, homes_sold=None, median_sale_price=-1.0
    )
    tables = {
        "county_tracker": [first],
        "county_releases": [third, make_tracker_row(homes_sold=99), second, second],
    }
    columns = "version_no homes_sold_change price_ratio n_changed is_current"
    assert report("release_revisions", columns, **tables) == [
        (2, 3, 1.5, 2, False),
        (3, None, None, 2, True),
    ]


def test_column_profile_separates_null_from_non_finite_and_counts_duplicates(report):
    rows = [
        make_tracker_row(median_dom=days)
        for days in (None, nan, -inf, 0.0, -0.0, -2.0, 6.0)
    ]
    columns = "geo_level n_null n_nonfinite n_finite n_zero min_value max_value mean_value stddev_value"
    actual = report(
        "column_profile", columns, "measure = 'median_dom'", zip_tracker=rows
    )
    assert actual == [("zip", 1, 2, 4, 2, -2.0, 6.0, 1.0, approx(3))]


def test_yoy_audit_compares_with_same_month_of_prior_year(report):
    prior_rows = [
        make_tracker_row(n, inventory=inventory)
        for n, inventory in enumerate([10, 10, 10, 0])
    ] + [make_tracker_row(4, month_after(1))]
    stated_yoy = [0.50005, 0.5002, nan, 0.5, 2.0, None]
    current_rows = [
        make_tracker_row(n, month_after(12), inventory=15, inventory_yoy=change)
        for n, change in enumerate(stated_yoy)
    ]
    columns = "n_agree n_differ n_derived_only n_stated_only n_neither"
    actual = report(
        "yoy_audit",
        columns,
        "year = 2021 AND measure = 'inventory'",
        zip_tracker=prior_rows + current_rows,
    )
    assert actual == [(1, 1, 1, 2, 1)]


def test_yoy_audit_groups_by_geo_level_and_counts_null_key_months_once(report):
    tables = {
        "zip_tracker": make_null_key_rows(),
        "county_tracker": [make_tracker_row(month=month_after(12))] * 2,
    }
    columns = "geo_level year n_agree n_differ n_stated_only n_derived_only n_neither"
    assert report("yoy_audit", columns, "measure = 'inventory'", **tables) == [
        ("county", 2021, 0, 0, 1, 0, 0),
        ("zip", None, 1, 0, 0, 0, 0),
        ("zip", 2020, 0, 0, 3, 0, 1),
        ("zip", 2021, 3, 0, 0, 0, 1),
    ]


def test_series_gaps_fall_between_reported_months_and_can_cross_year_boundary(report):
    rows = [
        make_tracker_row(1, month_after(n), median_sale_price=None)
        for n in (3, 5, 5, 6, 14)
    ]
    assert report(
        "series_gaps",
        "gap_start gap_end n_months",
        zip_tracker=rows,
        state_tracker=rows[:1],
    ) == [
        (date(2020, 5, 1), date(2020, 5, 1), 1),
        (date(2020, 8, 1), date(2021, 2, 1), 7),
    ]


def test_features_complete_rows_keeps_duplicates_and_implausible_values(report):
    complete_row = make_tracker_row(
        1, homes_sold=-1, price_drops=None, median_sale_price=0.0
    )
    rows = [
        complete_row,
        complete_row,
        make_tracker_row(2, median_dom=inf),
        make_tracker_row(3, inventory=None),
        make_tracker_row(4, median_sale_price=nan),
    ]
    actual = report(
        "features_complete_rows", "geo_level features label", state_tracker=rows
    )
    assert actual == [("state", [-1.0, *DEFAULT_FEATURE_VALUES[1:]], 0.0)] * 2


def test_features_zero_filled_does_not_count_existing_zeros_as_imputed(report):
    rows = regions(
        homes_sold=[0, None],
        median_sale_price_yoy=[0.0, -inf],
        median_sale_price=[0.0, nan],
    )
    actual = report(
        "features_zero_filled", "n_filled label_filled label features", zip_tracker=rows
    )
    assert actual == [
        (0, False, 0.0, [0.0, *DEFAULT_FEATURE_VALUES[1:-1], 0.0]),
        (2, True, 0.0, [0.0, *DEFAULT_FEATURE_VALUES[1:-1], 0.0]),
    ]


def test_features_county_appends_month_and_year_and_applies_log1p_only_above_minus_one(
    report,
):
    prices = -1.0, 0.0, e - 1, inf, None
    rows = [
        make_tracker_row(1, month_after(14), median_list_price=price, price_drops=nan)
        for price in prices
    ]
    features = [5.0] * 4 + [0.5] * 11 + [0.0, 3.0, 2021.0]
    actual = report(
        "features_county", "label_raw label_log features", county_tracker=rows
    )
    assert actual == [
        (-1.0, None, features),
        (0.0, 0.0, features),
        (e - 1, approx(1), features),
    ]


def test_null_policy_impact_counts_kept_dropped_and_filled_rows_per_policy(report):
    rows = regions(
        median_sale_price=[6.0, 2.0, None, inf],
        median_dom=[1.0, nan, None, 1.0],
        price_drops=[None] * 4,
    )
    columns = "policy n_kept n_dropped n_filled label_mean label_stddev"
    assert report("null_policy_impact", columns, zip_tracker=rows) == [
        ("fill_all", 4, 0, 4, 2.0, approx(sqrt(6))),
        ("fill_features", 2, 2, 1, 4.0, approx(2)),
        ("skip", 1, 3, 0, 6.0, 0.0),
    ]


def test_label_skew_interpolates_median_and_has_null_skewness_and_kurtosis_for_constants(
    report,
):
    rows = regions(median_sale_price=[1.0, 1.0, 3.0, 7.0, 0.0, -5.0, nan])
    columns = "n_values mean_value median_value stddev_value skewness excess_kurtosis"
    assert report("label_skew", columns, "target = 'raw'", zip_tracker=rows) == [
        approx((4, 3, 2, sqrt(6), 12 / 6**1.5, 72 / 36 - 3)),
        (7, 210_000.0, 210_000.0, 0.0, None, None),
    ]


def test_feature_correlations_uses_pairwise_complete_rows(report):
    rows = regions(
        homes_sold=[1, 2, 3, 9],
        inventory=[1, 3, 2, None],
        median_dom=[nan, nan, 4.0, 2.0],
    )
    where = "measure_a = 'homes_sold' AND measure_b IN ('inventory', 'median_dom', 'price_drops')"
    actual = report(
        "feature_correlations", "measure_b n_rows correlation", where, zip_tracker=rows
    )
    assert actual == [
        ("inventory", 3, approx(0.5)),
        ("median_dom", 2, approx(-1)),
        ("price_drops", 4, None),
    ]


def test_baseline_metrics_does_not_fill_missing_months(report):
    rows = make_price_series(
        [10.0, 14.0, 12.0, None, 50.0, *[None] * 7, 13.0], median_list_price=None
    )
    assert report(
        "baseline_metrics", "predictor n_rows rmse mae bias r2", zip_tracker=rows
    ) == [
        ("last_month", 2, approx(sqrt(10)), 3.0, -1.0, approx(-9)),
        ("last_year", 1, 3.0, 3.0, -3.0, None),
    ]


def test_feature_drift_ks_distance_handles_tied_values(report):
    old_rows = regions(median_dom=[1.0, 2.0, 2.0, 2.0, None])
    new_rows = regions(median_dom=[2.0, 2.0, 2.0, inf])
    columns = "n_old n_new mean_old mean_new missing_old missing_new ks_distance"
    actual = report(
        "feature_drift",
        columns,
        "measure = 'median_dom'",
        county_tracker=old_rows,
        county_releases=new_rows,
    )
    assert actual == [approx((4, 3, 1.75, 2, 0.2, 0.25, 0.25))]


def test_yearly_trends_growth_requires_prior_calendar_year(report):
    rows = make_price_series([10.0, 30.0, -1.0])
    rows += [
        make_tracker_row(1, month_after(n), median_sale_price=25.0, homes_sold=None)
        for n in (12, 36)
    ]
    assert report(
        "yearly_trends",
        "year n_months n_priced homes_sold median_price price_growth",
        zip_tracker=rows,
    ) == [
        (2020, 3, 2, 15, 20.0, None),
        (2021, 1, 1, None, 25.0, 0.25),
        (2023, 1, 1, None, 25.0, None),
    ]


def test_price_slopes_counts_missing_months_as_elapsed_time(report):
    rows = (
        make_price_series([-1.0, 10.0, 12.0, None, None, 18.0])
        + make_price_series([0.1] * 3, 2)
        + make_price_series([1.0, 2.0], 3)
    )
    assert report(
        "price_slopes",
        "region_id n_months first_month slope start_price r2",
        zip_tracker=rows,
    ) == [
        (1, 3, month_after(1), approx(2), approx(10), approx(1)),
        (2, 3, month_after(0), 0.0, approx(0.1), None),
    ]


def test_seasonality_uses_only_complete_years_with_equal_weights(report):
    rows = (
        make_price_series([13.0] + [1.0] * 11)
        + make_price_series([1000.0] * 12, 2)
        + make_price_series([5.0] * 11, 3)
    )
    rows += make_price_series([9.0] * 12, 4, homes_sold=0)
    actual = report(
        "seasonality",
        "month n_years price_factor sales_factor",
        "month < 3",
        zip_tracker=rows,
    )
    assert actual == [
        approx((1, 2, (6.5 + 1) / 2, 1)),
        approx((2, 2, (0.5 + 1) / 2, 1)),
    ]


def test_top_movers_breaks_ties_by_region_id_and_requires_six_months_in_both_years(
    report,
):
    def make_two_year_series(region_id, second_year_price, n_months=6):
        return make_price_series(
            [100.0] * 6 + [None] * 6 + [second_year_price] * n_months, region_id
        )

    rows = [
        row
        for region_id in range(6, 0, -1)
        for row in make_two_year_series(region_id, 150.0)
    ]
    rows += (
        make_two_year_series(7, 200.0)
        + make_two_year_series(8, 900.0, n_months=5)
        + make_two_year_series(9, 100.0)
        + make_two_year_series(10, 75.0)
    )
    rows += [
        make_tracker_row(10, month_after(n), median_sale_price=75.0, state_code=code)
        for n, code in ((18, "BB"), (19, None))
    ]
    assert report(
        "top_movers",
        "state_code direction place region_id growth",
        neighborhood_tracker=rows,
    ) == [
        ("AA", "up", 1, 7, 1.0),
        *(("AA", "up", region_id + 1, region_id, 0.5) for region_id in range(1, 5)),
        ("BB", "down", 1, 10, -0.25),
    ]


def test_buyer_competition_uses_separate_weights_per_metric(report):
    rows = regions(
        homes_sold=[1, 3, -4, 6],
        median_dom=[10.0, 30.0, 99.0, nan],
        state_code=[None] * 4,
    )
    rows = [row | {"inventory": 0} for row in rows] + [
        make_tracker_row(0, month_after(2), state_code=None, homes_sold=None)
    ]
    rows += [make_tracker_row(0, month_after(3), state_code=None, inventory=0)]
    columns = "quarter_begin state_code n_regions homes_sold median_dom price_drops"
    assert report("buyer_competition", columns, zip_tracker=rows) == [
        (month_after(0), None, 4, 10, 25.0, 0.5),
        (month_after(3), None, 1, 5, 0.5, None),
    ]


def test_level_reconciliation_drops_null_states_and_keeps_unmatched_groups(report):
    state_codes = ["AA", "AA", None, "BB"]
    zip_rows = regions(
        state_code=state_codes,
        homes_sold=[1, 3, 50, 2],
        median_sale_price=[10.0, 30.0, 1.0, nan],
    )
    state_rows = regions(
        state_code=["AA", "CC", None],
        homes_sold=[2, 7, 1],
        median_sale_price=[20.0, 5.0, 1.0],
    )
    columns = (
        "state_code n_regions level_sold state_sold coverage level_price state_price"
    )
    assert report(
        "level_reconciliation",
        columns,
        "geo_level = 'zip'",
        zip_tracker=zip_rows,
        state_tracker=state_rows,
    ) == [
        ("AA", 2, 4, 2, 2.0, 25.0, 20.0),
        ("BB", 1, 2, None, None, None, None),
        ("CC", 0, None, 7, None, None, 5.0),
    ]


def test_price_outliers_requires_more_than_six_mads_and_nonzero_mad(report):
    rows = (
        make_price_series([-3.0, 9.0, 9.0, 11.0, 11.0, 16.0])
        + make_price_series([5.0] * 5 + [99.0], 2)
        + make_price_series([1.0, 2, 3, 4, 999], 3)
    )
    assert report(
        "price_outliers", "region_id price year_median mad score", zip_tracker=rows
    ) == [(1, -3, 10, 1, -13)]


def test_cleaning_report_drops_duplicates_keeps_revisions_and_uses_label_per_geo_level(
    report,
):
    missing_price_row = make_tracker_row(2, median_sale_price=nan)
    rows = [
        make_tracker_row(),
        make_tracker_row(),
        make_tracker_row(),
        make_tracker_row(days_late=1),
        missing_price_row,
        missing_price_row,
    ]
    columns = "geo_level n_read n_dropped_unlabelled n_dropped_copies n_clean"
    actual = report("cleaning_report", columns, zip_tracker=rows, county_tracker=rows)
    assert actual == [("county", 6, 0, 3, 3), ("zip", 6, 2, 2, 2)]


def test_publication_lags_flags_late_after_31_days_and_excludes_duplicates_from_restatements(
    report,
):
    # With days_late=0, January's data is published 15 days after month end.
    rows = [
        make_tracker_row(1, days_late=16),
        make_tracker_row(1, days_late=16),
        make_tracker_row(2, days_late=17),
        make_tracker_row(3),
        make_tracker_row(3, days_late=60),
    ]
    columns = (
        "n_months n_late n_restated mean_first_days mean_final_days max_final_days"
    )
    assert report("publication_lags", columns, zip_tracker=rows) == [
        (3, 1, 1, 26.0, 46.0, 75)
    ]


def test_leading_indicators_joins_to_price_exactly_one_year_later(report):
    rows = regions(median_dom=[1.0, 2.0, 3.0, 50.0, nan], median_sale_price=[100.0] * 5)
    future_prices = [(12, 400.0), (12, 200.0), (12, 100.0), (11, 900.0), (12, 100.0)]
    rows += [
        make_tracker_row(n, month_after(month_offset), median_sale_price=price)
        for n, (month_offset, price) in enumerate(future_prices)
    ]
    where = "indicator IN ('median_dom', 'price_drops')"
    actual = report(
        "leading_indicators",
        "indicator n_pairs correlation slope",
        where,
        county_tracker=rows,
    )
    assert actual == [
        ("median_dom", 3, approx(-1), approx(-log(2))),
        ("price_drops", 4, None, None),
    ]


def test_point_in_time_features_excludes_versions_published_exactly_at_month_start(
    report,
):
    def make_version(month_offset, published_at, homes_sold, **overrides):
        return make_tracker_row(
            1,
            month_after(month_offset),
            last_updated=published_at,
            homes_sold=homes_sold,
            **overrides,
        )

    tracker_rows = [
        make_version(0, datetime(2020, 2, 10), 1),
        make_version(0, datetime(2020, 3, 1), 2),
    ]
    release_rows = [
        make_version(0, datetime(2020, 2, 10), 9),
        make_version(1, datetime(2020, 5, 1), 3),
    ]
    release_rows += [make_version(1, datetime(2020, 5, 2), 3, median_list_price=None)]
    release_rows += [
        make_tracker_row(1, month_after(2)),
        make_tracker_row(1, month_after(3)),
    ]
    columns = "period_begin source_month restated_later features"
    actual = report(
        "point_in_time_features",
        columns,
        county_tracker=tracker_rows,
        county_releases=release_rows,
    )
    assert [(*row[:3], row[3] and row[3][0]) for row in actual] == [
        (month_after(0), None, None, None),
        (month_after(2), month_after(0), True, 1.0),
        (month_after(3), month_after(0), False, 2.0),
    ]
