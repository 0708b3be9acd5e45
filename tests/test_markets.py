"""Test market reports on small inputs whose results can be verified by hand."""

import pytest

from hearthcast.plans.markets.areas import (
    market_rollup,
    metro_price_position,
    state_price_index,
)
from hearthcast.plans.markets.signals import market_phases, price_downturns
from hearthcast.plans.markets.trends import price_momentum
from tests.made_up import (
    month_after,
    make_tracker_row,
    make_null_key_rows,
    write_tables,
)
from tests.support import LARGE_DATA_CONF, configured


def make_price_series(prices, region_id=1, **overrides):
    """Build one tracker row per month from January 2020, skipping months whose price is ``None``."""
    months = enumerate(prices)
    return [
        make_tracker_row(
            region_id, month_after(n), median_sale_price=price, **overrides
        )
        for n, price in months
        if price
    ]


def collect_sorted(df, *columns):
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def test_downturn_spans_last_peak_to_recovery_and_ignores_single_month_outlier(
    spark, tmp_path
):
    prices = [100.0] * 5 + [900.0] + [100.0] * 12 + [80.0] * 12 + [100.0] * 12
    rows = make_price_series(prices, region_id=1) + make_price_series(
        prices[:30], region_id=2
    )
    result = price_downturns(spark, write_tables(tmp_path, zip_tracker=rows))
    assert collect_sorted(result, *result.columns) == [
        (
            1,
            "condo",
            month_after(22),
            100.0,
            month_after(24),
            pytest.approx(0.2),
            month_after(36),
        ),
        (2, "condo", month_after(22), 100.0, month_after(24), pytest.approx(0.2), None),
    ]


def test_null_months_of_supply_ends_market_phase(spark, tmp_path):
    supplies = [3.9, 2.0, None, 3.0, 4.0, 6.0, 6.1]
    rows = [
        make_tracker_row(1, month_after(n), months_of_supply=supply)
        for n, supply in enumerate(supplies)
    ]
    result = market_phases(spark, write_tables(tmp_path, county_tracker=rows))
    assert collect_sorted(result, "first_month", "phase", "n_months") == [
        (month_after(0), "sellers", 2),
        (month_after(3), "sellers", 1),
        (month_after(4), "balanced", 2),
        (month_after(6), "buyers", 1),
    ]


def test_price_index_ignores_new_region_price_level_and_forward_fills_gaps(
    spark, tmp_path
):
    rows = make_price_series([100.0, 110.0, None, None, 50.0]) + make_price_series(
        [None, 9000.0, 18000.0], region_id=2
    )
    result = state_price_index(spark, write_tables(tmp_path, neighborhood_tracker=rows))
    index = [
        value for _, value in collect_sorted(result, "period_begin", "price_index")
    ]
    assert index == pytest.approx([100, 110, 220, 220, 220])


def test_null_latest_price_does_not_fall_back_to_older_version(spark, tmp_path):
    rows = make_price_series([100.0, 200.0, 50.0]) + [
        make_tracker_row(1, month_after(1), days_late=9, median_sale_price=None)
    ]
    result = price_momentum(spark, write_tables(tmp_path, neighborhood_tracker=rows))
    assert collect_sorted(result, "price", "monthly_change", "drawdown") == [
        (50.0, None, 0.5),
        (100.0, None, 0.0),
    ]


def test_typical_price_is_sales_weighted_and_metro_median_is_unweighted(
    spark, tmp_path
):
    sales = [(100.0, 5), (200.0, 1), (300.0, 2), (300.0, 2), (400.0, -7)]
    rows = [
        make_tracker_row(n, median_sale_price=price, homes_sold=sold)
        for n, (price, sold) in enumerate(sales)
    ]
    data_dir = write_tables(tmp_path, neighborhood_tracker=rows)
    assert (
        collect_sorted(market_rollup(spark, data_dir), "typical_price", "homes_sold")
        == [(100.0, 3)] * 3
    )
    positions = collect_sorted(
        metro_price_position(spark, data_dir), "price_rank", "metro_median"
    )
    assert positions == [(rank, 300.0) for rank in (1, 2, 2, 4, 5)]


def test_rollup_counts_region_once_per_area_across_property_types(spark, tmp_path):
    areas = {
        "condo": (1, "AA"),
        "detached": (2, None),
        "multi_unit": (1, "BB"),
        "row_house": (None, "AA"),
    }
    rows = [
        make_tracker_row(
            1, property_type=property_type, metro_id=metro, state_code=state
        )
        for property_type, (metro, state) in areas.items()
    ]
    reassigned_rows = [
        make_tracker_row(2, metro_id=3, state_code="CC"),
        make_tracker_row(2, days_late=1),
    ]
    result = market_rollup(
        spark, write_tables(tmp_path, neighborhood_tracker=rows * 2 + reassigned_rows)
    )
    expected = [("1", 2, 15), ("2", 1, 5), ("AA", 2, 15), ("BB", 1, 5), ("all", 2, 25)]
    assert collect_sorted(result, "area", "n_regions", "homes_sold") == expected


@pytest.mark.parametrize("limits", [{}, LARGE_DATA_CONF])
def test_rollup_sums_null_keys_but_skips_null_regions_in_counts_and_null_months_in_prices(
    spark, tmp_path, limits
):
    with configured(spark, limits):
        result = market_rollup(
            spark, write_tables(tmp_path, neighborhood_tracker=make_null_key_rows())
        )
        actual = collect_sorted(
            result, "period_begin", "n_regions", "homes_sold", "typical_price"
        )
    # A region with only null version timestamps has no current metro or state, so it is only counted nationally.
    dated_rows = [
        (month_after(n), n_regions, 15, 200_000.0)
        for n in (0, 12)
        for n_regions in (1, 1, 2)
    ]
    assert actual == [(None, 1, 5, None)] * 3 + dated_rows
