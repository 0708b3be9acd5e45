"""Test physical plan properties that matter at scale but do not show up in results on small datasets."""

import re

import pytest

from hearthcast.catalog import get_commands

# Reports built as a single lazy plan, so ``explain`` shows all of their work.
SINGLE_PLAN_REPORTS = [
    "approx_price_quantiles",
    "approx_region_counts",
    "baseline_metrics",
    "buyer_competition",
    "cleaning_report",
    "column_profile",
    "leading_indicators",
    "level_reconciliation",
    "market_phases",
    "null_policy_impact",
    "point_in_time_features",
    "price_downturns",
    "price_momentum",
    "price_outliers",
    "price_slopes",
    "publication_lags",
    "seasonality",
    "series_gaps",
    "split_assignments",
    "state_price_index",
    "top_movers",
    "yearly_trends",
    "yoy_audit",
]


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(name, mode="simple"):
        get_commands()[name](spark, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PLAN_REPORTS)
def test_aggregates_before_first_shuffle_and_avoids_joins_single_partitions_and_udfs(
    plan, name
):
    plan_text = plan(name)
    assert not re.search("Join|Cartesian|SinglePartition|Python", plan_text)
    first_shuffle_child = plan_text.rpartition("Exchange")[2].splitlines()[1]
    assert "Aggregate" in first_shuffle_child


@pytest.mark.parametrize(
    "name", ["features_complete_rows", "features_zero_filled", "linear_predictions"]
)
def test_row_level_reports_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize("name", ["top_movers", "largest_misses"])
def test_top_n_reports_apply_partial_limit_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .* Partial", plan(name))


def test_scan_prunes_unused_columns(plan):
    [columns] = re.findall(
        "ReadSchema: struct<(.*)>", plan("price_momentum", "formatted")
    )
    names = [column.split(":")[0] for column in columns.split(",")]
    assert names == [
        "region_id",
        "property_type",
        "period_begin",
        "last_updated",
        "median_sale_price",
    ]


def test_null_label_filter_is_pushed_down(plan):
    assert "PushedFilters: [IsNotNull(median_list_price)]" in plan(
        "features_county", "formatted"
    )


def test_yoy_audit_scans_and_preaggregates_each_tracker_once_without_level_in_shuffle_key(
    plan,
):
    plan_text = plan("yoy_audit")
    assert plan_text.count("FileScan") == plan_text.count("partial_max_by") == 4
    assert not re.search("Exchange.*geo_level.*region_id", plan_text)


def test_rollup_avoids_region_id_shuffle_and_joins(plan):
    assert not re.search("Exchange.*region_id|Join", plan("market_rollup"))


def test_unskewed_groups_are_ranked_with_plain_window(plan):
    plan_text = plan("metro_price_position")
    assert plan_text.count("Exchange") == 1 and "Join" not in plan_text
