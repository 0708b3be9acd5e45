"""Tests for the output that ingestion and validation reports write in addition to the tables they return."""

import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from hearthcast.functions.values import finite_or_null
from hearthcast.limits import MAX_ROWS_PER_KEY
from hearthcast.operators.export_lines import QUARANTINE_COLUMNS
from hearthcast.operators.versions import newest
from hearthcast.plans.ingest.exports import csv_ingest
from hearthcast.plans.ingest.releases import release_upsert
from hearthcast.plans.ingest.store import tracker_store
from hearthcast.plans.quality.audits import validate_trackers
from hearthcast.schema import MEASURES, TRACKER_SCHEMA
from hearthcast.sources.commits import CommittedTable
from hearthcast.sources.tables import read_trackers, write_table
from tests import made_up
from tests.support import (
    LARGE_DATA_CONF,
    assert_tables_equal,
    configured,
    run_statement,
    stop_at,
)


def test_invalid_lines_are_quarantined_with_text_and_reason_and_rerun_is_idempotent(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        accepted_df = csv_ingest(spark, odd_dir, str(tmp_path))
    quarantine = (
        spark.read.parquet(f"{tmp_path}/lines/shelf=quarantine")
        .select(*QUARANTINE_COLUMNS)
        .collect()
    )
    data_lines = (
        line for line in made_up.make_edge_case_exports() if line["line_no"] > 1
    )
    text_by_key = {
        (line["file_id"], line["line_no"]): line["line_text"] for line in data_lines
    }
    assert sorted(row[:2] for row in [*accepted_df.collect(), *quarantine]) == sorted(
        text_by_key
    )
    assert all(row.line_text == text_by_key[row[:2]] for row in quarantine)
    assert Counter((row.file_id, row.reason) for row in quarantine) == {
        (1, "bad_key"): 7,
        (1, "malformed"): 6,
        (4, "malformed"): 1,
        (5, "malformed"): 1,
        (6, "bad_key"): 3,
    }


def test_fields_are_parsed_strictly(spark, odd_dir):
    df = (
        csv_ingest(spark, odd_dir)
        .filter("file_id = 1 AND line_no BETWEEN 3 AND 12")
        .orderBy("line_no")
    )
    assert [
        tuple(row)
        for row in df.select("region", "homes_sold", "median_sale_price").collect()
    ] == [
        ("Alder", 12, 412500.5),
        ('The "Sidings", East', 12, 412500.0),
        (None, None, None),
        (" padded\\", -7, None),
        ('"', None, None),
        ("0012345", 2**63 - 1, None),
        (None, None, None),
        ("x", -(2**63), None),
        ("x", None, None),
        ("x", None, None),
    ]


def test_store_is_partitioned_by_level_and_year_and_has_no_nan_or_inf(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        report = tracker_store(spark, odd_dir, str(tmp_path)).collect()
    partitions = {
        f"{path.parent.name}/{path.name}"
        for path in tmp_path.glob("tracker_store/*/year=*")
    }
    assert partitions == {
        f"geo_level={row.geo_level}/year={row.year}" for row in report
    }
    store_df = spark.read.parquet(f"{tmp_path}/tracker_store")
    assert set(store_df.columns) == {*TRACKER_SCHEMA.names, "geo_level", "year"}
    assert store_df.count() == sum(row.n_stored for row in report)
    assert store_df.filter(
        " OR ".join(f"abs({name}) >= double('inf')" for name in MEASURES)
    ).isEmpty()


def test_store_shuffles_once_and_writes_one_file_per_small_partition(
    spark, odd_dir, tmp_path, capsys
):
    with mock.patch(
        "hearthcast.plans.ingest.store.write_table", wraps=write_table
    ) as write_spy:
        n_partitions = tracker_store(spark, odd_dir, str(tmp_path)).count()
    write_spy.call_args.args[0].explain()
    assert len(re.findall(r"\bExchange", capsys.readouterr().out)) == 1
    assert len(list(tmp_path.rglob("*.parquet"))) == n_partitions


def test_store_avoids_task_skew_from_large_year_and_hot_key(spark, tmp_path):
    hot_rows = [
        made_up.make_tracker_row(0, days_late=n // 2, homes_sold=n // 2)
        for n in range(400)
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        zip_tracker=hot_rows + [made_up.make_tracker_row(n) for n in range(1, 401)],
    )
    with configured(spark, {MAX_ROWS_PER_KEY.key: 100}):
        with mock.patch(
            "hearthcast.plans.ingest.store.newest", wraps=newest
        ) as dedup_spy:
            report = tracker_store(spark, data_dir).collect()
    assert [tuple(row) for row in report] == [
        ("zip", 2020, 800, 200, 199, 401, 401, 401, 400 * 5 + 199)
    ]
    partition_counts = (
        dedup_spy.call_args.args[0].groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        len(partition_counts) == 8
        and max(row["count"] for row in partition_counts) <= 100
    )


@pytest.mark.parametrize("limits", [{}, LARGE_DATA_CONF])
def test_store_keeps_null_key_rows_and_reports_non_null_years(spark, tmp_path, limits):
    data_dir = made_up.write_tables(tmp_path, zip_tracker=made_up.make_null_key_rows())
    with configured(spark, limits):
        report = tracker_store(spark, data_dir, f"{tmp_path}/out").collect()
    # A row with a null in its key is stored, but does not count as a version.
    assert sorted(map(tuple, report)) == [
        ("zip", year, 12, 10, -2, 4, 2, 3, 15) for year in (2020, 2021)
    ]
    latest_df = newest(read_trackers(spark, data_dir)).withColumns(
        {name: finite_or_null(name) for name in MEASURES}
    )
    store_df = spark.read.parquet(f"{tmp_path}/out/tracker_store")
    assert_tables_equal(
        store_df.select(*latest_df.columns), latest_df.toArrow(), rel=0, abs=0
    )


def test_validation_writes_each_row_unchanged_to_one_partition(
    spark, odd_dir, tmp_path
):
    validate_trackers(spark, odd_dir, str(tmp_path))
    trackers_df = read_trackers(spark, odd_dir)
    validated_df = spark.read.parquet(f"{tmp_path}/checked")
    assert_tables_equal(
        validated_df.select(*trackers_df.columns), trackers_df.toArrow(), rel=0, abs=0
    )
    assert validated_df.filter("(shelf = 'passed') != (broken_rules = '')").isEmpty()


def test_interrupted_upsert_loses_no_data_and_rerun_is_idempotent(
    spark, odd_dir, tmp_path
):
    table = CommittedTable(spark, f"{tmp_path}/county_current", TRACKER_SCHEMA)
    expected = run_statement("release_upsert", odd_dir)
    with stop_at("county_current", 1), pytest.raises(
        Exception, match="stopped for the test"
    ):
        release_upsert(spark, odd_dir, str(tmp_path))
    assert table.latest_years().count() == sum(
        outcome != "inserted" for outcome in expected["outcome"].to_pylist()
    )

    assert_tables_equal(release_upsert(spark, odd_dir, str(tmp_path)), expected)
    assert {path.name for path in tmp_path.glob("county_current/commit=1/year=*")} == {
        "year=2022",
        "year=2023",
    }

    assert_tables_equal(release_upsert(spark, odd_dir, str(tmp_path)), expected)
    assert table.commits() == [0, 1]
