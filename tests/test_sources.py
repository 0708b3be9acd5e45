"""Test CSV round trips, input validation, committed tables and the shared folder."""

import csv
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from hearthcast.schema import TRACKER_SCHEMA
from hearthcast.sources.commits import CommittedTable
from hearthcast.sources.folders import resolve_output_folder, get_shared_folder
from hearthcast.sources.tables import read_or_compute
from tests import made_up
from tests.support import configured


def make_tracker_df(spark, rows):
    return spark.createDataFrame(
        made_up.to_arrow_table("county_tracker", rows), TRACKER_SCHEMA
    )


def write_plain_csv(path, header, records, line_terminator="\r\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows([header, *records])
    return str(path)


@pytest.fixture(params=[1 << 20, 900], ids=["one task", "many tasks"])
def any_split(request, spark):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def write_numbered_lines(path, **overrides):
    """Write a header and 300 records; keywords such as ``line_10`` replace that record with malformed text."""
    path.write_text(
        "id,name\n"
        + "".join(overrides.get(f"line_{n}", f"{n},x") + "\n" for n in range(300)),
        newline="",
    )
    return str(path)


def test_commit_overwrites_only_its_years_and_is_visible_only_when_complete(
    spark, tmp_path
):
    def collect_ids(df):
        return sorted(row.region_id for row in df.collect())

    table = CommittedTable(spark, f"{tmp_path}/table", TRACKER_SCHEMA)
    assert collect_ids(table.latest_years()) == []
    table.commit_years(
        2,
        make_tracker_df(
            spark,
            [
                made_up.make_tracker_row(1),
                made_up.make_tracker_row(2, made_up.month_after(12)),
            ],
        ),
    )
    table.commit_years(
        10,
        make_tracker_df(spark, [made_up.make_tracker_row(3, made_up.month_after(13))]),
    )
    assert (
        collect_ids(table.latest_years()),
        collect_ids(table.latest_years(before=10)),
    ) == ([1, 3], [1, 2])
    assert (
        collect_ids(table.latest_years(years=[2021])),
        collect_ids(table.appended()),
    ) == ([3], [1, 2, 3])

    make_tracker_df(spark, [made_up.make_tracker_row(4)]).write.parquet(
        f"{tmp_path}/table/commit=11/year=2020"
    )
    assert (table.commits(), collect_ids(table.latest_years())) == ([2, 10], [1, 3])
    table.commit_years(11, make_tracker_df(spark, [made_up.make_tracker_row(5)]))
    assert collect_ids(
        table.commit_years(11, make_tracker_df(spark, [made_up.make_tracker_row(6)]))
    ) == [5]
    assert collect_ids(table.latest_years()) == [3, 5]


def test_completed_step_is_not_recomputed(spark, tmp_path):
    assert (
        read_or_compute(spark, str(tmp_path), "step", lambda: spark.range(3)).count()
        == 3
    )
    assert (
        read_or_compute(
            spark, str(tmp_path), "step", lambda: pytest.fail("computed twice")
        ).count()
        == 3
    )


def test_default_output_is_under_shared_folder(spark):
    first, second = (Path(resolve_output_folder(spark, None, "job")) for _ in range(2))
    assert first != second and first.is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
