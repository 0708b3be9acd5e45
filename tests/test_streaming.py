"""Each stream, fed in shuffled files and stopped in mid-batch, ends where one pass over all rows does."""

import os
import re

import pandas as pd
import pytest

from hearthcast.limits import MAX_ROWS_PER_KEY
from hearthcast.schema import VERSION_KEY
from hearthcast.sources.commits import CommittedTable
from hearthcast.streaming.exports import (
    ExportLoad,
    load_landing_folder,
    stream_csv_ingest,
)
from hearthcast.streaming.models import (
    stream_error_monitor,
    stream_model_refresh,
    stream_scoring,
)
from hearthcast.streaming.releases import stream_monthly_totals, stream_release_upsert
from tests import made_up
from tests.support import (
    LIST_FEATURE_COLUMNS,
    LeastSquares,
    assert_tables_equal,
    configured,
    load_list_price_inputs,
    rmse,
    run_statement,
    stop_at,
)

KEY_COLUMNS = list(VERSION_KEY)
LOOSE_TOLERANCE = {"rel": 1e-7, "abs": 1e-6}


@pytest.fixture
def interrupted(spark, tmp_path):
    """Run a stream on two files with a stop in the second batch, then again after a third has arrived."""

    def run(
        stream,
        stopped_table,
        source="county_releases",
        part_of=lambda number, row: number % 3,
    ):
        tables = made_up.make_edge_case_tables()
        data = tmp_path / "data"
        output = str(tmp_path / "output")
        parts = [
            [row for n, row in enumerate(tables[source]) if part_of(n, row) == part]
            for part in range(3)
        ]
        made_up.write_part_file(data, source, 0, parts[0])
        made_up.write_part_file(data, source, 1, parts[1])
        made_up.write_tables(data, **tables)
        with stop_at(stopped_table, 1), pytest.raises(
            Exception, match="stopped for the test"
        ):
            stream(spark, str(data), output, files_per_batch=1)
        made_up.write_part_file(data, source, 2, parts[2])
        return stream(spark, str(data), output, files_per_batch=1)

    return run


def compute_expected_predictions(data_dir):
    history = load_list_price_inputs(data_dir).dropna(subset="label")
    model = LeastSquares(history, LIST_FEATURE_COLUMNS)
    releases = load_list_price_inputs(data_dir, "county_releases").drop_duplicates(
        KEY_COLUMNS
    )
    return releases[[*KEY_COLUMNS, "label"]].assign(
        prediction=model.predict(releases)
    ), model.rmse(history)


def compute_expected_metrics(data_dir):
    scored, fitted_rmse = compute_expected_predictions(data_dir)
    rows = []
    for month, part in scored.dropna(subset="label").groupby(
        scored.last_updated.dt.to_period("M")
    ):
        error = rmse(part.prediction, part.label)
        bias = (part.prediction - part.label).mean()
        rows.append(
            (month.start_time.date(), len(part), error, bias, error / fitted_rmse)
        )
    return pd.DataFrame(
        rows, columns=["release_month", "n_rows", "rmse", "bias", "rmse_ratio"]
    )


def compute_expected_refit(data_dir):
    rows = pd.concat(
        [
            load_list_price_inputs(data_dir),
            load_list_price_inputs(data_dir, "county_releases"),
        ]
    ).dropna(subset="label")
    model = LeastSquares(rows, LIST_FEATURE_COLUMNS)
    terms = {
        "term": ["intercept", *LIST_FEATURE_COLUMNS],
        "coefficient": [model.intercept, *model.coefficients],
    }
    return pd.DataFrame({**terms, "n_rows": len(rows), "rmse": model.rmse(rows)})


@pytest.mark.parametrize("stopped_table", ["versions", "current"])
def test_current_figures(interrupted, odd_dir, stopped_table):
    assert_tables_equal(
        interrupted(stream_release_upsert, stopped_table),
        run_statement("stream_release_upsert", odd_dir),
    )


def test_monthly_totals(interrupted, odd_dir):
    assert_tables_equal(
        interrupted(stream_monthly_totals, "totals"),
        run_statement("stream_monthly_totals", odd_dir),
    )


def test_a_restated_row_withdraws_its_total_from_the_old_state(spark, tmp_path):
    def totals_after(part, row):
        made_up.write_part_file(tmp_path, "county_releases", part, [row])
        totals = stream_monthly_totals(
            spark, str(tmp_path), f"{tmp_path}/output"
        ).collect()
        return [(total.state_code, total.homes_sold) for total in totals]

    assert totals_after(
        0, made_up.make_tracker_row(days_late=1, state_code="AA", homes_sold=3)
    ) == [("AA", 3)]
    assert totals_after(
        1, made_up.make_tracker_row(days_late=2, state_code="BB", homes_sold=None)
    ) == [("BB", 0)]
    assert totals_after(
        2, made_up.make_tracker_row(days_late=0, state_code="CC", homes_sold=9)
    ) == [("BB", 0)]


@pytest.mark.parametrize(
    ("stream", "table"),
    [(stream_release_upsert, "current"), (stream_monthly_totals, "contributions")],
)
def test_one_restated_row_reads_and_rewrites_only_its_cell(
    spark, tmp_path, monkeypatch, stream, table
):
    output = tmp_path / "output"
    read = set()
    original_read = CommittedTable._read
    for month in range(12):
        rows = [
            made_up.make_tracker_row(region_id, made_up.month_after(month))
            for region_id in range(40)
        ]
        made_up.write_part_file(tmp_path, "county_releases", month, rows)
    with configured(spark, {MAX_ROWS_PER_KEY.key: 10}):
        stream(spark, str(tmp_path), str(output), files_per_batch=6)

    def noting_read(own, folders):
        if not (output / "progress/commits/2").exists() and not own.path.endswith(
            "subtotals"
        ):
            read.update(folder.rpartition("/")[2] for folder in folders)
        return original_read(own, folders)

    monkeypatch.setattr(CommittedTable, "_read", noting_read)
    made_up.write_part_file(
        tmp_path,
        "county_releases",
        12,
        [made_up.make_tracker_row(7, made_up.month_after(4), 99, homes_sold=50)],
    )
    result = stream(spark, str(tmp_path), str(output))
    [rewritten] = output.glob(f"{table}/commit=2/cell=*")
    assert re.fullmatch("cell=2020-05_.of4", rewritten.name) and read == {
        rewritten.name
    }
    assert len(pd.read_parquet(rewritten)) < 20
    assert {part.name for part in output.glob("*/commit=2/*=*")} <= {
        rewritten.name,
        "month=2020-05",
    }
    assert_tables_equal(result, run_statement(stream.__name__, str(tmp_path)))


def test_a_file_dated_long_ago_is_still_loaded(spark, tmp_path):
    made_up.write_part_file(
        tmp_path, "county_releases", 0, [made_up.make_tracker_row(1)]
    )
    stream_release_upsert(spark, str(tmp_path), f"{tmp_path}/output")
    made_up.write_part_file(
        tmp_path, "county_releases", 1, [made_up.make_tracker_row(2)]
    )
    os.utime(tmp_path / "county_releases.parquet" / "part-1.parquet", (10**9, 10**9))
    assert (
        stream_release_upsert(spark, str(tmp_path), f"{tmp_path}/output").count() == 2
    )


def test_scoring(interrupted, odd_dir):
    assert_tables_equal(
        interrupted(stream_scoring, "predictions"),
        compute_expected_predictions(odd_dir)[0],
        **LOOSE_TOLERANCE,
    )


def test_error_monitor(interrupted, odd_dir):
    assert_tables_equal(
        interrupted(stream_error_monitor, "metrics"),
        compute_expected_metrics(odd_dir),
        **LOOSE_TOLERANCE,
    )


def test_model_refresh(interrupted, odd_dir):
    assert_tables_equal(
        interrupted(stream_model_refresh, "model"),
        compute_expected_refit(odd_dir),
        **LOOSE_TOLERANCE,
    )


def test_model_streams_on_the_supplied_tables(spark, data_dir):
    assert_tables_equal(
        stream_scoring(spark, data_dir),
        compute_expected_predictions(data_dir)[0],
        **LOOSE_TOLERANCE,
    )
    assert_tables_equal(
        stream_error_monitor(spark, data_dir),
        compute_expected_metrics(data_dir),
        **LOOSE_TOLERANCE,
    )
    assert_tables_equal(
        stream_model_refresh(spark, data_dir),
        compute_expected_refit(data_dir),
        **LOOSE_TOLERANCE,
    )


def test_export_load(spark, interrupted, odd_dir, tmp_path):
    report = interrupted(
        stream_csv_ingest,
        "report",
        "tracker_csv_lines",
        lambda _, line: line["file_id"] % 3,
    )
    assert_tables_equal(report, run_statement("stream_csv_ingest", odd_dir))
    load = ExportLoad(spark, f"{tmp_path}/output")
    assert_tables_equal(load.accepted(), run_statement("csv_ingest", odd_dir))
    assert load.quarantine().count() == sum(
        row.n_malformed + row.n_bad_key for row in report.collect()
    )


def test_an_export_in_two_files_is_loaded_whole_or_refused(spark, odd_dir, tmp_path):
    for part in range(2):
        made_up.write_part_file(
            tmp_path,
            "tracker_csv_lines",
            part,
            made_up.make_edge_case_exports()[part::2],
        )
    assert_tables_equal(
        stream_csv_ingest(spark, str(tmp_path)),
        run_statement("stream_csv_ingest", odd_dir),
    )
    with pytest.raises(Exception, match="arrived in more than one batch"):
        stream_csv_ingest(spark, str(tmp_path), files_per_batch=1)


def test_files_in_a_landing_folder_load_like_their_lines(spark, odd_dir, tmp_path):
    for file_id in (1, 2):
        lines = [
            line
            for line in made_up.make_edge_case_exports()
            if line["file_id"] == file_id
        ]
        path = tmp_path / "landing" / lines[0]["geo_level"] / f"{file_id}.csv"
        path.parent.mkdir(parents=True)
        path.write_text(
            "".join(line["line_text"] + "\r\n" for line in lines), encoding="utf-8"
        )
        report = load_landing_folder(spark, f"{tmp_path}/landing", f"{tmp_path}/output")
    assert sorted(row.path.rsplit("/", 1)[1] for row in report.collect()) == [
        "1.csv",
        "2.csv",
    ]
    accepted = ExportLoad(spark, f"{tmp_path}/output").accepted()
    assert_tables_equal(
        accepted.drop("file_id"),
        run_statement("csv_ingest", odd_dir).drop_columns("file_id"),
    )
