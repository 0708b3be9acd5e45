"""End-to-end tests for the jobs and CLI: inputs, output files, restarts and tables too small to train on."""

import pandas as pd
import pytest
from hearthcast.catalog import get_commands
from hearthcast.jobs import (
    leaderboard,
)
from hearthcast.sources.tables import tracker_paths
from hearthcast.statements import load_sql_statements
from tests import made_up
from tests.support import (
    SALE_FEATURE_COLUMNS,
    LeastSquares,
    assert_tables_equal,
    complete_sales,
    load,
    r2,
    rmse,
    run_reports_concurrently,
)


def read_csv_folder(path):
    return pd.concat(
        pd.read_csv(file, float_precision="round_trip") for file in path.glob("*.csv")
    )


def fail(*_):
    raise RuntimeError("stopped for the test")


def test_leaderboard_resumes_and_is_exact_for_linear_models(
    spark, odd_dir, tmp_path, monkeypatch
):
    sources = {level: tracker_paths(odd_dir)[level] for level in ("state", "zip")}
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(leaderboard, "tree_entries", fail)
        leaderboard.run(spark, sources, str(tmp_path))
    monkeypatch.setattr(leaderboard, "linear_entries", fail)
    result = leaderboard.run(spark, sources, str(tmp_path))
    assert_tables_equal(result, read_csv_folder(tmp_path / "leaderboard"))
    for level in sources:
        scores = result.toPandas().query("geo_level == @level").set_index("model")
        assert (
            scores.place.tolist() == [1, 2, 3, 4]
            and scores.rmse.is_monotonic_increasing
        )
        sales_df = complete_sales(odd_dir, level)
        train_df = sales_df.query("h % 100 < 80")
        test_df = sales_df.query("h % 100 >= 80")
        assert set(zip(scores.n_train, scores.n_test)) == {
            (len(train_df), len(test_df))
        }
        assert scores.rmse["mean"] == pytest.approx(
            rmse(train_df.label.mean(), test_df.label)
        )
        assert scores.rmse["linear"] == pytest.approx(
            LeastSquares(train_df, SALE_FEATURE_COLUMNS).rmse(test_df)
        )


def test_leaderboard_does_not_resume_when_inputs_change(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(leaderboard, "tree_entries", lambda df: [])
    for n_rows in (30, 40):
        data_dir = made_up.write_tables(
            tmp_path / "data",
            zip_tracker=[made_up.make_tracker_row(n) for n in range(n_rows)],
        )
        first_row = leaderboard.run(
            spark, {"zip": tracker_paths(data_dir)["zip"]}, f"{tmp_path}/output"
        ).first()
        assert first_row.n_train + first_row.n_test == n_rows


COMMANDS_WITHOUT_SQL = sorted(set(get_commands()) - set(load_sql_statements()))


@pytest.fixture(scope="module")
def without_data(spark, empty_dir):
    return run_reports_concurrently(spark, COMMANDS_WITHOUT_SQL, empty_dir)
