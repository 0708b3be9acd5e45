"""Table comparison helpers and pandas reference implementations of the model datasets."""

import hashlib
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthcast.catalog import get_commands
from hearthcast.limits import MAX_BROADCAST_BYTES, MAX_KEYS_PER_TASK, MAX_ROWS_PER_KEY
from hearthcast.schema import (
    LIST_MEASURES,
    LIST_PRICE,
    MONTH_KEY,
    SALE_FEATURES,
    SALE_PRICE,
)
from hearthcast.sources.commits import CommittedTable
from hearthcast.statements import load_sql_statements

SALE_FEATURE_COLUMNS = list(SALE_FEATURES)
LIST_FEATURE_COLUMNS = [*LIST_MEASURES, "month", "year"]

# Force small inputs through the large-data code paths: multiple partitions, hot keys and no broadcast.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    MAX_ROWS_PER_KEY.key: 4,
    MAX_BROADCAST_BYTES.key: 0,
    MAX_KEYS_PER_TASK.key: 1,
}


def run_reports_concurrently(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[str, Future[pa.Table]]:
    """Run reports concurrently, since a single report leaves most cores idle.

    A failed report raises its exception when its result is read.
    """

    def run_report(name: str) -> pa.Table:
        return get_commands()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in names}


def run_statement(report_name: str, data_dir: str) -> pa.Table:
    """Run a report's SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(conn.sql(load_sql_statements()[report_name]).arrow())


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: pa.Table | pd.DataFrame,
    rel: float = 1e-9,
    abs: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns and rows within floating-point tolerance, ignoring row order."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        _sort_rows(row.values() for row in table.to_pylist())
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, rel, abs
        ), f"{actual_row} != {expected_row}"


def _sort_rows(rows: Iterable[Iterable]) -> list[list]:
    def sort_key(row: list) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [
            f"{value + 0.0:.5g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(list, rows), key=sort_key)


def _is_close(actual: object, expected: object, rel: float, abs: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, rel, abs) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=rel, abs_tol=abs)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def seeded_hash(*values: object) -> int:
    return int(
        hashlib.md5("|".join(map(str, (42, *values))).encode()).hexdigest()[:8], 16
    )


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    """Load a tracker table and add column ``h``, the hash of each row's month key."""
    df = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return df.assign(h=list(map(seeded_hash, *(df[name] for name in MONTH_KEY))))


def newest(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values("last_updated").drop_duplicates(list(MONTH_KEY), keep="last")


def complete_sales(data_dir: str, level: str) -> pd.DataFrame:
    df = load(data_dir, f"{level}_tracker")
    df = df[np.isfinite(df[[*SALE_FEATURE_COLUMNS, SALE_PRICE]]).all(axis=1)]
    return df.assign(
        label=df[SALE_PRICE], is_train=df.h % 100 < (85 if level == "state" else 80)
    )


def load_list_price_inputs(
    data_dir: str, table_name: str = "county_tracker"
) -> pd.DataFrame:
    """Load all county rows with missing features zero-filled. The label is NaN where the list price is missing."""
    df = (
        load(data_dir, table_name)
        .replace([np.inf, -np.inf], np.nan)
        .fillna(dict.fromkeys(LIST_MEASURES, 0))
    )
    dates = pd.to_datetime(df.period_begin).dt
    return df.assign(
        month=dates.month,
        year=dates.year,
        label=df[LIST_PRICE],
        is_train=df.h % 100 < 80,
    )


class LeastSquares:
    """Ordinary least squares with an intercept, fitted directly on the unaggregated rows."""

    def __init__(self, df: pd.DataFrame, features: Sequence[str]) -> None:
        self.features = list(features)
        values = df[self.features].to_numpy(float)
        scale = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf)
        standardized = (values - values.mean(axis=0)) / scale
        self.coefficients = (
            np.linalg.lstsq(standardized, df.label - df.label.mean(), rcond=1e-9)[0]
            / scale
        )
        self.intercept = df.label.mean() - values.mean(axis=0) @ self.coefficients

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return df[self.features].to_numpy(float) @ self.coefficients + self.intercept

    def rmse(self, df: pd.DataFrame) -> float:
        return rmse(self.predict(df), df.label)


def rmse(prediction: Sequence[float], label: Sequence[float]) -> float:
    return float(np.sqrt(np.mean((np.asarray(prediction) - np.asarray(label)) ** 2)))


def r2(prediction: Sequence[float], label: Sequence[float]) -> float:
    return (
        float(1 - rmse(prediction, label) ** 2 / np.var(label))
        if np.ptp(label)
        else math.nan
    )


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, int | bool]
) -> Iterator[None]:
    """Temporarily set Spark config keys. They are unset on exit, so use only keys the test session does not set."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def stop_at(table_name: str, number: int) -> Iterator[None]:
    """Inject a mid-write failure into commit ``number`` of the given table."""
    original_commit = CommittedTable.commit

    def failing_commit(
        table: CommittedTable, commit_no: int, df: DataFrame, *args, **kwargs
    ) -> DataFrame:
        if table.path.endswith(f"/{table_name}") and commit_no == number:
            df = df.repartition(2).where(
                "assert_true(rand() < 0, 'stopped for the test') IS NULL"
            )
        return original_commit(table, commit_no, df, *args, **kwargs)

    with mock.patch.object(CommittedTable, "commit", failing_commit):
        yield
