"""Tests for model maintenance jobs: input validation and model promotion."""

import random

import pytest
from hearthcast.jobs.csv_preflight import job_csv_preflight
from hearthcast.jobs.model_promotion import job_model_promotion, score_with_live_model
from hearthcast.schema import LIST_PRICE, SALE_PRICE
from hearthcast.sources.tables import read_releases
from tests import made_up
from tests.support import SALE_FEATURE_COLUMNS, load, r2, rmse, stop_at
from tests.test_jobs import read_csv_folder

HEADER = ",".join([SALE_PRICE.upper(), *SALE_FEATURE_COLUMNS[1:], SALE_PRICE, "remark"])

# Synthetic CSV export with no homes_sold column and a duplicate price column.
LINES = [
    HEADER,
    '1.5,"-2e3",,' + "1," * 10 + "NA,n/a",
    '"$4,5",NA,1e999,' + "1," * 10 + "1,",
    HEADER,
    "1,2",
    '"open' + ",1" * 14,
]
EXPECTED_PROBLEMS = {
    (1, "homes_sold", "missing_column", None),
    (3, SALE_PRICE, "not_numeric", "$4,5"),
    (3, "pending_sales", "not_numeric", "NA"),
    (3, "new_listings", "not_numeric", "1e999"),
    (4, None, "repeated_header", None),
    (5, None, "malformed", None),
    (6, None, "malformed", None),
}


def make_export_lines(file_id, lines, level="zip", first=1):
    return [
        dict(file_id=file_id, line_no=n, geo_level=level, line_text=text)
        for n, text in enumerate(lines, first)
    ]


def test_preflight_reports_all_problems_and_files(spark, tmp_path):
    valid_lines = [",".join([*SALE_FEATURE_COLUMNS, SALE_PRICE]), "1," * 13]
    other_exports = (
        make_export_lines(2, valid_lines)
        + make_export_lines(3, valid_lines, "county")
        + make_export_lines(4, LINES, first=2)
        + make_export_lines(5, LINES[::-1])
    )
    data_dir = made_up.write_tables(
        tmp_path / "data", tracker_csv_lines=make_export_lines(1, LINES) + other_exports
    )
    county_only_columns = (
        "new_listings_yoy",
        "pending_sales_yoy",
        "months_of_supply",
        "price_drops",
    )
    assert set(
        map(tuple, job_csv_preflight(spark, data_dir, str(tmp_path)).collect())
    ) == {
        *((1, *problem) for problem in EXPECTED_PROBLEMS),
        *((3, 1, name, "missing_column", None) for name in county_only_columns),
        *((file_id, 1, None, "no_header", None) for file_id in (4, 5)),
    }
    files = sorted(read_csv_folder(tmp_path / "files").itertuples(index=False))
    assert files == [(1, 6, 7), (2, 2, 0), (3, 2, 4), (4, 6, 1), (5, 6, 1)]


def test_interrupted_promotion_keeps_champion_and_retry_promotes_better_challenger(
    spark, tmp_path
):
    rng = random.Random(0)
    history = [
        made_up.make_market_row(rng, region_id, month)
        for region_id in range(20)
        for month in range(12)
    ]
    high_price_rows = [
        made_up.make_market_row(rng, n % 20, 12 + n // 20, **{LIST_PRICE: 9e5})
        for n in range(120)
    ]
    tied_version = history[0] | {LIST_PRICE: None}
    null_price_update = made_up.make_tracker_row(1, days_late=5, **{LIST_PRICE: None})
    data_dir = made_up.write_tables(
        tmp_path / "data",
        county_tracker=history * 2,
        county_releases=[*high_price_rows, tied_version, null_price_update],
    )
    n_trial = int(
        (load(data_dir, "county_releases").h[: len(high_price_rows)] % 100 >= 80).sum()
    )

    def mean_live_prediction():
        scored = score_with_live_model(
            read_releases(spark, data_dir).where(f"{LIST_PRICE} = 9e5"), str(tmp_path)
        )
        return scored.toPandas().prediction.mean()

    with stop_at("decisions", 1), pytest.raises(
        Exception, match="stopped for the test"
    ):
        job_model_promotion(spark, data_dir, str(tmp_path))
    assert mean_live_prediction() < 4e5
    model_files = set(tmp_path.glob("models/*/*/*/*.parquet"))
    result = (
        job_model_promotion(spark, data_dir, str(tmp_path))
        .select("role", "n_fit", "n_trial", "is_live")
        .collect()
    )
    assert result == [
        ("champion", 240, n_trial, False),
        ("challenger", 359 - n_trial, n_trial, True),
    ]
    assert mean_live_prediction() > 6e5 and model_files == set(
        tmp_path.glob("models/*/*/*/*.parquet")
    )
