"""Small market tables. Every name, figure and corrupted line here is made up for the tests."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hearthcast.functions.splits import KEY_HASH
from hearthcast.schema import (
    COUNTS,
    EXPORT_LINES_SCHEMA,
    LEVELS,
    MEASURES,
    TRACKER_SCHEMA,
    tracker_columns,
)

REGION_NAMES = [
    "Alder",
    "ALDER",
    "Alder ",
    " ",
    "",
    None,
    "NA",
    "0012345",
    'The "Sidings", East',
    "Back\\slash\\",
    "Two\nLines",
    "Carriage\r\nReturn\r",
    "Café",
    "Café",
    "Ａ wide",
    "\U0001f3e0 emoji",
    "#" + "long" * 500,
]


def make_tracker_row(
    region_id: int = 1,
    month: date = date(2020, 1, 1),
    days_late: float = 0,
    **overrides,
) -> dict:
    """Build a valid tracker row, with ``overrides`` replacing the defaults."""
    published_at = datetime(month.year, month.month, 1) + timedelta(days=45 + days_late)
    defaults = {name: 5 if name in COUNTS else 0.5 for name in MEASURES}
    location = {"region": "Alder", "state_code": "AA", "metro_id": 1}
    key = {
        "region_id": region_id,
        "property_type": "condo",
        "period_begin": month,
        "last_updated": published_at,
    }
    return {
        **key,
        **location,
        **defaults,
        "median_list_price": 210_000.0,
        "median_sale_price": 200_000.0,
        **overrides,
    }


def month_after(n_months: int, year: int = 2020) -> date:
    return date(year + n_months // 12, n_months % 12 + 1, 1)


def make_null_key_rows() -> list[dict]:
    """Build rows for two Januaries, with a valid key and with a null in each key column.

    Each case has an old version, a new version and a duplicate of the new version.
    """
    key_overrides = [
        {},
        {"region_id": None},
        {"property_type": None},
        {"period_begin": None},
    ]
    key_overrides.append({"region_id": 2, "last_updated": None})
    versions = []
    for month in (month_after(0), month_after(12)):
        restated = make_tracker_row(month=month, days_late=1, inventory_yoy=0.0)
        versions += [
            restated,
            make_tracker_row(
                month=month, homes_sold=99, inventory=99, median_sale_price=1.0
            ),
            restated,
        ]
    return [version | override for override in key_overrides for version in versions]


def make_market_row(
    rng: random.Random, region_id: int, n_months: int, **overrides
) -> dict:
    """Build a realistic random row, with prices rounded coarsely enough to produce ties."""
    base_price = 200_000 + 15_000 * (region_id % 7) + 1_500 * n_months
    measures = {
        name: rng.randrange(1, 30) if name in COUNTS else round(rng.random(), 2)
        for name in MEASURES
    }
    measures |= {
        "median_list_price": round(base_price * rng.uniform(1.0, 1.1), -4),
        "median_sale_price": round(base_price * rng.uniform(0.9, 1.1), -4),
        "median_ppsf": round(base_price / rng.uniform(1400, 1600), 1),
    }
    return make_tracker_row(
        region_id, month_after(n_months), **{**measures, **overrides}
    )


def make_edge_case_tracker(
    seed: int, first_month: int = 0, n_months: int = 38
) -> list[dict]:
    """Generate tracker rows that cover edge cases.

    Includes missing months, invalid values, duplicates, multiple versions, changing region attributes,
    a constant feature and one hot month key.
    """
    rng = random.Random(seed)

    def make_version(
        region_id: int, property_type: str, month: int, days_late: float
    ) -> dict:
        row = make_market_row(
            rng, region_id, month, days_late=days_late, property_type=property_type
        )
        row["off_market_in_two_weeks"] = 0.1
        row["region"] = (
            REGION_NAMES[region_id % len(REGION_NAMES)]
            if rng.random() < 0.7
            else rng.choice(REGION_NAMES)
        )
        row["state_code"] = rng.choices(
            ["AA", "aa", "", None], [6 + region_id % 3 * 9, 6, 0.3, 1]
        )[0]
        row["metro_id"] = rng.choices([1, -2, None], [8, 1, 1])[0]
        for name in MEASURES if region_id != 3 else ():
            if rng.random() < 0.025:
                row[name] = rng.choice(
                    [None, 0, -2]
                    if name in COUNTS
                    else [None, nan, inf, -inf, -1.0, -0.0, 100.0]
                )
        row["off_market_in_two_weeks"] = rng.choices([0.1, None], [50, 1])[0]
        return row | ({"median_sale_price": 250_000.0} if region_id == 5 else {})

    rows = []
    for region_id in (-1, 2, 3, 4, 5, 6, 7, 2**62 + seed):
        for property_type in ("condo", "Condo", "", 'a|b,"c"')[: 1 + region_id % 4]:
            for month in range(first_month, first_month + n_months):
                if region_id == 3 or rng.random() > 0.12:
                    delays = rng.choices(
                        [[0], [0, 30.000001], [0, 30.000001, 400]], [20, 2, 1]
                    )[0]
                    rows += [
                        make_version(region_id, property_type, month, days)
                        for days in delays
                    ]
    rows += [make_version(2, "condo", first_month + 1, 1 + i / 100) for i in range(150)]
    rows += (
        rng.sample(rows, 40)
        + [rows[-1]] * 150
        + [make_version(99, "rare", first_month, 0)]
    )
    rng.shuffle(rows)
    return rows


def make_edge_case_exports() -> list[dict]:
    """Build CSV export lines covering each kind of invalid field, malformed line and invalid header."""
    key = "7,condo,2020-01-01,2020-02-15 08:00:00"
    header = "region_id,property_type,period_begin,last_updated,region,homes_sold,median_sale_price"
    files = {
        1: [
            header,
            f"{key},Alder,12,412500.5",
            f"{key},Alder,12,412500.5",
            f'{key},"The ""Sidings"", East",12.0,4.125e5',
            f'{key},"NA",NA,""',
            f"{key}, padded\\,-007, 5",
            f'{key},"""",12.00,"$412,500"',
            f"{key},0012345,9223372036854775807,1e999",
            f"{key},,9223372036854775808,nan",
            f"{key},x,-9223372036854775808,inf",
            f"{key},x,+5,12%",
            f"{key},x,١٢,5d",
            f'{key},"{"a,b" * 2000 + "x" + chr(34) * 4000}",1,-1E-3',
            "7,condo,2021-02-30,2020-02-15 08:00:00,x,1,1",
            "7,condo,2021-2-01,2020-02-15 08:00:00,x,1,1",
            "7,condo,2021-02-01,2020-02-15 25:00:00,x,1,1",
            "7,condo,2021-02-01,2020-02-15T08:00:00,x,1,1",
            "7,NA,2031-02-01,2020-02-15 08:00:00,x,1,1",
            ",condo,2021-02-01,2020-02-15 08:00:00,x,1,1",
            "",
            key,
            f"{key},x,1,1,",
            f'{key},"open,1,1',
            f'{key},in"side,1,1',
            f'{key},"after"wards,1,1',
            header,
        ],
        2: [
            '"REMARK","Median_Sale_Price","LAST_UPDATED","PERIOD_BEGIN","PROPERTY_TYPE","REGION_ID",'
            '"region_id", region,',
            '"a,b","1.5","2024-03-01 00:00:00","2024-02-29","condo","-3.0","4","x",',
            '"","2","2024-03-02 23:59:59","2024-02-01","condo","3","5","y",""',
        ],
        3: [header],
        4: ['"region_id,property_type', f"{key},Alder,12,1"],
        5: [None, f"{key},Alder,12,1"],
        6: ["", "", "1", "2"],
    }
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "geo_level": LEVELS[file_id % 4],
            "line_text": text,
        }
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    trackers = {
        f"{level}_tracker": make_edge_case_tracker(seed)
        for seed, level in enumerate(LEVELS)
    }
    releases = make_edge_case_tracker(9, first_month=33, n_months=9)
    return {
        **trackers,
        "county_releases": releases,
        "tracker_csv_lines": make_edge_case_exports(),
    }


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    if table_name == "tracker_csv_lines":
        return pa.Table.from_pylist(rows, to_arrow_schema(EXPORT_LINES_SCHEMA))
    return pa.Table.from_pylist(rows, to_arrow_schema(TRACKER_SCHEMA)).select(
        tracker_columns(table_name.split("_")[0])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in (
        *(f"{level}_tracker" for level in LEVELS),
        "county_releases",
        "tracker_csv_lines",
    ):
        if not (data_dir / f"{name}.parquet").is_dir():
            pq.write_table(
                to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
            )
    return str(data_dir)


def write_part_file(
    data_dir: Path, table_name: str, part_no: int, rows: list[dict]
) -> None:
    """Add one part file to a multi-file Parquet table."""
    (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        data_dir / f"{table_name}.parquet" / f"part-{part_no}.parquet",
    )


CURVE_FEATURES = ["wave", "slope", "coarse", "sparse", "constant"]


def make_curve_rows(spark, n_rows):
    """Build a regression dataset whose label is a noisy nonlinear function of several kinds of features."""
    rng = np.random.default_rng(n_rows)
    wave = rng.random(n_rows)
    slope = rng.normal(size=n_rows)
    coarse = rng.integers(4, size=n_rows) * 1.0
    sparse = np.where(rng.random(n_rows) < 0.7, 0, rng.lognormal(size=n_rows))
    label = (
        50
        + 10 * np.sin(6 * wave)
        + slope * coarse
        + 3 * (sparse > 1)
        + rng.normal(size=n_rows)
    )
    features = dict(zip(CURVE_FEATURES, (wave, slope, coarse, sparse, np.ones(n_rows))))
    return spark.createDataFrame(
        pa.table({KEY_HASH: np.arange(n_rows), **features, "label": label})
    )
