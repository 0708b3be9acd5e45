"""Model tables: tracker rows with usable features and a ``label``, under each missing-value policy.

All other columns are preserved so callers can use key and grouping columns; Spark prunes unused
ones from the scan. Duplicates and older record versions are also preserved.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.splits import KEY_HASH, TRAIN_PERCENT, is_train, key_hash
from hearthcast.functions.values import all_finite, finite_or_null, zero_filled
from hearthcast.schema import (
    COUNTS,
    LIST_MEASURES,
    LIST_PRICE,
    SALE_FEATURES,
    SALE_PRICE,
)

# Tracker columns required to build the sale price and list price tables.
SALE_INPUTS = (*SALE_FEATURES, SALE_PRICE)
LIST_INPUTS = ("period_begin", "region", *LIST_MEASURES, LIST_PRICE)

# Required columns for each missing-value policy. Other missing values are filled with 0.
NULL_POLICIES = {"skip": SALE_INPUTS, "fill_features": (SALE_PRICE,), "fill_all": ()}


@dataclass(frozen=True)
class TargetTransform:
    """A transform of the price target and its inverse. ``tag`` labels the runs that use it."""

    name: str
    tag: str
    from_price: Callable[[Column], Column]
    to_price: Callable[[Column], Column]


RAW_TARGET = TargetTransform(
    "raw", "Raw Target", lambda price: price, lambda value: value
)
LOG_TARGET = TargetTransform("log", "Log Target", F.log1p, F.expm1)
TARGETS = (RAW_TARGET, LOG_TARGET)


def build_complete_sales(tracker_df: DataFrame) -> DataFrame:
    """Build the sale price table, dropping rows that are missing the price or any feature."""
    valid_df = tracker_df.filter(all_finite(*SALE_INPUTS))
    return valid_df.withColumns(
        {
            **{name: F.expr(f"double({name})") for name in COUNTS},
            "label": F.col(SALE_PRICE),
        }
    )


def build_zero_filled_sales(tracker_df: DataFrame) -> DataFrame:
    """Build the sale price table from all rows, filling missing features and prices with 0."""
    features = {name: zero_filled(name) for name in SALE_FEATURES}
    return tracker_df.withColumns({**features, "label": zero_filled(SALE_PRICE)})


def build_list_price_inputs(tracker_df: DataFrame) -> DataFrame:
    """Zero-fill the measures and add ``month``, ``year`` and ``label``, which is null if the list price is missing."""
    date_parts = {
        part: F.expr(f"double({part}(period_begin))") for part in ("month", "year")
    }
    measures = {name: zero_filled(name) for name in LIST_MEASURES}
    return tracker_df.withColumns(
        {**measures, **date_parts, "label": finite_or_null(LIST_PRICE)}
    )


def build_list_price_table(tracker_df: DataFrame) -> DataFrame:
    """Build the list price table by applying ``build_list_price_inputs`` to rows that have a list price."""
    return build_list_price_inputs(tracker_df.filter(all_finite(LIST_PRICE)))


def transform_label(df: DataFrame, target: TargetTransform) -> DataFrame:
    """Apply the target transform to ``label`` and drop rows where the result is null."""
    return df.withColumn("label", target.from_price(F.col("label"))).filter(
        "label IS NOT NULL"
    )


def with_split(df: DataFrame, geo_level: str) -> DataFrame:
    """Add the key hash and ``is_train``, using the training percentage for ``geo_level``."""
    return with_percent_split(df, TRAIN_PERCENT[geo_level])


def with_percent_split(df: DataFrame, train_percent: int) -> DataFrame:
    """Add the key hash and ``is_train``, which is true for about ``train_percent`` percent of the months."""
    return df.withColumn(KEY_HASH, key_hash(df.columns)).withColumn(
        "is_train", is_train(train_percent)
    )
