"""Deduplication and latest-version selection for monthly records.

Both are aggregations, so each task pre-aggregates before the shuffle and emits at most one row per
key, regardless of the number of duplicates or versions. Callers that repartition up front to reuse
the shuffle in later steps should first limit skew with ``deduplicate_hot_regions``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.months import month_number
from hearthcast.functions.values import positive_or_null
from hearthcast.operators.hot_keys import find_hot_keys, join_broadcast_or_salted
from hearthcast.schema import MONTH_KEY, SALE_PRICE, VERSION_KEY


def prefix_key_with_level(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the key columns, prefixed with ``geo_level`` if the rows come from multiple trackers."""
    return ["geo_level", *keys] if "geo_level" in rows.columns else list(keys)


def keep_max_by(
    rows: DataFrame, keys: Sequence[str], order_by: str | Column, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, taking ``columns`` (including nulls) from the row with the greatest ``order_by``.

    Tied rows must be exact duplicates.
    """
    dtypes = dict(rows.dtypes)
    grouped = rows.groupBy(*keys)
    if any(dtypes[name] == "string" for name in columns):
        return grouped.agg(F.max_by(F.struct(*columns), order_by).alias("kept")).select(
            *keys, "kept.*"
        )
    # Separate fixed-width columns allow a hash aggregate; strings or structs force a sort aggregate.
    return grouped.agg(*(F.max_by(name, order_by).alias(name) for name in columns))


def newest(
    rows: DataFrame, columns: Sequence[str] | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest published version of each month, with its key and ``columns`` (all by default).

    The ``within`` columns are prepended to the grouping key, so input partitioned by them is not reshuffled.
    They must be equal in all versions of a month.
    """
    keys = list(dict.fromkeys([*within, *prefix_key_with_level(rows, MONTH_KEY)]))
    return keep_max_by(
        rows,
        keys,
        "last_updated",
        columns or [name for name in rows.columns if name not in keys],
    )


def deduplicate_hot_regions(rows: DataFrame) -> DataFrame:
    """Keep only each month's latest version in regions too large for one task; leave other regions unchanged."""
    keys = prefix_key_with_level(rows, ["region_id"])
    hot_keys_df = find_hot_keys(rows, keys)
    if hot_keys_df is None:
        return rows
    return join_broadcast_or_salted(rows, hot_keys_df, keys, "left_anti").unionByName(
        newest(join_broadcast_or_salted(rows, hot_keys_df, keys, "left_semi"))
    )


def deduplicate_versions(rows: DataFrame) -> DataFrame:
    """Return one row per version, with its values unchanged."""
    keys = prefix_key_with_level(rows, VERSION_KEY)
    value_cols = [name for name in rows.columns if name not in keys]
    return keep_max_by(rows, keys, "last_updated", value_cols).select(*rows.columns)


def get_latest_prices(
    rows: DataFrame, *columns: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return each month's latest version with ``month_no``, ``columns`` and ``price`` (positive or null)."""
    latest_df = newest(
        rows.withColumn("price", positive_or_null(SALE_PRICE)),
        ["price", *columns],
        within,
    )
    return latest_df.withColumn("month_no", month_number())
