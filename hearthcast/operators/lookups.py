"""Join a large DataFrame to a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.operators.hot_keys import (
    fits_broadcast,
    find_hot_keys,
    join_broadcast_or_salted,
)
from hearthcast.sources.folders import materialize


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``lookup_df``, which must have one row per non-null key, with handling for skewed keys.

    The lookup is broadcast if its measured size is small enough. Otherwise hot keys (see ``find_hot_keys``)
    use a broadcast or salted join, and all other rows use a sort-merge join.
    """
    return join_stored_lookup(df, materialize(lookup_df), keys)


def join_stored_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``join_lookup``, for a lookup that is already materialized and therefore cheap to rescan."""
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, "left")

    hot_keys_df = find_hot_keys(df, keys)
    if hot_keys_df is None:
        return df.join(lookup_df.hint("merge"), keys, "left")
    skewed_df = join_broadcast_or_salted(
        df, hot_keys_df.join(lookup_df, keys, "left"), keys, "inner"
    )
    non_skewed_df = join_broadcast_or_salted(df, hot_keys_df, keys, "left_anti").join(
        lookup_df.hint("merge"), keys, "left"
    )
    return non_skewed_df.unionByName(skewed_df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and mark it for broadcast if it fits. Assumes neither side has hot keys."""
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")
