"""Exact running totals, ranks and quantiles within groups of any size.

Normal-sized groups use a plain window, which sorts each group in one task. Hot groups are first
range-partitioned by group and sort order, which splits them into consecutive *slices*. The window
then runs per group and slice, and each slice is joined with aggregates of the other slices in its
group. There is at most one slice per hot key plus one per partition boundary, so these aggregates
are small relative to the input.

In all functions, the sort order must be unique within a group. The input is read once to size the
groups and again to sort them, so callers should materialize inputs that are expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthcast.operators.hot_keys import find_hot_keys, join_broadcast_or_salted
from hearthcast.sources.folders import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

Order = Sequence[str | Column]


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, weights: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``<weight>_so_far`` and the group total ``<weight>_total``."""
    return _with_totals(
        *_slice_large_groups(df, keys, order_by), keys, order_by, weights
    ).drop("_slice")


def with_row_number(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``."""
    return _with_positions(
        *_slice_large_groups(df, keys, order_by), keys, order_by
    ).drop("_slice")


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Like ``with_row_number``, but also add a ``previous`` struct with the preceding row's ``columns``, if any."""
    sliced_df, hot_df = _slice_large_groups(df, keys, [order_by])
    values = F.struct(*columns)
    last_rows_df = hot_df.groupBy(*keys, "_slice").agg(
        F.max_by(values, order_by).alias("_last")
    )
    lagged_df = last_rows_df.withColumn(
        "_last", F.lag("_last").over(_cross_slice_window(keys))
    )
    numbered_df = join_broadcast_or_salted(
        _with_positions(sliced_df, hot_df, keys, [order_by]),
        lagged_df,
        [*keys, "_slice"],
    )
    previous = F.coalesce(
        F.lag(values).over(_within_slice_window(keys, [order_by])), "_last"
    )
    return numbered_df.withColumn("previous", previous).drop("_slice", "_last")


def with_rank_and_median(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreak: Sequence[str]
) -> DataFrame:
    """Add ``group_size``, the group's ``median`` and the descending ``rank``; tied values share a rank."""
    order_by = [F.desc(value_col), *tiebreak]
    sliced_df, hot_df = _slice_large_groups(df, keys, order_by)
    window = _within_slice_window(keys, order_by)
    median = F.avg(
        F.expr(f"if(abs(2 * position - group_size - 1) <= 1, {value_col}, NULL)")
    )

    hot_medians_df = (
        _with_positions(hot_df, hot_df, keys, order_by)
        .groupBy(*keys)
        .agg(median.alias("_median"))
    )
    split_ties_df = _summarize_slices(
        hot_df.withColumn("_ties", F.lit(1)), [*keys, value_col], ["_ties"]
    )
    numbered_df = _with_positions(sliced_df, hot_df, keys, order_by)
    numbered_df = join_broadcast_or_salted(
        join_broadcast_or_salted(numbered_df, hot_medians_df, keys),
        split_ties_df,
        [*keys, value_col, "_slice"],
    )

    preceding_ties_in_slice = F.row_number().over(window) - F.rank().over(
        _within_slice_window(keys, order_by[:1])
    )
    return numbered_df.select(
        *df.columns,
        "group_size",
        F.coalesce("_median", median.over(window.rowsBetween(*_UNBOUNDED_FRAME))).alias(
            "median"
        ),
        (
            F.expr("position - coalesce(_ties_earlier, 0)") - preceding_ties_in_slice
        ).alias("rank"),
    )


def compute_cumulative_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: Column | None = None,
    few_repeats: bool = False,
) -> DataFrame:
    """Return each group's distinct values with ``weight``, ``weight_so_far`` and ``weight_total``.

    ``weight`` defaults to 1 per row. Aggregate the result with ``value_at_rank``.

    Merging duplicate values costs an extra shuffle. With ``few_repeats``, only hot groups are merged;
    other groups keep one row per duplicate, which does not affect ``value_at_rank``.
    """
    weight = F.lit(1) if weight is None else weight
    if not few_repeats:
        weighted_df = df.groupBy(*keys, value_col).agg(F.sum(weight).alias("weight"))
        return with_running_totals(
            materialize(weighted_df), keys, [value_col], ["weight"]
        )
    hot_keys_df = find_hot_keys(df, keys)
    non_hot_df = (
        df
        if hot_keys_df is None
        else join_broadcast_or_salted(df, hot_keys_df, keys, "left_anti")
    )
    single_slice_df = non_hot_df.select(
        *keys, value_col, weight.alias("weight"), F.lit(0).alias("_slice")
    )
    totals_df = _with_totals(
        single_slice_df, single_slice_df.limit(0), keys, [value_col], ["weight"]
    ).drop("_slice")
    if hot_keys_df is None:
        return totals_df
    return totals_df.unionByName(
        compute_cumulative_distribution(
            join_broadcast_or_salted(df, hot_keys_df, keys, "left_semi"),
            keys,
            value_col,
            weight,
        )
    )


def value_at_rank(value_col: str, rank: str) -> Column:
    """Aggregate ``compute_cumulative_distribution`` output to the lowest value whose running weight reaches ``rank``.

    ``rank`` is a SQL expression in terms of ``weight_total``. The result is null if it exceeds the total.
    """
    return F.expr(f"min(if(weight_so_far >= {rank}, {value_col}, NULL))")


def _slice_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a ``_slice``; return all rows and the subset that belongs to hot groups."""
    hot_keys_df = find_hot_keys(df, keys)
    single_slice_df = df.withColumn("_slice", F.lit(0))
    if hot_keys_df is None:
        # The optimizer prunes all aggregates over the empty DataFrame, leaving a plain window.
        return single_slice_df, single_slice_df.limit(0)
    # Spark resamples range boundaries on every evaluation; checkpoint to keep them stable.
    partitioned_df = join_broadcast_or_salted(
        df, hot_keys_df, keys, "left_semi"
    ).repartitionByRange(*keys, *order_by)
    hot_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    return (
        join_broadcast_or_salted(
            single_slice_df, hot_keys_df, keys, "left_anti"
        ).unionByName(hot_df),
        hot_df,
    )


def _within_slice_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return Window.partitionBy(*keys, "_slice").orderBy(*order_by)


def _cross_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_slice")


def _summarize_slices(
    hot_df: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Return one row per slice of each multi-slice group, with ``<weight>_earlier`` and ``<weight>_overall``."""
    window = _cross_slice_window(keys)
    sums_df = hot_df.groupBy(*keys, "_slice").agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    summaries_df = sums_df.select(
        *keys,
        "_slice",
        *(
            F.sum(weight)
            .over(window.rowsBetween(*_PRECEDING_FRAME))
            .alias(f"{weight}_earlier")
            for weight in weights
        ),
        *(
            F.sum(weight)
            .over(window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias(f"{weight}_overall")
            for weight in weights
        ),
        F.count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)).alias("_n_slices"),
    )
    return summaries_df.filter("_n_slices > 1").drop("_n_slices")


def _with_totals(
    sliced_df: DataFrame,
    hot_df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    weights: Sequence[str],
) -> DataFrame:
    window = _within_slice_window(keys, order_by)
    total_cols = []
    for weight in weights:
        running_total = F.sum(weight).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ) + F.expr(f"coalesce({weight}_earlier, 0)")
        group_total = F.coalesce(
            f"{weight}_overall",
            F.sum(weight).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        )
        total_cols += [
            running_total.alias(f"{weight}_so_far"),
            group_total.alias(f"{weight}_total"),
        ]
    joined_df = join_broadcast_or_salted(
        sliced_df, _summarize_slices(hot_df, keys, weights), [*keys, "_slice"]
    )
    return joined_df.select(*sliced_df.columns, *total_cols)


def _with_positions(
    sliced_df: DataFrame, hot_df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    unit_weight_dfs = (df.withColumn("_row", F.lit(1)) for df in (sliced_df, hot_df))
    counts_df = _with_totals(*unit_weight_dfs, keys, order_by, ["_row"])
    return counts_df.drop("_row").withColumnsRenamed(
        {"_row_so_far": "position", "_row_total": "group_size"}
    )
