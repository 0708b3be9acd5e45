"""Aggregate and array expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def varies(column: str) -> Column:
    """Aggregate: return whether the column is non-constant, without the floating-point noise of a variance."""
    return F.expr(f"min({column}) < max({column})")


def weighted_mean(value: Column, weight_col: str) -> Column:
    """Aggregate: return the weighted mean of non-null values with a positive weight, or null if there are none."""
    valid_weight = F.when(
        value.isNotNull(), F.expr(f"if({weight_col} > 0, double({weight_col}), NULL)")
    )
    return F.sum(value * valid_weight) / F.sum(valid_weight)


def sorted_values(column: str) -> Column:
    """Aggregate: collect non-null values in ascending order. Use only on groups bounded by the number of periods."""
    return F.sort_array(F.collect_list(column))


def median_of_sorted(column: str) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    return F.expr(
        f"(get({column}, (size({column}) - 1) div 2) + get({column}, size({column}) div 2)) / 2"
    )


def error_metrics(prediction: str = "prediction", label: str = "label") -> list[Column]:
    """Return the ``n_rows``, ``rmse``, ``mae``, ``bias`` and ``r2`` aggregates. Error is prediction minus label.

    ``r2`` is null when all labels are equal.
    """
    error = f"({prediction} - {label})"
    mse = f"avg({error} * {error})"
    return [
        F.expr("count(*) AS n_rows"),
        F.expr(f"sqrt({mse}) AS rmse"),
        F.expr(f"avg(abs({error})) AS mae"),
        F.expr(f"avg({error}) AS bias"),
        F.when(varies(label), F.expr(f"1 - try_divide({mse}, var_pop({label}))")).alias(
            "r2"
        ),
    ]
