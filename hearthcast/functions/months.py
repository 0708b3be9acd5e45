"""Calendar arithmetic for monthly time series that may have gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def month_number(date_col: str = "period_begin") -> Column:
    """Return the month index since year 0, so that differences are in calendar months."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def monthly_window(partition_cols: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``partition_cols`` and ordered by ``month_no``.

    With one row per month, partition size is bounded by the number of months.
    """
    return Window.partitionBy(*partition_cols).orderBy("month_no")


def lag_by_range(column: str, offset: int, window: WindowSpec) -> Column:
    """Lag ``column`` by exactly ``offset`` on the window's numeric sort key; null if no such row exists."""
    return F.max(column).over(window.rangeBetween(-offset, -offset))
