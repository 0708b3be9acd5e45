"""Forecast many low-volume price series as a per-series level plus a shared price path.

The log price path captures seasonality and drift. The level is a recency-weighted mean, since a
single month in a low-volume market is mostly noise. Each series is one row, whose ``known`` array
holds its ``month_no`` and ``price`` observations in chronological order.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.statistics import median_of_sorted

# An observation's weight in the series level decays by this factor per month.
MONTHLY_DECAY = 0.85

# Log prices that differ by more than this from the previous month, or from the median of a series'
# last RECENT_MONTHS, are treated as data entry errors and clipped.
MAX_LOG_MOVE = 0.5
RECENT_MONTHS = 12


@dataclass(frozen=True)
class PricePath:
    """The cumulative mean log price change from December to January, to February and so on."""

    since_december: list[float]

    @classmethod
    def fit(cls, df: DataFrame) -> "PricePath":
        """Fit the path on all pairs of consecutive months."""
        pairs_sql = "zip_with(known, slice(known, 2, size(known)), (before, after) -> struct(before, after))"
        pairs_df = df.selectExpr(f"inline({pairs_sql})").filter(
            "after.month_no = before.month_no + 1"
        )
        log_change = _clip_log_move(F.log("after.price") - F.log("before.price"))
        mean_changes = dict(
            pairs_df.groupBy(F.expr("after.month_no % 12"))
            .agg(F.avg(log_change))
            .collect()
        )
        return cls(
            list(accumulate(mean_changes.get(month, 0.0) for month in range(12)))
        )

    def at(self, month_no: Column) -> Column:
        """Return the path's log price offset for the given month."""
        return F.floor(month_no / 12) * self.since_december[-1] + F.get(
            F.lit(self.since_december), month_no % 12
        )

    def with_levels(self, df: DataFrame) -> DataFrame:
        """Add a ``level`` column. Each series must have at least ``RECENT_MONTHS`` observations."""
        last_month = F.element_at("known", -1)["month_no"]
        history_cols = {
            "levels": F.transform(
                "known", lambda obs: F.log(obs["price"]) - self.at(obs["month_no"])
            ),
            "weights": F.transform(
                "known", lambda obs: F.pow(MONTHLY_DECAY, last_month - obs["month_no"])
            ),
        }
        weighted_diffs = F.zip_with(
            "levels",
            "weights",
            lambda level, w: w * _clip_log_move(level - F.col("usual")),
        )
        return (
            df.withColumns(history_cols)
            .withColumn(
                "recent", F.sort_array(F.slice("levels", -RECENT_MONTHS, RECENT_MONTHS))
            )
            .withColumn("usual", median_of_sorted("recent"))
            .select(
                *df.columns,
                (
                    F.col("usual") + _array_sum(weighted_diffs) / _array_sum("weights")
                ).alias("level"),
            )
        )

    def forecast(self, month_no: Column) -> Column:
        """Return the forecast price for the given month. Requires the ``level`` column."""
        return F.exp(F.col("level") + self.at(month_no))


def _clip_log_move(log_change: Column) -> Column:
    return F.greatest(F.lit(-MAX_LOG_MOVE), F.least(F.lit(MAX_LOG_MOVE), log_change))


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
