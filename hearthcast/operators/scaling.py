"""Min-max scaling and standardization, with statistics computed in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.values import double_sql
from hearthcast.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class FeatureRanges:
    """The minimum and maximum of each feature, fitted on ``n_rows`` rows."""

    n_rows: int
    bounds: dict[str, tuple[float, float]]

    @staticmethod
    def aggregate(features: Sequence[str]) -> Column:
        """Build the row count and min/max aggregate expression whose result ``from_aggregate`` parses."""
        return F.expr(
            f"struct(count(*), {', '.join(f'array(min({name}), max({name}))' for name in features)})"
        )

    @classmethod
    def from_aggregate(
        cls, stats: Sequence, features: Sequence[str]
    ) -> "FeatureRanges":
        """Create the ranges from the collected result of ``aggregate``."""
        n_rows, *bounds = stats
        return cls(n_rows, dict(zip(features, map(tuple, bounds))))

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "FeatureRanges":
        """Compute the ranges in a single aggregation."""
        return cls.from_aggregate(df.agg(cls.aggregate(features)).first()[0], features)

    def scaled(self) -> dict[str, Column]:
        """Return expressions that min-max scale each feature to [0, 1], unclipped; constant features map to 0.5."""
        return {
            name: F.expr(
                f"({name} - {double_sql(low)}) / {double_sql(high - low)}"
                if low != high
                else "0.5D"
            )
            for name, (low, high) in self.bounds.items()
        }

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with ``min_value`` and ``max_value``, both null if fitted on empty input."""
        rows = [
            (name, low, high, self.n_rows) for name, (low, high) in self.bounds.items()
        ]
        return create_small_dataframe(
            spark,
            rows,
            "feature string, min_value double, max_value double, n_train bigint",
        )


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return each column's z-score using the population standard deviation; 0 for constant columns.

    Means of equal values can differ by floating-point error, so a deviation that small is treated as zero.
    """
    stats = df.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in columns)
    ).first()
    return [
        (
            (F.col(name) - mean) / stddev
            if stddev and stddev > 1e-13 * abs(mean)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(columns, stats)
    ]
