"""Regression metrics for model evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import isfinite, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Score:
    """Root mean squared error and R-squared over ``n_rows`` rows; ``None`` where undefined."""

    n_rows: int
    rmse: float | None = None
    r2: float | None = None

    @classmethod
    def of(
        cls, n_rows: int, mse: float | None, label_variance: float | None
    ) -> "Score":
        """Build a score from the mean squared error and the population variance of the labels."""
        if mse is None or not isfinite(mse):
            return cls(n_rows)
        return cls(
            n_rows,
            sqrt(mse),
            float(1 - mse / label_variance) if label_variance else None,
        )


def label_variance(label_col: str = "label") -> Column:
    """Return an aggregate expression for the population variance, exactly 0 for constant labels."""
    return F.expr(f"if(min({label_col}) < max({label_col}), var_pop({label_col}), 0D)")


def score_pairs(df: DataFrame, pairs: Sequence[tuple[Column, str]]) -> list[Score]:
    """Score several predictions, each against its label column, in one aggregation."""
    agg_exprs = (
        F.array(F.avg(F.pow(prediction - F.col(label), 2)), label_variance(label))
        for prediction, label in pairs
    )
    n_rows, *results = df.agg(F.count("*"), *agg_exprs).first()
    return [Score.of(n_rows, mse, variance) for mse, variance in results]


def score_each(df: DataFrame, predictions: Column, n_models: int) -> list[Score]:
    """Score each element of a prediction array against ``label``."""
    predictions_df = df.withColumn("predictions", predictions)
    return score_pairs(
        predictions_df, [(F.col("predictions")[i], "label") for i in range(n_models)]
    )
