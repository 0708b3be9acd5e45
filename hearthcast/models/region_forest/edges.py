"""Compute quantile bin edges over all training rows in one aggregation.

Values are counted in narrow histogram buckets with fixed boundaries, so the counts are additive across tasks,
deterministic and independent of partitioning. Each edge is the maximum value in the bucket containing its quantile.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A bucket spans at most 1 / RESOLUTION of both its values' magnitude and the feature's range. The number of
# buckets per feature is therefore bounded by the range of doubles, regardless of the row count.
RESOLUTION = 1024


def bin_edges(df: DataFrame, features: Sequence[str], n_bins: int) -> np.ndarray:
    """Return bin edges by ``forest`` and feature. ``df`` must have the scaled features and the ``unscaled`` array."""
    long_df = df.select(
        "forest", "unscaled", F.posexplode(F.array(*features)).alias("feature", "value")
    )
    unscaled = F.expr("unscaled[feature]")
    bucket = (
        F.signum(unscaled),
        F.floor(F.log(F.abs(unscaled)) * RESOLUTION),
        F.floor(F.col("value") * RESOLUTION),
    )
    hist_df = long_df.groupBy("forest", "feature", *bucket).agg(
        F.count("*").alias("n"), F.max("value").alias("edge")
    )

    window = Window.partitionBy("forest", "feature")
    cdf_df = hist_df.withColumns(
        {
            "so_far": F.sum("n").over(window.orderBy("edge")),
            "total": F.sum("n").over(window),
        }
    )
    n_quantiles_sql = (
        f"int(so_far * {n_bins} div total - (so_far - n) * {n_bins} div total)"
    )
    quantiles_df = cdf_df.selectExpr(
        "forest", "feature", f"explode(array_repeat(edge, {n_quantiles_sql}))"
    )
    return np.array(sorted(quantiles_df.collect()))[:, -1].reshape(
        -1, len(features), n_bins
    )[..., :-1]
