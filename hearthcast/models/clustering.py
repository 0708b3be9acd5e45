"""Reproducible k-means clustering with Spark ML."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.splits import SEED
from hearthcast.operators.layout import cached, get_partition_count
from hearthcast.threads import map_concurrently

N_STARTS = 3
MAX_ITERATIONS = 200


def with_clusters(
    points_df: DataFrame, key_col: str, coordinate_cols: Sequence[str], k: int
) -> DataFrame:
    """Add a ``cluster`` column with ``k`` clusters, or fewer if there are fewer distinct points.

    Runs several seeded initializations and selects the model with the most non-empty clusters, breaking ties by
    lowest cost. Duplicate points are fitted as one weighted point, partitioned and sorted by ``key_col`` for
    reproducibility.
    """
    distinct_df = points_df.groupBy(*coordinate_cols).agg(
        F.count("*").alias("weight"), F.min(key_col).alias(key_col)
    )
    n_distinct = distinct_df.count()
    if n_distinct < 2:
        return points_df.withColumn("cluster", F.lit(0))
    k = min(k, n_distinct)
    vector = array_to_vector(F.array(*coordinate_cols))
    partitioned_df = distinct_df.repartition(
        get_partition_count(n_distinct), key_col
    ).sortWithinPartitions(key_col)

    with cached(partitioned_df.select(vector.alias("features"), "weight")) as train_df:

        def fit_kmeans(run: int) -> tuple[int, float, KMeansModel]:
            # The block solver fails when initialization finds fewer than k centers; the row solver does not.
            estimator = KMeans(
                k=k,
                seed=SEED + run,
                initSteps=k,
                maxIter=MAX_ITERATIONS,
                tol=1e-3,
                solver="row",
            )
            model = (
                estimator.setWeightCol("weight")
                .setPredictionCol("cluster")
                .fit(train_df)
            )
            return (
                -sum(size > 0 for size in model.summary.clusterSizes),
                model.summary.trainingCost,
                model,
            )

        *_, best_model = min(
            map_concurrently(points_df.sparkSession, fit_kmeans, range(N_STARTS)),
            key=lambda result: result[:2],
        )
    return best_model.transform(points_df.withColumn("features", vector)).drop(
        "features"
    )
