"""Clustering and nearest-neighbor search of regions by price and buyer behavior."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.values import all_finite
from hearthcast.models.clustering import with_clusters
from hearthcast.operators.neighbors import distance_sql, find_nearest_neighbors
from hearthcast.operators.scaling import standardize_columns
from hearthcast.operators.versions import newest
from hearthcast.schema import SALE_PRICE
from hearthcast.sources.folders import materialize
from hearthcast.sources.tables import read_tracker, create_small_dataframe

PROFILE_FEATURES = {
    "log_price": f"ln({SALE_PRICE})",
    "dom": "median_dom",
    "above_list": "sold_above_list",
    "sale_to_list": "avg_sale_to_list",
}
COORDINATES = [f"z_{name}" for name in PROFILE_FEATURES]

N_SEGMENTS = 5
N_COMPARABLES = 5


def build_region_profiles(tracker: DataFrame) -> DataFrame:
    """Average each region's ``PROFILE_FEATURES`` over the months where all four are finite, and add z-scores."""
    features = tracker.withColumns(
        {name: F.expr(expression) for name, expression in PROFILE_FEATURES.items()}
    )
    valid_features = newest(features, [*PROFILE_FEATURES]).filter(
        all_finite(*PROFILE_FEATURES)
    )
    profiles = materialize(
        valid_features.groupBy("region_id").agg(
            *(F.avg(name).alias(name) for name in PROFILE_FEATURES)
        )
    )
    return profiles.withColumns(
        dict(zip(COORDINATES, standardize_columns(profiles, [*PROFILE_FEATURES])))
    )


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zip codes into five market segments with k-means, numbered by ascending mean log price."""
    profiles = build_region_profiles(read_tracker(spark, data_dir, "zip"))
    clustered = with_clusters(profiles, "region_id", COORDINATES, N_SEGMENTS)
    cluster_means = (
        clustered.groupBy("cluster").avg("log_price", *COORDINATES).collect()
    )
    centroids = create_small_dataframe(
        spark,
        [
            (row[0], segment, *row[2:])
            for segment, row in enumerate(
                sorted(cluster_means, key=lambda row: row[1:]), 1
            )
        ],
        f"cluster int, segment int, {', '.join(f'center_{name} double' for name in COORDINATES)}",
    )
    return clustered.join(F.broadcast(centroids), "cluster").selectExpr(
        "region_id",
        *PROFILE_FEATURES,
        "segment",
        f"{distance_sql(COORDINATES, 'center_')} AS distance",
    )


def comparable_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each neighborhood's five exact nearest neighbors by profile, regardless of location."""
    profiles = build_region_profiles(read_tracker(spark, data_dir, "neighborhood"))
    return find_nearest_neighbors(profiles, "region_id", COORDINATES, N_COMPARABLES)
