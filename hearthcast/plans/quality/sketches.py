"""Approximate statistics from fixed-size sketches, shuffling one sketch per task and group instead of raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.values import positive_or_null
from hearthcast.operators.model_tables import build_complete_sales
from hearthcast.operators.reshape import posexplode_values
from hearthcast.schema import MONTH_KEY, SALE_FEATURES, SALE_PRICE, SERIES_KEY
from hearthcast.sources.tables import (
    read_tracker,
    read_trackers,
    create_small_dataframe,
)

PERCENTILES = (5, 25, 50, 75, 95, 99)
N_BINS = 10

# The relative rank error of an approximate quantile is at most 1 / accuracy.
PRICE_ACCURACY = 5000
BIN_ACCURACY = 1000

# A theta sketch of 2^14 entries is exact up to that cardinality and has a standard error of 0.8% above it.
SKETCH_BITS = 14

# Pre-merge sketches in groups of this many tasks so that no single task has to merge them all.
TASKS_PER_MERGE = 500


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of the sale price per level and year."""
    prices_df = (
        read_trackers(spark, data_dir)
        .withColumn("price", positive_or_null(SALE_PRICE))
        .filter("price IS NOT NULL")
    )
    quantiles_df = prices_df.groupBy(
        "geo_level", F.year("period_begin").alias("year")
    ).agg(
        F.count("*").alias("n_values"),
        F.percentile_approx(
            "price", [percentile / 100 for percentile in PERCENTILES], PRICE_ACCURACY
        ).alias("price"),
        F.lit(list(PERCENTILES)).alias("percentile_no"),
    )
    exploded_df = quantiles_df.selectExpr(
        "geo_level", "year", "n_values", "inline(arrays_zip(percentile_no, price))"
    )
    return exploded_df.select("geo_level", "year", "percentile_no", "n_values", "price")


def approx_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of regions, series and series months per level, by year and overall.

    A theta sketch keeps the lowest hashes, so estimates are unaffected by row order or duplicates.
    The overall counts merge the yearly sketches instead of rescanning the data.
    """
    keys = {
        "n_regions": ("region_id",),
        "n_series": SERIES_KEY,
        "n_series_months": MONTH_KEY,
    }
    sketches = (
        F.theta_sketch_agg(F.xxhash64(*key), SKETCH_BITS).alias(name)
        for name, key in keys.items()
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in keys
    )
    return (
        read_trackers(spark, data_dir)
        .withColumn("merge_no", F.floor(F.spark_partition_id() / TASKS_PER_MERGE))
        .groupBy("geo_level", F.year("period_begin").alias("year"), "merge_no")
        .agg(F.count("*").alias("n_rows"), *sketches)
        .withColumn("span", F.expr("explode(array(string(year), 'all'))"))
        .groupBy("geo_level", "span")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each neighborhood feature by its approximate deciles and compute the exact mean price per bin."""
    sales_df = build_complete_sales(read_tracker(spark, data_dir, "neighborhood"))
    probabilities = [bin_no / N_BINS for bin_no in range(1, N_BINS)]
    # Collect the edges to the driver (one row per feature) so the bin counts use exactly the reported edges.
    edge_rows = (
        sales_df.select(posexplode_values(SALE_FEATURES))
        .groupBy("position")
        .agg(
            F.count("*"),
            F.array_append(
                F.percentile_approx("value", probabilities, BIN_ACCURACY),
                F.max("value"),
            ),
        )
        .collect()
    )
    bins_df = create_small_dataframe(
        spark,
        [
            (position, SALE_FEATURES[position], bin_no, n_total, edge)
            for position, n_total, edges in edge_rows
            for bin_no, edge in enumerate(edges, 1)
        ],
        "position int, feature string, bin_no int, n_total bigint, upper_edge double",
    )
    edges_by_position = F.lit([edges for *_, edges in sorted(edge_rows)]).cast(
        "array<array<double>>"
    )
    bin_no = F.expr(
        " + ".join(
            [
                "1",
                *(
                    f"int(value > edges[{edge_index}])"
                    for edge_index in range(N_BINS - 1)
                ),
            ]
        )
    )
    bin_stats_df = (
        sales_df.select("label", posexplode_values(SALE_FEATURES))
        .withColumn("edges", F.get(edges_by_position, "position"))
        .groupBy("position", bin_no.alias("bin_no"))
        .agg(F.count("*").alias("n_rows"), F.avg("label").alias("mean_label"))
    )
    return bins_df.join(bin_stats_df, ["position", "bin_no"], "left").selectExpr(
        "feature",
        "bin_no",
        "n_total",
        "upper_edge",
        "coalesce(n_rows, 0) AS n_rows",
        "mean_label",
    )
