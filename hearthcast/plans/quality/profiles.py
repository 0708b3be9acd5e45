"""Exact statistics of the raw measures, including duplicates and superseded versions."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthcast.functions.statistics import varies
from hearthcast.functions.values import finite_or_null, positive_or_null
from hearthcast.operators.batches import groups, to_matrix
from hearthcast.operators.model_tables import TARGETS
from hearthcast.operators.moments import (
    Moments,
    packed_count,
    pair_correlation,
    reduce_moments,
)
from hearthcast.operators.ordering import (
    compute_cumulative_distribution,
    with_running_totals,
    value_at_rank,
)
from hearthcast.operators.reshape import name_at, posexplode_values
from hearthcast.schema import LIST_PRICE, MEASURES, SALE_PRICE
from hearthcast.sources.folders import materialize
from hearthcast.sources.tables import (
    read_releases,
    read_tracker,
    read_trackers,
    create_small_dataframe,
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value and zero counts, min, max, mean and standard deviation per level and measure."""
    values_df = read_trackers(spark, data_dir).select(
        "geo_level", posexplode_values(MEASURES)
    )
    profile_df = (
        values_df.withColumn("usable", finite_or_null("value"))
        .groupBy("geo_level", "position")
        .agg(
            F.expr("count(*) - count(value) AS n_null"),
            F.expr("count(value) - count(usable) AS n_nonfinite"),
            F.expr("count(usable) AS n_finite"),
            F.expr("count_if(usable = 0) AS n_zero"),
            F.expr("min(usable) AS min_value"),
            F.expr("max(usable) AS max_value"),
            F.expr("avg(usable) AS mean_value"),
            F.expr(
                "if(min(usable) = max(usable), 0D, stddev_pop(usable)) AS stddev_value"
            ),
        )
    )
    return profile_df.withColumn("position", name_at(MEASURES)).withColumnRenamed(
        "position", "measure"
    )


def label_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw and log distributions of sale and list prices to help choose a target transform."""
    price_columns = (SALE_PRICE, LIST_PRICE)
    keys = ["geo_level", "position"]
    values_df = read_trackers(spark, data_dir).select(
        "geo_level",
        posexplode_values([positive_or_null(name) for name in price_columns]),
    )
    values_df = values_df.filter("value IS NOT NULL")

    # Every target transform is monotonic, so all medians can be derived from the two middle prices.
    cumulative_df = compute_cumulative_distribution(values_df, keys, "value")
    median_bounds_df = cumulative_df.groupBy(*keys).agg(
        value_at_rank("value", "(weight_total + 1) div 2").alias("lower"),
        value_at_rank("value", "weight_total div 2 + 1").alias("upper"),
    )
    distribution_aggs = [
        F.struct(
            F.avg(target.name).alias("mean_value"),
            F.when(varies(target.name), F.stddev_pop(target.name))
            .otherwise(0.0)
            .alias("stddev_value"),
            F.when(varies(target.name), F.skewness(target.name)).alias("skewness"),
            F.when(varies(target.name), F.kurtosis(target.name)).alias(
                "excess_kurtosis"
            ),
        ).alias(target.name)
        for target in TARGETS
    ]
    transformed_df = values_df.withColumns(
        {target.name: target.from_price(F.col("value")) for target in TARGETS}
    )
    stats_df = (
        transformed_df.groupBy(*keys)
        .agg(F.count("*").alias("n_values"), *distribution_aggs)
        .join(median_bounds_df, keys)
    )
    target_structs = [
        F.struct(
            F.lit(target.name).alias("target"),
            (
                (target.from_price(F.col("lower")) + target.from_price(F.col("upper")))
                / 2
            ).alias("median_value"),
            F.col(target.name).alias("shape"),
        )
        for target in TARGETS
    ]
    return stats_df.select(
        *keys, "n_values", F.inline(F.array(*target_structs))
    ).select(
        "geo_level",
        name_at(price_columns).alias("measure"),
        "target",
        "n_values",
        "shape.mean_value",
        "median_value",
        "shape.stddev_value",
        "shape.skewness",
        "shape.excess_kurtosis",
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures per level, using rows where both values are finite."""

    def compute_pairwise_moments(batch: pa.Table) -> Iterator[tuple[tuple, Moments]]:
        measures = to_matrix(batch, MEASURES)
        for (level,), group_rows in groups(batch, ["geo_level"]):
            values = measures[group_rows]
            # Aggregate complete rows once for all pairs; only incomplete rows need filtering per pair.
            is_complete = np.isfinite(values).all(axis=1)
            complete_moments = Moments.of(values[is_complete])
            incomplete_values = np.ascontiguousarray(values[~is_complete].T)
            is_finite = np.isfinite(incomplete_values)
            for a, b in combinations(range(len(MEASURES)), 2):
                pair_values = incomplete_values[[a, b]].compress(
                    is_finite[a] & is_finite[b], axis=1
                )
                yield (level, MEASURES[a], MEASURES[b]), complete_moments.select(
                    [a, b]
                ) + Moments.of(pair_values.T)

    key_schema = StructType.fromDDL(
        "geo_level string, measure_a string, measure_b string"
    )
    moments_df = reduce_moments(
        read_trackers(spark, data_dir).select("geo_level", *MEASURES),
        compute_pairwise_moments,
        key_schema,
        width=2,
    )
    return moments_df.select(
        *key_schema.names,
        packed_count().alias("n_rows"),
        pair_correlation().alias("correlation"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's mean, missing rate and distribution between the releases and the county history.

    ``ks_distance`` is the exact two-sample Kolmogorov-Smirnov statistic.
    """
    sides = ("old", "new")
    history_df = read_tracker(spark, data_dir, "county").withColumn(
        "side", F.lit("old")
    )
    combined_df = history_df.unionByName(
        read_releases(spark, data_dir).withColumn("side", F.lit("new"))
    )
    counts_df = (
        combined_df.select(
            "side", posexplode_values([finite_or_null(name) for name in MEASURES])
        )
        .groupBy("position", "value")
        .agg(*(F.expr(f"count_if(side = '{side}') AS rows_{side}") for side in sides))
        .withColumns(
            {side: F.expr(f"if(value IS NULL, 0, rows_{side})") for side in sides}
        )
    )
    drift_df = (
        with_running_totals(materialize(counts_df), ["position"], ["value"], sides)
        .groupBy("position")
        .agg(
            *(F.expr(f"sum({side}) AS n_{side}") for side in sides),
            *(
                F.expr(f"try_divide(sum(value * {side}), sum({side})) AS mean_{side}")
                for side in sides
            ),
            *(
                F.expr(
                    f"try_divide(sum(rows_{side} - {side}), sum(rows_{side})) AS missing_{side}"
                )
                for side in sides
            ),
            F.expr(
                "max(abs(try_divide(old_so_far, old_total) - try_divide(new_so_far, new_total))) AS ks_distance"
            ),
        )
    )
    measures_df = create_small_dataframe(
        spark, enumerate(MEASURES), "position int, measure string"
    )
    return (
        measures_df.join(drift_df, "position", "left")
        .drop("position")
        .fillna(0, [f"n_{side}" for side in sides])
    )
