"""Test skew-safe operators against their plain single-task equivalents."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthcast.functions.splits import HOLDOUT, KEY_HASH, cross_validation, in_sample
from hearthcast.limits import MAX_BROADCAST_BYTES, MAX_ROWS_PER_KEY
from hearthcast.operators import hot_keys, moments, neighbors, ordering
from hearthcast.operators.encoding import build_region_dictionary, with_sparse_vectors
from hearthcast.operators.layout import repartition_deterministically
from hearthcast.operators.lookups import join_lookup
from hearthcast.operators.model_tables import with_split
from hearthcast.operators.moments import (
    Moments,
    collect_cell_moments,
    compute_total_moments,
)
from hearthcast.operators.neighbors import find_nearest_neighbors
from hearthcast.operators.scaling import FeatureRanges
from hearthcast.sources.tables import create_small_dataframe, with_level
from tests.support import assert_tables_equal

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(params=[100, 1000], ids=["two hot keys", "no hot key"])
def any_limit(request, spark):
    spark.conf.set(MAX_ROWS_PER_KEY.key, request.param)


@pytest.fixture
def group(spark):
    return Window.partitionBy("key")


@pytest.fixture
def skewed(spark):
    """Return skewed data: a hot key with half the rows, ties across partitions, many null keys and small groups."""
    rng = random.Random(1)
    keys = rng.choices(["hot", None, *"abcdefgh"], [50, 25, *[2] * 7, 0.3], k=600)
    rows = [
        (key, n, rng.choice([7.0, float(rng.randrange(15))]), rng.randrange(1, 9))
        for n, key in enumerate(keys)
    ]
    return create_small_dataframe(
        spark, rows, "key string, id bigint, value double, amount bigint"
    )


def test_running_totals(skewed, group, any_limit):
    expected = skewed.select(
        "*",
        F.sum("amount").over(group.orderBy("id")).alias("amount_so_far"),
        F.sum("amount").over(group).alias("amount_total"),
    )
    assert_tables_equal(
        ordering.with_running_totals(skewed, ["key"], ["id"], ["amount"]),
        expected.toArrow(),
    )


def test_lag_across_partition_boundaries(skewed, group, any_limit):
    expected = skewed.select(
        "*",
        F.row_number().over(group.orderBy("id")).alias("position"),
        F.count("*").over(group).alias("group_size"),
        F.lag(F.struct("id", "value")).over(group.orderBy("id")).alias("previous"),
    )
    assert_tables_equal(
        ordering.with_previous(skewed, ["key"], "id", ["id", "value"]),
        expected.toArrow(),
    )


def test_ranks_and_medians_with_ties_across_partitions(skewed, group, any_limit):
    expected = skewed.select(
        "*",
        F.count("*").over(group).alias("group_size"),
        F.median("value").over(group).alias("median"),
        F.rank().over(group.orderBy(F.desc("value"))).alias("rank"),
    )
    assert_tables_equal(
        ordering.with_rank_and_median(skewed, ["key"], "value", ["id"]),
        expected.toArrow(),
    )


def test_few_duplicates_mode_aggregates_only_hot_keys_and_preserves_quantiles(
    spark, skewed, any_limit
):
    aggregated, direct = (
        ordering.compute_cumulative_distribution(
            skewed, ["key"], "value", F.col("amount"), few_duplicates
        )
        for few_duplicates in (False, True)
    )
    ranks = ["1", "(weight_total + 1) div 2", "weight_total", "weight_total + 1"]
    quantiles = [ordering.value_at_rank("value", rank) for rank in ranks]
    assert_tables_equal(
        direct.groupBy("key").agg(*quantiles),
        aggregated.groupBy("key").agg(*quantiles).toArrow(),
    )
    sizes = skewed.groupBy("key").agg(F.count("*"), F.count_distinct("value")).collect()
    expected = {
        key: n_values if n_rows > MAX_ROWS_PER_KEY.of(spark) else n_rows
        for key, n_rows, n_values in sizes
    }
    assert dict(direct.groupBy("key").count().collect()) == expected


def test_hot_key_is_sorted_across_multiple_partitions(skewed):
    result = ordering.with_row_number(skewed, ["key"], ["id"]).select(
        "key", "position", F.spark_partition_id().alias("task")
    )
    assert result.toPandas().query("key == 'hot'").task.nunique() > 1


def test_finds_all_hot_keys_and_salts_join_when_too_large_to_broadcast(spark):
    df = spark.range(0, 120_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, -1, id div 10) AS key"
    )
    hot_keys_df = hot_keys.find_hot_keys(df, ["key"])
    assert hot_keys_df.count() == 12_001
    joined_df = hot_keys.join_broadcast_or_salted(
        df, hot_keys_df, ["key"], "left_semi"
    ).select("key", F.spark_partition_id().alias("task"))
    result = joined_df.toPandas()
    assert len(result) == 120_000 and result.query("key == -1").task.nunique() > 1


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_lookup_join_above_and_below_broadcast_threshold(
    spark, skewed, any_limit, max_broadcast_bytes
):
    spark.conf.set(MAX_BROADCAST_BYTES.key, max_broadcast_bytes)
    lookup = create_small_dataframe(
        spark, [("hot", 1), ("a", 2), ("b", 3), ("unused", 4)], "key string, entry int"
    )
    assert_tables_equal(
        join_lookup(skewed, lookup, ["key"]),
        skewed.join(lookup, "key", "left").toArrow(),
    )


def test_deterministic_repartition_preserves_and_balances_duplicates_and_ignores_input_order(
    spark,
):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id div 2) AS value")

    def collect_layout(input_df):
        return (
            repartition_deterministically(input_df)
            .select("value", F.spark_partition_id().alias("task"))
            .toPandas()
        )

    baseline = collect_layout(df)
    pd.testing.assert_frame_equal(
        baseline, collect_layout(df.repartition(5).sortWithinPartitions(F.rand(3)))
    )
    assert sorted(baseline.value) == sorted(df.toPandas().value)
    assert baseline.query("value == -1").task.value_counts().tolist() == [
        6667,
        6667,
        6666,
    ]


def test_deterministic_repartition_shuffles_once_without_skew(spark, capsys):
    repartition_deterministically(
        spark.range(60_000).selectExpr("id div 2 AS value")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


@pytest.mark.parametrize("cores_per_merge", [1, 1000], ids=["two stages", "one stage"])
def test_moments_are_numerically_stable_with_large_offsets(
    spark, monkeypatch, cores_per_merge
):
    monkeypatch.setattr(moments, "CORES_PER_MERGE", cores_per_merge)
    rng = np.random.default_rng(0)
    values = rng.normal(size=(500, 3)) + [0, 1e9, 2020]
    pdf = pd.DataFrame(values, columns=list("abc")).assign(key=np.arange(500) % 4)
    df = spark.createDataFrame(pdf).repartition(7)
    total = collect_cell_moments(df, ["key"], list("abc")).total()
    assert total.count == 500
    assert total.scatter == pytest.approx(np.cov(values.T, ddof=0) * 500, abs=1e-4)
    assert (total.low, total.high) == (
        pytest.approx(values.min(axis=0)),
        pytest.approx(values.max(axis=0)),
    )
    weighted = compute_total_moments(
        df.withColumn("times", F.col("key") + 1), list("abc"), repeats="times"
    )
    assert weighted.pack() == pytest.approx(
        Moments.of(values.repeat(np.arange(500) % 4 + 1, axis=0)).pack(), abs=1e-3
    )


def test_splits_have_expected_proportions_and_are_independent(spark):
    keys_df = spark.range(30_000).selectExpr(
        "id AS region_id",
        "'condo' AS property_type",
        "date'2020-03-01' AS period_begin",
    )
    split_columns = {
        "held": HOLDOUT.part() == 0,
        "fold": cross_validation("zip").part(),
        "sampled": in_sample(15),
    }
    rows = with_split(keys_df, "zip").withColumns(split_columns).toPandas()
    train = rows[rows.is_train]
    assert rows[KEY_HASH].between(0, 2**32).all()
    assert rows.is_train.mean() == pytest.approx(0.8, abs=0.01)
    assert train.groupby("fold").held.mean().tolist() == pytest.approx(
        [0.2] * 3, abs=0.015
    )
    assert rows.groupby(["is_train", "fold"]).sampled.mean().tolist() == pytest.approx(
        [0.15] * 6, abs=0.025
    )


def test_scaling_and_one_hot_encoding_match_spark_ml(spark):
    schema = "id int, region string, x double, constant double"
    names = ["b", "b", "a", "c", "c", None]
    train = create_small_dataframe(
        spark, [(n, name, float(n), 1.0) for n, name in enumerate(names)], schema
    )
    df = train.union(
        create_small_dataframe(
            spark, [(6, "unseen", -5.0, 0.0), (7, "a", 10.0, 2.0)], schema
        )
    )
    stages = [
        StringIndexer(inputCol="region", outputCol="index", handleInvalid="keep"),
        OneHotEncoder(inputCol="index", outputCol="indicators"),
        VectorAssembler(inputCols=["x", "constant", "indicators"], outputCol="vector"),
        MinMaxScaler(inputCol="vector", outputCol="scaled"),
    ]
    expected = Pipeline(stages=stages).fit(train).transform(df).orderBy("id").collect()

    dictionary = build_region_dictionary(with_level(train, "county"))
    vectors = (
        with_sparse_vectors(df, ["x", "constant"], dictionary).orderBy("id").collect()
    )
    scaled = (
        df.withColumns(FeatureRanges.fit(train, ["x", "constant"]).scaled())
        .orderBy("id")
        .collect()
    )
    for expected_row, sparse_row, scaled_row in zip(
        expected, vectors, scaled, strict=True
    ):
        dense = expected_row.vector.toArray()
        assert (sparse_row.vector_size, sparse_row.slots) == (
            len(dense),
            np.flatnonzero(dense).tolist(),
        )
        assert sparse_row.slot_values == dense[dense != 0].tolist()
        assert [scaled_row.x, scaled_row.constant] == pytest.approx(
            expected_row.scaled.toArray()[:2]
        )


GAUSSIAN_POINTS = np.random.default_rng(5).normal(size=(400, 3))
POINT_CLOUDS = {
    "spread with far outliers": np.vstack(
        [GAUSSIAN_POINTS, [[500, 0, 0], [-80, 90, 3]]]
    ),
    "a third on one spot": np.vstack(
        [GAUSSIAN_POINTS, np.zeros((200, 3)), np.ones((3, 3))]
    ),
    "a tight cluster": np.vstack([GAUSSIAN_POINTS, 0.3 + 1e-9 * GAUSSIAN_POINTS[:200]]),
    "a lattice full of ties": np.indices((5, 5, 5)).reshape(3, -1).T.astype(float),
    "too few points": GAUSSIAN_POINTS[:4],
    "all equal": np.zeros((9, 3)),
    "one point": GAUSSIAN_POINTS[:1],
}


@pytest.mark.parametrize("points", POINT_CLOUDS.values(), ids=POINT_CLOUDS)
def test_nearest_neighbors_are_exact(spark, points):
    expected = []
    for point_id, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = sorted(
            (distance, neighbor_id)
            for neighbor_id, distance in enumerate(distances)
            if neighbor_id != point_id
        )[:5]
        expected += [
            (point_id, rank, neighbor_id, distance)
            for rank, (distance, neighbor_id) in enumerate(nearest, 1)
        ]
    rows = [(n, *point) for n, point in enumerate(points)]
    df = create_small_dataframe(spark, rows, "id bigint, x double, y double, z double")
    result = find_nearest_neighbors(df, "id", list("xyz"), 5)
    assert_tables_equal(result, pd.DataFrame(expected, columns=result.columns), abs=0)


def test_candidate_pairs_scale_linearly_on_heavy_tailed_points(spark, monkeypatch):
    spark.conf.set(MAX_ROWS_PER_KEY.key, 1000)
    spark.conf.set(MAX_BROADCAST_BYTES.key, MAX_BROADCAST_BYTES.default)
    n_pairs, original = [], neighbors._pairs_in_reach

    def record_pair_count(*args):
        pairs = original(*args)
        n_pairs.append(pairs.count())
        return pairs.limit(0)

    monkeypatch.setattr(neighbors, "_pairs_in_reach", record_pair_count)
    for n_points in (10_000, 40_000):
        coordinate_exprs = (
            "randn(1) * if(id % 100 = 0, 30, 1) AS a",
            "randn(20) AS b",
            "randn(300) AS c",
            "randn(4000) AS d",
        )
        find_nearest_neighbors(
            spark.range(0, n_points, numPartitions=4).selectExpr(
                "id", *coordinate_exprs
            ),
            "id",
            list("abcd"),
            5,
        )
    assert n_pairs[1] / 40_000 < 1.25 * n_pairs[0] / 10_000 < 300
