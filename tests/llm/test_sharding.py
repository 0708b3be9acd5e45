"""Test the random shuffle for exact shard sizes, reproducibility and the expected sampling distribution."""

from collections import Counter
from math import comb
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from hearthcast.limits import MAX_ROWS_PER_KEY
from hearthcast.llm import sharding
from hearthcast.llm.__main__ import main
from hearthcast.llm.sharding import (
    draw_without_replacement,
    sample_block_allocation,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import assert_tables_equal, configured


def has_contiguous_slots(assignments: pd.DataFrame, n_shards: int) -> bool:
    expected = [(i % n_shards, i // n_shards) for i in range(len(assignments))]
    return sorted(zip(assignments.shard, assignments.slot)) == sorted(expected)


def test_draws_follow_the_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([3, 0, 2, 4])
    frequencies = Counter(
        tuple(draw_without_replacement(rng, counts, 4)) for _ in range(6000)
    )
    for sample, frequency in frequencies.items():
        assert frequency / 6000 == pytest.approx(
            np.prod(list(map(comb, counts, sample))) / comb(9, 4), abs=0.02
        )


def test_allocation_matrix_has_exact_marginals_for_trillions_of_rows():
    blocks = np.array([10**12, 0, 7, 2 * 10**12, 5])
    segments = np.array([10**12 + 4] * 3 + [0])
    matrix = np.array(
        [
            sample_block_allocation(block, blocks, segments, seed=-3)
            for block in range(len(blocks))
        ]
    )
    assert (
        (matrix >= 0).all()
        and (matrix.sum(axis=1) == blocks).all()
        and (matrix.sum(axis=0) == segments).all()
    )
    assert matrix[0, :3] == pytest.approx(10**12 / 3, rel=1e-4)


def test_shuffle_is_exact_uniform_and_independent_of_partitioning(spark):
    def assign_shards(df, seed=0):
        return (
            shuffle_into_shards(df, 7, seed=seed)
            .toPandas()
            .sort_values("id", ignore_index=True)
        )

    df = spark.range(20_003)
    baseline = assign_shards(df)
    reseeded = assign_shards(df, seed=1)
    assert has_contiguous_slots(baseline, 7) and baseline.equals(
        assign_shards(df.repartition(3))
    )
    assert np.corrcoef(
        [baseline.id, baseline.shard, baseline.slot, reseeded.slot]
    ) == pytest.approx(np.eye(4), abs=0.03)
    assert (baseline.shard == reseeded.shard).mean() == pytest.approx(1 / 7, abs=0.01)


@pytest.mark.parametrize("n_shards", [1, 50])
def test_edge_case_rows_keep_all_columns_and_get_unique_slots(spark, n_shards):
    texts = [*EDGE_CASE_TEXTS, "x" * 3_000_000, *["same"] * 20]
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_id=[None] * len(texts))
    )
    sharded_df = shuffle_into_shards(docs.selectExpr("*", "'old' AS shard"), n_shards)
    assert has_contiguous_slots(sharded_df.select("shard", "slot").toPandas(), n_shards)
    assert_tables_equal(sharded_df.drop("shard", "slot"), docs.toArrow())


def test_hot_key_does_not_skew_block_sizes(spark):
    df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS key", "if(id % 4 = 0, 0, id) AS value"
    )
    with configured(spark, {MAX_ROWS_PER_KEY.key: 200}):
        with patch.object(
            sharding, "_destination", wraps=sharding._destination
        ) as destination_spy:
            assignments = shuffle_into_shards(df, 4, key=["key"]).toArrow()
        assert_tables_equal(
            shuffle_into_shards(df.repartition(3), 4, key=["key"]), assignments
        )
    block_sizes = destination_spy.call_args.args[0]
    assert block_sizes.max() < 1.3 * block_sizes.mean() and has_contiguous_slots(
        assignments.to_pandas(), 4
    )
    assert_tables_equal(df, assignments.select(["key", "value"]))


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(make_documents(spark, []), 8).collect() == []


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(1000), 4), f"{tmp_path}/shards")
    for shard in range(4):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(250))


def test_manifest_counts_bytes_and_treats_null_text_as_empty(spark, tmp_path):
    make_documents(spark, [None, "", "é", "123456789"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["uniform_shards", "--data", str(tmp_path), "--output", str(tmp_path)])
    rows = spark.read.parquet(f"{tmp_path}/result").orderBy("doc_id").collect()
    assert [(row.size, row.text_crc32) for row in rows] == [
        (1, 0),
        (1, 0),
        (3, 0x0E048D3E),
        (10, 0xCBF43926),
    ]
    assert {(row.law, row.slot, row.grown_shard) for row in rows} == {("rows", 0, None)}
