"""Test embedding deduplication against all-pairs cosine similarity in double precision."""

from math import inf, nan

import numpy as np
import pytest

from hearthcast.llm import embeddings
from hearthcast.llm.embeddings import (
    Quantized,
    group_similar_embeddings,
    find_candidate_pairs,
)
from hearthcast.llm.queries import embedding_dedup
from hearthcast.llm.statements import EMBEDDING_DEDUP_SQL
from hearthcast.sources.tables import create_small_dataframe
from tests.llm.made_up import run_sql, with_conflicting_columns
from tests.support import assert_tables_equal

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_near_threshold_vectors(dimensions, n_vectors=400):
    """Generate clusters with pairwise cosine similarities near 0.9. Heavy tails make the quantization coarse."""
    rng = np.random.default_rng(dimensions)
    centers = rng.standard_t(2, size=(6, dimensions))
    centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    noise = (
        rng.normal(size=(n_vectors, dimensions))
        * rng.uniform(0.25, 0.55, (n_vectors, 1))
        / dimensions**0.5
    )
    return (centers[rng.integers(6, size=n_vectors)] + noise) * 10.0 ** rng.integers(
        -9, 9, (n_vectors, 1)
    )


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_similarity_bounds_never_miss_or_falsely_confirm_a_match(
    monkeypatch, dimensions
):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 150)
    vectors = make_near_threshold_vectors(dimensions)
    indices = np.arange(400)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    left, right, is_certain = map(
        np.concatenate,
        zip(*find_candidate_pairs(Quantized.of(vectors), indices, indices, 0.9)),
    )
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    assert (cosines[left, right] >= 0.9).sum() == (cosines >= 0.9).sum() > 0
    assert (cosines[left, right][is_certain] >= 0.9).all() and cosines[
        left, right
    ].min() > 0.7


def test_matches_brute_force_with_many_blocks_duplicates_and_invalid_vectors(
    spark, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 30)
    valid = make_near_threshold_vectors(16).tolist()
    invalid = [
        None,
        [],
        [0.0] * 16,
        [-0.0] * 16,
        *([bad, *valid[0][1:]] for bad in (None, nan, inf, -inf)),
    ]
    vectors = [
        *invalid,
        *valid,
        *[valid[7]] * 200,
        *invalid,
        [1.0, 1.0],
        [2.0, 2.1],
        [1.0, 1.0, 0.0],
    ]
    create_small_dataframe(spark, enumerate(vectors, -5), VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_tables_equal(
        embedding_dedup(spark, str(tmp_path)),
        run_sql(EMBEDDING_DEDUP_SQL, str(tmp_path), "embeddings"),
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 3.0]),
        (3, [4.0, -3.0001]),
        *[(8, [0.0, -1.0])] * 2,
        (None, [1.0, 0.0]),
    ]
    result = group_similar_embeddings(
        with_conflicting_columns(create_small_dataframe(spark, rows, VECTORS_SCHEMA)),
        threshold=0.8,
    )
    assert list(map(tuple, result.orderBy("vec_id").collect())) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (8, 1, 8, True),
        (8, 1, 8, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        group_similar_embeddings(
            create_small_dataframe(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_tables_equal(
        embedding_dedup(spark, data_dir),
        run_sql(EMBEDDING_DEDUP_SQL, data_dir, "embeddings"),
    )
