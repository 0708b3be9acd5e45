"""What a task of the region forest computes and holds, on trees and rows made up for the tests."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from hearthcast.models.region_forest import splitting
from hearthcast.models.region_forest.stretches import RowBlock
from hearthcast.models.region_forest.trees import NO_SPLIT, REGION_FEATURE, Trees

N_FEATURES, N_BINS = 15, 32
REGION_NAMES = tuple(f"region {index:02}" for index in range(N_BINS))


def make_random_trees(n_trees, depth):
    rng = np.random.default_rng(depth)
    split_shape = (n_trees, 2**depth - 1)
    feature = rng.integers(REGION_FEATURE, N_FEATURES, split_shape, np.int32)
    cut = rng.integers(12, 20, split_shape, np.int32)
    feature[:, 9::10], cut[:, 9::10] = 0, NO_SPLIT
    node_shape = n_trees, 2 ** (depth + 1) - 1
    return Trees(
        feature, cut, np.full(node_shape, 1e6), np.zeros(node_shape), REGION_NAMES
    )


def random_stretch(seed, n_rows=2000):
    rng = np.random.default_rng(seed)
    hashes = rng.integers(-(2**63), 2**63, n_rows)
    bins = rng.integers(0, N_BINS, (n_rows, N_FEATURES), np.uint8)
    region = np.zeros(n_rows, np.int32)
    return RowBlock(
        0,
        pa.array([REGION_NAMES[seed]]),
        hashes,
        rng.random(n_rows),
        bins,
        region,
        hashes[:1],
        np.ones(1, bool),
    )


def test_task_holds_one_copy_of_histograms_regardless_of_block_count(monkeypatch):
    monkeypatch.setattr(
        splitting.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    monkeypatch.setattr(splitting, "unpack_stretches", iter)
    level = splitting.Level.of(make_random_trees(40, 7), 40, N_FEATURES, N_BINS)
    blocks = [*map(random_stretch, range(4))]
    n_first_block_sums = sum(map(len, level.leaf_sums(blocks[:1])))
    tracemalloc.start()
    try:
        assert sum(map(len, level.leaf_sums(blocks))) >= n_first_block_sums
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.3 * level.features.size * N_BINS * 2 * 8


@pytest.mark.parametrize("depth", [0, 3, 5, 6, 10])
def test_columnar_leaf_lookup_matches_row_wise_traversal(depth):
    trees = make_random_trees(3, depth)
    bins = random_stretch(0).bins
    region_indices = (np.arange(len(bins)) % N_BINS - 1).astype(np.int8)
    row_indices = np.arange(0, len(bins), 3)
    for tree in range(len(trees)):
        *_, node = trees.descend(
            tree, np.column_stack([region_indices, bins]), row_indices
        )
        assert (
            trees.leaves(tree, bins.T.copy(), region_indices, row_indices).tolist()
            == (node - trees.first_leaf).tolist()
        )


@pytest.mark.parametrize("n_regions", [5, 5000])
def test_sums_by_region_handles_low_and_high_cardinality(n_regions):
    rng = np.random.default_rng(0)
    leaf = rng.integers(8, size=300)
    region = np.sort(rng.integers(n_regions, size=300))
    measures = (rng.integers(1, 4, 300) * 1.0, rng.normal(size=300))
    expected = np.zeros((2, 8, n_regions))
    for total, measure in zip(expected, measures):
        np.add.at(total, (leaf, region), measure)
    leaf_ids, region_ids, sums = splitting._sums_by_region(leaf, region, measures)
    assert np.array_equal(
        [leaf_ids, region_ids], expected[0].nonzero()
    ) and sums == pytest.approx(expected[:, leaf_ids, region_ids])
