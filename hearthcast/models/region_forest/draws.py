"""Deterministic bootstrap sampling per tree and feature subsampling per leaf.

Sampling depends on the seed and on a row's or region's hash rather than its position. Results are
therefore stable across task retries and independent of partitioning and row order, and a smaller
forest is identical to the first trees of a larger one, truncated to the same depth.
"""

from math import ceil, exp, factorial

import numpy as np

from hearthcast.functions.splits import SEED
from hearthcast.operators.batches import take_unchecked

# Each leaf considers one in this many numeric features, and the same fraction of the region indicators.
FEATURE_SUBSET_DIVISOR = 3

# Each hash seeds a multiplicative generator modulo 2^64, with a multiplier from Steele and Vigna (2021).
_MULTIPLIER = 0xF1357AEA2E62A9C5
_DRAWS_PER_TREE = 100_003

# Lookup table from a 12-bit random value to a row's bootstrap count, which is Poisson with mean 1.
_N_RANDOM_BUCKETS = 1 << 12
_POISSON_CDF = np.cumsum([exp(-1) / factorial(k) for k in range(8)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(_N_RANDOM_BUCKETS) + 0.5) / _N_RANDOM_BUCKETS
).astype(np.uint8)


def bootstrap_counts(row_hashes: np.ndarray, tree_id: int) -> np.ndarray:
    """Return the number of times each row appears in the tree's bootstrap sample."""
    return take_unchecked(
        _POISSON_LOOKUP, _top_bits(row_hashes * _jump_ahead_multipliers(tree_id, 1))
    )


def feature_subsets(tree_id: int, n_leaves: int, n_features: int) -> np.ndarray:
    """Return the candidate feature indices for each leaf in a tree level."""
    random_keys = np.random.default_rng([SEED, tree_id, n_leaves]).random(
        (n_leaves, n_features)
    )
    return random_keys.argsort(axis=1)[:, : ceil(n_features / FEATURE_SUBSET_DIVISOR)]


def is_region_split_candidate(
    tree_id: int, n_leaves: int, leaves: np.ndarray, region_hashes: np.ndarray
) -> np.ndarray:
    """Return whether the region is a split candidate for each (leaf, region) pair in a tree level."""
    multipliers = _jump_ahead_multipliers(
        tree_id * _DRAWS_PER_TREE + n_leaves, n_leaves
    )
    return (
        _top_bits(region_hashes * multipliers[leaves])
        < _N_RANDOM_BUCKETS // FEATURE_SUBSET_DIVISOR
    )


def _jump_ahead_multipliers(offset: int, count: int) -> np.ndarray:
    """Return the multipliers that advance a generator from its seed to the next ``count`` states after ``offset``."""
    base_multiplier = np.uint64(pow(_MULTIPLIER, SEED + offset, 1 << 64))
    return (np.full(count, _MULTIPLIER, np.uint64).cumprod() * base_multiplier).view(
        np.int64
    )


def _top_bits(states: np.ndarray) -> np.ndarray:
    """Return the 12 most significant bits, which have the best statistical quality."""
    return (states.view(np.uint64) >> np.uint64(52)).view(np.int64)
