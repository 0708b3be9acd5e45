"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Similar sets have similar sizes and a small Hamming distance. For each size band, the shingle hash space
is partitioned into *groups* of three *parts*, and a set gets one signature for each pair of parts in a
group, computed from its elements in them. It takes two differing elements to change all three signatures
of a group, and there are more groups than a similar pair's differences can fully change. Similar sets
therefore share a signature.

Extra groups beyond that minimum give each set a pruning budget (``spares``) for dropping its most frequent
signatures, which come from boilerplate. Pruning causes no false negatives: the rarest signature that two
similar sets share is dropped by neither.
"""

from fractions import Fraction
from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np

from hearthcast.llm.hashing import mix_bits
from hearthcast.llm.slices import lengths_to_offsets

PARTS = 3
SUBSETS = list(combinations(range(PARTS), PARTS - 1))

# Extra groups: a fraction for pruning boilerplate, plus a constant so that elements of tiny sets rarely collide.
EXTRA_GROUP_SHARE = 0.15
EXTRA_GROUPS = 10


class Signatures(NamedTuple):
    """Signature ``keys`` with the signer and group of each, plus each signer's pruning budget (``spares``).

    A signer identifies a (set, size band) pair: the set in row r is signer 2r in its own band and 2r + 1 in
    the band below. An odd group number means the group has three signatures; an even one means two.
    """

    keys: np.ndarray
    signers: np.ndarray
    groups: np.ndarray
    spares: np.ndarray


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> Signatures:
    """Compute signatures for concatenated sorted sets, in each set's band and, if it may match there, the one below."""
    signers, bands, n_groups, max_distances = _assign_size_bands(sizes, threshold)
    rows = signers // 2
    group_offsets = lengths_to_offsets(n_groups)[:-1]
    set_offsets = lengths_to_offsets(sizes)
    group_signers = np.repeat(signers, n_groups)

    def find_part_ends(row: int, n_parts: int) -> np.ndarray:
        boundaries = np.arange(1, n_parts, dtype=np.uint64) * np.uint64(
            (1 << 64) // n_parts
        )
        return set_offsets[row] + np.append(
            np.searchsorted(
                shingles[set_offsets[row] : set_offsets[row + 1]], boundaries
            ),
            sizes[row],
        )

    # Parts are hash ranges, so each is a contiguous slice of the sorted set, fingerprinted by the sum of its hashes.
    ends = np.concatenate(
        [
            set_offsets[:0],
            *map(find_part_ends, rows.tolist(), (PARTS * n_groups).tolist()),
        ]
    )
    starts = np.roll(ends, 1)
    starts[PARTS * group_offsets] = set_offsets[rows]
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    sums = (prefix_sums[ends] - prefix_sums[starts]).reshape(-1, PARTS)
    is_nonempty = (ends > starts).reshape(-1, PARTS)

    # Signatures of two empty parts are extremely common, so emit them only for sets that need them for correctness.
    mismatch_cost = np.minimum(is_nonempty @ np.ones(PARTS, np.int8), 2)
    budgets = np.bincount(group_signers, mismatch_cost, 2 * len(sizes)).astype(np.int64)
    budgets[signers] -= max_distances + 1
    needs_empty = (budgets < 0)[group_signers]
    is_used = np.stack(
        [is_nonempty[:, a] | is_nonempty[:, b] | needs_empty for a, b in SUBSETS],
        axis=1,
    )

    groups = np.arange(len(group_signers)) - np.repeat(group_offsets, n_groups)
    group_seeds = mix_bits(np.repeat(bands << 40, n_groups) + groups)
    keys = np.stack(
        [
            group_seeds + np.uint64(i) + sums[:, a] + sums[:, b]
            for i, (a, b) in enumerate(SUBSETS)
        ],
        axis=1,
    )
    used_idx = np.flatnonzero(is_used)
    group_idx = used_idx // len(SUBSETS)
    tagged_groups = 2 * groups + (mismatch_cost == 2)
    return Signatures(
        mix_bits(keys.ravel()[used_idx]),
        group_signers[group_idx],
        tagged_groups[group_idx],
        budgets,
    )


def select_required_signatures(shared: Signatures, counts: np.ndarray) -> np.ndarray:
    """Return the indices of the shared signatures (corpus ``counts`` above 1) that cannot be pruned.

    Signatures are pruned in descending order of frequency. Dropping one of a group's three signatures lowers
    the number of differences needed for a full mismatch by one, as does dropping its last. The cumulative
    cost must stay within the signer's pruning budget.
    """
    order = np.lexsort((shared.keys, -counts, shared.signers))
    signers = shared.signers[order].astype(np.int64)
    groups = shared.groups[order]
    group_order = np.argsort(group_keys := (signers << 32) + groups, kind="stable")
    rank_in_group = np.empty(len(order), np.int64)
    rank_in_group[group_order] = np.arange(len(order)) - np.searchsorted(
        group_keys[group_order], group_keys[group_order]
    )
    cumulative_cost = lengths_to_offsets(2 + groups % 2 - rank_in_group != 2)
    return order[
        cumulative_cost[1:] - cumulative_cost[np.searchsorted(signers, signers)]
        > shared.spares[signers]
    ]


def _assign_size_bands(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return each signer's id, size band, group count and maximum Hamming distance to a similar set.

    A pair is matched in the band of its smaller set. Bands grow by a factor of ``1 / threshold``, so the
    larger set falls in the same band or the next.
    """
    num = threshold.numerator
    denom = threshold.denominator
    band_edges = [1]
    while band_edges[-1] <= sizes.max(initial=1):
        band_edges.append(max(band_edges[-1] + 1, ceil(band_edges[-1] / threshold)))
    band_max = np.array(band_edges[1:]) - 1

    rows = np.flatnonzero(sizes)
    own_band = np.searchsorted(band_max, sizes[rows])
    size = sizes[rows].astype(np.int64)
    lower_band_max = np.where(own_band > 0, band_max[own_band - 1], 0)
    can_match_lower = lower_band_max * denom >= size * num
    bands = np.concatenate([own_band, own_band[can_match_lower] - 1])
    max_dist_own = size * (denom - num) // num
    max_dist_lower = (size + lower_band_max) * (denom - num) // (denom + num)

    min_groups = band_max * (denom - num) // num // 2 + 1
    n_groups = (min_groups * (1 + EXTRA_GROUP_SHARE)).astype(np.int64) + EXTRA_GROUPS
    signers = np.concatenate([2 * rows, 2 * rows[can_match_lower] + 1])
    return (
        signers,
        bands,
        n_groups[bands],
        np.concatenate([max_dist_own, max_dist_lower[can_match_lower]]),
    )
