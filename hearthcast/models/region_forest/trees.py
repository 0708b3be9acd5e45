"""Array representation of a forest's trees, compact enough to send to every task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthcast.operators.batches import take_unchecked

# Sentinels: the feature index of a region indicator split, and the cut of an unsplit node.
REGION_FEATURE = -1
NO_SPLIT = np.iinfo(np.int32).max - 1

_COMPARED_LEVELS = 5


@dataclass(frozen=True)
class Trees:
    """Complete binary trees, one per array row. Node 0 is the root; node i has children 2i+1 and 2i+2.

    A row goes to the right child if its bin for ``feature`` exceeds ``cut`` or, for ``REGION_FEATURE``,
    if its region is ``regions[cut]``. An unsplit node sends all rows to its left child.
    ``weight`` and ``value`` are the count and mean label of the bootstrap samples that reach a node.
    """

    feature: np.ndarray
    cut: np.ndarray
    weight: np.ndarray
    value: np.ndarray
    regions: tuple[str, ...]

    @classmethod
    def roots(cls, weight: np.ndarray, value: np.ndarray) -> "Trees":
        """Create trees of depth 0."""
        no_splits = np.zeros((len(weight), 0), np.int32)
        return cls(no_splits, no_splits, weight[:, None], value[:, None], ())

    def __len__(self) -> int:
        return len(self.value)

    @property
    def first_leaf(self) -> int:
        return self.feature.shape[1]

    @property
    def n_leaves(self) -> int:
        return self.first_leaf + 1

    @property
    def depth(self) -> int:
        return self.first_leaf.bit_length()

    def deeper(self, splits: pa.Table) -> "Trees":
        """Return the trees grown by one level using ``splits``, which need not cover every leaf.

        A split has a ``leaf``, indexed globally across trees, its ``feature``, ``cut`` and ``region``,
        and the ``weight`` and summed ``residual`` of the rows that go to the right child.
        """
        split_regions = splits["region"].drop_null().to_pylist()
        regions = (*self.regions, *sorted(set(split_regions) - set(self.regions)))
        index = np.divmod(splits["leaf"].to_numpy(), self.n_leaves)
        weight = self.weight[:, self.first_leaf :]
        value = self.value[:, self.first_leaf :]

        feature = np.zeros(weight.shape, np.int32)
        cut = np.full(weight.shape, NO_SPLIT, np.int32)
        right_weight = np.zeros(weight.shape)
        residual = np.zeros(weight.shape)
        feature[index] = splits["feature"].to_numpy()
        cut[index] = pc.coalesce(
            _index_in(splits["region"], regions), splits["cut"]
        ).to_numpy()
        right_weight[index], residual[index] = (
            splits["weight"].to_numpy(),
            splits["residual"].to_numpy(),
        )

        child_weights = np.stack([weight - right_weight, right_weight], axis=2)
        child_values = value[:, :, None] + np.stack(
            [-residual, residual], axis=2
        ) / np.maximum(child_weights, 1)
        return Trees(
            np.hstack([self.feature, feature]),
            np.hstack([self.cut, cut]),
            np.hstack([self.weight, child_weights.reshape(len(self), -1)]),
            np.hstack([self.value, child_values.reshape(len(self), -1)]),
            regions,
        )

    def divided(self, n_forests: int) -> list["Trees"]:
        """Split the trees into ``n_forests`` consecutive forests of equal size."""
        arrays = (
            np.split(array, n_forests)
            for array in (self.feature, self.cut, self.weight, self.value)
        )
        return [Trees(*forest_arrays, self.regions) for forest_arrays in zip(*arrays)]

    def gains(self) -> np.ndarray:
        """Return each split's squared error reduction, in the same shape as ``feature``."""
        parent_values = self.value[:, : self.first_leaf].repeat(2, axis=1)
        child_gains = self.weight[:, 1:] * (self.value[:, 1:] - parent_values) ** 2
        return child_gains[:, 0::2] + child_gains[:, 1::2]

    def places(self, names: pa.Array) -> np.ndarray:
        """Return each name's index in ``regions``, or -1 if no tree splits on it, in the smallest dtype that fits."""
        dtype = np.min_scalar_type(-len(self.regions) - 1)
        return _index_in(names, self.regions).fill_null(-1).to_numpy().astype(dtype)

    def descend(
        self, tree: int, feature_matrix: np.ndarray, rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Traverse a tree, yielding the node reached by each of ``rows`` at every depth from 0.

        Each row of ``feature_matrix`` holds a region index followed by the binned features.
        """
        feature = self.feature[tree].astype(np.intp)
        cut = self.cut[tree]
        lower = np.where(feature == REGION_FEATURE, cut, cut + 1)
        upper = np.where(feature == REGION_FEATURE, cut, NO_SPLIT)
        bins_offset = rows * feature_matrix.shape[1] + 1
        node = np.zeros(len(rows), np.intp)
        yield node
        for _ in range(self.depth):
            value = take_unchecked(
                feature_matrix, bins_offset + take_unchecked(feature, node)
            )
            node = (
                2 * node
                + 1
                + (
                    (value >= take_unchecked(lower, node))
                    & (value <= take_unchecked(upper, node))
                )
            )
            yield node

    def leaves(
        self,
        tree: int,
        columns: np.ndarray,
        region_indices: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Return the zero-based leaf index for each of ``rows``.

        ``columns`` (bins by feature) and ``region_indices`` cover all rows, not just the selected ones.
        For levels with few nodes, a full-column comparison per node is faster than a lookup per row.
        """
        feature = self.feature[tree].astype(np.intp)
        cut = self.cut[tree]
        leaf = np.zeros(len(region_indices), np.uint8)
        for depth in range(min(self.depth, _COMPARED_LEVELS)):
            level = slice(2**depth - 1, 2 ** (depth + 1) - 1)
            goes_right = np.zeros(len(leaf), bool)
            for node, (node_feature, node_cut) in enumerate(
                zip(feature[level].tolist(), cut[level].tolist())
            ):
                if node_cut != NO_SPLIT:
                    matches = (
                        region_indices == node_cut
                        if node_feature == REGION_FEATURE
                        else columns[node_feature] > node_cut
                    )
                    goes_right |= matches & (leaf == node)
            leaf += leaf + goes_right.view(np.uint8)

        leaf = take_unchecked(leaf, rows).astype(np.intp)
        for depth in range(_COMPARED_LEVELS, self.depth):
            node_feature = take_unchecked(feature[2**depth - 1 :], leaf)
            node_cut = take_unchecked(cut[2**depth - 1 :], leaf)
            goes_right = (
                take_unchecked(columns, node_feature * len(region_indices) + rows)
                > node_cut
            )
            region_split_rows = np.flatnonzero(node_feature == REGION_FEATURE)
            goes_right[region_split_rows] = (
                region_indices[rows[region_split_rows]] == node_cut[region_split_rows]
            )
            leaf += leaf + goes_right
        return leaf


def to_bins(values: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of its feature's bin edges strictly below it."""
    return np.column_stack(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(bin_edges, values.T)]
    )


def _index_in(
    names: pa.Array | pa.ChunkedArray, value_set: tuple[str, ...]
) -> pa.Array | pa.ChunkedArray:
    return pc.index_in(names, value_set=pa.array(value_set, names.type))
