"""Split finding: tasks compute partial aggregates per leaf, which are then merged by leaf.

A split is scored from two statistics of the rows it sends to the right child: their ``weight``,
which is their total bootstrap count, and their summed ``residual``. Both are additive across tasks.

Rows are sorted by region, and aggregates are only merged across adjacent row ranges. Only the first and last
region of a range can extend beyond it, so each leaf keeps these two boundary regions and the best interior one.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from hearthcast.models.region_forest.draws import (
    bootstrap_counts,
    feature_subsets,
    is_region_split_candidate,
)
from hearthcast.models.region_forest.stretches import RowBlock, unpack_stretches
from hearthcast.models.region_forest.trees import REGION_FEATURE, Trees
from hearthcast.operators.batches import chunks, from_binary, take_unchecked, to_binary

# A part is a group of consecutive partitions.
LEAF_SUMS_SCHEMA = """
    part bigint, leaf bigint, by_bin binary, by_region array<struct<region: string, weight: double, residual: double>>
"""
SPLITS_SCHEMA = "leaf bigint, feature bigint, cut bigint, region string, weight double, residual double"

# The histograms for this many leaves fit in the CPU cache.
_LEAVES_PER_BLOCK = 256
_SUMS_MERGED_AT_ONCE = 2_000


@dataclass(frozen=True)
class Level:
    """The leaves to split next, indexed globally across forests of ``n_trees`` trees each.

    ``features`` holds the candidate numeric features, indexed by tree and leaf.
    """

    trees: Trees
    n_trees: int
    n_bins: int
    features: np.ndarray
    leaf_weights: np.ndarray

    @classmethod
    def of(cls, trees: Trees, n_trees: int, n_features: int, n_bins: int) -> "Level":
        """Build a ``Level`` from the deepest level of the trees."""
        features = [
            feature_subsets(tree, trees.n_leaves, n_features) for tree in range(n_trees)
        ]
        return cls(
            trees,
            n_trees,
            n_bins,
            np.array(features, np.int16),
            trees.weight[:, trees.first_leaf :].ravel(),
        )

    def leaf_sums(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate a partition's packed row blocks into one ``LEAF_SUMS_SCHEMA`` row per non-empty leaf."""
        n_leaves = self.trees.n_leaves
        part = TaskContext.get().partitionId()
        for forest, row_blocks in groupby(
            unpack_stretches(batches), lambda row_block: row_block.forest
        ):
            # All row blocks accumulate into the same histograms, indexed by tree, statistic, feature, leaf and bin.
            histograms, region_stats = (
                np.zeros(
                    (self.n_trees, 2, self.features.shape[2], n_leaves, self.n_bins)
                ),
                [],
            )
            for row_block in row_blocks:
                combined = pa.concat_tables(
                    [*region_stats, self._add_stretch(row_block, histograms)]
                )
                region_stats = [
                    self._merge_pairs(
                        combined, np.arange(len(self.leaf_weights)), gapless=True
                    )
                ]

            region_leaves, names, *stats = (
                column.combine_chunks() for column in region_stats[0].columns
            )
            nonempty_leaves = np.flatnonzero(histograms[:, 0, 0].any(axis=-1))
            for start in range(0, len(nonempty_leaves), _LEAVES_PER_BLOCK):
                block = nonempty_leaves[start : start + _LEAVES_PER_BLOCK]
                by_bin = histograms[block // n_leaves, :, :, block % n_leaves].reshape(
                    len(block), -1
                )
                leaves = forest * self.n_trees * n_leaves + block
                span = slice(
                    *np.searchsorted(region_leaves, [leaves[0], leaves[-1] + 1])
                )
                block_stats = (
                    leaves.searchsorted(region_leaves[span]),
                    names[span],
                    *(stat[span] for stat in stats),
                )
                yield from _build_leaf_sums_table(
                    np.full(len(block), part), leaves, by_bin, *block_stats
                ).to_batches()

    def merged(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge ``LEAF_SUMS_SCHEMA`` rows by (part, leaf). The input must contain all rows for each of its keys."""
        for sums in self._added_up(batches):
            yield from self._merge(pa.table(sums), gapless=True).to_batches()

    def best_splits(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the split that most reduces each leaf's squared error, as ``SPLITS_SCHEMA`` rows.

        The input must contain all ``LEAF_SUMS_SCHEMA`` rows for its leaves, under a single part.
        Leaves with no positive gain are omitted. Ties prefer a numeric split, then the first region name.
        """
        for sums in self._added_up(batches):
            leaves, by_bin = sums["leaf"].to_numpy(), from_binary(sums["by_bin"], float)
            blocks = (
                slice(start, start + _LEAVES_PER_BLOCK)
                for start in range(0, len(leaves), _LEAVES_PER_BLOCK)
            )
            numeric_splits = [
                self._best_cuts(leaves[block], by_bin[block]) for block in blocks
            ]
            region_leaves = leaves[pc.list_parent_indices(sums["by_region"])]
            stats = sums["by_region"].flatten()
            region_splits = _build_splits_table(
                region_leaves,
                np.full(len(stats), REGION_FEATURE),
                np.zeros(len(stats), int),
                *stats.flatten(),
            )
            splits = pa.concat_tables([*numeric_splits, region_splits])
            leaves, weight, residual = (
                splits[name].to_numpy() for name in ("leaf", "weight", "residual")
            )
            yield from splits.take(
                _argmax_gain_by_leaf(leaves, self._gain(leaves, weight, residual))
            ).to_batches()

    def _added_up(self, batches: Iterable[pa.RecordBatch]) -> list[pa.RecordBatch]:
        total = None
        for sums in chunks(batches, _SUMS_MERGED_AT_ONCE):
            combined = (
                sums
                if total is None
                else pa.concat_tables([total, sums.cast(total.schema)])
            )
            total = self._merge(combined, gapless=False)
        return total.to_batches() if total else []

    def _add_stretch(self, block: RowBlock, histograms: np.ndarray) -> pa.Table:
        """Add a row block to the histograms and return its statistics for candidate (leaf, region) pairs."""
        columns = np.ascontiguousarray(block.bins.T)
        region_indices = self.trees.places(block.names)[block.region]
        per_tree = [
            self._add_tree(block, columns, region_indices, tree, hist)
            for tree, hist in enumerate(histograms)
        ]
        leaf, region, weight, residual = map(np.concatenate, zip(*per_tree))
        return pa.table(
            {
                "row": leaf,
                "region": block.names.take(region),
                "weight": weight,
                "residual": residual,
            }
        )

    def _merge(self, sums: pa.Table, gapless: bool) -> pa.Table:
        """Aggregate by (part, leaf). Interior regions are only complete, and safe to prune, in a ``gapless`` range."""
        n_leaves = len(self.leaf_weights)
        by_region = sums["by_region"].combine_chunks()
        keys, group_ids = np.unique(
            sums["part"].to_numpy() * n_leaves + sums["leaf"].to_numpy(),
            return_inverse=True,
        )
        parts, leaves = np.divmod(keys, n_leaves)
        histograms = [
            from_binary(chunk, float) for chunk in sums["by_bin"].chunks if len(chunk)
        ]
        by_bin = np.zeros((len(keys), histograms[0].shape[1]))
        for group_id, histogram in zip(group_ids.tolist(), chain(*histograms)):
            by_bin[group_id] += histogram

        region_stats = pa.Table.from_struct_array(by_region.flatten())
        region_stats = region_stats.append_column(
            "row", [group_ids[pc.list_parent_indices(by_region)]]
        )
        merged = self._merge_pairs(region_stats, leaves, gapless)
        return _build_leaf_sums_table(
            parts,
            leaves,
            by_bin,
            *(column.combine_chunks() for column in merged.columns),
        )

    def _merge_pairs(
        self, stats: pa.Table, leaves: np.ndarray, gapless: bool
    ) -> pa.Table:
        """Sum and sort the statistics by ``row`` and ``region``, where ``row`` is an index into ``leaves``."""
        stats = stats.group_by(["row", "region"], use_threads=False).aggregate(
            [("weight", "sum"), ("residual", "sum")]
        )
        stats = stats.sort_by([("row", "ascending"), ("region", "ascending")])
        rows, weight, residual = (
            stats[name].to_numpy() for name in ("row", "weight_sum", "residual_sum")
        )
        keep_mask = (
            (np.diff(rows, prepend=-1) != 0)
            | (np.diff(rows, append=-1) != 0)
            | (not gapless)
        )
        keep_mask[
            _argmax_gain_by_leaf(
                rows, self._gain(leaves[rows], weight, residual) * ~keep_mask
            )
        ] = True
        return pa.table(
            {
                "row": rows,
                "region": stats["region"],
                "weight": weight,
                "residual": residual,
            }
        ).filter(keep_mask)

    def _add_tree(
        self,
        block: RowBlock,
        columns: np.ndarray,
        region_indices: np.ndarray,
        tree: int,
        histograms: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        trees = self.trees
        global_tree = block.forest * self.n_trees + tree
        sample_counts = bootstrap_counts(block.row_hashes, tree)
        rows = np.flatnonzero(sample_counts > 0)
        leaf = trees.leaves(global_tree, columns, region_indices, rows)
        weight = take_unchecked(sample_counts, rows).astype(float)
        stats = weight, weight * (
            take_unchecked(block.labels, rows)
            - take_unchecked(trees.value[global_tree, trees.first_leaf :], leaf)
        )
        _add_by_bin(histograms, columns, rows, leaf, self.features[tree], stats)
        pair_leaf, region, by_region = _sums_by_region(
            leaf, take_unchecked(block.region, rows), stats
        )

        # The first and last region may continue in other row blocks. Interior regions are complete,
        # so only the best one per leaf needs to be emitted.
        leaf_offset = global_tree * trees.n_leaves
        is_candidate = block.is_named[region] & is_region_split_candidate(
            tree, trees.n_leaves, pair_leaf, block.region_hashes[region]
        )
        pair_leaf, region, weight, residual = (
            take_unchecked(array, np.flatnonzero(is_candidate))
            for array in (pair_leaf, region, *by_region)
        )
        keep_mask = (region == 0) | (region == len(block.names) - 1)
        keep_mask[
            _argmax_gain_by_leaf(
                pair_leaf,
                self._gain(leaf_offset + pair_leaf, weight, residual) * ~keep_mask,
            )
        ] = True
        return (
            leaf_offset + pair_leaf[keep_mask],
            region[keep_mask],
            weight[keep_mask],
            residual[keep_mask],
        )

    def _best_cuts(self, leaves: np.ndarray, by_bin: np.ndarray) -> pa.Table:
        """Return the best numeric split for each leaf."""
        above_cut = by_bin.reshape(len(leaves), 2, -1, self.n_bins)[..., :0:-1].cumsum(
            axis=-1
        )[..., ::-1]
        weight, residual = (
            above_cut[:, stat_index].reshape(len(leaves), -1) for stat_index in range(2)
        )
        best = self._gain(leaves[:, None], weight, residual).argmax(axis=1)
        subset_index, cut = np.divmod(best, self.n_bins - 1)
        tree, local_leaf = np.divmod(leaves, self.trees.n_leaves)
        feature = self.features[tree % self.n_trees, local_leaf, subset_index]
        best_index = np.arange(len(leaves)), best
        return _build_splits_table(
            leaves,
            feature,
            cut,
            pa.nulls(len(leaves)),
            weight[best_index],
            residual[best_index],
        )

    def _gain(
        self, leaves: np.ndarray, weight: np.ndarray, residual: np.ndarray
    ) -> np.ndarray:
        """Return each split's squared error reduction, rounded so equal splits tie regardless of summation order."""
        total = self.leaf_weights[leaves]
        weight_product = weight * (total - weight)
        return (
            residual
            * residual
            * total
            / np.where(weight_product > 0, weight_product, np.inf)
        ).astype(np.float32)


def _add_by_bin(
    sums: np.ndarray,
    columns: np.ndarray,
    rows: np.ndarray,
    leaf: np.ndarray,
    features: np.ndarray,
    stats: tuple,
) -> None:
    """Accumulate each statistic into ``sums`` in place, by candidate feature, leaf and bin."""
    n_leaves, n_bins = sums.shape[-2:]
    leaf_offset = leaf * n_bins
    for subset_index, column_offset in enumerate(
        features.T.astype(np.intp) * columns.shape[1]
    ):
        flat_index = take_unchecked(column_offset, leaf)
        flat_index += rows
        np.add(leaf_offset, take_unchecked(columns, flat_index), out=flat_index)
        for total, stat in zip(sums[:, subset_index], stats):
            total += np.bincount(flat_index, stat, n_leaves * n_bins).reshape(
                n_leaves, n_bins
            )


def _sums_by_region(
    leaf: np.ndarray, region: np.ndarray, stats: tuple
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (leaf, region) pairs and their summed statistics. ``region`` must be ascending."""
    n_regions = int(region[-1]) + 1 if len(region) else 1
    # Use dense aggregation to avoid a sort, unless the possible pairs far outnumber the rows.
    if (leaf.max(initial=0) + 1) * n_regions <= 4 * len(leaf):
        pair_keys = leaf * n_regions + region
        sums = [np.bincount(pair_keys, stat) for stat in stats]
        observed_keys = np.flatnonzero(sums[0] > 0)
        pair_leaf = observed_keys // n_regions
        return (
            pair_leaf,
            observed_keys - pair_leaf * n_regions,
            np.array([take_unchecked(total, observed_keys) for total in sums]),
        )

    order = leaf.astype(np.uint16).argsort(kind="stable")
    leaf = take_unchecked(leaf, order)
    region = take_unchecked(region, order)
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (leaf[1:] != leaf[:-1]) | (region[1:] != region[:-1])
    starts = np.flatnonzero(is_group_start)
    return (
        leaf[starts],
        region[starts],
        np.array(
            [np.add.reduceat(take_unchecked(stat, order), starts) for stat in stats]
        ),
    )


def _build_leaf_sums_table(
    part: np.ndarray,
    leaf: np.ndarray,
    by_bin: np.ndarray,
    parent_indices: np.ndarray,
    *fields: np.ndarray | pa.Array,
) -> pa.Table:
    """Build a ``LEAF_SUMS_SCHEMA`` table. ``parent_indices`` maps region entries to rows and must be ascending."""
    region_stats = pa.StructArray.from_arrays(fields, ["region", "weight", "residual"])
    by_region = pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(len(leaf) + 1)), region_stats
    )
    return pa.table(
        {
            "part": part,
            "leaf": leaf,
            "by_bin": to_binary(by_bin),
            "by_region": by_region,
        }
    )


def _build_splits_table(*columns: np.ndarray | pa.Array | pa.ChunkedArray) -> pa.Table:
    int_fields = [(name, pa.int64()) for name in ("leaf", "feature", "cut")]
    schema = pa.schema(
        [
            *int_fields,
            ("region", pa.string()),
            ("weight", pa.float64()),
            ("residual", pa.float64()),
        ]
    )
    return pa.table(list(columns), schema=schema)


def _argmax_gain_by_leaf(leaf: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Return the first index of each leaf's maximum gain, skipping leaves with no positive gain."""
    max_gain = np.zeros(leaf.max(initial=0) + 1, gain.dtype)
    np.maximum.at(max_gain, leaf, gain)
    max_indices = np.flatnonzero((gain > 0) & (gain == max_gain[leaf]))
    return max_indices[np.unique(leaf[max_indices], return_index=True)[1]]
