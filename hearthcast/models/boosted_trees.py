"""Histogram-based training of gradient-boosted trees, with one pass over the rows per tree level.

The trees match those of Spark ML's ``GBTRegressor``, which caches several objects per row and recreates some of them
every round. Here Spark caches blocks with one byte per feature, shared by all fits on a table, and each fit adds only
its predictions. Tasks aggregate the blocks by leaf and bin. A set of rows is summarized by three sufficient
statistics, called *sums*: the row count, the sum of targets and the sum of squared targets.
"""

import threading
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from functools import partial
from itertools import count
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame, Row

from hearthcast.models.learners import timed
from hearthcast.models.nodes import Nodes
from hearthcast.models.settings import BoostingSetting
from hearthcast.models.thresholds import split_thresholds
from hearthcast.operators.batches import chunks, freeze_imports, take_unchecked
from hearthcast.threads import memoize_by_item

LEARNING_RATE = 0.1

# Sized so that a block's working arrays fit in the CPU cache.
BLOCK_ROWS = 50_000

# Task startup costs as much as aggregating a million rows, so use one task per core within these bounds.
MIN_TASK_ROWS = 1_000_000
MAX_TASK_ROWS = 8_000_000

# Above this row count, derive the larger sibling's histograms by subtracting the smaller one's from the parent's.
HISTOGRAM_SUBTRACTION_ROWS = 25_000

# Maximum number of task histograms merged by a single reducer.
MERGE_FAN_IN = 128
ROUNDS_PER_CHECKPOINT = 25

_NO_SPLIT = 255

# Returns a setting's trees and their training time in seconds, even if another call trained them.
Booster = Callable[[BoostingSetting], tuple[Nodes, float]]


class _Block(NamedTuple):
    """A batch of consecutive rows: bins indexed by feature and row, labels, and current predictions, if any."""

    bins: np.ndarray
    labels: np.ndarray
    predictions: np.ndarray | None = None

    def targets(self) -> np.ndarray:
        """Return the next tree's targets: the labels at first, then the negative gradient of the squared error."""
        return (
            self.labels.astype(float)
            if self.predictions is None
            else 2 * (self.labels - self.predictions)
        )

    def only(self, rows: np.ndarray) -> "_Block":
        """Return a block containing the rows at the given ascending indices."""
        return _Block(
            *(
                values.take(rows, axis=-1, mode="wrap")
                for values in self
                if values is not None
            )
        )


class _TreeLevel(NamedTuple):
    """The nodes at one depth. Node i routes rows whose bin exceeds its ``cut`` to child 2i+1 and the rest to 2i."""

    sums: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray


class _HistogramAccumulator:
    """Per-task histogram sums. Each target and its square are packed into a complex number and added in one step.

    Floating-point rounding breaks ties between splits, so summation order matters: by row, then by block.
    """

    def __init__(self, n_leaves: int, n_features: int, n_bins: int) -> None:
        self._shape = n_features, n_leaves, n_bins
        self._counts = np.zeros((n_features, n_leaves * n_bins), np.int64)
        self._amounts = np.zeros(self._counts.shape, complex)

    def add(
        self,
        block: _Block,
        leaf_offsets: np.ndarray | None = None,
        counted: bool = True,
    ) -> None:
        targets = block.targets()
        block_sums = np.zeros_like(self._amounts)
        moments = np.empty(len(targets), complex)
        moments.real, moments.imag = targets, targets * targets
        for counts, feature_sums, bins in zip(self._counts, block_sums, block.bins):
            indices = (
                bins.astype(np.intp) if leaf_offsets is None else leaf_offsets + bins
            )
            np.add.at(feature_sums, indices, moments)
            if counted:
                counts += np.bincount(indices, minlength=len(counts))
        self._amounts += block_sums

    def histograms(self) -> np.ndarray:
        return (
            np.array([self._counts, self._amounts.real, self._amounts.imag])
            .reshape(3, *self._shape)
            .swapaxes(1, 2)
        )


class _BoostingState:
    """A thread-safe cache of the trees for one table and maximum depth, trained on demand."""

    def __init__(self, trees: Iterator[Nodes]) -> None:
        self._trees, self._lock = trees, threading.Lock()
        self._grown: list[tuple[Nodes, float]] = []
        self._failure: Exception | None = None

    def first(self, n_trees: int) -> tuple[Nodes, float]:
        while len(self._grown) < n_trees:
            with self._lock:
                if len(self._grown) < n_trees:
                    self._grown.append(timed(self._next))
        trees, seconds = zip(*self._grown[:n_trees])
        return Nodes(*map(np.concatenate, zip(*trees))), sum(seconds)

    def _next(self) -> Nodes:
        # An exception terminates the iterator, so store it and re-raise it in the other threads.
        if self._failure:
            raise self._failure
        try:
            return next(self._trees)
        except Exception as exc:
            self._failure = exc
            raise


@contextmanager
def packed_booster(
    rows: DataFrame, features: Sequence[str], n_rows: int
) -> Iterator[Booster]:
    """Cache the binned features and ``label`` of all ``n_rows`` rows, and yield a booster for any number of fits.

    The input must not be empty. Fits of equal depth share their initial trees. Every tree after the first is
    scaled by ``LEARNING_RATE``.
    """
    thresholds = split_thresholds(rows, features, n_rows)
    packed_rdd = _cache_unbatched(_pack_blocks(rows, features, thresholds, n_rows))
    with ExitStack() as stack:
        stack.callback(packed_rdd.unpersist)
        packed_rdd.count()
        get_state = memoize_by_item(
            lambda depth: _BoostingState(
                stack.enter_context(closing(_trees(packed_rdd, thresholds, depth)))
            )
        )
        yield lambda setting: get_state(setting.max_depth).first(setting.n_rounds)


def _trees(
    packed_rdd: RDD, thresholds: np.ndarray, max_depth: int
) -> Generator[Nodes, None, None]:
    """Yield one tree per boosting round. The latest predictions stay cached until the generator is closed."""
    cached_rdds = []
    blocks = packed_rdd.map(lambda arrays: _Block(*arrays))
    levels = []
    try:
        for round_index in count():
            round_rdd = _cache_unbatched(
                blocks.mapPartitions(
                    partial(_advance_boosting_round, levels, thresholds.shape)
                )
            )
            cached_rdds.append(round_rdd)
            if round_index and round_index % ROUNDS_PER_CHECKPOINT == 0:
                round_rdd.checkpoint()
            root_hist = _merge_histograms(
                round_rdd.mapPartitions(lambda pairs: [sum(hist for _, hist in pairs)])
            )
            if round_index:
                cached_rdds.pop(0).unpersist()
            else:
                counts = root_hist[0]
            root_hist = np.array([counts, *root_hist[1:]])
            blocks = packed_rdd.zip(round_rdd).map(
                lambda pair: _Block(*pair[0], predictions=pair[1][0])
            )
            levels = _grow(blocks, root_hist, max_depth)
            yield _levels_to_nodes(round_index, levels, thresholds)
    finally:
        for round_rdd in cached_rdds:
            round_rdd.unpersist()


def _cache_unbatched(rdd: RDD) -> RDD:
    """Cache the RDD uncompressed and unbatched, since ``zip`` would reserialize batches through Python.

    Elements should be plain tuples: instances of this package's classes are pickled along with the class's code.
    """
    return rdd._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _pack_blocks(
    rows: DataFrame, features: Sequence[str], thresholds: np.ndarray, n_rows: int
) -> RDD:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, BLOCK_ROWS):
            bins = np.zeros((len(features), len(chunk)), np.uint8)
            for feature_bins, feature_thresholds, name in zip(
                bins, thresholds, features
            ):
                values = chunk[name].to_numpy()
                for threshold in feature_thresholds:
                    feature_bins += (values > threshold).view(np.uint8)
            yield pa.record_batch(
                {
                    "bins": [bins.tobytes()],
                    "labels": [chunk["label"].to_numpy().tobytes()],
                }
            )

    def unpack(row: Row) -> tuple[np.ndarray, np.ndarray]:
        bins = np.frombuffer(row.bins, np.uint8).reshape(len(features), -1)
        return bins, _downcast_if_lossless(np.frombuffer(row.labels))

    train_df = rows.select(*features, rows["label"].cast("double"))
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        ceil(n_rows / MIN_TASK_ROWS), n_cores * ceil(n_rows / (n_cores * MAX_TASK_ROWS))
    )
    return (
        train_df.mapInArrow(pack, "bins binary, labels binary")
        .rdd.coalesce(n_partitions)
        .map(unpack)
    )


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast the values to float32 if no precision is lost, as with most whole-number prices."""
    with np.errstate(over="ignore"):
        downcast = values.astype(np.float32)
    return downcast if np.array_equal(downcast, values) else values


def _grow(blocks: RDD, histograms: np.ndarray, max_depth: int) -> list[_TreeLevel]:
    """Grow one tree level by level, starting from its root histograms."""
    levels = []
    sums = histograms[:, :, 0].cumsum(axis=-1)[..., -1]
    can_split = np.ones(1, bool)
    for _ in range(max_depth):
        if levels:
            histograms = _child_histograms(blocks, levels, sums[0], histograms)
            can_split = (levels[-1].cut != _NO_SPLIT).repeat(2) & (
                np.abs(_variance(sums)) >= np.finfo(float).eps
            )
        level, sums = _find_best_splits(histograms, sums, can_split)
        levels.append(level)
        if (level.cut == _NO_SPLIT).all():
            break
    n_leaves = sums.shape[1]
    return [
        *levels,
        _TreeLevel(
            sums,
            np.zeros(n_leaves, int),
            np.full(n_leaves, _NO_SPLIT),
            np.zeros(n_leaves),
        ),
    ]


def _child_histograms(
    blocks: RDD, levels: list[_TreeLevel], n_rows: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    larger_siblings = np.arange(0, len(n_rows), 2) + (n_rows[1::2] > n_rows[::2])
    derived_leaves = larger_siblings[
        n_rows[larger_siblings] > HISTOGRAM_SUBTRACTION_ROWS
    ]
    should_aggregate = n_rows > 0
    should_aggregate[derived_leaves] = False

    histograms = np.zeros((3, len(n_rows), *parents.shape[2:]))
    histograms[:, should_aggregate] = _build_histograms(
        blocks, levels, should_aggregate, parents.shape[2:]
    )
    difference = parents[:, derived_leaves // 2] - histograms[:, derived_leaves ^ 1]
    histograms[:, derived_leaves] = np.where(difference[0] > 0, difference, 0)
    return histograms


def _merge_histograms(histograms: RDD) -> np.ndarray:
    def finalize_task(task_histograms: np.ndarray) -> np.ndarray:
        freeze_imports()
        return task_histograms

    reduce_depth = max(1, ceil(log(histograms.getNumPartitions(), MERGE_FAN_IN)))
    return histograms.map(finalize_task).treeReduce(np.add, reduce_depth)


def _build_histograms(
    blocks: RDD,
    levels: list[_TreeLevel],
    should_aggregate: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Aggregate the three sums by leaf, feature and bin for the selected leaves below ``levels``."""
    leaf_offsets = (should_aggregate.cumsum() - 1) * shape[1]

    def aggregate_partition(partition: Iterable[_Block]) -> Iterator[np.ndarray]:
        acc = _HistogramAccumulator(int(should_aggregate.sum()), *shape)
        for block in partition:
            leaf = _assign_leaves(levels, block.bins)
            row_indices = np.flatnonzero(take_unchecked(should_aggregate, leaf))
            acc.add(
                block.only(row_indices),
                take_unchecked(leaf_offsets, take_unchecked(leaf, row_indices)),
            )
        yield acc.histograms()

    return _merge_histograms(blocks.mapPartitions(aggregate_partition))


def _find_best_splits(
    histograms: np.ndarray, sums: np.ndarray, can_split: np.ndarray
) -> tuple[_TreeLevel, np.ndarray]:
    """Return each leaf's best split, if its gain is positive, and its children's sums. Ties go to the first split."""
    cumulative = histograms.cumsum(axis=-1)
    leaves = np.arange(sums.shape[1])
    n_bins = cumulative.shape[-1]
    left, right = (
        side.reshape(3, len(leaves), -1)
        for side in (cumulative, cumulative[..., -1:] - cumulative)
    )
    variance = _variance(sums)
    n_rows = np.maximum(sums[0], 1)[:, None]
    gains = (
        variance[:, None]
        - left[0] / n_rows * _variance(left)
        - right[0] / n_rows * _variance(right)
    )
    gains[(left[0] == 0) | (right[0] == 0)] = -np.inf

    best = gains.argmax(axis=1)
    is_split = can_split & (gains[leaves, best] > 0)
    feature, cut = np.divmod(best, n_bins)
    level = _TreeLevel(
        sums,
        feature,
        np.where(is_split, cut, _NO_SPLIT),
        np.where(is_split, gains[leaves, best], 0),
    )
    child_sums = np.where(is_split, left[:, leaves, best], sums), np.where(
        is_split, right[:, leaves, best], 0
    )
    return level, np.stack(child_sums, axis=2).reshape(3, -1)


def _mean(sums: np.ndarray) -> np.ndarray:
    return sums[1] / np.maximum(sums[0], 1)


def _variance(sums: np.ndarray) -> np.ndarray:
    n_rows = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / n_rows) / n_rows


def _assign_leaves(levels: Sequence[_TreeLevel], bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf below ``levels``. With few nodes, column comparisons are faster than per-row lookups."""
    leaf = np.zeros(bins.shape[1], np.uint8)
    for level in levels:
        if len(level.cut) <= 16:
            goes_right = np.zeros(len(leaf), bool)
            for node, (feature, cut) in enumerate(
                zip(level.feature.tolist(), level.cut.tolist())
            ):
                goes_right |= (leaf == node) & (bins[feature] > cut)
        else:
            leaf = leaf.astype(np.intp)
            goes_right = take_unchecked(
                bins,
                take_unchecked(level.feature * len(leaf), leaf) + np.arange(len(leaf)),
            ) > take_unchecked(level.cut, leaf)
        leaf = leaf + leaf + goes_right
    return leaf.astype(np.intp, copy=False)


def _advance_boosting_round(
    levels: Sequence[_TreeLevel], shape: tuple[int, int], blocks: Iterable[_Block]
) -> Iterator[tuple[np.ndarray | None, np.ndarray | int]]:
    """Apply the tree in ``levels``, if any, and yield each block's predictions and partial next-root histograms.

    The last block carries the histograms for the whole partition; the others yield 0. Every root covers the same
    rows, so row counts are computed only in the first round.
    """
    freeze_imports()
    root_acc = _HistogramAccumulator(1, *shape)
    last_block = None
    for block in blocks:
        if last_block:
            yield last_block.predictions, 0
        last_block = _add_tree_predictions(levels, block) if levels else block
        root_acc.add(last_block, counted=not levels)
    if last_block:
        yield last_block.predictions, root_acc.histograms()


def _add_tree_predictions(levels: Sequence[_TreeLevel], block: _Block) -> _Block:
    values = take_unchecked(
        _mean(levels[-1].sums), _assign_leaves(levels[:-1], block.bins)
    )
    is_first_tree = block.predictions is None
    return block._replace(
        predictions=(
            values if is_first_tree else block.predictions + values * LEARNING_RATE
        )
    )


def _levels_to_nodes(
    tree: int, levels: Sequence[_TreeLevel], thresholds: np.ndarray
) -> Nodes:
    """Return the root and the children of all splits as ``Nodes``, numbered in breadth-first order."""
    sums, feature, cut, gain = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*levels)
    )
    reachable = np.append(0, 2 * np.flatnonzero(cut != _NO_SPLIT)[:, None] + [1, 2])
    sums, feature, cut, is_split = (
        sums[:, reachable],
        feature[reachable],
        cut[reachable],
        cut[reachable] != _NO_SPLIT,
    )
    right = 2 * is_split.cumsum()
    return Nodes(
        tree=np.full(len(reachable), tree),
        number=np.arange(len(reachable)),
        left=np.where(is_split, right - 1, -1),
        right=np.where(is_split, right, -1),
        feature=np.where(is_split, feature, -1),
        threshold=np.where(is_split, thresholds[feature, cut * is_split], 0),
        value=_mean(sums),
        n_rows=sums[0].astype(np.int64),
        gain=gain[reachable],
    )
