"""Train all trees of multiple forests together, with one pass over the data per tree level."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.splits import KEY_HASH
from hearthcast.models.learners import Learner, Model, Unfitted
from hearthcast.models.region_forest.draws import bootstrap_counts
from hearthcast.models.region_forest.edges import bin_edges
from hearthcast.models.region_forest.model import RegionForestModel
from hearthcast.models.region_forest.splitting import (
    LEAF_SUMS_SCHEMA,
    SPLITS_SCHEMA,
    Level,
)
from hearthcast.models.region_forest.stretches import (
    pack_row_blocks,
    sort_by_region,
    unpack_stretches,
)
from hearthcast.models.region_forest.trees import Trees
from hearthcast.models.settings import ForestSetting
from hearthcast.operators.layout import cached, get_partition_count
from hearthcast.operators.scaling import FeatureRanges
from hearthcast.sources.tables import union

# Maximum number of tasks whose partial sums are merged in a single aggregation step.
MERGE_FAN_IN = 128

# Bin indices are stored in one byte. Trees are stored as complete binary trees, so each level doubles their size.
MAX_BINS = 256
MAX_DEPTH = 12


class _ForestInput(NamedTuple):
    """The scaled training data for one forest, with its feature and label ranges."""

    rows: DataFrame
    ranges: FeatureRanges
    label_range: tuple[float, float]


@dataclass(frozen=True)
class RegionForest(Learner[ForestSetting]):
    """A random forest on the numeric ``features`` and one indicator per ``region`` in the training data."""

    features: Sequence[str]

    @property
    def inputs(self) -> Sequence[str]:
        return [*self.features, "region"]

    def arrange(self, rows: DataFrame) -> DataFrame:
        return sort_by_region(rows)

    def container(
        self, setting: ForestSetting, grid: Sequence[ForestSetting]
    ) -> ForestSetting:
        matching = [other for other in grid if other.max_bins == setting.max_bins]
        return setting._replace(
            max_depth=max(s.max_depth for s in matching),
            n_trees=max(s.n_trees for s in matching),
        )

    def fit_each(
        self, dfs: Sequence[DataFrame], settings: Sequence[ForestSetting]
    ) -> list[Model[ForestSetting]]:
        if not all(
            2 <= setting.max_bins <= MAX_BINS and setting.max_depth <= MAX_DEPTH
            for setting in settings
        ):
            raise ValueError(
                f"A region forest takes 2 to {MAX_BINS} bins and a depth of at most {MAX_DEPTH}."
            )
        inputs = self._describe(dfs)
        models = []
        for setting in settings:
            models_by_id = (
                dict(zip(inputs, self._grow([*inputs.values()], setting)))
                if inputs
                else {}
            )
            models += [
                models_by_id.get(forest_id, Unfitted()) for forest_id in range(len(dfs))
            ]
        return models

    def _describe(self, dfs: Sequence[DataFrame]) -> dict[int, _ForestInput]:
        """Return the scaled data and ranges of each non-empty DataFrame, keyed by its index."""
        hashed_dfs = [
            df.withColumn("row_hash", F.xxhash64(KEY_HASH, *self.inputs, "label"))
            for df in dfs
        ]
        agg_exprs = (
            FeatureRanges.aggregate(self.features),
            F.min("label"),
            F.max("label"),
        )
        stats_df = _union_forest_inputs(hashed_dfs).groupBy("forest").agg(*agg_exprs)
        inputs = {}
        for forest_id, bounds, min_label, max_label in sorted(stats_df.collect()):
            ranges = FeatureRanges.from_aggregate(bounds, self.features)
            scaled_df = hashed_dfs[forest_id].withColumns(
                {"unscaled": F.array(*self.features), **ranges.scaled()}
            )
            inputs[forest_id] = _ForestInput(scaled_df, ranges, (min_label, max_label))
        return inputs

    def _grow(
        self, inputs: Sequence[_ForestInput], setting: ForestSetting
    ) -> list[RegionForestModel]:
        train_df = _union_forest_inputs(forest_input.rows for forest_input in inputs)
        edges = bin_edges(train_df, self.features, setting.max_bins)
        n_partitions = sum(
            get_partition_count(forest_input.ranges.n_rows) for forest_input in inputs
        )
        with cached(pack_row_blocks(train_df, self.features, edges)) as blocks_df:
            # Materialize the cache now. Packing during the first pass would keep a second Python worker per core.
            blocks_df.count()
            trees = _roots(blocks_df, inputs, setting.n_trees)
            for _ in range(setting.max_depth):
                level = Level.of(
                    trees, setting.n_trees, len(self.features), setting.max_bins
                )
                trees = _deeper(blocks_df, level, n_partitions)
        return [
            RegionForestModel(
                forest_input.ranges,
                forest_input.label_range,
                forest_edges,
                forest_trees,
            )
            for forest_input, forest_edges, forest_trees in zip(
                inputs, edges, trees.divided(len(inputs))
            )
        ]


def _union_forest_inputs(dfs: Iterable[DataFrame]) -> DataFrame:
    return union(
        df.withColumn("forest", F.lit(forest_id)) for forest_id, df in enumerate(dfs)
    )


def _roots(stretches: DataFrame, inputs: Sequence[_ForestInput], n_trees: int) -> Trees:
    """Build depth-0 trees. A tree with an empty bootstrap sample (possible with few rows) predicts the lowest label."""

    def compute_bootstrap_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in unpack_stretches(batches):
            sample_counts = (
                bootstrap_counts(block.row_hashes, tree_id)
                for tree_id in range(n_trees)
            )
            weights, label_sums = np.array(
                [(counts.sum(), counts @ block.labels) for counts in sample_counts]
            ).T
            tree_ids = block.forest * n_trees + np.arange(n_trees)
            yield pa.record_batch(
                {"tree": tree_ids, "weight": weights, "total": label_sums}
            )

    partial_sums_df = stretches.mapInArrow(
        compute_bootstrap_sums, "tree bigint, weight double, total double"
    )
    _, weights, label_sums = np.array(
        sorted(partial_sums_df.groupBy("tree").sum("weight", "total").collect())
    ).T
    min_labels = np.repeat(
        [forest_input.label_range[0] for forest_input in inputs], n_trees
    )
    return Trees.roots(
        weights, np.where(weights > 0, label_sums / np.maximum(weights, 1), min_labels)
    )


def _deeper(stretches: DataFrame, level: Level, n_partitions: int) -> Trees:
    """Grow the trees by one level using each leaf's best split. Only those splits are collected to the driver."""
    sums_df = stretches.mapInArrow(level.leaf_sums, LEAF_SUMS_SCHEMA)
    n_parts = n_partitions
    while n_parts > MERGE_FAN_IN:
        grouped_df = sums_df.withColumn(
            "part", F.expr(f"part div {MERGE_FAN_IN}")
        ).repartition(n_parts, "part", "leaf")
        sums_df = grouped_df.mapInArrow(level.merged, LEAF_SUMS_SCHEMA)
        n_parts = ceil(n_parts / MERGE_FAN_IN)
    by_leaf_df = sums_df.withColumn("part", F.expr("0L")).repartition(
        min(n_parts, len(level.leaf_weights)), "leaf"
    )
    return level.trees.deeper(
        by_leaf_df.mapInArrow(level.best_splits, SPLITS_SCHEMA).toArrow()
    )
