"""Random forests and gradient-boosted trees on a fixed list of numeric features."""

from abc import abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate, product
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.splits import SEED
from hearthcast.limits import MAX_FIT_BYTES_PER_CORE, MAX_UNPACKED_ROWS
from hearthcast.models.boosted_trees import LEARNING_RATE, Booster, packed_booster
from hearthcast.models.learners import Learner, Model, Unfitted, timed
from hearthcast.models.nodes import Nodes, extract_nodes
from hearthcast.models.scores import Score, score_each, score_pairs
from hearthcast.models.settings import BoostingSetting, ForestSetting, Setting
from hearthcast.operators.layout import (
    repartition_deterministically,
    get_partition_count,
)
from hearthcast.operators.scaling import FeatureRanges
from hearthcast.sources.folders import materialize, get_shared_folder
from hearthcast.threads import (
    ResourceLimiter,
    memoize_by_plan,
    map_concurrently,
    get_thread_count,
)

# Spark ML splits a whole forest level in one pass if the level's histograms fit within this memory limit.
_LEVEL_BYTES = 256 << 20

_EXECUTOR_MEMORY = ResourceLimiter()


@dataclass(frozen=True)
class ForestModel:
    """A Spark ML random forest with feature scaling. Predictions are clipped to the training ``label_range``."""

    ranges: FeatureRanges
    ensemble: RandomForestRegressionModel
    label_range: tuple[float, float]

    @property
    def n_fit(self) -> int:
        return self.ranges.n_rows

    def predict(self, rows: DataFrame) -> DataFrame:
        # With very few rows a bootstrap sample can be empty, in which case the Spark ML tree predicts 0.
        min_label, max_label = map(F.lit, self.label_range)
        predictions_df = self.ensemble.transform(_with_vector(rows, self.ranges)).drop(
            "features"
        )
        return predictions_df.withColumn(
            "prediction", F.greatest(min_label, F.least(max_label, "prediction"))
        )

    def scores(self, rows: DataFrame, settings: Sequence[ForestSetting]) -> list[Score]:
        depths = [setting.max_depth for setting in settings]
        if set(depths) <= {self.ensemble.getMaxDepth()}:
            return score_pairs(
                self.predict(rows), [(F.col("prediction"), "label")]
            ) * len(settings)

        nodes = extract_nodes(rows.sparkSession, self.ensemble)
        n_trees = self.ensemble.getNumTrees
        label_range = self.label_range

        def average_trees(tree_outputs: Iterator[np.ndarray]) -> np.ndarray:
            return np.clip(sum(tree_outputs) / n_trees, *label_range)

        return score_each(
            rows,
            nodes.predictions(self.ranges.scaled().values(), depths, average_trees),
            len(settings),
        )

    def importances(self) -> dict[str, float]:
        return dict(zip(self.ranges.bounds, self.ensemble.featureImportances.toArray()))


@dataclass(frozen=True)
class BoostedModel:
    """Gradient-boosted trees with feature scaling. The first n trees form the model for n boosting rounds."""

    ranges: FeatureRanges
    ensemble: Nodes
    setting: BoostingSetting

    @property
    def n_fit(self) -> int:
        return self.ranges.n_rows

    def predict(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("prediction", self._predictions([self.setting])[0])

    def scores(
        self, rows: DataFrame, settings: Sequence[BoostingSetting]
    ) -> list[Score]:
        return score_each(rows, self._predictions(settings), len(settings))

    def importances(self) -> dict[str, float]:
        nodes = self.ensemble
        is_split = self.ensemble.left >= 0
        gains = np.bincount(
            nodes.feature[is_split],
            (nodes.gain * nodes.n_rows)[is_split],
            len(self.ranges.bounds),
        )
        return dict(zip(self.ranges.bounds, gains / (gains.sum() or 1)))

    def _predictions(self, settings: Sequence[BoostingSetting]) -> Column:
        def staged_predict(tree_outputs: Iterator[np.ndarray]) -> np.ndarray:
            cumulative_predictions = list(
                accumulate(
                    tree_outputs, lambda acc, values: acc + values * LEARNING_RATE
                )
            )
            return np.vstack(
                [cumulative_predictions[setting.n_rounds - 1] for setting in settings]
            )

        return self.ensemble.predictions(
            self.ranges.scaled().values(), [self.setting.max_depth], staged_predict
        )


class _ScaledTable(NamedTuple):
    """A training DataFrame and its scaling ranges. For boosting, large inputs also get a packed booster."""

    rows: DataFrame
    ranges: FeatureRanges
    label_range: tuple[float, float]
    booster: Booster | None = None
    packing_seconds: float = 0.0


@dataclass(frozen=True)
class _Ensemble(Learner[Setting]):
    """Base class for tree learners with min-max scaling, which is fitted once per DataFrame."""

    features: Sequence[str]

    @property
    def inputs(self) -> Sequence[str]:
        return self.features

    def arrange(self, rows: DataFrame) -> DataFrame:
        # Checkpoint to avoid rerunning two shuffles after an executor loss and shipping their lineage with every task.
        return materialize(repartition_deterministically(rows))

    def fit_each(
        self, dfs: Sequence[DataFrame], settings: Sequence[Setting]
    ) -> list[Model[Setting]]:
        return [model for model, _ in self.timed_fits(dfs, settings)]

    def timed_fits(
        self, dfs: Sequence[DataFrame], settings: Sequence[Setting]
    ) -> list[tuple[Model, float]]:
        def fit(task: tuple[Setting, _ScaledTable]) -> tuple[Model, float]:
            setting, table = task
            with self._room_for(table, setting):
                return self._timed_fit(table, setting, len(settings))

        spark = dfs[0].sparkSession
        scaled_tables = map_concurrently(spark, self._scale, dfs)
        n_tasks = get_partition_count(
            max(table.ranges.n_rows for table in scaled_tables)
        )
        return map_concurrently(
            spark,
            fit,
            product(settings, scaled_tables),
            get_thread_count(spark, n_tasks),
        )

    def _scale(self, df: DataFrame) -> _ScaledTable:
        agg_exprs = (
            FeatureRanges.aggregate(self.features),
            F.min("label"),
            F.max("label"),
        )
        bounds, min_label, max_label = df.agg(*agg_exprs).first()
        ranges = FeatureRanges.from_aggregate(bounds, self.features)
        return _ScaledTable(df, ranges, (min_label, max_label))

    def _room_for(
        self, table: _ScaledTable, setting: Setting
    ) -> AbstractContextManager:
        """Return a context manager that reserves resources for a fit. Waiting for them does not count as fit time."""
        return nullcontext()

    def _timed_fit(
        self, table: _ScaledTable, setting: Setting, n_fits: int
    ) -> tuple[Model, float]:
        """Run one of the ``n_fits`` fits on the table and return the model and elapsed seconds."""
        return timed(
            lambda: (
                self._fit_scaled(table, setting) if table.ranges.n_rows else Unfitted()
            )
        )

    @abstractmethod
    def _fit_scaled(self, table: _ScaledTable, setting: Setting) -> Model[Setting]:
        """Fit the ensemble on a non-empty table."""


class Forest(_Ensemble[ForestSetting]):
    """Spark ML's random forest, sampling a third of the features at each split."""

    def container(
        self, setting: ForestSetting, grid: Sequence[ForestSetting]
    ) -> ForestSetting:
        # Random sampling depends on the number of trees, but not on depth as long as each level is split in one pass.
        node_bytes = 32 * setting.max_bins * ceil(len(self.features) / 3)
        if setting.n_trees * 2 ** (setting.max_depth - 1) * node_bytes > _LEVEL_BYTES:
            return setting
        return max(
            other
            for other in grid
            if other._replace(max_depth=setting.max_depth) == setting
        )

    def _room_for(
        self, table: _ScaledTable, setting: ForestSetting
    ) -> AbstractContextManager:
        # Spark ML caches four objects per row, with an integer per feature and per tree. Rows that spill to disk
        # are deserialized again for every level, which takes many times longer than training the level itself.
        spark = table.rows.sparkSession
        row_bytes = 104 + 4 * (len(self.features) + setting.n_trees)
        capacity = (
            MAX_FIT_BYTES_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism
        )
        return _EXECUTOR_MEMORY.take(table.ranges.n_rows * row_bytes, capacity)

    def _fit_scaled(self, table: _ScaledTable, setting: ForestSetting) -> ForestModel:
        estimator = RandomForestRegressor(
            maxDepth=setting.max_depth,
            numTrees=setting.n_trees,
            maxBins=setting.max_bins,
            featureSubsetStrategy="onethird",
            seed=SEED,
        )
        return ForestModel(
            table.ranges,
            estimator.fit(_with_vector(table.rows, table.ranges)),
            table.label_range,
        )


@dataclass(frozen=True)
class Boosting(_Ensemble[BoostingSetting]):
    """Gradient-boosted trees with squared error loss.

    Spark ML has less startup overhead, while training on packed blocks costs less per row. Both produce the same
    trees, except where floating-point rounding breaks ties between splits.
    """

    _shared: Callable[[DataFrame], _ScaledTable] | None = field(
        default=None, repr=False, compare=False, kw_only=True
    )

    def container(
        self, setting: BoostingSetting, grid: Sequence[BoostingSetting]
    ) -> BoostingSetting:
        return max(other for other in grid if other.max_depth == setting.max_depth)

    @contextmanager
    def sharing(self) -> Iterator["Boosting"]:
        with ExitStack() as stack:
            yield replace(
                self,
                _shared=self._shared
                or memoize_by_plan(partial(self._scale_and_pack, stack)),
            )

    def timed_fits(
        self, dfs: Sequence[DataFrame], settings: Sequence[BoostingSetting]
    ) -> list[tuple[Model, float]]:
        with self.sharing() as learner:
            return _Ensemble.timed_fits(learner, dfs, settings)

    def _scale(self, df: DataFrame) -> _ScaledTable:
        return self._shared(df)

    def _scale_and_pack(self, stack: ExitStack, df: DataFrame) -> _ScaledTable:
        table = super()._scale(df)
        if table.ranges.n_rows <= MAX_UNPACKED_ROWS.of(df.sparkSession):
            return table
        booster_context = packed_booster(
            df.withColumns(table.ranges.scaled()), self.features, table.ranges.n_rows
        )
        booster, seconds = timed(lambda: stack.enter_context(booster_context))
        return table._replace(booster=booster, packing_seconds=seconds)

    def _timed_fit(
        self, table: _ScaledTable, setting: BoostingSetting, n_fits: int
    ) -> tuple[Model, float]:
        # Residuals are checkpointed to the shared folder every few trees to truncate their lineage.
        get_shared_folder(table.rows.sparkSession)
        if not table.booster:
            return super()._timed_fit(table, setting, n_fits)
        nodes, seconds = table.booster(setting)
        return (
            BoostedModel(table.ranges, nodes, setting),
            seconds + table.packing_seconds / n_fits,
        )

    def _fit_scaled(
        self, table: _ScaledTable, setting: BoostingSetting
    ) -> BoostedModel:
        estimator = GBTRegressor(
            maxDepth=setting.max_depth,
            maxIter=setting.n_rounds,
            stepSize=LEARNING_RATE,
            seed=SEED,
        )
        gbt_model = estimator.fit(_with_vector(table.rows, table.ranges))
        return BoostedModel(
            table.ranges, extract_nodes(table.rows.sparkSession, gbt_model), setting
        )


def _with_vector(df: DataFrame, ranges: FeatureRanges) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*ranges.scaled().values()))
    )
