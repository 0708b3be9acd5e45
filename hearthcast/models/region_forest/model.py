"""A fitted region forest: scoring, saving and loading."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.models.learners import Unfitted
from hearthcast.models.region_forest.trees import REGION_FEATURE, Trees, to_bins
from hearthcast.models.scores import Score, score_pairs
from hearthcast.models.settings import ForestSetting
from hearthcast.operators.batches import to_list_array
from hearthcast.operators.scaling import FeatureRanges
from hearthcast.sources.tables import create_small_dataframe, write_table

_MODEL_SCHEMA = """
    n_fit bigint, features array<string>, ranges array<array<double>>, label_range array<double>,
    edges array<array<double>>, feature array<array<int>>, cut array<array<int>>,
    weight array<array<double>>, value array<array<double>>, regions array<string>
"""


@dataclass(frozen=True)
class RegionForestModel:
    """A fitted forest's feature scaling, bin edges and trees. Only regions used in a split are stored."""

    ranges: FeatureRanges
    label_range: tuple[float, float]
    edges: np.ndarray
    trees: Trees

    @property
    def n_fit(self) -> int:
        return self.ranges.n_rows

    def predict(self, rows: DataFrame) -> DataFrame:
        full_setting = ForestSetting(
            max_depth=self.trees.depth, n_trees=len(self.trees)
        )
        return rows.withColumn("prediction", self._predictions([full_setting])[0])

    def scores(self, rows: DataFrame, settings: Sequence[ForestSetting]) -> list[Score]:
        predictions_df = rows.withColumn("predictions", self._predictions(settings))
        return score_pairs(
            predictions_df,
            [(F.col("predictions")[i], "label") for i in range(len(settings))],
        )

    def importances(self) -> dict[str, float]:
        """Return feature importances, aggregating all region indicators into a single ``region`` feature."""
        names = {REGION_FEATURE: "region", **dict(enumerate(self.ranges.bounds))}
        gains = self.trees.gains()
        return {
            name: gains[self.trees.feature == idx].sum() / (gains.sum() or 1)
            for idx, name in names.items()
        }

    def _predictions(self, settings: Sequence[ForestSetting]) -> Column:
        """Return an array column with each setting's mean over its first ``n_trees``, truncated at ``max_depth``."""
        trees = self.trees
        edges = self.edges
        label_range = self.label_range

        @F.arrow_udf("array<double>")
        def forest_means(features: pa.Array, regions: pa.Array) -> pa.Array:
            values = features.flatten().to_numpy().reshape(len(regions), len(edges))
            encoded = np.column_stack([trees.places(regions), to_bins(values, edges)])
            row_idx = np.arange(len(regions))
            means = np.zeros((len(settings), len(regions)))
            for tree_id, node_values in enumerate(trees.value):
                nodes_by_depth = list(trees.descend(tree_id, encoded, row_idx))
                for mean, setting in zip(means, settings):
                    if tree_id < setting.n_trees:
                        mean += (
                            node_values[nodes_by_depth[setting.max_depth]]
                            / setting.n_trees
                        )
            return to_list_array(np.clip(means, *label_range).T)

        return forest_means(F.array(*self.ranges.scaled().values()), "region")


def save_forest(
    spark: SparkSession, model: RegionForestModel | Unfitted, folder: str
) -> None:
    """Write the model to the ``forest`` table under ``folder`` as one row, or no rows if it is unfitted."""
    rows = []
    if model.n_fit:
        trees, bounds = model.trees, model.ranges.bounds
        arrays = [
            array.tolist()
            for array in (
                model.edges,
                trees.feature,
                trees.cut,
                trees.weight,
                trees.value,
            )
        ]
        rows.append(
            (
                model.n_fit,
                list(bounds),
                list(bounds.values()),
                model.label_range,
                *arrays,
                trees.regions,
            )
        )
    write_table(create_small_dataframe(spark, rows, _MODEL_SCHEMA), folder, "forest")


def load_forest(spark: SparkSession, folder: str) -> RegionForestModel | Unfitted:
    """Load a model written by ``save_forest``."""
    row = spark.read.schema(_MODEL_SCHEMA).parquet(f"{folder}/forest").first()
    if row is None:
        return Unfitted()
    ranges = FeatureRanges(row.n_fit, dict(zip(row.features, map(tuple, row.ranges))))
    splits = np.array(row.feature, np.int32), np.array(row.cut, np.int32)
    trees = Trees(
        *splits, np.array(row.weight), np.array(row.value), tuple(row.regions)
    )
    return RegionForestModel(ranges, tuple(row.label_range), np.array(row.edges), trees)
