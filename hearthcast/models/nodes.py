"""An array representation of fitted trees, used to compute predictions for many submodels in one pass."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hearthcast.operators.batches import to_list_array, take_unchecked
from hearthcast.sources.folders import resolve_output_folder

_NODE_STRUCT_SQL = """
    named_struct(
        'id', int(number), 'prediction', value, 'rawCount', n_rows, 'gain', gain,
        'leftChild', int(left), 'rightChild', int(right),
        'split', named_struct('featureIndex', int(feature), 'leftCategoriesOrThreshold', array(threshold))
    ) AS nodeData
"""


class Nodes(NamedTuple):
    """Parallel arrays with one entry per node, sorted by ``tree`` and node ID (``number``, 0 at the root).

    A row goes to the ``left`` child if its ``feature`` is at most ``threshold``. Leaves use -1 for their feature
    and children. ``gain`` is a split's squared error reduction per row.
    """

    tree: np.ndarray
    number: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    n_rows: np.ndarray
    gain: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Nodes":
        """Load nodes written by ``save`` or by a Spark ML tree ensemble."""
        raw_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
        split_cols = (
            "split.featureIndex",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
        )
        df = raw_df.selectExpr(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            *split_cols,
            "prediction",
            "rawCount",
            "gain",
        )
        sorted_table = df.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
        return cls(*(column.to_numpy() for column in sorted_table.columns))

    def save(self, folder: str) -> None:
        """Write the nodes as Parquet to ``data`` under ``folder``, using Spark ML's column names."""
        df = SparkSession.active().createDataFrame(pa.table(self._asdict()))
        df.selectExpr("int(tree) AS treeID", _NODE_STRUCT_SQL).write.parquet(
            f"{folder}/data"
        )

    def predictions(
        self,
        features: Iterable[Column],
        depths: Sequence[int],
        combine: Callable[[Iterator[np.ndarray]], np.ndarray],
    ) -> Column:
        """Return an array column with one prediction per submodel.

        ``combine`` receives one (depth, row) array per tree, holding that tree's output when truncated at each of
        the ``depths``, and returns a (model, row) array of predictions.
        """

        @F.arrow_udf("array<double>")
        def tree_predictions(*columns: pa.Array) -> pa.Array:
            features = np.array(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            return to_list_array(combine(self._tree_values(features, depths)).T)

        return tree_predictions(*features)

    def _tree_values(
        self, features: np.ndarray, depths: Sequence[int]
    ) -> Iterator[np.ndarray]:
        node_idx = np.arange(len(self.tree))
        row_idx = np.arange(features.shape[1])
        children = np.where(
            self.left < 0, node_idx, node_idx - self.number + [self.right, self.left]
        ).T.ravel()
        feature_offsets = np.maximum(self.feature, 0).astype(np.intp) * len(row_idx)
        for root in np.flatnonzero(self.number == 0):
            path = [np.full(len(row_idx), root)]
            for _ in range(max(depths)):
                goes_left = take_unchecked(
                    features, take_unchecked(feature_offsets, path[-1]) + row_idx
                ) <= take_unchecked(self.threshold, path[-1])
                path.append(take_unchecked(children, 2 * path[-1] + goes_left))
            yield np.array(
                [take_unchecked(self.value, path[depth]) for depth in depths]
            )


def extract_nodes(
    spark: SparkSession, model: GBTRegressionModel | RandomForestRegressionModel
) -> Nodes:
    """Extract a Spark ML model's nodes by saving it, since they are only exposed in the saved files."""
    folder = resolve_output_folder(spark, None, "trees")
    model.save(folder)
    return Nodes.load(spark, folder)
