"""Single-pass counts, means, ranges and centered cross-products of numeric columns, per group.

These few hundred values are sufficient statistics for fitting and evaluating any linear model on
a group, and they can be merged across groups. One scan therefore serves a whole grid search,
backtest or per-state comparison. All input values must be finite.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from hearthcast.limits import MAX_KEYS_PER_TASK
from hearthcast.operators.batches import chunks, groups, to_matrix


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a set of rows. ``scatter`` sums products of deviations from ``mean``.

    Centering avoids the catastrophic cancellation that affects raw sums of squares on columns
    such as the year, whose spread is small relative to their magnitude.
    """

    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "Moments":
        """Return the moments of an empty dataset with ``width`` columns."""
        return cls(
            0,
            np.zeros(width),
            np.full(width, np.inf),
            np.full(width, -np.inf),
            np.zeros((width, width)),
        )

    @classmethod
    def of(cls, values: np.ndarray, repeats: np.ndarray | None = None) -> "Moments":
        """Compute the moments of a matrix's rows, with optional frequency weights ``repeats``."""
        if not len(values):
            return cls.empty(values.shape[1])
        values = np.asfortranarray(values)
        mean = np.average(values, axis=0, weights=repeats)
        deviations = values - mean
        weighted = deviations if repeats is None else deviations * repeats[:, None]
        count = len(values) if repeats is None else int(repeats.sum())
        return cls(
            count, mean, values.min(axis=0), values.max(axis=0), weighted.T @ deviations
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count)
        )
        mean = self.mean + delta * (other.count / count)
        return Moments(
            count,
            mean,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            scatter,
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return self.high > self.low

    def select(self, columns: Sequence[int]) -> "Moments":
        """Return the moments for the given column indices."""
        idx = list(columns)
        return Moments(
            self.count,
            self.mean[idx],
            self.low[idx],
            self.high[idx],
            self.scatter[np.ix_(idx, idx)],
        )

    def pack(self) -> np.ndarray:
        """Flatten the statistics into one array for storage in a DataFrame column."""
        return np.concatenate(
            [[self.count], self.mean, self.low, self.high, self.scatter.ravel()]
        )

    @classmethod
    def unpack(cls, packed: Sequence[float], width: int) -> "Moments":
        """Rebuild the moments of ``width`` columns from the output of ``pack``."""
        matrix = np.asarray(packed[1:], dtype=float).reshape(width + 3, width)
        return cls(int(packed[0]), matrix[0], matrix[1], matrix[2], matrix[3:])


@dataclass(frozen=True)
class Cells:
    """Moments of a small number of disjoint groups, which can be merged for any union of groups."""

    width: int
    by_key: dict[tuple, Moments]

    def total(self) -> Moments:
        """Merge the moments of all groups."""
        return sum(
            (self.by_key[key] for key in sorted(self.by_key)), Moments.empty(self.width)
        )

    def within(self, *values: Hashable) -> "Cells":
        """Return the groups whose first key column is in ``values``."""
        return Cells(
            self.width,
            {key: moments for key, moments in self.by_key.items() if key[0] in values},
        )

    def without(self, *values: Hashable) -> "Cells":
        """Return the groups whose first key column is not in ``values``."""
        return Cells(
            self.width,
            {
                key: moments
                for key, moments in self.by_key.items()
                if key[0] not in values
            },
        )

    def by(self, key_index: int) -> "Cells":
        """Roll up the groups to the single key column at ``key_index``."""
        merged: dict[tuple, Moments] = {}
        for key in sorted(self.by_key):
            merged[(key[key_index],)] = (
                merged.get((key[key_index],), Moments.empty(self.width))
                + self.by_key[key]
            )
        return Cells(self.width, merged)


CORES_PER_MERGE = 16

Summarizer = Callable[[pa.Table], Iterable[tuple[tuple, Moments]]]


def reduce_moments(
    df: DataFrame, summarize: Summarizer, key_schema: StructType, width: int
) -> DataFrame:
    """Merge by key the moments that ``summarize`` yields for each chunk of ``df``.

    Each task pre-aggregates its own chunks, so only one row per task and key is shuffled. The
    result has the key columns and the packed ``moments``.
    """
    keys = key_schema.names
    schema = StructType([*key_schema, StructField("moments", ArrayType(DoubleType()))])
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        summarizer: Summarizer, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, Moments] = {}
        for chunk in chunks(batches):
            for key, moments in summarizer(chunk):
                totals[key] = totals[key] + moments if key in totals else moments
        records = [
            dict(zip(keys, key), moments=moments.pack())
            for key, moments in totals.items()
        ]
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    def merge_partials(packed_df: DataFrame) -> DataFrame:
        return packed_df.mapInArrow(
            lambda batches: aggregate_partition(_make_unpacker(keys, width), batches),
            schema,
        )

    partials_df = df.mapInArrow(
        lambda batches: aggregate_partition(summarize, batches), schema
    )
    # Large clusters run many tasks and produce many partials per key, so add a salted merge stage first.
    n_buckets = df.sparkSession.sparkContext.defaultParallelism // CORES_PER_MERGE
    if n_buckets > 1:
        salted_df = partials_df.withColumn("_place", F.spark_partition_id() % n_buckets)
        partials_df = merge_partials(
            salted_df.repartition(*keys, "_place").drop("_place")
        )
    return merge_partials(partials_df.repartition(*keys))


def compute_grouped_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the packed ``moments`` of ``columns``, for a first key of any cardinality.

    A task that sees each key only once would shuffle more data than it read. High-cardinality input
    is therefore rebalanced by key first, which still splits a hot key across multiple tasks.
    """
    n_keys = df.agg(F.approx_count_distinct(keys[0])).first()[0]
    projected_df = df.select(*keys, *columns)
    needs_rebalance = n_keys > MAX_KEYS_PER_TASK.of(df.sparkSession)
    return _compute_packed_moments(
        projected_df.hint("rebalance", *keys) if needs_rebalance else projected_df,
        keys,
        columns,
    )


def collect_cell_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> Cells:
    """Collect moments to the driver for keys with a small, fixed set of values, such as folds or years."""
    return _collect_cells(_compute_packed_moments(df, keys, columns), len(columns))


def compute_total_moments(
    df: DataFrame, columns: Sequence[str], repeats: str | None = None
) -> Moments:
    """Compute the moments of all rows, optionally weighted by the frequency column ``repeats``."""
    packed_df = _compute_packed_moments(
        df.withColumn("all", F.lit(True)), ["all"], columns, repeats
    )
    return _collect_cells(packed_df, len(columns)).total()


def merge_packed_moments(packed_df: DataFrame, width: int) -> Moments:
    """Merge all packed ``moments`` in a DataFrame of any size."""
    df = packed_df.select(F.lit(True).alias("all"), "moments")
    return _collect_cells(
        reduce_moments(df, _make_unpacker(["all"], width), df.schema[:1], width), width
    ).total()


def unpack_moments(packed: pa.Array | pa.ChunkedArray, width: int) -> list[Moments]:
    """Deserialize an Arrow column of packed moments."""
    return [Moments.unpack(value.values.to_numpy(), width) for value in packed]


def packed_count(moments_col: str = "moments") -> Column:
    """Extract the row count from a column of packed moments."""
    return F.expr(f"bigint({moments_col}[0])")


def pair_correlation() -> Column:
    """Compute the Pearson correlation from the packed ``moments`` of two columns; null if either is constant."""
    min_a, min_b, max_a, max_b, scatter_aa, scatter_ab, _, scatter_bb = (
        f"moments[{i}]" for i in range(3, 11)
    )
    correlation = f"try_divide({scatter_ab}, sqrt({scatter_aa}) * sqrt({scatter_bb}))"
    return F.expr(
        f"if({min_a} < {max_a} AND {min_b} < {max_b}, greatest(-1D, least(1D, {correlation})), NULL)"
    )


def _compute_packed_moments(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    repeats: str | None = None,
) -> DataFrame:
    def summarize(chunk: pa.Table) -> Iterator[tuple[tuple, Moments]]:
        by_column = to_matrix(chunk, columns).T
        counts = chunk[repeats].to_numpy() if repeats else None
        for key, row_indices in groups(chunk, keys):
            yield key, Moments.of(
                by_column.take(row_indices, axis=1).T,
                counts[row_indices] if repeats else None,
            )

    projected_df = df.select(*keys, *columns, *([repeats] if repeats else []))
    return reduce_moments(
        projected_df, summarize, projected_df.schema[: len(keys)], len(columns)
    )


def _make_unpacker(keys: Sequence[str], width: int) -> Summarizer:
    def unpack(chunk: pa.Table) -> Iterator[tuple[tuple, Moments]]:
        return zip(
            zip(*(chunk[name].to_pylist() for name in keys)),
            unpack_moments(chunk["moments"], width),
        )

    return unpack


def _collect_cells(packed_df: DataFrame, width: int) -> Cells:
    return Cells(
        width,
        {
            tuple(row[:-1]): Moments.unpack(row.moments, width)
            for row in packed_df.collect()
        },
    )
