"""Block storage for training rows: sorted by region, binned to one byte per feature and packed into row blocks."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.splits import KEY_HASH
from hearthcast.models.region_forest.trees import to_bins
from hearthcast.operators.batches import chunks, groups, to_matrix
from hearthcast.operators.layout import get_partition_count

# Bounds the rows a task holds unpacked and keeps a row block's working arrays within the CPU cache.
STRETCH_ROWS = 50_000

# The RowBlock arrays that are serialized as raw bytes, with their dtypes.
_ARRAY_DTYPES = {
    "row_hashes": np.int64,
    "labels": np.float64,
    "bins": np.uint8,
    "region": np.int32,
    "region_hashes": np.int64,
    "is_named": np.bool_,
}
_ROW_BLOCK_SCHEMA = f"forest bigint, names array<string>, {', '.join(f'{name} binary' for name in _ARRAY_DTYPES)}"


@dataclass(frozen=True)
class RowBlock:
    """Consecutive rows of one forest. ``region`` indexes into ``names``, ``region_hashes`` and ``is_named``."""

    forest: int
    names: pa.Array
    row_hashes: np.ndarray
    labels: np.ndarray
    bins: np.ndarray
    region: np.ndarray
    region_hashes: np.ndarray
    is_named: np.ndarray


def sort_by_region(df: DataFrame) -> DataFrame:
    """Range-partition and sort by region, so that most regions fall within a single partition.

    Range partitioning spreads a skewed region over many partitions, and the source partition ID
    acts as a salt that spreads even identical rows.
    """
    return (
        df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(
            get_partition_count(df.count()), "region", KEY_HASH, "origin"
        )
        .drop("origin")
        .sortWithinPartitions("region")
    )


def pack_row_blocks(
    df: DataFrame, features: Sequence[str], bin_edges: np.ndarray
) -> DataFrame:
    """Bin the output of ``sort_by_region`` using each forest's ``bin_edges`` and pack it into row blocks.

    Every tree level scans all rows. Storing one block per Spark row lets Spark transfer them by
    copying a few buffers instead of converting each value again.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, STRETCH_ROWS):
            for (forest,), row_indices in groups(chunk, ["forest"]):
                group = chunk.slice(row_indices[0], len(row_indices))
                block = _build_row_block(
                    forest,
                    group,
                    to_bins(to_matrix(group, features), bin_edges[forest]),
                )
                names = pa.ListArray.from_arrays([0, len(block.names)], block.names)
                arrays = {
                    name: [getattr(block, name).tobytes()] for name in _ARRAY_DTYPES
                }
                yield pa.record_batch({"forest": [forest], "names": names, **arrays})

    input_df = df.select(
        "forest",
        "region",
        F.xxhash64("region").alias("region_hash"),
        "row_hash",
        "label",
        *features,
    )
    return input_df.mapInArrow(pack_partition, _ROW_BLOCK_SCHEMA)


def unpack_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[RowBlock]:
    """Deserialize the row blocks in one partition of ``pack_row_blocks`` output."""
    for batch in batches:
        for record in batch.to_struct_array():
            arrays = {
                name: np.frombuffer(record[name].as_buffer(), dtype)
                for name, dtype in _ARRAY_DTYPES.items()
            }
            arrays["bins"] = arrays["bins"].reshape(len(arrays["labels"]), -1)
            yield RowBlock(record["forest"].as_py(), record["names"].values, **arrays)


def _build_row_block(forest: int, table: pa.Table, bins: np.ndarray) -> RowBlock:
    encoded = table["region"].combine_chunks().dictionary_encode(null_encoding="encode")
    region = encoded.indices.to_numpy()
    names = encoded.dictionary
    if (region[1:] < region[:-1]).any():
        raise ValueError("A region forest must be fitted on rows that it has arranged.")
    region_starts = np.searchsorted(region, np.arange(len(names)))
    return RowBlock(
        forest=forest,
        names=names,
        row_hashes=table["row_hash"].to_numpy(),
        labels=table["label"].to_numpy(),
        bins=bins,
        region=region,
        region_hashes=table["region_hash"].to_numpy()[region_starts],
        is_named=names.is_valid().to_numpy(zero_copy_only=False),
    )
