"""Helpers for the Arrow record batches that Spark passes to a task."""

import gc
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

CHUNK_ROWS = 100_000

# Far more objects than an array-based task allocates, and far fewer than a library import does.
_IMPORTED_OBJECTS = 10_000


def freeze_imports() -> None:
    """Exclude a worker's imported modules from the garbage collection that PySpark runs after every task.

    Scanning them takes longer than a short task itself. Frozen objects are still freed by reference counting.
    """
    if len(gc.get_objects()) > _IMPORTED_OBJECTS:
        gc.collect()
        gc.freeze()


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_ROWS
) -> Iterator[pa.Table]:
    """Combine consecutive batches into non-empty tables of about ``chunk_size`` rows to bound task memory."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += batch.num_rows
        if n_buffered_rows >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


def to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the columns to a float64 matrix, with NaN for null."""
    return np.array([table[name].to_numpy() for name in columns], dtype=float).T


def groups(table: pa.Table, keys: Sequence[str]) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct key in the table with its row indices in ascending order."""
    indexed = table.select(keys).append_column(
        "_row", pa.array(np.arange(table.num_rows))
    )
    grouped = indexed.group_by(list(keys), use_threads=False).aggregate(
        [("_row", "list")]
    )
    for key, row_indices in zip(
        zip(*(grouped[name].to_pylist() for name in keys)), grouped["_row_list"]
    ):
        yield key, row_indices.values.to_numpy()


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at flat ``indices``, which must be valid. Faster than bounds-checked indexing."""
    return values.take(indices, mode="wrap")


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row to a binary value, which Spark transfers without per-element conversion."""
    data = pa.py_buffer(np.ascontiguousarray(matrix).ravel())
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1] * matrix.itemsize), len(matrix), [None, data]
    ).cast(pa.binary())


def from_binary(column: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize a non-empty ``to_binary`` column into a matrix."""
    byte_width = len(column[0].as_py())
    fixed_size_array = column.cast(pa.binary(byte_width))
    data = fixed_size_array.buffers()[1].slice(
        fixed_size_array.offset * byte_width, len(fixed_size_array) * byte_width
    )
    return np.frombuffer(data, dtype).reshape(len(fixed_size_array), -1)
