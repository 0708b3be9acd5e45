"""Split Arrow batches into size-bounded slices, since text row sizes can vary by six orders of magnitude."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_SIZE = 2 << 20


def slice_bounds(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Return consecutive, non-empty row ranges of about ``size`` bytes or list elements. Rows are never split."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``size`` bytes or list elements in ``column``."""
    for batch in _iter_releasing_memory(batches):
        for bounds in slice_bounds(batch[column], size):
            yield batch[bounds]


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to size-bounded slices of ``column`` in an Arrow UDF."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _iter_releasing_memory(batches):
            for bounds in slice_bounds(values):
                yield func(values[bounds])

    return F.arrow_udf(apply, return_type)(column)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_string_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated string bytes and their offsets (see ``lengths_to_offsets``). Nulls are treated as empty."""
    contiguous = pa.concat_arrays([values.cast(pa.large_binary()).fill_null(b"")])
    offsets = lengths_to_offsets(pc.binary_length(contiguous).to_numpy())
    return np.frombuffer(contiguous.buffers()[2], np.uint8, offsets[-1]), offsets


def _iter_releasing_memory(batches: Iterable) -> Iterator:
    """Yield batches, releasing unused Arrow memory before and after each one.

    Otherwise, a reused worker would retain the peak memory of its earlier tasks.
    """
    for batch in chain(batches, [None]):
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        if batch is not None:
            yield batch
