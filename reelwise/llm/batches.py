"""Helpers that bound the size of Arrow batches in Python UDFs, regardless of Spark partition size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.llm.arrays import lengths_to_offsets, slices_by_size

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 2**19


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, slice_size: int | None = None
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of each batch, returning one result per row.

    Each slice holds about `slice_size` bytes or elements of the first argument. Values are never split.
    """
    slice_size = slice_size or SLICE_BYTES

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _row_slices(columns[0], slice_size):
                yield func(*(column[row_slice] for column in columns))
            # Python workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_to_slices, return_type)


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `slice_size` bytes in the `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in _row_slices(batch["text"], slice_size or SLICE_BYTES)
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans multiple batches. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _row_slices(values: pa.Array, slice_size: int) -> Iterator[slice]:
    """Return row slices of a string or list array, each covering about `slice_size` bytes or elements."""
    lengths = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return slices_by_size(
        lengths_to_offsets(lengths.fill_null(0).to_numpy() + 1), slice_size
    )
