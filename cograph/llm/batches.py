"""Helpers for processing Arrow batches in size-bounded slices within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


def sliced_udf(
    function: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``function`` to size-bounded slices of ``columns`` as an Arrow UDF.

    Slices are sized by the first column, which must be a non-null binary or list column. Values are never
    split, so a task's memory usage scales with its largest value rather than with its input size.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for start, stop in split_ranges_by_size(
                value_lengths(arrays[0]), SLICE_BYTES
            ):
                yield function(*(array[start:stop] for array in arrays))

    arguments = F.struct(
        *(column.alias(f"argument_{index}") for index, column in enumerate(columns))
    )
    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(arguments)


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the number of elements in each list, or of bytes in each binary value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return lengths.to_numpy().astype(np.int64)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges whose total size exceeds ``limit`` by at most one item."""
    return pairwise(
        [*run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = np.cumsum(sizes)
    return offsets


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start.nonzero()[0]


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8), sizes_to_offsets(
        value_lengths(values)
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each numeric list to a NumPy array."""
    return np.split(
        lists.flatten().to_numpy(), sizes_to_offsets(value_lengths(lists))[1:]
    )[:-1]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. Keys must be integers, each with few, contiguous rows."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = int(run_starts(batch[key].to_numpy())[-1])
            if last_group_start:
                yield batch[:last_group_start]
            pending = [batch[last_group_start:]]
    yield from pending
