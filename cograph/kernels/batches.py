"""Conversion between Spark's Arrow record batches and the NumPy arrays used by the kernels."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa

Subgraph = dict[str, Any]
Columns = Sequence[np.ndarray]
Solver = Callable[[Subgraph], Iterable[Columns]]

_MAX_ROWS_PER_BATCH = 100_000


def iter_subgraphs(batch: pa.RecordBatch) -> Iterator[Subgraph]:
    """Yield each row as a dict, with scalars keyed by column name and lists of structs as one array per field."""
    scalars, lists = {}, {}
    for name, column in zip(batch.schema.names, batch.columns):
        if pa.types.is_list(column.type):
            offsets = column.offsets.to_numpy()
            for field, values in zip(column.type.value_type, column.values.flatten()):
                lists[field.name] = offsets, values.to_numpy(zero_copy_only=False)
        else:
            scalars[name] = column.to_pylist()
    for row in range(batch.num_rows):
        arrays = {
            name: values[offsets[row] : offsets[row + 1]]
            for name, (offsets, values) in lists.items()
        }
        yield arrays | {name: values[row] for name, values in scalars.items()}


def solve_pieces(
    solve: Solver, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``solve`` to each subgraph row, buffering small results into larger record batches."""
    buffer, num_rows = [], 0
    for batch in batches:
        for subgraph in iter_subgraphs(batch):
            for columns in solve(subgraph):
                buffer.append(columns)
                num_rows += len(columns[0])
                if num_rows >= _MAX_ROWS_PER_BATCH:
                    yield _to_record_batch(buffer, schema)
                    buffer, num_rows = [], 0
    if num_rows:
        yield _to_record_batch(buffer, schema)


def solve_chunks(
    solve: Callable[[list[Subgraph]], Columns],
    edges: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``solve`` to chunks of subgraph rows, flushing each chunk once its edge count reaches ``edges``."""
    chunk, num_edges = [], 0
    for batch in batches:
        for subgraph in iter_subgraphs(batch):
            chunk.append(subgraph)
            num_edges += len(subgraph["src"])
            if num_edges >= edges:
                yield _to_record_batch([solve(chunk)], schema)
                chunk, num_edges = [], 0
    if chunk:
        yield _to_record_batch([solve(chunk)], schema)


def _to_record_batch(results: list[Columns], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(np.concatenate(parts), field.type)
        for field, parts in zip(schema, zip(*results))
    ]
    return pa.record_batch(columns, schema=schema)
