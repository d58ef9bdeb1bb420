"""Process one BFS level in one tile: the incoming arcs of a vertex shard, crossed with a batch of roots.

See :mod:`cograph.plans.tiles` for the row schema. Rows arrive sorted by depth, and values for the same vertex and
root are summed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cograph.kernels.search import PATH_COUNT_OVERFLOW_MESSAGE

ROOT_MASSES_DEPTH = -1

_NO_DEPTH = -2
_MAX_CELLS_PER_CHUNK = 1 << 16


def forward(width: int, depth: int, rows: pa.Table) -> pa.Table:
    """Keep the rows of the tile's local vertices, and append path counts for those first reached at ``depth + 1``."""
    vertices = _filter_by_depth(rows, _NO_DEPTH)
    frontier = _filter_by_depth(rows, depth)
    local_frontier = frontier.filter(pc.is_in(frontier["node"], vertices["node"]))
    local_rows = pa.concat_tables(
        [_filter_by_depth(rows, _NO_DEPTH, depth - 1), local_frontier]
    )
    paths = _sum_neighbor_values(width, vertices, frontier)
    paths *= vertices["copies"].to_numpy()[:, None]
    paths[
        _to_dense_matrix(
            width, vertices["node"], _filter_by_depth(local_rows, depth - 1, depth)
        )
        > 0
    ] = 0
    return _append_level(local_rows, vertices, paths, depth + 1)


def backward(width: int, scaled: bool, depth: int, rows: pa.Table) -> pa.Table:
    """Add the credit from ``depth + 1`` to each arc's load, and emit each vertex's weight per path."""
    vertices = _filter_by_depth(rows, _NO_DEPTH)
    paths = _to_dense_matrix(width, vertices["node"], _filter_by_depth(rows, depth))
    if np.isinf(paths).any():
        raise OverflowError(PATH_COUNT_OVERFLOW_MESSAGE)
    sums = {
        name: pc.list_flatten(vertices[name]).to_numpy().copy()
        for name in ("load", "squares")
    }

    def accumulate_credit(
        arcs: np.ndarray, parents: np.ndarray, weight_per_path: np.ndarray
    ) -> None:
        credits = weight_per_path * paths[parents]
        sums["load"][arcs] += credits.sum(axis=1) * (depth if scaled else 1)
        if scaled:
            sums["squares"][arcs] += np.vecdot(credits, credits) * depth**2

    weight_per_path, cluster_ids = _sum_neighbor_values(
        width, vertices, _filter_by_depth(rows, depth + 1), accumulate_credit
    ), pc.unique(vertices["cluster_id"])
    weight = _to_dense_matrix(
        width, cluster_ids, _filter_by_depth(rows, ROOT_MASSES_DEPTH)
    )[pc.index_in(vertices["cluster_id"], cluster_ids).to_numpy()]
    weight *= vertices["mass"].to_numpy()[:, None] * (
        (depth > 1) / max(depth - 1, 1) if scaled else 1
    )
    weight_per_path = (
        weight_per_path + np.divide(weight, paths, out=weight, where=paths > 0)
    ) * (paths > 0)
    weight_per_path *= vertices["copies"].to_numpy()[:, None]
    for name, values in sums.items():
        list_array = pa.ListArray.from_arrays(
            vertices[name].combine_chunks().offsets, values
        )
        vertices = vertices.set_column(
            vertices.column_names.index(name), name, list_array
        )
    return _append_level(vertices, vertices, weight_per_path, depth)


def _filter_by_depth(rows: pa.Table, *depths: int) -> pa.Table:
    """Return the rows whose depth is between the first and last of ``depths``, inclusive."""
    start, stop = np.searchsorted(
        rows["depth"].fill_null(_NO_DEPTH).to_numpy(), [depths[0], depths[-1] + 1]
    )
    return rows[start:stop]


def _to_dense_matrix(width: int, nodes: pa.Array, level: pa.Table) -> np.ndarray:
    """Convert ``level`` to a dense matrix with one row per node in ``nodes`` and one column per root."""
    row_idx = pc.index_in(level["node"], nodes).fill_null(len(nodes)).to_numpy()
    flat_idx = (
        np.repeat(row_idx * width, pc.list_value_length(level["roots"]))
        + pc.list_flatten(level["roots"]).to_numpy()
    )
    matrix = np.zeros((len(nodes) + 1, width))
    np.add.at(matrix.ravel(), flat_idx, pc.list_flatten(level["values"]).to_numpy())
    return matrix[:-1]


def _sum_neighbor_values(
    width: int,
    vertices: pa.Table,
    level: pa.Table,
    callback: Callable[..., None] | None = None,
) -> np.ndarray:
    """Sum each vertex's neighbour values. ``callback`` receives each chunk's arcs, their vertices and the values."""
    senders = pc.unique(level["node"])
    sources = vertices["sources"].combine_chunks()
    messages = _to_dense_matrix(width, senders, level)
    sums = np.zeros((vertices.num_rows, width))
    sender_idx = pc.index_in(sources.flatten(), senders).fill_null(-1).to_numpy()
    vertex_idx = sources.value_parent_indices()
    active_arcs = np.flatnonzero(sender_idx >= 0)
    vertex_idx = vertex_idx.to_numpy()
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // width)
    for arcs in (
        active_arcs[start : start + chunk_size]
        for start in range(0, len(active_arcs), chunk_size)
    ):
        values, (receivers, offsets) = messages[sender_idx[arcs]], np.unique(
            vertex_idx[arcs], return_index=True
        )
        sums[receivers] += np.add.reduceat(values, offsets)
        if callback:
            callback(arcs, vertex_idx[arcs], values)
    return sums


def _append_level(
    existing_rows: pa.Table, vertices: pa.Table, matrix: np.ndarray, depth: int
) -> pa.Table:
    """Append one sparse row per vertex with nonzero values to ``existing_rows``, routed to its ``readers`` shards."""
    is_nonzero = matrix != 0
    counts = is_nonzero.sum(axis=1)
    level = vertices.select(
        ["batch", "readers", "node", "cluster_id", "is_hub"]
    ).filter(counts > 0)
    offsets = np.append(0, np.cumsum(counts[counts > 0])).astype(np.int32)
    level = level.append_column("depth", [np.full(level.num_rows, depth, np.int32)])
    for name, values in {
        "roots": is_nonzero.nonzero()[1].astype(np.int32),
        "values": matrix[is_nonzero],
    }.items():
        level = level.append_column(name, pa.ListArray.from_arrays(offsets, values))
    return pa.concat_tables(
        [existing_rows, level.rename_columns({"readers": "shards"})],
        promote_options="permissive",
    )
