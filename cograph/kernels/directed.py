"""Strongly connected components (SCCs) of a size-bounded directed subgraph."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from cograph.kernels.batches import Columns, Subgraph


def tiered_components(piece: Subgraph) -> Iterator[Columns]:
    """Yield ``id, cluster_id, tier``. Path-based DFS (Gabow, 2000) finds the SCCs in reverse topological order."""
    successors, stack_index, assigned, stack, boundaries = (
        defaultdict(list),
        {},
        {},
        [],
        [],
    )
    for src, dst in zip(piece["src"].tolist(), piece["dst"].tolist()):
        successors[src].append(dst)
    dfs_path = [(None, iter(list(successors)))]
    while dfs_path:
        vertex, neighbors = dfs_path[-1]
        if (neighbor := next(neighbors, None)) is None:
            dfs_path.pop()
            if dfs_path and boundaries[-1] == stack_index[vertex]:
                members = stack[boundaries.pop() :]
                del stack[-len(members) :]
                successor_tiers = (
                    assigned[dst][1]
                    for src in members
                    for dst in successors[src]
                    if dst in assigned
                )
                assigned |= dict.fromkeys(
                    members, (min(members), 1 + max(successor_tiers, default=-1))
                )
        elif neighbor not in stack_index:
            stack_index[neighbor] = len(stack)
            boundaries.append(len(stack))
            stack.append(neighbor)
            dfs_path.append((neighbor, iter(successors[neighbor])))
        else:
            while neighbor not in assigned and boundaries[-1] > stack_index[neighbor]:
                boundaries.pop()
    yield np.array(list(assigned)), *np.array(list(assigned.values())).T
