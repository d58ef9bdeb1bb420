"""Split a graph into connected components and classify each as bounded or large.

Paths, cuts and cores never cross a component. A bounded component (one within the per-task edge limit) is
packed into a single row, so an iterative algorithm needs one shuffle in total instead of one per step. A large
component remains an edge DataFrame and is processed by a join-based version of the same algorithm.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from cograph.graph import arcs
from cograph.kernels.batches import (
    Columns,
    Subgraph,
    Solver,
    solve_chunks,
    solve_pieces,
)
from cograph.plans.contraction import (
    component_labels,
    update_labels_after_cut,
    label_components_excluding,
)
from cograph.plans.scratch import materialize, row_count
from cograph.plans.shapes import task_count
from cograph.settings import MAX_TASK_EDGES


@dataclass(frozen=True)
class SplitGraph:
    """A graph whose edges, each with its ``cluster_id``, are split between ``bounded`` and ``large`` components.

    ``labels`` has columns ``id, cluster_id``. ``large`` is None if there are no large components.
    ``edge_count`` is an upper bound on the number of edges.
    """

    labels: DataFrame
    bounded: DataFrame
    large: DataFrame | None
    edge_count: int

    def sizes(self) -> DataFrame:
        """Return the vertex count of each component as ``cluster_id, size``."""
        return self.labels.groupBy("cluster_id").agg(F.count("*").alias("size"))

    def edges(self) -> DataFrame:
        """Return all edges with their ``cluster_id``."""
        return (
            self.bounded if self.large is None else self.bounded.unionByName(self.large)
        )

    def only(self, cluster_ids: DataFrame) -> "SplitGraph":
        """Keep only the components listed in ``cluster_ids``."""
        return self._filtered(materialize(cluster_ids), "left_semi")

    def without(self, cluster_ids: DataFrame) -> "SplitGraph":
        """Exclude the components listed in ``cluster_ids``."""
        return self._filtered(materialize(cluster_ids), "left_anti")

    def labels_after(self, cut: DataFrame) -> DataFrame:
        """Return the component labels after removing the ``cluster_id, src, dst`` edges in ``cut``."""
        if self.edge_count <= MAX_TASK_EDGES.of(cut.sparkSession):
            # On a graph this small, recomputing all labels is cheaper than finding the affected components.
            return label_components_excluding(self.edges(), cut)
        return update_labels_after_cut(self.labels, self.edges(), cut)

    def solve_bounded(self, solver: Solver, schema: str) -> DataFrame:
        """Run ``solver`` on each bounded component and return the combined results."""
        return run_solver(
            pack(self.bounded, "cluster_id"), solver, schema, self.edge_count
        )

    def _filtered(self, cluster_ids: DataFrame, join_type: str) -> "SplitGraph":
        def filter_by_cluster(rows: DataFrame) -> DataFrame:
            return rows.join(cluster_ids, "cluster_id", join_type).select(*rows.columns)

        large = (
            None if self.large is None else materialize(filter_by_cluster(self.large))
        )
        large = large if large is not None and row_count(large) else None
        return SplitGraph(
            filter_by_cluster(self.labels),
            filter_by_cluster(self.bounded),
            large,
            self.edge_count,
        )


def split_graph(
    edges: DataFrame, labels: DataFrame | None = None, footprint: int = 1
) -> SplitGraph:
    """Split ``src, dst`` edges by component, keeping any extra columns. Pass ``labels`` to avoid recomputing them.

    ``footprint`` is the algorithm's memory use per edge relative to the default; the edge limit is divided by it.
    """
    edges = materialize(edges)
    labels = component_labels(edges) if labels is None else labels
    labeled_edges = edges.join(labels.selectExpr("id AS src", "cluster_id"), "src")
    return _split_by_size(
        labeled_edges,
        labels,
        row_count(edges),
        MAX_TASK_EDGES.of(edges.sparkSession) // footprint,
    )


def split_by_cluster_id(edges: DataFrame) -> SplitGraph:
    """Split edges by their existing ``cluster_id``. Each cluster must be connected; clusters may share vertices."""
    edges = materialize(edges)
    labels = arcs(edges, "cluster_id").select("id", "cluster_id").distinct()
    return _split_by_size(
        edges, labels, row_count(edges), MAX_TASK_EDGES.of(edges.sparkSession)
    )


def pack(rows: DataFrame, *keys: str, name: str = "edges") -> DataFrame:
    """Group by ``keys`` and collect all other columns into an array of structs. Group sizes must be bounded."""
    value_columns = [column for column in rows.columns if column not in keys]
    return rows.groupBy(*keys).agg(F.collect_list(F.struct(*value_columns)).alias(name))


def run_solver(
    subgraphs: DataFrame,
    solver: Solver,
    schema: str,
    edge_count: int,
    fewest_tasks: int = 0,
) -> DataFrame:
    """Repartition packed subgraphs, totaling about ``edge_count`` edges, and run ``solver`` on each.

    Partitioning depends only on the key columns: a retried task may collect its arrays in a different order, and must
    still send each row to the same partition. Consecutive ``slice`` numbers of a subgraph go to consecutive partitions.
    """
    output_schema = StructType.fromDDL(schema)
    partitioned = _dealt(subgraphs, edge_count, fewest_tasks)
    return partitioned.mapInArrow(
        partial(solve_pieces, solver, to_arrow_schema(output_schema)), output_schema
    )


def run_batched_solver(
    subgraphs: DataFrame,
    solver: Callable[[list[Subgraph]], Columns],
    schema: str,
    edge_count: int,
) -> DataFrame:
    """Like :func:`run_solver`, but call ``solver`` on batches of as many subgraphs as fit in a task."""
    output_schema = StructType.fromDDL(schema)
    max_edges = MAX_TASK_EDGES.of(subgraphs.sparkSession)
    return _dealt(subgraphs, edge_count).mapInArrow(
        partial(solve_chunks, solver, max_edges, to_arrow_schema(output_schema)),
        output_schema,
    )


def _dealt(subgraphs: DataFrame, edge_count: int, fewest_tasks: int = 0) -> DataFrame:
    keys = [
        field.name
        for field in subgraphs.schema
        if not isinstance(field.dataType, ArrayType)
    ]
    partition_key = F.hash(*(key for key in keys if key != "slice")) + (
        F.col("slice") if "slice" in keys else F.lit(0)
    )
    num_partitions = max(task_count(subgraphs.sparkSession, edge_count), fewest_tasks)
    return subgraphs.repartitionById(
        num_partitions, F.pmod(partition_key, F.lit(num_partitions)).cast("int")
    )


def _split_by_size(
    labeled_edges: DataFrame, labels: DataFrame, total: int, max_edges: int
) -> SplitGraph:
    if total > max_edges:
        labeled_edges = materialize(labeled_edges)
        oversized = materialize(
            labeled_edges.groupBy("cluster_id")
            .count()
            .where(F.col("count") > max_edges)
        )
        if row_count(oversized):
            bounded = labeled_edges.join(oversized, "cluster_id", "left_anti")
            return SplitGraph(
                labels,
                bounded,
                materialize(labeled_edges.join(oversized, "cluster_id", "left_semi")),
                total,
            )
    return SplitGraph(labels, labeled_edges, None, total)
