"""Basic graph operations: counts, degrees, adjacency lists, edge removal and cluster contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import Graph, arcs, normalize_edges
from cograph.plans.ranking import collect_id_lists
from cograph.plans.scratch import materialize
from cograph.plans.shapes import with_ends


def edge_count(graph: Graph) -> DataFrame:
    """Return a single row with the number of ``edges`` and ``vertices``."""
    edge_flags = graph.edges.selectExpr("true AS is_edge").union(
        graph.vertices.selectExpr("false")
    )
    return edge_flags.selectExpr(
        "count_if(is_edge) AS edges", "count_if(NOT is_edge) AS vertices"
    )


def degrees(graph: Graph) -> DataFrame:
    """Return ``id, degree`` for every non-isolated vertex."""
    return arcs(graph.edges).groupBy("id").agg(F.count("*").alias("degree"))


def adjacency(graph: Graph) -> DataFrame:
    """Return ``id, neighbors`` for every non-isolated vertex, with neighbour ids sorted ascending and comma-separated."""
    return collect_id_lists(arcs(graph.edges), "id", "neighbor").selectExpr(
        "id", "ids AS neighbors"
    )


def isolated_vertices(graph: Graph) -> DataFrame:
    """Return the ``id`` of every vertex without edges."""
    return graph.vertices.join(
        arcs(graph.edges).select("id").distinct(), "id", "left_anti"
    )


def remove_edges(graph: Graph, cut_edges: DataFrame) -> Graph:
    """Return the graph without ``cut_edges``, given as ``src, dst`` in either direction. All vertices are kept."""
    return Graph(
        graph.vertices,
        materialize(
            graph.edges.join(normalize_edges(cut_edges), ["src", "dst"], "left_anti")
        ),
    )


def collapse_graph(graph: Graph, assignment: DataFrame) -> DataFrame:
    """Collapse a graph by ``id, cluster_id`` into edge counts ``src <= dst, edges`` between and within clusters.

    Edges with an unassigned endpoint are dropped.
    """
    labelled_edges = with_ends(
        graph.edges,
        assignment.select("id", "cluster_id").filter("cluster_id IS NOT NULL"),
    )
    cluster_cols = "src_cluster_id", "dst_cluster_id"
    return labelled_edges.groupBy(
        F.least(*cluster_cols).alias("src"), F.greatest(*cluster_cols).alias("dst")
    ).agg(F.count("*").alias("edges"))
