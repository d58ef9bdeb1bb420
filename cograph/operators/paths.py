"""Shortest paths from a set of root vertices.

``roots`` is a DataFrame with a ``root`` column. Nulls and duplicates are ignored, and an isolated root
reaches only itself. Path counts grow exponentially with depth, so they are stored as doubles. A count that
overflows becomes infinity, which is an error only when credit has to be divided by it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import Graph
from cograph.plans.scratch import materialize
from cograph.plans.search import (
    REACHED,
    ROUTES,
    STEP_CREDITS,
    STEPS,
    VERTEX_WEIGHTS,
    Report,
    search,
)
from cograph.plans.shapes import with_ends
from cograph.plans.split import split_graph


def bfs_levels(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return ``root, id, depth``: every vertex reachable from each root, with its distance in hops."""
    return path_counts(graph, roots).drop("paths")


def path_counts(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return ``root, id, depth, paths``: the number of shortest paths from each root to every reachable vertex."""
    return _run_vertex_report(graph, roots, REACHED, "0L AS depth", "1D AS paths")


def shortest_path_dag(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return ``root, parent, child, depth, paths`` for every edge in each root's shortest-path DAG.

    ``depth`` is the child's depth, and ``paths`` counts the shortest paths that end with this edge.
    """
    return search(split_graph(graph.edges), STEPS, _deduplicate_roots(roots))


def dag_degrees(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return ``root, id, parents, children, is_leaf``: in- and out-degrees in each root's shortest-path DAG."""
    dag_edges = shortest_path_dag(graph, roots)
    endpoints = dag_edges.selectExpr(
        "root", "stack(2, child, 1L, 0L, parent, 0L, 1L) AS (id, parents, children)"
    )
    return (
        endpoints.union(
            _deduplicate_roots(roots).selectExpr("root", "root", "0L", "0L")
        )
        .groupBy("root", "id")
        .agg(F.sum("parents").alias("parents"), F.sum("children").alias("children"))
        .withColumn("is_leaf", F.col("children") == 0)
    )


def vertex_credits(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return ``root, id, weight``: the fraction of the root's shortest paths via the vertex, summed over targets.

    Endpoints are included, so a leaf has weight 1 and the root's weight equals the size of its component.
    """
    return _run_vertex_report(graph, roots, VERTEX_WEIGHTS, "1D AS weight")


def edge_credits(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return ``root, parent, child, credit`` for every edge in each root's shortest-path DAG.

    ``credit`` is the fraction of the root's shortest paths that use the edge, summed over all targets.
    """
    return search(split_graph(graph.edges), STEP_CREDITS, _deduplicate_roots(roots))


def requested_paths(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return ``hops``, the number of shortest ``paths`` and one ``route`` for each ``request_id, src, dst``.

    The route is the lexicographically smallest shortest path, as comma-separated ids. If ``src`` equals ``dst``,
    the distance is 0 even for an isolated vertex. A null or unreachable endpoint gives 0 paths and nulls.
    """
    partitioned_graph = split_graph(graph.edges)
    pairs = requests.filter("src <> dst").select("src", "dst").distinct()
    connected_pairs = with_ends(pairs, partitioned_graph.labels).filter(
        "src_cluster_id = dst_cluster_id"
    )
    # Search from the destination: always stepping to the smallest neighbor closer to it gives the smallest route.
    routes = materialize(
        search(
            partitioned_graph,
            ROUTES,
            connected_pairs.selectExpr("dst AS root", "src AS origin"),
        )
    )
    return requests.join(
        routes.withColumnsRenamed({"origin": "src", "root": "dst"}),
        ["src", "dst"],
        "left",
    ).selectExpr(
        "request_id",
        "IF(src = dst, 0L, hops) AS hops",
        "IF(src = dst, 1D, coalesce(paths, 0D)) AS paths",
        "IF(src = dst, CAST(src AS string), route) AS route",
    )


def _deduplicate_roots(roots: DataFrame) -> DataFrame:
    return (
        roots.selectExpr("CAST(root AS bigint) AS root")
        .filter("root IS NOT NULL")
        .distinct()
    )


def _run_vertex_report(
    graph: Graph, roots: DataFrame, report: Report, *default_exprs: str
) -> DataFrame:
    """Run a report with one row per root and vertex, using ``default_exprs`` as the values for isolated roots."""
    partitioned_graph = split_graph(graph.edges)
    roots = _deduplicate_roots(roots)
    isolated_roots = roots.join(
        partitioned_graph.labels.selectExpr("id AS root"), "root", "left_anti"
    )
    return search(partitioned_graph, report, roots).unionByName(
        isolated_roots.selectExpr("root", "root AS id", *default_exprs)
    )
