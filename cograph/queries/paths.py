"""Shortest-path and distance queries."""

from pyspark.sql import DataFrame, SparkSession

from cograph.operators import distances, paths
from cograph.plans.scratch import new_scratch_path
from cograph.queries import inputs, sql
from cograph.sources.tables import read_table

_ROOTED_GRAPH_CTES = sql.LINK_GRAPH, sql.SELECTED_ROOTS


def bfs_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BFS depth of every user reachable from each selected root in the link graph."""
    return paths.bfs_levels(
        inputs.load_link_graph(spark, data_dir), inputs.roots(spark, data_dir)
    )


BFS_LEVELS_SQL = sql.build_query(
    *_ROOTED_GRAPH_CTES, sql.REACHED, "SELECT root, id, depth FROM reached"
)


def path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shortest paths from each selected root to every reachable user."""
    return paths.path_counts(
        inputs.load_link_graph(spark, data_dir), inputs.roots(spark, data_dir)
    )


PATH_COUNTS_SQL = sql.build_query(
    *_ROOTED_GRAPH_CTES, sql.REACHED, "SELECT * FROM reached"
)


def shortest_path_dag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of each selected root's shortest-path DAG."""
    return paths.shortest_path_dag(
        inputs.load_link_graph(spark, data_dir), inputs.roots(spark, data_dir)
    )


SHORTEST_PATH_DAG_SQL = sql.build_query(
    *_ROOTED_GRAPH_CTES, sql.DAG, "SELECT * FROM dag"
)


def dag_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vertex's parents and children in each selected root's shortest-path DAG, and flag leaves."""
    return paths.dag_degrees(
        inputs.load_link_graph(spark, data_dir), inputs.roots(spark, data_dir)
    )


DAG_DEGREES_SQL = sql.build_query(
    *_ROOTED_GRAPH_CTES,
    sql.DAG,
    """SELECT *, children = 0 AS is_leaf FROM (
        SELECT root, id,
            (SELECT count(*) FROM dag d WHERE d.root = r.root AND d.child = r.id) AS parents,
            (SELECT count(*) FROM dag d WHERE d.root = r.root AND d.parent = r.id) AS children
        FROM reached r)""",
)


def vertex_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's Girvan-Newman credit (shortest-path dependency) for each selected root."""
    return paths.vertex_credits(
        inputs.load_link_graph(spark, data_dir), inputs.roots(spark, data_dir)
    )


VERTEX_CREDITS_SQL = sql.build_query(
    *_ROOTED_GRAPH_CTES,
    sql.FLOW,
    "SELECT root, id, paths * per_path AS weight FROM reached JOIN flow USING (root, id)",
)


def edge_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's Girvan-Newman credit (betweenness contribution) for each selected root."""
    return paths.edge_credits(
        inputs.load_link_graph(spark, data_dir), inputs.roots(spark, data_dir)
    )


EDGE_CREDITS_SQL = sql.build_query(
    *_ROOTED_GRAPH_CTES, sql.FLOW, "SELECT * FROM credits"
)


def requested_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, shortest-path count and one shortest path for each requested user pair."""
    return paths.requested_paths(
        inputs.load_link_graph(spark, data_dir),
        read_table(spark, data_dir, "path_requests"),
    )


REQUESTED_PATHS_SQL = sql.build_query(
    sql.LINK_GRAPH,
    "roots AS (SELECT DISTINCT src AS root FROM path_requests WHERE src IS NOT NULL)",
    sql.DAG,
    """routes(root, id, route) AS (
        SELECT root, root, [root] FROM roots
        UNION ALL
        SELECT d.root, d.child, list_append(min(r.route), d.child)
        FROM routes r JOIN dag d ON d.root = r.root AND d.parent = r.id GROUP BY d.root, d.child)""",
    """SELECT request_id, depth AS hops, coalesce(paths, 0) AS paths, array_to_string(route, ',') AS route
    FROM path_requests LEFT JOIN (FROM reached JOIN routes USING (root, id)) ON root = src AND id = dst""",
)


def approx_path_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a distance index of the link graph, then estimate the requested distances from it without traversal."""
    index_path = new_scratch_path(spark, "distance-index")
    index = distances.distance_index(inputs.load_link_graph(spark, data_dir))
    index.write.parquet(index_path)
    stored_index = spark.read.schema(index.schema).parquet(index_path)
    return distances.approx_path_lengths(
        stored_index, read_table(spark, data_dir, "path_requests")
    )


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's neighborhood size at 1 to 4 hops, where an edge requires at least 3 shared products."""
    return distances.approx_corating_reach(
        inputs.ratings(spark, data_dir), inputs.LOOSE_MIN_SHARED
    )
