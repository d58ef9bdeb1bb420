"""Graph structure queries: edges, connected components, k-cores, bridges and articulation points."""

from pyspark.sql import DataFrame, SparkSession

from cograph import graph as graphs
from cograph.operators import cohesion, components, structure, triangles
from cograph.queries import inputs, sql
from cograph.sources.tables import read_table


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw links with the smaller id as ``src``, preserving duplicates, self-loops and timestamps."""
    return graphs.canonical_edges(read_table(spark, data_dir, "user_links"))


CANONICAL_EDGES_SQL = """SELECT least(src, dst) AS src, greatest(src, dst) AS dst, linked_at
    FROM user_links WHERE src IS NOT NULL AND dst IS NOT NULL"""


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges and vertices of the link graph."""
    return structure.edge_count(inputs.load_link_graph(spark, data_dir))


EDGE_COUNT_SQL = sql.build_query(
    sql.LINK_GRAPH,
    "SELECT (SELECT count(*) FROM edges) AS edges, (SELECT count(*) FROM vertices) AS vertices",
)


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted adjacency list of each vertex in the link graph."""
    return structure.adjacency(inputs.load_link_graph(spark, data_dir))


ADJACENCY_SQL = sql.build_query(
    sql.LINK_GRAPH,
    "SELECT id, string_agg(neighbor, ',' ORDER BY neighbor) AS neighbors FROM arcs GROUP BY ALL",
)


def remove_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges left after applying ``link_removals``, plus a null-``dst`` row per isolated vertex."""
    pruned, _ = inputs.load_pruned_and_original_graphs(spark, data_dir)
    return pruned.edges.unionByName(
        structure.isolated_vertices(pruned).toDF("src"), allowMissingColumns=True
    )


REMOVE_EDGES_SQL = sql.build_query(
    sql.LINK_GRAPH,
    sql.AFTER_REMOVALS,
    sql.arcs("kept_arcs", "kept"),
    "SELECT src, dst FROM kept UNION ALL SELECT id, NULL FROM vertices ANTI JOIN kept_arcs USING (id)",
)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user in the co-rating graph with the minimum id in their connected component."""
    return components.connected_components(inputs.load_rating_graph(spark, data_dir))


CONNECTED_COMPONENTS_SQL = sql.build_query(
    sql.RATING_GRAPH, sql.components(), "SELECT * FROM labels"
)


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each component of the unpruned co-rating graph, including isolated users."""
    return components.cluster_members(connected_components(spark, data_dir))


COMPONENT_MEMBERS_SQL = sql.build_query(
    sql.RATING_GRAPH, sql.components(), sql.SELECT_MEMBERS
)


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each cluster of the link graph after applying ``link_removals``."""
    pruned, _ = inputs.load_pruned_and_original_graphs(spark, data_dir)
    return components.cluster_members(components.connected_components(pruned))


CLUSTER_MEMBERS_SQL = sql.build_query(
    sql.LINK_GRAPH, sql.AFTER_REMOVALS, sql.components(edges="kept"), sql.SELECT_MEMBERS
)


def component_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, edge count, diameter and mean distance of each non-singleton co-rating component."""
    return components.component_profile(inputs.load_rating_graph(spark, data_dir))


COMPONENT_PROFILE_SQL = sql.build_query(
    sql.RATING_GRAPH,
    sql.components(),
    sql.ALL_ROOTS,
    sql.REACHED,
    """SELECT cluster_id, count(DISTINCT id) AS size, count(*) FILTER (depth = 1 AND root < id) AS edges,
        max(depth) AS diameter, avg(depth) FILTER (root < id) AS mean_distance
    FROM reached JOIN labels USING (id) GROUP BY ALL""",
)


def bridge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the link graph's bridges (edges whose removal splits a component), with the sizes of both sides."""
    return cohesion.bridge_edges(inputs.load_link_graph(spark, data_dir))


def articulation_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the co-rating graph's articulation points (users whose removal splits a component)."""
    return cohesion.articulation_points(inputs.load_rating_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's k-core number in the co-rating graph; isolated users get 0."""
    return cohesion.core_numbers(inputs.load_rating_graph(spark, data_dir))


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient in the link graph."""
    return triangles.clustering_coefficients(inputs.load_link_graph(spark, data_dir))


CLUSTERING_COEFFICIENTS_SQL = sql.build_query(
    sql.LINK_GRAPH,
    """closed AS (
        SELECT id, count(*) AS found FROM arcs a JOIN arcs b USING (id)
        JOIN edges ON src = a.neighbor AND dst = b.neighbor GROUP BY ALL)""",
    """SELECT id, degree, coalesce(found, 0) AS triangles,
        coalesce(found / (degree * (degree - 1) / 2), 0) AS clustering
    FROM (SELECT id, count(*) AS degree FROM arcs GROUP BY ALL) LEFT JOIN closed USING (id)""",
)
