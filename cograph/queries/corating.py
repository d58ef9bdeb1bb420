"""Queries that build and profile the co-rating graph from ratings."""

from pyspark.sql import DataFrame, SparkSession

from cograph.graph import arcs
from cograph.operators import overlap, projection, structure, thresholds
from cograph.plans.scratch import new_scratch_path
from cograph.queries import inputs, sql
from cograph.sources.graph_tables import load_graph, save_graph


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of products that each user rated."""
    return projection.user_item_sets(inputs.ratings(spark, data_dir))


USER_ITEM_SETS_SQL = sql.build_query(
    sql.USER_PRODUCTS,
    """SELECT user_id, count(*) AS n_products, string_agg(product_id, ',' ORDER BY product_id) AS products
    FROM held GROUP BY ALL""",
)


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user with at least one rating, including isolated users."""
    return projection.vertices(inputs.ratings(spark, data_dir))


VERTICES_SQL = sql.build_query(
    sql.USER_PRODUCTS, "SELECT DISTINCT user_id AS id FROM held"
)


def pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of shared products for each pair of users that shares at least 3."""
    return overlap.pair_overlap(
        inputs.ratings(spark, data_dir), inputs.LOOSE_MIN_SHARED
    )


PAIR_OVERLAP_SQL = sql.build_query(
    sql.USER_PRODUCTS, sql.pairs(), "SELECT * FROM pairs WHERE shared >= 3"
)


def threshold_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the co-rating graph: pairs of users with at least 7 shared products."""
    return projection.corating_edges(inputs.ratings(spark, data_dir))


THRESHOLD_EDGES_SQL = sql.build_query(sql.RATING_GRAPH, "SELECT * FROM edges")


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the co-rating graph, then list each user's neighbors (null for an isolated user)."""
    output_dir = new_scratch_path(spark, "graph")
    save_graph(inputs.load_rating_graph(spark, data_dir), output_dir)
    graph = load_graph(spark, output_dir)
    return arcs(graph.edges).unionByName(
        structure.isolated_vertices(graph), allowMissingColumns=True
    )


BUILD_GRAPH_SQL = sql.build_query(
    sql.RATING_GRAPH, "SELECT id, neighbor FROM vertices LEFT JOIN arcs USING (id)"
)


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree of each non-isolated user in the co-rating graph."""
    return structure.degrees(inputs.load_rating_graph(spark, data_dir))


DEGREES_SQL = sql.build_query(
    sql.RATING_GRAPH, "SELECT id, count(*) AS degree FROM arcs GROUP BY ALL"
)


def product_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product-side bipartite projection: pairs of products with at least 7 raters in common."""
    return projection.product_graph(inputs.ratings(spark, data_dir))


PRODUCT_GRAPH_SQL = sql.build_query(
    sql.USER_PRODUCTS,
    """SELECT a.product_id AS src, b.product_id AS dst, count(*) AS shared
    FROM held a JOIN held b ON a.user_id = b.user_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING shared >= 7""",
)


def product_pair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user pairs that each product generates, to check for skew before building a graph."""
    return projection.product_pair_load(inputs.ratings(spark, data_dir))


PRODUCT_PAIR_LOAD_SQL = sql.build_query(
    sql.USER_PRODUCTS,
    "loads AS (SELECT product_id, count(*) AS raters, raters * (raters - 1) // 2 AS user_pairs FROM held GROUP BY 1)",
    "SELECT *, user_pairs / nullif(sum(user_pairs) OVER (), 0) AS pair_share FROM loads",
)


def threshold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the co-rating graph's size and connectivity at each threshold from 3 to 12 shared products."""
    return thresholds.threshold_profile(inputs.ratings(spark, data_dir))


THRESHOLD_PROFILE_SQL = sql.build_query(
    sql.USER_PRODUCTS,
    sql.pairs(),
    """edges AS MATERIALIZED (
        SELECT unnest(range(3, least(shared, 12) + 1)) AS t, src, dst FROM pairs WHERE shared >= 3)""",
    "arcs(t, id, neighbor) AS MATERIALIZED (FROM edges UNION ALL SELECT t, dst, src FROM edges)",
    """labels(t, id, cluster_id) USING KEY (t, id) AS (
        SELECT DISTINCT t, id, id FROM arcs
        UNION ALL
        SELECT a.t, a.neighbor, min(changed.cluster_id)
        FROM labels changed JOIN arcs a USING (t, id)
        JOIN recurring.labels known ON known.t = a.t AND known.id = a.neighbor
        WHERE changed.cluster_id < known.cluster_id GROUP BY a.t, a.neighbor)""",
    "sizes AS (SELECT t, count(*) AS size FROM labels GROUP BY t, cluster_id)",
    """SELECT range AS min_shared, (SELECT count(*) FROM edges WHERE t = range) AS edges,
        coalesce(sum(size), 0)::BIGINT AS linked_users, count(size) AS components, coalesce(max(size), 0) AS largest
    FROM range(3, 13) LEFT JOIN sizes ON t = range GROUP BY range""",
)


def overlap_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum spanning forest of user overlaps, which preserves the components at any threshold >= 3."""
    overlaps = overlap.find_overlaps(
        inputs.ratings(spark, data_dir), inputs.LOOSE_MIN_SHARED
    )
    return thresholds.overlap_backbone(overlaps.skeleton())


def club_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the co-rating graph into edge counts between and within clubs."""
    club_edges = structure.collapse_graph(
        inputs.load_rating_graph(spark, data_dir), inputs.load_clubs(spark, data_dir)
    )
    return club_edges.withColumnsRenamed({"src": "src_club", "dst": "dst_club"})


CLUB_GRAPH_SQL = sql.build_query(
    sql.RATING_GRAPH,
    """SELECT least(a.club_id, b.club_id) AS src_club, greatest(a.club_id, b.club_id) AS dst_club, count(*) AS edges
    FROM edges JOIN reviewers a ON a.user_id = src JOIN reviewers b ON b.user_id = dst
    WHERE a.club_id IS NOT NULL AND b.club_id IS NOT NULL GROUP BY ALL""",
)
