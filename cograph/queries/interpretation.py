"""Queries that describe the communities found by removing the co-rating graph's top 50 edges by betweenness."""

from pyspark.sql import DataFrame, SparkSession

from cograph.operators import interpretation
from cograph.operators.communities import detect_communities
from cograph.operators.structure import collapse_graph
from cograph.plans.scratch import materialize
from cograph.queries import inputs, sql
from cograph.queries.centrality import top_edges
from cograph.sources.tables import read_table


def cluster_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by rater count for each cluster of the co-rating graph."""
    assignment = detect_communities(inputs.load_rating_graph(spark, data_dir))
    top_products = interpretation.cluster_top_products(
        assignment, inputs.ratings(spark, data_dir)
    )
    return top_products.join(
        read_table(spark, data_dir, "products"), "product_id", "left"
    ).select(*top_products.columns, "title")


CLUSTER_TOP_PRODUCTS_SQL = sql.build_query(
    sql.RATING_GRAPH,
    sql.AFTER_TOP_CUT,
    "members AS (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS size FROM labels)",
    "overall AS (SELECT product_id, count(*) / (SELECT count(*) FROM vertices) AS share FROM held GROUP BY product_id)",
    """counts AS (
        SELECT cluster_id, product_id, size, count(*) AS raters FROM members JOIN held ON user_id = id
        WHERE size > 1 GROUP BY ALL)""",
    """SELECT cluster_id, product_id,
        row_number() OVER (PARTITION BY cluster_id ORDER BY raters DESC, product_id) AS rank,
        raters, raters / size / share AS lift, title
    FROM counts JOIN overall USING (product_id) LEFT JOIN products USING (product_id) QUALIFY rank <= 3""",
)


def cluster_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster degree z-score and participation coefficient of each non-isolated user."""
    graph = inputs.load_rating_graph(spark, data_dir)
    return interpretation.member_roles(graph, detect_communities(graph))


CLUSTER_ROLES_SQL = sql.build_query(
    sql.RATING_GRAPH,
    sql.AFTER_TOP_CUT,
    """ties AS (
        SELECT a.id, a.cluster_id, b.cluster_id AS towards,
            count(*) OVER (PARTITION BY a.id, b.cluster_id) / count(*) OVER (PARTITION BY a.id) AS share
        FROM arcs JOIN labels a USING (id) JOIN labels b ON b.id = neighbor)""",
    """members AS (
        SELECT id, cluster_id, count(*) AS degree, count(*) FILTER (towards = cluster_id) AS inside,
            1 - avg(share) AS participation
        FROM ties GROUP BY id, cluster_id)""",
    """SELECT id, cluster_id, degree, inside,
        coalesce((inside - avg(inside) OVER peers) / nullif(stddev_pop(inside) OVER peers, 0), 0) AS inside_score,
        participation
    FROM members WINDOW peers AS (PARTITION BY cluster_id)""",
)


def cluster_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the original edges within each community and between each pair of communities."""
    graph = inputs.load_rating_graph(spark, data_dir)
    return collapse_graph(graph, materialize(detect_communities(graph)))


CLUSTER_GRAPH_SQL = sql.build_query(
    sql.RATING_GRAPH,
    sql.AFTER_TOP_CUT,
    """SELECT least(a.cluster_id, b.cluster_id) AS src, greatest(a.cluster_id, b.cluster_id) AS dst, count(*) AS edges
    FROM edges JOIN labels a ON a.id = edges.src JOIN labels b ON b.id = edges.dst GROUP BY 1, 2""",
)


def cut_edge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products shared by the endpoints of each of the 50 removed edges, with their rater counts."""
    return interpretation.edge_products(
        top_edges(spark, data_dir), inputs.ratings(spark, data_dir)
    )


CUT_EDGE_PRODUCTS_SQL = sql.build_query(
    sql.RATING_GRAPH,
    sql.SCORES,
    f"cut AS (FROM scores ORDER BY {sql.REMOVAL_ORDER} LIMIT 50)",
    "popularity AS (SELECT product_id, count(*) AS raters FROM held GROUP BY ALL)",
    """SELECT src, dst, a.product_id, raters
    FROM cut JOIN held a ON a.user_id = src JOIN popularity USING (product_id)
    JOIN held b ON b.user_id = dst AND b.product_id = a.product_id""",
)
