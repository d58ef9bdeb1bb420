"""Edge and user centrality queries."""

from pyspark.sql import DataFrame, SparkSession

from cograph.operators import centrality, propagation, sampling
from cograph.plans.scratch import new_scratch_path
from cograph.plans.split import split_graph
from cograph.queries import inputs, sql
from cograph.sources import result_text
from cograph.sources.tables import read_table


def edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact betweenness of every edge in the link graph."""
    return centrality.edge_betweenness(inputs.load_link_graph(spark, data_dir))


def write_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the link graph's edge betweenness scores as sorted text, then read them back."""
    output_dir = new_scratch_path(spark, "betweenness")
    result_text.write_betweenness(edge_betweenness(spark, data_dir), output_dir)
    return result_text.read_betweenness(spark, output_dir)


EDGE_BETWEENNESS_SQL = WRITE_BETWEENNESS_SQL = sql.build_query(
    sql.LINK_GRAPH, sql.SCORES, "SELECT * FROM scores"
)


def rank_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all edges of the link graph in the order that clustering would remove them."""
    return centrality.rank_edges(edge_betweenness(spark, data_dir))


RANK_EDGES_SQL = sql.build_query(
    sql.LINK_GRAPH,
    sql.SCORES,
    f"SELECT row_number() OVER (ORDER BY {sql.REMOVAL_ORDER}) AS rank, * FROM scores",
)


def top_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-betweenness edges of the co-rating graph, which are the ones clustering removes."""
    return centrality.top_betweenness_edges(
        split_graph(inputs.load_rating_graph(spark, data_dir).edges)
    ).drop("cluster_id")


TOP_EDGES_SQL = sql.build_query(
    sql.RATING_GRAPH, sql.SCORES, f"FROM scores ORDER BY {sql.REMOVAL_ORDER} LIMIT 50"
)


def sampled_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the betweenness of every edge in the link graph from a sample of roots."""
    return sampling.sampled_betweenness(inputs.load_link_graph(spark, data_dir))


def approx_top_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 edges of the co-rating graph with the highest estimated betweenness."""
    return sampling.approx_top_edges(inputs.load_rating_graph(spark, data_dir))


def vertex_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the betweenness centrality of each non-isolated user in the co-rating graph."""
    return centrality.vertex_betweenness(inputs.load_rating_graph(spark, data_dir))


VERTEX_BETWEENNESS_SQL = sql.build_query(
    sql.RATING_GRAPH,
    sql.ALL_ROOTS,
    sql.FLOW,
    """SELECT r.root AS id, coalesce(fsum(credit), 0) / 2 AS betweenness
    FROM roots r LEFT JOIN (FROM credits WHERE parent <> root) ON parent = r.root GROUP BY r.root""",
)


def closeness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's closeness centrality in the link graph, over the users reachable from them."""
    return centrality.closeness_centrality(inputs.load_link_graph(spark, data_dir))


CLOSENESS_CENTRALITY_SQL = sql.build_query(
    sql.LINK_GRAPH,
    sql.ALL_ROOTS,
    sql.REACHED,
    """SELECT root AS id, count(*) AS reachable, count(*) / sum(depth) AS closeness, fsum(1 / depth) AS harmonic,
        max(depth) AS eccentricity
    FROM reached WHERE depth > 0 GROUP BY root""",
)


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the directed follow graph, using 20 iterations."""
    return propagation.pagerank(read_table(spark, data_dir, "user_links"))


PAGERANK_SQL = sql.build_query(
    "follows AS MATERIALIZED (SELECT DISTINCT src, dst FROM user_links WHERE src <> dst)",
    """nodes AS MATERIALIZED (
        SELECT id, (SELECT count(*) FROM follows WHERE src = id) AS outgoing, count(*) OVER () AS n
        FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows))""",
    """scores(step, id, outgoing, score) AS (
        SELECT 0, id, outgoing, 1 / n FROM nodes
        UNION ALL
        SELECT step + 1, id, outgoing, 0.15 / n + 0.85 * (coalesce(received, 0) + stranded / n)
        FROM (SELECT step, id, sum(if(outgoing = 0, score, 0)) OVER () AS stranded FROM scores) JOIN nodes USING (id)
        LEFT JOIN (SELECT dst, sum(score / outgoing) AS received FROM scores JOIN follows ON src = id GROUP BY dst)
            ON dst = id
        WHERE step < 20)""",
    "SELECT id, score FROM scores WHERE step = 20",
)


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected root's local cluster: its top 20 users by personalized PageRank."""
    return propagation.personalized_pagerank(
        inputs.load_link_graph(spark, data_dir), inputs.roots(spark, data_dir)
    )


PERSONALIZED_PAGERANK_SQL = sql.build_query(
    sql.LINK_GRAPH,
    "moves AS MATERIALIZED (SELECT *, 0.85 / count(*) OVER (PARTITION BY id) AS share FROM arcs)",
    """scores(step, root, id, score) AS (
        SELECT 0, id, id, 1::DOUBLE FROM vertices SEMI JOIN root_users ON user_id = id
        UNION ALL
        SELECT step + 1, root, id, sum(score) FROM (
            SELECT step, root, neighbor AS id, score * share AS score FROM scores JOIN moves USING (id)
            UNION ALL SELECT step, root, id, 0.15 FROM scores WHERE id = root)
        WHERE step < 10 GROUP BY step, root, id)""",
    """SELECT root, id, row_number() OVER (PARTITION BY root ORDER BY round(score, 9) DESC, id) AS rank, score
    FROM scores WHERE step = 10 AND id <> root QUALIFY rank <= 20""",
)
