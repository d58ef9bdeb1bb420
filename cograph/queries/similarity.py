"""User similarity and neighbor-based recommendation queries."""

from pyspark.sql import DataFrame, SparkSession

from cograph.learning import backtest
from cograph.operators import similarity
from cograph.queries import inputs, sql
from cograph.queries.learning import RATINGS_KNOWN_UNTIL

_SIMILARITY_CTES = (
    sql.USER_PRODUCTS,
    sql.pairs(),
    "sizes AS (SELECT user_id, count(*) AS n FROM held GROUP BY ALL)",
    """likeness AS (
        SELECT src, dst, shared, least(a.n, b.n) AS fewer, shared / (a.n + b.n - shared) AS similarity
        FROM pairs JOIN sizes a ON a.user_id = src JOIN sizes b ON b.user_id = dst)""",
)


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 users by Jaccard similarity, among those with at least 3 shared products."""
    return similarity.similar_users(inputs.ratings(spark, data_dir))


SIMILAR_USERS_SQL = sql.build_query(
    *_SIMILARITY_CTES,
    """candidates AS (
        SELECT unnest([src, dst]) AS user_id, unnest([dst, src]) AS other_id, * FROM likeness WHERE shared >= 3)""",
    """SELECT user_id, other_id, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, other_id) AS rank,
        shared, similarity
    FROM candidates QUALIFY rank <= 10""",
)


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with at least 7 products each and a Jaccard similarity of at least 0.5."""
    return similarity.similar_user_pairs(inputs.ratings(spark, data_dir))


APPROX_SIMILAR_USERS_SQL = sql.build_query(
    *_SIMILARITY_CTES,
    "SELECT src, dst, similarity FROM likeness WHERE fewer >= 7 AND similarity >= 0.5",
)


def neighbor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unrated products to each non-isolated user, ranked by how many neighbors rated them."""
    return similarity.neighbor_recommendations(
        inputs.load_rating_graph(spark, data_dir), inputs.ratings(spark, data_dir)
    )


NEIGHBOR_RECOMMENDATIONS_SQL = sql.build_query(
    sql.RATING_GRAPH,
    """ballots AS (
        SELECT id AS user_id, product_id, count(*) AS votes
        FROM arcs JOIN held ON held.user_id = neighbor GROUP BY id, product_id)""",
    """SELECT user_id, product_id,
        row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, product_id) AS rank, votes
    FROM ballots ANTI JOIN held USING (user_id, product_id) QUALIFY rank <= 5""",
)


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest neighbor and component recommendations against a popularity baseline from October 2024 onward."""
    return backtest.backtest_recommendations(
        inputs.ratings(spark, data_dir), RATINGS_KNOWN_UNTIL
    )


RECOMMENDATION_BACKTEST_SQL = sql.build_query(
    """firsts AS (
        SELECT user_id, product_id, min(rated_at) < TIMESTAMPTZ '2024-10-01 00:00:00+00' AS known FROM ratings
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2)""",
    "held AS (SELECT user_id, product_id FROM firsts WHERE known)",
    sql.GRAPH_FROM_USER_PRODUCTS,
    sql.components(vertices="arcs"),
    """tested AS (
        SELECT id, cluster_id, count(*) AS later FROM labels JOIN firsts ON user_id = id AND NOT known GROUP BY ALL)""",
    """voters(method, id, voter) AS (
        SELECT 'neighbors', id, neighbor FROM tested JOIN arcs USING (id)
        UNION ALL SELECT 'component', t.id, l.id FROM tested t JOIN labels l USING (cluster_id)
        UNION ALL SELECT 'popular', t.id, v.id FROM tested t, vertices v)""",
    """advice AS (
        SELECT method, id, v.product_id, known IS NOT NULL AS hit,
            row_number() OVER (PARTITION BY method, id ORDER BY votes DESC, v.product_id) AS place
        FROM (SELECT method, id, product_id, count(*) AS votes FROM voters JOIN held ON user_id = voter GROUP BY ALL) v
        LEFT JOIN firsts f ON user_id = id AND f.product_id = v.product_id
        WHERE known IS NOT true QUALIFY place <= 10)""",
    """outcomes AS (
        SELECT method, count(*) AS hits, count(*) / min(later) AS recall, 1 / min(place) AS reciprocal
        FROM advice JOIN tested USING (id) WHERE hit GROUP BY method, id)""",
    """SELECT m.method, (SELECT count(*) FROM tested) AS users, coalesce(sum(hits), 0)::BIGINT AS hits,
        (SELECT count(DISTINCT product_id) FROM advice a WHERE a.method = m.method) AS products,
        coalesce(sum(recall), 0) / (SELECT nullif(count(*), 0) FROM tested) AS recall,
        coalesce(sum(reciprocal), 0) / (SELECT nullif(count(*), 0) FROM tested) AS mrr
    FROM (VALUES ('neighbors'), ('component'), ('popular')) m(method) LEFT JOIN outcomes USING (method) GROUP BY 1""",
)
