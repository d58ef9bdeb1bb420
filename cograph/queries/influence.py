"""Follow graph queries: adoption cascades, campaign seed selection and strongly connected components."""

from pyspark.sql import DataFrame, SparkSession

from cograph.operators import campaigns, directed, influence
from cograph.queries import inputs, sql
from cograph.sources.tables import read_table


def adoption_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's adoption cascades from users to their followers, including origin and start time."""
    return influence.adoption_cascades(
        inputs.ratings(spark, data_dir), read_table(spark, data_dir, "user_links")
    )


ADOPTION_CASCADES_SQL = sql.build_query(
    """adoptions AS (
        SELECT user_id AS id, product_id, min(rated_at) AS adopted FROM ratings
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL)""",
    """sources AS MATERIALIZED (
        SELECT a.*, first(b.id ORDER BY b.adopted DESC, b.id) AS source
        FROM adoptions a JOIN user_links ON src = a.id AND linked_at <= a.adopted
        JOIN adoptions b ON b.id = dst AND b.product_id = a.product_id AND b.adopted < a.adopted GROUP BY ALL)""",
    """trees(product_id, origin, id, adopted, depth) AS (
        SELECT product_id, id, id, adopted, 0::BIGINT FROM adoptions ANTI JOIN sources USING (id, product_id)
        UNION ALL
        SELECT t.product_id, origin, s.id, s.adopted, depth + 1
        FROM trees t JOIN sources s ON s.product_id = t.product_id AND s.source = t.id)""",
    """SELECT product_id, origin, count(*) AS size, max(depth) AS depth,
        min(adopted) AS started_at, max(adopted) AS ended_at
    FROM trees GROUP BY ALL HAVING size > 1""",
)


def campaign_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 2% of users with the largest combined two-hop follower reach."""
    return campaigns.select_campaign_seeds(read_table(spark, data_dir, "user_links"))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the follow graph's strongly connected components, in topological tiers from followed users to followers."""
    return directed.strong_components(read_table(spark, data_dir, "user_links"))
