"""Queries that track user clusters over time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cograph.operators import temporal
from cograph.queries import inputs, sql

EVOLUTION_SINCE = datetime(2024, 1, 1, tzinfo=UTC)


def cluster_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each non-singleton cluster as new, grown, merged or unchanged since the end of 2023."""
    return temporal.cluster_evolution(inputs.ratings(spark, data_dir), EVOLUTION_SINCE)


CLUSTER_EVOLUTION_SQL = sql.build_query(
    sql.RATING_GRAPH,
    sql.components(vertices="arcs"),
    """held_then AS (
        SELECT DISTINCT user_id, product_id FROM ratings WHERE rated_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')""",
    sql.pairs("pairs_then", "held_then"),
    "edges_then AS MATERIALIZED (FROM pairs_then WHERE shared >= 7)",
    sql.components("earlier", "edges_then", "earlier_arcs"),
    """SELECT *, CASE WHEN predecessors = 0 THEN 'born' WHEN predecessors > 1 THEN 'merged'
        WHEN newcomers > 0 THEN 'grown' ELSE 'same' END AS status
    FROM (
        SELECT labels.cluster_id, count(*) AS size, count(DISTINCT earlier.cluster_id) AS predecessors,
            count(*) - count(earlier.cluster_id) AS newcomers
        FROM labels LEFT JOIN earlier USING (id) GROUP BY labels.cluster_id)""",
)


def cluster_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track non-singleton clusters over six-month windows that slide monthly, with ids stable across windows."""
    return temporal.cluster_lineage(
        temporal.window_clusters(inputs.ratings(spark, data_dir))
    )


def lockstep_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find components of 3 or more accounts, linking pairs that rated at least 7 products within a day of each other."""
    return temporal.lockstep_rings(inputs.ratings(spark, data_dir))


LOCKSTEP_RINGS_SQL = sql.build_query(
    """edges AS MATERIALIZED (
        SELECT a.user_id AS src, b.user_id AS dst
        FROM ratings a JOIN ratings b ON a.product_id = b.product_id AND a.user_id < b.user_id
        WHERE abs(epoch_us(a.rated_at) - epoch_us(b.rated_at)) <= 86400000000
        GROUP BY ALL HAVING count(DISTINCT a.product_id) >= 7)""",
    sql.components(vertices="labels_arcs"),
    "inside AS (SELECT cluster_id, count(*) AS edges FROM edges JOIN labels ON id = src GROUP BY ALL)",
    f"""SELECT cluster_id AS ring, size, edges, members
    FROM ({sql.SELECT_MEMBERS}) JOIN inside USING (cluster_id) WHERE size >= 3""",
)
