"""Queries that load, merge and refresh stored tables. Each query uses its own scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from cograph.jobs import loading
from cograph.jobs.changes import CurrentRatings
from cograph.jobs.refresh import StoredGraph, StoredScores
from cograph.jobs.resumable import ResumableBetweenness
from cograph.plans.scratch import new_scratch_path
from cograph.queries import inputs, sql
from cograph.sources.tables import read_table


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rating export files would fail strict parsing, and the first malformed line of each."""
    return loading.validate_rating_files(
        read_table(spark, data_dir, "rating_lines"),
        new_scratch_path(spark, "malformed"),
    )


VALIDATE_RATING_FILES_SQL = sql.build_query(
    sql.PARSED_LINES,
    """flagged AS (
        SELECT *, line = 'userID,productID, rating, timestamp' AS head, NOT (head OR is_readable) AS bad
        FROM parsed)""",
    """SELECT file_name, count(*) AS lines,
        count(*) FILTER (head) AS headers, count(*) FILTER (is_readable) AS readable,
        count(*) FILTER (bad) AS malformed, min(line_no) FILTER (bad) AS first_bad_line, NOT bool_or(bad) AS passes
    FROM flagged GROUP BY file_name""",
)


def load_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating exports into a typed table, and return the table."""
    store = loading.RatingsStore(spark, new_scratch_path(spark, "loaded"))
    store.load(read_table(spark, data_dir, "rating_lines"))
    return store.ratings.read()


LOAD_RATINGS_TABLE_SQL = sql.build_query(
    sql.PARSED_LINES,
    r"""SELECT file_name, line_no, user_id, product_id,
        CASE WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN try_cast(f[3] AS DOUBLE) END AS rating,
        CASE WHEN regexp_full_match(f[4], '[0-9]{1,10}') THEN to_timestamp(try_cast(f[4] AS BIGINT)) END AS rated_at
    FROM parsed WHERE is_readable""",
)


def merge_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest rating per user and product, merge in the change feed, and return the table."""
    current_ratings = CurrentRatings(spark, new_scratch_path(spark, "current-ratings"))
    current_ratings.initialize(inputs.ratings(spark, data_dir))
    current_ratings.merge(read_table(spark, data_dir, "rating_changes"))
    return current_ratings.read()


MERGE_RATING_CHANGES_SQL = sql.build_query(
    sql.LATEST_CHANGES,
    """latest AS (
        SELECT user_id, product_id, rating, rated_at FROM ratings WHERE user_id IS NOT NULL AND product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, product_id
            ORDER BY rated_at DESC NULLS LAST, loaded_at DESC NULLS LAST, rating DESC NULLS LAST) = 1)""",
    """SELECT * FROM latest ANTI JOIN deciding USING (user_id, product_id)
    UNION ALL SELECT user_id, product_id, rating, changed_at FROM deciding WHERE op = 'upsert'""",
)


def refresh_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the co-rating graph, apply the change feed, and report each edge as added, removed or kept."""
    stored_graph = StoredGraph(spark, new_scratch_path(spark, "stored-graph"))
    stored_graph.holdings.initialize(inputs.ratings(spark, data_dir))
    before = stored_graph.refresh()
    return stored_graph.compare(
        before, stored_graph.apply(read_table(spark, data_dir, "rating_changes"))
    )


REFRESH_GRAPH_SQL = sql.build_query(
    sql.USER_PRODUCTS,
    sql.USER_PRODUCTS_AFTER_CHANGES,
    sql.pairs("earlier"),
    sql.pairs("later", "held_after"),
    """SELECT src, dst, coalesce(earlier.shared, 0) AS shared_before, coalesce(later.shared, 0) AS shared_after,
        CASE WHEN shared_before < 7 THEN 'added' WHEN shared_after < 7 THEN 'removed' ELSE 'kept' END AS status
    FROM earlier FULL JOIN later USING (src, dst) WHERE earlier.shared >= 7 OR later.shared >= 7""",
)


def refresh_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the link graph's edge betweenness, apply ``link_removals``, and return the old and new scores."""
    stored_scores = StoredScores(spark, new_scratch_path(spark, "stored-scores"))
    before = stored_scores.set_edges(inputs.load_link_graph(spark, data_dir).edges)
    return stored_scores.compare(
        before, stored_scores.remove_links(read_table(spark, data_dir, "link_removals"))
    )


_PRUNED_GRAPH_CTES = sql.LINK_EDGES, sql.AFTER_REMOVALS, sql.arcs(edges="kept")

REFRESH_BETWEENNESS_SQL = f"""
    SELECT src, dst, earlier.betweenness AS old_betweenness, later.betweenness AS new_betweenness
    FROM ({sql.build_query(sql.LINK_GRAPH, sql.SCORES, "FROM scores")}) earlier
    LEFT JOIN ({sql.build_query(*_PRUNED_GRAPH_CTES, sql.SCORES, "FROM scores")}) later
    USING (src, dst)"""


def betweenness_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-rating graph's edge betweenness in two runs: stop after one batch, then resume and finish."""
    checkpoint_dir = new_scratch_path(spark, "resumable")
    ratings = inputs.ratings(spark, data_dir)
    ResumableBetweenness(spark, checkpoint_dir, batches=3).run(ratings, max_batches=1)
    return ResumableBetweenness(spark, checkpoint_dir, batches=3).run(ratings)


BETWEENNESS_RESTART_SQL = sql.build_query(
    sql.RATING_GRAPH, sql.SCORES, "SELECT * FROM scores"
)
