"""Daily rating activity per club, aggregated from a stream with duplicate and late-arriving rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cograph.functions.times import to_microseconds, utc_date
from cograph.operators.temporal import filter_timestamped_ratings
from cograph.sources.versioned import VersionedTable
from cograph.streaming.batches import use_disk_state_store, start_foreach_batch

LATE_EVENT_THRESHOLD = timedelta(hours=168)


def aggregate_club_activity(
    ratings_df: DataFrame,
    clubs_df: DataFrame,
    late_threshold: timedelta = LATE_EVENT_THRESHOLD,
) -> DataFrame:
    """Aggregate batch or streaming ratings into ``club_id, day, events, late_events, active_users``.

    An event is a distinct ``user_id, product_id, rated_at`` for a user in ``clubs_df``. It is late if even its
    earliest copy was loaded more than ``late_threshold`` after ``rated_at``. Each row is expanded into up to three
    facts: the event occurred, it arrived on time, and its user was active that day. One deduplication and one
    aggregation then produce all three counts, in a plan that a streaming query can update incrementally.
    """
    on_time_expr = f"unix_micros(loaded_at) - unix_micros(rated_at) <= {to_microseconds(late_threshold)}"
    facts_expr = f"""stack(3,
        'event', product_id, rated_at,
        IF({on_time_expr}, 'on time', NULL), product_id, rated_at,
        'active', NULL, NULL) AS (fact, product_id, rated_at)"""
    return (
        filter_timestamped_ratings(ratings_df)
        .join(
            clubs_df.select("user_id", "club_id").filter("club_id IS NOT NULL"),
            "user_id",
        )
        .withColumn("day", utc_date("rated_at"))
        .selectExpr("club_id", "day", "user_id", facts_expr)
        .filter("fact IS NOT NULL")
        .dropDuplicates()
        .groupBy("club_id", "day")
        .agg(
            F.expr("count_if(fact = 'event') AS events"),
            F.expr(
                "count_if(fact = 'event') - count_if(fact = 'on time') AS late_events"
            ),
            F.expr("count_if(fact = 'active') AS active_users"),
        )
    )


class ClubActivityTracker:
    """Maintains the output of :func:`aggregate_club_activity` in a versioned table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        clubs_df: DataFrame,
        state_partitions: int | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._clubs = clubs_df
        self._state_partitions = state_partitions
        schema = (
            "club_id long, day date, events long, late_events long, active_users long"
        )
        self._counts = VersionedTable(
            spark, f"{folder}/counts", schema, ["club_id", "day"]
        )

    def start(
        self, ratings_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming a stream of ``user_id, product_id, rated_at, loaded_at``."""
        with use_disk_state_store(self._spark, self._state_partitions, interval):
            counts_df = aggregate_club_activity(ratings_df, self._clubs)
            return [
                start_foreach_batch(
                    counts_df, f"{self._folder}/checkpoint", self._store, interval
                )
            ]

    def read(self) -> DataFrame:
        """Return the counts as of the last completed micro-batch."""
        return self._counts.read()

    def _store(self, updates_df: DataFrame, version: int) -> None:
        self._counts.merge(updates_df, version=version)
