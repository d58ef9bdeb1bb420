"""Co-rating edges and their formation timestamps, computed incrementally from a stream of ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cograph.jobs.held import HoldingsTable
from cograph.operators.holdings import USER_PRODUCT_COLUMNS, common_products
from cograph.operators.overlap import overlap_around
from cograph.operators.projection import MIN_SHARED
from cograph.operators.temporal import filter_timestamped_ratings
from cograph.plans.ranking import top_per_group
from cograph.plans.scratch import materialize, materialize_measuring, row_count
from cograph.sources.versioned import VersionedTable
from cograph.streaming.batches import start_foreach_batch


class EdgeFormationTracker:
    """Maintains ``src, dst, formed_at`` (``src < dst``): when each user pair first shared ``min_shared`` products.

    A holding is a user-product pair with the timestamp of its earliest rating. Two users share a product from the
    later of their two timestamps. Each batch recomputes only the pairs involving users whose holdings changed.
    """

    def __init__(self, spark: SparkSession, folder: str, min_shared: int = MIN_SHARED):
        self._folder = folder
        self._min_shared = min_shared
        self._held = HoldingsTable(
            spark, f"{folder}/held", "user_id long, product_id long, since timestamp"
        )
        schema = "src long, dst long, formed_at timestamp"
        self._edges = VersionedTable(spark, f"{folder}/edges", schema, ["src", "dst"])

    def start(
        self, ratings_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming a stream of ``user_id, product_id, rated_at``."""
        timestamped_df = filter_timestamped_ratings(ratings_df).selectExpr(
            *USER_PRODUCT_COLUMNS, "rated_at AS since"
        )
        return [
            start_foreach_batch(
                timestamped_df, f"{self._folder}/checkpoint", self._absorb, interval
            )
        ]

    def read(self) -> DataFrame:
        """Return the edges as of the last completed micro-batch."""
        return self._edges.read()

    def _absorb(self, ratings_df: DataFrame, version: int) -> None:
        stored_df = self._held.lookup(ratings_df.select("user_id"), version - 1)
        is_changed = F.expr("NOT since <=> stored")
        batch_holdings_df, metrics = materialize_measuring(
            stored_df.withColumn("stored", F.col("since"))
            .unionByName(ratings_df, allowMissingColumns=True)
            .groupBy(*USER_PRODUCT_COLUMNS)
            .agg(F.min("since").alias("since"), F.min("stored").alias("stored"))
            .select(*USER_PRODUCT_COLUMNS, "since", is_changed.alias("is_new")),
            row_count(ratings_df),
            news=F.count_if("is_new"),
        )
        changes_df = batch_holdings_df.filter("is_new").drop("is_new")
        holdings_df = batch_holdings_df.drop("is_new")
        self._held.merge(changes_df, version=version)
        changed_users_df = materialize(changes_df.select("user_id").distinct())
        if version > 1 and self._held.is_mostly_around(metrics["news"]):
            # Holdings of this batch's users are already materialized, so read and materialize only the other users'.
            other_holdings_df = self._held.read(version - 1).join(
                ratings_df.select("user_id").distinct(), "user_id", "left_anti"
            )
            holdings_df = holdings_df.unionByName(materialize(other_holdings_df))
        elif version > 1:
            holdings_df = materialize(
                self._held.around(
                    batch_holdings_df.join(changed_users_df, "user_id", "left_semi"),
                    self._min_shared,
                    version,
                )
            )
        pairs_df = overlap_around(holdings_df, changed_users_df, self._min_shared).drop(
            "shared"
        )
        self._edges.merge(
            common_products(pairs_df, holdings_df, self._formed), version=version
        )

    def _formed(self, common_products_df: DataFrame) -> DataFrame:
        shared_since_df = common_products_df.selectExpr(
            "src", "dst", "greatest(one_since, other_since) AS formed_at"
        )
        earliest_df = top_per_group(
            shared_since_df, ["src", "dst"], ["formed_at"], self._min_shared
        )
        return earliest_df.filter(F.col("rank") == self._min_shared)
