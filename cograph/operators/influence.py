"""Product adoption cascades over directed links, where ``src`` follows ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.operators.holdings import USER_PRODUCT_COLUMNS, common_products
from cograph.operators.temporal import filter_timestamped_ratings
from cograph.plans.salting import salted_join
from cograph.plans.scratch import materialize, materialize_measuring
from cograph.plans.shapes import union_all


def adoption_sources(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``product_id, id, adopted_at, source, source_at`` for each adoption attributable to a followed user.

    An adoption is a user's first rating of a product. Its source is the latest strictly earlier adopter whom the user
    already followed, with ties broken by smallest id. Products are matched along links, which avoids a self-join of
    all raters of a popular product.
    """
    adoptions = (
        filter_timestamped_ratings(ratings)
        .groupBy(*USER_PRODUCT_COLUMNS)
        .agg(F.min("rated_at").alias("at"))
    )
    valid_links = links.filter("src <> dst AND linked_at IS NOT NULL")
    follows = materialize(
        valid_links.groupBy("src", "dst").agg(F.min("linked_at").alias("since"))
    )
    return (
        common_products(follows, adoptions.withColumn("user", F.col("user_id")))
        .withColumn("adopted_at", F.expr("IF(one_user = src, one_at, other_at)"))
        .withColumn("source_at", F.expr("IF(one_user = src, other_at, one_at)"))
        .join(follows, ["src", "dst"])
        .filter("source_at < adopted_at AND since <= adopted_at")
        .groupBy("product_id", F.col("src").alias("id"), "adopted_at")
        .agg(
            F.expr("min((-unix_micros(source_at), dst)).dst AS source"),
            F.max("source_at").alias("source_at"),
        )
    )


def adoption_cascades(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``product_id, origin, size, depth, started_at, ended_at`` for each tree of :func:`adoption_sources`.

    Pointer jumping resolves each adoption to its origin in O(log depth) iterations. Resolved adoptions are only used
    for lookups in later iterations and are not rewritten.
    """
    pending = materialize(adoption_sources(ratings, links)).selectExpr(
        "*", "1L AS depth", "false AS arrived"
    )
    resolved, has_pending = [], True
    while has_pending:
        parents = union_all([pending, *resolved])
        parents = parents.selectExpr(
            "(product_id, id) AS adoption",
            "struct(source, source_at, depth, arrived) AS up",
        )
        children = pending.selectExpr("*", "(product_id, source AS id) AS adoption")
        advanced = salted_join(children, parents, "adoption", "left").selectExpr(
            "product_id",
            "id",
            "adopted_at",
            "coalesce(up.source, source) AS source",
            "coalesce(up.source_at, source_at) AS source_at",
            "depth + coalesce(up.depth, 0) AS depth",
            "coalesce(up.arrived, true) AS arrived",
        )
        advanced, metrics = materialize_measuring(
            advanced, unfinished=F.expr("count_if(NOT arrived)")
        )
        resolved.append(advanced.filter("arrived"))
        pending = advanced.filter("NOT arrived")
        has_pending = metrics["unfinished"]
    return (
        union_all(resolved)
        .groupBy("product_id", F.col("source").alias("origin"))
        .agg(
            F.expr("count(*) + 1 AS size"),
            F.max("depth").alias("depth"),
            F.min("source_at").alias("started_at"),
            F.max("adopted_at").alias("ended_at"),
        )
    )
