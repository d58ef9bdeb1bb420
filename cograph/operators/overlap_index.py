"""Candidate generation for the user overlap join, avoiding a quadratic self-join on popular products.

A product is *hot* if its rater count exceeds ``HOT_GROUP_ROWS``, and *cold* otherwise. Candidate pairs are
generated from cold products, at a cost linear in the number of user-product rows, and then verified by
intersecting their short lists of hot products. Most users are *light*: their candidates fit in a bounded
array, which is sorted and counted in place.

*Hot users* (the ``crowd``) have enough hot products to be linked by those alone. As in prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006), they also *probe* with all but their ``min_shared - 1`` most popular
products, since two users who meet the threshold both probe with their least popular shared product. If there
are too many hot users to pair this way, they are handled by :mod:`cograph.operators.crowd`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.operators.holdings import (
    USER_PRODUCT_COLUMNS,
    common_products,
    filter_valid_interactions,
    holdings,
)
from cograph.plans.pairing import tiled_pairs
from cograph.plans.ranking import top_per_group
from cograph.plans.scratch import materialize, materialize_measuring, row_count
from cograph.plans.shapes import repartition_for_fanout
from cograph.settings import HOT_GROUP_ROWS


@dataclass(frozen=True)
class OverlapIndex:
    """Prefix-filter index for generating and verifying candidate user pairs.

    Attributes:
        held: ``user_id, product_id, popularity``, where popularity is 0 unless the product is hot.
        users: ``user_id, products, needed, n_hot, hot, cutoff`` for users with enough products. ``needed`` is
            the required overlap, ``n_hot`` counts the user's hot products, ``hot`` lists them by descending
            popularity, and ``cutoff`` is the highest popularity the user probes with.
        min_shared: Minimum number of shared products for a pair.
        crowd_size: Number of hot users.
        long_lists: Number of users with too many hot products to collect. Their ``hot`` is null.
        bulk_rows: Number of rows in ``held`` that belong to users with more than ``HOT_GROUP_ROWS`` products.
    """

    held: DataFrame
    users: DataFrame
    min_shared: int
    crowd_size: int
    long_lists: int
    bulk_rows: int

    @property
    def is_crowded(self) -> bool:
        """Whether the hot users could form more pairs than there are user-product rows."""
        return self.crowd_size**2 > 2 * row_count(self.held)

    def probes(self) -> DataFrame:
        """Return the rows of ``held`` that pass the prefix filter, joined with ``users``."""
        return self.held.join(self.users, "user_id").filter("popularity <= cutoff")

    def candidates(self) -> DataFrame:
        """Return ``user_id, other_id, cold``: distinct pairs that could reach ``min_shared`` with hot products.

        ``cold`` counts their shared cold products. If :attr:`is_crowded`, pairs that share none are omitted.
        """
        is_heavy = F.col("products") > HOT_GROUP_ROWS.of(self.held.sparkSession)
        probes = self.probes()
        if self.is_crowded:
            probes = probes.filter("popularity = 0")
        else:
            is_heavy |= F.col("cutoff") > 0
        pairs = self._light_candidates(
            probes.filter("popularity = 0").withColumn("heavy", is_heavy)
        )
        if self.bulk_rows or (self.crowd_size and not self.is_crowded):
            pairs = pairs.unionByName(
                self.tiled_candidates(probes.filter(is_heavy), self.bulk_rows)
            )
        return pairs

    def candidates_around(self, users: DataFrame) -> DataFrame:
        """Like :meth:`candidates`, for pairs with an endpoint in ``users``. Pairs of hot users are never omitted."""
        is_heavy = F.expr(
            f"products > {HOT_GROUP_ROWS.of(self.held.sparkSession)} OR cutoff > 0"
        )
        probes = self.probes().join(
            users.selectExpr("user_id", "true AS chosen"), "user_id", "left"
        )
        is_selected = "chosen IS NOT NULL"
        pairs = self._light_candidates(
            probes.filter("popularity = 0").withColumn("heavy", is_heavy), is_selected
        )
        if self.bulk_rows or self.crowd_size:
            pairs = pairs.unionByName(
                self.tiled_candidates(
                    probes.filter(is_heavy), row_count(self.held), asks=is_selected
                )
            )
        return pairs

    def tiled_candidates(
        self,
        probes: DataFrame,
        size: int,
        also_on: Sequence[str] = (),
        asks: str = "true",
    ) -> DataFrame:
        """Generate candidates with a tiled self-join of ``probes``, which has about ``size`` rows.

        ``also_on`` lists additional join keys. ``asks`` is a SQL predicate that at least one side must satisfy.
        """
        probe_rows = probes.withColumns(
            {"group_rows": F.col("popularity"), "member": F.struct("n_hot", "user_id")}
        )
        return (
            tiled_pairs(probe_rows, ["product_id", "popularity", *also_on], size, asks)
            .groupBy(
                F.col("low.user_id").alias("user_id"),
                F.col("high.user_id").alias("other_id"),
            )
            .agg(
                F.expr("count_if(popularity = 0) AS cold"),
                F.min("low.n_hot").alias("n_hot"),
            )
            .filter(f"cold + n_hot >= {self.min_shared}")
            .drop("n_hot")
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return ``src < dst, shared, hot`` for the candidates that reach ``min_shared``.

        ``hot`` is the number of shared products that are hot.
        """
        hot_lists = self.users.select("user_id", "hot")
        pairs = (
            candidates.join(hot_lists, "user_id")
            .join(hot_lists.toDF("other_id", "other_hot"), "other_id")
            .withColumn("hot", F.array_size(F.array_intersect("hot", "other_hot")))
            .selectExpr(
                "least(user_id, other_id) AS src",
                "greatest(user_id, other_id) AS dst",
                "cold",
                "hot",
            )
        )
        if self.long_lists:
            pairs = materialize(pairs)
            unresolved_pairs = pairs.filter("hot IS NULL").select("src", "dst")
            hot_counts = (
                common_products(unresolved_pairs, self.held.filter("popularity > 0"))
                .groupBy("src", "dst")
                .count()
            )
            pairs = pairs.join(hot_counts, ["src", "dst"], "left").withColumn(
                "hot", F.expr("coalesce(hot, count, 0)")
            )
        pairs = pairs.selectExpr(
            "src", "dst", "cold + hot AS shared", "bigint(hot) AS hot"
        )
        return pairs.filter(F.col("shared") >= self.min_shared)

    def _light_candidates(
        self, cold_probes: DataFrame, asks: str | None = None
    ) -> DataFrame:
        """Pair each light user with the later-sorted raters of their cold products who co-occur often enough.

        Both a product's rater list and a light user's product count are bounded by ``HOT_GROUP_ROWS``. Nearly
        all pairs co-occur too rarely, and these are never shuffled or hashed as individual rows. If the SQL
        predicate ``asks`` is given, two users are paired only if at least one of them satisfies it.
        """
        num_rows = row_count(self.held)
        fields = ["heavy", "least(n_hot - needed, -1) AS surplus", "user_id"]
        list_exprs = ["members.user_id AS raters"]
        co_raters_expr = "slice(raters, place + 2, size(raters))"
        if asks:
            fields.append(f"{asks} AS asks")
            list_exprs.append("filter(members, one -> one.asks).user_id AS askers")
            co_raters_expr = f"IF(member.asks, {co_raters_expr}, array_intersect({co_raters_expr}, askers))"
        co_raters = (
            repartition_for_fanout(
                cold_probes.selectExpr(
                    "product_id", f"({', '.join(fields)}) AS member"
                ),
                num_rows,
                "product_id",
            )
            .groupBy("product_id")
            .agg(F.expr("sort_array(collect_list(member)) AS members"))
            .selectExpr("members", *list_exprs)
            .selectExpr("*", "posexplode(members) AS (place, member)")
            .filter("NOT member.heavy AND place + 1 < size(raters)")
            .selectExpr(
                "member.user_id",
                "-member.surplus AS needed",
                f"{co_raters_expr} AS met",
            )
        )
        if asks:
            co_raters = co_raters.filter("size(met) > 0")
        return (
            repartition_for_fanout(co_raters, num_rows, "user_id")
            .groupBy("user_id", "needed")
            .agg(F.expr("sort_array(flatten(collect_list(met))) AS met"))
            .selectExpr(
                "user_id", "needed", "met", "posexplode(met) AS (place, other_id)"
            )
            .filter("get(met, place + needed - 1) = other_id")
            .groupBy("user_id", "other_id")
            .agg(F.expr("count(*) + min(needed) - 1 AS cold"))
        )


def with_popularity(interactions: DataFrame) -> DataFrame:
    """Materialize the distinct user-product rows with a ``popularity`` column, which is 0 for cold products."""
    # Any product ordering gives the same overlaps, so there is no need to deduplicate before counting.
    popularity = (
        filter_valid_interactions(interactions)
        .groupBy("product_id")
        .agg(F.count("*").alias("popularity"))
    )
    is_hot = F.col("popularity") > HOT_GROUP_ROWS.of(interactions.sparkSession)
    # Cold products collapse into one row with a null id, which never matches the join but counts toward the total.
    hot_products, metrics = materialize_measuring(
        popularity.groupBy(F.when(is_hot, F.col("product_id")).alias("product_id")).agg(
            F.sum("popularity").alias("popularity")
        ),
        times=F.zeroifnull(F.sum("popularity")),
    )
    user_products = (
        holdings(interactions)
        .join(hot_products, "product_id", "left")
        .fillna(0, "popularity")
    )
    return materialize(
        user_products.select(*USER_PRODUCT_COLUMNS, "popularity"),
        expected_rows=metrics["times"],
    )


def build_overlap_index(
    user_products: DataFrame,
    min_shared: int,
    min_share: float = 0.0,
    min_products: int = 1,
) -> OverlapIndex:
    """Index the users from :func:`with_popularity` who have at least ``min_shared`` and ``min_products`` products.

    With ``min_share``, a pair is only guaranteed to be found if its overlap covers that fraction of each user's
    products. This shortens the probe prefix for users with many products.
    """
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1, got {min_shared}")
    hot_threshold = HOT_GROUP_ROWS.of(user_products.sparkSession)
    max_list_size = max(hot_threshold, min_shared)
    top_hot_products = (
        top_per_group(
            user_products.filter("popularity > 0"),
            ["user_id"],
            [F.desc("popularity")],
            max_list_size,
        )
        .groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list((popularity, product_id)), false) AS leading"
            )
        )
    )
    users, metrics = materialize_measuring(
        user_products.groupBy("user_id")
        .agg(
            F.count("*").alias("products"),
            F.expr("int(count_if(popularity > 0)) AS n_hot"),
        )
        .filter(f"products >= {max(min_shared, min_products)}")
        .withColumn(
            "needed",
            F.expr(
                f"int(least(greatest(floor(products * {min_share}D), {min_shared}), {max_list_size}))"
            ),
        )
        .join(top_hot_products, "user_id", "left")
        .withColumn(
            "hot",
            F.expr(
                "IF(n_hot = 0, array(), IF(n_hot = size(leading), leading.product_id, NULL))"
            ),
        )
        .withColumn(
            "cutoff", F.expr("coalesce(get(leading, needed - 1).popularity, 0)")
        )
        .drop("leading"),
        crowd_size=F.expr("count_if(cutoff > 0)"),
        long_lists=F.expr("count_if(hot IS NULL)"),
        bulk_rows=F.expr(
            f"coalesce(sum(IF(products > {hot_threshold}, products, 0)), 0)"
        ),
    )
    return OverlapIndex(user_products, users, min_shared, **metrics)
