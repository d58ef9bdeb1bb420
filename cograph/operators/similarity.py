"""User-user similarity and neighbour-based product recommendations.

Similarity is the Jaccard index: the number of products both users rated, divided by the number either rated.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import Graph, arcs
from cograph.operators.crowd import HotUserProfiles
from cograph.operators.holdings import (
    USER_PRODUCT_COLUMNS,
    collect_baskets,
    holdings,
    count_products_per_user,
)
from cograph.operators.overlap import Overlaps
from cograph.operators.overlap_index import (
    OverlapIndex,
    build_overlap_index,
    with_popularity,
)
from cograph.operators.structure import degrees
from cograph.plans.ranking import top_per_group, with_group_rank
from cograph.plans.scratch import materialize, materialize_measuring, row_count
from cograph.plans.shapes import semi_join, repartition_for_fanout, with_ends
from cograph.settings import HOT_GROUP_ROWS

# Maximum number of bulk neighbours per user whose votes are pre-aggregated; the rest count as ordinary neighbours.
_NEIGHBOR_GROUP_SIZE = 8


def similar_users(
    interactions: DataFrame, k: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each user's ``k`` most similar users as ``user_id, other_id, rank, shared, similarity``.

    Ties are broken by id. Only users with at least ``min_shared`` products in common are considered.
    """
    index = build_overlap_index(with_popularity(interactions), min_shared)
    overlaps = Overlaps.of(index)
    candidates = arcs(_similarities(overlaps.listed, index), "shared", "similarity")
    if overlaps.crowd is not None:
        # A single shuffle serves both deduplication and ranking of the pairs.
        candidates = candidates.union(
            _similarities(_top_hot_user_candidates(overlaps.crowd, k), index)
        )
        candidates = repartition_for_fanout(
            candidates, row_count(index.held), "id"
        ).groupBy("id", "neighbor")
        candidates = candidates.agg(F.max("shared"), F.max("similarity"))
    candidates = candidates.toDF("user_id", "other_id", "shared", "similarity")
    top_matches = top_per_group(
        candidates, ["user_id"], [F.desc("similarity"), "other_id"], k
    )
    return top_matches.select("user_id", "other_id", "rank", "shared", "similarity")


def similar_user_pairs(
    interactions: DataFrame, min_similarity: float = 0.5, min_products: int = 7
) -> DataFrame:
    """Return ``src < dst, similarity`` for all pairs reaching ``min_similarity``, among users with ``min_products`` or more.

    Uses prefix filtering: a user with n products must share ``min_similarity * n`` of them with any match, so
    their most popular products can be left out of the join. Unlike MinHash LSH, this has no false negatives,
    and a popular product cannot create a skewed bucket.
    """
    min_shared = max(
        1, math.floor(2 * min_products * min_similarity / (1 + min_similarity))
    )
    index = build_overlap_index(
        with_popularity(interactions), min_shared, min_similarity, min_products
    )
    pairs = _similarities(Overlaps.of(index).pairs(), index)
    return pairs.filter(F.col("similarity") >= min_similarity).drop("shared")


def neighbor_recommendations(
    graph: Graph, interactions: DataFrame, k: int = 5
) -> DataFrame:
    """Return ``user_id, product_id, rank, votes`` for the ``k`` products rated by the most neighbours but not by the user.

    For most users, the neighbours' baskets are shuffled to the user's partition and counted there. To avoid skew, the
    votes for hubs, bulk accounts (users with very many products) and neighbours of bulk accounts are spread across tasks.
    """
    user_products = materialize(
        holdings(semi_join(interactions, arcs(graph.edges).selectExpr("id AS user_id")))
    )
    product_counts = count_products_per_user(user_products)
    hot_threshold = HOT_GROUP_ROWS.of(user_products.sparkSession)
    users, metrics = materialize_measuring(
        degrees(graph).join(product_counts, "id", "left"),
        ballots=F.expr(
            f"coalesce(sum(IF(products <= {hot_threshold}, degree * products, 0)), 0)"
        ),
        large=F.expr(
            f"count_if(degree > {hot_threshold} OR products > {hot_threshold})"
        ),
    )
    voters = arcs(graph.edges).toDF("user_id", "voter")
    baskets = collect_baskets(
        user_products, product_counts.filter(f"products <= {hot_threshold}")
    )
    voters_with_self = voters.union(product_counts.select("id", "id"))
    if not metrics["large"]:
        return _top_products_by_votes(
            _count_votes_directly(voters_with_self, baskets, metrics["ballots"]), k
        )
    bulk_neighbors = semi_join(
        voters, users.filter(f"products > {hot_threshold}").selectExpr("id AS voter")
    ).select("user_id")
    skewed_users = materialize(
        bulk_neighbors.union(
            users.filter(
                f"degree > {hot_threshold} OR products > {hot_threshold}"
            ).select("id")
        ).distinct()
    )
    direct_recommendations = _top_products_by_votes(
        _count_votes_directly(
            voters_with_self.join(skewed_users, "user_id", "left_anti"),
            baskets,
            metrics["ballots"],
        ),
        k,
    )
    voters = materialize(voters.join(skewed_users, "user_id", "left_semi"))
    user_products = materialize(
        semi_join(user_products, skewed_users.union(voters.select("voter")))
    )
    bulk_hubs = materialize(
        users.filter(f"degree > {hot_threshold} AND products > {hot_threshold}")
    )
    if row_count(bulk_hubs):
        votes = _count_votes_by_neighbor_group(
            voters, user_products, product_counts, bulk_hubs, k
        )
    else:
        votes = _votes(voters, user_products, "user_id")
    return direct_recommendations.union(
        _top_products_by_votes(
            votes.join(user_products, USER_PRODUCT_COLUMNS, "left_anti"), k
        )
    )


def _top_hot_user_candidates(profiles: HotUserProfiles, k: int) -> DataFrame:
    """Return ``src, dst, shared`` for each profile member's top-``k`` candidates, based on hot products only.

    For a fixed overlap, similarity decreases with the other user's product count. The first ``k + 1`` users by
    product count and id therefore cover every member of a profile; the extra one allows for a self-match.
    """
    order = ["products", "dst"]
    top_members = top_per_group(
        profiles.members.toDF("dst", "products", "neighbor"), ["neighbor"], order, k + 1
    )
    candidates = top_per_group(
        profiles.arcs().join(materialize(top_members), "neighbor"),
        ["id", "shared"],
        order,
        k + 1,
    )
    members = profiles.members.selectExpr("user_id AS src", "profile AS id")
    return (
        members.join(materialize(candidates), "id")
        .filter("src <> dst")
        .select("src", "dst", "shared")
    )


def _similarities(pairs: DataFrame, index: OverlapIndex) -> DataFrame:
    pairs = with_ends(pairs, index.users.selectExpr("user_id AS id", "products"))
    return pairs.selectExpr(
        "src",
        "dst",
        "shared",
        "shared / (src_products + dst_products - shared) AS similarity",
    )


def _top_products_by_votes(votes: DataFrame, k: int) -> DataFrame:
    return top_per_group(votes, ["user_id"], [F.desc("votes"), "product_id"], k).select(
        *USER_PRODUCT_COLUMNS, "rank", "votes"
    )


def _count_votes_directly(
    voters: DataFrame, baskets: DataFrame, ballots: int
) -> DataFrame:
    """Return ``user_id, product_id, votes`` for unrated products. ``voters`` must also list each user as their own voter."""
    voter_baskets = voters.join(baskets.toDF("voter", "basket"), "voter")
    voter_baskets = voter_baskets.selectExpr(
        "user_id", "user_id = voter AS is_own", "basket"
    )
    return (
        repartition_for_fanout(voter_baskets, ballots, "user_id")
        .withColumn("product_id", F.explode("basket"))
        .groupBy(*USER_PRODUCT_COLUMNS)
        .agg(F.count("*").alias("votes"), F.bool_or("is_own").alias("is_own"))
        .filter("NOT is_own")
    )


def _votes(voters: DataFrame, user_products: DataFrame, group_col: str) -> DataFrame:
    """Count the voters who rated each product, grouped by ``group_col``."""
    voters = repartition_for_fanout(
        voters, row_count(user_products), group_col, "voter"
    )
    voter_products = voters.join(
        user_products.withColumnRenamed("user_id", "voter"), "voter"
    )
    return voter_products.groupBy(group_col, "product_id").agg(
        F.count("*").alias("votes")
    )


def _count_votes_by_neighbor_group(
    voters: DataFrame,
    user_products: DataFrame,
    product_counts: DataFrame,
    bulk_hubs: DataFrame,
    k: int,
) -> DataFrame:
    """Count exact votes for each user's top-``k`` candidates, without replicating a bulk account's products per neighbour.

    A user's bulk neighbours form a group (the ``panel`` column), whose votes are aggregated once for all users who share
    it. A product with no other votes can only reach the top ``k`` if it is among the group's first ``k`` that the user
    has not rated.
    """
    group_members = voters.join(
        bulk_hubs.selectExpr("id AS voter", "products"), "voter"
    )
    group_members = materialize(
        top_per_group(
            group_members,
            ["user_id"],
            [F.desc("products"), "voter"],
            _NEIGHBOR_GROUP_SIZE,
        )
    )
    neighbor_groups = materialize(
        group_members.groupBy("user_id").agg(
            F.sort_array(F.collect_list("voter")).alias("panel")
        )
    )
    group_votes = _votes(
        neighbor_groups.select("panel")
        .distinct()
        .withColumn("voter", F.explode("panel")),
        user_products,
        "panel",
    )
    group_votes = materialize(
        with_group_rank(group_votes, "panel", [F.desc("votes"), "product_id"])
    )
    group_candidates = (
        neighbor_groups.join(product_counts.toDF("user_id", "products"), "user_id")
        .withColumn("rank", F.expr(f"explode(sequence(1, products + {k}))"))
        .join(group_votes, ["panel", "rank"])
        .selectExpr(*USER_PRODUCT_COLUMNS, "0L AS votes")
    )
    return (
        _votes(
            voters.join(group_members, ["user_id", "voter"], "left_anti"),
            user_products,
            "user_id",
        )
        .unionByName(group_candidates)
        .groupBy(*USER_PRODUCT_COLUMNS)
        .agg(F.sum("votes").alias("other_votes"))
        .join(neighbor_groups, "user_id", "left")
        .join(group_votes, ["panel", "product_id"], "left")
        .selectExpr(*USER_PRODUCT_COLUMNS, "other_votes + coalesce(votes, 0) AS votes")
    )
