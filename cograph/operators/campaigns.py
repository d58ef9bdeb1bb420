"""Campaign seed selection (influence maximization) on a directed graph in which ``src`` follows ``dst``.

A user's *neighborhood* is the user and their followers, and their *reach* is the union of the neighborhoods of its
members. Two-hop pairs are never enumerated, because their number is quadratic in a hub's degree. Instead, sketches,
votes and attribution are propagated one hop at a time, which costs one row per link.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.graph import arcs
from cograph.plans.messaging import Fanout
from cograph.plans.ranking import with_rank
from cograph.plans.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_with_cleanup,
    materialize_measuring,
    row_count,
)
from cograph.plans.shapes import union_all
from cograph.settings import HOT_GROUP_ROWS

# HLL sketches with 2**12 registers are exact up to a few hundred users, and accurate to within 2% beyond that.
_HLL_PRECISION = 12

# Union the sketch with itself so that its estimate does not depend on insertion order.
_HLL_ESTIMATE_SQL = "hll_sketch_estimate(hll_union(sketch, sketch))"

_CANDIDATE_PRIORITY_SQL = "(-hope AS lack, xxhash64(id) AS lot, id AS candidate, hope)"


def select_campaign_seeds(
    links: DataFrame, seed_fraction: Fraction = Fraction(1, 50), slack: float = 0.02
) -> DataFrame:
    """Select ``seed_fraction`` of all linked users, rounded up, as seeds that maximize their combined reach.

    Returns ``id, reach, credited``. Both counts are exact; ``credited`` excludes users reached by a seed with a
    smaller id. Seeds are selected greedily in batches: each unreached user votes for the candidate with the largest
    marginal gain that reaches them, and candidates who lose at most a ``slack`` fraction of their votes are selected.
    Ties are broken by a hash of the id, so even a path graph takes few rounds. With zero slack, the total reach
    matches that of sequential greedy selection, up to the error of the sketches.
    """

    def compute() -> DataFrame:
        neighborhoods = Neighborhoods(links)
        num_seeds = math.ceil(seed_fraction * row_count(neighborhoods.users))
        gains = neighborhoods.users.join(
            _greedy_gains(neighborhoods, num_seeds, slack), "id", "left"
        )
        ranked = with_rank(gains, [F.desc_nulls_last("gain"), F.xxhash64("id")])
        seeds = materialize(ranked.filter(F.col("rank") <= num_seeds).select("id"))
        credited_counts = (
            neighborhoods.first_to_reach(seeds)
            .groupBy("first")
            .count()
            .toDF("id", "credited")
        )
        return neighborhoods.reach(seeds).join(credited_counts, "id", "left").fillna(0)

    return materialize_with_cleanup(links.sparkSession, compute)


class Neighborhoods:
    """The neighborhoods of all linked ``users``, prepared for message passing in either direction."""

    def __init__(self, links: DataFrame):
        follows = materialize(
            links.filter("src <> dst").select("src", "dst").distinct()
        )
        self.users = materialize(arcs(follows).select("id").distinct())
        memberships = follows.union(self.users.select("id", "id"))
        self._to_owners = Fanout(memberships.toDF("id", "neighbor"))
        self._to_members = Fanout(memberships.toDF("neighbor", "id"))

    def estimated_reach(self, audience: DataFrame) -> DataFrame:
        """Return ``id, hope``, where ``hope`` estimates how many ``audience`` ids the user reaches.

        Users who reach none of them are omitted.
        """
        one_hop_sketches = _aggregate_messages(
            self._to_owners,
            audience,
            F.hll_sketch_agg("id", _HLL_PRECISION).alias("sketch"),
        )
        two_hop_sketches = _aggregate_messages(
            self._to_owners, one_hop_sketches, F.hll_union_agg("sketch").alias("sketch")
        )
        return two_hop_sketches.selectExpr("id", f"{_HLL_ESTIMATE_SQL} AS hope")

    def first_to_reach(self, users: DataFrame, order_expr: str = "id") -> DataFrame:
        """Return ``id, first`` for everyone reached by ``users``, with the minimum ``order_expr`` that reaches them."""
        min_values = users.selectExpr("id", f"{order_expr} AS first")
        for _ in range(2):
            min_values = _aggregate_messages(
                self._to_members, min_values, F.min("first").alias("first")
            )
        return min_values

    def reach(self, users: DataFrame) -> DataFrame:
        """Return ``id, reach`` with the exact number of users reached by each of ``users``.

        Users who reach the same set of hot (skewed) neighborhoods share a ``profile``, and those neighborhoods are
        expanded once per profile. Only the remaining neighborhoods are expanded per user.
        """
        sizes = self._to_members.arcs.groupBy("id").count()
        hot_keys = materialize(
            sizes.filter(F.col("count") > HOT_GROUP_ROWS.of(users.sparkSession))
        )
        one_hop = self._members(users.selectExpr("id AS user", "id"), "user").join(
            hot_keys, "id", "left"
        )
        one_hop = materialize(
            one_hop.selectExpr("user", "id", "count IS NOT NULL AS is_hot")
        )
        digest = F.struct(
            *(
                F.bit_xor(F.xxhash64(F.lit(half), "id")).alias(f"half_{half}")
                for half in range(2)
            )
        )
        digests = materialize(
            one_hop.filter("is_hot").groupBy("user").agg(digest.alias("digest"))
        )
        profiles = materialize(
            digests.groupBy("digest").agg(F.min("user").alias("profile"))
        )
        one_hop = materialize(
            one_hop.join(
                digests.join(profiles, "digest").drop("digest"), "user", "left"
            )
        )
        profile_members = materialize(
            self._members(
                one_hop.filter("is_hot AND user = profile"), "profile"
            ).distinct()
        )
        user_members = self._members(
            one_hop.filter("NOT is_hot"), "user", "profile"
        ).distinct()
        counts = [
            user_members.join(profile_members, ["profile", "id"], "left_anti")
            .groupBy("user")
            .count(),
            one_hop.filter("user = id").join(
                materialize(profile_members.groupBy("profile").count()), "profile"
            ),
        ]
        counts = union_all(df.select("user", "count") for df in counts)
        return counts.groupBy("user").sum("count").toDF("id", "reach")

    def _members(self, owners: DataFrame, *payload_cols: str) -> DataFrame:
        return self._to_members.send(owners).selectExpr(*payload_cols, "neighbor AS id")


def _aggregate_messages(
    fanout: Fanout, state: DataFrame, agg_expr: Column
) -> DataFrame:
    return (
        fanout.send(state)
        .groupBy("neighbor")
        .agg(agg_expr)
        .withColumnRenamed("neighbor", "id")
    )


def _greedy_gains(neighborhoods: Neighborhoods, wanted: int, slack: float) -> DataFrame:
    """Return ``id, gain`` for greedily selected seeds, stopping once no candidate can beat the top ``wanted`` gains."""
    seed_batches, unreached = [], neighborhoods.users
    while True:
        estimates, best = materialize_measuring(
            neighborhoods.estimated_reach(unreached),
            hope=F.max("hope"),
            id=F.expr(f"min({_CANDIDATE_PRIORITY_SQL}).candidate"),
        )
        if seed_batches and (
            not best["hope"]
            or union_all(seed_batches).filter(F.col("gain") >= best["hope"]).count()
            >= wanted
        ):
            return union_all(seed_batches)
        # Count votes with the same sketch as the reach estimates, so the error cancels if a candidate loses no votes.
        votes = neighborhoods.first_to_reach(estimates, _CANDIDATE_PRIORITY_SQL).join(
            unreached, "id", "left_semi"
        )
        tallies = votes.groupBy("first.candidate", "first.hope").agg(
            F.hll_sketch_agg("id", _HLL_PRECISION).alias("sketch")
        )
        tallies = tallies.selectExpr(
            "candidate AS id", f"{_HLL_ESTIMATE_SQL} AS gain", "hope"
        )
        is_selected = (F.col("gain") >= (1 - slack) * F.col("hope")) | (
            F.col("id") == best["id"]
        )
        seed_batches.append(materialize(tallies.filter(is_selected).drop("hope")))
        prev_unreached = unreached
        reached = neighborhoods.first_to_reach(seed_batches[-1])
        unreached = materialize(unreached.join(reached, "id", "left_anti"))
        drop_scratch_tables(
            estimates,
            *([prev_unreached] if prev_unreached is not neighborhoods.users else []),
        )
