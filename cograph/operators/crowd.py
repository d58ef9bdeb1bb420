"""Overlaps between users linked by hot products alone, computed without enumerating their cliques.

Users with the same hot products are grouped into a *profile*, and only profiles are compared. Single hot products are
too unselective as join keys, so candidates are matched on combinations of two or three. With prefix filtering, profiles
that overlap enough both emit the combination of their least popular common products (Wang, Li and Feng, 2012).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.operators.overlap_index import OverlapIndex
from cograph.plans.pairing import tiled_pairs
from cograph.plans.scratch import materialize, materialize_measuring, row_count
from cograph.plans.shapes import repartition_for_fanout, union_all, with_ends

# Profiles with at most this many hot products beyond the required overlap use three-product keys (455 keys at most).
_MAX_SLACK_FOR_TRIPLES = 12


@dataclass(frozen=True)
class HotUserProfiles:
    """Users grouped into profiles by their hot products, and the links between those profiles.

    ``members`` has columns ``user_id, products, profile``, where the profile id is its smallest user id.

    ``links`` has columns ``src <= dst, shared, src_size, dst_size``. Every pair of distinct users from the two profiles
    has ``shared`` hot products in common. A profile with multiple members has a self-loop.
    """

    members: DataFrame
    links: DataFrame

    def arcs(self) -> DataFrame:
        """Return ``id, neighbor, shared`` for each link in both directions, with self-loops listed once."""
        reversed_links = self.links.filter("src < dst").select("dst", "src", "shared")
        return (
            self.links.select("src", "dst", "shared")
            .union(reversed_links)
            .toDF("id", "neighbor", "shared")
        )

    def pair_counts(self) -> DataFrame:
        """Return ``shared, pairs``, where ``pairs`` is the number of user pairs that each link represents."""
        pair_count_expr = "IF(src = dst, src_size * (src_size - 1) div 2, src_size * dst_size) AS pairs"
        return self.links.selectExpr("shared", pair_count_expr)

    def partners_by_group(self, groups: DataFrame) -> DataFrame:
        """Return partial ``user_id, group, count`` rows that sum to each member's number of neighbours per group.

        ``groups`` has columns ``id, group``.
        """
        members = materialize(
            self.members.join(groups.toDF("user_id", "group"), "user_id")
        )
        group_counts = materialize(
            members.groupBy(F.col("profile").alias("neighbor"), "group").count()
        )
        neighbor_counts = (
            self.arcs()
            .join(group_counts, "neighbor")
            .groupBy(F.col("id").alias("profile"), "group")
            .sum("count")
        )
        user_counts = members.drop("group").join(
            materialize(neighbor_counts.toDF("profile", "group", "count")), "profile"
        )
        self_matches = members.join(
            self.links.filter("src = dst").selectExpr("src AS profile"), "profile"
        )
        return user_counts.select("user_id", "group", "count").union(
            self_matches.selectExpr("user_id", "group", "-1L")
        )

    def pairs(self) -> DataFrame:
        """Expand the links into ``src < dst, shared`` user pairs, using the smaller profile as the probe side."""
        endpoints = self.links.selectExpr(
            "src",
            "dst",
            "shared",
            "src_size + dst_size AS group_rows",
            "IF(src_size < dst_size, src, dst) AS smaller",
        ).withColumn("profile", F.explode(F.array_distinct(F.array("src", "dst"))))
        rows = materialize(
            endpoints.join(self.members, "profile").withColumn(
                "member", F.struct("user_id", "profile")
            )
        )
        return (
            tiled_pairs(
                rows,
                ["src", "dst", "shared"],
                row_count(rows),
                asks="profile = smaller",
            )
            .filter("src = dst OR low.profile <> high.profile")
            .selectExpr("low.user_id AS src", "high.user_id AS dst", "shared")
        )

    def skeleton(self) -> DataFrame:
        """Return a sparse subset of the ``src < dst, shared`` pairs that contains their maximum spanning forest.

        Ties are broken by id, so a profile's smallest member wins every tie and has all the links that the others have.
        It is therefore enough to keep the links between smallest members, plus the best link of each remaining user.
        """
        best_links = (
            self.arcs()
            .groupBy(F.col("id").alias("profile"))
            .agg(F.expr("min((-shared, neighbor, shared)) AS best"))
        )
        member_links = self.members.filter("user_id <> profile").join(
            materialize(best_links.select("profile", "best.*")), "profile"
        )
        member_links = member_links.selectExpr(
            "least(user_id, neighbor)", "greatest(user_id, neighbor)", "shared"
        )
        return (
            self.links.filter("src < dst")
            .select("src", "dst", "shared")
            .union(member_links)
        )


def build_hot_user_profiles(index: OverlapIndex) -> HotUserProfiles:
    """Group the index's hot users into profiles and link profiles with at least ``min_shared`` products in common."""
    hot_users = index.users.filter("cutoff > 0")
    profiles, widths = _group_into_profiles(hot_users, index.min_shared)
    members = hot_users.join(profiles.select("hot", "profile"), "hot", "left")
    members = materialize(
        members.selectExpr(
            "user_id", "products", "coalesce(profile, user_id) AS profile"
        )
    )
    cross_links = index.verified(profile_candidates(index, profiles, widths)).drop(
        "hot"
    )
    self_links = profiles.filter("size > 1").select("profile", "profile", "n_hot")
    links = with_ends(
        cross_links.union(self_links), profiles.selectExpr("profile AS id", "size")
    )
    return HotUserProfiles(members, materialize(links))


def profile_candidates(
    index: OverlapIndex, profiles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return ``user_id, other_id, cold`` for pairs of profiles that share a candidate key, with ``cold`` set to 0.

    Two profiles match at the smaller of their key widths. Each also emits narrower keys, but only probes (``asks``)
    at its own width.
    """
    candidate_keys = union_all(
        _generate_candidate_keys(index, profiles, width) for width in widths
    )
    shared_keys, metrics = materialize_measuring(
        candidate_keys.groupBy("key")
        .agg(F.count("*").alias("group_rows"), F.bool_or("asks").alias("is_asked"))
        .filter("group_rows > 1 AND is_asked"),
        offers=F.zeroifnull(F.sum("group_rows")),
    )
    matches = tiled_pairs(
        candidate_keys.join(shared_keys, "key"), ["key"], metrics["offers"], asks="asks"
    )
    return matches.selectExpr(
        "low AS user_id", "high AS other_id", "0L AS cold"
    ).distinct()


def _group_into_profiles(
    hot_users: DataFrame, min_shared: int
) -> tuple[DataFrame, list[int]]:
    """Return the profiles as ``hot, profile, size, n_hot, needed, width``, along with the distinct key widths.

    A user whose hot product list is too long to store (null ``hot``) gets a singleton profile.
    """
    width_expr = f"CASE WHEN hot IS NULL THEN 1 WHEN n_hot - needed > {_MAX_SLACK_FOR_TRIPLES} THEN 2 ELSE 3 END"
    profiles, metrics = materialize_measuring(
        hot_users.groupBy(
            "hot", "n_hot", F.expr("IF(hot IS NULL, user_id, NULL)").alias("owner")
        )
        .agg(
            F.min("user_id").alias("profile"),
            F.count("*").alias("size"),
            F.min("needed").alias("needed"),
        )
        .withColumn("width", F.expr(f"least({width_expr}, {min_shared})")),
        widths=F.collect_set("width"),
    )
    return profiles, sorted(metrics["widths"])


def _generate_candidate_keys(
    index: OverlapIndex, profiles: DataFrame, width: int
) -> DataFrame:
    """Return ``key, member, asks`` for each set of ``width`` products that could be an overlap's least popular."""
    eligible = profiles.filter(F.col("width") >= width).withColumn(
        "asks", F.col("width") == width
    )
    if width == 1:
        probes = (
            index.probes()
            .filter("popularity > 0")
            .selectExpr("user_id AS profile", "xxhash64(product_id) AS key")
        )
        return eligible.join(probes, "profile").selectExpr(
            "key", "profile AS member", "asks"
        )
    keys = repartition_for_fanout(eligible, row_count(profiles), "profile").selectExpr(
        "*", "n_hot AS place", f"{width}L AS key"
    )
    for key_length in range(1, width + 1):
        # The remaining products in the overlap are all more popular, so enough products must precede this position.
        keys = keys.withColumn(
            "place", F.expr(f"explode(sequence(needed - {key_length}, place - 1))")
        )
        keys = keys.withColumn("key", F.expr("xxhash64(key, hot[place])"))
    return keys.selectExpr("key", "profile AS member", "asks")
