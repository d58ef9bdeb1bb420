"""Exact counts of the products shared by pairs of users."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import arcs
from cograph.operators.crowd import HotUserProfiles, build_hot_user_profiles
from cograph.operators.overlap_index import (
    OverlapIndex,
    build_overlap_index,
    with_popularity,
)
from cograph.plans.scratch import materialize


@dataclass(frozen=True)
class Overlaps:
    """All user pairs sharing at least ``min_shared`` products, stored compactly to avoid expanding cliques.

    ``listed`` holds explicit pairs as ``src < dst, shared, hot``. If ``crowd`` is set, it implicitly represents
    the pairs that reach the threshold on ``hot`` products alone. Those pairs appear in ``listed`` only if they
    also share a cold product.
    """

    listed: DataFrame
    crowd: HotUserProfiles | None
    min_shared: int

    @classmethod
    def of(cls, index: OverlapIndex) -> "Overlaps":
        """Compute the overlaps between the users in an index."""
        hot_profiles = build_hot_user_profiles(index) if index.is_crowded else None
        return cls(index.verified(index.candidates()), hot_profiles, index.min_shared)

    def stored(self) -> "Overlaps":
        """Return a copy with the explicit pairs materialized for reuse."""
        return Overlaps(materialize(self.listed), self.crowd, self.min_shared)

    def pairs(self) -> DataFrame:
        """Return ``src < dst, shared`` for every pair."""
        explicit_pairs = self.listed.drop("hot")
        return (
            explicit_pairs
            if self.crowd is None
            else _max_overlap_per_pair(explicit_pairs.union(self.crowd.pairs()))
        )

    def skeleton(self) -> DataFrame:
        """Return a subset of :meth:`pairs` that contains their maximum spanning forest.

        ``shared`` may be underestimated for pairs outside the forest.
        """
        explicit_pairs = self.listed.drop("hot")
        return (
            explicit_pairs
            if self.crowd is None
            else _max_overlap_per_pair(explicit_pairs.union(self.crowd.skeleton()))
        )

    def pair_counts(self) -> DataFrame:
        """Return ``shared, pairs``: the number of pairs for each overlap size."""
        counts = self.listed.selectExpr("shared", "1L AS pairs")
        if self.crowd is not None:
            double_count_correction = self.listed.filter(
                F.col("hot") >= self.min_shared
            ).selectExpr("hot", "-1L")
            counts = counts.union(self.crowd.pair_counts()).union(
                double_count_correction
            )
        return (
            counts.groupBy("shared")
            .agg(F.sum("pairs").alias("pairs"))
            .filter("pairs > 0")
        )

    def partners_by_group(self, groups: DataFrame) -> DataFrame:
        """Return ``id, group, partners``: each user's neighbor count per group, given ``id, group`` rows."""
        explicit_pairs = (
            self.listed
            if self.crowd is None
            else self.listed.filter(F.col("hot") < self.min_shared)
        )
        counts = (
            arcs(explicit_pairs)
            .join(groups.toDF("neighbor", "group"), "neighbor")
            .selectExpr("id", "group", "1L AS n")
        )
        if self.crowd is not None:
            counts = counts.union(self.crowd.partners_by_group(groups))
        return (
            counts.groupBy("id", "group")
            .agg(F.sum("n").alias("partners"))
            .filter("partners > 0")
        )


def find_overlaps(interactions: DataFrame, min_shared: int) -> Overlaps:
    """Find overlaps of at least ``min_shared`` distinct products in ``user_id, product_id`` rows."""
    return Overlaps.of(build_overlap_index(with_popularity(interactions), min_shared))


def pair_overlap(interactions: DataFrame, min_shared: int) -> DataFrame:
    """Return ``src < dst, shared`` for every user pair with at least ``min_shared`` distinct products in common."""
    return find_overlaps(interactions, min_shared).pairs()


def overlap_around(
    interactions: DataFrame, users: DataFrame, min_shared: int
) -> DataFrame:
    """Return the rows of :func:`pair_overlap` with an endpoint in ``users``, which must be unique on ``user_id``.

    These users are matched against the other raters of their products, who are never paired with each other.
    Pass only the interactions relevant to ``users``, so that the cost scales with the size of the change.
    """
    index = build_overlap_index(with_popularity(interactions), min_shared)
    return index.verified(index.candidates_around(users)).drop("hot")


def _max_overlap_per_pair(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("src", "dst").agg(F.max("shared").alias("shared"))
