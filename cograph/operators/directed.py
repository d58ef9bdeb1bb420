"""Strongly connected components of a directed follower graph, with their topological tiers."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import arcs
from cograph.kernels.directed import tiered_components
from cograph.operators.components import cluster_sizes, label_vertices
from cograph.plans.messaging import Fanout
from cograph.plans.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_with_cleanup,
    materialize_measuring,
)
from cograph.plans.shapes import union_all, with_ends
from cograph.plans.split import split_graph

_TIER_SCHEMA = "id long, cluster_id long, tier long"
_TIER_SUM_EXPR = "sum(CAST(tier AS decimal(20)))"


def strong_components(links: DataFrame) -> DataFrame:
    """Return ``id, cluster_id, size, tier`` for every endpoint of the ``src, dst`` links, ignoring self-loops.

    Each strongly connected component is labelled with its smallest id. Its tier is 0 if it has no outgoing links, and
    otherwise one more than the highest tier it links to. There is no limit on path length or the number of tiers.
    """

    def compute() -> DataFrame:
        edges = links.selectExpr(
            "CAST(src AS bigint) AS src", "CAST(dst AS bigint) AS dst"
        )
        split = split_graph(edges.filter("src <> dst").distinct())
        result = split.solve_bounded(tiered_components, _TIER_SCHEMA)
        result = materialize(
            result
            if split.large is None
            else result.unionByName(_strong_components_by_joins(split.large))
        )
        return result.join(cluster_sizes(result), "cluster_id").select(
            "id", "cluster_id", "size", "tier"
        )

    return materialize_with_cleanup(links.sparkSession, compute)


def _strong_components_by_joins(edges: DataFrame) -> DataFrame:
    edges = edges.select("src", "dst")
    labels = materialize(
        label_vertices(arcs(edges).select("id").distinct(), _labels(edges))
    )
    cluster_edges = with_ends(edges, labels).selectExpr(
        "src_cluster_id AS src", "dst_cluster_id AS dst"
    )
    condensed = split_graph(cluster_edges.filter("src <> dst").distinct())
    tiers = condensed.solve_bounded(tiered_components, _TIER_SCHEMA).select(
        "id", "tier"
    )
    tiers = (
        tiers
        if condensed.large is None
        else tiers.union(_compute_longest_paths(condensed.large))
    )
    return labels.join(
        materialize(tiers.toDF("cluster_id", "tier")), "cluster_id", "left"
    ).fillna(0, "tier")


def _labels(edges: DataFrame) -> DataFrame:
    """Return ``id, cluster_id`` labels that cover at least every vertex on a cycle.

    Each vertex finds the minimum-priority vertex reachable forwards (``ahead``) and backwards (``behind``). If both are
    the same pivot, the vertex is in that pivot's component. Vertices that differ in either label cannot share a cycle,
    so the remaining graph splits into smaller subgraphs.
    """
    results = []
    for seed in count():
        pivots = materialize(_propagate_min_priority(edges, seed))
        members = pivots.filter("ahead = behind")
        cluster_ids = materialize(
            members.groupBy("ahead").agg(F.min("id").alias("cluster_id"))
        )
        remaining = with_ends(edges, pivots.filter("ahead <> behind"))
        split = split_graph(
            remaining.filter(
                "src_ahead = dst_ahead AND src_behind = dst_behind"
            ).select("src", "dst")
        )
        results += [
            members.join(cluster_ids, "ahead"),
            split.solve_bounded(tiered_components, _TIER_SCHEMA),
        ]
        if (edges := split.large) is None:
            return union_all(df.select("id", "cluster_id") for df in results)


def _propagate_min_priority(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``id, ahead, behind``: the minimum-priority vertex reachable from each vertex forwards and backwards.

    Priorities are seeded hashes of the vertex ids. Each vertex receives messages from its neighbours and from its
    current minimum (pointer jumping), so the propagation distance doubles in each iteration.
    """
    both_directions = edges.selectExpr(
        "stack(2, true, dst, src, false, src, dst) AS (is_ahead, id, neighbor)"
    )
    fanout = Fanout(
        both_directions.selectExpr(
            "(is_ahead, id AS vertex) AS id",
            "(is_ahead, neighbor AS vertex) AS neighbor",
        )
    )
    priority = F.xxhash64(F.lit(seed), "lowest")
    metrics = None
    state = materialize(
        arcs(fanout.arcs.toDF("src", "dst"))
        .selectExpr("id", "id.vertex AS lowest")
        .distinct()
    )
    while True:
        pointers = state.selectExpr(
            "id AS neighbor", "(id.is_ahead, lowest AS vertex) AS id"
        )
        candidates = [
            state.toDF("neighbor", "lowest"),
            fanout.send(state),
            pointers.join(state, "id"),
        ]
        messages = union_all(
            df.selectExpr("neighbor AS id", "lowest") for df in candidates
        )
        previous_state, previous_metrics = state, metrics
        state, metrics = materialize_measuring(
            messages.groupBy("id").agg(F.min_by("lowest", priority).alias("lowest")),
            lots=F.sum(priority.cast("decimal(20)")),
        )
        drop_scratch_tables(previous_state)
        if metrics == previous_metrics:
            direction_aggs = (
                F.min(F.when(F.col("id.is_ahead") == is_forward, F.col("lowest")))
                for is_forward in (True, False)
            )
            return (
                state.groupBy("id.vertex")
                .agg(*direction_aggs)
                .toDF("id", "ahead", "behind")
            )


def _compute_longest_paths(edges: DataFrame) -> DataFrame:
    """Return ``id, tier``, the longest path length from each vertex of a DAG, using policy iteration (Howard, 1960).

    Each vertex selects the successor with the longest known path, then path lengths are recomputed along the selected
    edges. This repeats until no length increases, which takes far fewer iterations than there are tiers.
    """
    fanout = Fanout(edges.selectExpr("dst AS id", "src AS neighbor"))
    metrics = None
    ids = materialize(arcs(edges).select("id").distinct())
    tiers = ids.withColumn("tier", F.lit(0))
    while True:
        successors = (
            fanout.send(tiers)
            .groupBy("neighbor")
            .agg(F.expr("max((tier, id)).id"))
            .toDF("id", "next")
        )
        previous_metrics = metrics
        lengths = _compute_path_lengths(successors)
        tiers, metrics = materialize_measuring(
            ids.join(lengths, "id", "left").fillna(0), tiers=F.expr(_TIER_SUM_EXPR)
        )
        if metrics == previous_metrics:
            return tiers


def _compute_path_lengths(successors: DataFrame) -> DataFrame:
    """Return ``id, tier``, the number of hops to the end of each ``id, next`` chain, using pointer jumping."""
    pointers = materialize(successors.selectExpr("id", "next", "1L AS tier"))
    metrics = None
    while True:
        previous_pointers = pointers
        previous_metrics = metrics
        advanced = pointers.join(pointers.toDF("next", "after", "more"), "next", "left")
        advanced = advanced.selectExpr(
            "id", "coalesce(after, next) AS next", "tier + coalesce(more, 0) AS tier"
        )
        pointers, metrics = materialize_measuring(
            advanced, tiers=F.expr(_TIER_SUM_EXPR)
        )
        drop_scratch_tables(previous_pointers)
        if metrics == previous_metrics:
            return pointers.drop("next")
