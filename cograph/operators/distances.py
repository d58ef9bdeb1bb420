"""Approximate distances and neighbourhood sizes, for graphs where an all-pairs search is too expensive."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cograph.graph import Graph, arcs
from cograph.kernels.landmarks import landmarks
from cograph.operators.crowd import HotUserProfiles
from cograph.operators.overlap import find_overlaps
from cograph.operators.propagation import label_propagation
from cograph.operators.structure import degrees
from cograph.plans.locality import Blocks
from cograph.plans.messaging import Fanout
from cograph.plans.ranking import top_per_group
from cograph.plans.salting import salted_join
from cograph.plans.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_with_cleanup,
    materialize_large,
    materialize_measuring,
)
from cograph.plans.shapes import unpivot_endpoints, semi_join, union_all, with_ends
from cograph.plans.split import split_graph

# Union the sketch with itself so that the estimate does not depend on insertion order.
_SKETCH_ESTIMATE_EXPR = "hll_sketch_estimate(hll_union(sketch, sketch))"

# The clusters only determine where sketches are merged, so a rough clustering is sufficient.
_GROUPING_ITERATIONS = 2


def approx_reach(graph: Graph, max_hops: int = 4, precision: int = 10) -> DataFrame:
    """Return ``id, hops, reach``: the approximate number of vertices within ``hops`` of each vertex, including itself.

    Neighbours merge HyperLogLog sketches of ``2 ** precision`` registers (Boldi, Rosa and Vigna, 2011), so
    the state per vertex has a fixed size. The standard error is ``1.04 / sqrt(registers)``. Isolated vertices
    are omitted.
    """
    return materialize_with_cleanup(
        graph.edges.sparkSession,
        lambda: _estimate_reach(graph.edges, None, max_hops, precision),
    )


def approx_corating_reach(
    interactions: DataFrame, min_shared: int, max_hops: int = 4, precision: int = 10
) -> DataFrame:
    """Compute :func:`approx_reach` on the co-rating graph. Users with the same hot products send one merged sketch."""

    def compute() -> DataFrame:
        overlaps = find_overlaps(interactions, min_shared).stored()
        return _estimate_reach(overlaps.listed, overlaps.crowd, max_hops, precision)

    return materialize_with_cleanup(interactions.sparkSession, compute)


def distance_index(graph: Graph, k: int = 16) -> DataFrame:
    """Build an ``id, landmark, hops`` index of exact vertex-to-landmark distances for :func:`approx_path_lengths`.

    For every radius, a vertex's landmarks include the ``k`` highest-degree vertices within that radius. This
    is its all-distances sketch (Cohen, 2014), which adds about ``k`` rows each time the neighbourhood grows by a
    factor of e. Nearby vertices share nearby landmarks, and all vertices in a component share its top ``k``.
    """
    # Break degree ties by hash: with ids that increase along a path, ordering by id would make every vertex a landmark.
    priorities = materialize(
        degrees(graph).selectExpr("id", "degree + hash(id) / 5e9 AS priority")
    )
    split = split_graph(with_ends(graph.edges, priorities), footprint=k)
    index = split.solve_bounded(
        partial(landmarks, k), "id long, landmark long, hops long"
    )
    return (
        index
        if split.large is None
        else index.unionByName(_select_landmarks_by_joins(split.large, k))
    )


def approx_path_lengths(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``request_id, connected, hops`` for each ``request_id, src, dst`` using a :func:`distance_index`.

    ``connected`` is exact. ``hops`` is the length of the shortest path through a common landmark, so it is an upper
    bound on the true distance.
    """
    estimates = (
        requests.filter("src <> dst")
        .select("src", "dst")
        .distinct()
        .join(index.selectExpr("id AS src", "landmark", "hops AS there"), "src")
        .join(
            index.selectExpr("id AS dst", "landmark", "hops AS onward"),
            ["dst", "landmark"],
        )
        .groupBy("src", "dst")
        .agg(F.expr("min(there + onward) AS estimate"))
    )
    results = requests.join(materialize(estimates), ["src", "dst"], "left")
    results = results.withColumn("hops", F.expr("IF(src = dst, 0L, estimate)"))
    return results.selectExpr("request_id", "hops IS NOT NULL AS connected", "hops")


def _estimate_reach(
    edges: DataFrame,
    hot_profiles: HotUserProfiles | None,
    max_hops: int,
    precision: int,
) -> DataFrame:
    """Merge sketches within each block. Only hubs and hot users have partial sketches that need a second merge."""
    endpoints = arcs(edges).selectExpr("id", "false AS in_crowd")
    propagate_via_profiles = None
    if hot_profiles is not None:
        members = materialize(
            semi_join(
                hot_profiles.members, hot_profiles.arcs().selectExpr("id AS profile")
            )
        )
        endpoints = endpoints.union(members.selectExpr("user_id", "true"))
        propagate_via_profiles = partial(
            _propagate_profile_sketches, members, Fanout(hot_profiles.arcs())
        )
    vertices, metrics = materialize_measuring(
        endpoints.groupBy("id").agg(
            F.expr("count(*) + 1 AS links"), F.bool_or("in_crowd").alias("in_crowd")
        ),
        links=F.zeroifnull(F.sum("links")),
    )
    blocks = Blocks(edges.sparkSession, metrics["links"])
    routes = _build_routing_table(edges, vertices, blocks)
    sketches = None
    scratch_tables = []
    estimates = []
    address = F.first("address", ignorenulls=True).alias("address")
    with blocks.in_place():
        for hops in range(1, max_hops + 1):
            if sketches is None:
                messages, sketch_agg = routes, F.hll_sketch_agg("neighbor", precision)
            else:
                replicas = blocks.sent(
                    sketches.selectExpr("id AS neighbor", "sketch", "address.blocks")
                )
                messages, sketch_agg = routes.join(
                    replicas.hint("merge"), ["block", "neighbor"]
                ), F.hll_union_agg("sketch")
            block_sketches = (
                messages.groupBy("block", "id")
                .agg(sketch_agg.alias("sketch"), address)
                .drop("block")
            )
            # Sketches in the same cluster are nearly identical, so sorting by cluster improves compression.
            block_sketches = materialize_large(
                block_sketches.sortWithinPartitions("address.cluster_id")
            )
            partials = block_sketches.filter("address.is_whole IS NOT TRUE")
            if propagate_via_profiles:
                initial_sketches = (
                    vertices.filter("in_crowd")
                    .groupBy("id")
                    .agg(F.hll_sketch_agg("id", precision).alias("sketch"))
                )
                propagated = propagate_via_profiles(
                    scratch_tables[-1] if scratch_tables else initial_sketches
                ).toDF("id", "sketch")
                partials = partials.unionByName(propagated, allowMissingColumns=True)
            merged = materialize(
                partials.groupBy("id").agg(
                    F.hll_union_agg("sketch").alias("sketch"), address
                )
            )
            drop_scratch_tables(*scratch_tables)
            sketches, scratch_tables = block_sketches.filter(
                "address.is_whole"
            ).unionByName(merged), [block_sketches, merged]
            estimates.append(
                materialize(
                    sketches.selectExpr(
                        "id", f"{hops}L AS hops", f"{_SKETCH_ESTIMATE_EXPR} AS reach"
                    )
                )
            )
    return union_all(estimates).withColumn(
        "reach", F.max("reach").over(Window.partitionBy("id").orderBy("hops"))
    )


def _build_routing_table(
    edges: DataFrame, vertices: DataFrame, blocks: Blocks
) -> DataFrame:
    """Return ``block, id, neighbor, address``: the block in which each vertex receives each neighbour's sketch.

    Each vertex also has a self-loop row, and only that row has an ``address``: the vertex's ``cluster_id``, the
    ``blocks`` that need its sketch, and whether that sketch is complete after the per-block merge (``is_whole``).
    """
    labels = materialize(
        label_propagation(Graph(vertices.select("id"), edges), _GROUPING_ITERATIONS)
    )
    members = materialize(vertices.join(labels, "id"))
    block_assignments = materialize(blocks.homes(members))
    routes = arcs(edges).union(vertices.select("id", "id"))
    routes = salted_join(routes, block_assignments, "id").select(
        blocks.of_link("neighbor"), "id", "neighbor"
    )
    routes = materialize_large(routes)
    destinations = routes.groupBy(F.col("neighbor").alias("id")).agg(
        F.collect_set("block").alias("blocks"),
        F.expr("max(IF(id = neighbor, block, NULL)) AS block"),
    )
    address_expr = (
        "(cluster_id, blocks, lanes = 1 AND NOT in_crowd AS is_whole) AS address"
    )
    self_routes = (
        destinations.hint("merge")
        .join(members, "id")
        .join(block_assignments.hint("merge"), "id")
    )
    self_routes = self_routes.selectExpr("block", "id", "id AS neighbor", address_expr)
    return blocks.stored(
        routes.filter("id <> neighbor").unionByName(
            self_routes, allowMissingColumns=True
        )
    )


def _propagate_profile_sketches(
    members: DataFrame, links: Fanout, sketches: DataFrame
) -> DataFrame:
    """Return ``user_id, sketch`` for each member, merging the sketches of all users in adjacent profiles."""
    profile_sketches = _merge_sketches(
        members.withColumnRenamed("user_id", "id").join(sketches, "id"), "profile"
    )
    neighbor_sketches = materialize(
        _merge_sketches(links.send(profile_sketches), "neighbor")
    )
    return members.join(neighbor_sketches.toDF("profile", "sketch"), "profile").select(
        "user_id", "sketch"
    )


def _merge_sketches(sketches: DataFrame, key: str) -> DataFrame:
    return sketches.groupBy(key).agg(F.hll_union_agg("sketch")).toDF("id", "sketch")


def _select_landmarks_by_joins(edges: DataFrame, k: int) -> DataFrame:
    """Propagate newly added landmarks to neighbours, keeping the top ``k`` per vertex, until convergence."""
    fanout = Fanout(arcs(edges))
    current = materialize(
        unpivot_endpoints(edges, "priority").selectExpr(
            "id", "id AS landmark", "priority", "0L AS hops"
        )
    )
    levels = [current]
    while True:
        messages = fanout.send(levels[-1]).selectExpr(
            "neighbor AS id", "landmark", "priority", "hops + 1 AS hops"
        )
        candidates = (
            current.unionByName(messages)
            .groupBy("id", "landmark", "priority")
            .agg(F.min("hops").alias("hops"))
        )
        top_landmarks = top_per_group(
            candidates, ["id"], [F.desc("priority"), "landmark"], k
        ).drop("rank")
        current, metrics = materialize_measuring(top_landmarks, hops=F.max("hops"))
        if metrics["hops"] < len(levels):
            return union_all(levels).drop("priority")
        levels.append(current.filter(F.col("hops") == len(levels)))
