"""Exact shortest-path centrality measures, and the ranking of edges for removal.

Exact scores require a search from every vertex, which costs O(V * E) per component. These operators skip
searches that are provably unnecessary. Where that is still too expensive, :mod:`cograph.operators.sampling`
provides approximate edge scores.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.functions.ordering import SCORE_DECIMALS, edge_removal_order
from cograph.graph import Graph, arcs
from cograph.operators.cohesion import block_edges
from cograph.operators.twins import find_twin_classes
from cograph.plans.ranking import with_rank
from cograph.plans.scratch import materialize, materialize_measuring
from cograph.plans.search import (
    DEPTH_COUNTS,
    EDGE_LOADS,
    VERTEX_LOADS,
    count_full_slices,
    search,
)
from cograph.plans.shapes import union_all
from cograph.plans.split import SplitGraph, split_graph, split_by_cluster_id
from cograph.settings import MAX_TASK_EDGES, MAX_WHOLE_VERTICES

# Default number of edges to remove when clustering.
CUT_SIZE = 50


def edge_betweenness(graph: Graph) -> DataFrame:
    """Return ``src, dst, betweenness`` for every edge.

    Betweenness is the fraction of shortest paths that use the edge, summed over all unordered vertex pairs.
    Scores are neither normalised nor rounded. Every edge scores at least 1, from the pair of its own endpoints.
    """
    return component_scores(split_graph(graph.edges)).drop("cluster_id")


def component_scores(split: SplitGraph) -> DataFrame:
    """Return ``cluster_id, src, dst, betweenness`` for a graph that is already split into components."""
    cheap, expensive = _split_by_search_cost(split)
    scores = sum_edge_loads(search(cheap, EDGE_LOADS))
    return (
        scores
        if expensive is None
        else scores.unionByName(_edge_scores_by_block(expensive))
    )


def reduce_graph(split: SplitGraph) -> tuple[SplitGraph, DataFrame]:
    """Return the subgraph that still requires a search, and ``src, dst, betweenness`` for all other edges.

    Edges in the subgraph have ``src_mass`` and ``dst_mass`` weights: the number of vertices each endpoint represents.
    """
    cheap, expensive = _split_by_search_cost(split)
    unreduced_edges = cheap.edges().selectExpr(
        "cluster_id", "src", "dst", "1D AS src_mass", "1D AS dst_mass"
    )
    if expensive is None:
        return split_by_cluster_id(unreduced_edges), unreduced_edges.selectExpr(
            "src", "dst", "0D AS betweenness"
        ).limit(0)
    blocks, bridge_scores = _decompose_into_blocks(expensive)
    return split_by_cluster_id(unreduced_edges.unionByName(blocks)), bridge_scores


def sum_edge_loads(loads: DataFrame) -> DataFrame:
    """Sum partial edge loads, halving the total because each vertex pair is counted from both endpoints."""
    return loads.groupBy("cluster_id", "src", "dst").agg(
        F.expr("sum(load) / 2 AS betweenness")
    )


def rank_edges(scores: DataFrame, decimals: int = SCORE_DECIMALS) -> DataFrame:
    """Add a 1-based ``rank``, ordered by descending betweenness rounded to ``decimals``, then ``src``, then ``dst``."""
    return with_rank(scores, edge_removal_order(decimals))


def top_edges(
    scores: DataFrame, k: int = CUT_SIZE, decimals: int = SCORE_DECIMALS
) -> DataFrame:
    """Return the top ``k`` edges in :func:`rank_edges` order. Ties never produce more than ``k`` rows."""
    return scores.orderBy(*edge_removal_order(decimals)).limit(k)


def top_betweenness_edges(split: SplitGraph, k: int = CUT_SIZE) -> DataFrame:
    """Return the top ``k`` rows of :func:`component_scores`, pruning components that cannot contribute any.

    Edge betweenness in a component of n vertices is at most n * n / 4. If the graph is large enough to justify two
    passes, the ``k`` largest components are scored first, then only those whose upper bound reaches the lowest top score.
    """
    if split.edge_count <= MAX_TASK_EDGES.of(split.labels.sparkSession):
        return top_edges(component_scores(split), k)
    sizes = materialize(split.sizes())
    largest_components = materialize(
        sizes.orderBy(F.desc("size"), "cluster_id").limit(k)
    )
    initial_top_edges = top_edges(component_scores(split.only(largest_components)), k)
    initial_top_edges, threshold = materialize_measuring(
        initial_top_edges, score=F.min("betweenness")
    )
    can_reach_threshold = F.pow("size", 2) / 4 >= F.floor(F.lit(threshold["score"]))
    candidate_components = sizes.filter(can_reach_threshold).join(
        largest_components, "cluster_id", "left_anti"
    )
    return top_edges(
        initial_top_edges.unionByName(
            component_scores(split.only(candidate_components))
        ),
        k,
    )


def vertex_betweenness(graph: Graph) -> DataFrame:
    """Return ``id, betweenness`` for every non-isolated vertex.

    Betweenness is the fraction of shortest paths through the vertex, summed over unordered pairs of other vertices.
    """
    cheap, expensive = _split_by_search_cost(split_graph(graph.edges))
    scores = (
        search(cheap, VERTEX_LOADS)
        .groupBy("id")
        .agg(F.expr("sum(load) / 2 AS betweenness"))
    )
    return (
        scores
        if expensive is None
        else scores.unionByName(_vertex_scores_from_edges(expensive))
    )


def closeness_centrality(graph: Graph) -> DataFrame:
    """Return ``id, reachable, closeness, harmonic, eccentricity`` for every non-isolated vertex.

    ``reachable`` counts the other vertices it can reach, ``closeness`` is that count divided by the sum of their
    distances, ``harmonic`` is the sum of their inverse distances, and ``eccentricity`` is the maximum distance.
    """
    return (
        distance_counts(split_graph(graph.edges))
        .groupBy(F.col("root").alias("id"))
        .agg(
            F.sum("reached").alias("reachable"),
            F.expr("sum(reached) / sum(reached * depth) AS closeness"),
            F.expr("sum(reached / depth) AS harmonic"),
            F.max("depth").alias("eccentricity"),
        )
    )


def distance_counts(split: SplitGraph) -> DataFrame:
    """Return ``root, depth, reached``: the number of vertices at each distance from each root, starting at 1.

    In graphs that are expensive to search, a leaf's counts are derived from its only neighbour's by adding one hop.
    """
    if _split_by_search_cost(split)[1] is None:
        return search(split, DEPTH_COUNTS)
    degrees = (
        arcs(split.edges())
        .groupBy("id")
        .agg(F.count("*").alias("degree"), F.min("neighbor").alias("root"))
    )
    degree_one = materialize(degrees.filter("degree = 1"))
    leaves = materialize(
        degree_one.join(degree_one.selectExpr("id AS root"), "root", "left_anti")
    )
    search_roots = split.labels.join(leaves, "id", "left_anti").selectExpr("id AS root")
    counts = materialize(search(split, DEPTH_COUNTS, search_roots))
    leaf_counts = leaves.join(counts, "root").selectExpr(
        "id AS root", "depth + 1 AS depth", "reached - IF(depth = 1, 1, 0) AS reached"
    )
    first_hop = leaves.selectExpr("id AS root", "1L AS depth", "1L AS reached")
    return union_all([counts, first_hop, leaf_counts.filter("reached > 0")])


def _split_by_search_cost(split: SplitGraph) -> tuple[SplitGraph, SplitGraph | None]:
    """Separate components that are cheap to search directly from those worth reducing first (``None`` if none).

    A component is reduced if it has many vertices, or if it is too large for one task, since its blocks may still fit.
    """
    max_vertices = MAX_WHOLE_VERTICES.of(split.labels.sparkSession)
    expensive_ids = split.sizes().filter(f"size > {max_vertices}").select("cluster_id")
    if split.large is not None:
        expensive_ids = expensive_ids.union(split.large.select("cluster_id")).distinct()
    elif split.edge_count < max_vertices or expensive_ids.isEmpty():
        return split, None
    expensive_ids = materialize(expensive_ids)
    task_sized = replace(split, large=None)
    return task_sized.without(expensive_ids), replace(
        task_sized.only(expensive_ids), large=split.large
    )


def _edge_scores_by_block(split: SplitGraph) -> DataFrame:
    blocks, bridge_scores = _decompose_into_blocks(split)
    scores = (
        _compute_block_scores(split_by_cluster_id(blocks))
        .drop("cluster_id")
        .unionByName(bridge_scores)
    )
    return materialize(scores).join(split.labels.toDF("src", "cluster_id"), "src")


def _compute_block_scores(blocks: SplitGraph) -> DataFrame:
    """Compute edge betweenness per block, first merging twin vertices in blocks that are too large for one task."""
    twin_classes = None if blocks.large is None else find_twin_classes(blocks.large)
    if twin_classes is None:
        return _compute_scores_by_search(blocks)
    merged_scores = _compute_scores_by_search(
        split_by_cluster_id(twin_classes.merged_edges())
    )
    return _compute_scores_by_search(replace(blocks, large=None)).unionByName(
        twin_classes.shared_out(merged_scores)
    )


def _compute_scores_by_search(blocks: SplitGraph) -> DataFrame:
    return sum_edge_loads(
        search(blocks, EDGE_LOADS, fewest_tasks=count_full_slices(blocks))
    )


def _decompose_into_blocks(split: SplitGraph) -> tuple[DataFrame, DataFrame]:
    """Return the non-bridge edges with their blocks and masses, and the bridge scores (Puzis et al., 2012).

    A shortest path that leaves a block (biconnected component) never re-enters it, so each block is searched
    independently, with every vertex weighted by the number of vertices it represents. This reduces the cost from
    O(V * E) for the component to the sum of that over its blocks. A bridge's betweenness is the product of the
    vertex counts on its two sides, so trees need no search at all.
    """
    edges = materialize(block_edges(split))
    bridge_scores = edges.filter("is_bridge").selectExpr(
        "src", "dst", "src_mass * dst_mass AS betweenness"
    )
    return edges.filter("NOT is_bridge").drop("is_bridge"), bridge_scores


def _vertex_scores_from_edges(split: SplitGraph) -> DataFrame:
    """Derive vertex betweenness from the betweenness of incident edges.

    Incident edges count each path through the vertex twice, and its paths to the other ``size - 1`` vertices once.
    Any nonzero score is at least ``1 / size``, so values well below that are floating-point error and are set to zero.
    """
    return (
        arcs(_edge_scores_by_block(split), "cluster_id", "betweenness")
        .join(materialize(split.sizes()), "cluster_id")
        .groupBy("id", "size")
        .agg(F.expr("(sum(betweenness) - (size - 1)) / 2 AS passing"))
        .selectExpr("id", "IF(passing < 0.5 / size, 0D, passing) AS betweenness")
    )
