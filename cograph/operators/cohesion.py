"""Graph cohesion metrics: k-core decomposition, bridges, articulation points and biconnected components."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cograph.graph import Graph, arcs
from cograph.kernels.cohesion import blocks, cores
from cograph.plans.contraction import component_labels
from cograph.plans.messaging import Fanout
from cograph.plans.salting import salted_join, with_salted_ends
from cograph.plans.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_measuring,
    row_count,
)
from cograph.plans.split import SplitGraph, split_graph
from cograph.plans.trees import rooted_trees, spanning_forest, with_subtree_min_max


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``id, core``, where ``core`` is the largest k for which the vertex is in a subgraph of minimum degree k."""
    split = split_graph(graph.edges)
    result = split.solve_bounded(cores, "id long, core long")
    if split.large is not None:
        result = result.unionByName(_core_numbers_by_joins(split.large))
    return graph.vertices.join(materialize(result), "id", "left").fillna(0, "core")


def bridge_edges(graph: Graph) -> DataFrame:
    """Return ``src < dst, src_side, dst_side`` for each bridge (an edge on no cycle), with vertex counts per side."""
    return (
        _assign_vertices_to_blocks(split_graph(graph.edges))
        .filter("is_bridge")
        .selectExpr(
            "least(top, child) AS src",
            "greatest(top, child) AS dst",
            "IF(child < top, below, size - below) AS src_side",
            "IF(child < top, size - below, below) AS dst_side",
        )
    )


def articulation_points(graph: Graph) -> DataFrame:
    """Return ``id, pieces, cut_off`` for each vertex whose removal disconnects its component.

    ``pieces`` is the number of resulting components, and ``cut_off`` counts the vertices outside the largest one.
    """
    return (
        _assign_vertices_to_blocks(split_graph(graph.edges))
        .filter("id = child")
        .groupBy("top", "size")
        .agg(
            F.count("*").alias("blocks"),
            F.expr("size - 1 - sum(below) AS above"),
            F.max("below").alias("largest"),
        )
        .selectExpr(
            "top AS id",
            "blocks + IF(above > 0, 1, 0) AS pieces",
            "size - 1 - greatest(largest, above) AS cut_off",
        )
        .filter("pieces > 1")
    )


def block_edges(split: SplitGraph) -> DataFrame:
    """Label each edge with its biconnected block, returning ``cluster_id, src, dst, src_mass, dst_mass, is_bridge``.

    A vertex's mass in a block counts itself and all vertices that reach the block through it, so the masses in each
    block sum to the size of its connected component.
    """
    members = materialize(_assign_vertices_to_blocks(split))
    descendants = (
        members.filter("id = child")
        .groupBy(F.col("top").alias("id"))
        .agg(F.sum("below").alias("hanging"))
    )
    block_info = members.join(descendants, "id", "left").selectExpr(
        "id",
        "(top, child, is_bridge, 1D + coalesce(hanging, 0) AS mass, double(size - below) AS top_mass) AS place",
    )
    # An edge can take the block of either endpoint, except a block's root (``top``), which maps to the parent block.
    return (
        with_salted_ends(
            split.edges().select("src", "dst"),
            materialize(block_info),
            "left",
            row_count(members),
        )
        .withColumn("block", F.expr("IF(src_place.top = dst, src_place, dst_place)"))
        .selectExpr(
            *("block.child AS cluster_id", "src", "dst"),
            *(
                f"IF({end} = block.top, block.top_mass, {end}_place.mass) AS {end}_mass"
                for end in ("src", "dst")
            ),
            "block.is_bridge",
        )
    )


def _core_numbers_by_joins(edges: DataFrame) -> DataFrame:
    """Lower each vertex's upper bound to the h-index of its neighbours' bounds until convergence (Lü et al., 2016)."""
    fanout = Fanout(arcs(edges))
    bounds, metrics = materialize_measuring(
        fanout.arcs.groupBy("id").count().toDF("id", "core"), core=F.sum("core")
    )
    # Counts are pre-aggregated, so the window processes one row per distinct bound rather than one per neighbour.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("neighbor").orderBy(F.desc("core"))
    )
    while True:
        previous_bounds = bounds
        previous_metrics = metrics
        bounds, metrics = materialize_measuring(
            fanout.send(bounds)
            .groupBy("neighbor", "core")
            .count()
            .withColumn("supported", F.least("core", cumulative_count))
            .groupBy(F.col("neighbor").alias("id"))
            .agg(F.max("supported").alias("core")),
            core=F.sum("core"),
        )
        drop_scratch_tables(previous_bounds)
        if metrics == previous_metrics:
            return bounds


def _assign_vertices_to_blocks(split: SplitGraph) -> DataFrame:
    """Root each component at its smallest vertex and map every other ``id`` to its parent biconnected block.

    ``top`` is the block's root vertex, and ``child`` is a neighbour of that root which serves as the block id.
    ``below`` counts the vertices that reach ``top`` only through the block, and ``size`` is the component size.
    """
    result = split.solve_bounded(
        blocks,
        "id long, top long, child long, below long, size long, is_bridge boolean",
    )
    return (
        result
        if split.large is None
        else result.unionByName(_label_blocks_by_joins(split.large))
    )


def _label_blocks_by_joins(edges: DataFrame) -> DataFrame:
    """Group spanning tree edges into biconnected blocks, in a number of passes independent of tree depth.

    Each vertex represents the tree edge to its parent. Tree edges on a common cycle belong to the same block.
    """
    forest = spanning_forest(edges.selectExpr("src", "dst", "0 AS weight"))
    trees = rooted_trees(
        edges.join(forest, ["src", "dst"], "left_semi").select(
            "cluster_id", "src", "dst"
        )
    )
    members = materialize(
        trees.filter("id <> parent")
        .join(
            component_labels(_build_auxiliary_edges(edges, trees)).toDF("id", "tied"),
            "id",
            "left",
        )
        .withColumns({"block": F.coalesce("tied", "id"), "is_bridge": F.isnull("tied")})
    )
    block_info = (
        members.groupBy("cluster_id", "block", "is_bridge", "up_first")
        .agg(
            F.min("parent").alias("top"),
            F.min("id").alias("child"),
            F.sum("below").alias("below"),
        )
        .groupBy("cluster_id", "block", "is_bridge")
        .agg(F.expr("min_by((top, child, below), up_first) AS highest"))
        .join(
            trees.filter("id = parent").selectExpr("cluster_id", "below AS size"),
            "cluster_id",
        )
        .select("block", "highest.*", "size", "is_bridge")
    )
    return salted_join(
        members.select("block", "id"),
        block_info,
        "block",
        table_rows=row_count(members),
    ).drop("block")


def _build_auxiliary_edges(edges: DataFrame, trees: DataFrame) -> DataFrame:
    """Return the ``src, dst`` edges of the auxiliary graph (Tarjan and Vishkin, 1985).

    These link enough pairs of tree edges on a common cycle to connect each block. A cross edge between disjoint
    subtrees links their roots. A vertex is linked to its parent if an edge from its subtree leaves the parent's.
    """
    intervals = trees.select("id", "first", "stop")
    endpoints = with_salted_ends(
        edges.select("cluster_id", "src", "dst"), intervals, table_rows=row_count(trees)
    )
    cross_edges = endpoints.filter("src_stop <= dst_first OR dst_stop <= src_first")
    adjacency = endpoints.selectExpr(
        "cluster_id",
        "stack(2, src_first, dst_first, dst_first, src_first) AS (first, value)",
    )
    parent_links = with_subtree_min_max(trees, adjacency).filter(
        "low < up_first OR high >= up_stop"
    )
    return cross_edges.select("src", "dst").union(parent_links.select("id", "parent"))
