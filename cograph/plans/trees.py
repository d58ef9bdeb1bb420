"""Build and root spanning trees of any size and depth, and aggregate over their subtrees.

No operation traverses a tree level by level. Each takes a number of passes at most logarithmic in the vertex count.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import arcs
from cograph.kernels.cohesion import subtrees
from cograph.kernels.forests import heaviest_forest, summarize_chunks
from cograph.plans.contraction import component_labels, merge_summaries
from cograph.plans.ranking import with_group_rank
from cograph.plans.salting import salted_join
from cograph.plans.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_measuring,
    row_count,
)
from cograph.plans.shapes import union_all
from cograph.plans.split import split_by_cluster_id
from cograph.settings import MAX_TASK_EDGES

_BEST_EDGE_EXPR = (
    "min((-weight AS lightness, src, dst, weight, src_tree, dst_tree)) AS best"
)
_SUBTREE_SCHEMA = "cluster_id long, id long, below long, first long, stop long, parent long, up_first long, up_stop long"
_RANGE_BITS = 16


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the maximum spanning forest of ``src < dst, weight`` edges, breaking ties by smaller ``src``, then ``dst``.

    Until the edges fit in one task, each tree selects its best outgoing edge and is contracted (Boruvka, 1926).
    """
    edges = _drop_local_cycle_edges(edges.select("src", "dst", "weight"))
    remaining = _with_singleton_trees(edges)
    remaining_count = row_count(edges)
    forest = []
    while remaining_count > MAX_TASK_EDGES.of(edges.sparkSession):
        incident_edges = remaining.withColumn(
            "tree", F.expr("stack(2, src_tree, dst_tree)")
        )
        forest.append(
            materialize(_best_edge_per_key(incident_edges, "tree").distinct())
        )
        merged_labels = component_labels(
            forest[-1].selectExpr("src_tree AS src", "dst_tree AS dst")
        )
        for column in ("src_tree", "dst_tree"):
            remaining = (
                remaining.join(merged_labels.toDF(column, "merged"), column)
                .drop(column)
                .withColumnRenamed("merged", column)
            )
        cross_edges = remaining.filter("src_tree <> dst_tree")
        remaining = materialize(
            _best_edge_per_key(
                cross_edges, "least(src_tree, dst_tree)", "greatest(src_tree, dst_tree)"
            )
        )
        remaining_count = row_count(remaining)
    forest.append(merge_summaries(remaining, remaining.columns, heaviest_forest))
    return union_all(forest).select("src", "dst", "weight")


def rooted_trees(forest: DataFrame) -> DataFrame:
    """Root each tree of ``cluster_id, src, dst`` edges at its smallest vertex, which must equal ``cluster_id``.

    Each ``id`` gets its ``parent`` (a root is its own parent), its subtree size ``below`` (including itself), and its
    traversal position ``first``. Its subtree covers exactly the positions ``[first, stop)``, and its parent's subtree
    ``[up_first, up_stop)``. Positions are less than twice the tree size and may have gaps.
    """
    split = split_by_cluster_id(forest)
    bounded_trees = split.solve_bounded(subtrees, _SUBTREE_SCHEMA)
    return materialize(
        bounded_trees
        if split.large is None
        else bounded_trees.unionByName(_subtrees_by_euler_tour(split.large))
    )


def with_subtree_min_max(trees: DataFrame, values: DataFrame) -> DataFrame:
    """Add each subtree's min (``low``) and max (``high``) of ``cluster_id, first, value`` rows to :func:`rooted_trees`.

    As in a segment tree, min and max are precomputed for all aligned ranges of 1, 2, 4, ... positions, and a subtree
    decomposes into at most two ranges of each length. Subtrees with no values are omitted.
    """
    min_max_exprs = F.min("low").alias("low"), F.max("high").alias("high")
    max_bits = row_count(trees).bit_length()
    range_stats = (
        values.groupBy("cluster_id", "first")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        # Co-locate adjacent positions so that partial aggregation combines their shared ranges before the shuffle.
        .repartition("cluster_id", F.shiftright("first", _RANGE_BITS))
        .selectExpr("*", f"explode(sequence(0, {max_bits})) AS bits")
        .groupBy(F.expr("(cluster_id, bits, first >> bits AS number)").alias("range"))
        .agg(*min_max_exprs)
    )
    subtree_ranges = (
        trees.selectExpr(
            "*", "explode(sequence(0, length(bin(stop - first)) - 1)) AS bits"
        )
        .selectExpr("*", "((first - 1) >> bits) + 1 AS near", "stop >> bits AS far")
        .filter("near < far")
        .selectExpr("*", "stack(2, near, near % 2, far - 1, far % 2) AS (number, odd)")
        .filter("odd = 1")
        .selectExpr(*trees.columns, "(cluster_id, bits, number) AS range")
    )
    joined = salted_join(
        subtree_ranges,
        range_stats,
        "range",
        table_rows=row_count(trees) * (max_bits + 1),
    )
    return joined.groupBy(*trees.columns).agg(*min_max_exprs)


def _drop_local_cycle_edges(edges: DataFrame) -> DataFrame:
    """Drop edges that close a cycle within a task-local chunk, without a shuffle (Lattanzi et al., 2011)."""
    edges, max_edges = materialize(edges), MAX_TASK_EDGES.of(edges.sparkSession)
    if row_count(edges) <= max_edges:
        return edges
    chunks = _with_singleton_trees(edges).coalesce(
        math.ceil(row_count(edges) / max_edges)
    )
    local_forests = chunks.mapInArrow(
        partial(summarize_chunks, heaviest_forest, max_edges), chunks.schema
    )
    return materialize(local_forests.select(edges.columns))


def _with_singleton_trees(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("*", "src AS src_tree", "dst AS dst_tree")


def _best_edge_per_key(edges: DataFrame, *keys: str) -> DataFrame:
    return (
        edges.groupBy(*map(F.expr, keys))
        .agg(F.expr(_BEST_EDGE_EXPR))
        .select("best.*")
        .drop("lightness")
    )


def _subtrees_by_euler_tour(edges: DataFrame) -> DataFrame:
    """Compute subtree intervals from an Euler tour that leaves each vertex by the edge after the one it entered by.

    The tour traverses each edge twice and visits the child's subtree in between (Tarjan and Vishkin, 1985).
    """
    ranked_arcs = materialize(
        with_group_rank(arcs(edges, "cluster_id"), "id", ["neighbor"])
    )
    next_arc_expr = "IF(id = cluster_id AND rank = group_rows, NULL, (id, rank % group_rows + 1 AS rank)) AS next"
    successors = ranked_arcs.selectExpr("neighbor", "id", next_arc_expr).toDF(
        "id", "neighbor", "next"
    )
    tour = ranked_arcs.selectExpr("cluster_id", "id", "neighbor", "(id, rank) AS arc")
    children = (
        tour.join(_compute_list_ranks(tour.join(successors, ["id", "neighbor"])), "arc")
        .groupBy("cluster_id", F.least("id", "neighbor"), F.greatest("id", "neighbor"))
        .agg(
            F.expr("min((steps AS first, id, neighbor AS parent)) AS up"),
            F.expr("max(steps) + 1 AS stop"),
        )
        .selectExpr("cluster_id", "up.*", "stop", "(stop - up.first) div 2 AS below")
    )
    root_exprs = (
        "0L AS first",
        "cluster_id AS id",
        "cluster_id AS parent",
        "2 * count + 1 AS stop",
        "count + 1 AS below",
    )
    intervals = materialize(
        children.unionByName(
            edges.groupBy("cluster_id").count().selectExpr("cluster_id", *root_exprs)
        )
    )
    return salted_join(
        intervals,
        intervals.selectExpr("id AS parent", "first AS up_first", "stop AS up_stop"),
        "parent",
    )


def _compute_list_ranks(links: DataFrame) -> DataFrame:
    """Rank ``arc, next`` linked lists by pointer jumping. Return ``arc, steps``: the list length from each arc on."""
    links, metrics = materialize_measuring(
        links.selectExpr("arc", "next", "1L AS steps"), open=F.count("next")
    )
    while metrics["open"]:
        previous = links
        successors = links.toDF("next", "beyond", "further")
        jumped = links.join(successors, "next").selectExpr(
            "arc", "beyond AS next", "steps + further AS steps"
        )
        links, metrics = materialize_measuring(
            jumped.union(links.filter("next IS NULL")), open=F.count("next")
        )
        drop_scratch_tables(previous)
    return links.drop("next")
