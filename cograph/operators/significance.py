"""Whether a clustering beats chance: the same cut, made on random graphs in which everyone keeps their degree."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.functions.ordering import edge_removal_order
from cograph.graph import Graph, arcs, canonical_edges
from cograph.kernels.swaps import rewire_components, swap_ends
from cograph.operators.centrality import CUT_SIZE, component_scores
from cograph.operators.quality import modularity_terms, uncut_modularity_terms
from cograph.plans.contraction import label_components_excluding
from cograph.plans.ranking import top_per_group, with_rank
from cograph.plans.scratch import drop_scratch_tables, materialize, row_count
from cograph.plans.shapes import with_ends
from cograph.plans.split import (
    SplitGraph,
    pack,
    run_solver,
    run_batched_solver,
    split_graph,
    split_by_cluster_id,
)
from cograph.settings import MAX_TASK_EDGES

_EDGE_SCHEMA = "cluster_id long, src long, dst long"

# Modularities that are this close differ only by rounding.
_TIE_TOLERANCE = 1e-13


def cluster_significance(
    graph: Graph, rewirings: int = 19, k: int = CUT_SIZE, seed: int = 0
) -> DataFrame:
    """``run, src, dst, removed, modularity, p_value`` for each edge of the graph, run 0, and of its ``rewirings``.

    Each run cuts its own top ``k`` edges and has the modularity of that cut. ``p_value`` is the share of all runs
    whose modularity is at least the graph's own. All runs are scored together, as one graph of disjoint copies.
    """
    edges = materialize(graph.edges)
    ranks = materialize(with_rank(arcs(edges).select("id").distinct(), ["id"]))
    # A copy's vertices are numbered in the order of their ids, which keeps the order of tied edges.
    stride = row_count(ranks) + 1
    numbered = split_graph(
        with_ends(edges, ranks).selectExpr("src_rank AS src", "dst_rank AS dst")
    ).edges()
    numbered = materialize(numbered)
    shifts = range(stride, (rewirings + 1) * stride, stride)
    split = split_by_cluster_id(
        numbered.unionByName(
            rewire(numbered, seed, shifts=shifts, with_components=True)
        )
    )
    members = (
        arcs(split.edges(), "cluster_id")
        .groupBy("id", "cluster_id")
        .agg(F.count("*").alias("degree"))
    )
    members = materialize(members)
    split = replace(split, labels=members.drop("degree"))

    cut = materialize(_top_edges_per_run(split, stride, k))
    removed = cut.selectExpr("src", "dst", "true AS removed")
    marked = split.edges().join(removed, ["src", "dst"], "left").fillna(False)
    touched = materialize(split.edges().join(cut, "cluster_id", "left_semi"))
    kept = touched.join(cut, ["src", "dst"], "left_anti")
    labels = label_components_excluding(touched, cut)
    terms = modularity_terms(kept, touched, labels, row_count(edges))
    terms = terms.union(
        uncut_modularity_terms(
            members.join(cut, "cluster_id", "left_anti"), row_count(edges)
        )
    )
    # Decimal sums do not depend on the order of their terms. There is one row for each run.
    total = F.expr("double(sum(CAST(modularity AS decimal(28, 26)))) AS modularity")
    totals = materialize(
        terms.groupBy(F.expr(f"cluster_id div {stride} AS run")).agg(total)
    )
    of_run = dict(totals.collect())
    p_value = sum(
        modularity >= of_run[0] - _TIE_TOLERANCE for modularity in of_run.values()
    ) / (1 + rewirings)

    marked = marked.withColumn("run", F.expr(f"src div {stride}"))
    ranked = marked.selectExpr(
        "run", f"src % {stride} AS src", f"dst % {stride} AS dst", "removed"
    )
    named = with_ends(ranked, ranks.selectExpr("rank AS id", "id AS own")).join(
        F.broadcast(totals), "run"
    )
    named = named.selectExpr(
        "run", "src_own AS src", "dst_own AS dst", "removed", "modularity"
    )
    return named.withColumn("p_value", F.lit(p_value))


def rewire(
    edges: DataFrame,
    seed: int = 0,
    sweeps: int = 24,
    cell_edges: int = 500_000,
    shifts: Sequence[int] = (0,),
    with_components: bool = False,
) -> DataFrame:
    """``src < dst``: a random simple graph with the same degrees, whose edges stay inside the original components.

    Two edges swap ends again and again (Maslov and Sneppen, 2002), about ``sweeps`` times each. A component with more
    than ``cell_edges`` edges is dealt out to cells of that size, anew for each sweep. The same arguments give the same
    graph. The cells decide which graph is drawn, but not how likely any is. Edges that have their component as
    ``cluster_id`` save finding it, and ``with_components`` gives the result a ``cluster_id`` for its own components.

    For each of the ``shifts``, a copy with its ids raised by so much is rewired by itself. Copies must share no id.
    """
    labelled = edges if "cluster_id" in edges.columns else split_graph(edges).edges()
    edges = materialize(labelled.select("cluster_id", "src", "dst"))
    large = (
        edges.groupBy("cluster_id")
        .agg(F.expr(f"ceil(count(*) / {cell_edges}) AS cells"))
        .filter("cells > 1")
    )
    large = materialize(large)
    shift = F.explode(F.lit(list(shifts)).cast("array<long>"))
    whole = pack(edges.join(large, "cluster_id", "left_anti"), "cluster_id").withColumn(
        "shift", shift
    )
    whole = whole.withColumn(
        "lot", F.xxhash64(F.lit(seed), F.col("cluster_id") + F.col("shift"))
    )
    rewired = run_batched_solver(
        whole,
        partial(rewire_components, sweeps),
        _EDGE_SCHEMA,
        len(shifts) * row_count(edges),
    )
    if row_count(large):
        rest = edges.join(large, "cluster_id", "left_semi").withColumn("shift", shift)
        rest = materialize(
            rest.selectExpr(*(f"{name} + shift AS {name}" for name in edges.columns))
        )
        large = large.withColumn("shift", shift).selectExpr(
            "cluster_id + shift AS cluster_id", "cells"
        )
        hubs = materialize(
            arcs(rest).groupBy("id").count().filter(2 * F.col("count") > cell_edges)
        )
        for sweep in range(sweeps):
            previous = rest
            rest = materialize(
                _swap_edges_in_cells(rest, large, hubs, f"{seed}, {sweep}")
            )
            drop_scratch_tables(previous)
        rewired = rewired.unionByName(
            split_graph(rest.drop("cluster_id")).edges() if with_components else rest
        )
    return canonical_edges(rewired if with_components else rewired.drop("cluster_id"))


def _top_edges_per_run(split: SplitGraph, stride: int, k: int) -> DataFrame:
    """The top ``k`` edges of each run. No edge among n vertices scores above n * n / 4, which spares most components.

    If there are enough edges to repay it, each run's ``k`` largest components first set the score to be matched.
    """
    run = F.expr(f"cluster_id div {stride}")

    def top(scores: DataFrame) -> DataFrame:
        return top_per_group(
            scores.withColumn("run", run), ["run"], edge_removal_order(), k
        ).drop("run", "rank")

    if split.edge_count <= MAX_TASK_EDGES.of(split.labels.sparkSession):
        return top(component_scores(split))
    sizes = materialize(split.sizes().withColumn("run", run))
    largest = materialize(
        top_per_group(sizes, ["run"], [F.desc("size"), "cluster_id"], k).select(
            "cluster_id"
        )
    )
    leaders = materialize(top(component_scores(split.only(largest))))
    weakest = leaders.groupBy(run.alias("run")).agg(
        F.floor(F.min("betweenness")).alias("weakest")
    )
    contenders = sizes.join(F.broadcast(weakest), "run").filter(
        F.pow("size", 2) / 4 >= F.col("weakest")
    )
    contenders = contenders.join(largest, "cluster_id", "left_anti").select(
        "cluster_id"
    )
    return top(leaders.unionByName(component_scores(split.only(contenders))))


def _swap_edges_in_cells(
    edges: DataFrame, large: DataFrame, hubs: DataFrame, seeds: str
) -> DataFrame:
    """A random half of the vertices are *hosts*, and the edges from hosts to others swap those other ends.

    All such edges of a host lie in one cell, so a cell can tell by itself whether a swap would repeat an edge.
    A hub is never a host, so its edges spread over the cells. Only the links between two hubs stay as they are.
    """
    is_host = (
        f"{end}_count IS NULL AND xxhash64({seeds}, {end}) < 0 AS {end}_hosts"
        for end in ("src", "dst")
    )
    marked = with_ends(edges.join(large, "cluster_id"), hubs, "left").selectExpr(
        "*", *is_host
    )
    hosted = marked.filter("src_hosts <> dst_hosts").selectExpr(
        "cluster_id",
        "cells",
        "IF(src_hosts, src, dst) AS src",
        "IF(src_hosts, dst, src) AS dst",
    )
    lot = F.expr(f"xxhash64({seeds}, cluster_id, pmod(xxhash64({seeds}, src), cells))")
    cells = pack(hosted.withColumn("lot", lot).drop("cells"), "cluster_id", "lot")
    swapped = run_solver(
        cells, partial(swap_ends, 2, False), _EDGE_SCHEMA, row_count(edges)
    )
    return swapped.union(marked.filter("src_hosts = dst_hosts").select(swapped.columns))
