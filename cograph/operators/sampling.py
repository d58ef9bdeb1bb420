"""Edge betweenness estimated from a sample of roots.

Each component is searched from about ``roots`` of its vertices, sampled by hash; smaller components are
scored exactly. A path's credit scales linearly from zero at the root to full at the target, which avoids
overestimating edges near a root (Geisberger, Sanders and Schultes, 2008). Each edge's contribution of 1 from
its own endpoints is added afterwards. Where the relative error may exceed ``tolerance``, the sample is
enlarged and only the new roots are searched. Estimates are deterministic for a given input and ``seed``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import Graph
from cograph.operators.centrality import CUT_SIZE, top_edges
from cograph.plans.scratch import materialize, row_count
from cograph.plans.search import SCALED_EDGE_LOADS, search
from cograph.plans.shapes import union_all
from cograph.plans.split import SplitGraph, split_graph

_EDGE_KEY = ["cluster_id", "src", "dst"]
_SAMPLE_GROWTH_FACTOR = 4

# Credit that comes from only a few roots is overestimated where one was sampled and missed everywhere else.
# The sample variance captures only the overestimated half of that error.
_ERROR_MARGIN = 2


def sampled_betweenness(
    graph: Graph, roots: int = 128, tolerance: float = 0.3, seed: int = 0
) -> DataFrame:
    """Estimate ``src, dst, betweenness`` for every edge. The tolerance applies to each component's total error."""
    return _refine_estimates(graph, roots, tolerance, seed, lambda estimates: estimates)


def approx_top_edges(
    graph: Graph,
    k: int = CUT_SIZE,
    roots: int = 128,
    tolerance: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Return ``src, dst, betweenness`` for the ``k`` edges with the highest estimates.

    Only these edges must meet the tolerance, so a large component needs far fewer roots than it would for all edges.
    """
    return top_edges(
        _refine_estimates(
            graph, roots, tolerance, seed, lambda estimates: top_edges(estimates, k)
        ),
        k,
    )


def _refine_estimates(
    graph: Graph,
    num_roots: int,
    tolerance: float,
    seed: int,
    select_edges: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Estimate all edges, sampling more roots per component until those from ``select_edges`` meet the tolerance."""
    if num_roots < 2:
        raise ValueError(f"an error estimate needs at least 2 roots, got {num_roots}")
    partitioned_graph = split_graph(graph.edges)
    initial_totals = partitioned_graph.edges().selectExpr(
        "*", "0 AS load", "0D AS squares"
    )
    estimates = materialize(
        _update_estimates(partitioned_graph, initial_totals, range(num_roots), seed)
    )
    while True:
        unconverged = materialize(
            union_all([select_edges(estimates), estimates.filter("error IS NULL")])
            .groupBy("cluster_id")
            .agg(F.expr("sum(error) / sum(betweenness) AS error"))
            .filter(f"error IS NULL OR {_ERROR_MARGIN} * error > {tolerance}")
        )
        if not row_count(unconverged):
            return estimates.select("src", "dst", "betweenness")
        converged, previous_totals = (
            estimates.join(unconverged, "cluster_id", how)
            for how in ("left_anti", "left_semi")
        )
        refined = _update_estimates(
            partitioned_graph.only(unconverged),
            previous_totals,
            range(num_roots, _SAMPLE_GROWTH_FACTOR * num_roots),
            seed,
        )
        estimates, num_roots = (
            materialize(converged.unionByName(refined)),
            _SAMPLE_GROWTH_FACTOR * num_roots,
        )


def _update_estimates(
    partitioned_graph: SplitGraph, previous_totals: DataFrame, buckets: range, seed: int
) -> DataFrame:
    """Add the roots in ``buckets`` to the sample and return ``cluster_id, src, dst, load, squares, betweenness, error``.

    Each vertex is hashed to a bucket (``lot``) modulo the size of its component. ``previous_totals`` holds the
    per-edge sums from all lower buckets. The standard error is null if fewer than 2 roots were sampled.
    """
    sample = partitioned_graph.labels.join(
        materialize(partitioned_graph.sizes()), "cluster_id"
    )
    sample = sample.withColumn("lot", F.expr(f"pmod(xxhash64({seed}, id), size)"))
    sample = materialize(sample.filter(f"lot < {buckets.stop} OR id = cluster_id"))
    sample_sizes = materialize(
        sample.groupBy("cluster_id", "size").agg(
            F.expr(f"count_if(lot < {buckets.stop}) AS drawn")
        )
    )
    new_roots = sample.filter(
        F.col("lot").between(buckets.start, buckets.stop - 1)
    ).selectExpr("id AS root")
    # Decimal sums do not depend on summation order, so a rerun gives the same estimates.
    select_exprs = [*_EDGE_KEY, "CAST(load AS decimal(28, 9)) AS load", "squares"]
    totals = (
        union_all(
            df.selectExpr(*select_exprs)
            for df in (
                previous_totals,
                search(partitioned_graph, SCALED_EDGE_LOADS, new_roots),
            )
        )
        .groupBy(*_EDGE_KEY)
        .agg(F.sum("load").alias("load"), F.sum("squares").alias("squares"))
    )
    variance = (
        "try_divide(greatest(squares - try_divide(pow(load, 2), drawn), 0D), drawn - 1)"
    )
    return totals.join(sample_sizes, "cluster_id").selectExpr(
        *(*_EDGE_KEY, "load", "squares"),
        "1 + double(load) * try_divide(size, drawn) AS betweenness",
        f"sqrt({variance} * size * try_divide(size - drawn, drawn)) AS error",
    )
