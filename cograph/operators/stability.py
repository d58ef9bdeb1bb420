"""Cluster stability under subsampling of the products (Hennig, 2007)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.functions.ordering import edge_removal_order
from cograph.graph import arcs
from cograph.operators.centrality import CUT_SIZE, component_scores
from cograph.operators.components import cluster_sizes
from cograph.operators.holdings import common_products, holdings
from cograph.operators.projection import MIN_SHARED, build_graph
from cograph.plans.ranking import top_per_group, with_rank
from cograph.plans.scratch import materialize
from cograph.plans.shapes import with_ends
from cograph.plans.split import split_graph

_NUM_FOLDS = 10

# Runs 0-9 each hold out one fold of products; the final run uses the full data.
_FULL_RUN = _NUM_FOLDS
_NUM_RUNS = _NUM_FOLDS + 1


def cluster_stability(
    interactions: DataFrame, min_shared: int = MIN_SHARED, k: int = CUT_SIZE
) -> DataFrame:
    """Return ``cluster_id, size, stability, dissolved`` for each non-singleton cluster after cutting the top ``k`` edges.

    The clustering is repeated ten times, each holding out the products whose id ends in a given decimal digit. A
    cluster's match score in a run is its highest Jaccard similarity to that run's clusters. ``stability`` is the
    mean score, and ``dissolved`` counts the runs in which the score is at most 0.5.

    Holding out products can only remove edges, so all runs share one overlap join, and their graphs are
    scored together as disjoint components of a single graph.
    """
    edges = build_graph(interactions, min_shared).edges
    # Ranks preserve id order and are small enough to encode both the vertex and the run in one integer.
    ranks = materialize(with_rank(arcs(edges).select("id").distinct(), ["id"]))
    run_edges = with_ends(
        _edges_by_run(edges, holdings(interactions), min_shared), ranks
    )
    split = split_graph(
        run_edges.selectExpr(
            f"src_rank * {_NUM_RUNS} + run AS src",
            f"dst_rank * {_NUM_RUNS} + run AS dst",
        )
    )
    scores = component_scores(split).withColumn("run", F.col("src") % _NUM_RUNS)
    labels = materialize(
        split.labels_after(top_per_group(scores, ["run"], edge_removal_order(), k))
    )

    sizes = cluster_sizes(labels).filter("size > 1")
    members = labels.join(sizes, "cluster_id").selectExpr(
        f"id div {_NUM_RUNS} AS rank", f"id % {_NUM_RUNS} AS run", "*"
    )
    fold_members = members.filter(f"run <> {_FULL_RUN}").selectExpr(
        "rank", "run", "cluster_id AS other", "size AS other_size"
    )
    matches = (
        members.filter(f"run = {_FULL_RUN}")
        .drop("run")
        .join(fold_members, "rank")
        .groupBy("cluster_id", "size", "run", "other", "other_size")
        .count()
        .groupBy("cluster_id", "run")
        .agg(F.expr("max(count / (size + other_size - count)) AS match"))
    )
    return (
        sizes.filter(f"cluster_id % {_NUM_RUNS} = {_FULL_RUN}")
        .join(matches, "cluster_id", "left")
        .groupBy(F.expr(f"cluster_id div {_NUM_RUNS}").alias("rank"), "size")
        .agg(
            F.expr("coalesce(sum(match), 0) AS matched"),
            F.expr(f"{_NUM_FOLDS} - count_if(match > 0.5) AS dissolved"),
        )
        .join(ranks, "rank")
        .selectExpr(
            "id AS cluster_id",
            "size",
            f"matched / {_NUM_FOLDS} AS stability",
            "dissolved",
        )
    )


def _edges_by_run(
    edges: DataFrame, user_products: DataFrame, min_shared: int
) -> DataFrame:
    shared_per_run = F.array(
        *(
            F.count_if(F.abs(F.col("product_id") % _NUM_FOLDS) != run)
            for run in range(_NUM_RUNS)
        )
    )
    counts = (
        common_products(edges, user_products)
        .groupBy("src", "dst")
        .agg(shared_per_run.alias("kept"))
    )
    return counts.selectExpr("src", "dst", "posexplode(kept) AS (run, shared)").filter(
        F.col("shared") >= min_shared
    )
