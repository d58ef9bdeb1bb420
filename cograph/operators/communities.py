"""Communities found by cutting the edges that most shortest paths cross (Girvan and Newman, 2002).

Each operator returns an assignment of all vertices, with clusters named by their smallest id.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.functions.ordering import edge_removal_order
from cograph.graph import Graph
from cograph.operators.centrality import (
    CUT_SIZE,
    top_betweenness_edges,
    component_scores,
    rank_edges,
)
from cograph.operators.components import label_vertices
from cograph.operators.sweep import find_best_cut
from cograph.plans.ranking import top_per_group, with_group_rank
from cograph.plans.scratch import materialize, row_count
from cograph.plans.shapes import union_all
from cograph.plans.split import split_graph


def detect_communities(graph: Graph, k: int = CUT_SIZE) -> DataFrame:
    """``id, cluster_id`` after scoring once and cutting the ``k`` most central edges together."""
    split = split_graph(graph.edges)
    return label_vertices(
        graph.vertices, split.labels_after(top_betweenness_edges(split, k))
    )


def best_cut_communities(graph: Graph) -> DataFrame:
    """``id, cluster_id, cut`` after scoring once and cutting as many edges as gives the highest modularity."""
    split = split_graph(graph.edges)
    ranked = materialize(rank_edges(component_scores(split)))
    cut = find_best_cut(ranked)
    labels = split.labels_after(ranked.filter(F.col("rank") <= cut))
    return label_vertices(graph.vertices, labels).withColumn(
        "cut", F.lit(cut).cast("long")
    )


def proportional_cut_communities(
    graph: Graph, share: Fraction = Fraction(1, 20)
) -> DataFrame:
    """``id, component, cluster_id`` after cutting the most central ``share`` of every component's edges.

    The number of edges is rounded down, and ``component`` is the vertex's label before the cut. Unlike a
    fixed cut, this grows with the graph and treats each component independently of the others.
    """
    split = split_graph(graph.edges)
    ranked = with_group_rank(
        component_scores(split), "cluster_id", edge_removal_order()
    )
    cut = ranked.filter(f"rank * {share.denominator} <= group_rows * {share.numerator}")
    labels = split.labels.toDF("id", "component").join(split.labels_after(cut), "id")
    return graph.vertices.join(labels, "id", "left").selectExpr(
        "id",
        "coalesce(component, id) AS component",
        "coalesce(cluster_id, id) AS cluster_id",
    )


def rescored_cut_communities(
    graph: Graph, passes: int = 5, max_size: int = 20
) -> DataFrame:
    """``id, cluster_id`` after ``passes`` times cutting the top edge of each component above ``max_size``.

    Every pass scores afresh, but only the components that are still too large.
    """
    whole = split = split_graph(graph.edges)
    cuts: list[DataFrame] = []
    while len(cuts) < passes:
        if cuts:
            split = split_graph(
                split.edges()
                .join(cuts[-1], ["src", "dst"], "left_anti")
                .select("src", "dst")
            )
        split = split.only(split.sizes().filter(F.col("size") > max_size))
        cuts.append(
            materialize(
                top_per_group(
                    component_scores(split), ["cluster_id"], edge_removal_order(), 1
                )
            )
        )
        if not row_count(cuts[-1]):
            break
    return label_vertices(
        graph.vertices, whole.labels_after(union_all(cuts)) if cuts else whole.labels
    )
