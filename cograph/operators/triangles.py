"""Triangles, and the measures and communities built from them."""

from pyspark.sql import DataFrame

from cograph.graph import Graph
from cograph.operators.components import cluster_sizes
from cograph.operators.structure import degrees
from cograph.plans.contraction import component_labels
from cograph.plans.pairing import tiled_pairs
from cograph.plans.scratch import materialize, row_count
from cograph.plans.shapes import with_ends


def triangles(graph: Graph) -> DataFrame:
    """``a, b, c``: the corners of every triangle, once and in no fixed order."""
    return _enumerate_triangles(graph, materialize(degrees(graph)))


def clustering_coefficients(graph: Graph) -> DataFrame:
    """``id, degree, triangles, clustering``: the share of a vertex's pairs of neighbours that are linked.

    The share is 0 with one neighbour, and a vertex without edges has no row.
    """
    degree = materialize(degrees(graph))
    counts = (
        _enumerate_triangles(graph, degree)
        .selectExpr("stack(3, a, b, c) AS id")
        .groupBy("id")
        .count()
    )
    return degree.join(counts, "id", "left").selectExpr(
        "id",
        "degree",
        "coalesce(count, 0) AS triangles",
        "coalesce(try_divide(2D * count, double(degree) * (degree - 1)), 0D) AS clustering",
    )


def overlapping_communities(graph: Graph) -> DataFrame:
    """``cluster_src, cluster_dst, id, size``: the members of each chain of triangles (Palla et al., 2005).

    Triangles that share an edge are in one cluster, which is named by its smallest edge. A vertex may be
    in several clusters or in none.
    """

    def edge(one: str, other: str) -> str:
        return f"struct(least({one}, {other}) AS src, greatest({one}, {other}) AS dst)"

    # The edges are the vertices here: tying two sides of each triangle to the third connects all three.
    base, *sides = edge("a", "b"), edge("a", "c"), edge("b", "c")
    ties = triangles(graph).selectExpr(
        f"{base} AS src", f"stack(2, {', '.join(sides)}) AS dst"
    )
    members = materialize(
        component_labels(ties)
        .selectExpr("cluster_id", "stack(2, id.src, id.dst) AS id")
        .distinct()
    )
    return members.join(cluster_sizes(members), "cluster_id").selectExpr(
        "cluster_id.src AS cluster_src", "cluster_id.dst AS cluster_dst", "id", "size"
    )


def _enumerate_triangles(graph: Graph, degree: DataFrame) -> DataFrame:
    """Find each triangle at its corner of lowest degree, so that a hub's neighbours are never paired.

    Each edge points to its larger end by degree, then id. No vertex has more than the square root of twice
    the edge count of such arcs, however large its degree.
    """
    ends = "(src_degree AS degree, src AS id), (dst_degree AS degree, dst AS id)"
    upward = with_ends(graph.edges, degree).selectExpr(
        f"least({ends}) AS tail", f"greatest({ends}) AS head"
    )
    upward = materialize(upward)
    sides = upward.selectExpr(
        "tail.id AS a", "head AS member", "tail.degree AS group_rows"
    )
    wedges = tiled_pairs(sides, ["a"], row_count(upward)).selectExpr(
        "a", "low.id AS b", "high.id AS c"
    )
    return wedges.join(
        upward.selectExpr("tail.id AS b", "head.id AS c"), ["b", "c"], "left_semi"
    ).select("a", "b", "c")
