"""How good a split into communities is.

The modularity of a *cut* compares a pruned graph with the original. Over all ordered pairs of different
vertices that are still connected, it sums ``(A - k_i * k_j / 2m) / 2m``, where the adjacency ``A`` and the
edge count ``m`` are the original graph's and the degrees ``k`` are the pruned graph's. Unlike the textbook
measure it can change while the clusters stay the same: a 4-cycle scores 1/4, and 19/32 with one edge cut.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import Graph
from cograph.operators.components import label_vertices
from cograph.operators.structure import degrees
from cograph.plans.contraction import component_labels
from cograph.plans.scratch import materialize, row_count
from cograph.plans.shapes import with_ends


def internal_edges(graph: Graph, assignment: DataFrame) -> DataFrame:
    """``cluster_id, internal_edges``: the number of edges with both ends in each cluster, which may be 0."""
    assignment = materialize(assignment)
    clusters = assignment.select("cluster_id").distinct()
    return clusters.join(
        _count_internal_edges(graph, assignment), "cluster_id", "left"
    ).fillna(0, "internal_edges")


def cluster_modularity(pruned: Graph, original: Graph) -> DataFrame:
    """``cluster_id, modularity``: each component's part of the cut's modularity; 0 for a single vertex."""
    labels = component_labels(pruned.edges)
    clusters = (
        label_vertices(pruned.vertices, labels)
        .filter("id = cluster_id")
        .select("cluster_id")
    )
    return clusters.join(
        _modularity_contributions(pruned, original, labels), "cluster_id", "left"
    ).fillna(0.0, "modularity")


def modularity(
    pruned: Graph, original: Graph, components: DataFrame | None = None
) -> DataFrame:
    """One row: the original number of ``edges`` and the ``modularity`` of the cut, which is null without edges.

    ``components``, the pruned graph's assignment, saves finding it again.
    """
    edges = row_count(original.edges)
    labels = component_labels(pruned.edges) if components is None else components
    return _modularity_contributions(pruned, original, labels).selectExpr(
        f"{edges}L AS edges",
        f"IF({edges} > 0, coalesce(sum(modularity), 0D), NULL) AS modularity",
    )


def modularity_terms(
    kept: DataFrame, original: DataFrame, labels: DataFrame, edges: int
) -> DataFrame:
    """``cluster_id, modularity`` for the components ``labels`` of the ``kept`` edges, out of ``edges`` in a graph.

    The sum over pairs has a closed form: the degree products of a cluster add up to ``(sum k)^2 - sum k^2``.
    """
    members = (
        degrees(Graph.from_edges(kept))
        .join(labels, "id")
        .selectExpr("cluster_id", "degree", "0L AS inside")
    )
    inside = with_ends(original, labels).filter("src_cluster_id = dst_cluster_id")
    return _aggregate_modularity_terms(
        members.union(inside.selectExpr("src_cluster_id", "0L", "1L")), edges
    )


def uncut_modularity_terms(members: DataFrame, edges: int) -> DataFrame:
    """:func:`modularity_terms` of components that keep all their edges, from each member's ``cluster_id, degree``."""
    return _aggregate_modularity_terms(
        members.selectExpr("cluster_id", "degree", "degree / 2 AS inside"), edges
    )


def _aggregate_modularity_terms(members: DataFrame, edges: int) -> DataFrame:
    products = "(pow(sum(degree), 2) - sum(double(degree) * degree))"
    term = f"try_divide(4D * {edges} * sum(inside) - {products}, 4D * {edges} * {edges}) AS modularity"
    return members.groupBy("cluster_id").agg(F.expr(term))


def textbook_modularity(graph: Graph, assignment: DataFrame) -> DataFrame:
    """``cluster_id, size, internal_edges, boundary_edges, modularity, conductance`` for any grouping.

    These are the standard measures (Newman and Girvan, 2004). Vertices with a missing or null cluster
    belong to none, but their edges still count. Conductance is null where one side has no volume.
    """
    members = materialize(
        graph.vertices.join(assignment, "id").select("id", "cluster_id").dropna()
    )
    ends = 2 * row_count(graph.edges)
    by_chance = f"volume * try_divide(volume, {ends})"
    edge_ends = with_ends(graph.edges, members, "left").selectExpr(
        "stack(2, src_cluster_id, dst_cluster_id) AS cluster_id",
        "src_cluster_id <=> dst_cluster_id AS inside",
    )
    return (
        edge_ends.filter("cluster_id IS NOT NULL")
        .union(members.selectExpr("cluster_id", "NULL"))
        .groupBy("cluster_id")
        .agg(
            F.expr("count_if(inside IS NULL) AS size"),
            F.expr("count_if(inside) div 2 AS internal_edges"),
            F.expr("count_if(NOT inside) AS boundary_edges"),
            F.count("inside").alias("volume"),
        )
        .withColumn(
            "modularity",
            F.expr(f"try_divide(2 * internal_edges - {by_chance}, {ends})"),
        )
        .withColumn(
            "conductance",
            F.expr(f"try_divide(boundary_edges, least(volume, {ends} - volume))"),
        )
        .drop("volume")
    )


def partition_agreement(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row comparing two assignments over the ids that both place: ``users, nmi, adjusted_rand``.

    ``nmi`` is twice the mutual information over the sum of the entropies; ``adjusted_rand`` is the index
    of Hubert and Arabie (1985). A measure is null where its divisor is 0.
    """
    placed = (
        first.selectExpr("id", "cluster_id AS a")
        .join(second.selectExpr("id", "cluster_id AS b"), "id")
        .dropna()
    )
    # The cube holds the contingency table, its two margins and its total, told apart by the grouping id.
    counts = placed.cube("a", "b").agg(
        F.count("*").alias("n"), F.grouping_id().alias("part")
    )
    sums = ["coalesce(sum(n) FILTER (WHERE part = 3), 0) AS users"]
    for part, name in enumerate(["cells", "a", "b", "total"]):
        sums.append(f"sum(n * ln(n)) FILTER (WHERE part = {part}) AS {name}_log")
        sums.append(
            f"double(sum(CAST(n AS decimal(18)) * (n - 1)) FILTER (WHERE part = {part})) AS {name}_pairs"
        )
    chance = "a_pairs * try_divide(b_pairs, total_pairs)"
    return counts.selectExpr(*sums).selectExpr(
        "users",
        "try_divide(2 * ((total_log - a_log) - (b_log - cells_log)), 2 * total_log - a_log - b_log) AS nmi",
        f"try_divide(cells_pairs - {chance}, (a_pairs + b_pairs) / 2 - {chance}) AS adjusted_rand",
    )


def _count_internal_edges(graph: Graph, labels: DataFrame) -> DataFrame:
    inside = with_ends(graph.edges, labels).filter("src_cluster_id = dst_cluster_id")
    return inside.groupBy(F.col("src_cluster_id").alias("cluster_id")).agg(
        F.count("*").alias("internal_edges")
    )


def _modularity_contributions(
    pruned: Graph, original: Graph, labels: DataFrame
) -> DataFrame:
    return modularity_terms(
        pruned.edges, original.edges, labels, row_count(original.edges)
    )
