"""Quality metrics for community partitions."""

from pyspark.sql import DataFrame, SparkSession

from cograph.operators import quality, sweep
from cograph.operators.centrality import (
    component_scores,
    edge_betweenness,
    rank_edges,
    top_edges,
)
from cograph.operators.components import connected_components
from cograph.operators.structure import remove_edges
from cograph.plans.contraction import component_labels
from cograph.plans.split import split_graph
from cograph.queries import inputs, sql

_PRUNED_COMPONENT_CTES = (
    sql.LINK_GRAPH,
    sql.AFTER_REMOVALS,
    sql.components(edges="kept"),
)

_PER_CLUSTER_SELECT = """SELECT cluster_id, coalesce(modularity, 0) AS modularity
    FROM (SELECT DISTINCT cluster_id FROM labels) LEFT JOIN parts USING (cluster_id)"""


def internal_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the original edges within each cluster of the link graph after applying ``link_removals``."""
    pruned, original = inputs.load_pruned_and_original_graphs(spark, data_dir)
    return quality.internal_edges(original, connected_components(pruned))


INTERNAL_EDGES_SQL = sql.build_query(
    *_PRUNED_COMPONENT_CTES,
    """SELECT a.cluster_id, count(b.id) AS internal_edges
    FROM labels a LEFT JOIN edges ON src = a.id LEFT JOIN labels b ON b.id = dst AND b.cluster_id = a.cluster_id
    GROUP BY ALL""",
)


def cluster_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's contribution to the link graph's modularity after applying ``link_removals``."""
    return quality.cluster_modularity(
        *inputs.load_pruned_and_original_graphs(spark, data_dir)
    )


CLUSTER_MODULARITY_SQL = sql.build_query(
    *_PRUNED_COMPONENT_CTES, sql.cut_modularity("parts", "labels"), _PER_CLUSTER_SELECT
)


def cut_cluster_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster modularity of the co-rating graph after removing its top 50 edges by betweenness."""
    graph = inputs.load_rating_graph(spark, data_dir)
    return quality.cluster_modularity(
        remove_edges(graph, top_edges(edge_betweenness(graph))), graph
    )


CUT_CLUSTER_MODULARITY_SQL = sql.build_query(
    sql.RATING_GRAPH,
    sql.AFTER_TOP_CUT,
    sql.cut_modularity("parts", "labels"),
    _PER_CLUSTER_SELECT,
)


def modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link graph's edge count and its modularity before and after applying ``link_removals``."""
    pruned, original = inputs.load_pruned_and_original_graphs(spark, data_dir)
    baseline = quality.modularity(original, original).select("modularity").scalar()
    return quality.modularity(pruned, original).select(
        "edges", baseline.alias("modularity_uncut"), "modularity"
    )


MODULARITY_SQL = sql.build_query(
    *_PRUNED_COMPONENT_CTES,
    sql.components("uncut"),
    sql.cut_modularity("uncut_parts", "uncut"),
    sql.cut_modularity("parts", "labels"),
    """SELECT count(*) AS edges, (SELECT fsum(modularity) FROM uncut_parts) AS modularity_uncut,
        if(count(*) > 0, (SELECT coalesce(fsum(modularity), 0) FROM parts), NULL) AS modularity
    FROM edges""",
)


def modularity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-rating graph's modularity after removing the top k edges, for every k, to help choose k."""
    graph = inputs.load_rating_graph(spark, data_dir)
    return sweep.modularity_sweep(
        graph, rank_edges(component_scores(split_graph(graph.edges)))
    )


def textbook_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard modularity and conductance of each club in the link graph."""
    club_metrics = quality.textbook_modularity(
        inputs.load_link_graph(spark, data_dir), inputs.load_clubs(spark, data_dir)
    )
    return club_metrics.withColumnRenamed("cluster_id", "club_id")


TEXTBOOK_MODULARITY_SQL = sql.build_query(
    sql.LINK_GRAPH,
    """clubs AS (
        SELECT a.club_id, count(DISTINCT id) AS size, count(*) FILTER (a.club_id = b.club_id) // 2 AS internal_edges,
            count(*) AS volume, (SELECT count(*) FROM edges) AS m
        FROM arcs JOIN reviewers a ON a.user_id = id LEFT JOIN reviewers b ON b.user_id = neighbor
        WHERE a.club_id IS NOT NULL GROUP BY a.club_id)""",
    """SELECT club_id, size, internal_edges, volume - 2 * internal_edges AS boundary_edges,
        internal_edges / m - pow(volume / (2 * m), 2) AS modularity,
        boundary_edges / nullif(least(volume, 2 * m - volume), 0) AS conductance
    FROM clubs""",
)


def partition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NMI and adjusted Rand index between the co-rating components and clubs of non-isolated users."""
    labels = component_labels(inputs.load_rating_graph(spark, data_dir).edges)
    return quality.partition_agreement(labels, inputs.load_clubs(spark, data_dir))


PARTITION_AGREEMENT_SQL = sql.build_query(
    sql.RATING_GRAPH,
    sql.components(vertices="arcs"),
    """placed AS (
        SELECT count(*) OVER (PARTITION BY cluster_id) AS c, count(*) OVER (PARTITION BY club_id) AS k,
            count(*) OVER (PARTITION BY cluster_id, club_id) AS b, count(*) OVER () AS t
        FROM labels JOIN reviewers ON user_id = id WHERE club_id IS NOT NULL)""",
    """sums AS (
        SELECT count(*) AS users, fsum(ln(b * t / (c * k))) AS information, fsum(ln(t / c) + ln(t / k)) AS entropies,
            sum(c - 1) / 2 AS c, sum(k - 1) / 2 AS k, sum(b - 1) / 2 AS b, nullif(sum(t - 1), 0) / 2 AS t
        FROM placed)""",
    """SELECT users, 2 * information / nullif(entropies, 0) AS nmi,
        (b - c * k / t) / nullif((c + k) / 2 - c * k / t, 0) AS adjusted_rand
    FROM sums""",
)
