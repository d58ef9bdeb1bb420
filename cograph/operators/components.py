"""Connected components. An *assignment* is a DataFrame with one ``id, cluster_id`` row per vertex."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import Graph
from cograph.operators.centrality import distance_counts
from cograph.plans.contraction import component_labels
from cograph.plans.ranking import collect_id_lists
from cograph.plans.scratch import materialize
from cograph.plans.split import split_graph


def connected_components(graph: Graph) -> DataFrame:
    """Label every vertex with the smallest vertex id in its connected component."""
    return label_vertices(graph.vertices, component_labels(graph.edges))


def label_vertices(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Extend a partial assignment to all ``vertices``, placing each unlabelled vertex in a singleton cluster."""
    return vertices.join(labels, "id", "left").selectExpr(
        "id", "coalesce(cluster_id, id) AS cluster_id"
    )


def cluster_sizes(assignment: DataFrame) -> DataFrame:
    """Return ``cluster_id, size``, materialized for joining back to the assignment."""
    return materialize(assignment.groupBy("cluster_id").agg(F.count("*").alias("size")))


def cluster_members(assignment: DataFrame) -> DataFrame:
    """Return ``cluster_id, members, size``, with member ids as a comma-separated string in ascending order.

    A string value is limited to 2 GB. For clusters that exceed this limit, use the assignment directly.
    """
    return collect_id_lists(assignment, "cluster_id", "id").withColumnRenamed(
        "ids", "members"
    )


def component_profile(graph: Graph) -> DataFrame:
    """Return ``cluster_id, size, edges, diameter, mean_distance`` for each component with at least one edge."""
    split = split_graph(graph.edges)
    return (
        materialize(distance_counts(split))
        .join(split.labels.withColumnRenamed("id", "root"), "root")
        .groupBy("cluster_id")
        .agg(
            F.expr("count_if(depth = 1) AS size"),
            F.expr("sum(IF(depth = 1, reached, 0)) div 2 AS edges"),
            F.max("depth").alias("diameter"),
            F.expr(
                "sum(double(reached) * depth) / sum(double(reached)) AS mean_distance"
            ),
        )
    )
