"""Cluster interpretation: top products per cluster, member roles, and the shared products behind edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import Graph
from cograph.operators.components import cluster_sizes
from cograph.operators.holdings import common_products, holdings
from cograph.plans.ranking import top_per_group
from cograph.plans.scratch import materialize, row_count
from cograph.plans.shapes import semi_join, with_ends


def cluster_top_products(
    assignment: DataFrame, interactions: DataFrame, k: int = 3
) -> DataFrame:
    """Return ``cluster_id, product_id, rank, raters, lift`` for the ``k`` products with the most raters per cluster.

    Lift is the fraction of cluster members who rated the product divided by the fraction among all users in the
    assignment. Singleton clusters are excluded.
    """
    assignment = materialize(assignment)
    user_products = materialize(holdings(interactions))
    members = assignment.join(
        cluster_sizes(assignment).filter("size > 1"), "cluster_id"
    )
    rater_counts = (
        user_products.join(members.withColumnRenamed("id", "user_id"), "user_id")
        .groupBy("cluster_id", "size", "product_id")
        .agg(F.count("*").alias("raters"))
    )
    top_products = top_per_group(
        rater_counts, ["cluster_id"], [F.desc("raters"), "product_id"], k
    )
    return top_products.join(
        materialize(user_products.groupBy("product_id").count()), "product_id"
    ).selectExpr(
        "cluster_id",
        "product_id",
        "rank",
        "raters",
        f"(raters / size) / (count / {row_count(assignment)}) AS lift",
    )


def member_roles(graph: Graph, assignment: DataFrame) -> DataFrame:
    """Return ``id, cluster_id, degree, inside, inside_score, participation`` for every non-isolated vertex.

    ``inside`` is the within-cluster degree. ``inside_score`` is its z-score among the cluster's non-isolated
    members, or 0 if the variance is zero, and is high for local hubs. ``participation`` is the probability that
    two randomly drawn neighbours are in different clusters, and is high for connectors (Guimerà and
    Amaral, 2005).
    """
    both_directions_expr = "stack(2, src, src_cluster_id, dst_cluster_id, dst, dst_cluster_id, src_cluster_id)"
    members = materialize(
        with_ends(graph.edges, materialize(assignment))
        .selectExpr(f"{both_directions_expr} AS (id, cluster_id, towards)")
        .groupBy("id", "cluster_id", "towards")
        .count()
        .groupBy("id", "cluster_id")
        .agg(
            F.sum("count").alias("degree"),
            F.expr("sum(IF(towards = cluster_id, count, 0)) AS inside"),
            F.expr("1 - sum(pow(count, 2)) / pow(sum(count), 2) AS participation"),
        )
    )
    stats = members.groupBy("cluster_id").agg(
        F.avg("inside").alias("mean"), F.stddev_pop("inside").alias("deviation")
    )
    z_score_expr = "coalesce(try_divide(inside - mean, deviation), 0D) AS inside_score"
    members_with_stats = members.join(materialize(stats), "cluster_id")
    return members_with_stats.selectExpr(
        "id", "cluster_id", "degree", "inside", z_score_expr, "participation"
    )


def edge_products(edges: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return ``src, dst, product_id, raters``: the products shared by each edge's endpoints, with total rater counts.

    An edge based on popular products is weaker evidence of shared taste than one based on rare products.
    """
    user_products = materialize(holdings(interactions))
    shared_products = materialize(
        common_products(edges.select("src", "dst"), user_products)
    )
    relevant_holdings = semi_join(user_products, shared_products.select("product_id"))
    rater_counts = materialize(
        relevant_holdings.groupBy("product_id").agg(F.count("*").alias("raters"))
    )
    return shared_products.join(rater_counts, "product_id").select(
        "src", "dst", "product_id", "raters"
    )
