"""Bipartite projection of ``user_id, product_id`` interactions onto a graph of users who rate the same products.

Rows with a null user or product are ignored, and duplicate rows count once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import Graph
from cograph.operators.holdings import filter_valid_interactions, holdings
from cograph.operators.overlap import pair_overlap
from cograph.plans.ranking import collect_id_lists
from cograph.plans.scratch import materialize_with_cleanup, materialize_measuring

# Two users are linked when they have at least this many products in common.
MIN_SHARED = 7


def user_item_sets(interactions: DataFrame) -> DataFrame:
    """Return ``user_id, n_products, products``: each user's distinct products, ascending and comma-separated."""
    product_lists = collect_id_lists(
        filter_valid_interactions(interactions), "user_id", "product_id"
    )
    return product_lists.selectExpr("user_id", "size AS n_products", "ids AS products")


def vertices(interactions: DataFrame) -> DataFrame:
    """Return the ``id`` of every user with at least one rating, including users without edges."""
    return (
        filter_valid_interactions(interactions)
        .selectExpr("CAST(user_id AS bigint) AS id")
        .distinct()
    )


def threshold_edges(pairs: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """Return ``src, dst`` for the pairs whose ``shared`` is at least ``min_shared``."""
    qualifying_pairs = pairs.filter(F.col("shared") >= min_shared)
    return qualifying_pairs.selectExpr(
        "CAST(src AS bigint) AS src", "CAST(dst AS bigint) AS dst"
    )


def corating_edges(interactions: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """Return ``src < dst`` for every user pair with at least ``min_shared`` products in common."""
    return threshold_edges(pair_overlap(interactions, min_shared), min_shared)


def build_graph(interactions: DataFrame, min_shared: int = MIN_SHARED) -> Graph:
    """Build the co-rating graph. Isolated users are kept because each forms a singleton cluster."""
    edges = materialize_with_cleanup(
        interactions.sparkSession, lambda: corating_edges(interactions, min_shared)
    )
    return Graph(vertices(interactions), edges)


def product_graph(interactions: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """Return ``src < dst, shared`` for every product pair with at least ``min_shared`` raters in common."""
    return pair_overlap(
        interactions.selectExpr("product_id AS user_id", "user_id AS product_id"),
        min_shared,
    )


def product_pair_load(interactions: DataFrame) -> DataFrame:
    """Return ``product_id, raters, user_pairs, pair_share``: the number of user pairs each product generates."""
    pair_counts, metrics = materialize_measuring(
        holdings(interactions)
        .groupBy("product_id")
        .agg(F.count("*").alias("raters"))
        .withColumn(
            "user_pairs", F.expr("CAST(raters AS decimal(19)) * (raters - 1) div 2")
        ),
        pairs=F.expr("CAST(sum(CAST(user_pairs AS decimal(28))) AS double)"),
    )
    return pair_counts.withColumn(
        "pair_share", F.try_divide("user_pairs", F.lit(metrics["pairs"]).cast("double"))
    )
