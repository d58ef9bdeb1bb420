"""Tools for choosing the ``min_shared`` threshold, the number of shared products required for an edge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cograph.graph import Graph
from cograph.operators.overlap import Overlaps, find_overlaps
from cograph.operators.overlap_index import build_overlap_index, with_popularity
from cograph.operators.projection import threshold_edges, vertices
from cograph.plans.contraction import component_labels
from cograph.plans.pairing import tiled_pairs
from cograph.plans.salting import salted_join
from cograph.plans.scratch import materialize, materialize_measuring, row_count
from cograph.plans.shapes import union_all, with_ends
from cograph.plans.trees import spanning_forest
from cograph.settings import MAX_TASK_EDGES


def overlap_backbone(pairs: DataFrame) -> DataFrame:
    """Return the maximum spanning forest of ``src < dst, shared``; ties go to the smaller ``src``, then ``dst``.

    At every threshold, the forest has the same connected components as the full set of pairs.
    """
    return spanning_forest(
        pairs.selectExpr("src", "dst", "shared AS weight")
    ).withColumnRenamed("weight", "shared")


def threshold_profile(
    interactions: DataFrame, lowest: int = 3, highest: int = 12
) -> DataFrame:
    """Return ``min_shared, edges, linked_users, components, largest`` for the co-rating graph at each threshold.

    Singleton components are excluded. Overlaps are computed once, and the components at every threshold are
    derived from their maximum spanning forest. Clique edges are counted without being enumerated.
    """
    overlaps = find_overlaps(interactions, lowest).stored()
    thresholds_met = F.expr(f"explode(sequence({lowest}L, least(shared, {highest})))")
    edge_counts = (
        overlaps.pair_counts()
        .withColumn("min_shared", thresholds_met)
        .groupBy("min_shared")
        .agg(F.sum("pairs"))
    )
    edge_counts = edge_counts.toDF("min_shared", "edges")
    component_stats = (
        _component_sizes(overlap_backbone(overlaps.skeleton()), lowest, highest)
        .groupBy("min_shared")
        .agg(
            F.sum("count").alias("linked_users"),
            F.count("*").alias("components"),
            F.max("count").alias("largest"),
        )
    )
    thresholds = interactions.sparkSession.range(
        lowest, highest + 1, numPartitions=1
    ).toDF("min_shared")
    return (
        thresholds.join(edge_counts, "min_shared", "left")
        .join(component_stats, "min_shared", "left")
        .fillna(0)
    )


def strongest_pairs_graph(interactions: DataFrame, pairs: int) -> tuple[Graph, int]:
    """Return the co-rating graph at the highest threshold that yields at least ``pairs`` edges, and that threshold.

    Falls back to a threshold of 1 if there are too few overlapping pairs. To avoid enumerating the far more numerous
    low-overlap pairs, the search starts from a lower bound computed on the most active users.
    """
    user_products = with_popularity(interactions)
    lower_bound = (
        _nth_largest_overlap(
            _most_active_user_overlaps(user_products, 4 * pairs), pairs
        )
        or 1
    )
    overlaps = materialize(
        Overlaps.of(build_overlap_index(user_products, max(lower_bound, 2))).pairs()
    )
    min_shared = _nth_largest_overlap(overlaps, pairs)
    if min_shared is None:
        overlaps = Overlaps.of(build_overlap_index(user_products, 1)).pairs()
        min_shared = 1
    return (
        Graph(
            vertices(user_products), materialize(threshold_edges(overlaps, min_shared))
        ),
        min_shared,
    )


def _component_sizes(backbone: DataFrame, lowest: int, highest: int) -> DataFrame:
    """Return ``min_shared, count`` for each component at each threshold.

    If the per-threshold copies of the backbone fit in one task, they are labelled in a single pass. Otherwise thresholds
    are processed in descending order, merging components incrementally so that each edge is labelled only once.
    """
    forest, metrics = materialize_measuring(
        backbone.withColumn("shared", F.least("shared", F.lit(highest))),
        edges=F.zeroifnull(F.sum(F.col("shared") - lowest + 1)),
    )
    if metrics["edges"] <= MAX_TASK_EDGES.of(forest.sparkSession):
        replicated_edges = forest.withColumn(
            "min_shared", F.expr(f"explode(sequence({lowest}L, shared))")
        )
        replicated_edges = replicated_edges.selectExpr(
            "struct(min_shared, src AS id) AS src",
            "struct(min_shared, dst AS id) AS dst",
        )
        return (
            component_labels(replicated_edges)
            .groupBy("cluster_id.min_shared", "cluster_id.id")
            .count()
            .drop("id")
        )
    # A component's root, whose id is the cluster_id, has no row of its own.
    non_root_labels = forest.selectExpr("dst AS id", "src AS cluster_id").limit(0)
    size_dfs = []
    for min_shared in range(highest, lowest - 1, -1):
        new_edges = with_ends(
            forest.filter(F.col("shared") == min_shared), non_root_labels, "left"
        )
        new_edges = new_edges.selectExpr(
            "coalesce(src_cluster_id, src) AS src",
            "coalesce(dst_cluster_id, dst) AS dst",
        )
        merged_labels = component_labels(new_edges)
        relabelled = salted_join(
            non_root_labels,
            merged_labels.toDF("cluster_id", "name"),
            "cluster_id",
            "left",
            row_count(merged_labels),
        )
        relabelled = relabelled.selectExpr(
            "id", "coalesce(name, cluster_id) AS cluster_id"
        )
        non_root_labels = materialize(
            relabelled.union(merged_labels.filter("id <> cluster_id"))
        )
        counts = non_root_labels.groupBy("cluster_id").count()
        size_dfs.append(
            counts.selectExpr(f"{min_shared}L AS min_shared", "count + 1 AS count")
        )
    return union_all(size_dfs)


def _most_active_user_overlaps(user_products: DataFrame, users: int) -> DataFrame:
    most_active_users = (
        user_products.groupBy("user_id")
        .count()
        .orderBy(F.desc("count"), "user_id")
        .limit(users)
    )
    product_users = user_products.join(
        most_active_users, "user_id", "left_semi"
    ).selectExpr("product_id", "user_id AS member")
    product_users = product_users.withColumn(
        "group_rows", F.count("*").over(Window.partitionBy("product_id"))
    )
    return (
        tiled_pairs(product_users, ["product_id"], row_count(user_products))
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared"))
    )


def _nth_largest_overlap(overlaps: DataFrame, n: int) -> int | None:
    top_overlaps = overlaps.select("shared").orderBy(F.desc("shared")).limit(n)
    return top_overlaps.selectExpr(f"IF(count(*) = {n}, min(shared), NULL)").first()[0]
