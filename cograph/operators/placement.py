"""Assign users to the most similar cluster by product, without scoring every cluster.

An inverted index maps each product to a posting list of clusters, sorted by weight. Short lists are scanned in
full. A hot product appears in nearly every cluster, so only the head of its list is scanned, and the next weight
is an upper bound for all unseen clusters. The scan goes deeper for users whose best score does not exceed that
bound (the threshold algorithm of Fagin, Lotem and Naor, 2003).

A user's best cluster either appears in one of their short lists or is the best on their long lists alone. Long
lists are therefore searched only once per profile: users with the same hot products and the same product count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.functions.ordering import round_score
from cograph.operators.components import cluster_sizes
from cograph.operators.holdings import holdings, count_products_per_user
from cograph.plans.ranking import top_per_group, with_group_rank
from cograph.plans.salting import HotKeys, salted_join
from cograph.plans.scratch import materialize, materialize_measuring, row_count
from cograph.plans.shapes import hide_partitioning, repartition_for_fanout, union_all
from cograph.settings import HOT_GROUP_ROWS

_PRODUCT_CLUSTER_KEY = ["product_id", "cluster_id"]
_FIT_DECIMALS = 9
_INITIAL_DEPTH = 8
_DEPTH_GROWTH_FACTOR = 16


def assign_singleton_users(interactions: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return ``id, cluster_id, fit`` for each user who has ratings and is not in a cluster of two or more.

    ``fit`` is the cosine similarity between the user's products and the cluster's rater counts per product. Ties
    at nine decimals go to the smaller cluster id. Both columns are null if no cluster shares a product with the user.
    """
    user_products = materialize(holdings(interactions))
    assignment = materialize(assignment)
    members = assignment.join(
        cluster_sizes(assignment).filter("size > 1"), "cluster_id", "left_semi"
    )
    members = materialize(members.withColumnRenamed("id", "user_id"))
    singleton_products = materialize(
        user_products.join(members, "user_id", "left_anti")
    )
    representatives = _find_representative_users(singleton_products)
    baskets = singleton_products.selectExpr("user_id AS id", "product_id").join(
        representatives.filter("id = twin").drop("twin"), "id"
    )
    best_matches = _compute_assignments(
        materialize(baskets),
        _build_inverted_index(user_products.join(members, "user_id")),
    )
    return representatives.join(
        best_matches.withColumnRenamed("id", "twin"), "twin", "left"
    ).select("id", "cluster_id", "fit")


def _find_representative_users(user_products: DataFrame) -> DataFrame:
    """Return ``id, products, twin``, where ``twin`` is the smallest user id with the same product set.

    Only this representative needs to be scored. Users with too many products to collect represent themselves.
    """
    product_counts = count_products_per_user(user_products)
    light_users = product_counts.filter(
        F.col("products") <= HOT_GROUP_ROWS.of(user_products.sparkSession)
    )
    baskets = (
        user_products.selectExpr("user_id AS id", "product_id")
        .join(light_users, "id", "left_semi")
        .groupBy("id")
    )
    baskets = materialize(
        baskets.agg(F.sort_array(F.collect_list("product_id")).alias("basket"))
    )
    representatives = baskets.join(
        hide_partitioning(baskets.groupBy("basket").agg(F.min("id").alias("twin"))),
        "basket",
    ).drop("basket")
    return materialize(
        product_counts.join(representatives, "id", "left").withColumn(
            "twin", F.coalesce("twin", "id")
        )
    )


def _build_inverted_index(member_products: DataFrame) -> DataFrame:
    """Return ``product_id, cluster_id, weight, rank, group_rows``, with weights L2-normalized per cluster."""
    rater_counts = materialize(
        member_products.groupBy("cluster_id", "product_id").count()
    )
    norms = hide_partitioning(
        rater_counts.groupBy("cluster_id").agg(
            F.expr("sqrt(sum(double(count) * count)) AS length")
        )
    )
    weights = rater_counts.join(norms, "cluster_id").selectExpr(
        "product_id", "cluster_id", "count / length AS weight"
    )
    return materialize(
        with_group_rank(weights, "product_id", [F.desc("weight"), "cluster_id"])
    )


def _compute_assignments(baskets: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the best ``id, cluster_id, fit`` for each user who shares a product with a cluster.

    ``baskets`` has the columns ``id, product_id, products``.
    """
    is_long = F.col("group_rows") > HOT_GROUP_ROWS.of(postings.sparkSession)
    baskets, metrics = materialize_measuring(
        salted_join(
            baskets,
            postings.filter("rank = 1").select("product_id", "group_rows"),
            "product_id",
        ),
        short_rows=F.zeroifnull(F.sum(F.when(~is_long, F.col("group_rows")))),
        long_lists=F.count_if(is_long),
    )
    num_rows = metrics["short_rows"]
    hot_baskets = baskets.filter(is_long).drop("group_rows")
    candidates = salted_join(
        baskets.filter(~is_long),
        postings.filter(~is_long).drop("group_rows"),
        "product_id",
    )
    candidates = (
        repartition_for_fanout(candidates, num_rows, "id")
        .groupBy("id", "products", "cluster_id")
        .agg(F.sum("weight").alias("total"))
    )
    if metrics["long_lists"]:
        lookups = candidates.join(hot_baskets.select("id", "product_id"), "id", "left")
        hot_weights = repartition_for_fanout(
            lookups, num_rows, *_PRODUCT_CLUSTER_KEY
        ).join(postings.filter(is_long), _PRODUCT_CLUSTER_KEY, "left")
        candidates = repartition_for_fanout(hot_weights, num_rows, "id").groupBy(
            "id", "products", "cluster_id"
        )
        candidates = candidates.agg(
            F.expr("max(total) + coalesce(sum(weight), 0) AS total")
        )
    scores = candidates.selectExpr("id", "cluster_id", "total / sqrt(products) AS fit")
    sort_order = [round_score("fit", _FIT_DECIMALS).desc(), "cluster_id", F.desc("fit")]
    if metrics["long_lists"]:
        scores = top_per_group(scores, ["id"], sort_order, 1).drop("rank")
        scores = scores.unionByName(
            _best_clusters_by_profile(
                hot_baskets, materialize(postings.filter(is_long))
            )
        )
    return materialize(top_per_group(scores, ["id"], sort_order, 1).drop("rank"))


def _best_clusters_by_profile(baskets: DataFrame, postings: DataFrame) -> DataFrame:
    """Run :func:`_best_clusters` once per distinct basket and product count, then join the results back to users."""
    product_counts = baskets.select("id", "products").distinct()
    user_profiles = (
        _find_representative_users(baskets.selectExpr("id AS user_id", "product_id"))
        .drop("products")
        .join(product_counts, "id")
    )
    user_profiles = materialize(
        user_profiles.selectExpr("id", "(twin, products) AS profile")
    )
    profiles = (
        user_profiles.select("profile")
        .distinct()
        .selectExpr("profile", "profile.twin AS id")
    )
    profile_baskets = baskets.join(profiles, "id").selectExpr(
        "profile AS id", "product_id", "profile.products"
    )
    best_matches = _best_clusters(
        materialize(profile_baskets), postings
    ).withColumnRenamed("id", "profile")
    return salted_join(user_profiles, best_matches, "profile").drop("profile")


def _best_clusters(baskets: DataFrame, postings: DataFrame) -> DataFrame:
    results = []
    depth = _INITIAL_DEPTH
    hot_keys = HotKeys(baskets, "product_id")
    while not results or row_count(baskets):
        is_long = F.col("group_rows") > max(
            depth, HOT_GROUP_ROWS.of(postings.sparkSession)
        )
        top_postings = postings.filter(~is_long | (F.col("rank") <= depth))
        candidates = hot_keys.join(baskets, top_postings, "product_id").groupBy(
            "id", "products", "cluster_id"
        )
        candidates = candidates.agg(
            F.sum(F.when(is_long, 0.0).otherwise(F.col("weight"))).alias("from_short")
        )
        next_weights = hot_keys.join(
            baskets,
            postings.filter(is_long & (F.col("rank") == depth + 1)),
            "product_id",
        )
        next_weights = materialize(
            next_weights.selectExpr("id", "product_id", "weight AS next_weight")
        )
        scores = (
            candidates.join(next_weights, "id", "left")
            .join(postings.filter(is_long), _PRODUCT_CLUSTER_KEY, "left")
            .groupBy("id", "products", "cluster_id", "from_short")
            .agg(
                F.expr("coalesce(sum(weight), 0) AS from_long"),
                F.sum("next_weight").alias("unseen"),
            )
            .selectExpr(
                "*",
                "(from_short + from_long) / sqrt(products) AS fit",
                "unseen / sqrt(products) AS bound",
            )
        )
        fit, upper_bound = (
            round_score(name, _FIT_DECIMALS) for name in ("fit", "bound")
        )
        best_matches = materialize(
            top_per_group(scores, ["id"], [fit.desc(), "cluster_id"], 1)
        )
        is_final = F.isnull("bound") | (fit > upper_bound)
        results.append(best_matches.filter(is_final).select("id", "cluster_id", "fit"))
        baskets = materialize(
            baskets.join(best_matches.filter(~is_final), "id", "left_semi")
        )
        depth = depth * _DEPTH_GROWTH_FACTOR
    return union_all(results)
