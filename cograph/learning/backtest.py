"""Backtest recommendations from the co-rating graph against users' later ratings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.operators.holdings import (
    USER_PRODUCT_COLUMNS,
    collect_baskets,
    count_products_per_user,
)
from cograph.operators.projection import MIN_SHARED, build_graph
from cograph.operators.similarity import neighbor_recommendations
from cograph.operators.temporal import filter_timestamped_ratings
from cograph.plans.contraction import component_labels
from cograph.plans.ranking import top_per_group, with_group_rank
from cograph.plans.salting import salted_join
from cograph.plans.scratch import materialize, row_count
from cograph.plans.shapes import semi_join, union_all
from cograph.settings import HOT_GROUP_ROWS


def backtest_recommendations(
    ratings: DataFrame, known_until: datetime, k: int = 10, min_shared: int = MIN_SHARED
) -> DataFrame:
    """Evaluate three top-``k`` recommenders, returning ``method, users, hits, products, recall, mrr``.

    User-product pairs first rated before ``known_until`` form the training set that builds the graph; the rest form
    the test set. Every user with an edge and a test pair is evaluated. The methods rank a user's unrated products by
    their training raters among the user's ``neighbors``, in their ``component``, or overall (``popular``), then by id.
    ``products`` counts the distinct products recommended. ``recall`` and the mean reciprocal rank of the first
    hit are averaged over the evaluated users, and are null if there are none.
    """
    pairs = (
        filter_timestamped_ratings(ratings)
        .groupBy(*USER_PRODUCT_COLUMNS)
        .agg((F.min("rated_at") < known_until).alias("is_known"))
    )
    pairs = materialize(pairs, row_count(ratings))
    train, test = (
        pairs.filter(condition).select(*USER_PRODUCT_COLUMNS)
        for condition in ("is_known", "NOT is_known")
    )
    graph = build_graph(train, min_shared)
    labels = component_labels(graph.edges)
    linked_train = materialize(
        train.join(labels.toDF("user_id", "cluster_id"), "user_id")
    )
    test_users = labels.join(
        count_products_per_user(test).toDF("id", "later"), "id"
    ).join(count_products_per_user(linked_train), "id")
    test_users = materialize(test_users.withColumnRenamed("id", "user_id"))
    is_heavy_user = F.col("products") > HOT_GROUP_ROWS.of(ratings.sparkSession)
    small_baskets = collect_baskets(
        linked_train, test_users.filter(~is_heavy_user).selectExpr("user_id AS id")
    )
    small_baskets = materialize(
        small_baskets.selectExpr(
            "id AS user_id", "cluster_id[0] AS cluster_id", "product_id AS basket"
        )
    )
    heavy_users = materialize(test_users.filter(is_heavy_user))

    def recommend_popular(interactions: DataFrame, group_key: Column) -> DataFrame:
        light, heavy, history, interactions = (
            df.withColumn("cluster_id", group_key)
            for df in (small_baskets, heavy_users, linked_train, interactions)
        )
        light_recs = _group_favourites_for_small_baskets(light, interactions, k)
        if not row_count(heavy_users):
            return light_recs
        history, interactions = semi_join(history, heavy.select("user_id")), semi_join(
            interactions, heavy.select("cluster_id")
        )
        return light_recs.union(
            _group_favourites(heavy, history, interactions, k).select(
                light_recs.columns
            )
        )

    methods = {
        "neighbors": neighbor_recommendations(graph, linked_train, k),
        "component": recommend_popular(linked_train, F.col("cluster_id")),
        "popular": recommend_popular(train, F.lit(0)),
    }
    recs = union_all(
        df.selectExpr(f"{i} AS method", *USER_PRODUCT_COLUMNS, "rank")
        for i, df in enumerate(methods.values())
    )
    recs = materialize(recs.join(test_users.select("user_id", "later"), "user_id"))
    coverage = recs.groupBy("method").agg(
        F.count_distinct("product_id").alias("products")
    )
    hit_metrics = (
        recs.join(test, USER_PRODUCT_COLUMNS)
        .groupBy("method", "user_id", "later")
        .agg(F.count("*").alias("hits"), F.min("rank").alias("rank"))
        .groupBy("method")
        .agg(
            F.sum("hits").alias("hits"),
            F.expr("sum(hits / later) AS recall"),
            F.expr("sum(1 / rank) AS mrr"),
        )
    )
    method_names = ratings.sparkSession.range(1).select(
        F.posexplode(F.lit(list(methods))).alias("method", "name")
    )
    totals = (
        method_names.join(coverage, "method", "left")
        .join(hit_metrics, "method", "left")
        .fillna(0)
    )
    num_users = row_count(test_users)
    mean_exprs = [
        f"try_divide({name}, {num_users}) AS {name}" for name in ("recall", "mrr")
    ]
    return totals.selectExpr(
        "name AS method", f"{num_users}L AS users", "hits", "products", *mean_exprs
    )


def _group_favourites_for_small_baskets(
    users: DataFrame, interactions: DataFrame, k: int
) -> DataFrame:
    """Variant of :func:`_group_favourites` for users with a small ``basket``; joins the top products as one array."""
    max_candidates = HOT_GROUP_ROWS.of(interactions.sparkSession) + k
    counts = interactions.groupBy("cluster_id", "product_id").count()
    top_products = top_per_group(
        counts, ["cluster_id"], [F.desc("count"), "product_id"], max_candidates
    )
    top_products = top_products.groupBy("cluster_id").agg(
        F.expr("sort_array(collect_list((rank, product_id))).product_id AS head")
    )
    unrated_expr = (
        f"posexplode(slice(array_except(head, basket), 1, {k})) AS (place, product_id)"
    )
    top_products = materialize(top_products)
    recs = salted_join(
        users,
        top_products,
        "cluster_id",
        table_rows=max_candidates * row_count(top_products),
    ).selectExpr("user_id", unrated_expr)
    return recs.selectExpr(*USER_PRODUCT_COLUMNS, "place + 1L AS rank")


def _group_favourites(
    users: DataFrame, history: DataFrame, interactions: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unrated products in their ``cluster_id``, joining only ``products + k`` ranks."""
    counts = interactions.groupBy("cluster_id", "product_id").count()
    ranking = materialize(
        with_group_rank(counts, "cluster_id", [F.desc("count"), "product_id"])
    )
    candidates = users.withColumn(
        "place", F.expr(f"explode(sequence(1, products + {k}))")
    )
    rank_lookup = ranking.selectExpr(
        "(cluster_id, rank AS place) AS entry", "product_id"
    )
    candidates = salted_join(
        candidates.selectExpr("user_id", "place", "(cluster_id, place) AS entry"),
        rank_lookup,
        "entry",
    )
    return top_per_group(
        candidates.join(history, USER_PRODUCT_COLUMNS, "left_anti"),
        ["user_id"],
        ["place"],
        k,
    )
