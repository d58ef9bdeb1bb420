"""Operations on *holdings*, the distinct ``user_id, product_id`` pairs in an interactions table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import arcs
from cograph.plans.scratch import materialize, row_count
from cograph.plans.shapes import semi_join, repartition_for_fanout, with_ends
from cograph.settings import HOT_GROUP_ROWS

USER_PRODUCT_COLUMNS = ["user_id", "product_id"]


def filter_valid_interactions(interactions: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``product_id``."""
    return interactions.filter("user_id IS NOT NULL AND product_id IS NOT NULL")


def holdings(interactions: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, product_id`` pairs in which neither value is null."""
    return (
        filter_valid_interactions(interactions).select(*USER_PRODUCT_COLUMNS).distinct()
    )


def count_products_per_user(user_products: DataFrame) -> DataFrame:
    """Return ``id, products``, where ``products`` is the user's row count."""
    return materialize(
        user_products.groupBy(F.col("user_id").alias("id")).agg(
            F.count("*").alias("products")
        )
    )


def collect_baskets(user_products: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per user in ``ids``, with every other column of ``user_products`` collected into an array.

    Each basket is stored in a single row, so these users must have few products.
    """
    columns = [name for name in user_products.columns if name != "user_id"]
    rows = repartition_for_fanout(
        user_products.withColumnRenamed("user_id", "id"), row_count(user_products), "id"
    ).join(ids, "id", "left_semi")
    baskets = rows.groupBy("id").agg(F.collect_list(F.struct(*columns)).alias("basket"))
    return baskets.select(
        "id", *(F.col("basket")[name].alias(name) for name in columns)
    )


def common_products(
    pairs: DataFrame,
    user_products: DataFrame,
    per_pair: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return ``src, dst, product_id`` for each match on product between the ``user_products`` rows of a user pair.

    Each additional column ``x`` of ``user_products`` is returned as ``one_x`` and ``other_x``, for the two users in
    no guaranteed order. Small baskets are joined as single rows and intersected as arrays, so only common products
    are exploded. ``per_pair`` can aggregate each pair's rows, and is applied to each branch before the union.
    """
    pairs = materialize(pairs)
    user_products = materialize(
        semi_join(user_products, arcs(pairs).selectExpr("id AS user_id"))
    )
    counts = count_products_per_user(user_products)
    small_baskets = collect_baskets(
        user_products,
        counts.filter(
            F.col("products") <= HOT_GROUP_ROWS.of(user_products.sparkSession)
        ),
    )
    # Unlike a join, array_intersect deduplicates and matches nulls, so exclude baskets with duplicates or nulls.
    small_baskets = materialize(
        small_baskets.filter(
            "size(array_distinct(array_compact(product_id))) = size(product_id)"
        )
    )
    matches = per_pair(_intersect_baskets(pairs, small_baskets))
    if row_count(small_baskets) == row_count(counts):
        return matches
    fallback_users = materialize(counts.join(small_baskets, "id", "left_anti"))
    fallback_pairs = with_ends(
        pairs.select("src", "dst"), fallback_users, "left"
    ).filter("coalesce(src_products, dst_products) > 0")
    fallback_pairs = materialize(fallback_pairs.select("src", "dst"))
    user_products = materialize(
        semi_join(user_products, arcs(fallback_pairs).selectExpr("id AS user_id"))
    )
    return matches.unionByName(per_pair(_looked_up(fallback_pairs, user_products)))


def _intersect_baskets(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Compute :func:`common_products` for pairs with both users in ``baskets`` (see :func:`collect_baskets`)."""
    payload = [
        F.get(
            f"{end}_{name}",
            F.expr(f"int(array_position({end}_product_id, product_id)) - 1"),
        ).alias(f"{side}_{name}")
        for side, end in (("one", "src"), ("other", "dst"))
        for name in baskets.columns
        if name not in ("id", "product_id")
    ]
    basket_pairs = with_ends(pairs.select("src", "dst"), baskets)
    matches = basket_pairs.withColumn(
        "product_id", F.explode(F.array_intersect("src_product_id", "dst_product_id"))
    )
    return matches.select("product_id", "src", "dst", *payload)


def _looked_up(pairs: DataFrame, user_products: DataFrame) -> DataFrame:
    """Find common products by expanding the user with fewer products and joining against the other user's rows.

    This avoids reading all of a high-volume user's products once per pair.
    """
    oriented_pairs = with_ends(
        pairs, count_products_per_user(user_products)
    ).selectExpr(
        "src",
        "dst",
        "IF(src_products <= dst_products, src, dst) AS one",
        "IF(src_products <= dst_products, dst, src) AS other",
    )

    def rename_for_side(side: str) -> DataFrame:
        payload = {
            name: f"{side}_{name}"
            for name in user_products.columns
            if name not in USER_PRODUCT_COLUMNS
        }
        return user_products.withColumnsRenamed(payload | {"user_id": side})

    probe_rows = repartition_for_fanout(
        oriented_pairs, row_count(pairs), "src", "dst"
    ).join(rename_for_side("one"), "one")
    return probe_rows.join(rename_for_side("other"), ["other", "product_id"]).drop(
        "one", "other"
    )
