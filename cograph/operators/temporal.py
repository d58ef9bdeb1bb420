"""Temporal analysis of user clusters. Input ratings have the columns ``user_id, product_id, rated_at``."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cograph.functions.times import (
    to_microseconds,
    month_start,
    time_bucket,
    utc_month_index,
)
from cograph.operators.components import cluster_members, cluster_sizes
from cograph.operators.holdings import (
    USER_PRODUCT_COLUMNS,
    common_products,
    filter_valid_interactions,
)
from cograph.operators.overlap_index import build_overlap_index, with_popularity
from cograph.operators.projection import MIN_SHARED, build_graph
from cograph.plans.contraction import component_labels
from cograph.plans.ranking import top_per_group
from cograph.plans.scratch import materialize, materialize_measuring, row_count

# Maximum time between two ratings of a product for them to count as lockstep.
DEFAULT_LOCKSTEP_WINDOW = timedelta(hours=24)


def filter_timestamped_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings with a non-null user, product and timestamp."""
    return filter_valid_interactions(ratings).filter("rated_at IS NOT NULL")


def cluster_evolution(
    ratings: DataFrame, since: datetime, min_shared: int = MIN_SHARED
) -> DataFrame:
    """Return ``cluster_id, size, predecessors, newcomers, status``, showing how each component changed after ``since``.

    The earlier graph uses only the ratings before ``since``; the later graph uses all ratings, including those with a
    null timestamp. Edges are only ever added, so each earlier component is contained in one later component. The
    status is ``born`` with no predecessor, ``merged`` with several, and otherwise ``grown`` or ``same``.
    """
    earlier_labels = component_labels(
        build_graph(ratings.filter(F.col("rated_at") < since), min_shared).edges
    )
    status_expr = """CASE WHEN predecessors = 0 THEN 'born' WHEN predecessors > 1 THEN 'merged'
                     WHEN newcomers > 0 THEN 'grown' ELSE 'same' END"""
    return (
        component_labels(build_graph(ratings, min_shared).edges)
        .join(earlier_labels.toDF("id", "earlier"), "id", "left")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("size"),
            F.expr("count_if(id = earlier) AS predecessors"),
            F.expr("count_if(earlier IS NULL) AS newcomers"),
        )
        .withColumn("status", F.expr(status_expr))
    )


def lockstep_pairs(
    ratings: DataFrame,
    min_shared: int = MIN_SHARED,
    within: timedelta = DEFAULT_LOCKSTEP_WINDOW,
) -> DataFrame:
    """Return ``src < dst, shared`` for user pairs who rated at least ``min_shared`` products at most ``within`` apart.

    Timestamps are bucketed by that interval, so matching ratings fall in the same or adjacent buckets, and
    only a user's first and last rating of a product in each bucket are needed.
    """
    rating_spans = materialize(
        filter_timestamped_ratings(ratings)
        .groupBy(*USER_PRODUCT_COLUMNS, time_bucket("rated_at", within).alias("slot"))
        .agg(
            F.expr("min(unix_micros(rated_at)) AS first"),
            F.expr("max(unix_micros(rated_at)) AS last"),
        )
    )
    index = build_overlap_index(with_popularity(rating_spans), min_shared)
    probes = (
        index.probes()
        .join(rating_spans, USER_PRODUCT_COLUMNS)
        .withColumn("slot", F.expr("explode(array(slot, slot + 1))"))
    )
    candidates = index.tiled_candidates(
        probes, row_count(rating_spans), also_on=["slot"]
    )
    pairs = candidates.selectExpr(
        "least(user_id, other_id) AS src", "greatest(user_id, other_id) AS dst"
    )
    return (
        common_products(pairs, rating_spans.drop("slot"))
        .filter(
            f"greatest(one_first - other_last, other_first - one_last) <= {to_microseconds(within)}"
        )
        .groupBy("src", "dst")
        .agg(F.count_distinct("product_id").alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )


def lockstep_rings(
    ratings: DataFrame,
    min_shared: int = MIN_SHARED,
    within: timedelta = DEFAULT_LOCKSTEP_WINDOW,
    min_size: int = 3,
) -> DataFrame:
    """Return ``ring, size, edges, members`` for connected groups of accounts that rate the same products in lockstep."""
    edges = materialize(lockstep_pairs(ratings, min_shared, within))
    labels = component_labels(edges)
    edge_counts = (
        edges.join(labels.toDF("src", "cluster_id"), "src")
        .groupBy("cluster_id")
        .count()
    )
    rings = (
        cluster_members(labels)
        .filter(F.col("size") >= min_size)
        .join(edge_counts, "cluster_id")
    )
    return rings.selectExpr("cluster_id AS ring", "size", "count AS edges", "members")


def window_clusters(
    ratings: DataFrame, months: int = 6, min_shared: int = MIN_SHARED
) -> DataFrame:
    """Return ``month, id, cluster_id`` for the connected components in each sliding window of UTC months.

    ``month`` is the first day of the window's last month. Every edge in a window is also an edge of the all-time
    graph, so all windows share one overlap join and one connected-components pass.
    """
    monthly_ratings = filter_timestamped_ratings(ratings).withColumn(
        "month", utc_month_index("rated_at")
    )
    # Almost every user-product pair has a single month, and a scalar is much cheaper than an array.
    rating_months = monthly_ratings.groupBy(*USER_PRODUCT_COLUMNS).agg(
        F.collect_set("month").alias("months")
    )
    rating_months = rating_months.selectExpr(
        *USER_PRODUCT_COLUMNS,
        "array_max(months) AS month",
        "IF(size(months) > 1, months, NULL) AS months",
    )
    user_products, metrics = materialize_measuring(
        rating_months, row_count(ratings), month=F.max("month")
    )

    def build_window_edges(shared_products: DataFrame) -> DataFrame:
        left_windows, right_windows = (
            f"""coalesce(flatten(transform({side}_months, month -> sequence(month, month + {months - 1}))),
                         sequence({side}_month, {side}_month + {months - 1}))"""
            for side in ("one", "other")
        )
        return (
            shared_products.selectExpr(
                "src",
                "dst",
                f"explode(array_intersect({left_windows}, {right_windows})) AS month",
            )
            .filter(F.col("month") <= F.lit(metrics["month"]))
            .groupBy("month", "src", "dst")
            .count()
            .filter(F.col("count") >= min_shared)
            .selectExpr(
                "struct(month, src AS id) AS src", "struct(month, dst AS id) AS dst"
            )
        )

    labels = component_labels(
        common_products(
            build_graph(user_products, min_shared).edges,
            user_products,
            build_window_edges,
        )
    )
    return labels.select(month_start("id.month"), "id.id", "cluster_id.id").toDF(
        "month", "id", "cluster_id"
    )


def cluster_lineage(memberships: DataFrame) -> DataFrame:
    """Assign stable lineage ids to the monthly clusters ``month, id, cluster_id``.

    Returns ``month, cluster_id, lineage, event, predecessors, size``. An earlier cluster is a predecessor
    if the members who moved directly from it make up at least half of the smaller of the two clusters, even
    after months in no cluster. A cluster's primary predecessor is the one that contributed the most members.
    Among clusters with the same primary predecessor, the earliest (then the one with the largest overlap)
    inherits the ``lineage``, formatted as ``<first month>/<first cluster id>``. The ``event`` is

    - ``born`` without predecessors, or ``split`` if another cluster inherited the lineage; both start a new one;
    - ``merged`` with several predecessors, ``returned`` after a gap, and otherwise ``continued``.
    """
    members = materialize(
        memberships.selectExpr("id", "struct(month, cluster_id AS id) AS cluster_id")
    )
    sizes = cluster_sizes(members)
    # Each user has at most one row per month, which bounds the window partition size.
    previous_cluster = F.lag("cluster_id").over(
        Window.partitionBy("id").orderBy("cluster_id")
    )
    primary_predecessors = materialize(
        members.withColumn("earlier", previous_cluster)
        .groupBy("cluster_id", "earlier")
        .agg(F.count("*").alias("moved"))
        .join(sizes, "cluster_id")
        .join(sizes.toDF("earlier", "earlier_size"), "earlier")
        .filter("2 * moved >= least(size, earlier_size)")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("predecessors"), F.expr("max((moved, earlier)) AS main")
        )
        .select("cluster_id", "predecessors", "main.*")
    )
    successors = top_per_group(
        primary_predecessors,
        ["earlier"],
        ["cluster_id.month", F.desc("moved"), "cluster_id"],
        1,
    )
    lineage_roots = component_labels(
        successors.selectExpr("earlier AS src", "cluster_id AS dst")
    ).toDF("cluster_id", "founder")
    event_expr = """CASE WHEN earlier IS NULL THEN 'born' WHEN founder = cluster_id THEN 'split'
                    WHEN predecessors > 1 THEN 'merged'
                    WHEN add_months(earlier.month, 1) < cluster_id.month THEN 'returned' ELSE 'continued' END"""
    return (
        sizes.join(primary_predecessors, "cluster_id", "left")
        .join(lineage_roots, "cluster_id", "left")
        .withColumn("founder", F.coalesce("founder", "cluster_id"))
        .selectExpr(
            "cluster_id.month",
            "cluster_id.id AS cluster_id",
            "concat(date_format(founder.month, 'yyyy-MM'), '/', founder.id) AS lineage",
            f"{event_expr} AS event",
            "coalesce(predecessors, 0) AS predecessors",
            "size",
        )
    )
