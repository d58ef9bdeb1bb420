"""Test that salting spreads hot keys (hubs, popular products) across tasks with auto-broadcast and AQE disabled."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cograph.operators import influence
from cograph.plans import contraction, scratch
from cograph.plans.salting import HotKeys, salted_join, with_salted_ends
from cograph.session import session_settings
from cograph.settings import MAX_BROADCAST_ROWS, MAX_TASK_EDGES
from tests.support import assert_rows_equal, at, recording, collect_rows


@pytest.fixture(autouse=True)
def no_help_from_spark(spark):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        yield


def test_hub_edges_are_spread_across_partitions(spark):
    edges_df = spark.range(1, 9001, numPartitions=16).selectExpr(
        "id AS src", "IF(id % 3 = 0, 0, id - 1) AS dst"
    )
    joined_df = with_salted_ends(
        edges_df, spark.range(9001).selectExpr("id", "-id AS mark")
    )
    actual = collect_rows(
        joined_df.select("src", "dst", "src_mark", "dst_mark", F.spark_partition_id())
    )
    assert sorted(row[:4] for row in actual) == [
        (src, dst, -src, -dst) for src, dst in sorted(collect_rows(edges_df))
    ]
    assert max(Counter(row[4] for row in actual if row[1] == 0).values()) < 2000


def test_hot_keys_can_be_reused_to_join_subset_with_multiple_matches(spark):
    skewed_df = spark.range(3000, numPartitions=6).selectExpr("id % 3 AS key", "id")
    lookup_df = spark.range(4).selectExpr("id % 2 AS key", "id AS value")
    joined_df = HotKeys(skewed_df, "key").join(
        skewed_df.filter("id % 2 = 0"), lookup_df, "key", "left"
    )
    assert_rows_equal(
        joined_df,
        [
            (n % 3, n, value)
            for n in range(0, 3000, 2)
            for value in [(0, 2), (1, 3), (None,)][n % 3]
        ],
    )


@pytest.mark.parametrize(("bound", "counts"), [(3, 0), (2, 1)])
def test_hot_keys_are_counted_only_above_broadcast_limit(spark, bound, counts):
    skewed_df = spark.range(900).selectExpr("id % 3 AS key", "id")
    lookup_df = spark.range(3).selectExpr("id AS key", "-id AS x")
    with session_settings(spark, {MAX_BROADCAST_ROWS.key: bound}), recording(
        scratch, "_write"
    ) as scratch_writes:
        assert_rows_equal(
            salted_join(skewed_df, lookup_df, "key", table_rows=3),
            [(n % 3, n, -(n % 3)) for n in range(900)],
        )
    assert len(scratch_writes) == counts


def test_contraction_salts_hub_vertex(spark):
    star_df = spark.range(1, 2001, numPartitions=4).selectExpr("id AS src", "0L AS dst")
    with session_settings(spark, {MAX_TASK_EDGES.key: 1999}), recording(
        contraction, "with_salted_ends"
    ) as salted_joins:
        assert_rows_equal(
            contraction.component_labels(star_df).groupBy("cluster_id").count(),
            [(0, 2001)],
        )
    assert salted_joins


def test_adoption_cascades_handles_all_adoptions_in_one_cascade(spark):
    users_df = spark.range(1000).selectExpr("id", "least(id, 2) AS step")
    rated_at = F.lit(at()) + F.make_dt_interval("step")
    ratings_df = users_df.select(
        F.col("id").alias("user_id"),
        F.expr("5L AS product_id"),
        rated_at.alias("rated_at"),
    )
    links_df = (
        users_df.filter("id > 0")
        .selectExpr("id AS src", "step - 1 AS dst")
        .withColumn("linked_at", F.lit(at()))
    )
    assert_rows_equal(
        influence.adoption_cascades(ratings_df, links_df),
        [(5, 0, 1000, 2, at(), at(2))],
    )
