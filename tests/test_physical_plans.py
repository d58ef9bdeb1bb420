"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from cograph.operators.centrality import top_edges
from cograph.operators.overlap import pair_overlap
from cograph.plans.messaging import Fanout
from cograph.plans.pairing import tiled_pairs
from cograph.plans.ranking import top_per_group
from cograph.plans.shapes import semi_join, hide_partitioning
from cograph.queries import corating
from cograph.session import session_settings
from cograph.settings import MAX_TASK_EDGES
from tests.support import make_df, make_interactions_df, make_skewed_pairs


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def executed_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("Initial Plan")[0]

    return get_final_plan


def test_scan_prunes_columns_and_pushes_down_filters(spark, tiny_dir, executed_plan):
    plan = executed_plan(corating.vertices(spark, tiny_dir))
    assert "ReadSchema: struct<user_id:bigint,product_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(product_id)]" in plan


def test_overlap_plan_has_no_cross_join_broadcast_or_python_udf(
    spark, tight_bounds, executed_plan
):
    plan = executed_plan(
        pair_overlap(make_interactions_df(spark, make_skewed_pairs(1)), 2)
    )
    assert not re.search("Cartesian|Broadcast|Python|Arrow|SinglePartition", plan)


def test_tiled_self_join_reuses_exchange(spark, executed_plan):
    df = spark.range(50).selectExpr(
        "id % 3 AS key", "id AS member", "1000 AS group_rows"
    )
    assert "ReusedExchange" in executed_plan(tiled_pairs(df, ["key"], 50))


def test_top_k_limit_is_applied_before_shuffle(spark, executed_plan):
    scores = make_df(
        spark,
        [(1, dst, 1.0) for dst in range(9)],
        "src long, dst long, betweenness double",
    )
    assert "TakeOrderedAndProject" in executed_plan(top_edges(scores, 2))
    assert re.search(
        "WindowGroupLimit.*Partial",
        executed_plan(top_per_group(scores, ["src"], ["dst"], 2)),
    )


def test_aqe_splits_skewed_key_in_semi_join_and_aggregate_join(spark, executed_plan):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(
            semi_join(df, df.select("key")).agg(F.max("value"))
        )
        joined_df = df.join(hide_partitioning(df.groupBy("key").count()), "key")
        assert "skew=true" in executed_plan(
            joined_df.agg(F.max("value"), F.max("count"))
        )


@pytest.mark.parametrize(
    "tail", ["id % 500", "IF(id % 3 = 0, 0, id % 500)"], ids=["even", "with a hub"]
)
def test_large_edge_table_is_bucketed_and_not_reshuffled_on_send(
    spark, executed_plan, tail
):
    with session_settings(spark, {MAX_TASK_EDGES.key: 1000}):
        messages = Fanout(
            spark.range(3000).selectExpr("id AS neighbor", f"{tail} AS id")
        ).send(spark.range(0, 500, 2))
    plan = executed_plan(messages)
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1
