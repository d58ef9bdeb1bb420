"""Tests for scratch tables, ranking, pair generation, message passing and graph splitting."""

import random
from collections import Counter
from itertools import accumulate, combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cograph.kernels.cohesion import cores
from cograph.plans import scratch
from cograph.plans.contraction import component_labels
from cograph.plans.messaging import Fanout, repeat
from cograph.plans.pairing import tiled_pairs
from cograph.plans.ranking import (
    collect_id_lists,
    running_totals,
    top_per_group,
    with_group_rank,
    with_rank,
)
from cograph.plans.search import DEPTH_COUNTS, search
from cograph.plans.split import split_graph
from cograph.session import session_settings
from cograph.settings import MAX_TASK_EDGES
from tests import brute_force
from tests.support import (
    LARGE_ID,
    MIXED_EDGES,
    assert_rows_equal,
    flatten_to_rows,
    make_df,
    make_graph,
    make_random_edges,
    collect_rows,
)

CORES_SCHEMA = "id long, core long"


@pytest.fixture
def shared(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with session_settings(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            yield tmp_path


@pytest.fixture
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


def test_scratch_tables_use_configured_checkpoint_dir(spark, shared):
    table, metrics = scratch.materialize_measuring(spark.range(10), total=F.sum("id"))
    assert all(str(shared) in path for path in table.inputFiles())
    assert (scratch.row_count(table), metrics) == (10, {"total": 45})
    assert scratch.materialize(table) is table


def test_compresses_only_tables_expected_to_be_large(spark):
    small_df, large_df = (
        scratch.materialize(spark.range(5), expected_rows=num_rows)
        for num_rows in (10**6, 10**9)
    )
    assert not any("zstd" in path for path in small_df.inputFiles()) and all(
        "zstd" in path for path in large_df.inputFiles()
    )
    assert scratch.row_count(large_df) == large_df.count() == 5


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_cleans_up_only_its_own_tables(spark, shared):
    (shared / "not-ours.txt").write_text("keep")
    outer_df = scratch.materialize(spark.range(3))
    paths_before = set(shared.rglob("*"))
    with pytest.raises(ZeroDivisionError), scratch.scratch_scope(spark):
        scratch.materialize(spark.range(4))
        assert set(shared.rglob("*")) > paths_before
        raise ZeroDivisionError
    assert set(shared.rglob("*")) == paths_before
    assert outer_df.count() == 3


def test_drop_scratch_tables_rejects_external_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "table"))
    external_df = spark.read.parquet(str(tmp_path / "table"))
    with pytest.raises(KeyError):
        scratch.drop_scratch_tables(external_df)
    assert external_df.count() == 3


def test_max_task_edges_must_be_positive(spark):
    with session_settings(spark, {MAX_TASK_EDGES.key: 0}), pytest.raises(
        ValueError, match=MAX_TASK_EDGES.key
    ):
        MAX_TASK_EDGES.of(spark)


def test_ranks_are_consecutive_across_partitions(spark, many_partitions):
    values = random.Random(0).sample(range(-500, 500), 300)
    df = make_df(
        spark,
        [(0 if value % 3 else value % 4, value) for value in values],
        "key long, value long",
    )
    assert_rows_equal(
        with_rank(df, [F.desc("value")]).drop("key"),
        enumerate(sorted(values, reverse=True), 1),
    )

    values_by_key = brute_force.group_by_label(
        {value: key for key, value in collect_rows(df)}
    )
    expected = [
        (value, rank, len(group))
        for group in values_by_key.values()
        for rank, value in enumerate(group, 1)
    ]
    assert_rows_equal(
        with_group_rank(df, "key", ["value"]).select("value", "rank", "group_rows"),
        expected,
    )
    assert_rows_equal(
        top_per_group(df, ["key"], ["value"], 2).drop("key"),
        [row[:2] for row in expected if row[1] <= 2],
    )


def test_running_totals_accumulate_across_position_ranges(
    spark, many_partitions, any_bounds
):
    positions_by_key = {0: range(100), 1: [3, 50, 99]}
    df = make_df(
        spark,
        [
            (key, pos, pos - 7)
            for key, positions in positions_by_key.items()
            for pos in positions
        ],
        "key int, at long, n long",
    )
    expected = [
        (key, *pair)
        for key, positions in positions_by_key.items()
        for pair in zip(positions, accumulate(pos - 7 for pos in positions))
    ]
    assert_rows_equal(running_totals(df, ["key"], "at", 99, ["n"]), expected)


def test_id_lists_are_sorted_numerically_across_id_ranges(spark):
    ids = [LARGE_ID, 65_536, 65_535, 10, 9, 9, -1, -70_000]
    df = make_df(spark, [(1, member) for member in ids], "key long, member long")
    assert_rows_equal(
        collect_id_lists(df, "key", "member"),
        [(1, f"-70000,-1,9,10,65535,65536,{LARGE_ID}", 7)],
    )


def test_hot_key_pairs_are_unique_and_spread_across_partitions(spark, tight_bounds):
    group_sizes = {1: 120, 2: 2, 3: 1}
    members = [
        (key, member, size)
        for key, size in group_sizes.items()
        for member in range(size)
    ]
    pairs_df = tiled_pairs(
        make_df(spark, members, "key long, member long, group_rows long"),
        ["key"],
        400_000,
    )
    assert_rows_equal(
        pairs_df,
        [
            (key, *pair)
            for key, size in group_sizes.items()
            for pair in combinations(range(size), 2)
        ],
    )
    partition_sizes = Counter(collect_rows(pairs_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_fanout_sends_one_message_per_hub_neighbor(spark, any_bounds):
    arcs = [(0, leaf) for leaf in range(1, 30)] + [(1, 2)]
    messages_df = Fanout(make_df(spark, arcs, "id long, neighbor long")).send(
        spark.range(3).selectExpr("id", "id + 7 AS value")
    )
    assert_rows_equal(
        messages_df.select("neighbor", "value"),
        [(neighbor, vertex + 7) for vertex, neighbor in arcs],
    )


def test_repeat_is_correct_across_lineage_truncation(spark):
    assert_rows_equal(
        repeat(lambda df: df.selectExpr("id * 2 AS id"), spark.range(1, 3), 16),
        [(2**16,), (2**17,)],
    )


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(5, 5), (2, 1), (1, 2)],
        MIXED_EDGES,
        [(i, i + 1) for i in range(120)],
        make_random_edges(1, 80, 70),
    ],
    ids=["empty", "loops and repeats", "mixed", "long chain", "sparse"],
)
def test_component_labels(spark, any_bounds, edges):
    assert_rows_equal(
        component_labels(make_graph(spark, edges).edges),
        flatten_to_rows(brute_force.connected_components(edges)),
    )


def test_struct_ids_label_each_graph_independently(spark, any_bounds):
    layers = {1: MIXED_EDGES, 2: MIXED_EDGES[::2]}
    edges_df = make_df(
        spark,
        [(t, *edge) for t, edges in layers.items() for edge in edges],
        "t int, a long, b long",
    )
    labels_df = component_labels(
        edges_df.selectExpr("struct(t, a AS id) AS src", "struct(t, b AS id) AS dst")
    )
    expected = [
        (t, *row)
        for t, edges in layers.items()
        for row in flatten_to_rows(brute_force.connected_components(edges))
    ]
    assert_rows_equal(
        labels_df.selectExpr("id.t", "id.id", "cluster_id.id AS label"), expected
    )


def test_split_graph_separates_components_by_edge_limit(spark, tight_bounds):
    split = split_graph(make_graph(spark, MIXED_EDGES).edges)
    assert_rows_equal(split.bounded.groupBy("cluster_id").count(), [(20, 5), (30, 1)])
    assert_rows_equal(split.large.groupBy("cluster_id").count(), [(-7, 15)])


def test_bounded_component_partitioning_is_independent_of_edge_order(spark):
    edges = make_random_edges(2, 200, 90)
    results = [
        split_graph(make_graph(spark, rows).edges).solve_bounded(cores, CORES_SCHEMA)
        for rows in (edges, edges[::-1])
    ]
    forward_df, reversed_df = (
        df.select("id", F.spark_partition_id()) for df in results
    )
    assert_rows_equal(forward_df, collect_rows(reversed_df))


def test_search_roots_of_one_component_are_balanced_across_partitions(spark):
    counts_df = search(
        split_graph(make_graph(spark, make_random_edges(3, 1200, 8000)).edges),
        DEPTH_COUNTS,
    )
    partition_sizes = Counter(
        collect_rows(counts_df.filter("depth = 1").select(F.spark_partition_id()))
    )
    assert partition_sizes.total() == 1200 and len(partition_sizes) >= min(
        spark.sparkContext.defaultParallelism, 8
    )
    assert max(partition_sizes.values()) <= 2.1 * min(partition_sizes.values())
