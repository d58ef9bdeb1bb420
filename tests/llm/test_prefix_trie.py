"""Tests for the conversation prefix trie against a brute-force prefix enumeration. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from cograph.llm import prefix_trie as tries
from cograph.llm.prefix_trie import build_prefix_trie
from cograph.llm.queries import SCHEMAS
from tests.llm import brute_force
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal, make_df, recording, collect_rows

GREETING = [("user", "hello"), ("assistant", "grüß dich")]


def make_branching_chats(count):
    """Generate chats from few distinct turns so that prefixes are shared at every depth; a third are duplicates."""
    rng = random.Random(count)
    turns = [*GREETING, ("user", "")]
    return {
        n * 7 - 90: rng.choices(turns, k=rng.randrange(7)) if n % 3 else GREETING
        for n in range(count)
    }


def build_trie(spark, chats, **options):
    rows = [
        (conv_id, 10 * index, *turn)
        for conv_id, turns in chats.items()
        for index, turn in enumerate(turns)
    ]
    ids_df = make_df(spark, [(conv_id,) for conv_id in chats], "conv_id long")
    return build_prefix_trie(
        make_df(spark, rows[::-1], SCHEMAS["conversations"]), ids_df, **options
    )


def assert_trie(trie, chats):
    assert_rows_equal(
        trie.with_ending_digests().drop("node_id", "parent_id"),
        brute_force.trie_nodes(chats),
    )


@pytest.mark.parametrize(("count", "shards"), [(300, 1), (300, 2), (300, 19), (14, 50)])
def test_nodes_are_independent_of_shard_count(spark, count, shards):
    chats = make_branching_chats(count)
    assert_trie(build_trie(spark, chats, shards=shards), chats)


def test_truncated_splitters_produce_same_nodes(spark, monkeypatch):
    monkeypatch.setattr(tries, "_MOST_SKELETON_NODES", 24)
    chats = make_branching_chats(200)
    assert_trie(build_trie(spark, chats, shards=12), chats)


@pytest.mark.parametrize(("band", "shards"), [(1, 5), (2, 19), (3, 1)])
def test_nodes_are_independent_of_band_size(spark, monkeypatch, band, shards):
    monkeypatch.setattr(tries, "_TURNS_PER_BAND", band)
    chats = make_branching_chats(200)
    trie = build_trie(spark, chats, shards=shards)
    assert_trie(trie, chats)
    nodes = {node.node_id: node for node in trie.nodes.collect()}
    edges = [(node, nodes[node.parent_id]) for node in nodes.values() if node.depth]
    assert all(
        (node.parent_conv_id, node.depth - 1) == (parent.conv_id, parent.depth)
        for node, parent in edges
    )


def test_skewed_conversation_is_split_across_shards(spark):
    columns = (
        "IF(id < 30000, 0, id div 10) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "'ab' AS text",
    )
    with recording(tries, "_splitters") as splitters:
        nodes_df = build_prefix_trie(
            spark.range(90_000).selectExpr(*columns), shards=12
        ).nodes
    assert sum(not path.startswith(tries._ROOT_ID) for path, _ in splitters[-1]) >= 1
    agg_exprs = (
        "count(DISTINCT depth)",
        "count(*)",
        "sum(n_children)",
        "sum(n_leaves)",
        "max(saved_tokens)",
    )
    assert_rows_equal(
        nodes_df.selectExpr(*agg_exprs),
        [(30_001, 30_001, 30_000, 30_001, 6000 * 10 * 2)],
    )


def test_duplicate_conversations_are_distributed_across_shards(spark):
    trie = build_trie(spark, dict.fromkeys(range(2000), GREETING), shards=10)
    id_chunks = sorted(ids for _, ids in collect_rows(trie.endings))
    assert sum(id_chunks, []) == list(range(2000)) and max(map(len, id_chunks)) < 500


def test_parent_links_and_custom_cost_expression(spark):
    trie = build_trie(
        spark,
        {1: GREETING, 2: GREETING, 3: GREETING[:1]},
        cost=F.size(F.split("text", " ")),
    )
    root, child, leaf = sorted(
        collect_rows(trie.nodes.select("depth", "node_id", "parent_id", "saved_tokens"))
    )
    assert [node[2:] for node in (root, child, leaf)] == [
        (None, 4),
        (root[1], 4),
        (child[1], 2),
    ]


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 5, "ab", "c"),
        (1, None, None, None),
        (2, -1, "", ""),
        (2, 0, "a", "bc"),
        (None, 0, "user", "lost"),
    ]
    rows += [(3, 0, "user", long_text)] * 2 + [
        (2**40, 0, "user", long_text),
        (-4, 0, "user", long_text + "!"),
    ]
    rows += [
        (conv_id, turn, "user", "again")
        for conv_id in (7, 8)
        for turn in range(1200 + conv_id)
    ]
    chats = {
        1: [("", ""), ("ab", "c")],
        2: [("", ""), ("a", "bc")],
        3: [("user", long_text)] * 2,
    }
    chats |= {2**40: [("user", long_text)], -4: [("user", long_text + "!")]}
    chats |= {conv_id: [("user", "again")] * (1200 + conv_id) for conv_id in (7, 8)}
    assert_trie(
        build_prefix_trie(
            with_clashing_columns(make_df(spark, rows, SCHEMAS["conversations"]))
        ),
        chats,
    )


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    chats = dict.fromkeys([1, 2], [("user", "a"), ("user", "b")])
    assert_trie(
        build_prefix_trie(make_df(spark, rows, SCHEMAS["conversations"])), chats
    )


@pytest.mark.parametrize("chats", [{}, {5: [], 10: []}])
def test_input_without_turns_produces_at_most_a_root_node(spark, chats):
    assert_trie(build_trie(spark, chats), chats)
