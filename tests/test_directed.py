"""Tests for strongly connected components and their tiers."""

from itertools import pairwise

from cograph.operators import directed
from tests import brute_force
from tests.support import LARGE_ID, assert_rows_equal, make_df, recording

LINKS_SCHEMA = "src long, dst long"


def test_components_and_tiers_with_duplicates_self_loops_and_nulls(spark, any_bounds):
    cycles = [
        *pairwise([5, -3, LARGE_ID, 5]),
        *pairwise([10, 11, 12, 13, 10]),
        (11, 10),
        (20, 21),
        (21, 20),
    ]
    cross_links = [
        (5, 10),
        (LARGE_ID, 12),
        (13, 20),
        (5, 21),
        (1, 5),
        (1, 20),
        (21, 30),
        (12, 31),
        (32, 31),
        (33, 1),
        (33, 30),
    ]
    links = [
        *cycles,
        *cross_links,
        (40, 41),
        (41, 40),
        (41, 42),
        (5, 10),
        (7, 7),
        (None, 1),
        (8, None),
    ]
    assert_rows_equal(
        directed.strong_components(make_df(spark, links, LINKS_SCHEMA)),
        brute_force.strongly_connected_components(links),
    )


def test_path_length_and_tier_count_are_unbounded(spark):
    links = spark.range(20_000).selectExpr(
        "stack(2, id + 1, id, -1 - id, -1 - (id + 1) % 20000) AS (src, dst)"
    )
    chain = [(n, n, 1, n) for n in range(20_001)]
    ring = [(-1 - n, -20_000, 20_000, 0) for n in range(20_000)]
    assert_rows_equal(directed.strong_components(links), chain + ring)


def test_iterative_joins_converge_quickly_on_long_ring_and_deep_chain(spark):
    ring = spark.range(200).selectExpr("id AS src", "(id + 1) % 200 AS dst")
    # Every chain vertex also links directly to the sink, so tiers cannot be derived from shortest paths.
    chain = spark.range(200).selectExpr(
        "id + 1 AS src", "explode(array_distinct(array(id, 0L))) AS dst"
    )
    with recording(directed, "materialize_measuring") as iterations:
        assert_rows_equal(
            directed._labels(ring), [(vertex, 0) for vertex in range(200)]
        )
        assert_rows_equal(
            directed._compute_longest_paths(chain),
            [(vertex, vertex) for vertex in range(201)],
        )
    # Advancing one hop per iteration would take 400 iterations.
    assert len(iterations) < 50


def test_no_valid_links_returns_no_rows(spark):
    assert_rows_equal(
        directed.strong_components(make_df(spark, [(1, 1)], LINKS_SCHEMA)), []
    )
