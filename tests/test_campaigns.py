"""Tests for campaign seed selection: parity with sequential greedy, round count, and no pair explosion on hubs."""

import math
import random
from fractions import Fraction

import pytest

from cograph.operators import campaigns
from cograph.operators.campaigns import Neighborhoods, select_campaign_seeds
from cograph.plans.messaging import Fanout
from tests import brute_force
from tests.support import assert_rows_equal, make_df, recording, collect_rows

LINKS_SCHEMA = "src long, dst long"


def make_dirty_links(seed, count):
    rng = random.Random(seed)
    return [
        (rng.choice([None, *range(-3, 50)]), rng.randrange(50)) for _ in range(count)
    ] + [(60, 60)]


@pytest.mark.parametrize(
    "share", [Fraction(1, 10), Fraction(4, 5)], ids=["few", "more than can gain"]
)
def test_zero_slack_matches_sequential_greedy_coverage(spark, share):
    links = make_dirty_links(2, 70)
    id_hashes = dict(collect_rows(spark.range(-3, 50).selectExpr("id", "xxhash64(id)")))
    audiences = brute_force.two_hop_audiences(links)
    greedy_seeds = brute_force.select_greedy_seeds(
        audiences, math.ceil(len(audiences) * share), tie_break=id_hashes.get
    )
    actual = sorted(
        collect_rows(
            select_campaign_seeds(make_df(spark, links, LINKS_SCHEMA), share, slack=0)
        )
    )
    assert actual == brute_force.seed_credits(audiences, [row[0] for row in actual])
    assert len(actual) == len(greedy_seeds) and sum(row[2] for row in actual) == len(
        set().union(*map(audiences.get, greedy_seeds))
    )


def test_greedy_gains_do_not_double_count_users(spark):
    links = make_dirty_links(4, 160)
    gains = campaigns._greedy_gains(
        Neighborhoods(make_df(spark, links, LINKS_SCHEMA)), wanted=99, slack=0.5
    )
    assert sum(gain for _, gain in collect_rows(gains)) <= len(
        brute_force.two_hop_audiences(links)
    )


def test_reach_is_exact_regardless_of_hot_neighborhoods(spark, any_bounds):
    links = make_dirty_links(3, 130)
    neighborhoods = Neighborhoods(make_df(spark, links, LINKS_SCHEMA))
    assert_rows_equal(
        neighborhoods.reach(neighborhoods.users),
        [
            (user, len(audience))
            for user, audience in brute_force.two_hop_audiences(links).items()
        ],
    )


def test_long_chain_converges_in_few_rounds(spark):
    with recording(Neighborhoods, "estimated_reach") as rounds:
        seeds = select_campaign_seeds(
            spark.range(4999).selectExpr("id + 1 AS src", "id AS dst")
        )
    assert_rows_equal(seeds.drop("id"), [(3, 3)] * 100)
    assert len(rounds) <= 3


def test_mutual_followers_of_two_hubs_do_not_cause_pair_explosion(
    spark, lasting_scratch
):
    links = spark.range(50_000).selectExpr(
        "stack(4, id, -1L, -1L, id, id, -2L, -2L, id) AS (src, dst)"
    )
    with recording(Fanout, "send") as message_dfs:
        seeds = select_campaign_seeds(links)
    assert_rows_equal(
        seeds.groupBy("reach").agg({"credited": "sum"}), [(50_002, 50_002)]
    )
    assert (
        seeds.count() == 1001
        and max(messages.count() for messages in message_dfs) <= 250_002
    )


def test_empty_links_return_no_seeds(spark):
    assert_rows_equal(select_campaign_seeds(make_df(spark, [], LINKS_SCHEMA)), [])
