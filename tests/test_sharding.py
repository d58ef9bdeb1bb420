"""Test that balanced sharding respects shard capacity and keeps the edge cut small."""

import math
from collections import Counter
from cograph.queries import communities, corating
from tests import brute_force
from tests.support import collect_rows


def test_sample_graph_edge_cut_is_at_most_half_of_greedy_baseline(spark, small_dir):
    adjacency = brute_force.build_adjacency(
        collect_rows(
            corating.pair_overlap(spark, small_dir).filter("shared >= 3").drop("shared")
        )
    )
    actual = sorted(collect_rows(communities.balanced_shards(spark, small_dir)))
    shards = {row[0]: row[1] for row in actual}
    capacity = math.ceil(105 * len(adjacency) / 1600)
    external_degrees = {
        user: sum(shards[neighbor] != shards[user] for neighbor in adjacency[user])
        for user in adjacency
    }
    assert actual == [
        (user, shards[user], len(adjacency[user]), external_degrees[user])
        for user in sorted(adjacency)
    ]
    assert (
        set(shards.values()) <= set(range(16))
        and max(Counter(shards.values()).values()) <= capacity
    )

    greedy_shards, shard_sizes = {}, Counter()
    for user in sorted(adjacency):
        neighbor_counts = Counter(
            greedy_shards[neighbor]
            for neighbor in adjacency[user]
            if neighbor in greedy_shards
        )
        greedy_shards[user] = min(
            (-neighbor_counts[shard], shard_sizes[shard], shard)
            for shard in range(16)
            if shard_sizes[shard] < capacity
        )[-1]
        shard_sizes[greedy_shards[user]] += 1
    greedy_cut_arcs = sum(
        greedy_shards[user] != greedy_shards[neighbor]
        for user in adjacency
        for neighbor in adjacency[user]
    )
    assert 2 * sum(external_degrees.values()) <= greedy_cut_arcs
