"""Test that a component is replicated only as much as needed to use all cores."""

from cograph.plans import search
from cograph.plans.split import SplitGraph


def test_small_component_of_large_graph_is_not_replicated(spark):
    chain_df = spark.range(2000).selectExpr(
        "0L AS cluster_id", "id AS src", "id + 1 AS dst"
    )
    labels_df = spark.range(2001).selectExpr("id", "0L AS cluster_id")
    small_graph_slices, large_graph_slices = (
        search._build_search_slices(
            SplitGraph(labels_df, chain_df, None, num_edges), None
        )
        for num_edges in (2000, 10**9)
    )
    assert small_graph_slices.count() > 1 == large_graph_slices.count()
