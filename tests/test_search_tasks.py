"""Test that block scoring tasks are sized by estimated work, not just by edge count."""

from cograph.operators import centrality
from cograph.plans import split
from tests.support import recording


def test_sparse_block_with_many_roots_is_split_into_small_tasks(spark):
    ring_df = spark.range(60_000).selectExpr(
        "0L AS cluster_id", "id AS src", "(id + 1) % 60000 AS dst"
    )
    with recording(split, "_dealt") as partitioned_dfs:
        centrality._compute_block_scores(split.split_by_cluster_id(ring_df))
    tasks_df = (
        partitioned_dfs[0]
        .selectExpr("spark_partition_id() AS task", "roots / slices AS roots")
        .groupBy("task")
        .sum("roots")
    )
    roots_per_task = [row[1] for row in tasks_df.collect()]
    assert round(sum(roots_per_task)) == 60_000 and max(roots_per_task) < 1000
