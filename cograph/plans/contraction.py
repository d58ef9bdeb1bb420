"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Every vertex merges into the neighbour with the smallest hash. Each iteration removes a constant fraction
of the vertices regardless of graph diameter, and uses only partial aggregation and lookup joins, so neither
a hub vertex nor a giant component is collected into a single task.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import arcs
from cograph.kernels.forests import stars, summarize
from cograph.plans.salting import hot_key_threshold, with_salted_ends
from cograph.plans.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_measuring,
    row_count,
)
from cograph.plans.shapes import semi_join, with_ends
from cograph.settings import MAX_TASK_EDGES


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``id, cluster_id`` for every ``src, dst`` endpoint, labelled with the smallest id in its component.

    Edges may be duplicates, point in either direction or be self-loops. Ids are integers or structs of
    integers; struct ids let one call label many graphs at once.
    """
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _label_by_contraction(materialize(edges))
    )


def label_components_excluding(edges: DataFrame, cut: DataFrame) -> DataFrame:
    """Return ``id, cluster_id`` for every endpoint of ``edges`` after removing the edges in ``cut``."""
    cut = materialize(cut)
    remaining_edges = edges.join(cut, ["src", "dst"], "left_anti").select("src", "dst")
    return component_labels(remaining_edges.union(arcs(cut).select("id", "id")))


def update_labels_after_cut(
    labels: DataFrame, edges: DataFrame, cut: DataFrame
) -> DataFrame:
    """Update ``labels`` after removing ``cut`` from ``edges``, both of which have columns ``cluster_id, src, dst``.

    Only components that lose an edge are recomputed.
    """
    cut = materialize(cut)
    new_labels = label_components_excluding(
        semi_join(edges, cut.select("cluster_id")), cut
    ).toDF("id", "fresh")
    return labels.join(new_labels, "id", "left").selectExpr(
        "id", "coalesce(fresh, cluster_id) AS cluster_id"
    )


def merge_summaries(
    df: DataFrame, columns: list[str], summary_fn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Summarise each partition of ``df``, then merge the summaries. ``df`` must fit in a single task."""
    if row_count(df) > MAX_TASK_EDGES.of(df.sparkSession):
        raise ValueError(f"the remainder is above {MAX_TASK_EDGES.key}")
    rows = df.select(*columns)
    summarize_partition = partial(summarize, summary_fn)
    if len(df.inputFiles()) > 1:
        rows = rows.mapInArrow(summarize_partition, rows.schema).repartition(1)
    return rows.coalesce(1).mapInArrow(summarize_partition, rows.schema)


def _label_by_contraction(links: DataFrame) -> DataFrame:
    """Contract the graph until its edges fit in one task, then propagate labels back to the original vertices."""
    leader_tables = []
    while row_count(links) > MAX_TASK_EDGES.of(links.sparkSession):
        leaders, metrics = materialize_measuring(
            _select_leaders(links, seed=len(leader_tables)), degree=F.max("degree")
        )
        leader_tables.append(leaders.drop("degree"))
        has_hub = metrics["degree"] > hot_key_threshold(
            links.sparkSession, 2 * row_count(links)
        )
        links = materialize(
            (with_salted_ends if has_hub else with_ends)(links, leader_tables[-1])
            .filter("src_leader <> dst_leader")
            .selectExpr(
                "least(src_leader, dst_leader) AS src",
                "greatest(src_leader, dst_leader) AS dst",
            )
            .distinct()
        )
    labels = merge_summaries(links, ["src", "dst"], stars).toDF("id", "cluster_id")
    for leaders in reversed(leader_tables):
        labels = leaders.join(labels.toDF("leader", "cluster_id"), "leader", "left")
        labels = labels.selectExpr("id", "coalesce(cluster_id, leader) AS cluster_id")
    return _relabel_by_min_id(materialize(labels)) if leader_tables else labels


def _relabel_by_min_id(labels: DataFrame) -> DataFrame:
    min_ids = materialize(labels.groupBy("cluster_id").agg(F.min("id").alias("name")))
    return labels.join(min_ids, "cluster_id").selectExpr("id", "name AS cluster_id")


def _select_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Return ``id, leader, degree``, where the leader has the smallest hash among a vertex and its neighbours."""
    return (
        arcs(links)
        .groupBy("id")
        .agg(
            F.expr(f"min_by(neighbor, xxhash64({seed}, neighbor)) AS best"),
            F.count("*").alias("degree"),
        )
        .withColumn(
            "leader",
            F.expr(
                f"IF((xxhash64({seed}, best), best) < (xxhash64({seed}, id), id), best, id)"
            ),
        )
        .select("id", "leader", "degree")
    )
