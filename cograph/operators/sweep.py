"""Compute the modularity of every prefix of an edge ranking, at roughly the cost of a sort.

Removing edges in rank order is the reverse of inserting them from the bottom of the ranking up. Each
insertion is a *step*, whose modularity delta depends only on the clusters of its two endpoints. The sweep
computes these deltas and their cumulative sum, using integer arithmetic so that cuts compare exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import Graph, arcs
from cograph.kernels.merges import merge_history
from cograph.plans.contraction import component_labels
from cograph.plans.ranking import running_totals
from cograph.plans.scratch import materialize, materialize_measuring, row_count
from cograph.plans.shapes import union_all
from cograph.plans.split import pack, run_solver
from cograph.settings import MAX_TASK_EDGES

_MERGE_HISTORY_SCHEMA = (
    "step long, merged long, volume long, other_volume long, enclosed long"
)
_LINK_COLUMNS = ["src", "dst", "src_volume", "dst_volume"]


def modularity_sweep(graph: Graph, ranked_edges: DataFrame) -> DataFrame:
    """Return ``cut, communities, modularity, is_best`` for every cut size from 0 to the number of edges.

    ``ranked_edges`` contains each edge of the graph with its 1-based ``rank``, and optionally its ``cluster_id``.
    The modularity of a cut is defined as in :mod:`cograph.operators.quality`. ``is_best`` marks the row with the
    highest modularity, with ties going to the smallest cut.
    """
    curve, best_cut, num_edges = _compute_modularity_curve(ranked_edges)
    return curve.selectExpr(
        "cut",
        f"{row_count(graph.vertices)} - merged AS communities",
        f"try_divide(double(gain), 4D * {num_edges} * {num_edges}) AS modularity",
        f"cut = {best_cut} AS is_best",
    )


def find_best_cut(ranked_edges: DataFrame) -> int:
    """Return the smallest number of top-ranked edges whose removal maximizes modularity."""
    return _compute_modularity_curve(ranked_edges)[1]


def _compute_modularity_curve(ranked_edges: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the ``cut, merged, gain`` curve, the best cut and the edge count ``m``. Gain is modularity times ``4m^2``."""
    ranked_edges = materialize(ranked_edges)
    num_edges = row_count(ranked_edges)
    if "cluster_id" not in ranked_edges.columns:
        ranked_edges = ranked_edges.join(
            component_labels(ranked_edges).withColumnRenamed("id", "src"), "src"
        )
    steps = ranked_edges.selectExpr(
        "cluster_id", "src", "dst", f"{num_edges + 1} - rank AS step"
    )

    # gain = 4m * (intra-cluster edges) - sum of squared cluster volumes + sum of squared degrees
    cluster_deltas = _compute_merge_history(steps, num_edges).selectExpr(
        "step",
        "merged",
        f"{4 * num_edges}BD * enclosed - 2 * CAST(volume AS decimal(15)) * other_volume - 4 * (volume + other_volume + 1)"
        " AS gain",
    )
    running_degrees = running_totals(
        arcs(steps, "step", "1L AS degree"), ["id"], "step", num_edges, ["degree"]
    )
    degree_deltas = running_degrees.selectExpr(
        "step", "0L AS merged", "2 * degree - 1 AS gain"
    )
    initial_step = ranked_edges.sparkSession.sql(
        "SELECT 0L AS step, 0L AS merged, 0L AS gain"
    )
    deltas = materialize(
        union_all([cluster_deltas, degree_deltas, initial_step])
        .groupBy("step")
        .agg(F.sum("merged").alias("merged"), F.sum("gain").alias("gain"))
    )
    curve, metrics = materialize_measuring(
        running_totals(deltas, [], "step", num_edges, ["merged", "gain"]).withColumn(
            "cut", num_edges - F.col("step")
        ),
        cut=F.expr("max_by(cut, (gain, step))"),
    )
    return curve, metrics["cut"], num_edges


def _compute_merge_history(steps: DataFrame, num_edges: int) -> DataFrame:
    """Compute each step's effect on the clusters, bisecting the work until each subproblem fits in one task.

    Each subproblem (``piece``) starts as one connected component. Its rows are links between clusters, each carrying
    a ``step`` to apply, a count of ``edges`` that are not yet intra-cluster, or both.
    """
    max_task_edges = MAX_TASK_EDGES.of(steps.sparkSession)
    links = steps.selectExpr(
        "cluster_id AS piece",
        "src",
        "dst",
        "0L AS src_volume",
        "0L AS dst_volume",
        "step",
        "1L AS edges",
    )
    ready_parts = []
    while num_edges > max_task_edges:
        links = materialize(links)
        oversized = materialize(
            links.groupBy("piece")
            .agg(
                F.count("*").alias("links"),
                F.expr("min(nullif(step, 0)) AS first"),
                F.max("step").alias("last"),
            )
            .filter(f"links > {max_task_edges} AND first < last")
        )
        if not row_count(oversized):
            break
        ready_parts.append(links.join(oversized, "piece", "left_anti"))
        links = _bisect_steps(links.join(oversized, "piece"))
    return run_solver(
        union_all(pack(part, "piece") for part in [*ready_parts, links]),
        merge_history,
        _MERGE_HISTORY_SCHEMA,
        num_edges,
    )


def _bisect_steps(links: DataFrame) -> DataFrame:
    """Split each subproblem into independent halves for its early and late steps, keyed by ``first`` and ``last``.

    The late half starts from the clusters produced by the early steps. An edge is counted in the early half
    if those steps connect its endpoints, and in the late half otherwise.
    """
    links = links.withColumn("early", F.expr("step BETWEEN 1 AND (first + last) div 2"))
    clusters = _clusters_after_early_steps(links)
    for end in ("src", "dst"):
        links = links.join(
            clusters.toDF("piece", end, f"{end}_cluster", f"{end}_total"),
            ["piece", end],
        )
    links = materialize(links.withColumn("joined", F.expr("src_cluster = dst_cluster")))
    early_links = links.selectExpr(
        "first AS piece",
        *_LINK_COLUMNS,
        "IF(early, step, 0) AS step",
        "IF(joined, edges, 0) AS edges",
    )
    late_links = links.selectExpr(
        "last",
        "src_cluster",
        "dst_cluster",
        "src_total",
        "dst_total",
        "IF(early, 0, step)",
        "IF(joined, 0, edges)",
    )
    halves = early_links.union(late_links).filter("step > 0 OR edges > 0")
    return halves.groupBy("piece", *_LINK_COLUMNS, "step").agg(
        F.sum("edges").alias("edges")
    )


def _clusters_after_early_steps(links: DataFrame) -> DataFrame:
    """Return ``piece, id, cluster, total`` for every link endpoint, where ``total`` is the volume of its cluster."""
    early_links = links.filter("early").selectExpr(
        "struct(piece, src AS id) AS src", "struct(piece, dst AS id) AS dst"
    )
    labels = component_labels(early_links).selectExpr(
        "id.piece", "id.id", "cluster_id.id AS cluster"
    )
    members = materialize(
        links.selectExpr(
            "piece",
            "early",
            "stack(2, src, src_volume, dst, dst_volume) AS (id, volume)",
        )
        .groupBy("piece", "id")
        .agg(F.expr("max(volume) + count_if(early) AS volume"))
        .join(labels, ["piece", "id"], "left")
        .withColumn("cluster", F.coalesce("cluster", "id"))
    )
    cluster_volumes = materialize(
        members.groupBy("piece", "cluster").agg(F.sum("volume").alias("total"))
    )
    return members.join(cluster_volumes, ["piece", "cluster"]).select(
        "piece", "id", "cluster", "total"
    )
