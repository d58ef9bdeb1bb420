"""Shortest-path searches from many roots, parallelised by component and by root.

A bounded component (one that fits in a task) is replicated to a number of tasks that scales with its workload, and
each task searches from a slice of the roots. A large component stays distributed and is searched level by level.
Both strategies return the same rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import arcs
from cograph.kernels import search as in_task
from cograph.kernels.batches import Solver
from cograph.plans.frontier import FrontierSearch
from cograph.plans.messaging import Fanout
from cograph.plans.scratch import (
    materialize,
    materialize_measuring,
    row_count,
    new_scratch_path,
)
from cograph.plans.shapes import max_parallelism, semi_join
from cograph.plans.split import SplitGraph, pack, run_solver
from cograph.plans.tiles import tiled_depth_counts, tiled_edge_loads
from cograph.settings import MAX_BATCH_VISITS, MAX_TASK_EDGES

# A slice needs enough roots and (root, edge) visits to justify replicating the component.
_ROOTS_PER_SLICE = 16
_VISITS_PER_SLICE = 250_000
_MAX_SLICES = 512

# A slice with this many roots and visits justifies its own task, regardless of the number of cores.
_ROOTS_PER_FULL_SLICE = 512
_VISITS_PER_FULL_SLICE = 50_000_000
_FULL_SLICE_COUNT_EXPR = f"least(roots div {_ROOTS_PER_FULL_SLICE}, bigint(roots) * links div {_VISITS_PER_FULL_SLICE})"


@dataclass(frozen=True)
class Report:
    """The output schema of a search, with its implementations for bounded and large components."""

    schema: str
    bounded: Solver
    large: Callable[[DataFrame, DataFrame], DataFrame]

    @classmethod
    def by_joins(
        cls,
        schema: str,
        bounded_solver: Solver,
        get_result: Callable[[FrontierSearch], DataFrame],
    ) -> "Report":
        """Create a report that handles large components by applying ``get_result`` to a :class:`FrontierSearch`."""
        return cls(
            schema,
            bounded_solver,
            lambda edges, requests: _search_by_joins(
                edges, requests, get_result, schema
            ),
        )


REACHED = Report.by_joins(
    "root long, id long, depth long, paths double",
    in_task.reached,
    FrontierSearch.reached,
)
STEPS = Report.by_joins(
    "root long, parent long, child long, depth long, paths double",
    in_task.steps,
    FrontierSearch.steps,
)
STEP_CREDITS = Report.by_joins(
    "root long, parent long, child long, credit double",
    in_task.step_credits,
    FrontierSearch.step_credits,
)
VERTEX_WEIGHTS = Report.by_joins(
    "root long, id long, weight double",
    in_task.vertex_weights,
    FrontierSearch.vertex_weights,
)
DEPTH_COUNTS = Report(
    "root long, depth long, reached long", in_task.depth_counts, tiled_depth_counts
)
ROUTES = Report.by_joins(
    "root long, origin long, hops long, paths double, route string",
    in_task.routes,
    FrontierSearch.routes,
)

# These reports return partial sums, one per slice or batch of roots, which the caller must aggregate.
VERTEX_LOADS = Report.by_joins(
    "id long, load double", in_task.vertex_loads, FrontierSearch.vertex_loads
)
EDGE_LOADS = Report(
    "cluster_id long, src long, dst long, load double",
    in_task.edge_loads,
    tiled_edge_loads,
)
SCALED_EDGE_LOADS = Report(
    f"{EDGE_LOADS.schema}, squares double",
    in_task.scaled_edge_loads,
    partial(tiled_edge_loads, scaled=True),
)


def search(
    graph: SplitGraph,
    report: Report,
    requests: DataFrame | None = None,
    fewest_tasks: int = 0,
) -> DataFrame:
    """Search from every vertex, or from the ``root`` of each distinct row of ``requests``.

    Roots without edges produce no rows. A request with a ``cluster_id`` searches only that cluster of the root.
    """
    roots = graph.labels.withColumnRenamed("id", "root")
    if requests is not None:
        roots = requests = materialize(
            requests.join(
                roots, [key for key in roots.columns if key in requests.columns]
            )
        )
    slices = _build_search_slices(graph, requests, fewest_tasks)
    bounded_results = run_solver(
        slices, report.bounded, report.schema, graph.edge_count, fewest_tasks
    )
    if graph.large is None:
        return bounded_results
    large_edges = (
        graph.large
        if requests is None
        else materialize(semi_join(graph.large, requests.select("cluster_id")))
    )
    return (
        bounded_results.unionByName(report.large(large_edges, roots))
        if row_count(large_edges)
        else bounded_results
    )


def count_full_slices(graph: SplitGraph) -> int:
    """Return how many tasks an all-roots :func:`search` needs so per-task work is not quadratic in component size."""
    if graph.edge_count**2 < _VISITS_PER_FULL_SLICE:
        return 0
    root_counts = graph.sizes().toDF("cluster_id", "roots")
    component_stats = (
        graph.bounded.groupBy("cluster_id")
        .agg(F.count("*").alias("links"))
        .join(root_counts, "cluster_id")
    )
    return component_stats.agg(
        F.zeroifnull(F.sum(F.expr(_FULL_SLICE_COUNT_EXPR)))
    ).first()[0]


def _build_search_slices(
    graph: SplitGraph, requests: DataFrame | None, fewest_tasks: int = 0
) -> DataFrame:
    """Return one packed row per bounded component and slice of its roots."""
    spark = graph.labels.sparkSession
    if requests is None:
        components = pack(graph.bounded, "cluster_id").withColumn(
            "roots", F.size(F.array_union("edges.src", "edges.dst"))
        )
    else:
        # A root has at most one request per vertex, but a component's total is unbounded, so salt requests by root.
        num_salts = math.ceil(row_count(requests) / MAX_TASK_EDGES.of(spark)) or 1
        salted_requests = requests.withColumn(
            "lane", F.pmod(F.xxhash64("root"), F.lit(num_salts))
        )
        packed_requests = pack(
            salted_requests, "cluster_id", "lane", name="requests"
        ).withColumn("roots", F.size("requests"))
        requested_edges = graph.bounded.join(
            requests.select("cluster_id").distinct(), "cluster_id", "left_semi"
        )
        components = pack(requested_edges, "cluster_id").join(
            packed_requests, "cluster_id"
        )
    # Many components already saturate the cores, so scale slice size with the graph instead of adding slices.
    visits_per_slice = max(
        _VISITS_PER_SLICE,
        _ROOTS_PER_SLICE * graph.edge_count // spark.sparkContext.defaultParallelism,
    )
    target_slices_expr = (
        f"least(roots / {_ROOTS_PER_SLICE}, roots / {visits_per_slice} * size(edges))"
    )
    num_slices = F.expr(
        f"least(ceil({target_slices_expr}), {min(max_parallelism(spark), _MAX_SLICES)})"
    )
    num_slices = F.greatest(
        num_slices, F.least(F.expr(_FULL_SLICE_COUNT_EXPR), F.lit(fewest_tasks))
    )
    components = (
        components.withColumn("links", F.size("edges"))
        .withColumn("slices", num_slices)
        .drop("links")
    )
    return components.withColumn("slice", F.expr("explode(sequence(0, slices - 1))"))


def _search_by_joins(
    edges: DataFrame,
    requests: DataFrame,
    get_result: Callable[[FrontierSearch], DataFrame],
    schema: str,
) -> DataFrame:
    """Search the roots in batches, write each batch's result to a scratch directory, and return a scan of them all."""
    spark = edges.sparkSession
    edge_counts = materialize(
        edges.groupBy("cluster_id").agg(F.count("*").cast("double").alias("visits"))
    )
    requests, metrics = materialize_measuring(
        requests.join(edge_counts, "cluster_id"), visits=F.sum("visits")
    )
    num_batches = min(
        math.ceil(metrics["visits"] / MAX_BATCH_VISITS.of(spark)), row_count(requests)
    )
    fanout, output_paths = Fanout(arcs(edges)), []
    for batch in range(num_batches):
        frontier = FrontierSearch(
            fanout, requests.filter(f"pmod(xxhash64(root), {num_batches}) = {batch}")
        )
        if frontier.levels:
            output_paths.append(new_scratch_path(spark, "search"))
            get_result(frontier).write.parquet(output_paths[-1])
        frontier.close()
    return spark.read.schema(schema).parquet(*output_paths)
