"""Multi-source BFS for edge loads and distance counts in components too large for a single task.

Each BFS level multiplies the adjacency matrix by a vertex-by-root matrix. Arcs are partitioned into *shards* and
roots into *batches*; each (shard, batch) pair is a *tile*, which fits in one task. There are two row types:

- a *vertex* row lists the ``sources`` of a vertex's arcs in one shard, with the ``load`` accumulated on each;
- a *level* row holds all ``roots`` of a batch that reach a vertex at a given ``depth``, with their ``values``.

A level row is sent once per shard that contains an arc of its vertex, rather than once per arc, so each level costs
one shuffle. A hub's arcs are spread across shards, each of which emits partial values for the hub.
"""

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cograph.kernels.forests import summarize
from cograph.kernels.tiles import ROOT_MASSES_DEPTH, backward, forward
from cograph.plans.scratch import (
    drop_scratch_tables,
    eager_shuffle_cleanup,
    materialize,
    materialize_with_cleanup,
    materialize_measuring,
)
from cograph.plans.shapes import union_all
from cograph.settings import MAX_TASK_EDGES, MAX_TILE_CELLS

_TILE_ROW_SCHEMA = """batch int, shards array<int>, node long, cluster_id long, is_hub boolean,
    depth int, roots array<int>, values array<double>,
    mass double, copies double, readers array<int>, sources array<long>, load array<double>, squares array<double>"""
_SLOT_KEY = ["cluster_id", "batch", "slot"]

# With fewer roots per batch, shuffling the arcs would cost more than traversing them.
_MIN_ROOTS = 32
_LANES_PER_SHARD = 8
_TILES_PER_CORE = 2
_LEVELS_PER_CHECKPOINT = 5


def tiled_edge_loads(
    edges: DataFrame, requests: DataFrame, scaled: bool = False
) -> DataFrame:
    """Return partial betweenness sums ``cluster_id, src, dst, load`` for one or more ``cluster_id, root`` requests.

    A vertex may belong to several clusters. The optional ``src_mass`` and ``dst_mass`` columns give the number of
    vertices it represents, and the optional ``src_copies`` and ``dst_copies`` the multiplicity of paths through it.
    If ``scaled``, credit grows from 0 to 1 along each path, and the sum of squares is also returned as ``squares``.
    """
    search = _TiledSearch(edges, requests)
    sum_columns = ["load", "squares"] if scaled else ["load"]
    totals = search.in_waves(partial(search.loads, scaled))
    return totals.join(search.arcs, ["node", "source"]).select(
        "cluster_id", "src", "dst", *sum_columns
    )


def tiled_depth_counts(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``root, depth, reached`` vertex counts for each depth >= 1, for one or more ``cluster_id, root`` requests."""
    search = _TiledSearch(edges, requests)
    return search.in_waves(search.depth_counts)


class _TiledSearch:
    """Tiled BFS. ``node`` is a surrogate key per (cluster, vertex); ``slot`` indexes a root in its cluster and batch."""

    def __init__(self, edges: DataFrame, requests: DataFrame):
        spark = edges.sparkSession
        self._cores = spark.sparkContext.defaultParallelism
        self._row = StructType.fromDDL(_TILE_ROW_SCHEMA)
        weight_columns = ("src_mass", "dst_mass", "src_copies", "dst_copies")
        endpoints = edges.selectExpr(
            "*",
            *(f"1D AS {name}" for name in weight_columns if name not in edges.columns),
        ).selectExpr(
            "cluster_id",
            "stack(2, src, dst, src_mass, src_copies, dst, src, dst_mass, dst_copies) AS (id, other, mass, copies)",
        )
        nodes, metrics = materialize_measuring(
            endpoints.groupBy("cluster_id", "id", "mass", "copies")
            .agg(F.count("*").alias("degree"))
            .join(
                requests.selectExpr("cluster_id", "root AS id", "true AS is_root"),
                ["cluster_id", "id"],
                "left",
            )
            .withColumn("node", F.monotonically_increasing_id()),
            nodes=F.count("*"),
            arcs=F.sum("degree"),
        )
        arcs_per_shard = min(
            2 * MAX_TASK_EDGES.of(spark),
            math.ceil(MAX_TILE_CELLS.of(spark) / _MIN_ROOTS),
        )
        self._shards = math.ceil(metrics["arcs"] / arcs_per_shard)
        self.arcs = materialize(
            self._placed_arcs(
                endpoints, nodes, math.ceil(arcs_per_shard / _LANES_PER_SHARD)
            )
        )
        self._vertices = materialize(self._vertex_rows())
        self._deal_roots(
            nodes.filter("is_root"),
            MAX_TILE_CELLS.of(spark) // min(arcs_per_shard, metrics["nodes"]),
        )
        self._together = min(
            self._batches, max(1, _TILES_PER_CORE * self._cores // self._shards)
        )

    def in_waves(self, process_batches: Callable[..., DataFrame]) -> DataFrame:
        """Call ``process_batches`` on enough batches at a time to use all cores, passing in the previous result."""
        spark, result = self.arcs.sparkSession, []
        with eager_shuffle_cleanup(spark):
            for start in range(0, self._batches, self._together):
                batches = range(self._batches)[start : start + self._together]
                previous, result = result, [
                    materialize_with_cleanup(
                        spark, partial(process_batches, batches, *result)
                    )
                ]
                drop_scratch_tables(*previous)
        return result[0]

    def depth_counts(self, batches: range, *previous: DataFrame) -> DataFrame:
        """Return ``root, depth, reached`` for the roots in ``batches``, unioned with the ``previous`` results."""
        vertices, roots = self._wave(batches)
        visits = union_all(
            self._levels(vertices, roots) or [self._rows(vertices)]
        ).filter("depth > 0")
        visits = visits.select(
            "cluster_id",
            "batch",
            F.explode("roots").alias("slot"),
            "depth",
            "node",
            "is_hub",
        )
        deduplicated = visits.filter("NOT is_hub").union(
            visits.filter("is_hub").distinct()
        )
        counts = (
            deduplicated.groupBy(*_SLOT_KEY, "depth").count().join(roots, _SLOT_KEY)
        )
        return union_all(
            [counts.selectExpr("id AS root", "depth", "count AS reached"), *previous]
        )

    def loads(self, scaled: bool, batches: range, *previous: DataFrame) -> DataFrame:
        """Return ``node, source, load, squares`` for the roots in ``batches``, added to the ``previous`` totals."""
        vertices, roots = self._wave(batches)
        root_masses = (
            roots.groupBy("batch", F.col("cluster_id").alias("node"))
            .agg(F.expr("collect_list((slot, mass)) AS masses"))
            .selectExpr("*", "masses.slot AS roots", "masses.mass AS values")
        )
        root_masses = materialize(
            self._rows(
                root_masses,
                depth=str(ROOT_MASSES_DEPTH),
                shards=f"sequence(0, {self._shards - 1})",
            )
        )
        levels = self._levels(vertices, roots)
        zeros_expr = "array_repeat(0D, size(sources))"
        rows = self._rows(
            vertices, load=zeros_expr, squares=zeros_expr if scaled else "array()"
        )
        for step, depth in enumerate(reversed(range(len(levels))), 1):
            rows = union_all([rows, levels[depth], root_masses])
            rows = self._step(rows, partial(backward, self._width, scaled, depth))
            if depth and step % _LEVELS_PER_CHECKPOINT == 0:
                rows = materialize(rows)
        arc_loads = rows.selectExpr(
            "node",
            "inline(arrays_zip(sources, load, squares)) AS (source, load, squares)",
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("load", "squares"))
        return (
            union_all([arc_loads.filter("load > 0"), *previous])
            .groupBy("node", "source")
            .agg(*sum_exprs)
        )

    def _wave(self, batches: range) -> tuple[DataFrame, DataFrame]:
        """Return the vertex rows and roots for ``batches``, with the batches renumbered from 0."""
        roots = self._roots.filter(F.col("batch").between(batches[0], batches[-1]))
        vertices = self._vertices.withColumn(
            "batch", F.expr(f"explode(sequence(0, {len(batches) - 1}))")
        )
        return vertices, roots.withColumn("batch", F.col("batch") - batches[0])

    def _levels(self, vertices: DataFrame, roots: DataFrame) -> list[DataFrame]:
        """Return the path-count level rows for each depth, routed to the shards holding their vertices' incoming arcs."""
        initial_frontier = self._rows(
            roots, shards="readers", depth="0", roots="array(slot)", values="array(1D)"
        )
        rows = self._rows(vertices).union(initial_frontier)
        levels = []
        while True:
            depths = range(len(levels), len(levels) + _LEVELS_PER_CHECKPOINT)
            for depth in depths:
                rows = self._step(rows, partial(forward, self._width, depth))
            checkpoint, metrics = materialize_measuring(
                rows, depth=F.coalesce(F.max("depth"), F.lit(-1))
            )
            levels += [
                checkpoint.filter(F.col("depth") == depth)
                for depth in depths
                if depth <= metrics["depth"]
            ]
            if metrics["depth"] < depths.stop:
                return levels
            rows = checkpoint.filter(f"depth IS NULL OR depth >= {depths.stop - 1}")

    def _step(
        self, rows: DataFrame, kernel: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Shuffle each row to its ``shards`` and run ``kernel`` on each tile. Rows keep their shard unless rerouted."""
        exploded = rows.withColumn("shards", F.explode("shards"))
        partitioned = exploded.repartitionById(
            self._together * self._shards,
            F.col("batch") * self._shards + F.col("shards"),
        )
        # Spark converts consecutive null arrays to Arrow in quadratic time, so replace them with empty arrays.
        array_columns = [
            field.name for field in self._row if isinstance(field.dataType, ArrayType)
        ]
        overrides = {name: f"coalesce(`{name}`, array())" for name in array_columns} | {
            "shards": "array(shards)"
        }
        tile_rows = self._rows(partitioned.sortWithinPartitions("depth"), **overrides)
        return tile_rows.mapInArrow(partial(summarize, kernel), self._row)

    def _rows(self, df: DataFrame, **values: str) -> DataFrame:
        """Cast ``df`` to the tile row schema, setting columns from the SQL in ``values`` and missing ones to null."""
        values = {name: f"`{name}`" for name in df.columns} | values
        casts = (
            f"CAST({values.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
            for field in self._row
        )
        return df.selectExpr(*casts).toDF(*self._row.names)

    def _placed_arcs(
        self, endpoints: DataFrame, nodes: DataFrame, arcs_per_salt: int
    ) -> DataFrame:
        """Assign arcs to shards, salting hubs and dividing each vertex's mass evenly among its incoming arcs.

        Returns ``cluster_id, src, dst, node, source, shard, mass, copies, is_hub``.
        """
        salt_expr = f"pmod(xxhash64(source), ceil(degree / {arcs_per_salt}))"
        return (
            endpoints.drop("mass", "copies")
            .join(nodes, ["cluster_id", "id"])
            .join(
                nodes.selectExpr("cluster_id", "id AS other", "node AS source"),
                ["cluster_id", "other"],
            )
            .selectExpr(
                *(
                    "cluster_id",
                    "least(id, other) AS src",
                    "greatest(id, other) AS dst",
                    "node",
                    "source",
                ),
                f"int(pmod(xxhash64(node, {salt_expr}), {self._shards})) AS shard",
                *(
                    "mass / degree AS mass",
                    "copies",
                    f"degree > {arcs_per_salt} AS is_hub",
                ),
            )
        )

    def _vertex_rows(self) -> DataFrame:
        """Build one row per vertex and shard. ``readers`` lists the shards with an arc from or to the vertex."""
        endpoints = self.arcs.selectExpr("stack(2, node, source) AS node", "shard")
        return (
            self.arcs.groupBy("cluster_id", "node", "copies", "is_hub", "shard")
            .agg(F.collect_list("source").alias("sources"), F.sum("mass").alias("mass"))
            .join(
                endpoints.groupBy("node").agg(F.collect_set("shard").alias("readers")),
                "node",
            )
            .withColumn("shards", F.array("shard"))
        )

    def _deal_roots(self, roots: DataFrame, batch_size: int) -> None:
        """Hash the roots into batches of about ``batch_size`` per cluster, or smaller ones to keep all cores busy."""
        max_roots = roots.groupBy("cluster_id").count().agg(F.max("count")).first()[0]
        self._batches = max(
            math.ceil(max_roots / batch_size),
            min(self._cores // self._shards, max_roots // _MIN_ROOTS),
        )
        slot_expr = (
            "row_number() OVER (PARTITION BY cluster_id, batch ORDER BY id) - 1 AS slot"
        )
        self._roots, metrics = materialize_measuring(
            roots.join(
                self._vertices.select("node", "readers").dropDuplicates(["node"]),
                "node",
            )
            .withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(self._batches)))
            .selectExpr("*", slot_expr),
            last=F.max("slot"),
        )
        self._width = metrics["last"] + 1
