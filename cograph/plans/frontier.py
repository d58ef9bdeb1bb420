"""Level-synchronous, join-based shortest paths for components too large for one task (Brandes, 2001).

Use this for results with one row per root and vertex. For sums over all roots, see :mod:`cograph.plans.tiles`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.kernels.search import PATH_COUNT_OVERFLOW_MESSAGE
from cograph.plans.messaging import Fanout
from cograph.plans.scratch import drop_scratch_tables, materialize, row_count
from cograph.plans.shapes import union_all

_CHECKED_PATHS_EXPR = (
    f"IF(paths < double('inf'), paths, raise_error('{PATH_COUNT_OVERFLOW_MESSAGE}'))"
)


class FrontierSearch:
    """Breadth-first search from a batch of roots, each of which has at least one edge.

    ``requests`` needs a ``root`` column, plus ``origin`` for :meth:`routes`. Each level is a scratch table of
    ``root, id, depth, paths, via``, where ``via`` is the vertex's smallest predecessor in the previous level.
    """

    def __init__(self, fanout: Fanout, requests: DataFrame):
        self._fanout = fanout
        self._requests = requests
        self._tables: list[DataFrame] = []
        self.levels: list[DataFrame] = []
        roots = requests.select("root").distinct()
        level = self._keep(
            roots.selectExpr(
                "root", "root AS id", "0L AS depth", "1D AS paths", "root AS via"
            )
        )
        while row_count(level):
            self.levels.append(level)
            level = self._keep(self._next_level())

    def close(self) -> None:
        """Drop this search's scratch tables. Write out any results that are still needed first."""
        drop_scratch_tables(*self._tables)

    def reached(self) -> DataFrame:
        """Return ``root, id, depth, paths`` for every vertex reachable from each root."""
        return union_all(self.levels).drop("via")

    def steps(self) -> DataFrame:
        """Return ``root, parent, child, depth, paths`` for each shortest-path DAG edge, joining all levels at once."""
        candidates = self._fanout.send(self.reached())
        candidates = candidates.selectExpr(
            "root", "id AS parent", "neighbor AS child", "depth + 1 AS depth", "paths"
        )
        children = self.reached().withColumnRenamed("id", "child")
        return candidates.join(
            children, ["root", "child", "depth"], "left_semi"
        ).select(candidates.columns)

    def step_credits(self) -> DataFrame:
        """Return ``root, parent, child, credit`` for each edge in :meth:`steps`."""
        weighted_steps = self.steps().join(
            self._per_path().withColumnRenamed("id", "child"), ["root", "child"]
        )
        return weighted_steps.selectExpr(
            "root", "parent", "child", "paths * per_path AS credit"
        )

    def vertex_weights(self) -> DataFrame:
        """Return ``root, id, weight``, where ``weight`` is one plus the root's dependency on the vertex."""
        weighted_vertices = self.reached().join(self._per_path(), ["root", "id"])
        return weighted_vertices.selectExpr(
            "root", "id", "1 + paths * received AS weight"
        )

    def vertex_loads(self) -> DataFrame:
        """Return ``id, load``: the share of shortest paths passing through each vertex, summed over the roots."""
        dependency = F.expr("IF(id = root, 0D, weight - 1)")
        return self.vertex_weights().groupBy("id").agg(F.sum(dependency).alias("load"))

    def routes(self) -> DataFrame:
        """Return ``root, origin, hops, paths, route`` with the lexicographically first shortest path per request."""
        initial_routes = self._keep(
            self._requests.selectExpr("root", "origin", "origin AS id")
            .join(self.reached(), ["root", "id"])
            .selectExpr(
                "root",
                "origin",
                "depth AS hops",
                "paths",
                "CAST(id AS string) AS route",
                "id",
            )
        )
        partial_routes = initial_routes.limit(0)
        for depth in range(len(self.levels) - 1, 0, -1):
            partial_routes = self._keep(
                partial_routes.unionByName(
                    initial_routes.filter(F.col("hops") == depth)
                )
                .join(self.levels[depth].select("root", "id", "via"), ["root", "id"])
                .selectExpr(
                    "root",
                    "origin",
                    "hops",
                    "paths",
                    "concat(route, ',', via) AS route",
                    "via AS id",
                )
            )
        return partial_routes.unionByName(initial_routes.filter("hops = 0")).drop("id")

    def _keep(self, df: DataFrame) -> DataFrame:
        self._tables.append(materialize(df))
        return self._tables[-1]

    def _next_level(self) -> DataFrame:
        """Expand the frontier. In an undirected graph, visited neighbours can only be in the last two levels."""
        return (
            self._fanout.send(self.levels[-1])
            .groupBy("root", "neighbor")
            .agg(
                F.expr("min(depth) + 1 AS depth"),
                F.sum("paths").alias("paths"),
                F.min("id").alias("via"),
            )
            .withColumnRenamed("neighbor", "id")
            .join(union_all(self.levels[-2:]), ["root", "id"], "left_anti")
        )

    def _per_path(self) -> DataFrame:
        """Run the backward pass from the deepest level up and return ``root, id, per_path, received``.

        ``per_path`` is the vertex's weight per shortest path to it; ``received`` is its children's contribution.
        """
        weighted_levels: list[DataFrame] = []
        for level in reversed(self.levels):
            if weighted_levels:
                messages = self._fanout.send(weighted_levels[-1]).groupBy(
                    "root", F.col("neighbor").alias("id")
                )
                level = level.join(
                    messages.agg(F.sum("per_path").alias("received")),
                    ["root", "id"],
                    "left",
                )
            level = level.withColumn(
                "received", F.zeroifnull("received") if weighted_levels else F.lit(0.0)
            )
            per_path_expr = f"1 / {_CHECKED_PATHS_EXPR} + received AS per_path"
            weighted_levels.append(
                self._keep(level.selectExpr("root", "id", per_path_expr, "received"))
            )
        return union_all(weighted_levels)
