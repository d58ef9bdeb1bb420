"""Twin vertex compression: merge vertices with identical neighbours before path searches (Sariyüce et al., 2013).

Users who share the same best sellers are all adjacent to each other and to the same other users, so they can account
for most edges of a block. Merging them into one vertex replaces one search per twin with a single search, and removes
their individual edges from every traversal.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.plans.salting import salted_join, with_salted_ends
from cograph.plans.scratch import drop_scratch_tables, materialize, row_count

_ENDPOINT_COLUMNS = ("src", "dst")


@dataclass(frozen=True)
class TwinClasses:
    """Block edges annotated with their endpoints' twin classes (``low``, ``high``) and intra-class score (``own``).

    ``own`` is the betweenness contributed by vertex pairs within one class. Adjacent twins use only the edge between
    them. Shortest paths between non-adjacent twins are split evenly across their shared neighbours.
    """

    placed: DataFrame

    def merged_edges(self) -> DataFrame:
        """Return one edge per pair of adjacent classes, with each endpoint's total mass and class size (``copies``)."""
        class_edges = (
            self.placed.filter("low.id < high.id")
            .select("cluster_id", "low", "high")
            .distinct()
        )
        return class_edges.selectExpr(
            *(
                "cluster_id",
                "low.id AS src",
                "high.id AS dst",
                "low.mass AS src_mass",
                "high.mass AS dst_mass",
            ),
            *("low.copies AS src_copies", "high.copies AS dst_copies"),
        )

    def shared_out(self, scores: DataFrame) -> DataFrame:
        """Distribute ``cluster_id, src, dst, betweenness`` scores from :meth:`merged_edges` to the original edges."""
        scores = materialize(
            scores.selectExpr("(cluster_id, src, dst) AS edge", "betweenness AS total")
        )
        edges = self.placed.selectExpr(
            "*", "(cluster_id, low.id AS src, high.id AS dst) AS edge"
        )
        return salted_join(edges, scores, "edge", "left", row_count(scores)).selectExpr(
            "cluster_id",
            "src",
            "dst",
            "own + coalesce(total, 0) / (low.copies * high.copies) AS betweenness",
        )


def find_twin_classes(edges: DataFrame) -> TwinClasses | None:
    """Find twins within each ``cluster_id`` of ``src, dst, src_mass, dst_mass`` rows; return None if there are none."""
    members = _members(edges)
    if members is None:
        return None
    keyed_edges = edges.withColumns(
        {
            endpoint: F.expr(f"(cluster_id, {endpoint} AS id)")
            for endpoint in _ENDPOINT_COLUMNS
        }
    )
    class_exprs = ", ".join(
        f"coalesce({endpoint}_class, ({endpoint}.id AS id, 1D AS copies, {endpoint}_mass AS mass))"
        for endpoint in _ENDPOINT_COLUMNS
    )
    twin_load_expr = "coalesce(src_detours, 0) + coalesce(dst_detours, 0)"
    annotated_edges = with_salted_ends(
        keyed_edges, members, "left", row_count(members)
    ).selectExpr(
        *(
            "cluster_id",
            "src.id AS src",
            "dst.id AS dst",
            f"least({class_exprs}) AS low",
            f"greatest({class_exprs}) AS high",
        ),
        f"IF(src_class.id = dst_class.id, src_mass * dst_mass, {twin_load_expr}) AS own",
    )
    return TwinClasses(materialize(annotated_edges, row_count(edges)))


def _members(edges: DataFrame) -> DataFrame | None:
    """Return ``id, class, detours`` for each vertex that has a twin, or None if there are no twins.

    ``detours`` is the betweenness that paths to the vertex's twins add to each of its edges.

    Twins have the same mass, degree and 128-bit neighbourhood hash. The hash supports partial aggregation, so no
    adjacency list is collected. Adjacent twins include themselves in their neighbourhood. No vertex has both adjacent
    and non-adjacent twins.
    """
    signatures = materialize(
        edges.selectExpr(
            "cluster_id",
            "stack(2, src, dst, src_mass, dst, src, dst_mass) AS (id, neighbor, mass)",
        )
        .groupBy("cluster_id", "id", "mass")
        .agg(
            F.count("*").alias("degree"),
            *(
                F.expr(f"bit_xor(xxhash64({seed}, neighbor)) AS half{seed}")
                for seed in (1, 2)
            ),
        )
        .withColumn("is_linked", F.expr("explode(array(false, true))"))
        .withColumns(
            {
                f"half{seed}": F.expr(
                    f"half{seed} ^ IF(is_linked, xxhash64({seed}, id), 0)"
                )
                for seed in (1, 2)
            }
        )
        .selectExpr("id", "(cluster_id, mass, degree, is_linked, half1, half2) AS kind")
    )
    classes = signatures.groupBy("kind").agg(
        F.min("id").alias("first"), F.expr("double(count(*)) AS copies")
    )
    classes = materialize(classes.filter("copies > 1"))
    members = None
    if row_count(classes):
        members = materialize(
            salted_join(
                signatures, classes, "kind", table_rows=row_count(classes)
            ).selectExpr(
                "(kind.cluster_id AS cluster_id, id) AS id",
                "(first AS id, copies, copies * kind.mass AS mass) AS class",
                "IF(kind.is_linked, 0D, kind.mass * kind.mass * (copies - 1) / kind.degree) AS detours",
            )
        )
    drop_scratch_tables(signatures, classes)
    return members
