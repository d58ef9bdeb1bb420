"""Low-dimensional embeddings that are similar for users with the same neighbourhood (based on Chen et al., 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import Graph, arcs
from cograph.plans.messaging import Fanout, repeat
from cograph.plans.scratch import materialize


def compute_user_embeddings(
    graph: Graph, dimensions: int = 32, iterations: int = 3, seed: int = 0
) -> DataFrame:
    """Return ``id, embedding``: one unit vector per vertex, with high dot products between neighbours.

    Random vectors, hashed from the ids, are repeatedly multiplied by the normalised adjacency matrix. This
    power iteration preserves the low-frequency components of the graph signal. It costs one join per iteration
    and needs no model that must fit on a single machine.
    """
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    arcs_with_loops = materialize(
        arcs(graph.edges).union(graph.vertices.select("id", "id"))
    )
    degrees = materialize(arcs_with_loops.groupBy("id").count())
    fanout = Fanout(arcs_with_loops.join(degrees, "id"))

    def propagate(vectors: DataFrame) -> DataFrame:
        messages = fanout.send(vectors).groupBy(F.col("neighbor").alias("id"))
        return messages.agg(
            *(F.expr(f"sum({col} / count) AS {col}") for col in dim_cols)
        )

    random_vectors = degrees.selectExpr(
        "id",
        *(f"sqrt(count) * xxhash64({seed}, '{col}', id) AS {col}" for col in dim_cols),
    )
    norm_expr = f"sqrt({' + '.join(f'{col} * {col}' for col in dim_cols)}) AS length"
    vectors = repeat(propagate, random_vectors, iterations).selectExpr("*", norm_expr)
    return vectors.selectExpr(
        "id", f"array({', '.join(f'{col} / length' for col in dim_cols)}) AS embedding"
    )
