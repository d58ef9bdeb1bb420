"""Save and load a graph as vertex and edge tables for reuse by downstream jobs."""

from pyspark.sql import SparkSession

from cograph.graph import Graph
from cograph.sources.commits import CommitLog


def save_graph(graph: Graph, folder: str) -> None:
    """Write the vertex and edge tables in one atomic commit, superseding any earlier graph in ``folder``."""
    with CommitLog(graph.edges.sparkSession, folder).writing("graph") as path:
        graph.vertices.select("id").write.parquet(f"{path}/vertices")
        graph.edges.select("src", "dst").write.parquet(f"{path}/edges")


def load_graph(spark: SparkSession, folder: str) -> Graph:
    """Load the latest committed graph from ``folder``."""
    commit = CommitLog(spark, folder).latest()
    if commit is None:
        raise FileNotFoundError(f"no graph has been saved in {folder}")
    vertices = spark.read.schema("id long").parquet(f"{commit.path}/vertices")
    return Graph(
        vertices,
        spark.read.schema("src long, dst long").parquet(f"{commit.path}/edges"),
    )
