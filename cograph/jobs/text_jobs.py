"""End-to-end betweenness and clustering jobs that read rating text files and write results as text.

Each run writes a new versioned folder under the output folder, which supersedes the previous run once it
is committed (see :mod:`cograph.sources.commits`). A run folder contains:

- ``betweenness``: one ``(src,dst,score)`` line per edge;
- ``communities``: one ``[a,b,c]`` line per cluster (clustering only);
- ``report``: the edge count and the modularity, as JSON (clustering only);
- ``quarantine``: the malformed lines, as Parquet (unless the run is strict).
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cograph.graph import Graph
from cograph.operators.centrality import (
    CUT_SIZE,
    component_scores,
    edge_betweenness,
    top_edges,
)
from cograph.operators.components import cluster_members, label_vertices
from cograph.operators.projection import MIN_SHARED, build_graph
from cograph.operators.quality import modularity
from cograph.plans.scratch import materialize, scratch_scope
from cograph.plans.split import split_graph
from cograph.sources.commits import CommitLog
from cograph.sources.rating_text import read_interactions
from cograph.sources.result_text import (
    read_betweenness,
    read_communities,
    write_betweenness,
    write_communities,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutput:
    """The output folder of a completed run, with readers for its datasets."""

    spark: SparkSession
    folder: str

    def scores(self) -> DataFrame:
        """Read the edge scores as ``src, dst, betweenness``."""
        return read_betweenness(self.spark, f"{self.folder}/betweenness")

    def communities(self) -> DataFrame:
        """Read the communities as ``cluster_id, size, line``."""
        return read_communities(self.spark, f"{self.folder}/communities")

    def report(self) -> DataFrame:
        """Read the single-row report as ``edges, modularity``."""
        return self.spark.read.schema("edges long, modularity double").json(
            f"{self.folder}/report"
        )

    def quarantine(self) -> DataFrame:
        """Read the quarantined lines as ``file_name, line``."""
        return self.spark.read.parquet(f"{self.folder}/quarantine")


def latest_output(spark: SparkSession, output_dir: str) -> JobOutput | None:
    """Return the latest committed output in ``output_dir``, or None if no run has completed."""
    latest = CommitLog(spark, output_dir).latest()
    return None if latest is None else JobOutput(spark, latest.path)


def betweenness_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    min_shared: int = MIN_SHARED,
    strict: bool = False,
) -> JobOutput:
    """Write the exact betweenness of every edge of the co-rating graph.

    In ``strict`` mode, a malformed line fails the job before any output is written.
    """
    with CommitLog(spark, output_dir).writing("run") as folder, scratch_scope(spark):
        graph = _read_graph(spark, input_path, folder, min_shared, strict)
        write_betweenness(edge_betweenness(graph), f"{folder}/betweenness")
    _log.info("wrote edge scores to %s", folder)
    return JobOutput(spark, folder)


def clustering_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    min_shared: int = MIN_SHARED,
    k: int = CUT_SIZE,
    strict: bool = False,
) -> JobOutput:
    """Write the edge scores, the clusters left after removing the top ``k`` edges, and their modularity.

    In ``strict`` mode, a malformed line fails the job before any output is written.
    """
    with CommitLog(spark, output_dir).writing("run") as folder, scratch_scope(spark):
        graph = _read_graph(spark, input_path, folder, min_shared, strict)
        split = split_graph(graph.edges)
        scores = materialize(component_scores(split))
        cut_edges = materialize(top_edges(scores, k))
        labels = materialize(split.labels_after(cut_edges))
        write_betweenness(scores, f"{folder}/betweenness")
        write_communities(
            cluster_members(label_vertices(graph.vertices, labels)),
            f"{folder}/communities",
        )
        pruned = Graph(
            graph.vertices, graph.edges.join(cut_edges, ["src", "dst"], "left_anti")
        )
        modularity(pruned, graph, labels).write.json(
            f"{folder}/report", ignoreNullFields=False
        )
    _log.info("wrote edge scores, clusters and their report to %s", folder)
    return JobOutput(spark, folder)


def _read_graph(
    spark: SparkSession, input_path: str, folder: str, min_shared: int, strict: bool
) -> Graph:
    return build_graph(
        read_interactions(
            spark, input_path, None if strict else f"{folder}/quarantine"
        ),
        min_shared,
    )
