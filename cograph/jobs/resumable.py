"""A checkpointed job for exact edge betweenness that can be interrupted and resumed at any point.

The job folder contains ``graph``, written once with the scores that need no search and the batch assignment
of each remaining root; ``progress``, with the partial edge loads of each completed batch; and ``scores``,
which is published only after all batches complete.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.operators.centrality import reduce_graph, sum_edge_loads
from cograph.operators.components import cluster_sizes
from cograph.operators.projection import MIN_SHARED, corating_edges
from cograph.plans.scratch import scratch_scope
from cograph.plans.search import EDGE_LOADS, search
from cograph.plans.split import split_graph, split_by_cluster_id
from cograph.sources.commits import CommitLog

_log = logging.getLogger(__name__)

# Components with at most this many vertices are cheap, so each is assigned to one batch and read only once.
_SMALL_COMPONENT_THRESHOLD = 256

_EDGES_SCHEMA = "cluster_id long, src long, dst long, src_mass double, dst_mass double"
_SCORES_SCHEMA = "src long, dst long, betweenness double"


class ResumableBetweenness:
    """A resumable betweenness job for one co-rating graph. Once the graph is saved, reruns skip reading the input."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batches: int = 16,
        min_shared: int = MIN_SHARED,
    ):
        if batches < 1:
            raise ValueError(f"batches must be at least 1, got {batches}")
        self._spark = spark
        self._batches = batches
        self._min_shared = min_shared
        # Use a separate folder per configuration so checkpoints from different settings are never mixed.
        folder = f"{folder}/shared-{min_shared}-batches-{batches}"
        self._graph = CommitLog(spark, f"{folder}/graph")
        self._progress = CommitLog(spark, f"{folder}/progress")
        self._scores = CommitLog(spark, f"{folder}/scores")

    def pending_batches(self) -> list[int]:
        """Return the ids of the batches whose edge loads have not been committed."""
        completed = {commit.version for commit in self._progress.newest_first()}
        return [batch for batch in range(self._batches) if batch not in completed]

    def scores(self) -> DataFrame | None:
        """Return the published ``src, dst, betweenness`` rows, or None if the job has not finished."""
        published = self._scores.latest()
        return None if published is None else self._read(published.path, _SCORES_SCHEMA)

    def run(
        self, interactions: DataFrame, max_batches: int | None = None
    ) -> DataFrame | None:
        """Resume from the last checkpoint, process up to ``max_batches`` batches, and return :meth:`scores`."""
        if self._scores.latest() is None:
            with scratch_scope(self._spark):
                if self._graph.latest() is None:
                    self._save_graph(interactions)
                self._score(self.pending_batches()[:max_batches])
                if not self.pending_batches():
                    self._publish()
        return self.scores()

    def _save_graph(self, interactions: DataFrame) -> None:
        reduced, known_scores = reduce_graph(
            split_graph(corating_edges(interactions, self._min_shared))
        )
        batch = f"pmod(xxhash64(IF(size <= {_SMALL_COMPONENT_THRESHOLD}, cluster_id, id)), {self._batches}) AS batch"
        roots = reduced.labels.join(
            cluster_sizes(reduced.labels), "cluster_id"
        ).selectExpr("id", "cluster_id", batch)
        with self._graph.writing("graph") as path:
            reduced.edges().write.parquet(f"{path}/edges")
            known_scores.write.parquet(f"{path}/known")
            roots.write.parquet(f"{path}/roots")

    def _score(self, batches: list[int]) -> None:
        graph_path = self._graph.latest().path
        roots = self._read(
            f"{graph_path}/roots", "id long, cluster_id long, batch long"
        )
        split = split_by_cluster_id(self._read(f"{graph_path}/edges", _EDGES_SCHEMA))
        for batch in batches:
            with self._progress.writing("batch", batch) as path, scratch_scope(
                self._spark
            ):
                batch_roots = roots.filter(F.col("batch") == batch).selectExpr(
                    "id AS root", "cluster_id"
                )
                loads = search(split, EDGE_LOADS, batch_roots)
                loads.groupBy("cluster_id", "src", "dst").agg(
                    F.sum("load").alias("load")
                ).write.parquet(path)
            _log.info("saved batch %d of %d", batch + 1, self._batches)

    def _publish(self) -> None:
        path_by_batch = {
            commit.version: commit.path for commit in self._progress.newest_first()
        }
        loads = self._spark.read.schema(EDGE_LOADS.schema).parquet(
            *path_by_batch.values()
        )
        known_scores = self._read(f"{self._graph.latest().path}/known", _SCORES_SCHEMA)
        with self._scores.writing("scores") as path:
            sum_edge_loads(loads).drop("cluster_id").unionByName(
                known_scores
            ).write.parquet(path)

    def _read(self, path: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(path)
