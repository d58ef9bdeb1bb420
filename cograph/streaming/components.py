"""Incremental connected components over a stream of links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cograph.graph import normalize_edges
from cograph.operators.components import cluster_sizes
from cograph.plans.contraction import component_labels
from cograph.plans.shapes import with_ends
from cograph.sources.versioned import VersionedTable
from cograph.streaming.batches import start_foreach_batch


class ComponentTracker:
    """Maintains each vertex's component label, which is the smallest vertex id in the component.

    Links are not stored. Each batch's links are mapped to edges between the current components, and only new
    vertices and vertices relabeled by a component merge are upserted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._labels = VersionedTable(
            spark, f"{folder}/labels", "id long, cluster_id long", ["id"]
        )

    def start(
        self, links_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming a stream of ``src, dst``. Self-loops and links with a null endpoint are ignored."""
        valid_links_df = links_df.filter("src <> dst").select("src", "dst")
        return [
            start_foreach_batch(
                valid_links_df, f"{self._folder}/checkpoint", self._absorb, interval
            )
        ]

    def read(self) -> DataFrame:
        """Return ``id, cluster_id, size`` as of the last completed micro-batch."""
        labels_df = self._labels.read()
        return labels_df.join(cluster_sizes(labels_df), "cluster_id").select(
            "id", "cluster_id", "size"
        )

    def _absorb(self, links_df: DataFrame, version: int) -> None:
        labels_df = self._labels.read(version - 1)
        component_edges_df = with_ends(links_df, labels_df, "left").selectExpr(
            "coalesce(src_cluster_id, src) AS src",
            "coalesce(dst_cluster_id, dst) AS dst",
        )
        merged_labels_df = component_labels(normalize_edges(component_edges_df))
        label_mapping_df = merged_labels_df.filter("id <> cluster_id").toDF(
            "cluster_id", "absorbed_by"
        )
        relabeled_df = labels_df.join(label_mapping_df, "cluster_id").select(
            "id", "absorbed_by"
        )
        self._labels.merge(
            merged_labels_df.join(labels_df, "id", "left_anti").union(relabeled_df),
            version=version,
        )
