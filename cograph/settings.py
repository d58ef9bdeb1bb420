"""Tuning settings read from the Spark session. They affect how work is partitioned, but never an exact result."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting that can be overridden by the Spark config property ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, got {value}")
        return value


# Maximum edges a single task may hold in memory. Larger inputs are processed with distributed joins.
MAX_TASK_EDGES = Setting("spark.cograph.task.maxEdges", 1_000_000)

# Maximum (root, edge) pairs visited per batch of a join-based traversal.
MAX_BATCH_VISITS = Setting("spark.cograph.search.maxBatchVisits", 500_000_000)

# Maximum (vertex, root) pairs held per task when scoring the edges of a large component.
MAX_TILE_CELLS = Setting("spark.cograph.search.maxTileCells", 16_000_000)

# Components with more vertices than this, or too many edges for one task, are reduced before traversal.
MAX_WHOLE_VERTICES = Setting("spark.cograph.search.maxWholeVertices", 4_000)

# Groups with more rows than this are treated as hot keys and are never naively paired in a single task.
HOT_GROUP_ROWS = Setting("spark.cograph.pairs.hotGroupRows", 256)

# Maximum row count for broadcasting a narrow table. A broadcast join avoids having to count hot keys.
MAX_BROADCAST_ROWS = Setting("spark.cograph.join.maxBroadcastRows", 100_000)

# Number of buckets in a stored table, fixed at the first write. Aim for a few gigabytes per bucket.
TABLE_BUCKETS = Setting("spark.cograph.table.buckets", 8)
