"""Common DataFrame helpers for unions, lookup joins and repartitioning."""

import math
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.plans.scratch import materialize

_MIN_ROWS_PER_TASK = 60_000
_MAX_ROWS_PER_TASK = 2_000_000
_TASK_WAVES = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def max_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks beyond which a stage gains no parallelism on this cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, _TASK_WAVES * spark.sparkContext.defaultParallelism)


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks, at least one per core, for a compute-heavy step over ``num_rows`` rows."""
    target_tasks = min(math.ceil(num_rows / _MIN_ROWS_PER_TASK), max_parallelism(spark))
    return max(
        spark.sparkContext.defaultParallelism,
        target_tasks,
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
    )


def repartition_for_fanout(
    df: DataFrame, estimated_rows: int, key: str, *extra_keys: str
) -> DataFrame:
    """Repartition ``df`` by key across all cores ahead of a step that multiplies its rows.

    Adaptive query execution coalesces partitions by input size, which would leave such a step with too few tasks.
    """
    return df.repartition(task_count(df.sparkSession, estimated_rows), key, *extra_keys)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on every column of ``keys``.

    The distinct keys are materialized first because Spark cannot split skewed partitions in a join with an aggregate.
    """
    return df.join(materialize(keys.distinct()), keys.columns, "left_semi")


def hide_partitioning(aggregated_df: DataFrame) -> DataFrame:
    """Hide an aggregate's output partitioning so Spark can split skewed partitions in a join with it."""
    return aggregated_df.coalesce(max_parallelism(aggregated_df.sparkSession))


def with_ends(
    edges: DataFrame,
    vertices: DataFrame,
    how: str = "inner",
    join: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    """Join ``vertices`` to both edge endpoints on ``id``, adding each vertex column ``x`` as ``src_x`` and ``dst_x``."""
    payload_cols = [name for name in vertices.columns if name != "id"]
    for endpoint in ("src", "dst"):
        prefixed_cols = [
            F.col(name).alias(f"{endpoint}_{name}") for name in payload_cols
        ]
        edges = join(
            edges,
            vertices.select(F.col("id").alias(endpoint), *prefixed_cols),
            endpoint,
            how,
        )
    return edges


def unpivot_endpoints(edges: DataFrame, name: str, *payload_cols: str) -> DataFrame:
    """Unpivot ``src_<name>`` and ``dst_<name>`` into distinct ``id, <name>`` rows; the inverse of :func:`with_ends`."""
    return edges.selectExpr(
        f"stack(2, src, src_{name}, dst, dst_{name}) AS (id, {name})", *payload_cols
    ).distinct()
