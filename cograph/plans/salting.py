"""Salted joins for skewed keys. They do not rely on adaptive query execution."""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.graph import arcs
from cograph.plans.scratch import materialize, materialize_measuring, row_count
from cograph.plans.shapes import max_parallelism, with_ends
from cograph.settings import HOT_GROUP_ROWS, MAX_BROADCAST_ROWS

_SLOTS_PER_TASK = 16


def hot_key_threshold(spark: SparkSession, rows: int) -> int:
    """Return the row count above which a key is considered hot, given a total of ``rows`` rows."""
    return max(HOT_GROUP_ROWS.of(spark), math.ceil(rows / max_parallelism(spark)))


class HotKeys:
    """Skew statistics for ``key`` in ``rows``, computed once and reusable across joins.

    Rows are counted by hash bucket, so the count's shuffle does not grow with key cardinality. A bucket that exceeds
    one task's share of the rows gets one salt value per share.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._slots = _SLOTS_PER_TASK * max_parallelism(rows.sparkSession)
        bucket_counts, metrics = materialize_measuring(
            rows.select(self._slot(key).alias("slot")).groupBy("slot").count(),
            total=F.zeroifnull(F.sum("count")),
            highest=F.zeroifnull(F.max("count")),
        )
        threshold = hot_key_threshold(rows.sparkSession, metrics["total"])
        salt_counts = bucket_counts.filter(f"count > {threshold}").selectExpr(
            "slot", f"ceil(count / {threshold})"
        )
        self._lanes = salt_counts if metrics["highest"] > threshold else None

    def join(
        self, rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``rows`` to ``table`` on ``key``, which must have the same type on both sides.

        Rows of ``table`` in a hot bucket are replicated to each of its salt values, which adds about a sixteenth to
        ``table`` if its keys are unique. The salt for ``rows`` comes from the input partition id, so even duplicate
        rows are spread out and a retried task assigns the same salts.
        """
        if self._lanes is None:
            return rows.join(table, key, how)
        bucket_col, salt_col = (
            f"_{prefix}_{uuid.uuid4().hex}" for prefix in ("slot", "lane")
        )
        # There are always fewer hot buckets than tasks, which bounds the size of the broadcast.
        hot_buckets = F.broadcast(self._lanes.toDF(bucket_col, salt_col))

        def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
            with_salt_counts = df.withColumn(bucket_col, self._slot(key)).join(
                hot_buckets, bucket_col, "left"
            )
            return with_salt_counts.withColumn(
                salt_col, salt_fn(F.coalesce(salt_col, F.lit(1)))
            ).drop(bucket_col)

        salted_rows = add_salt(
            rows, lambda num_salts: F.spark_partition_id() % num_salts
        )
        replicated_table = add_salt(
            table, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_rows.join(replicated_table, [key, salt_col], how).drop(salt_col)

    def _slot(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._slots))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    table_rows: float = math.inf,
) -> DataFrame:
    """Run a single :meth:`HotKeys.join`. The keys of ``rows`` are read twice, so materialize expensive inputs first.

    ``table_rows`` is a guaranteed upper bound on the row count of a narrow ``table``. If it is low enough, the table
    is broadcast instead.
    """
    return _choose_join_strategy(rows, key, table_rows)(rows, table, key, how)


def with_salted_ends(
    edges: DataFrame,
    vertices: DataFrame,
    how: str = "inner",
    table_rows: float = math.inf,
) -> DataFrame:
    """Like :func:`~cograph.plans.shapes.with_ends`, but salt the edges of hub vertices across several tasks."""
    return with_ends(
        edges, vertices, how, _choose_join_strategy(arcs(edges), "id", table_rows)
    )


def split_by_group_size(
    rows: DataFrame, key: str, max_group_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of at most ``max_group_rows`` rows and larger groups.

    ``key`` must not be null. The second result is None if there are no larger groups.
    """
    large_keys = materialize(
        rows.groupBy(key)
        .agg(F.expr(f"count(*) > {max_group_rows} AS _is_large"))
        .filter("_is_large")
    )
    if not row_count(large_keys):
        return rows, None
    flagged = salted_join(rows, large_keys, key, "left")
    return flagged.filter("_is_large IS NULL").select(rows.columns), flagged.filter(
        "_is_large"
    ).select(rows.columns)


def _choose_join_strategy(
    rows: DataFrame, key: str, table_rows: float
) -> Callable[..., DataFrame]:
    if table_rows > MAX_BROADCAST_ROWS.of(rows.sparkSession):
        return HotKeys(rows, key).join
    return lambda df, table, *join_args: df.join(F.broadcast(table), *join_args)
