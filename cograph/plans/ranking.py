"""Skew-resistant ranks, running totals and sorted lists that never sort an entire hot group in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cograph.plans.salting import salted_join, hot_key_threshold
from cograph.plans.scratch import materialize, materialize_measuring
from cograph.settings import MAX_TASK_EDGES

Order = Sequence[Column | str]

_CHUNK_BITS = 16
_SLOTS_PER_TASK = 64


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("long")
    )


def with_rank(rows: DataFrame, order: Order) -> DataFrame:
    """Add ``rank``, the 1-based position in a total ordering of all rows.

    Rows are numbered within each range partition of a distributed sort, then offset by the row count of
    the preceding partitions. Only one row per partition goes through the global window and the broadcast.
    """
    numbered = materialize(
        materialize(rows)
        .orderBy(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _number",
        )
    )
    offsets = (
        numbered.groupBy("_range")
        .agg(F.count("*").alias("length"), F.max("_number").alias("last"))
        .selectExpr("_range", "sum(length) OVER (ORDER BY _range) - last AS _shift")
    )
    return numbered.join(F.broadcast(offsets), "_range").select(
        F.expr("_number + _shift AS rank"), *rows.columns
    )


def with_group_rank(rows: DataFrame, group: str, order: Order) -> DataFrame:
    """Add a 1-based ``rank`` within each group and the group's size as ``group_rows``. Groups may be of any size."""
    ranked = with_rank(rows, [group, *order])
    group_stats, metrics = materialize_measuring(
        ranked.groupBy(group).agg(
            F.min("rank").alias("_first"), F.count("*").alias("group_rows")
        ),
        total=F.zeroifnull(F.sum("group_rows")),
        largest=F.zeroifnull(F.max("group_rows")),
    )
    join = (
        salted_join
        if metrics["largest"] > hot_key_threshold(rows.sparkSession, metrics["total"])
        else DataFrame.join
    )
    return (
        join(ranked, group_stats, group)
        .withColumn("rank", F.expr("rank - _first + 1"))
        .drop("_first")
    )


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    position_col: str,
    max_position: int,
    columns: Sequence[str],
) -> DataFrame:
    """Replace ``columns`` with their cumulative sums ordered by ``position_col``, which is unique within a group.

    Positions from 0 to ``max_position`` are split into chunks. One window runs within each chunk and another
    over the chunk totals, so no window partition exceeds the square root of the number of positions.
    If every group fits in one task, a single window is used instead.
    """
    max_group_rows = MAX_TASK_EDGES.of(rows.sparkSession)
    if group and (
        max_position <= max_group_rows
        or _groups_within_limit(rows, group, max_position, max_group_rows)
    ):
        group_window = (
            Window.partitionBy(*group)
            .orderBy(position_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return rows.withColumns(
            {name: F.sum(name).over(group_window) for name in columns}
        )
    rows = rows.withColumn(
        "_stretch", F.expr(f"{position_col} div {math.isqrt(max_position) + 1}")
    )
    chunk_keys = [*group, "_stretch"]
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = (
        rows.groupBy(*chunk_keys)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *chunk_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
                for name in columns
            ),
        )
    )
    chunk_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(chunk_window) + F.zeroifnull(f"_earlier_{name}")
        for name in columns
    }
    return (
        rows.join(chunk_offsets, chunk_keys)
        .withColumns(totals)
        .select(*rows.columns)
        .drop("_stretch")
    )


def collect_id_lists(rows: DataFrame, group: str, member_col: str) -> DataFrame:
    """Return each group's distinct members as a sorted, comma-separated ``ids`` string, and their count as ``size``.

    Members are deduplicated, sorted and formatted in chunks of at most 65,536 consecutive ids, so a hot
    group is spread across tasks. The final aggregation only concatenates the formatted chunks.
    """
    chunks = (
        rows.groupBy(group, F.shiftright(member_col, _CHUNK_BITS).alias("run"))
        .agg(F.sort_array(F.collect_set(member_col)).alias("members"))
        .selectExpr(
            group, "run", "size(members) AS size", "array_join(members, ',') AS text"
        )
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("run", "text")))
    return chunks.groupBy(group).agg(
        F.array_join(sorted_chunks["text"], ",").alias("ids"),
        F.sum("size").alias("size"),
    )


def _groups_within_limit(
    rows: DataFrame, group: Sequence[str], estimated_rows: int, max_group_rows: int
) -> bool:
    """Return True if no group can exceed ``max_group_rows``. Counting by hash bucket keeps the shuffle small."""
    bucket = F.pmod(
        F.xxhash64(*group),
        F.lit(_SLOTS_PER_TASK * math.ceil(estimated_rows / max_group_rows)),
    )
    return (
        rows.groupBy(bucket).count().filter(F.col("count") > max_group_rows).isEmpty()
    )
