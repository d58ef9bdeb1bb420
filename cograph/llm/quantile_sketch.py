"""Mergeable quantile sketches stored as DataFrame rows, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch counts values in geometrically growing buckets, so quantile estimates have a relative error of at most 1%.
Merging sums the bucket counts, so the result is independent of partitioning, and sketches from separate batches
can be stored and combined. Values from 1e-9 to 1e9 need about 2,000 buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(1 << 31)


def build_sketch(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build a ``keys, bucket, count`` sketch of a non-negative numeric column, ignoring nulls."""
    bucket = F.when(
        F.col(value_column) > 0,
        F.ceil(F.log(value_column) / math.log(_BUCKET_GROWTH_FACTOR)),
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def winsorized_quantile_values(
    sketches: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Resample each sketch to a sketch of ``size`` values at evenly spaced quantiles, clipped to the quartiles."""

    def cumulative_count_sql(rank: str) -> str:
        scaled_rank = f"(2 * {size} * {rank} + total) div (2 * total)"
        return f"CASE WHEN 4 * {rank} < total THEN 0 WHEN 4 * {rank} < 3 * total THEN {scaled_rank} ELSE {size} END"

    window = Window.partitionBy(*keys)
    rank_columns = {
        "reached": F.sum("count").over(window.orderBy("bucket")),
        "total": F.sum("count").over(window),
    }
    count_expr = f"{cumulative_count_sql('reached')} - {cumulative_count_sql('(reached - count)')} AS count"
    return (
        sketches.withColumns(rank_columns)
        .selectExpr(*keys, "bucket", count_expr)
        .filter("count > 0")
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return ``keys, count`` and one column per entry in ``quantiles``.

    Each estimate is the smallest value whose cumulative fraction is at least the requested quantile.
    """
    window = Window.partitionBy(*keys)
    cdf = sketches.withColumn(
        "share",
        F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window),
    )
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = [
        F.min(F.when(F.col("share") >= quantile, bucket_value)).alias(name)
        for name, quantile in quantiles.items()
    ]
    return cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
