"""Helpers for broadcasting data of bounded size: a model together with its code, or one block of a query set."""

import math
import pickle
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.plans.scratch import materialize, materialize_measuring, row_count

# Average size of a hash partition relative to the block limit. The headroom means few partitions need a second block.
_TARGET_FILL_RATIO = 0.9


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size to executors that may not be able to import its class."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


@contextmanager
def sharing(spark: SparkSession, model: object) -> Iterator[Broadcast]:
    """Broadcast an object with :func:`broadcast_model` and destroy the broadcast on exit.

    Results that depend on the broadcast must be materialized before the ``with`` block ends.
    """
    broadcast = broadcast_model(spark, model)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def iter_bounded_blocks(
    df: DataFrame, row_size: Column, limit: int
) -> Iterator[pa.Table]:
    """Yield all rows as Arrow tables whose total ``row_size`` exceeds ``limit`` by at most the size of one row."""
    indexed_df = df.withColumns(
        {"_row": F.monotonically_increasing_id(), "_size": row_size}
    )
    indexed_df, metrics = materialize_measuring(
        indexed_df, total=F.zeroifnull(F.sum("_size"))
    )
    if metrics["total"] <= limit:
        if row_count(indexed_df):
            yield indexed_df.select(df.columns).toArrow().combine_chunks()
        return
    partition_id = F.pmod(
        F.xxhash64("_row"),
        F.lit(math.ceil(metrics["total"] / (_TARGET_FILL_RATIO * limit))),
    )
    block_id = F.expr(
        f"(sum(_size) OVER (PARTITION BY _part ORDER BY _row) - _size) div {limit}"
    )
    partitioned_df = materialize(
        indexed_df.withColumn("_part", partition_id).withColumn("_block", block_id)
    )
    for partition_id, block_id in (
        partitioned_df.select("_part", "_block").distinct().collect()
    ):
        yield partitioned_df.filter(
            f"_part = {partition_id} AND _block = {block_id}"
        ).select(df.columns).toArrow().combine_chunks()


class _PickleByValue:
    """Wrapper that serializes an object with cloudpickle and unpickles as that object.

    Broadcasts use plain pickle, which would only store a reference to the class.
    """

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
