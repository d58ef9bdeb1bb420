"""Skew-tolerant joins against a lookup table with unique keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.llm.columns import flatten_struct, unique_column_name
from cograph.plans.salting import salted_join
from cograph.plans.scratch import materialize, row_count

_MOST_BROADCAST_ROWS = 100_000


def join_lookup_struct(
    rows: DataFrame, lookup: DataFrame, **keys: Column
) -> tuple[DataFrame, str]:
    """Left-join ``lookup`` with null-safe equality. It must be narrow and unique on the columns named by ``keys``.

    Its non-key columns are added as a single struct column, whose name is returned and does not collide with any
    column of ``rows``. Uses a broadcast join if the lookup's row count is small, and :func:`salted_join` otherwise.
    """
    lookup, key_col, payload_col = (
        materialize(lookup),
        unique_column_name("key"),
        unique_column_name("found"),
    )
    payload = F.struct(*(name for name in lookup.columns if name not in keys))
    entries = lookup.select(F.struct(*keys).alias(key_col), payload.alias(payload_col))
    rows = rows.withColumn(
        key_col, F.struct(*(value.alias(name) for name, value in keys.items()))
    )
    if row_count(lookup) <= _MOST_BROADCAST_ROWS:
        return (
            rows.join(F.broadcast(entries), key_col, "left").drop(key_col),
            payload_col,
        )
    return salted_join(rows, entries, key_col, "left").drop(key_col), payload_col


def join_lookup_columns(
    rows: DataFrame, lookup: DataFrame, **keys: Column
) -> DataFrame:
    """Like :func:`join_lookup_struct`, but add the non-key columns of ``lookup`` as top-level columns."""
    return flatten_struct(*join_lookup_struct(rows, lookup, **keys))
