"""A skew-resistant self-join that splits hot keys into tiles, so no single task processes an entire hot key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cograph.plans.shapes import max_parallelism, repartition_for_fanout
from cograph.settings import HOT_GROUP_ROWS


def tiled_pairs(
    df: DataFrame, keys: Sequence[str], estimated_rows: int, asks: str = "true"
) -> DataFrame:
    """Self-join ``df`` on ``keys`` and return each unordered pair once, as ``keys, low, high``.

    ``df`` has about ``estimated_rows`` rows, with the key columns, a ``member`` that is unique within its key, and
    ``group_rows``, a single row count estimate per key. ``low`` and ``high`` are the two members in ascending order.
    ``asks`` is a SQL predicate; two rows are compared only if at least one of them satisfies it.

    A hot key's members are hashed into blocks, and each pair of blocks forms a tile with its own join
    key. If ``asks`` is always true, both sides of the join reuse the same shuffle.
    """
    spark = df.sparkSession
    max_blocks = math.isqrt(4 * max_parallelism(spark))
    num_blocks_expr = f"CAST(greatest(1, least(ceil(group_rows / {HOT_GROUP_ROWS.of(spark)}), {max_blocks})) AS int)"
    block_expr = f"pmod(hash(member), {num_blocks_expr}) AS block"
    other_block_expr = f"explode(sequence(0, {num_blocks_expr} - 1)) AS other"
    tile_keys = [*keys, "tile_row", "tile_column"]
    tiles = df.selectExpr(
        *keys, "member", f"{asks} AS asks", block_expr, other_block_expr
    ).selectExpr(
        *keys,
        "least(block, other) AS tile_row",
        "greatest(block, other) AS tile_column",
        "member",
        "block",
        "asks",
    )
    tiles = repartition_for_fanout(tiles, estimated_rows, *tile_keys)
    return (
        tiles.filter("asks")
        .toDF(*tile_keys, "one", "one_block", "one_asks")
        .hint("merge")
        .join(tiles.toDF(*tile_keys, "other", "other_block", "other_asks"), tile_keys)
        .filter(
            "(one < other OR NOT other_asks) AND (one_block <> other_block OR tile_row = tile_column)"
        )
        .selectExpr(*keys, "least(one, other) AS low", "greatest(one, other) AS high")
    )
