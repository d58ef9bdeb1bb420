"""Column expressions shared by the text operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DIGEST_BYTES = 16


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the raw bytes of the ``text`` column."""
    return text_or_empty().cast("binary")


def valid_utf8_bytes() -> Column:
    """Return ``text`` as valid UTF-8 bytes, substituting the replacement character for invalid sequences."""
    return F.make_valid_utf8(text_or_empty()).cast("binary")


def digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 of ``content``, for use as a join key."""
    return F.substring(F.unhex(F.sha2(content, 256)), 1, DIGEST_BYTES)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for each array element."""
    return F.transform(F.array(value), body)[0]


def unique_column_name(prefix: str) -> str:
    """Generate a random column name to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().int % 10**12}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields as columns."""
    temp_col = unique_column_name("fields")
    return flatten_struct(df.withColumn(temp_col, struct), temp_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields as top-level columns."""
    return df.withColumns(
        {name: F.col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)
