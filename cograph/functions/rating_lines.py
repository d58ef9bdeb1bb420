"""Field parsers for rating lines in the format ``user,product,rating,epoch seconds``.

Only spaces are trimmed, quoting is not supported, and fields after the fourth are ignored. A field
that is missing or does not match its pattern is parsed as null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact header line of a rating export. It may be absent or repeated anywhere in a file.
HEADER = "userID,productID, rating, timestamp"

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_EPOCH_SECONDS_PATTERN = r"[0-9]{1,10}"


def user_id(line_col: str) -> Column:
    """Parse the first field as a 64-bit integer."""
    return _extract_field(line_col, 0, _INTEGER_PATTERN).try_cast("long")


def product_id(line_col: str) -> Column:
    """Parse the second field as a 64-bit integer."""
    return _extract_field(line_col, 1, _INTEGER_PATTERN).try_cast("long")


def parse_rating(line_col: str) -> Column:
    """Parse the third field as an unsigned decimal number, without range validation."""
    return _extract_field(line_col, 2, _DECIMAL_PATTERN).try_cast("double")


def rated_at(line_col: str) -> Column:
    """Parse the fourth field, epoch seconds of at most ten digits, as a timestamp."""
    return F.timestamp_seconds(
        _extract_field(line_col, 3, _EPOCH_SECONDS_PATTERN).try_cast("long")
    )


def _extract_field(line_col: str, index: int, pattern: str) -> Column:
    return F.regexp_extract(
        line_col, rf"^{'[^,]*+,' * index} *({pattern}) *(?:,|\z)", 1
    )
