"""Validation and ingestion of rating exports, given as ``file_name, line_no, line`` rows.

Use :func:`cograph.sources.rating_text.read_numbered_lines` to read text files into this schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.functions import rating_lines as fields
from cograph.plans.scratch import materialize, scratch_scope
from cograph.sources.rating_text import classify_lines
from cograph.sources.versioned import VersionedTable


def validate_rating_files(lines: DataFrame, malformed_path: str) -> DataFrame:
    """Report which files would fail a strict read, and write their malformed lines to a new table.

    Returns ``file_name, lines, headers, readable, malformed, first_bad_line, passes``.
    """
    classified = classify_lines(lines)
    classified.filter("is_malformed").select(
        "file_name", "line_no", "line"
    ).write.parquet(malformed_path)
    return classified.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if("is_header").alias("headers"),
        F.count_if("is_readable").alias("readable"),
        F.count_if("is_malformed").alias("malformed"),
        F.expr("min(line_no) FILTER (WHERE is_malformed) AS first_bad_line"),
        F.expr("NOT bool_or(is_malformed) AS passes"),
    )


class RatingsStore:
    """A typed ratings table and a quarantine table for malformed lines, loaded idempotently per file."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        base_schema = "file_name string, line_no long"
        ratings_schema = f"{base_schema}, user_id long, product_id long, rating double, rated_at timestamp"
        self.ratings = VersionedTable(
            spark, f"{folder}/ratings", ratings_schema, ["file_name"]
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", f"{base_schema}, line string", ["file_name"]
        )

    def load(self, lines: DataFrame) -> None:
        """Upsert a batch of complete files. Reloading a file replaces its rows; no other rows are rewritten."""
        with scratch_scope(self._spark):
            parsed = materialize(
                classify_lines(lines).withColumns(
                    {
                        "rating": fields.parse_rating("line"),
                        "rated_at": fields.rated_at("line"),
                        "line": F.expr("IF(is_malformed, line, NULL)"),
                    }
                )
            )
            file_names = parsed.select("file_name").distinct()
            self.quarantine.merge(parsed.filter("is_malformed"), deletes=file_names)
            self.ratings.merge(parsed.filter("is_readable"), deletes=file_names)
