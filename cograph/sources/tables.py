"""Input tables for the built-in queries, each stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

# The columns that the queries use. Explicit schemas save an inference job per read and fail early on a type mismatch.
SCHEMAS = {
    "ratings": "user_id long, product_id long, rating double, rated_at timestamp, loaded_at timestamp",
    "rating_lines": "file_name string, line_no long, line string",
    "rating_changes": "change_id long, user_id long, product_id long, op string, rating double, changed_at timestamp",
    "user_links": "src long, dst long, linked_at timestamp",
    "link_removals": "src long, dst long",
    "root_users": "user_id long",
    "path_requests": "request_id long, src long, dst long",
    "reviewers": "user_id long, joined_at timestamp, club_id long, interest string, is_abusive boolean",
    "products": "product_id long, category string, title string",
    "orders": "o_orderkey long, o_custkey long",
    "lineitem": "l_orderkey long, l_partkey long",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
