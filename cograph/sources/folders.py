"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's immediate children, or return an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def relative_file_path(spark: SparkSession, path: str, uri: Column) -> Column:
    """Convert a file URI to a decoded path relative to the deepest directory in ``path`` before any glob pattern."""
    file_system, base_path = resolve_hadoop_path(
        spark, re.sub(r"[^/]*[*?{\[].*", "", path) or "."
    )
    depth = (
        file_system.makeQualified(base_path).depth()
        - file_system.getFileStatus(base_path).isFile()
    )
    relative_uri = F.regexp_replace(
        uri, rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/", ""
    )
    return F.url_decode(F.replace(relative_uri, F.lit("+"), F.lit("%2B")))
