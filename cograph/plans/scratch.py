"""Intermediate (scratch) tables in the shared directory set by ``spark.checkpoint.dir``.

Materializing a step's result truncates the lineage of an iterative job and survives executor loss.
It also gives the next step accurate size statistics, so Spark broadcasts only tables known to be small,
and puts a plain scan on both sides of a join, the plan shape Spark needs to split skewed partitions.

Large numeric tables are compressed, unless that would make Spark mistake them for small ones.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cograph.session import session_settings
from cograph.sources.folders import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark estimates broadcast size from file size, which tracks row count only for uncompressed, plain-encoded pages.
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
_COMPRESSED_OPTIONS = {"compression": "zstd"}
_FAST_COMPRESSION_OPTIONS = _COMPRESSED_OPTIONS | {
    "parquet.compression.codec.zstd.level": "1"
}
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}
_LARGE_ROWS = 2_000_000
_LARGE_TABLE_ROWS = 100_000_000


@dataclass(frozen=True)
class _ScratchTableInfo:
    path: str
    rows: int


_run_dirs: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_scratch_tables: WeakKeyDictionary[DataFrame, _ScratchTableInfo] = WeakKeyDictionary()
_large_names: set[str] = set()
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to the system temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path inside a directory that this run creates and deletes on exit."""
    return f"{_scope_dir.get() or _get_run_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, so long-running jobs do not leak them."""
    scope_path = new_scratch_path(spark, "scope")
    token = _scope_dir.set(scope_path)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        _remove(spark, scope_path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each query's shuffle files as soon as it finishes instead of at garbage collection."""
    return session_settings(spark, _SHUFFLE_CLEANUP_CONF)


def materialize(rows: DataFrame, expected_rows: int = 0) -> DataFrame:
    """Write ``rows`` to a scratch table and return a scan of it. An existing scratch table is returned unchanged.

    A table is treated as large if it is derived from a large table, or if the ``expected_rows`` estimate is large.
    """
    if rows in _scratch_tables:
        return rows
    return (
        materialize_large(rows)
        if expected_rows >= _LARGE_TABLE_ROWS
        else materialize_measuring(rows, expected_rows)[0]
    )


def materialize_measuring(
    rows: DataFrame, expected_rows: int = 0, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to a scratch table and compute the global aggregates in ``metrics`` in the same pass."""
    return _write_with_adaptive_compression(
        rows, new_scratch_path(rows.sparkSession, "table"), metrics, expected_rows
    )


def materialize_large(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for a table about as large as the job's input.

    The table is compressed and its upstream shuffle files are deleted immediately. Spark underestimates
    the size of compressed files, so do not use the result as the small side of a join.
    """
    with eager_shuffle_cleanup(rows.sparkSession):
        return _write(
            rows, new_scratch_path(rows.sparkSession, "table"), {}, _COMPRESSED_OPTIONS
        )[0]


def materialize_bucketed(rows: DataFrame, num_buckets: int, *keys: str) -> DataFrame:
    """Write ``rows`` as a bucketed table, so joins on ``keys`` shuffle only the other side.

    Bucketing metadata requires a catalog table. The returned scan retains it, so the entry is dropped immediately.
    """
    spark = rows.sparkSession
    name = f"cograph_{uuid.uuid4().hex}"
    writer = (
        rows.repartition(num_buckets, *keys)
        .write.options(**_UNCOMPRESSED_OPTIONS)
        .bucketBy(num_buckets, *keys)
    )
    writer.saveAsTable(name, "parquet", path=new_scratch_path(spark, "buckets"))
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``compute`` to a scratch table and delete any intermediate tables it created."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_with_adaptive_compression(compute(), path, {})[0]


def row_count(rows: DataFrame) -> int:
    """Return the row count. Scratch tables use their recorded count and do not trigger a job."""
    return _scratch_tables[rows].rows if rows in _scratch_tables else rows.count()


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables owned by the caller. No plan may read them afterwards."""
    for table in tables:
        _remove(table.sparkSession, _scratch_tables.pop(table).path)


def _write_with_adaptive_compression(
    rows: DataFrame, path: str, metrics: dict[str, Column], expected_rows: int = 0
) -> tuple[DataFrame, dict[str, Any]]:
    is_slow_to_compress = re.search(
        "string|binary|array<(double|float)", rows.schema.simpleString()
    )
    if is_slow_to_compress or not (
        expected_rows >= _LARGE_ROWS or _reads_large_table(rows)
    ):
        return _write(rows, path, metrics)
    compressed, metric_values = _write(
        rows, f"{path}-compressed", metrics, _FAST_COMPRESSION_OPTIONS
    )
    if not _has_broadcast_risk(compressed):
        return compressed, metric_values
    uncompressed, _ = _write(compressed, path, {})
    drop_scratch_tables(compressed)
    return uncompressed, metric_values


def _reads_large_table(rows: DataFrame) -> bool:
    return bool(_large_names) and any(
        path.split("/")[-2] in _large_names for path in rows.inputFiles()
    )


def _has_broadcast_risk(compressed: DataFrame) -> bool:
    """Return whether Spark might broadcast a projection of the table only because compression makes it look small."""
    spark = compressed.sparkSession
    schema_str = compressed.schema.simpleString()
    broadcast_threshold = spark._jconf.autoBroadcastJoinThreshold()
    num_fields = schema_str.count(",") + 1
    if (
        not re.search("array<|map<", schema_str)
        and 8 * num_fields * row_count(compressed) <= broadcast_threshold
    ):
        return False
    file_system, hadoop_path = resolve_hadoop_path(
        spark, _scratch_tables[compressed].path
    )
    # Spark scales the file size by the projected row width, counting one extra 8-byte word of overhead per row.
    return (
        file_system.getContentSummary(hadoop_path).getLength() * 2 / (num_fields + 1)
        <= broadcast_threshold
    )


def _write(
    rows: DataFrame,
    path: str,
    metrics: dict[str, Column],
    pages: dict[str, str] = _UNCOMPRESSED_OPTIONS,
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(observation, F.expr("count(1) AS _rows"), *metric_cols).write.options(
        **pages, **_NO_SUCCESS_MARKER_OPTIONS
    ).parquet(path)
    metric_values = dict(observation.get)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _scratch_tables[table] = _ScratchTableInfo(path, metric_values.pop("_rows"))
    if row_count(table) >= _LARGE_ROWS:
        _large_names.add(path.split("/")[-1])
    return table, metric_values


def _get_run_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark).rstrip("/")
    run_dirs = _run_dirs.setdefault(spark.sparkContext, {})
    if shared_dir not in run_dirs:
        run_dir = f"{shared_dir}/cograph-{uuid.uuid4().hex}"
        file_system, hadoop_path = resolve_hadoop_path(spark, run_dir)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        run_dirs[shared_dir] = run_dir
    return run_dirs[shared_dir]


def _remove(spark: SparkSession, own_scratch_path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, own_scratch_path)
    file_system.delete(hadoop_path, True)
