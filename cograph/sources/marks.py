"""Detect and restore byte order marks (BOMs), which Spark's text reader silently strips from the start of a file."""

import re
from collections.abc import Iterator
from functools import cache
from pathlib import PurePosixPath
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.plans.scratch import materialize, materialize_measuring, row_count

BOM = "\N{BYTE ORDER MARK}"

# File extensions that Spark decompresses, mapped to the Arrow codec name where Arrow supports the format.
_CODECS_BY_EXTENSION = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}
_OTHER_CODEC_EXTENSIONS = (".deflate", ".gzip", ".lz4", ".lzo", ".snappy", ".zstd")


def find_files_with_bom(files_df: DataFrame, path: str | None = None) -> DataFrame:
    """Return a scratch table of the distinct ``file_name`` URIs whose decompressed content starts with a BOM.

    Executors read the first three bytes of each file through Arrow. Files whose filesystem or codec only Spark
    supports fall back to a full scan by Spark. That scan lists them under ``path``, which avoids collecting file
    names to the driver. Omit ``path`` only for a bounded list of files, such as one micro-batch.
    """
    probed_df = files_df.select(
        "file_name", _starts_with_bom(F.col("file_name")).alias("is_marked")
    )
    probed_df = probed_df.filter("is_marked IS NOT false")
    probed_df, metrics = materialize_measuring(
        probed_df, closed=F.count_if(F.isnull("is_marked"))
    )
    if not metrics["closed"]:
        return probed_df
    unresolved_df = probed_df.filter("is_marked IS NULL")
    codecs = [
        codec
        for (codec,) in unresolved_df.select(_get_codec_extension(F.col("file_name")))
        .distinct()
        .collect()
    ]
    paths = (
        [path]
        if path
        else [_uri_to_escaped_glob(row.file_name) for row in unresolved_df.collect()]
    )
    fallback_df = _read_openings(files_df.sparkSession, paths, codecs).join(
        unresolved_df, "file_name", "left_semi"
    )
    return materialize(probed_df.union(fallback_df).filter("is_marked"))


def restore_leading_bom(lines_df: DataFrame, bom_files_df: DataFrame) -> DataFrame:
    """Prepend the BOM to the first line of each file returned by :func:`find_files_with_bom`.

    ``lines_df`` must be a materialized table of ``file_name, split, number, line``, where ``number`` is unique and
    increases within each split.
    """
    if not row_count(bom_files_df):
        return lines_df
    first_lines_df = (
        lines_df.filter("split = 0")
        .groupBy("file_name")
        .agg(F.min("number").alias("number"))
    )
    first_lines_df = materialize(
        first_lines_df.join(bom_files_df, "file_name").select(
            "number", F.lit(BOM).alias("mark")
        )
    )
    restored_df = lines_df.join(first_lines_df, "number", "left").withColumn(
        "line", F.concat_ws("", "mark", "line")
    )
    return restored_df.select(lines_df.columns)


def _starts_with_bom(uri: Column) -> Column:
    """Return whether the file at ``uri`` starts with a BOM, or null if Arrow cannot read it.

    The helpers are nested so that executors do not need to import this package.
    """

    def detect_bom(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @cache
        def get_filesystem(dir_uri: str) -> tuple[FileSystem | None, str]:
            try:
                return FileSystem.from_uri(dir_uri)
            except (OSError, pa.ArrowException):
                return None, dir_uri

        def has_bom(file_uri: str) -> bool | None:
            dir_uri, _, name = file_uri.rpartition("/")
            (fs, path), suffix = (
                get_filesystem(f"{dir_uri}/"),
                PurePosixPath(name).suffix.lower(),
            )
            if fs is None or suffix in _OTHER_CODEC_EXTENSIONS:
                return None
            try:
                with fs.open_input_stream(
                    f"{path.rstrip('/')}/{unquote(name)}",
                    _CODECS_BY_EXTENSION.get(suffix),
                ) as stream:
                    return stream.read(len(BOM.encode())) == BOM.encode()
            except (OSError, pa.ArrowException):
                return None

        for file_uris in batches:
            yield pa.array(map(has_bom, file_uris.to_pylist()), pa.bool_())

    return F.arrow_udf(detect_bom, "boolean").asNondeterministic()(uri)


def _get_codec_extension(uri: Column) -> Column:
    """Return the file's compression extension, or an empty string if it has none that Spark recognizes."""
    return F.regexp_extract(
        F.lower(uri),
        f"({'|'.join(map(re.escape, [*_CODECS_BY_EXTENSION, *_OTHER_CODEC_EXTENSIONS]))})$",
        1,
    )


def _uri_to_escaped_glob(uri: str) -> str:
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(uri))


def _read_openings(
    spark: SparkSession, paths: list[str], codecs: list[str]
) -> DataFrame:
    """Check the first line of each file for a BOM with Spark's CSV reader and return ``file_name, is_marked``.

    Decoded as Latin-1, a BOM is three ordinary characters, and the chosen separator and quote can never occur.
    """
    options = {
        "encoding": "ISO-8859-1",
        "multiLine": True,
        "sep": BOM,
        "quote": "\N{REPLACEMENT CHARACTER}",
    }
    text_df = spark.read.csv(paths, "line string", recursiveFileLookup=True, **options)
    lines_df = text_df.filter(
        _get_codec_extension(F.col("_metadata.file_path")).isin(codecs)
    ).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("line").startswith(BOM.encode().decode("latin-1")).alias("is_marked"),
        F.monotonically_increasing_id().alias("number"),
    )
    return lines_df.groupBy("file_name").agg(
        F.min_by("is_marked", "number").alias("is_marked")
    )
