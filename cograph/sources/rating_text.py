"""Read and parse rating exports in text format.

Each line is classified as a *header*, *readable* (it has a user id and a product id) or *malformed*. The first
line of a file gets no special treatment, so a byte order mark (BOM) makes it malformed. Spark's reader strips
the BOM, so executors check the first bytes of each file and the BOM is restored.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cograph.functions import rating_lines as fields
from cograph.plans.scratch import materialize, row_count
from cograph.sources.folders import relative_file_path
from cograph.sources.marks import find_files_with_bom, restore_leading_bom

_PAIR_COLUMNS = ["user_id", "product_id"]


class MalformedLineError(ValueError):
    """Raised when a strict read finds a line that is neither a header nor a rating."""


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``user_id`` and ``product_id`` and add the flags ``is_header, is_readable, is_malformed``."""
    return (
        lines.withColumns(
            {"user_id": fields.user_id("line"), "product_id": fields.product_id("line")}
        )
        .withColumn("is_header", F.col("line") == fields.HEADER)
        .withColumn(
            "is_readable", F.expr("user_id IS NOT NULL AND product_id IS NOT NULL")
        )
        .withColumn("is_malformed", F.expr("NOT (is_header OR is_readable)"))
    )


def read_interactions(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Return ``user_id, product_id`` for every readable line under ``path``, keeping duplicates and dropping headers.

    Malformed lines and their file names are written to a new table at ``quarantine_path``. If it is omitted, the
    read is strict: it raises :class:`MalformedLineError` before any output is written.
    """
    # The binaryFile source lists files for the executors without opening them, unless their content is selected.
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name"
    )
    lines = in_reading_order(select_lines_with_split(_read_text_files(spark, path)))
    interactions_df, malformed_df = parse_lines(
        lines, find_files_with_bom(files_df, path)
    )
    if quarantine_path is not None:
        malformed_df.write.parquet(quarantine_path)
    elif malformed_row := malformed_df.first():
        raise MalformedLineError(
            f"{malformed_row.file_name}: cannot read {malformed_row.line!r}"
        )
    return interactions_df


def parse_lines(
    lines: DataFrame, bom_files_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split lines into readable ``user_id, product_id`` rows and malformed ``file_name, line`` rows.

    ``lines`` must be numbered by :func:`in_reading_order`. The source is scanned once. Raw text is retained only
    for malformed lines and for the first split of each file in ``bom_files_df``. Those lines are reclassified
    after the BOM is restored.
    """
    needs_recheck = F.col("is_malformed")
    if row_count(bom_files_df):
        lines = lines.join(
            bom_files_df.withColumn("split", F.lit(0)), ["file_name", "split"], "left"
        )
        needs_recheck |= F.isnotnull("is_marked")
    recheck_struct = F.when(
        needs_recheck, F.struct("file_name", "split", "number", "line")
    ).alias("doubtful")
    parsed_df = materialize(
        classify_lines(lines).select(*_PAIR_COLUMNS, "is_readable", recheck_struct)
    )
    rechecked_df = classify_lines(
        restore_leading_bom(
            parsed_df.filter("doubtful IS NOT NULL").select("doubtful.*"), bom_files_df
        )
    )
    readable_df = parsed_df.filter("is_readable AND doubtful IS NULL").select(
        _PAIR_COLUMNS
    )
    if row_count(bom_files_df):
        readable_df = readable_df.union(
            rechecked_df.filter("is_readable").select(_PAIR_COLUMNS)
        )
    return readable_df, rechecked_df.filter("is_malformed").select("file_name", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name, line_no, line`` for every line under ``path``, numbered from 1 within each file.

    ``file_name`` is relative to the delivery directory, so it is stable when a file is redelivered to another
    location. Large files are read in parallel splits, and each split is offset by the number of preceding lines.
    """
    lines = materialize(
        in_reading_order(select_lines_with_split(_read_text_files(spark, path)))
    )
    cumulative_lines = F.sum("length").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = materialize(
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("length"), F.max("number").alias("last"))
        .select("file_name", "split", (cumulative_lines - F.col("last")).alias("shift"))
        .withColumn("name", relative_file_path(spark, path, F.col("file_name")))
    )
    bom_files_df = find_files_with_bom(offsets_df.filter("split = 0"), path)
    numbered_df = restore_leading_bom(lines, bom_files_df).join(
        offsets_df, ["file_name", "split"]
    )
    return numbered_df.selectExpr(
        "name AS file_name", "number + shift AS line_no", "line"
    )


def select_lines_with_split(text_df: DataFrame) -> DataFrame:
    """Select ``file_name, split, line`` from a batch or streaming text source."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def in_reading_order(lines: DataFrame) -> DataFrame:
    """Add a ``number`` column that is consecutive within each split. Materialize the result before using it."""
    return lines.withColumn("number", F.monotonically_increasing_id())


def _read_text_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True)
