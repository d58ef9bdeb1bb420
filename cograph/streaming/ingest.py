"""Streaming ingestion of rating text files into a table of distinct interactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cograph.operators.holdings import USER_PRODUCT_COLUMNS
from cograph.sources.marks import find_files_with_bom
from cograph.sources.rating_text import (
    in_reading_order,
    parse_lines,
    select_lines_with_split,
)
from cograph.sources.versioned import VersionedSums, VersionedTable
from cograph.streaming.batches import start_foreach_batch


class InteractionIngest:
    """Maintains ``user_id, product_id, lines``: the number of input lines for each user-product pair.

    Each batch writes only its own counts and the table sums them, so the streaming query is stateless.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._counts = VersionedSums(
            spark,
            f"{folder}/counts",
            "user_id long, product_id long, lines long",
            USER_PRODUCT_COLUMNS,
        )
        self._rejects = VersionedTable(
            spark,
            f"{folder}/quarantine",
            "file_name string, line string",
            ["file_name"],
        )

    def start(
        self, text_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming a ``readStream.text`` source."""
        checkpoint_path = f"{self._folder}/checkpoint"
        return [
            start_foreach_batch(
                select_lines_with_split(text_df),
                checkpoint_path,
                self._absorb,
                interval,
                prepare=in_reading_order,
            )
        ]

    def read(self) -> DataFrame:
        """Return the interactions as of the last completed micro-batch."""
        return self._counts.read()

    def quarantine(self) -> DataFrame:
        """Return ``file_name, line`` for every malformed line ingested so far."""
        return self._rejects.read()

    def _absorb(self, lines_df: DataFrame, version: int) -> None:
        interactions_df, malformed_df = parse_lines(
            lines_df, find_files_with_bom(lines_df.select("file_name").distinct())
        )
        self._rejects.merge(malformed_df, version=version)
        self._counts.merge(
            interactions_df.groupBy(*USER_PRODUCT_COLUMNS).agg(
                F.count("*").alias("lines")
            ),
            version=version,
        )
