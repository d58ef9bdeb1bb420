"""Store token ids as wavelet matrices, which serve as both the training stream and an index over it.

Each output contains two tables. ``shards`` has one single-row, Zstandard-compressed Parquet file per shard, holding
the matrix and the ids and lengths of its documents. Shard offsets are relative to the partition (``part``) written
by one task, and ``parts`` stores the global offset of each partition, so write tasks can run independently.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.batches import (
    SLICE_BYTES,
    to_numpy_arrays,
    split_ranges_by_size,
    to_list_array,
    sizes_to_offsets,
    value_lengths,
)
from cograph.llm.columns import digest, valid_utf8_bytes
from cograph.llm.encoders import broadcast_tokenizer
from cograph.llm.wavelet_matrix import WaveletMatrix
from cograph.sources.commits import CommitLog

_SHARD_SCHEMA = "offset long, n_tokens long, planes binary, doc_ids array<long>, lengths array<long>, alphabet array<int>"
_LOCATION_SCHEMA = "position long, doc_id long, index long"
_SHARD_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def places(self, positions: np.ndarray) -> dict:
        """Map shard-local positions to global positions, document ids and indexes within each document."""
        doc_indexes = np.searchsorted(self.offsets, positions, "right") - 1
        token_indexes = positions - self.offsets[doc_indexes]
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indexes),
            "index": token_indexes,
        }

    def documents(self) -> dict:
        buffers = [
            None,
            pa.py_buffer(4 * self.offsets),
            pa.py_buffer(self.matrix.tokens().astype("<i4", copy=False)),
        ]
        tokens = pa.Array.from_buffers(
            pa.large_binary(), len(self.doc_ids), buffers
        ).cast(pa.binary())
        starts = self.start + self.offsets[:-1]
        lengths = np.diff(self.offsets)
        return {
            "doc_id": self.doc_ids,
            "start": starts,
            "n_tokens": lengths,
            "tokens": tokens,
        }


class TokenShards:
    """Reader for the latest committed output of :func:`write_token_shards`. Token positions are zero-based."""

    def __init__(self, spark: SparkSession, folder: str):
        if (commit := CommitLog(spark, folder).latest()) is None:
            raise FileNotFoundError(f"no complete token shards in {folder}")
        self.path = commit.path
        self._parts = spark.read.schema("part int, first long").parquet(
            f"{self.path}/parts"
        )
        # The parts table has one row per write task, so it is small enough to broadcast.
        shards = _read_shards(spark, self.path).join(F.broadcast(self._parts), "part")
        self._shards = shards.withColumn("start", F.expr("first + offset"))

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, tokens``, with ``tokens`` packed as little-endian 32-bit integers."""
        return _query_shards(
            self._shards,
            _Shard.documents,
            "doc_id long, start long, n_tokens long, tokens binary",
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return ``position, doc_id, index, token`` for ``[start, stop)``, decoding only that range."""

        def read_range(shard: _Shard) -> dict:
            positions = np.arange(
                *np.clip(
                    [start - shard.start, stop - shard.start], 0, shard.matrix.length
                )
            )
            return shard.places(positions) | {"token": shard.matrix.access(positions)}

        return _query_shards(
            self._overlapping(start, stop), read_range, f"{_LOCATION_SCHEMA}, token int"
        )

    def counts(
        self, tokens: Sequence[int], start: int = 0, stop: int = sys.maxsize
    ) -> DataFrame:
        """Return ``token, count`` for each of ``tokens`` that occurs in ``[start, stop)``."""
        unique_tokens = np.unique(np.array(tokens, np.int32))

        def count_tokens(shard: _Shard) -> dict:
            counts = [
                shard.matrix.count(token, start - shard.start, stop - shard.start)
                for token in unique_tokens
            ]
            return {"token": unique_tokens, "count": np.array(counts, np.int64)}

        shard_counts = _query_shards(
            self._overlapping(start, stop), count_tokens, "token int, count long"
        )
        return (
            shard_counts.filter("count > 0")
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return ``position, doc_id, index`` for every occurrence of a token."""
        matching_shards = self._shards.filter(F.array_contains("alphabet", token))
        return _query_shards(
            matching_shards,
            lambda shard: shard.places(shard.matrix.occurrences(token)),
            _LOCATION_SCHEMA,
        )

    def _overlapping(self, start: int, stop: int) -> DataFrame:
        """Return the shards that overlap the range. Filtering on ``part`` lets the scan skip all other files."""
        part_bounds = (
            F.max(F.when(F.col("first") <= max(0, position), F.col("part")))
            for position in (start, stop)
        )
        candidate_shards = self._shards.filter(
            F.col("part").between(*self._parts.agg(*part_bounds).first())
        )
        return candidate_shards.filter(
            (F.col("start") < stop) & (F.expr("start + n_tokens") > start)
        )


def write_token_shards(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> TokenShards:
    """Tokenize all documents and write their token ids in ``doc_id`` order, appending ``end_id`` to each document.

    A shard is closed after the document that brings it to ``shard_tokens``, so documents are never split. A null
    or empty text produces only ``end_id``. Null ids sort last, rows with the same id are ordered by text digest,
    and duplicate rows are kept. Other columns are ignored, and empty input produces an output with no shards.
    Each call adds a numbered output to ``folder``, which becomes visible to readers only once it is committed.
    """
    if end_id < 0 or shard_tokens < 1:
        raise ValueError(
            "end_id must not be negative and shard_tokens must be at least 1"
        )
    spark = docs.sparkSession
    build_shards = partial(
        _build_shards, broadcast_tokenizer(spark, tokenizer_path), end_id, shard_tokens
    )
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_bytes().alias("bytes"))
    sorted_texts = texts.withColumn("tie", digest(F.col("bytes"))).orderBy(
        F.asc_nulls_last("doc_id"), "tie"
    )
    shards = sorted_texts.mapInArrow(build_shards, _SHARD_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    with CommitLog(spark, folder).writing("tokens") as path:
        shards.write.options(**_SHARD_WRITE_OPTIONS).parquet(f"{path}/shards")
        part_sizes = (
            _read_shards(spark, path)
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("size"))
        )
        part_sizes.selectExpr(
            "part", "sum(size) OVER (ORDER BY part) - size AS first"
        ).write.parquet(f"{path}/parts")
    return TokenShards(spark, folder)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(f"{path}/shards")


def _build_shards(
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_ids = []
    encoded_docs = []
    offset = 0
    token_count = 0
    for doc_id, token_ids in _iter_encoded_documents(tokenizer, batches):
        doc_ids.append(doc_id)
        encoded_docs.append(token_ids)
        token_count += len(token_ids) + 1
        if token_count >= shard_tokens:
            yield _build_shard_row(offset, doc_ids, encoded_docs, end_id)
            doc_ids = []
            encoded_docs = []
            offset = offset + token_count
            token_count = 0
    if doc_ids:
        yield _build_shard_row(offset, doc_ids, encoded_docs, end_id)


def _iter_encoded_documents(
    tokenizer: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for start, stop in split_ranges_by_size(
            value_lengths(batch["bytes"]), SLICE_BYTES
        ):
            chunk = batch[start:stop]
            yield from zip(
                chunk["doc_id"].to_pylist(),
                to_numpy_arrays(tokenizer.value.load().ids(chunk["bytes"])),
            )


def _build_shard_row(
    offset: int, doc_ids: list[int | None], encoded_docs: list[np.ndarray], end_id: int
) -> pa.RecordBatch:
    end_token = np.array([end_id], np.int32)
    matrix = WaveletMatrix.of(
        np.concatenate(
            [
                segment
                for token_ids in encoded_docs
                for segment in (token_ids, end_token)
            ]
        )
    )
    list_columns = {
        "doc_ids": pa.array(doc_ids, pa.int64()),
        "lengths": pa.array(
            [len(token_ids) + 1 for token_ids in encoded_docs], pa.int64()
        ),
        "alphabet": matrix.alphabet,
    }
    scalar_columns = {
        "offset": [offset],
        "n_tokens": [matrix.length],
        "planes": [matrix.planes.tobytes()],
    }
    return pa.record_batch(
        scalar_columns
        | {
            name: to_list_array(items, np.array([0, len(items)]))
            for name, items in list_columns.items()
        }
    )


def _query_shards(
    shards: DataFrame, query_fn: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    """Apply ``query_fn`` to each shard and return the resulting rows."""

    def query_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                offsets = sizes_to_offsets(row["lengths"].values.to_numpy())
                alphabet = row["alphabet"].values.to_numpy()
                matrix = WaveletMatrix.from_bytes(
                    int(offsets[-1]), alphabet, row["planes"].as_py()
                )
                yield pa.record_batch(
                    query_fn(
                        _Shard(
                            row["start"].as_py(), row["doc_ids"].values, offsets, matrix
                        )
                    )
                )

    return shards.select(
        "start", "doc_ids", "lengths", "alphabet", "planes"
    ).mapInArrow(query_batches, schema)
