"""Exact substring deduplication, using one suffix array per shard of the corpus.

A *window* is a substring of a fixed number of bytes. To avoid a corpus-wide suffix array on one machine:

1. Windows are keyed by their anchor, which equal windows share. Most anchors occur only once, so their
   windows are filtered out.
2. The remaining windows are extracted as *pieces* and partitioned into small shards. Rare anchors are sharded
   by source text segment, so a text and its near duplicates are co-located as long pieces. A frequent anchor
   gets its own shard. Equal pieces are deduplicated before the shuffle, and shards that are still oversized
   are split by longer anchors.
3. Equal windows are adjacent in a shard's suffix array, which identifies the first occurrence of each.
4. Any window from step 2 that is not a first occurrence is a duplicate, and the bytes it covers are removed.

Windows are compared by their bytes rather than by hashes, and occurrence lists are never collected.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cograph.llm.anchors import anchor_lengths, anchor_runs, find_anchor_runs
from cograph.llm.batches import (
    split_ranges_by_size,
    flatten_binary,
    run_starts,
    sliced_udf,
    value_lengths,
    rebatch_by_key,
)
from cograph.llm.columns import digest, let, text_bytes, unique_column_name
from cograph.llm.lookups import join_lookup_columns
from cograph.llm.suffix_array import build_suffix_arrays
from cograph.plans.salting import salted_join
from cograph.plans.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_with_cleanup,
    materialize_large,
    row_count,
)
from cograph.plans.shapes import repartition_for_fanout, union_all

_MAX_RARE_OCCURRENCES = 8
_SEGMENT_BITS = 10
_WINDOWS_PER_PIECE = 1 << _SEGMENT_BITS
_SORT_CHUNK_BYTES = 1 << 19

_SPANS_SCHEMA = "array<struct<start long, stop long>>"
_CUTS_SCHEMA = "array<struct<shard long, start long, bytes binary>>"
_PIECE_TYPE = pa.struct(
    [("shard", pa.int64()), ("start", pa.int64()), ("bytes", pa.binary())]
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 100, shard_bytes: int = 16_384
) -> DataFrame:
    """Remove duplicate substrings, adding or replacing ``removed_spans``, ``kept_bytes`` and ``kept_text``.

    A byte is removed if it lies in a substring of ``window`` UTF-8 bytes that also starts earlier, either in
    the same document or in one with a smaller id. Substrings never cross documents, may overlap, and are
    matched against the original input. Spans are maximal ``start, stop`` byte ranges. ``kept_text`` is
    ``kept_bytes`` without the partial characters left at span boundaries. ``shard_bytes`` affects
    partitioning but not the result.

    Texts shorter than a window are unchanged; a null text has no bytes and stays null. Rows with the same id
    and text count as one document and get the same result. Null ids sort last, and different texts with the
    same id are ordered by digest. Texts are never truncated, and empty input gives empty output.
    """
    if window < 2:
        raise ValueError(f"window must be at least 2 bytes, got {window}")
    texts = docs.select(
        "doc_id", text_bytes().alias("bytes"), digest(text_bytes()).alias("digest")
    )
    texts = texts.filter(F.length("bytes") >= window)
    spans_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicate_spans(texts, window, shard_bytes)
    )

    join_key = unique_column_name("digest")
    match_col = unique_column_name("found")
    spans_df = spans_df.select(
        F.col("digest").alias(join_key), F.struct("first_id", "spans").alias(match_col)
    )
    joined_df = salted_join(
        docs.withColumn(join_key, digest(text_bytes())), spans_df, join_key, "left"
    ).drop(join_key)
    is_duplicate = F.col(match_col).isNotNull() & ~F.col("doc_id").eqNullSafe(
        F.col(match_col).first_id
    )
    full_span = F.array(
        F.struct(F.lit(0).alias("start"), F.length(text_bytes()).alias("stop"))
    )
    spans = F.coalesce(
        F.when(is_duplicate, full_span.cast(_SPANS_SCHEMA)),
        F.col(match_col).spans,
        F.array().cast(_SPANS_SCHEMA),
    )
    return _with_kept_text(joined_df.withColumn("removed_spans", spans).drop(match_col))


def _find_duplicate_spans(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return ``digest, first_id, spans``: each distinct text's first document and the spans to remove from it."""
    candidates_df = _find_candidate_ranges(texts, window)
    canonical_df = texts.join(
        candidates_df.filter("ranges IS NOT NULL").hint("merge"), "digest"
    ).filter("doc_id <=> first_id")
    pieces_col = sliced_udf(
        partial(_extract_pieces, window), _CUTS_SCHEMA, F.col("bytes"), F.col("ranges")
    )
    pieces = _deduplicate_pieces(canonical_df.withColumn("start", F.lit(0)), pieces_col)
    first_occurrences_df = _find_first_occurrences(
        _split_oversized_shards(pieces, window, shard_bytes), window
    )
    first_occurrences_df = first_occurrences_df.groupBy("digest").agg(
        F.collect_list(F.struct("start", "stop")).alias("firsts")
    )

    # First occurrences lie inside the candidate ranges, so pairing their sorted endpoints gives the set difference.
    starts = F.expr(
        "sort_array(concat(ranges.start, coalesce(firsts.stop, array())))"
    ).alias("start")
    stops = F.expr(
        "sort_array(concat(ranges.stop, coalesce(firsts.start, array())))"
    ).alias("stop")
    duplicate_ranges = F.filter(
        F.arrays_zip(starts, stops), lambda span: span.start < span.stop
    )
    byte_spans = F.transform(
        duplicate_ranges, lambda span: span.withField("stop", span.stop + window - 1)
    )
    return candidates_df.join(first_occurrences_df, "digest", "left").select(
        "digest", "first_id", _merge_ranges(byte_spans).alias("spans")
    )


def _find_candidate_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return ``digest, first_id, ranges``, with the ``start, stop, shard`` of windows whose anchor is not unique."""
    anchored_df = materialize_large(
        texts.withColumn("runs", anchor_runs(F.col("bytes"), window)).drop("bytes")
    )
    # Hash each text to a base address, so one number identifies a position and identical texts share positions.
    runs_df = anchored_df.selectExpr(
        "digest", "shiftright(xxhash64(digest), 1) AS address", "inline(runs)"
    )
    agg_exprs = [
        "count(*) AS places",
        "min(address + start) AS low",
        "max(address + start + echoes) AS high",
    ]
    shards_df = materialize_large(
        runs_df.groupBy("anchor")
        .agg(*map(F.expr, agg_exprs))
        .filter("low < high")
        .selectExpr(
            "anchor",
            f"IF(places <= {_MAX_RARE_OCCURRENCES}, shiftright(low, {_SEGMENT_BITS}), anchor) AS shard",
        )
    )
    ranges = (
        salted_join(runs_df, shards_df.hint("merge"), "anchor")
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "stop", "shard"))).alias(
                "ranges"
            )
        )
        .withColumn("ranges", _merge_ranges(F.col("ranges"), "shard"))
    )
    first_ids_df = anchored_df.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    candidates_df = materialize_large(first_ids_df.join(ranges, "digest", "left"))
    drop_scratch_tables(anchored_df, shards_df)
    return candidates_df


def _merge_ranges(ranges: Column, *key_fields: str) -> Column:
    """Merge sorted ranges that are adjacent or overlapping and have equal ``key_fields``."""

    def can_merge(left: Column, right: Column) -> Column:
        conditions = [
            left.stop >= right.start,
            *(left[name] == right[name] for name in key_fields),
        ]
        return F.array_min(F.array(*conditions)).eqNullSafe(True)

    def merge(ranges: Column) -> Column:
        heads = F.filter(ranges, lambda span, i: ~can_merge(F.get(ranges, i - 1), span))
        tails = F.filter(ranges, lambda span, i: ~can_merge(span, F.get(ranges, i + 1)))
        return F.zip_with(
            heads, tails, lambda head, tail: head.withField("stop", tail.stop)
        )

    return let(ranges, merge)


def _extract_pieces(window: int, texts: pa.Array, ranges: pa.ListArray) -> pa.ListArray:
    range_tuples = (
        zip(
            *(
                text_ranges.values.field(name).to_pylist()
                for name in ("shard", "start", "stop")
            )
        )
        for text_ranges in ranges
    )
    return pa.array(
        map(partial(_distinct_pieces, window), texts.to_pylist(), range_tuples),
        pa.list_(_PIECE_TYPE),
    )


def _split_at_anchors(window: int, anchor: int, pieces: pa.Array) -> pa.ListArray:
    subpieces = [
        _distinct_pieces(
            window, piece, find_anchor_runs(piece, window, anchor)[:3].T.tolist()
        )
        for piece in pieces.to_pylist()
    ]
    return pa.array(subpieces, pa.list_(_PIECE_TYPE))


def _distinct_pieces(
    window: int, text: bytes, ranges: Iterable[tuple[int, int, int]]
) -> list[tuple[int, int, bytes]]:
    """Return the first occurrence of each piece per shard, since repetitive text produces many identical pieces."""
    first_offsets = {}
    for shard, range_start, stop in ranges:
        for start in range(range_start, stop, _WINDOWS_PER_PIECE):
            first_offsets.setdefault(
                (
                    shard,
                    text[start : min(start + _WINDOWS_PER_PIECE, stop) + window - 1],
                ),
                start,
            )
    return [(shard, start, piece) for (shard, piece), start in first_offsets.items()]


def _deduplicate_pieces(source_df: DataFrame, pieces_col: Column) -> DataFrame:
    """Return ``shard, bytes, doc_id, digest, start`` for the first occurrence of each piece in each shard.

    Offsets in ``pieces_col`` are relative to the source row, whose ``start`` is its offset in the full text.
    """
    return materialize_large(
        source_df.select(
            "doc_id", "digest", F.col("start").alias("shift"), pieces_col.alias("cuts")
        )
        .select("doc_id", "digest", "shift", F.inline("cuts"))
        .groupBy("shard", "bytes")
        .agg(
            F.expr(
                "min(struct(doc_id IS NULL, doc_id, digest, shift + start AS start)) AS place"
            )
        )
        .select("shard", "bytes", "place.doc_id", "place.digest", "place.start")
    )


def _split_oversized_shards(
    pieces: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Split oversized shards by progressively longer anchors.

    At the maximum anchor length each window is its own anchor, so equal windows are deduplicated.
    """
    finalized_dfs, num_pieces = [], row_count(pieces)
    for anchor in anchor_lengths(window)[1:]:
        shard_sizes_df = pieces.groupBy("shard").agg(
            F.sum(F.length("bytes")).alias("load")
        )
        oversized_df = materialize(shard_sizes_df.filter(F.col("load") > shard_bytes))
        if not row_count(oversized_df):
            break
        flagged_df = join_lookup_columns(pieces, oversized_df, shard=F.col("shard"))
        finalized_dfs.append(flagged_df.filter("load IS NULL").drop("load"))
        pieces_col = sliced_udf(
            partial(_split_at_anchors, window, anchor), _CUTS_SCHEMA, F.col("bytes")
        )
        pieces = _deduplicate_pieces(flagged_df.filter("load IS NOT NULL"), pieces_col)
        num_pieces += row_count(pieces)
    return repartition_for_fanout(
        union_all([*finalized_dfs, pieces]), num_pieces * window, "shard"
    )


def _find_first_occurrences(pieces: DataFrame, window: int) -> DataFrame:
    """Return ``digest, start, stop``: the ranges of start offsets of windows that are the first in their shard."""
    # Batch shards of similar size together, since a batch takes as many steps as its largest shard.
    shard_size = F.sum(F.length("bytes")).over(Window.partitionBy("shard"))
    return (
        pieces.withColumn("load", shard_size)
        .sortWithinPartitions(
            "load", "shard", F.asc_nulls_last("doc_id"), "digest", "start"
        )
        .select("shard", "bytes", "digest", "start")
        .mapInArrow(
            partial(_scan_shards, window), "digest binary, start long, stop long"
        )
    )


def _scan_shards(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "shard"):
        shard_offsets = np.append(run_starts(batch["shard"].to_numpy()), batch.num_rows)
        shard_sizes = np.add.reduceat(value_lengths(batch["bytes"]), shard_offsets[:-1])
        for start, stop in split_ranges_by_size(shard_sizes, _SORT_CHUNK_BYTES):
            yield _find_first_windows_in_shards(
                batch[shard_offsets[start] : shard_offsets[stop]], window
            )


def _find_first_windows_in_shards(
    pieces: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    """Find each window's first occurrence in its shard, which is the leftmost since pieces are in corpus order."""
    data, offsets = flatten_binary(pieces["bytes"])
    suffix_array = build_suffix_arrays(
        data, np.diff(offsets[run_starts(pieces["shard"].to_numpy())], append=len(data))
    )
    has_full_window = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= window
    )
    suffix_array = suffix_array[has_full_window[suffix_array]]
    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(suffix_array, run_starts(windows[suffix_array]))] = (
        True
    )

    starts, stops = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = pieces["start"].to_numpy()[piece_indices] - offsets[piece_indices]
    return pa.record_batch(
        {
            "digest": pieces["digest"].take(piece_indices),
            "start": starts + shift,
            "stop": stops + shift,
        }
    )


def _with_kept_text(docs: DataFrame) -> DataFrame:
    """Apply ``removed_spans`` to add ``kept_bytes`` and ``kept_text``. Texts with no spans are not sent to Python."""

    def remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
        rows = []
        for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
            bounds = [
                0,
                *(
                    offset
                    for span in text_spans
                    for offset in (span["start"], span["stop"])
                ),
                len(text),
            ]
            parts = [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
            rows.append(
                (
                    b"".join(parts),
                    "".join(part.decode(errors="ignore") for part in parts),
                )
            )
        return pa.array(
            rows, pa.struct([("bytes", pa.binary()), ("text", pa.string())])
        )

    result_col = unique_column_name("left")
    has_removals = F.size("removed_spans") > 0
    udf_input = F.when(has_removals, text_bytes()).otherwise(F.lit(b""))
    docs = docs.withColumn(
        result_col,
        sliced_udf(
            remove_spans, "bytes binary, text string", udf_input, F.col("removed_spans")
        ),
    )
    kept_bytes = F.when(has_removals, F.col(result_col).bytes).otherwise(text_bytes())
    kept_text = F.when(has_removals, F.col(result_col).text).otherwise(F.col("text"))
    return docs.withColumns({"kept_bytes": kept_bytes, "kept_text": kept_text}).drop(
        result_col
    )
