"""Near-duplicate clustering with SimHash (Charikar, 2002) and covering LSH masks (Pagh, 2016).

Each distinct fingerprint is assigned to one bucket per mask. For any pair within the maximum Hamming distance,
some mask excludes all the differing bits, so the pair shares a bucket and there are no false negatives. Exact
duplicates share a fingerprint and are bucketed once. Oversized buckets are split into tiles, and each task
emits a spanning forest of its matches instead of every pair.
"""

import random
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.kernels.forests import stars
from cograph.llm.batches import sliced_udf, rebatch_by_key
from cograph.llm.columns import digest, text_bytes
from cograph.llm.lookups import join_lookup_columns
from cograph.plans.contraction import component_labels
from cograph.plans.ranking import top_per_group
from cograph.plans.salting import salted_join
from cograph.plans.scratch import materialize, materialize_with_cleanup, row_count
from cograph.plans.shapes import repartition_for_fanout

_FINGERPRINT_BITS = 64
_SEED = 42
_MAX_SUPPORTED_DISTANCE = 8
_SHINGLES_PER_CHUNK = (1 << 16) - 1
_MAX_PENDING_LINKS = 1 << 18


def simhash_fingerprint(content: Column, shingle_words: int = 4) -> Column:
    """Return the SimHash of UTF-8 bytes as a signed long: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lower-cased, and every occurrence of a shingle is counted. A text with fewer than
    ``shingle_words`` words gives one shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return sliced_udf(compute_fingerprints, "long", content).alias("fingerprint")


def covering_masks(max_distance: int) -> list[int]:
    """Return bit masks such that any ``max_distance`` bit positions are all zero in at least one mask.

    There are ``2 ** (max_distance + 1) - 1`` masks, each with about 32 bits set. Each bit is assigned a vector
    over GF(2) of dimension ``max_distance + 1``, and each nonzero vector defines the mask of the bits not
    orthogonal to it. ``max_distance`` vectors cannot span the space, so some nonzero vector is orthogonal to all
    of them.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}, got {max_distance}"
        )
    vectors = range(1, 2 << max_distance)
    vector_by_bit = np.array(
        list(
            islice(
                cycle(random.Random(0).sample(vectors, len(vectors))), _FINGERPRINT_BITS
            )
        )
    )
    return [
        _bits_to_long(np.bitwise_count(vector_by_bit & vector) % 2)
        for vector in vectors
    ]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and empty texts have fingerprint 0 and are linked like
    any other. Rows with null or duplicate ids are each clustered by their own text, and a component with only
    null ids has a null ``component_id``. Texts are never truncated, other columns are ignored, and empty input
    gives empty output.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", simhash_fingerprint(text_bytes(), shingle_words))
    )
    clustered_df = salted_join(
        fingerprints_df,
        min_value_per_component(fingerprints_df, "doc_id", max_distance),
        "fingerprint",
    )
    return clustered_df.select(
        "doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component, with its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by the text digest and
    then by the other columns, so the result is deterministic.
    """
    text_digest = digest(text_bytes()).alias("digest")
    identity = F.struct(
        F.isnull("doc_id").alias("has_no_id"), "doc_id", text_digest
    ).alias("identity")
    fingerprints_df = materialize(
        docs.select(identity, simhash_fingerprint(text_bytes(), shingle_words))
    )
    canonical_digests_df = materialize(
        min_value_per_component(fingerprints_df, "identity", max_distance)
        .select("first.digest")
        .distinct()
    )
    other_columns = F.to_json(F.col("row").withField("text", F.isnull("row.text")))
    order_by = [F.asc_nulls_last("row.doc_id"), F.xxhash64(other_columns)]
    distinct_texts_df = top_per_group(
        docs.select(text_digest, F.struct("*").alias("row")), ["digest"], order_by, 1
    )
    return distinct_texts_df.join(canonical_digests_df, "digest", "left_semi").select(
        "row.*"
    )


def min_value_per_component(
    df: DataFrame, value_col: str, max_distance: int, block_size: int = 1024
) -> DataFrame:
    """Return ``fingerprint, first``: each distinct fingerprint and the minimum ``value_col`` in its component.

    Buckets with more than ``block_size`` fingerprints are split, which affects partitioning but not the result.
    """

    def compute() -> DataFrame:
        distinct_df = materialize(
            df.groupBy("fingerprint").agg(F.min(value_col).alias("own"))
        )
        labels_df = component_labels(
            _find_links(distinct_df, max_distance, block_size)
        ).toDF("fingerprint", "cluster_id")
        component_min_df = (
            labels_df.join(distinct_df, "fingerprint")
            .groupBy("cluster_id")
            .agg(F.min("own").alias("first"))
        )
        linked_df = salted_join(labels_df, materialize(component_min_df), "cluster_id")
        return distinct_df.join(linked_df, "fingerprint", "left").selectExpr(
            "fingerprint", "coalesce(first, own) AS first"
        )

    return materialize_with_cleanup(df.sparkSession, compute)


def _find_links(
    distinct_df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return ``src, dst`` edges with the same connected components as all pairs within ``max_distance``."""
    masks = covering_masks(max_distance)
    entries_df = distinct_df.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<long>")).alias("mask")
    )
    entries_df = entries_df.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    bucket_sizes_df = (
        entries_df.groupBy("bucket").count().filter(F.col("count") > block_size)
    )
    oversized_df = materialize(
        bucket_sizes_df.selectExpr("bucket", f"ceil(count / {block_size}) AS blocks")
    )
    if row_count(oversized_df):
        # Hash-partition each oversized bucket into blocks, and make each pair of blocks a separate bucket.
        entries_df = (
            join_lookup_columns(entries_df, oversized_df, bucket=F.col("bucket"))
            .fillna({"blocks": 1})
            .selectExpr(
                "*",
                "pmod(xxhash64(fingerprint), blocks) AS own",
                "explode(sequence(0, blocks - 1)) AS other",
            )
            .filter("own <> other OR blocks = 1")
            .selectExpr(
                "fingerprint",
                "xxhash64(bucket, least(own, other), greatest(own, other)) AS bucket",
            )
        )
    return (
        repartition_for_fanout(
            entries_df, len(masks) * row_count(distinct_df), "bucket"
        )
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_connect_buckets, max_distance), "src long, dst long")
        .filter("src <> dst")
        .distinct()
    )


def _connect_buckets(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket by increasing row offset, periodically compacting links into a star forest."""
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bucket_end = np.searchsorted(buckets, buckets, "right")
        rows = np.arange(len(fingerprints))
        offset = 1
        links = []
        num_pending = 0
        while len(rows := rows[rows + offset < bucket_end[rows]]):
            matches = rows[
                np.bitwise_count(
                    (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            if len(matches):
                links.append(
                    pa.table(
                        {
                            "src": fingerprints[matches],
                            "dst": fingerprints[matches + offset],
                        }
                    )
                )
            offset = offset + 1
            num_pending = num_pending + len(matches)
            if num_pending > _MAX_PENDING_LINKS:
                links = [stars(pa.concat_tables(links))]
                num_pending = 0
        if links:
            yield from stars(pa.concat_tables(links)).to_batches()


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8), bitorder="little")
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return _bits_to_long(2 * bit_counts > num_shingles)


def _bits_to_long(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little", signed=True)
