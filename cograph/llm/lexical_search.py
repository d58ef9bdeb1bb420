"""BM25 ranked search (Robertson and Zaragoza, 2009) in integer arithmetic, using tiled dense matrix products.

Query items are processed in size-bounded blocks. The first pass counts the block's terms in every document and
collects corpus statistics. The second pass builds a weight matrix for a few hundred items over only the terms they
use, builds a document impact matrix over the same terms, and multiplies the two with BLAS. Neither texts nor postings
are shuffled, so a term that occurs in every document costs no more than any other.

Vocabulary size grows much more slowly than text size. As long as the combined vocabulary of all items fits its size
limit, the blocks share a single first pass, so the corpus is scanned once regardless of the number of items.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.llm.batches import sizes_to_offsets, sliced_udf, value_lengths
from cograph.llm.columns import text_bytes
from cograph.llm.sharing import iter_bounded_blocks, sharing
from cograph.plans.ranking import top_per_group
from cograph.plans.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_with_cleanup,
    materialize_measuring,
)
from cograph.plans.shapes import empty_dataframe, union_all

# Fixed-point scales: weights are in thousandths and impacts in millionths. An unscaled impact is at most 1.
_WEIGHT_SCALE = 1_000
_IMPACT_SCALE = 1_000_000
_EXACT_BITS = 53

_ITEM_OVERHEAD_BYTES = 16
_TERM_COUNTS_SCHEMA = "struct<length: long, terms: array<int>, counts: array<int>>"
_MATCH_SCHEMA = "item long, item_id long, doc_id long, score long"
_RESULT_SCHEMA = "item_id long, rank int, doc_id long, score long"

# Lowercases A-Z and maps every non-alphanumeric ASCII byte to a space.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (``k1``) and document length normalization (``b``)."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )


@dataclass(frozen=True)
class TilingConfig:
    """Size limits for item blocks, tiles and the vocabulary. They affect how work is split, never the results."""

    block_bytes: int = 4 << 20
    items: int = 256
    terms: int = 4096
    documents: int = 512
    vocabulary_bytes: int = 16 << 20


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top ``k`` documents scoring above 0 for each ``item_id, text``, as ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Given N documents with at
    least one term, L terms in total and document frequency df, a term's weight is ``1000 ln((2N + 2) / (2 df + 1))``.
    With term frequency tf in a document of n terms, its impact is ``1e6 tf / (tf + k1 m / 100)``, where
    ``m = 100 - b + b n N / L`` with b in percent. All three are rounded down. A score is the exact sum of weight
    times impact over the item's terms, including repeated terms.

    Ties are broken by ascending ``doc_id``, nulls last. Null and empty texts have no terms and match nothing.
    Duplicate documents are counted and ranked separately, whereas items are deduplicated on id and text. Texts are
    never truncated, other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("bytes"))
    queries = items.select(
        F.col("item_id").cast("long"), text_bytes().alias("bytes")
    ).distinct()
    blocks = iter_bounded_blocks(
        queries, F.length("bytes") + _ITEM_OVERHEAD_BYTES, tiling.block_bytes
    )
    first_blocks = list(islice(blocks, 2))
    index = (
        _build_shared_index(texts, queries, tiling.vocabulary_bytes)
        if len(first_blocks) > 1
        else None
    )
    search = partial(_search_block, texts, index, k, bm25, tiling)
    results = [
        materialize_with_cleanup(spark, partial(search, block))
        for block in chain(first_blocks, blocks)
    ]
    if index is not None:
        drop_scratch_tables(index.counted)
    return union_all(results or [empty_dataframe(spark, _RESULT_SCHEMA)])


def exact_matmul(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Compute ``weights @ impacts.T`` exactly as int64, using float64 multiplication.

    Weights are split into digits small enough that no partial sum reaches 2**53, regardless of BLAS summation order.
    A single digit suffices unless an item repeats a rare term about a hundred times.
    """
    digit_bits = _EXACT_BITS - (_IMPACT_SCALE * weights.shape[1]).bit_length()
    scores = np.zeros((len(weights), len(impacts)), np.int64)
    for shift in range(0, int(weights.max()).bit_length(), digit_bits):
        digits = (weights >> shift) & ((1 << digit_bits) - 1)
        scores += (digits.astype(np.float64) @ impacts.T).astype(np.int64) << shift
    return scores


def top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the ascending column indices of each row's top ``k`` scores. Ties at the cutoff go to the lower index."""
    k = min(k, scores.shape[1])
    cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
    above, tied = scores > cutoff, scores == cutoff
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | tied & (tied.cumsum(axis=1) <= remaining_slots))[
        1
    ].reshape(-1, k)


@dataclass(frozen=True)
class _TermRows:
    """A CSR sparse matrix. Row ``r`` holds the ``terms`` and ``values`` at ``offsets[r]:offsets[r + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, terms: pa.ListArray, values: np.ndarray) -> "_TermRows":
        return cls(
            sizes_to_offsets(value_lengths(terms)), terms.flatten().to_numpy(), values
        )

    def bands(self, band_size: int) -> Iterator[tuple[np.ndarray, "_TermRows"]]:
        """Yield the row indices and submatrix for each band of up to ``band_size`` rows."""
        for start in range(0, len(self.offsets) - 1, band_size):
            offsets = self.offsets[start : start + band_size + 1]
            entries = slice(offsets[0], offsets[-1])
            band = _TermRows(
                offsets - offsets[0], self.terms[entries], self.values[entries]
            )
            yield start + np.arange(len(offsets) - 1), band

    def dense(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return a dense tile with one column per term in ``vocabulary``, which must be sorted ascending."""
        tile = np.zeros((len(self.offsets) - 1, len(vocabulary)), self.values.dtype)
        rows = np.repeat(np.arange(len(tile)), np.diff(self.offsets))
        columns = np.searchsorted(vocabulary, self.terms)
        in_vocabulary = vocabulary.take(columns, mode="clip") == self.terms
        tile[rows[in_vocabulary], columns[in_vocabulary]] = self.values[in_vocabulary]
        return tile


@dataclass(frozen=True)
class _Ranker:
    """One block of items, plus the corpus statistics a task needs to score its documents against them."""

    item_ids: pa.Array
    weights: _TermRows
    documents: int
    total_length: int
    k: int
    bm25: Bm25Params
    tiling: TilingConfig

    def matches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each item's top documents per batch. Batches are sorted by ``doc_id`` so ties go to the smaller id."""
        for batch in batches:
            batch = batch.sort_by("doc_id")
            impacts = self._impacts(batch)
            for items, weights in self.weights.bands(self.tiling.items):
                rows, scores = self._best(weights, impacts)
                hits = np.nonzero(scores)
                item_columns = {
                    "item": items[hits[0]],
                    "item_id": self.item_ids.take(items[hits[0]]),
                }
                yield pa.record_batch(
                    item_columns
                    | {
                        "doc_id": batch["doc_id"].take(rows[hits]),
                        "score": scores[hits],
                    }
                )

    def _impacts(self, batch: pa.RecordBatch) -> _TermRows:
        b = self.bm25.b_percent
        lengths = batch["length"].to_pylist()
        norms = np.array(
            [
                100 - b + b * length * self.documents // self.total_length
                for length in lengths
            ],
            np.int64,
        )
        scaled_tf = 1000 * batch["counts"].flatten().to_numpy().astype(np.int64)
        damping = self.bm25.k1_tenths * np.repeat(norms, value_lengths(batch["terms"]))
        return _TermRows.of(
            batch["terms"],
            (_IMPACT_SCALE * scaled_tf // (scaled_tf + damping)).astype(np.float64),
        )

    def _best(
        self, weights: _TermRows, impacts: _TermRows
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top documents for each item in a band, in row order."""
        used_terms = np.unique(weights.terms[weights.values > 0])
        width = self.tiling.terms
        best_rows, best_scores = np.empty((2, len(weights.offsets) - 1, 0), np.int64)
        for rows, band in impacts.bands(self.tiling.documents):
            scores = np.zeros((len(best_rows), len(rows)), np.int64)
            for vocabulary in (
                used_terms[start : start + width]
                for start in range(0, len(used_terms), width)
            ):
                scores += exact_matmul(
                    weights.dense(vocabulary), band.dense(vocabulary)
                )
            candidates = np.hstack(
                [best_rows, np.broadcast_to(rows, scores.shape)]
            ), np.hstack([best_scores, scores])
            top_indices = top_k_columns(candidates[1], self.k)
            best_rows, best_scores = (
                np.take_along_axis(array, top_indices, axis=1) for array in candidates
            )
        return best_rows, best_scores


@dataclass(frozen=True)
class _Index:
    """A bounded ``vocabulary`` with per-document term counts in ``counted``. Terms not in the corpus have weight 0."""

    vocabulary: dict[bytes, int]
    counted: DataFrame
    weights: np.ndarray
    documents: int
    total_length: int

    @classmethod
    def of(cls, texts: DataFrame, terms: Iterable[bytes]) -> "_Index":
        vocabulary = {
            term: term_id for term_id, term in enumerate(dict.fromkeys(terms))
        }
        with sharing(texts.sparkSession, vocabulary) as shared:
            counts = sliced_udf(
                lambda batch: _count_terms(batch, shared.value),
                _TERM_COUNTS_SCHEMA,
                F.col("bytes"),
            )
            term_counts, corpus_stats = materialize_measuring(
                texts.select("doc_id", counts.alias("counted")).select(
                    "doc_id", "counted.*"
                ),
                documents=F.count_if(F.col("length") > 0),
                total_length=F.zeroifnull(F.sum("length")),
            )
        doc_freqs = (
            term_counts.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        weights = np.zeros(len(vocabulary), np.int64)
        weights[doc_freqs["term"].to_numpy()] = [
            math.floor(
                _WEIGHT_SCALE
                * math.log((2 * corpus_stats["documents"] + 2) / (2 * doc_freq + 1))
            )
            for doc_freq in doc_freqs["count"].to_pylist()
        ]
        return cls(vocabulary, term_counts, weights, **corpus_stats)

    def item_weights(self, texts: pa.Array) -> _TermRows:
        """Return each item's term weights, multiplied by the term's frequency in that item."""
        term_counts = _count_terms(texts, self.vocabulary)
        terms = term_counts.field("terms")
        term_freqs = term_counts.field("counts").flatten().to_numpy()
        rows = _TermRows.of(
            terms, self.weights[terms.flatten().to_numpy()] * term_freqs
        )
        if (
            int(np.diff(sizes_to_offsets(rows.values)[rows.offsets]).max())
            * _IMPACT_SCALE
            > np.iinfo(np.int64).max
        ):
            raise OverflowError(
                "an item has so many terms that its scores may not fit a long"
            )
        return rows


def _build_shared_index(
    texts: DataFrame, items: DataFrame, max_bytes: int
) -> _Index | None:
    """Build one index for all items, or return None if their distinct terms exceed ``max_bytes``."""
    item_terms = items.select(
        sliced_udf(_distinct_terms, "array<binary>", F.col("bytes")).alias("terms")
    )
    terms, size = materialize_measuring(
        item_terms.select(F.explode("terms").alias("term")).distinct(),
        total=F.zeroifnull(F.sum(F.length("term") + _ITEM_OVERHEAD_BYTES)),
    )
    index = (
        _Index.of(texts, terms.toArrow()["term"].to_pylist())
        if size["total"] <= max_bytes
        else None
    )
    drop_scratch_tables(terms)
    return index


def _search_block(
    texts: DataFrame,
    index: _Index | None,
    k: int,
    bm25: Bm25Params,
    tiling: TilingConfig,
    block: pa.Table,
) -> DataFrame:
    item_ids, item_texts = (
        block[name].combine_chunks() for name in ("item_id", "bytes")
    )
    index = index or _Index.of(
        texts, chain.from_iterable(map(_tokenize, item_texts.to_pylist()))
    )
    ranker = _Ranker(
        item_ids,
        index.item_weights(item_texts),
        index.documents,
        index.total_length,
        k,
        bm25,
        tiling,
    )
    with sharing(texts.sparkSession, ranker) as shared:
        candidate_docs = index.counted.filter("size(terms) > 0")
        matches = candidate_docs.mapInArrow(
            lambda batches: shared.value.matches(batches), _MATCH_SCHEMA
        )
        top_matches = top_per_group(
            matches, ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
        )
        return materialize(
            top_matches.select("item_id", F.col("rank").cast("int"), "doc_id", "score")
        )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_TERM_TRANSLATION_TABLE).split()


def _distinct_terms(texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [list(set(_tokenize(text))) for text in texts.to_pylist()],
        pa.list_(pa.binary()),
    )


def _count_terms(texts: pa.Array, vocabulary: dict[bytes, int]) -> pa.StructArray:
    """Return each text's ``length`` in terms, plus the ids (``terms``) and ``counts`` of its in-vocabulary terms."""
    lengths, terms, counts = [], [], []
    for text in texts.to_pylist():
        term_counts = Counter(map(vocabulary.get, _tokenize(text)))
        lengths.append(term_counts.total())
        del term_counts[None]
        terms.append(list(term_counts))
        counts.append(list(term_counts.values()))
    int_list_type = pa.list_(pa.int32())
    columns = [
        pa.array(lengths, pa.int64()),
        pa.array(terms, int_list_type),
        pa.array(counts, int_list_type),
    ]
    return pa.StructArray.from_arrays(columns, ["length", "terms", "counts"])
