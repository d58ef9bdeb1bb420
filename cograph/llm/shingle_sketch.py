"""Word shingling and one-permutation MinHash sketches (Li, Owen and Zhang, 2012)."""

from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash

PARITY_WORDS = 16
SKETCH_SCHEMA = "struct<n_shingles: long, parity: array<long>, buckets: array<long>>"

_PARITY_BITS = 64 * PARITY_WORDS
_LONG_LIST_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class ShingleSketcher:
    """Builds MinHash sketches from shingles of ``words`` words, with ``bands`` LSH bands of ``rows`` values each.

    Two sets with Jaccard similarity J share no band with a probability of about ``(1 - J ** rows) ** bands``. With
    the defaults, this false negative rate is one in eight million at 0.8 and one in 1e15 at 0.9.
    """

    words: int = 5
    bands: int = 40
    rows: int = 5

    def __post_init__(self):
        if min(self.words, self.bands, self.rows) < 1:
            raise ValueError("words, bands and rows must be at least 1")

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct word shingles of a text, with ASCII letters lower-cased.

        A text with fewer than ``words`` words gives one shingle, and a text with no words gives none.
        """
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        islice(words, offset, None)
                        for offset in range(min(self.words, len(words)))
                    )
                ),
            )
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return a 64-bit hash for each distinct shingle."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.shingles(text)), np.uint64
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum hash in each bin, with optimal densification (Shrivastava, 2017).

        ``hashes`` must not be empty. An empty bin copies the first non-empty bin in its own random probe
        sequence, which is the same for every set.
        """
        num_bins = self.bands * self.rows
        bins = (hashes % num_bins).astype(np.intp)
        min_hashes = np.full(num_bins, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(min_hashes, bins, hashes)
        is_filled = np.bincount(bins, minlength=num_bins) > 0
        source_indices = self._probe_times[~is_filled][:, is_filled].argmin(axis=1)
        min_hashes[~is_filled] = min_hashes[is_filled][source_indices]
        return min_hashes

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, ``parity`` bitmap and one LSH bucket per band (none for an empty set).

        Every shingle flips one parity bit, so the Hamming distance between two bitmaps is a lower bound on the
        size of the sets' symmetric difference.
        """
        shingle_counts, parities, buckets = [], [], []
        for hashes in map(self.hashes, texts.to_pylist()):
            flip_counts = np.bincount(
                ((hashes >> 32) % _PARITY_BITS).astype(np.intp), minlength=_PARITY_BITS
            )
            shingle_counts.append(len(hashes))
            parities.append(np.packbits(flip_counts & 1).view(np.int64))
            buckets.append(self._buckets(hashes) if len(hashes) else [])
        columns = [
            pa.array(shingle_counts, pa.int64()),
            pa.array(parities, _LONG_LIST_TYPE),
            pa.array(buckets, _LONG_LIST_TYPE),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "parity", "buckets"])

    def hash_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return the :meth:`hashes` of each text as signed longs."""
        return pa.array(
            [self.hashes(text).view(np.int64) for text in texts.to_pylist()],
            _LONG_LIST_TYPE,
        )

    def are_similar(
        self, threshold_percent: int, texts: pa.Array, hub_texts: pa.Array
    ) -> pa.Array:
        """Return whether each pair of texts has a Jaccard similarity of at least ``threshold_percent``.

        Shingles are compared by value rather than by hash, so the result is exact.
        """
        cached_shingles = lru_cache(maxsize=4)(self.shingles)
        results = []
        for text_shingles, hub_shingles in zip(
            map(self.shingles, texts.to_pylist()),
            (cached_shingles(hub.as_py()) for hub in hub_texts),
        ):
            overlap = len(text_shingles & hub_shingles)
            results.append(
                100 * overlap
                >= threshold_percent
                * (len(text_shingles) + len(hub_shingles) - overlap)
            )
        return pa.array(results, pa.bool_())

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (self.signature(hashes) * self._multipliers)
            .reshape(self.bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )

    @cached_property
    def _probe_times(self) -> np.ndarray:
        """Matrix whose entry ``[i, j]`` is the position of bin ``j`` in the probe sequence of bin ``i``."""
        num_bins = self.bands * self.rows
        return (
            _deterministic_hashes(num_bins * num_bins, seed=1)
            .reshape(num_bins, num_bins)
            .argsort(axis=1)
            .astype(np.min_scalar_type(num_bins))
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return _deterministic_hashes(self.bands * self.rows, seed=2) | 1


def _deterministic_hashes(count: int, seed: int) -> np.ndarray:
    """Return pseudorandom integers from a bit generator whose stream is stable across NumPy versions."""
    return np.random.PCG64(seed).random_raw(count)
