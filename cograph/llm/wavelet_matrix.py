"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) over the token ids of one shard.

Tokens are assigned codes in descending order of frequency. Bit plane 0 holds the most significant bit of every
code. Each subsequent plane holds the next bit, after the codes are stably partitioned by the previous bit. Rank
(counting ones) maps a position to the next plane, and select (finding the n-th one or zero) maps it back, so a
lookup costs one step per plane.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np

_WORD_BITS = 64

# Partition codes in blocks small enough for their index arrays to fit in the CPU cache.
_BLOCK_SIZE = 1 << 16


@dataclass(frozen=True)
class WaveletMatrix:
    """``length`` tokens from ``alphabet``, stored as bit ``planes`` of 64-bit words, least significant bit first."""

    length: int
    alphabet: np.ndarray
    planes: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from non-negative token ids."""
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(np.int32)
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, depth = token_to_code[tokens], max(1, (len(alphabet) - 1).bit_length())
        planes = np.zeros((depth, len(tokens) // _WORD_BITS + 1), "<u8")
        for plane, shift in zip(planes, reversed(range(depth))):
            bits = codes & (1 << shift) != 0
            packed = np.packbits(bits, bitorder="little")
            plane.view(np.uint8)[: len(packed)] = packed
            blocks = _block_slices(len(codes))
            codes = np.concatenate(
                [
                    codes[block].compress(mask[block])
                    for mask in (~bits, bits)
                    for block in blocks
                ]
            )
        return cls(len(tokens), alphabet, planes)

    @classmethod
    def from_bytes(
        cls, length: int, alphabet: np.ndarray, planes: bytes
    ) -> "WaveletMatrix":
        """Deserialize a matrix from the output of ``planes.tobytes()``."""
        return cls(
            length,
            alphabet,
            np.frombuffer(planes, "<u8").reshape(-1, length // _WORD_BITS + 1),
        )

    def tokens(self) -> np.ndarray:
        """Decode all tokens in their original order by inverting each partition, starting from the last plane."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            codes[self.length - np.count_nonzero(bits) :] |= 1 << shift
            restored, offset = np.empty_like(codes), 0
            for mask, block in product((~bits, bits), _block_slices(self.length)):
                indexes = mask[block].nonzero()[0]
                restored[block][indexes], offset = codes[
                    offset : offset + len(indexes)
                ], offset + len(indexes)
            codes = restored
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._indexed_planes:
            bits = plane.bits_at(positions)
            codes = 2 * codes + bits
            positions = plane.down(positions, bits)
        return self.alphabet[codes]

    def count(self, token: int, start: int, stop: int) -> int:
        """Count the occurrences of a token in ``[start, stop)``."""
        bits = self._bits_of(token)
        bounds = np.clip([start, max(start, stop)], 0, self.length)
        for plane, bit in zip(self._indexed_planes, bits):
            bounds = plane.down(bounds, bit)
        return int(bounds[1] - bounds[0]) if bits else 0

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        path = list(zip(self._indexed_planes, self._bits_of(token)))
        bounds = np.array([0, self.length if path else 0])
        for plane, bit in path:
            bounds = plane.down(bounds, bit)
        positions = np.arange(*bounds)
        for plane, bit in reversed(path):
            positions = plane.up(positions, bit)
        return positions

    def _bits_of(self, token: int) -> list[int]:
        """Return the bits of a token's code, most significant first, or an empty list if the token is absent."""
        codes = np.flatnonzero(self.alphabet == token).tolist()
        return [
            code >> shift & 1
            for code in codes
            for shift in reversed(range(len(self.planes)))
        ]

    @cached_property
    def _indexed_planes(self) -> list["_Plane"]:
        return [_Plane(words, self.length) for words in self.planes]


class _Plane:
    """A bit plane with a rank index (the number of ones before each word), which is cheaper to rebuild than store."""

    def __init__(self, words: np.ndarray, length: int):
        self._words = words
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self._zeros = length - int(popcounts.sum())

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        word_index, bit_offset = np.divmod(positions, _WORD_BITS)
        return (self._words[word_index] >> bit_offset.astype(np.uint64) & 1).astype(
            np.int64
        )

    def down(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map ``positions`` to the next plane using rank, assuming their codes have ``bits`` in this plane."""
        word_index, bit_offset = np.divmod(positions, _WORD_BITS)
        ones_before = self._ones_before[word_index] + _popcount_below(
            self._words[word_index], bit_offset
        )
        return np.where(bits, self._zeros + ones_before, positions - ones_before)

    def up(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Map ``positions`` back from the next plane using select. This is the inverse of :meth:`down`."""
        if bit:
            words = self._words
            prefix_counts = self._ones_before
            ranks = positions - self._zeros
        else:
            words = ~self._words
            prefix_counts = _WORD_BITS * np.arange(len(self._words)) - self._ones_before
            ranks = positions
        word_index = np.searchsorted(prefix_counts, ranks, "right") - 1
        bit_offset = np.zeros(len(word_index), np.int64)
        words = words[word_index]
        ranks = ranks - prefix_counts[word_index]
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset += step * (_popcount_below(words, bit_offset + step) <= ranks)
        return _WORD_BITS * word_index + bit_offset


def _block_slices(length: int) -> list[slice]:
    return [
        slice(start, start + _BLOCK_SIZE)
        for start in range(0, max(1, length), _BLOCK_SIZE)
    ]


def _popcount_below(words: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words & ((1 << bit_offsets.astype(np.uint64)) - 1))
