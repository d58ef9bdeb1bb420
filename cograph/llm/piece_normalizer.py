"""SentencePiece text normalization that tracks the source offset of each output byte."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cograph.llm.batches import sizes_to_offsets

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()

_SPACE = ord(" ")


class CharacterMap:
    """Precompiled normalization rules: a double-array trie over bytes, followed by null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._label = units & 0x800000FF
        self._ends_rule = (units & 0x100) > 0
        self._jump = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled[4 + trie_bytes :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_matches(
        self, text: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the longest match's byte length (0 if none) and its replacement's offset and size for each start."""
        match_lengths, offsets = np.zeros((2, len(starts)), np.int64)
        if not len(self._jump):
            return match_lengths, offsets, offsets.copy()
        active = np.arange(len(starts))
        node = np.full(len(starts), self._jump[0])
        depth = 0
        while len(active):
            byte = text[starts[active] + depth]
            node, depth = node ^ byte, depth + 1
            has_transition = self._label[node] == byte
            active = active[has_transition]
            node = node[has_transition]
            is_match = self._ends_rule[node]
            node = node ^ self._jump[node]
            match_lengths[active[is_match]], offsets[active[is_match]] = (
                depth,
                self._value[node[is_match]],
            )
            has_more = starts[active] + depth < len(text)
            active, node = active[has_more], node[has_more]
        return (
            match_lengths,
            offsets,
            self._terminators[np.searchsorted(self._terminators, offsets)] - offsets,
        )


@dataclass(frozen=True)
class Normalizer:
    """A model's normalization rules and whitespace options. Rules never alter the user-defined pieces in ``symbols``."""

    rules: CharacterMap
    symbols: Sequence[bytes]
    adds_space: bool
    squeezes_spaces: bool
    marks_spaces: bool
    space_is_suffix: bool

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and its alignment: the offset in ``text`` of each output byte and of the end."""
        data, alignment, leading_space_bytes = self._rewritten(text)
        start = leading_space_bytes if self.squeezes_spaces else 0
        if start == len(text):
            return b"", alignment[-1:]
        if self.squeezes_spaces:
            data, alignment = _collapse_spaces(data, alignment)
        if self.adds_space and not self.space_is_suffix:
            data = np.append(np.uint8(_SPACE), data)
            alignment = np.append(np.int32(start), alignment)
        space = SPACE_MARK if self.marks_spaces else b" "
        widths = np.ones(len(alignment), np.int64)
        widths[np.flatnonzero(data == _SPACE)] = len(space)
        normalized = data.tobytes().replace(b" ", space)
        alignment = np.repeat(alignment, widths)
        if self.squeezes_spaces:
            normalized = normalized.decode().rstrip(space.decode()).encode()
            alignment = alignment[: len(normalized) + 1]
        if self.adds_space and self.space_is_suffix:
            normalized = normalized + space
            alignment = np.append(alignment, np.repeat(alignment[-1], len(space)))
        return normalized, alignment

    def _rewritten(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply the rules by greedy longest-prefix matching, leaving unmatched characters unchanged.

        Returns the output bytes, their source offsets, and the number of leading input bytes that map to single spaces.
        """
        data = np.frombuffer(text, np.uint8)
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        if not (len(self.rules.replacements) or self.symbols):
            alignment = np.maximum.accumulate(
                np.arange(len(is_char_start), dtype=np.int32) * is_char_start
            )
            return data, alignment, len(text) - len(text.lstrip(b" "))
        bounds = np.flatnonzero(is_char_start)
        starts = bounds[:-1]
        literal_lengths = np.diff(bounds)
        match_lengths, positions, sizes = self.rules.longest_matches(data, starts)
        for symbol in sorted(
            (symbol for symbol in self.symbols if symbol in text), key=len
        ):
            symbol_indices = np.searchsorted(starts, _find_occurrences(data, symbol))
            match_lengths[symbol_indices], literal_lengths[symbol_indices] = 0, len(
                symbol
            )
        positions = np.where(match_lengths > 0, len(data) + positions, starts)
        sizes = np.where(match_lengths > 0, sizes, literal_lengths)
        stops = starts + np.maximum(match_lengths, literal_lengths)

        # Only the rare multi-character matches can overlap later matches, so only they are processed sequentially.
        keep_mask = np.ones(len(starts), bool)
        next_index = 0
        for index in np.flatnonzero(stops > bounds[1:]):
            if index >= next_index:
                next_index = np.searchsorted(starts, stops[index])
                keep_mask[index + 1 : next_index] = False
        starts = starts[keep_mask]
        positions = positions[keep_mask]
        sizes = sizes[keep_mask]

        buffer = np.concatenate([data, self.rules.replacements])
        offsets = sizes_to_offsets(sizes)
        gather_indices = np.repeat(positions - offsets[:-1], sizes) + np.arange(
            offsets[-1]
        )
        alignment = np.append(np.repeat(starts, sizes), len(data)).astype(np.int32)
        return (
            buffer[gather_indices],
            alignment,
            starts[(sizes != 1) | (buffer[positions] != _SPACE)].min(initial=len(data)),
        )


def _collapse_spaces(
    data: np.ndarray, alignment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop leading spaces. In every other run of spaces, keep only those with the same source offset as the first."""
    is_space = data == _SPACE
    run_start = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(alignment)))
    )
    keep_mask = ~is_space | ((run_start > 0) & (alignment[run_start] == alignment[:-1]))
    return data[keep_mask], alignment[np.append(keep_mask, True)]


def _find_occurrences(data: np.ndarray, pattern: bytes) -> np.ndarray:
    positions = np.arange(len(data) - len(pattern) + 1)
    for offset, byte in enumerate(pattern):
        positions = positions[data[positions + offset] == byte]
    return positions
