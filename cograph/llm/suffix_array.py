"""Suffix array construction by grouping on Lyndon prefixes (Baier, 2016; Bertram, Ellert and Fischer, 2021).

Suffixes are initially grouped by their first byte. The first phase processes groups in descending order: each
member finds its previous smaller suffix, which extends its known prefix by the member's and moves to a new group
for the extended prefix. After this phase, the suffixes in a group share the same longest Lyndon prefix. The second
phase processes groups in ascending order and sorts each by the already ranked suffix that follows that prefix.
There is no recursion or lexicographic renaming, and the number of moves is linear in the length of the text.

The algorithm is sequential within a text, so it is vectorised across texts: each step processes one group per text.
"""

from collections.abc import Iterator

import numpy as np

from cograph.llm.batches import sizes_to_offsets

# The 256 byte values plus a sentinel that terminates each text and sorts before every byte.
_ALPHABET_SIZE = 257


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text concatenated in ``data``, as offsets into ``data`` in bytewise order."""
    text_ids = np.repeat(np.arange(len(lengths)), lengths + 1)
    offsets = sizes_to_offsets(lengths + 1)
    groups = _SuffixGroups(
        np.insert(data.astype(np.int64) + 1, np.cumsum(lengths), 0)
        + _ALPHABET_SIZE * text_ids
    )
    steps = list(_process_groups_descending(groups, offsets))

    rank = np.empty(len(text_ids), np.int64)
    rank[offsets[1:] - 1] = offsets[:-1]
    for slots, members, primary_key, next_suffixes in reversed(steps):
        rank[members[(primary_key * len(rank) + rank[next_suffixes]).argsort()]] = slots
    suffix_array = np.empty_like(rank)
    suffix_array[rank] = np.arange(len(rank)) - text_ids
    return np.delete(suffix_array, offsets[:-1])


class _SuffixGroups:
    """An ordered partition of the suffixes. Each group is a contiguous range of slots, identified by its first slot."""

    def __init__(self, symbols: np.ndarray):
        indices = np.arange(len(symbols))
        sorted_symbols, self.suffix_at = np.divmod(
            np.sort(symbols * len(symbols) + indices), len(symbols)
        )
        self.slot_of, self.group_of, self.end_of = np.empty((3, len(symbols)), np.int64)
        self.slot_of[self.suffix_at] = indices
        self._form(self.suffix_at, indices, sorted_symbols)

    def split_off(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes to new groups directly after the rest of their old groups, by ascending repeat count."""
        group_keys = self.group_of[suffixes] * len(self.group_of) + repeat_counts
        order = group_keys.argsort()
        suffixes = suffixes[order]
        old_groups = self.group_of[suffixes]
        target_slots = (
            self.end_of[old_groups]
            - old_groups.searchsorted(old_groups, "right")
            + np.arange(len(old_groups))
        )
        np.subtract.at(self.end_of, old_groups, 1)

        source_slots = self.slot_of[suffixes]
        self.suffix_at[source_slots] = -1
        displaced = self.suffix_at[target_slots]
        displaced = displaced[displaced >= 0]
        free_slots = source_slots[source_slots < self.end_of[old_groups]]
        self.suffix_at[free_slots], self.slot_of[displaced] = displaced, free_slots
        self.suffix_at[target_slots], self.slot_of[suffixes] = suffixes, target_slots
        self._form(suffixes, target_slots, group_keys[order])

    def _form(
        self, suffixes: np.ndarray, slots: np.ndarray, group_keys: np.ndarray
    ) -> None:
        starts, sizes = _runs_from_breaks(group_keys[1:] != group_keys[:-1])
        group_ids = slots[starts]
        self.group_of[suffixes], self.end_of[group_ids] = (
            group_ids.repeat(sizes),
            group_ids + sizes,
        )


def _process_groups_descending(
    groups: _SuffixGroups, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Process the highest remaining group of every text at each step, until only the sentinels remain.

    Unprocessed suffixes form a doubly linked list in text order. All processed suffixes are greater, so a
    member's previous smaller suffix is the list predecessor of its run of members. Each step yields the groups'
    slots and members, and two sort keys: a primary key that increases with the prefix's repeat count, and the
    suffix that follows the repeats.
    """
    positions = np.arange(offsets[-1])
    prev_link = np.roll(positions, 1)
    next_link = np.roll(positions, -1)
    low, high = offsets[:-1], offsets[1:] - 1
    while (is_active := high > low).any():
        low, high = low[is_active], high[is_active]
        group_starts = groups.group_of[groups.suffix_at[high]]
        sizes = high + 1 - group_starts
        ends = sizes.cumsum()
        indices = positions[: ends[-1]]
        slots = (high + 1 - ends).repeat(sizes) + indices
        members = groups.suffix_at[slots]
        members.sort()

        predecessors = prev_link[members]
        run_heads, run_lengths = _runs_from_breaks(predecessors[1:] != members[:-1])
        run_tails = run_heads + run_lengths - 1
        prev_smaller = predecessors[run_heads]
        next_suffixes = next_link[members[run_tails]]
        next_link[prev_smaller], prev_link[next_suffixes] = next_suffixes, prev_smaller
        groups.split_off(prev_smaller, run_lengths)
        yield slots, members, group_starts.repeat(sizes) + run_tails.repeat(
            run_lengths
        ) - indices, next_suffixes.repeat(run_lengths)
        high = group_starts - 1


def _runs_from_breaks(is_break: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths, where ``is_break[i]`` marks a run boundary between items ``i`` and ``i + 1``."""
    is_boundary = np.ones(len(is_break) + 2, bool)
    is_boundary[1:-1] = is_break
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]
