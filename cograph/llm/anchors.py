"""Minimizers (Schleimer, Wilkerson and Aiken, 2003): a grouping key that identical byte windows always share.

A window's *anchor* is the minimum hash of its shorter substrings. Adjacent windows usually share an anchor,
so a text has few runs of windows to shuffle. A hash collision only puts more windows in the same group.

A longer anchor is more selective. It starts at the short anchor's position modulo the number of positions it
can take in the window, which gives about half as many runs as taking its own minimum hash (Groot Koerkamp and
Pibiri, 2024).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from cograph.llm.batches import to_list_array, sizes_to_offsets, run_starts, sliced_udf

_SHORT_ANCHOR_BYTES = 32
_ANCHOR_GROWTH_FACTOR = 4
_WINDOWS_PER_CHUNK = 1 << 15

# Knuth's 64-bit multiplier for linear congruential generators.
_HASH_MULTIPLIER = 6364136223846793005


def anchor_lengths(window: int) -> list[int]:
    """Return increasing anchor lengths in bytes, from the short anchor up to the full window."""
    position_counts = [window - max(1, min(_SHORT_ANCHOR_BYTES, window // 3)) + 1]
    while position_counts[-1] > 1:
        position_counts.append(max(1, position_counts[-1] // _ANCHOR_GROWTH_FACTOR))
    return [window - count + 1 for count in position_counts]


def anchor_runs(content: Column, window: int) -> Column:
    """Apply :func:`find_anchor_runs` with the short anchor and return the runs as an array of structs."""
    anchor_length = anchor_lengths(window)[0]

    def compute_runs(texts: pa.Array) -> pa.ListArray:
        runs_per_text = [
            find_anchor_runs(text, window, anchor_length) for text in texts.to_pylist()
        ]
        runs = pa.StructArray.from_arrays(
            list(np.hstack(runs_per_text)), ["anchor", "start", "stop", "echoes"]
        )
        return to_list_array(
            runs,
            sizes_to_offsets(
                np.array([text_runs.shape[1] for text_runs in runs_per_text])
            ),
        )

    return sliced_udf(
        compute_runs,
        "array<struct<anchor long, start long, stop long, echoes long>>",
        content,
    )


def find_anchor_runs(text: bytes, window: int, anchor_length: int) -> np.ndarray:
    """Find the runs of consecutive windows that share an anchor of ``anchor_length`` bytes.

    The result has one column per run and the rows ``anchor, start, stop, echoes``. ``echoes`` is 1 if the
    short anchor repeats within the run, which is always the case if the run contains duplicate windows.
    """
    short_length = anchor_lengths(window)[0]
    chunks = [np.empty((4, 0), np.int64)]
    for chunk_start in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK):
        data = np.frombuffer(text, np.uint8)[
            chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1
        ]
        anchors = hashes = _rolling_hashes(data, short_length)
        for step in _doubling_steps(window - short_length + 1):
            anchors = np.minimum(anchors[:-step], anchors[step:])
        # The anchor repeats if the hash that just slid out of the window is still the window's minimum.
        repeats = (hashes[: len(anchors) - 1] == anchors[1:]).nonzero()[0]
        if anchor_length > short_length:
            offsets = sliding_window_view(hashes, window - short_length + 1).argmin(
                axis=1
            ) % (window - anchor_length + 1)
            anchors = _rolling_hashes(data, anchor_length)[
                np.arange(len(offsets)) + offsets
            ]
        starts = run_starts(anchors)
        runs = np.zeros((4, len(starts)), np.int64)
        runs[0], runs[1] = anchors[starts], chunk_start + starts
        runs[2, :-1], runs[2, -1] = runs[1, 1:], chunk_start + len(anchors)
        runs[3, starts.searchsorted(repeats, "right") - 1] = 1
        chunks.append(runs)
    return np.concatenate(chunks, axis=1)


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes."""
    hashes = (data + np.int64(1)) * _HASH_MULTIPLIER
    for step in _doubling_steps(width):
        hashes = hashes[:-step] * pow(_HASH_MULTIPLIER, step, 1 << 63) + hashes[step:]
    return hashes


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that combine per-item values into aggregates over sliding windows of ``width`` items."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step
