"""Word-level tokenization cache that avoids re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cograph.llm.batches import to_list_array

_MOST_BYTES = 64 << 20


class WordCache:
    """Per-process cache of token ids by word. It keeps the first words seen, which tend to include the frequent ones."""

    def __init__(self, encode_words: Callable[[list[bytes]], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text in ``data``, as delimited by ``offsets``.

        Tokens must not span a word boundary marked in ``is_word_start``.
        """
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        dict_encoded = words.dictionary_encode()
        token_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            token_ids.values,
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        match_indexes = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(match_indexes >= 0)
        cache_indexes = np.full(len(unique_words), -1)
        cache_indexes[match_indexes[cache_hits]] = cache_hits
        new_words = unique_words.filter(cache_indexes < 0)
        cache_indexes[cache_indexes < 0] = len(self._words) + np.arange(len(new_words))
        token_ids = (
            pa.concat_arrays([self._ids, self._encode_words(new_words.to_pylist())])
            if len(new_words)
            else self._ids
        )
        if self._words.nbytes + new_words.nbytes + token_ids.nbytes <= _MOST_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                token_ids,
            )
        return token_ids.take(cache_indexes)
