"""A SentencePiece model wrapper that maps each piece to byte offsets in the original text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece

from cograph.llm.batches import (
    to_numpy_arrays,
    to_list_array,
    sizes_to_offsets,
    value_lengths,
)
from cograph.llm.piece_normalizer import SPACE_MARK, CharacterMap, Normalizer
from cograph.llm.word_cache import WordCache

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_IS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_USER_DEFINED_PIECE, _BYTE_PIECE = 4, 6
_BPE_MODEL_TYPE = 2
_VARINT = 0
_FIXED_64 = 1
_DELIMITED = 2
_FIXED_32 = 5


class PieceModel:
    """A tokenizer that normalizes text itself to preserve alignment, then segments it with ``sentencepiece``."""

    def __init__(self, model_proto: bytes):
        fields = list(_iter_protobuf_fields(model_proto))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        self._normalize = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b"")),
            symbols=[
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED_PIECE
            ],
            adds_space=bool(normalizer_spec.get(_ADD_SPACE, True)),
            squeezes_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
            marks_spaces=bool(normalizer_spec.get(_MARK_SPACES, True)),
            space_is_suffix=bool(trainer_spec.get(_SPACE_IS_SUFFIX, False)),
        )
        self._widths = np.array(
            [
                1 if p.get(_PIECE_TYPE) == _BYTE_PIECE else len(p[_PIECE_TEXT])
                for p in pieces
            ]
        )
        space_mark = SPACE_MARK.decode()
        spans_words = any(
            space_mark in piece[_PIECE_TEXT].decode().lstrip(space_mark)
            for piece in pieces
        )
        self._words_are_independent = (
            trainer_spec.get(_MODEL_TYPE) == _BPE_MODEL_TYPE and not spans_words
        )
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self._segmenter = sentencepiece.SentencePieceProcessor(
            model_proto=_disable_normalization(model_proto)
        )
        self._cache = WordCache(self._encode_words)

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids. Texts must be valid UTF-8."""
        return self._segment([self._normalize(text)[0] for text in texts.to_pylist()])

    def pieces(self, texts: pa.Array, add_bos: bool, add_eos: bool) -> pa.StructArray:
        """Return ``ids, starts, stops`` for each text. BOS and EOS get empty spans at the text's start and end."""
        if (add_bos and self._library.bos_id() < 0) or (
            add_eos and self._library.eos_id() < 0
        ):
            raise ValueError("the model has no such begin or end id")
        normalized_texts, alignments = zip(*map(self._normalize, texts.to_pylist()))
        encoded = self._segment(normalized_texts)
        offsets = sizes_to_offsets(value_lengths(encoded) + add_bos + add_eos)
        ids, starts, stops = np.zeros((3, offsets[-1]), np.int32)
        for text, alignment, row_ids, start in zip(
            normalized_texts, alignments, to_numpy_arrays(encoded), offsets + add_bos
        ):
            bounds = alignment[sizes_to_offsets(self._piece_widths(text, row_ids))]
            span = slice(start, start + len(row_ids))
            ids[span], starts[span], stops[span] = row_ids, bounds[:-1], bounds[1:]
        if add_bos:
            ids[offsets[:-1]] = self._library.bos_id()
        if add_eos:
            ids[offsets[1:] - 1] = self._library.eos_id()
            starts[offsets[1:] - 1] = stops[offsets[1:] - 1] = value_lengths(texts)
        columns = [to_list_array(values, offsets) for values in (ids, starts, stops)]
        return pa.StructArray.from_arrays(columns, ["ids", "starts", "stops"])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        return pa.array(
            [
                self._library.decode(row) if len(row) else ""
                for row in to_numpy_arrays(ids)
            ],
            pa.string(),
        )

    def _segment(self, normalized_texts: list[bytes]) -> pa.ListArray:
        data = np.frombuffer(b"".join(normalized_texts), np.uint8)
        is_word_start = np.zeros(len(data), bool)
        if self._words_are_independent:
            is_mark = (
                (data[:-2] == SPACE_MARK[0])
                & (data[1:-1] == SPACE_MARK[1])
                & (data[2:] == SPACE_MARK[2])
            )
            is_word_start[3:-2] = is_mark[3:] & ~is_mark[:-3]
        return self._cache.encode(
            data,
            sizes_to_offsets(np.fromiter(map(len, normalized_texts), int)),
            is_word_start,
        )

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        return pa.array(
            self._segmenter.encode(words, num_threads=1), pa.list_(pa.int32())
        )

    def _piece_widths(self, normalized: bytes, ids: np.ndarray) -> np.ndarray:
        """Return each piece's byte length in the normalized text. Only the unknown piece has a variable length."""
        widths = self._widths[ids]
        unk_indices = np.flatnonzero(ids == self._library.unk_id())
        if len(unk_indices):
            surfaces = self._segmenter.encode(normalized.decode(), out_type=str)
            widths[unk_indices] = [
                len(surfaces[index].encode()) for index in unk_indices
            ]
        return widths


def _disable_normalization(model_proto: bytes) -> bytes:
    """Disable normalization rules and whitespace handling by appending protobuf fields that override earlier ones."""
    overrides = bytes(
        [
            _CHARACTER_MAP << 3 | _DELIMITED,
            0,
            _ADD_SPACE << 3,
            False,
            _SQUEEZE_SPACES << 3,
            False,
        ]
    )
    return (
        model_proto + bytes([_NORMALIZER << 3 | _DELIMITED, len(overrides)]) + overrides
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == _VARINT:
            value, position = _read_varint(message, position)
        else:
            fixed_size = {_FIXED_64: 8, _FIXED_32: 4}.get(tag & 7)
            size, position = (
                (fixed_size, position)
                if fixed_size
                else _read_varint(message, position)
            )
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1
