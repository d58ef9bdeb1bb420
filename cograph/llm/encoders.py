"""Tokenizers as broadcast variables: the file is read once on the driver and loaded once per Python worker."""

import hashlib
import json
import os
import string
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from cograph.llm.batches import flatten_binary, to_list_array, sizes_to_offsets
from cograph.llm.piece_model import PieceModel
from cograph.llm.sharing import broadcast_model
from cograph.llm.word_cache import WordCache

# The tokenizers library is over twice as fast on words concatenated into a line as on individual words.
_LINE_BYTES = 4096


class JsonTokenizer:
    """A tokenizer loaded from a ``tokenizers`` file, without added special tokens, truncation, padding or dropout."""

    def __init__(self, content: bytes):
        spec = json.loads(content) | {"truncation": None, "padding": None}
        if spec["model"].get("dropout"):
            spec["model"]["dropout"] = None
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(json.dumps(spec))
        self._may_cut = _build_safe_split_table(spec)
        self._widths = _token_bytes(spec) if self._may_cut.any() else None
        self._cache = WordCache(self._encode_words)

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        data, offsets = flatten_binary(texts)
        byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        return self._cache.encode(data, offsets, self._may_cut.ravel()[byte_pairs])

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        if self._widths is None:
            return pa.array(map(self._encode, words), pa.list_(pa.int32()))
        # Concatenate words at safe split points, then recover the word boundaries from the tokens' byte lengths.
        text = b"".join(words)
        offsets = sizes_to_offsets(np.fromiter(map(len, words), int))
        data = np.frombuffer(text, np.uint8)
        bounds = offsets[1:-1]
        ends_line = ~self._may_cut[data[bounds - 1], data[bounds]] | (
            np.diff(offsets[:-1] // _LINE_BYTES) > 0
        )
        lines = pairwise([0, *bounds[ends_line].tolist(), len(text)])
        ids = np.fromiter(
            chain.from_iterable(
                self._encode(text[start:stop]) for start, stop in lines
            ),
            np.int32,
        )
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._widths[ids]), offsets)
        )

    def _encode(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids


class TokenizerFile:
    """The contents of a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file."""

    def __init__(self, path: str):
        backends = {
            ".json": (JsonTokenizer, tokenizers),
            ".model": (PieceModel, sentencepiece),
        }
        if Path(path).suffix not in backends:
            raise ValueError(f"expected a .json or .model tokenizer, got {path}")
        self._kind, library = backends[Path(path).suffix]
        self._content = Path(path).read_bytes()
        self._loaded = None
        library_version = f"{library.__name__} {library.__version__}\n".encode()
        self.version = hashlib.sha256(library_version + self._content).hexdigest()[:32]

    def load(self) -> JsonTokenizer | PieceModel:
        """Load the tokenizer lazily. A worker retains it and its word cache for as long as it holds the broadcast."""
        if self._loaded is None:
            self._loaded = self._kind(self._content)
        return self._loaded


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a local tokenizer file as a :class:`TokenizerFile`. Its size is independent of the corpus."""
    return broadcast_model(spark, TokenizerFile(path))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _build_safe_split_table(spec: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs between which a text can be split without changing its tokens.

    The byte-level pre-tokenizer always splits between a letter and punctuation, and between non-whitespace
    and a space or newline. Other tokenizers have no safe split points, so they receive whole texts.
    """
    can_split = np.zeros((256, 256), bool)
    if _is_plain_byte_level(spec):
        space_end_bytes = {
            chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
        }
        can_split[
            np.ix_(
                [byte for byte in range(256) if byte not in space_end_bytes],
                list(b" \n"),
            )
        ] = True
        can_split[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for pair in chain.from_iterable(
            pairwise(token["content"].encode()) for token in spec["added_tokens"]
        ):
            can_split[pair] = False
    return can_split


def _is_plain_byte_level(spec: dict) -> bool:
    """Check whether the tokenizer is a lossless byte-level BPE with no context-dependent tokens."""
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    if (
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
        model.get("type"),
    ) != ("ByteLevel", True, "BPE"):
        return False
    transforms = [spec.get("normalizer"), pre_tokenizer["add_prefix_space"]]
    transforms += [
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    ]
    transforms += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    ]
    return not any(transforms) and model["vocab"].keys() >= set(
        tokenizers.pre_tokenizers.ByteLevel.alphabet()
    )


def _token_bytes(spec: dict) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in spec["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in spec["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
