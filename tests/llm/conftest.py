"""Fixtures for the public tokenizers: file paths and instances loaded with their native libraries."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cograph.llm.encoders import resolve_tokenizer_path
from cograph.llm.queries import BYTE_TOKENIZER_FILE, PIECE_MODEL_FILE


@pytest.fixture(scope="session")
def byte_path():
    return resolve_tokenizer_path(BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def piece_path():
    return resolve_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def byte_ids(byte_path):
    tokenizer = Tokenizer.from_file(byte_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def processor(piece_path):
    return SentencePieceProcessor(model_file=piece_path)
