"""Tests for the wavelet matrix and for writing and reading token shards."""

import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cograph.llm import queries
from cograph.llm.token_shards import TokenShards, write_token_shards
from cograph.llm.wavelet_matrix import WaveletMatrix
from cograph.session import session_settings
from tests.llm.brute_force import encoded
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, failing_commit

END_OF_TEXT_ID = 50_256


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from([0, 1, 63, 64, 65, 128, 3000]),
    st.sampled_from([1, 2, 3, 256, 257, 70_000]),
    st.integers(0, 99),
)
def test_access_count_and_select_match_numpy(length, alphabet_size, seed):
    rng = np.random.default_rng(seed)
    tokens = rng.integers(0, alphabet_size, length)
    original = WaveletMatrix.of(tokens)
    matrix = WaveletMatrix.from_bytes(
        length, original.alphabet, original.planes.tobytes()
    )
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in [*tokens[:3], alphabet_size]:
        start, stop = rng.integers(0, length + 2, 2)
        assert matrix.count(token, start, stop) == np.count_nonzero(
            tokens[start:stop] == token
        )
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )


def test_supports_alphabet_larger_than_16_bits():
    tokens = np.random.default_rng(0).permutation(70_000)
    assert WaveletMatrix.of(tokens).tokens().tolist() == tokens.tolist()


@pytest.fixture(scope="module")
def stream(byte_ids):
    """Expected ``(position, doc_id, index, token)`` tuples for the edge-case rows."""
    sorted_rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is None, row[0] or 0, sha256(encoded(row[1])).digest()),
    )
    tokens = [
        (doc_id, *indexed_token)
        for doc_id, text in sorted_rows
        for indexed_token in enumerate([*byte_ids(text), END_OF_TEXT_ID])
    ]
    return [(position, *row) for position, row in enumerate(tokens)]


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory, byte_path):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    output_dir = str(tmp_path_factory.mktemp("shards"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        return write_token_shards(
            docs_df, byte_path, output_dir, END_OF_TEXT_ID, shard_tokens=20
        )


def test_edge_case_rows_round_trip_in_order_with_one_file_per_shard(shards, stream):
    start_rows = [row for row in stream if row[2] == 0]
    stops = [row[0] for row in start_rows[1:]] + [len(stream)]
    tokens = np.array([row[3] for row in stream], "<u4")
    expected = [
        (row[1], row[0], stop - row[0], tokens[row[0] : stop].tobytes())
        for row, stop in zip(start_rows, stops)
    ]
    assert_rows_equal(shards.documents(), expected)
    files = list(Path(shards.path, "shards").glob("part-*"))
    assert len(files) > 8 and all(
        pq.read_metadata(file).num_rows == 1 for file in files
    )


def test_lookups_across_shards(shards, stream):
    start = len(stream) - 3000
    assert_rows_equal(shards.tokens_between(start, len(stream) + 9), stream[start:])
    assert_rows_equal(
        shards.occurrences(END_OF_TEXT_ID),
        [row[:3] for row in stream if row[3] == END_OF_TEXT_ID],
    )
    counts = Counter(row[3] for row in stream[start:-2])
    assert_rows_equal(
        shards.counts([END_OF_TEXT_ID, 13, 13, 60_000], start, len(stream) - 2),
        [(13, counts[13]), (END_OF_TEXT_ID, counts[END_OF_TEXT_ID])],
    )
    assert_rows_equal(shards.counts([13]), [(13, sum(row[3] == 13 for row in stream))])
    assert_rows_equal(shards.occurrences(60_000), [])


def test_failed_write_preserves_previous_output_and_empty_input_overwrites_it(
    spark, tmp_path, byte_path
):
    with pytest.raises(FileNotFoundError):
        TokenShards(spark, str(tmp_path))
    write_token_shards(
        documents(spark, [(1, "tea")]), byte_path, str(tmp_path), END_OF_TEXT_ID
    )
    with pytest.raises(InterruptedError), failing_commit("tokens"):
        write_token_shards(
            documents(spark, [(2, "coffee")]), byte_path, str(tmp_path), END_OF_TEXT_ID
        )
    assert_rows_equal(
        TokenShards(spark, str(tmp_path)).documents().select("doc_id"), [(1,)]
    )
    assert_rows_equal(
        write_token_shards(
            documents(spark, []), byte_path, str(tmp_path), END_OF_TEXT_ID
        ).documents(),
        [],
    )


def test_sample_token_stream_matches_reference_tokenizer(spark, tiny_dir, byte_ids):
    expected, start = [], 0
    for doc_id, text in load_sample_texts(tiny_dir):
        ids = np.array([*byte_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_rows_equal(queries.token_stream(spark, tiny_dir), expected)
