"""Tests for token counting, the token count cache and the underlying per-word encoder."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cograph.llm import queries, word_cache
from cograph.llm.encoders import TokenizerFile, resolve_tokenizer_path
from cograph.llm.token_counts import TokenCountCache, count_tokens
from tests.llm.brute_force import encoded
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, failing_commit

FRAGMENTS = [
    *" \n\t'.,|<a1é\x85\xa0\x1c東",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
    "\N{EM SPACE}",
]
TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + [
    generate_text(seed, 300) for seed in range(3)
]


def encode_texts(tokenizer, texts):
    return tokenizer.ids(pa.array(map(encoded, texts), pa.binary())).to_pylist()


@pytest.fixture(scope="module")
def encoder(byte_path):
    return TokenizerFile(byte_path).load()


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, byte_ids, texts):
    assert encode_texts(encoder, texts) == list(map(byte_ids, texts))


def test_encodes_all_words_when_word_cache_is_full(byte_path, byte_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "_MOST_BYTES", 2000)
    encoder = TokenizerFile(byte_path).load()
    assert [encode_texts(encoder, [text])[0] for text in TEXTS * 2] == list(
        map(byte_ids, TEXTS * 2)
    )


def test_tokenizer_with_normaliser_encodes_full_texts():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            TEXTS, add_special_tokens=False
        )
    ]
    assert encode_texts(TokenizerFile(path).load(), TEXTS) == expected


def test_truncation_config_is_ignored_but_changes_version(
    byte_path, byte_ids, tmp_path
):
    truncation = {
        "direction": "Right",
        "max_length": 3,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "cut.json").write_text(
        json.dumps(
            json.loads(Path(byte_path).read_bytes()) | {"truncation": truncation}
        )
    )
    modified_file = TokenizerFile(str(tmp_path / "cut.json"))
    assert encode_texts(modified_file.load(), TEXTS) == list(map(byte_ids, TEXTS))
    assert modified_file.version != TokenizerFile(byte_path).version


def test_counts_tokens_for_edge_case_rows(spark, tmp_path, byte_path, byte_ids):
    rows = make_edge_case_rows()
    cache = TokenCountCache(spark, str(tmp_path))
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, rows)), byte_path, cache
    )
    assert_rows_equal(
        counts_df,
        [(doc_id, len(encoded(text)), len(byte_ids(text))) for doc_id, text in rows],
    )
    assert cache.entries().count() == len({encoded(text) for _, text in rows})


def test_encodes_only_distinct_cache_misses(
    spark, tmp_path, byte_path, piece_path, processor
):
    cache = TokenCountCache(spark, str(tmp_path / "cache"))
    initial_rows = [(1, "one two"), (2, "one two")]
    with pytest.raises(InterruptedError), failing_commit("counts"):
        count_tokens(documents(spark, initial_rows), byte_path, cache)
    assert cache.entries().isEmpty()
    count_tokens(documents(spark, initial_rows), byte_path, cache)

    # Seed the cache with a sentinel count that no tokenizer would produce, so that cache hits can be identified.
    seeded_cache = TokenCountCache(spark, str(tmp_path / "planted"))
    all_rows = [*initial_rows, (3, "new"), (4, "new")]
    for _ in range(2):
        seeded_cache.append(
            cache.entries().selectExpr("tokenizer", "content", "777L AS n_tokens")
        )
    counts_df = count_tokens(documents(spark, all_rows), byte_path, seeded_cache)
    assert_rows_equal(counts_df.drop("n_bytes"), [(1, 777), (2, 777), (3, 1), (4, 1)])
    assert seeded_cache.entries().count() == 3

    counts_df = count_tokens(documents(spark, all_rows), piece_path, seeded_cache)
    assert_rows_equal(
        counts_df.drop("n_bytes"),
        [(doc_id, len(processor.encode(text))) for doc_id, text in all_rows],
    )


def test_compaction_preserves_all_appended_entries(spark, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path), most_appends=2)
    for i in range(4):
        cache.append(
            spark.sql(
                f"SELECT 'v' AS tokenizer, binary('{i}') AS content, {i}L AS n_tokens"
            )
        )
    assert_rows_equal(cache.entries().select("n_tokens"), zip(range(4)))
    assert len({Path(file).parent for file in cache.entries().inputFiles()}) == 2


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, tmp_path, byte_path, byte_ids
):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(x'61FF62' AS string) AS text")
    counts_df = count_tokens(docs_df, byte_path, TokenCountCache(spark, str(tmp_path)))
    assert_rows_equal(counts_df, [(1, 3, len(byte_ids("a\N{REPLACEMENT CHARACTER}b")))])


def test_empty_input_writes_no_cache_files(spark, tmp_path, byte_path):
    assert_rows_equal(
        count_tokens(
            documents(spark, []), byte_path, TokenCountCache(spark, str(tmp_path))
        ),
        [],
    )
    assert not list(tmp_path.iterdir())


def test_sample_token_counts_match_reference_tokenizer(spark, tiny_dir, byte_ids):
    counts = [
        (doc_id, len(encoded(text)), len(byte_ids(text)))
        for doc_id, text in load_sample_texts(tiny_dir)
    ]
    assert_rows_equal(
        queries.token_counts(spark, tiny_dir), [(*row, row[2] > 512) for row in counts]
    )
