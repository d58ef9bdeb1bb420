"""Tests for SentencePiece ids and spans against the reference library, under several normalisation settings."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cograph.llm import queries
from cograph.llm.piece_model import PieceModel
from cograph.llm.sentence_pieces import decode_pieces, encode_and_decode, encode_pieces
from tests.llm.brute_force import encoded
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, collect_rows

FRAGMENTS = [
    *" \t\n\x01aAe1ﬁ①ｶﾞ㍿¨𓀀\xa0",
    *"\N{COMBINING ACUTE ACCENT}\N{LOWER ONE EIGHTH BLOCK}",
    "①ﬁ",
    "the",
]


def field(field_number, payload):
    """Serialize a length-delimited protocol buffer field."""
    size = len(payload)
    prefix = bytes([field_number << 3 | 2])
    while size > 127:
        size, prefix = size >> 7, prefix + bytes([size & 127 | 128])
    return prefix + bytes([size]) + payload


def serialize_piece(text, piece_type):
    return field(1, field(1, text.encode()) + bytes([3 << 3, piece_type]))


def rules(rule_name, **options):
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    } | options
    return field(
        3,
        SentencePieceNormalizer(
            rule_name=rule_name, **options
        ).serialized_normalizer_spec(),
    )


# The public model with setting overrides appended, plus a synthetic model without byte fallback.
MODEL_VARIANTS = {
    "as it is": lambda model: model,
    "compatibility rules": lambda model: model + rules("nmt_nfkc"),
    "case folding": lambda model: model
    + rules("nfkc_cf", remove_extra_whitespaces=False),
    "no added space": lambda model: model + rules("nmt_nfkc", add_dummy_prefix=False),
    "space as suffix": lambda model: model
    + rules("nfkc")
    + field(2, bytes([24 << 3, 1, 1])),
    "protected symbol": lambda model: model
    + rules("nmt_nfkc")
    + serialize_piece("①ﬁ", 4),
    "unknown pieces": lambda _: (
        serialize_piece("<unk>", 2)
        + b"".join(
            serialize_piece(text, 1)
            for text in ["\N{LOWER ONE EIGHTH BLOCK}", "a", "e", "ae"]
        )
        + field(2, bytes([3 << 3, 2]))
        + rules("nmt_nfkc")
    ),
}


@pytest.fixture(scope="module", params=MODEL_VARIANTS)
def models(request, piece_path):
    model_proto = MODEL_VARIANTS[request.param](Path(piece_path).read_bytes())
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
@example(EDGE_CASE_TEXTS)
def test_ids_and_spans_match_reference_library(models, texts):
    model, reference = models
    texts = list(map(encoded, texts))
    for text, actual in zip(
        texts, model.pieces(pa.array(texts), False, False).to_pylist()
    ):
        expected = reference.encode_as_offset_mapping(text)
        assert actual["ids"] == expected["ids"]
        assert list(zip(actual["starts"], actual["stops"])) == expected["offsets"]


def test_edge_case_rows_round_trip_with_contiguous_spans(spark, piece_path, processor):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    result_df = decode_pieces(
        encode_pieces(docs_df, piece_path, add_begin=True), piece_path
    )
    assert result_df.columns == [*docs_df.columns, "starts", "stops", "decoded"]
    assert "Exchange" not in get_executed_plan(result_df)
    assert collect_rows(
        encode_and_decode(docs_df, piece_path, add_begin=True)
    ) == collect_rows(result_df)
    rows = collect_rows(
        result_df.select("doc_id", "text", "ids", "starts", "stops", "decoded")
    )
    assert [row[:2] for row in rows] == make_edge_case_rows()
    for _, text, ids, starts, stops, decoded in rows:
        assert ids == processor.encode(text or "", add_bos=True, add_eos=True)
        assert decoded == processor.decode(ids)
        assert [*starts, len(encoded(text))] == [0, *stops]


def test_null_and_empty_ids_decode_to_empty_string(spark, piece_path, processor):
    df = make_df(
        spark,
        [(1, None), (2, []), (3, [None, *processor.encode("tea")])],
        "n int, ids array<int>",
    )
    assert_rows_equal(
        decode_pieces(df, piece_path).drop("ids"), [(1, ""), (2, ""), (3, "tea")]
    )


def test_empty_input_returns_no_rows(spark, piece_path):
    assert_rows_equal(
        decode_pieces(encode_pieces(documents(spark, []), piece_path), piece_path), []
    )


def test_rejects_non_sentencepiece_tokenizer(spark, byte_path):
    with pytest.raises(ValueError, match="SentencePiece"):
        encode_pieces(documents(spark, []), byte_path)


def test_sample_round_trip_matches_reference_library(spark, tiny_dir, processor):
    expected = []
    for doc_id, text in load_sample_texts(tiny_dir):
        ids = processor.encode(text or "", add_eos=True)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), processor.decode(ids))
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.piece_round_trip(spark, tiny_dir), expected)
