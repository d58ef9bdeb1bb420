"""Tests for BM25 lexical search against a brute-force reference. All texts are synthetic."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from cograph.llm import lexical_search, queries
from cograph.llm.lexical_search import (
    Bm25Params,
    TilingConfig,
    exact_matmul,
    search_documents,
    top_k_columns,
)
from cograph.llm.sharing import iter_bounded_blocks
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    fetch_sql_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, collect_rows, read_table_rows


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, queries.SCHEMAS["benchmark"])


def test_matmul_is_exact_beyond_double_precision():
    rng = np.random.default_rng(0)
    weights = rng.integers(0, 2**34, (3, 300))
    impacts = rng.integers(999_000, 1_000_001, (4, 300))
    expected = weights.astype(object) @ impacts.astype(object).T
    assert (expected != (weights.astype(float) @ impacts.T).astype(np.int64)).any()
    assert (exact_matmul(weights, impacts.astype(float)) == expected).all()


@pytest.mark.parametrize("k", [1, 4, 12, 20])
def test_top_k_columns_breaks_ties_by_lowest_index(k):
    scores = np.random.default_rng(k).integers(0, 3, (50, 12))
    assert (
        top_k_columns(scores, k) == np.sort(np.argsort(-scores, kind="stable")[:, :k])
    ).all()


def test_blocks_contain_each_row_once_and_respect_size_limit(spark):
    df = spark.range(60).selectExpr("id % 20 AS id", "IF(id = 7, 500, id % 9) AS size")
    blocks = list(iter_bounded_blocks(df, F.col("size"), 100))
    assert sorted(
        value for block in blocks for value in block["id"].to_pylist()
    ) == sorted([*range(20)] * 3)
    assert all(sum(sorted(block["size"].to_pylist())[:-1]) <= 100 for block in blocks)


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(block_bytes=400, items=3, terms=5, documents=4)],
)
def test_results_are_exact_for_any_tiling_with_many_ties(spark, tiling):
    docs = [
        (seed * 37 % 151 - 40, "every " + generate_text(seed if seed % 3 else 0, 30))
        for seed in range(150)
    ]
    items = [(seed, "EVERY " + generate_text(seed, 6)) for seed in range(12)]
    result = search_documents(
        documents(spark, docs).repartition(3),
        make_benchmark_df(spark, items),
        7,
        Bm25Params(12, 40),
        tiling,
    )
    assert_rows_equal(result, brute_force.bm25_top_k(docs, items, 7, 12, 40))


@pytest.mark.parametrize("vocabulary_bytes", [TilingConfig().vocabulary_bytes, 100])
def test_blocks_share_one_index_when_vocabulary_fits_limit(
    spark, monkeypatch, vocabulary_bytes
):
    build_index_spy = Mock(wraps=lexical_search._Index.of)
    monkeypatch.setattr(lexical_search._Index, "of", build_index_spy)
    docs = [(seed, generate_text(seed, 30)) for seed in range(40)]
    items = [
        *((seed, generate_text(seed, 6)) for seed in range(8)),
        (8, None),
        (9, "absent"),
    ]
    tiling = TilingConfig(block_bytes=250, vocabulary_bytes=vocabulary_bytes)
    result = search_documents(
        documents(spark, docs), make_benchmark_df(spark, items), tiling=tiling
    )
    assert_rows_equal(result, brute_force.bm25_top_k(docs, items, 10))
    assert (build_index_spy.call_count == 1) == (vocabulary_bytes > 100)


def test_handles_edge_case_documents_and_items(spark):
    docs = [*make_edge_case_rows(), (None, generate_text(2, 80))]
    items = [
        *make_edge_case_rows(),
        (50, "GRÖßE größe istanbul"),
        (51, "absent"),
        (52, "b " * 1_000_000),
    ]
    result = search_documents(
        *map(
            with_clashing_columns,
            (documents(spark, docs), make_benchmark_df(spark, items)),
        )
    )
    assert_rows_equal(result, brute_force.bm25_top_k(docs, items, 10))


def test_score_is_exact_beyond_double_precision(spark):
    docs = [(0, "a a a"), *((doc_id, "b c d") for doc_id in range(1, 3000))]
    items = [(1, "a " * 2_000_001)]
    expected = brute_force.bm25_top_k(docs, items, 10)
    assert expected[0][-1] > 2**53
    assert_rows_equal(
        search_documents(documents(spark, docs), make_benchmark_df(spark, items)),
        expected,
    )


def test_zero_idf_term_returns_no_matches(spark):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "IF(id = 9, 'the rare', 'the') AS text"
    )
    result = search_documents(
        docs, make_benchmark_df(spark, [(1, "the"), (2, "the rare")])
    )
    assert_rows_equal(result.drop("score"), [(2, 1, 9)])


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "?")])]
)
def test_input_without_terms_returns_no_rows(spark, docs, items):
    result = search_documents(documents(spark, docs), make_benchmark_df(spark, items))
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows_equal(result, [])


def test_sample_benchmark_matches_brute_force_and_sql(spark, small_dir):
    docs = load_sample_texts(small_dir)
    items = read_table_rows(small_dir, "benchmark", "item_id", "text")
    actual = sorted(collect_rows(queries.benchmark_matches(spark, small_dir)))
    assert actual == sorted(brute_force.bm25_top_k(docs, items, 10))
    assert actual == sorted(fetch_sql_rows(small_dir, queries.BENCHMARK_MATCHES_SQL))
