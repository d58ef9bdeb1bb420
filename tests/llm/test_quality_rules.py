"""Tests for quantile sketches, quality rule metrics and the outlier thresholds fitted from them."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from cograph.llm import quantile_sketch, queries
from cograph.llm.quality_rules import (
    filter_quality,
    fit_thresholds,
    evaluate_quality,
    sketch_measures,
)
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    fetch_sql_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, collect_rows, read_table_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_symbol_heavy_text(seed):
    return generate_text(seed, 60).replace(" ", "# ")


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose with a few junk pages, a symbol-heavy forum, and two groups too small to fit their own thresholds."""
    news = [(seed, generate_text(seed, 60), "en", "news") for seed in range(150)]
    news.append(
        (
            150,
            f"see also\n{generate_text(0, 60).replace(chr(10), ' ')}\nsee also",
            "en",
            "news",
        )
    )
    forum = [
        (seed, make_symbol_heavy_text(seed), "en", None) for seed in range(200, 240)
    ]
    junk = [
        (301, make_symbol_heavy_text(1), "en", "news"),
        (302, generate_text(2, 60).upper(), "en", "news"),
        (
            303,
            " ".join(
                word * 5
                for word in generate_text(3, 60)
                .replace(",", "")
                .replace(".", "")
                .split()
            ),
            "en",
            "news",
        ),
        (
            304,
            "".join(f"{generate_text(seed, 4)}\nread more\n" for seed in range(9))
            + "read more",
            "en",
            "news",
        ),
        (305, make_symbol_heavy_text(5), "en", "rare"),
        (306, make_symbol_heavy_text(6), None, "rare"),
    ]
    return documents(spark, news + forum + junk)


@pytest.fixture(scope="module")
def thresholds(corpus):
    return fit_thresholds(sketch_measures(corpus))


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    rng = random.Random(0)
    values = [0.0] * 150 + [rng.lognormvariate(0, 4) for _ in range(850)]
    df = make_df(
        spark,
        [(rng.randrange(5), value) for value in [*values, None]],
        "part int, value double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["part"], "value"), []
    )
    assert_rows_equal(
        merged_df, collect_rows(quantile_sketch.build_sketch(df, [], "value"))
    )
    quantiles = {"low": 0.125, "middle": 0.5, "top": 1.0}
    expected = [sorted(values)[math.ceil(1000 * q) - 1] for q in quantiles.values()]
    [(count, *actual)] = collect_rows(
        quantile_sketch.estimate_quantiles(merged_df, [], **quantiles)
    )
    assert count == 1000 and actual == pytest.approx(
        expected, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    ten_words = "a b c d e a b c d e "
    texts = [
        "".join(rng.choices(["a ", "b ", "\n", " \r\n", "#|"], k=rng.randrange(60)))
        for _ in range(80)
    ]
    texts += [
        ten_words + " ".join(map(str, range(n_extra))) for n_extra in (39, 40)
    ] + ["w " * 6, "1 2 3 4 5 6 7 8 9"]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    result_df = evaluate_quality(with_clashing_columns(documents(spark, rows))).select(
        *BASE_COLUMNS, "kept"
    )
    keep_flags = brute_force.quality_keep_flags(
        [(text, None, None) for _, text in rows]
    )
    assert_rows_equal(
        result_df,
        [
            (row[0], *brute_force.base_quality_metrics(row[1]), is_kept)
            for row, is_kept in zip(rows, keep_flags)
        ],
    )


def test_thresholds_are_per_group_with_fallback_for_small_groups(corpus, thresholds):
    rejected = dict(
        collect_rows(
            evaluate_quality(corpus, thresholds)
            .where("NOT kept")
            .select("doc_id", "failed_measures")
        )
    )
    reasons = {
        302: "capitals",
        303: "word_length",
        304: "duplicate_lines",
    } | dict.fromkeys([301, 305, 306], "symbols")
    assert rejected.keys() == reasons.keys()
    assert all(reason in rejected[doc_id] for doc_id, reason in reasons.items())


def test_all_but_smallest_groups_use_their_own_thresholds(spark):
    rows = [(seed, generate_text(seed, 60), "en", "news") for seed in range(900)]
    rows += [
        (size, make_symbol_heavy_text(seed), "en", f"forum {size}")
        for size in (2, 10, 29, 30)
        for seed in range(size)
    ]
    forums_df = filter_quality(documents(spark, rows)).where("source <> 'news'")
    assert_rows_equal(
        forums_df.groupBy("doc_id").count(), [(10, 10), (29, 29), (30, 30)]
    )


def test_threshold_widths_vary_within_a_language(spark, small_dir):
    thresholds_df = fit_thresholds(
        sketch_measures(queries.read_table(spark, small_dir, "documents"))
    )
    width_counts_df = (
        thresholds_df.selectExpr("inline(fences)")
        .groupBy("measure")
        .agg(F.count_distinct(F.expr("high - low")))
    )
    assert all(
        n_widths > thresholds_df.select("lang").distinct().count()
        for _, n_widths in collect_rows(width_counts_df)
    )


def test_per_batch_sketches_produce_same_thresholds(corpus, thresholds):
    even_df, odd_df = (
        sketch_measures(corpus.where(f"doc_id % 2 = {parity}")) for parity in (0, 1)
    )
    assert sorted(
        map(str, collect_rows(fit_thresholds(even_df.union(odd_df))))
    ) == sorted(map(str, collect_rows(thresholds)))


def test_filter_preserves_rows_without_python_udf_or_shuffle(spark, thresholds):
    rows = [(1, generate_text(1, 50), "en", "news")] * 2 + [
        (2, make_symbol_heavy_text(2), "en", "unseen"),
        (3, "short", "en", "unseen"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (4, make_symbol_heavy_text(4), "en", "news")])
    )
    filtered_df = filter_quality(docs_df, thresholds)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df, collect_rows(docs_df)[:3])
    assert not re.search(
        "Python|Arrow|Pandas|Exchange hash", get_executed_plan(filtered_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(filter_quality(documents(spark, [])), [])


def test_rejects_low_quality_and_keeps_high_quality_sample_documents(spark, small_dir):
    result_df = queries.quality_verdicts(spark, small_dir)
    assert_rows_equal(
        result_df.select(BASE_COLUMNS),
        fetch_sql_rows(small_dir, queries.BASE_QUALITY_SQL),
    )
    docs = read_table_rows(small_dir, "documents", "doc_id", "text", "lang", "source")
    actual = collect_rows(result_df)
    expected = brute_force.quality_keep_flags([row[1:] for row in docs])
    assert {row[0]: row[7] for row in actual} == {
        row[0]: is_kept for row, is_kept in zip(docs, expected)
    }
    keep_flags = {row[0]: row[7] for row in actual if not row[6]}
    labeled_flags = [
        (keep_flags[row[0]], row[1])
        for row in read_table_rows(small_dir, "labels", "doc_id", "quality")
        if row[0] in keep_flags
    ]
    good_flags, bad_flags = (
        [is_kept for is_kept, quality in labeled_flags if quality == label]
        for label in (1, 0)
    )
    assert sum(good_flags) >= 0.98 * len(good_flags) and sum(bad_flags) <= 0.3 * len(
        bad_flags
    )
