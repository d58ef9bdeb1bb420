"""Tests for per-source targets, sampling rates and the resulting data mixture."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cograph.llm import queries
from cograph.llm.mixing import assign_copies, mix_sources, plan_mixture
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    load_sample_texts,
    fetch_sql_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, flatten_to_rows, collect_rows

# Sorted by code point, which differs from both alphabetical and UTF-16 order.
SOURCES = ["", "B", "a", "\N{FULLWIDTH TILDE}", "🙂", None]


@pytest.mark.parametrize("budget", [0.3, 1.5, 3])
def test_redistributes_excess_budget_from_capped_sources(spark, budget):
    sizes = dict(zip(SOURCES, [5, 400, 0, 110, 30, 90]))
    docs = documents(
        spark,
        [(1, "w " * size or None, None, source) for source, size in sizes.items()],
    )
    targets = brute_force.allocate_capped_budget(
        sizes, dict(zip(SOURCES, [3, 1, 2] * 2)), budget, 2
    )
    assert_rows_equal(
        plan_mixture(docs, (3, 1, 2), budget).select("source", "target"),
        flatten_to_rows(targets),
    )


def test_skewed_sources_meet_targets_regardless_of_partitioning(spark):
    source_expr = (
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 = 7 THEN 'spam' END AS source"
    )
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(1 + id % 7)) AS text", source_expr
    )
    plan = plan_mixture(docs, {"web": 1, None: 1}, budget=1, max_rate=3)
    assigned = collect_rows(
        assign_copies(docs, plan).select("doc_id", "source", "size", "rate", "copies")
    )
    sampled_sizes = Counter()
    for _, source, size, rate, copies in assigned:
        assert math.floor(rate) <= copies <= math.ceil(rate)
        sampled_sizes[source] += size * copies
    half_budget = sum(row[2] for row in assigned) / 2
    assert sampled_sizes == pytest.approx(
        {"web": half_budget, None: half_budget, "spam": 0}, rel=0.02
    )

    expected = sorted((row[0], copy + 1) for row in assigned for copy in range(row[-1]))
    assert (
        sorted(
            collect_rows(
                mix_sources(docs.repartition(5), plan).select("doc_id", "copy")
            )
        )
        == expected
    )
    assert (
        sorted(collect_rows(mix_sources(docs, plan, seed=99).select("doc_id", "copy")))
        != expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange hash", get_executed_plan(mix_sources(docs, plan))
    )


@pytest.mark.parametrize("rate", [0.4, 1.3])
def test_single_document_sources_use_stochastic_rounding(spark, rate):
    docs = documents(
        spark, [(doc_id, "w", None, str(doc_id)) for doc_id in range(1000)]
    )
    copies = dict(
        collect_rows(
            assign_copies(docs, plan_mixture(docs, [1], budget=rate)).select(
                "doc_id", "copies"
            )
        )
    )
    assert copies == {
        doc_id: brute_force.sample_copy_count(doc_id, "w", rate)
        for doc_id in range(1000)
    }
    assert sum(copies.values()) == pytest.approx(
        1000 * rate, abs=3 * math.sqrt(1000 * (rate % 1) * (1 - rate % 1))
    )


def test_assign_copies_modifies_only_its_output_columns(spark):
    docs = with_clashing_columns(documents(spark, [(1, "w")]))
    assigned = assign_copies(docs, plan_mixture(docs, [1]))
    output_columns = ["size", "source_size", "target", "rate", "copies"]
    assert collect_rows(assigned.drop(*output_columns)) == collect_rows(
        docs.drop(*output_columns)
    )
    assert_rows_equal(assigned.select(output_columns), [(1, 1, 1.0, 1.0, 1)])


def test_replicates_edge_case_rows_unchanged(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    mixed = mix_sources(docs, plan_mixture(docs, [1], budget=2))
    assert mixed.columns == docs.columns
    assert_rows_equal(mixed.drop("copy"), collect_rows(docs.drop("copy")) * 2)


def test_supports_custom_size_column_and_excludes_unplanned_sources(spark):
    docs = documents(
        spark,
        [(1, "w", None, "a", 10), (2, "w", None, "b", 30), (3, "w", None, "c", None)],
    )
    plan = plan_mixture(docs.where("doc_id < 3"), [1], size=F.col("n_chars"))
    assigned = assign_copies(docs, plan, size=F.col("n_chars")).where("doc_id <> 2")
    assert_rows_equal(
        assigned.select("size", "rate", "copies"), [(10, 2.0, 2), (0, None, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert_rows_equal(mix_sources(docs, plan_mixture(docs, (3, 1, 2))), [])


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        plan_mixture(documents(spark, []), weights)


def test_sample_mixture_matches_sql_targets_within_sampling_error(spark, small_dir):
    mixture = queries.source_mixture(spark, small_dir)
    assert_rows_equal(
        mixture.select(mixture.columns[:4]),
        fetch_sql_rows(small_dir, queries.MIXTURE_TARGETS_SQL),
    )
    texts = dict(load_sample_texts(small_dir))
    deviation = Counter()
    variance = Counter()
    max_size = Counter()
    for doc_id, size, source_size, target, sampled_size, source, _ in collect_rows(
        mixture
    ):
        rate = target / source_size
        assert (
            sampled_size
            == size * brute_force.sample_copy_count(doc_id, texts[doc_id], rate)
            <= 2 * size
        )
        deviation[source] += sampled_size - size * rate
        variance[source] += size**2 * (rate % 1) * (1 - rate % 1)
        max_size[source] = max(max_size[source], size)
    # A sum of few draws is skewed, so as in Bernstein's inequality, allow one document beyond three standard errors.
    assert all(
        abs(deviation[source]) <= 3 * math.sqrt(variance[source]) + max_size[source]
        for source in deviation
    )
    assert abs(deviation.total()) <= 3 * math.sqrt(variance.total())
