"""Per-stage and end-to-end tests for the corpus pipeline."""

from itertools import compress

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_rows

parametrize_stages = pytest.mark.parametrize(
    "stage", [stage for _, stage in STAGES], ids=[name for name, _ in STAGES]
)


@parametrize_stages
def test_stage_handles_empty_input(spark, stage):
    assert_rows_equal(stage(spark, documents(spark, []), ""), [])


def assert_stage_output(spark, stage, rows, expected):
    """Assert that the stage returns the expected ``doc_id, text`` rows and preserves columns with conflicting names."""
    docs = with_clashing_columns(documents(spark, rows))
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert_rows_equal(
        result.drop("n_chars"),
        [
            (*row, None, None, *["extra"] * len(CONFLICTING_COLUMN_NAMES))
            for row in expected
        ],
    )


def test_quality_stage_handles_edge_cases(spark):
    rows = make_edge_case_rows()
    expected = compress(
        rows, brute_force.quality_keep_flags([(text, None, None) for _, text in rows])
    )
    assert_stage_output(spark, corpus_pipeline.keep_good_documents, rows, expected)


def test_near_duplicate_stage_handles_edge_cases(spark):
    fingerprints = {row: brute_force.simhash(row[1]) for row in make_edge_case_rows()}
    labels = brute_force.simhash_component_labels(
        [(doc_id, fingerprint) for (doc_id, _), fingerprint in fingerprints.items()], 4
    )
    expected = [
        row
        for row, fingerprint in fingerprints.items()
        if labels[fingerprint] == row[0]
    ]
    assert_stage_output(
        spark, corpus_pipeline.keep_one_of_each_group, make_edge_case_rows(), expected
    )


def test_substring_dedup_stage_handles_edge_cases(spark):
    rows = sorted(make_edge_case_rows(), key=lambda row: (row[0] is None, row[0] or 0))
    deduped = brute_force.remove_duplicate_spans([text for _, text in rows], 100)
    expected = [
        (row[0], kept_bytes.decode()) if spans else row
        for row, (spans, kept_bytes) in zip(rows, deduped)
        if kept_bytes or not spans
    ]
    assert_stage_output(spark, corpus_pipeline.cut_repeated_passages, rows, expected)


def test_mixing_stage_handles_edge_cases(spark):
    expected = [
        row
        for row in make_edge_case_rows()
        for _ in range(brute_force.sample_copy_count(*row, 1.5))
    ]
    assert_stage_output(
        spark, corpus_pipeline.mix_to_weights, make_edge_case_rows(), expected
    )


def test_encoding_stage_handles_edge_cases(spark, processor):
    encoded = corpus_pipeline.encode_documents(
        spark, with_clashing_columns(documents(spark, make_edge_case_rows())), ""
    )
    expected = [
        (doc_id, processor.encode(text or "", add_eos=True))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        encoded, [(doc_id, None, None, len(ids), ids) for doc_id, ids in expected]
    )


def test_substring_dedup_updates_length_and_drops_emptied_documents(spark):
    passage = generate_text(1, 40)
    docs = documents(
        spark,
        [(1, passage, "en", "a", 7), (2, f"é<{passage}>", "en", "a", 7), (3, passage)],
    )
    expected = [(1, passage, "en", "a", 7), (2, "é<>", "en", "a", 3)]
    assert_rows_equal(corpus_pipeline.cut_repeated_passages(spark, docs, ""), expected)


def test_end_to_end_run_matches_chained_stages(spark, tiny_dir, processor):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    filtered_rows = sorted(
        collect_rows(corpus_pipeline.keep_good_documents(spark, docs, tiny_dir))
    )
    canonical_ids = set(
        brute_force.simhash_component_labels(
            [(row[0], brute_force.simhash(row[1])) for row in filtered_rows], 4
        ).values()
    )
    unique_rows = [row for row in filtered_rows if row[0] in canonical_ids]
    deduped_texts = [
        kept_bytes.decode(errors="ignore")
        for _, kept_bytes in brute_force.remove_duplicate_spans(
            [row[1] for row in unique_rows], 100
        )
    ]
    deduped_rows = [
        (row[0], text, *row[2:])
        for row, text in zip(unique_rows, deduped_texts)
        if text
    ]
    assert (
        len(load_sample_texts(tiny_dir)) > len(filtered_rows) > len(unique_rows)
        and deduped_rows != unique_rows
    )

    mixed_rows = collect_rows(
        corpus_pipeline.mix_to_weights(spark, documents(spark, deduped_rows), tiny_dir)
    )
    expected = sorted(
        (row[0], processor.encode(row[1], add_eos=True)) for row in mixed_rows
    )
    assert (
        sorted(
            collect_rows(corpus_pipeline.run(spark, tiny_dir).select("doc_id", "ids"))
        )
        == expected
    )
