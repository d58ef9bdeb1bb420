"""Tests for skewed joins in which one hot key accounts for a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cograph.llm import lookups
from cograph.llm.lookups import join_lookup_columns
from cograph.llm.mixing import assign_copies, plan_mixture
from cograph.llm.simhash import find_near_duplicates
from cograph.llm.substring_dedup import remove_duplicate_substrings
from cograph.plans.salting import salted_join
from cograph.session import session_settings
from tests.llm import brute_force
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import assert_rows_equal, make_df, collect_rows


@pytest.fixture
def no_help_from_spark(spark, monkeypatch):
    """Disable broadcast joins, and disable AQE so that Spark does not split skewed partitions."""
    monkeypatch.setattr(lookups, "_MOST_BROADCAST_ROWS", -1)
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        yield


@pytest.mark.parametrize(
    "hot_key", ["0", "-1", "NULL"], ids=["matched", "unmatched", "null"]
)
def test_salted_join_spreads_identical_hot_key_rows_across_partitions(
    spark, no_help_from_spark, hot_key
):
    skewed_df = spark.range(1, 30_001, numPartitions=30).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id + 7 AS value")
    joined = salted_join(skewed_df, lookup_df, "key", "left")
    actual = collect_rows(joined.withColumn("task", F.spark_partition_id()))
    assert Counter(row[:2] for row in actual) == Counter(
        collect_rows(skewed_df.join(lookup_df, "key", "left"))
    )
    hot_rows_per_partition = Counter(
        partition_id for key, _, partition_id in actual if (key or 0) <= 0
    )
    assert (
        hot_rows_per_partition.total() == 10_000
        and max(hot_rows_per_partition.values()) < 5_000
    )


@pytest.mark.parametrize("size", [0, 10, 3000], ids=["empty", "no hot key", "hot keys"])
def test_salted_inner_join_returns_each_matched_row_once(spark, size):
    df = spark.range(size, numPartitions=5).selectExpr("id % 3 AS key", "id AS count")
    joined = salted_join(
        df,
        make_df(spark, [(0, "a"), (1, "b"), (9, "c")], "key long, name string"),
        "key",
    )
    assert_rows_equal(
        joined, [(i % 3, i, "ab"[i % 3]) for i in range(size) if i % 3 < 2]
    )


@pytest.mark.parametrize("is_small", [True, False], ids=["broadcast", "salted"])
def test_lookup_join_is_null_safe_and_preserves_column_order(spark, request, is_small):
    if not is_small:
        request.getfixturevalue("no_help_from_spark")
    lookup = {(None, None): 1, (None, "a"): 2, ("a", None): 3, ("a", "a"): 4}
    join_keys = [*lookup, ("a", "b"), *[(None, None)] * 600]
    df = make_df(
        spark,
        [(row_id, *key) for row_id, key in enumerate(join_keys)],
        "row long, lang string, source string",
    )
    lookup_df = make_df(
        spark,
        [(*key, n) for key, n in lookup.items()],
        "lang string, source string, n long",
    )
    result = join_lookup_columns(
        df.repartition(3), lookup_df, lang=F.col("lang"), source=F.col("source")
    )
    assert_rows_equal(
        result,
        [(row_id, *key, lookup.get(key)) for row_id, key in enumerate(join_keys)],
    )


def test_deduplication_is_exact_with_many_duplicate_and_null_texts(spark):
    texts = [
        (generate_text(0, 40), None, f"{generate_text(i, 9)} {generate_text(1, 30)}")[
            i % 3
        ]
        for i in range(900)
    ]
    docs = with_clashing_columns(
        documents(spark, list(enumerate(texts))).repartition(4)
    )
    expected_bytes = [
        kept_bytes for _, kept_bytes in brute_force.remove_duplicate_spans(texts, 100)
    ]
    assert_rows_equal(
        remove_duplicate_substrings(docs).select("doc_id", "kept_bytes"),
        enumerate(expected_bytes),
    )
    fingerprints = list(enumerate(map(brute_force.simhash, texts)))
    labels = brute_force.simhash_component_labels(fingerprints, 4)
    assert_rows_equal(
        find_near_duplicates(docs).drop("fingerprint"),
        [(doc_id, labels[fingerprint]) for doc_id, fingerprint in fingerprints],
    )


def test_mixture_is_unchanged_when_plan_is_too_large_to_broadcast(spark, request):
    docs = documents(
        spark,
        [
            (doc_id, "one two", "en", None if doc_id % 2 else f"s{doc_id % 7}")
            for doc_id in range(900)
        ],
    )
    plan = plan_mixture(docs, (3, 1, 2), budget=1.5)
    expected = collect_rows(assign_copies(docs, plan))
    request.getfixturevalue("no_help_from_spark")
    assert_rows_equal(assign_copies(docs.repartition(3), plan), expected)
