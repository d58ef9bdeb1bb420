"""Test that large intermediate tables are compressed and contain no redundant columns."""

import pytest

from cograph.plans import scratch, trees
from cograph.session import session_settings
from tests.support import assert_rows_equal, make_df, recording


@pytest.fixture
def thousands_are_many(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_LARGE_ROWS", 1000)
    monkeypatch.setattr(scratch, "_large_names", set())
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 5000}):
        yield


def is_compressed(df):
    return all("zstd" in path for path in df.inputFiles())


def test_tables_derived_from_large_table_are_compressed_unless_they_would_look_broadcastable(
    spark, thousands_are_many
):
    large_df = scratch.materialize(spark.range(20_000, numPartitions=1))
    hashed_df, constant_df = (
        scratch.materialize(large_df.selectExpr(f"{expr} AS id"))
        for expr in ("hash(id)", "7L")
    )
    assert is_compressed(hashed_df) and not is_compressed(constant_df)
    assert (
        scratch.row_count(hashed_df)
        == scratch.row_count(constant_df)
        == constant_df.count()
        == 20_000
    )
    assert not is_compressed(scratch.materialize(spark.range(5)))


def test_spanning_forest_does_not_duplicate_endpoint_columns(spark):
    edges_df = make_df(
        spark, [(1, 2, 5), (1, 3, 4), (2, 3, 6)], "src long, dst long, weight long"
    )
    with recording(trees, "materialize") as tables:
        assert_rows_equal(trees.spanning_forest(edges_df), [(1, 2, 5), (2, 3, 6)])
    assert [table.columns for table in tables] == [edges_df.columns]
