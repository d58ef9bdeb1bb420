"""Test that running totals over many small groups use a single window, regardless of the number of positions."""

from cograph.plans.ranking import running_totals
from cograph.session import session_settings
from cograph.settings import MAX_TASK_EDGES
from tests.support import assert_rows_equal


def test_small_groups_are_not_split_into_position_ranges(spark, capsys):
    input_df = spark.range(300).selectExpr(
        "id % 100 AS key", "id AS position", "1L AS total"
    )
    with session_settings(spark, {MAX_TASK_EDGES.key: 50}):
        totals_df = running_totals(input_df, ["key"], "position", 299, ["total"])
    totals_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert_rows_equal(
        totals_df,
        [(position % 100, position, position // 100 + 1) for position in range(300)],
    )
