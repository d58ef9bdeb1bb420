"""Test that streaming jobs are correct after every batch, including with out-of-order data and after failures."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from cograph.functions.rating_lines import HEADER
from cograph.session import session_settings
from cograph.sources.tables import SCHEMAS
from cograph.streaming.activity import ClubActivityTracker
from cograph.streaming.components import ComponentTracker
from cograph.streaming.edges import EdgeFormationTracker
from cograph.streaming.ingest import InteractionIngest
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    at,
    failing_commit,
    make_df,
    make_skewed_pairs,
)


def await_queries(queries):
    for query in reversed(queries):
        query.awaitTermination()


def run_available_now(job, stream_df, crash_at=None):
    """Run a job on all available input. If ``crash_at`` is set, fail the commit to that table once, then restart."""
    if crash_at:
        with pytest.raises(StreamingQueryException), failing_commit(crash_at):
            await_queries(job.start(stream_df))
    await_queries(job.start(stream_df))


@pytest.fixture
def deliver(spark, tmp_path):
    def append_batch(rows, schema):
        make_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        return spark.readStream.schema(schema).parquet(str(tmp_path / "inbox"))

    return append_batch


def test_ingest_counts_lines_exactly_once_after_failure(spark, tmp_path):
    job = InteractionIngest(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f"7,1\n{HEADER}\n007,+1,4.0\nfirst bad line\n8,1\n"
    )
    run_available_now(job, spark.readStream.text(str(input_dir)))
    assert_rows_equal(job.read(), [(7, 1, 2), (8, 1, 1)])
    (input_dir / "b.csv").write_text("7,1\nsecond bad line\n9,1\n")
    (input_dir / "c.csv").write_text("\N{BYTE ORDER MARK}7,1\n")
    run_available_now(job, spark.readStream.text(str(input_dir)), crash_at="/counts/")
    assert_rows_equal(job.read(), [(7, 1, 3), (8, 1, 1), (9, 1, 1)])
    assert_rows_equal(
        job.quarantine().select("line"),
        zip(["first bad line", "second bad line", "\N{BYTE ORDER MARK}7,1"]),
    )


def test_out_of_order_duplicate_reclassifies_late_event_as_on_time(
    spark, tmp_path, deliver
):
    clubs_df = make_df(
        spark, [(1, 10), (2, 10), (3, None)], "user_id long, club_id long"
    )
    job = ClubActivityTracker(
        spark, str(tmp_path / "job"), clubs_df, state_partitions=2
    )
    rated_at, day = at(hours=23), date(2024, 1, 1)
    on_time = at(7, hours=23)
    late = at(7, hours=23, microseconds=1)
    ignored_rows = [
        (3, 1, 1.0, rated_at, late),
        (4, 1, 1.0, rated_at, late),
        (2, None, 1.0, rated_at, late),
        (2, 1, 1.0, None, late),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        run_available_now(
            job,
            deliver(
                [
                    (1, 1, 1.0, rated_at, late),
                    (1, 2, None, rated_at, late),
                    *ignored_rows,
                ]
                * 2,
                SCHEMAS["ratings"],
            ),
        )
        assert_rows_equal(job.read(), [(10, day, 2, 2, 1)])
        second_batch = [
            (1, 1, 2.0, rated_at, on_time),
            (2, 1, 1.0, rated_at, rated_at),
            (1, 1, 1.0, at(1), at()),
        ]
        run_available_now(
            job, deliver(second_batch, SCHEMAS["ratings"]), crash_at="/counts/"
        )
        assert_rows_equal(
            job.read(), [(10, day, 3, 1, 2), (10, date(2024, 1, 2), 1, 0, 1)]
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_components_merge_as_links_arrive(spark, tmp_path, deliver):
    job = ComponentTracker(spark, str(tmp_path / "job"))
    seen_links = []
    batches = [
        [(4, 4), (None, 1)],
        [(10, 9), (5, 6), (20, 21)],
        [(6, 10), (9, 10), (21, 22)],
        [(22, -1), (7, 8)],
    ]
    for batch_id, links in enumerate(batches):
        seen_links += links
        run_available_now(
            job,
            deliver(links, "src long, dst long"),
            crash_at="/labels/" if batch_id == 2 else None,
        )
        labels = brute_force.connected_components(brute_force.simple(seen_links))
        component_sizes = Counter(labels.values())
        assert_rows_equal(
            job.read(),
            [
                (vertex, label, component_sizes[label])
                for vertex, label in labels.items()
            ],
        )


def test_late_ratings_update_edge_formation_time(spark, tmp_path, deliver):
    rng = random.Random(5)
    ratings = [
        (*pair, rng.choice([None, *map(at, range(9))]))
        for pair in make_skewed_pairs(15)
    ]
    job = EdgeFormationTracker(spark, str(tmp_path / "job"), min_shared=3)
    for start, stop, crash_at in [
        (0, 200, None),
        (200, 215, "/edges/"),
        (215, len(ratings), None),
    ]:
        run_available_now(
            job,
            deliver(
                ratings[start:stop], "user_id long, product_id long, rated_at timestamp"
            ),
            crash_at,
        )
        first_rated_at = {
            row[:2]: row[2]
            for row in sorted(
                (row for row in ratings[:stop] if None not in row), reverse=True
            )
        }
        products_by_user = brute_force.group_products_by_user(first_rated_at)
        expected = [
            (
                a,
                b,
                sorted(
                    max(first_rated_at[a, product], first_rated_at[b, product])
                    for product in products_by_user[a] & products_by_user[b]
                )[2],
            )
            for a, b in brute_force.count_shared_products(first_rated_at, 3)
        ]
        assert_rows_equal(job.read(), expected)
