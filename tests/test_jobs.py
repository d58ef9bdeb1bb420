"""Tests for batch jobs: end-to-end runs, reruns, recovery after interruption and output refresh."""

import json
import math
import random

import pytest

from cograph import cli
from cograph.functions.rating_lines import HEADER
from cograph.jobs.resumable import ResumableBetweenness
from cograph.jobs.text_jobs import betweenness_job, clustering_job, latest_output
from cograph.sources.rating_text import MalformedLineError
from cograph.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    MIXED_EDGES,
    TWO_CLUSTER_EDGES,
    assert_rows_equal,
    at,
    failing_commit,
    flatten_to_rows,
    make_interactions_df,
    make_ratings_for_edges,
    read_text_lines,
)


def write_rating_file(path, edges, isolated_users=(), more=()):
    lines = [
        HEADER,
        *(
            f"{user},{product},4.0,1700000000"
            for user, product in make_ratings_for_edges(edges, isolated_users)
        ),
        *more,
    ]
    path.write_text("\n".join(lines))
    return str(path)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_default_cut_splits_ring_of_triangles(spark, tmp_path):
    hubs = range(1, 151, 3)
    triangles = [
        edge
        for hub in hubs
        for edge in ((hub, hub + 1), (hub, hub + 2), (hub + 1, hub + 2))
    ]
    edges = [*triangles, *zip(hubs, hubs[1:]), (1, 148)]
    output = clustering_job(
        spark,
        write_rating_file(tmp_path / "in.csv", edges, [1000]),
        str(tmp_path / "out"),
    )
    assert read_text_lines(f"{output.folder}/communities") == [
        *(f"[{hub},{hub + 1},{hub + 2}]" for hub in hubs),
        "[1000]",
    ]
    scores = read_text_lines(f"{output.folder}/betweenness")
    assert scores[:5] == [
        "(1,2,148.0)",
        "(1,3,148.0)",
        "(1,4,2812.5)",
        "(1,148,2812.5)",
        "(2,3,1.0)",
    ]
    assert len(scores) == 200
    assert_rows_equal(output.report(), [(200, 297 / 400)])


def test_rerun_replaces_output_and_failed_strict_run_writes_nothing(spark, tmp_path):
    output_dir = tmp_path / "out"
    assert latest_output(spark, str(output_dir)) is None
    betweenness_job(
        spark,
        write_rating_file(tmp_path / "in.csv", TWO_CLUSTER_EDGES),
        str(output_dir),
        strict=True,
    )
    initial_mtimes = get_file_mtimes(output_dir)

    malformed_path = write_rating_file(
        tmp_path / "in.csv", [(1, 2), (2, 10)], more=["not a rating"]
    )
    with pytest.raises(MalformedLineError):
        betweenness_job(spark, malformed_path, str(output_dir), strict=True)
    assert get_file_mtimes(output_dir) == initial_mtimes
    assert_rows_equal(
        latest_output(spark, str(output_dir)).scores(),
        flatten_to_rows(brute_force.edge_betweenness(TWO_CLUSTER_EDGES)),
    )

    betweenness_job(spark, malformed_path, str(output_dir))
    assert_rows_equal(
        latest_output(spark, str(output_dir)).scores(), [(1, 2, 2.0), (2, 10, 2.0)]
    )
    assert_rows_equal(
        latest_output(spark, str(output_dir)).quarantine().select("line"),
        [("not a rating",)],
    )


def test_cli_commands(spark, tmp_path, capsys):
    ratings_path = write_rating_file(
        tmp_path / "in.csv", TWO_CLUSTER_EDGES, [8], more=[""] * 2
    )

    def run_cli(command, *options):
        cli.main([command, ratings_path, str(tmp_path / command), *options])
        return json.loads(capsys.readouterr().out)

    report = run_cli("clusters", "--cut", "1")
    assert (report["edges"], report["modularity"]) == (9, pytest.approx(95 / 162))
    assert read_text_lines(f"{report['folder']}/communities") == [
        "[1,2,3]",
        "[4,5,6,7]",
        "[8]",
    ]
    assert run_cli("clusters", "--min-shared", "8")["modularity"] is None
    assert run_cli("validate")["failing"] == 1
    with pytest.raises(SystemExit, match="cannot read"):
        run_cli("betweenness", "--strict")


def test_interrupted_job_resumes_without_recomputing_or_double_counting(
    spark, tmp_path
):
    tree_edges = [(100 + i // 2, 100 + i) for i in range(1, 300)]
    ratings = make_interactions_df(
        spark, make_ratings_for_edges(MIXED_EDGES + tree_edges)
    )
    empty_df = make_interactions_df(spark, [])

    def make_job():
        return ResumableBetweenness(spark, str(tmp_path), batches=4)

    assert make_job().run(ratings, max_batches=1) is None
    with pytest.raises(InterruptedError), failing_commit("00000002-batch"):
        make_job().run(empty_df)
    assert (make_job().pending_batches(), make_job().scores()) == ([2, 3], None)
    checkpoint_mtimes = get_file_mtimes(tmp_path)

    assert_rows_equal(
        make_job().run(empty_df),
        flatten_to_rows(brute_force.edge_betweenness(MIXED_EDGES + tree_edges)),
    )
    final_mtimes = get_file_mtimes(tmp_path)
    assert checkpoint_mtimes.items() < final_mtimes.items()
    make_job().run(ratings)
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_resumable_job_avoids_bfs_from_every_leaf_of_a_hub(spark, tmp_path):
    star = spark.range(1, 200_001).selectExpr(
        "explode(array(0L, id)) AS user_id", "id AS product_id"
    )
    triangle = make_interactions_df(spark, [(1, -1), (2, -1), (-5, -2), (-6, -2)])
    scores = ResumableBetweenness(spark, str(tmp_path), batches=2, min_shared=1).run(
        star.union(triangle)
    )
    assert_rows_equal(
        scores.filter("betweenness > 1").groupBy("betweenness").count(),
        [(200_000.0, 199_998), (199_999.0, 2)],
    )
    assert_rows_equal(
        scores.filter("betweenness = 1").drop("betweenness"), [(1, 2), (-6, -5)]
    )
