"""Tests for rating and result text files, the commit log and versioned tables."""

import bz2
import gzip
import zlib
from datetime import UTC, datetime

import pytest

from cograph.functions.rating_lines import HEADER
from cograph.jobs.loading import RatingsStore, validate_rating_files
from cograph.session import session_settings
from cograph.sources import marks, result_text
from cograph.sources.commits import CommitLog
from cograph.sources.graph_tables import load_graph, save_graph
from cograph.sources.rating_text import (
    MalformedLineError,
    read_interactions,
    read_numbered_lines,
)
from tests.support import (
    LARGE_ID,
    SQUARE_EDGES,
    assert_rows_equal,
    make_df,
    make_graph,
    collect_rows,
    read_text_lines,
)

LINES_SCHEMA = "file_name string, line_no long, line string"

# All of these lines are synthetic test data; the unusual and corrupted values are intentional.
READABLE_LINES = {
    "1,10,4.5,1260759144": (1, 10, 4.5, datetime(2009, 12, 14, 2, 52, 24, tzinfo=UTC)),
    "1,10": (1, 10, None, None),
    " 007 , +10 , 12 , 0 ,ロヴカ 🙂,x": (7, 10, 12.0, datetime(1970, 1, 1, tzinfo=UTC)),
    "-3,9223372036854775807,NaN,1260759144000": (-3, 2**63 - 1, None, None),
    "2,0000000000000000000000005,4.,-5": (2, 5, None, None),
    "2,5,,": (2, 5, None, None),
}
MALFORMED_LINES = [
    "",
    "   ",
    "1",
    "1,",
    ",1",
    "1.5,10",
    "1,1e3",
    '"1","10"',
    "1;10",
    "1,\t10",
    "1,10\u0085",
    "١,٢",
    "+-1,2",
]
MALFORMED_LINES += [
    "9223372036854775808,1",
    HEADER.replace(" ", ""),
    f"{HEADER} ",
    f"\N{BYTE ORDER MARK}{HEADER}",
]


@pytest.fixture
def export(tmp_path):
    export_dir = tmp_path / "export"
    (export_dir / "nested").mkdir(parents=True)
    (export_dir / "a.csv").write_text("\r\n".join([*READABLE_LINES, HEADER]))
    (export_dir / "nested" / "b.csv").write_text(
        "\n".join([HEADER, *MALFORMED_LINES, "1,10"]) + "\n"
    )
    return export_dir


def test_drops_headers_and_quarantines_malformed_lines(spark, export, tmp_path):
    interactions_df = read_interactions(spark, str(export), str(tmp_path / "bad"))
    assert_rows_equal(
        interactions_df, [fields[:2] for fields in READABLE_LINES.values()] + [(1, 10)]
    )
    rejected_df = spark.read.parquet(str(tmp_path / "bad")).selectExpr(
        "endswith(file_name, 'b.csv')", "line"
    )
    assert_rows_equal(rejected_df, [(True, line) for line in MALFORMED_LINES])


def test_strict_read_fails_only_on_malformed_lines(spark, export):
    assert read_interactions(spark, str(export / "a.csv")).count() == len(
        READABLE_LINES
    )
    with pytest.raises(MalformedLineError, match="b.csv"):
        read_interactions(spark, str(export))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for file_name, num_lines in {"long": 900, "short": 2}.items():
        (tmp_path / file_name).write_text(
            "".join(f"{file_name} {line_no}\n" for line_no in range(1, num_lines + 1))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines = collect_rows(read_numbered_lines(spark, str(tmp_path)))
    assert len(lines) == 902
    assert all(line == f"{file_name} {line_no}" for file_name, line_no, line in lines)


@pytest.mark.parametrize(
    ("name", "pack"),
    [
        ("a 1+%.csv", bytes),
        ("a.csv.gz", gzip.compress),
        ("a [1]+%.csv.deflate", zlib.compress),
    ],
)
def test_bom_makes_any_line_malformed_including_the_first(spark, tmp_path, name, pack):
    lines = ["\N{BYTE ORDER MARK}1,2", "3,4", "\N{BYTE ORDER MARK}5,6"]
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / name).write_bytes(pack("\n".join(lines).encode()))
    (input_dir / "plain.csv").write_text("7,8")
    assert_rows_equal(
        read_interactions(spark, str(input_dir), str(tmp_path / "bad")),
        [(3, 4), (7, 8)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "bad")).select("line"), zip(lines[::2])
    )
    report_df = validate_rating_files(
        read_numbered_lines(spark, str(input_dir)), str(tmp_path / "malformed")
    )
    assert_rows_equal(
        report_df, [(name, 3, 0, 1, 2, 1, False), ("plain.csv", 1, 0, 1, 0, None, True)]
    )
    (input_dir / name).write_bytes(pack(lines[0].encode()))
    with pytest.raises(MalformedLineError, match="1,2"):
        read_interactions(spark, str(input_dir))


def test_bom_detection_runs_on_executors_and_stores_raw_lines_only_for_bom_files(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in 100%"
    input_dir.mkdir()
    for i in range(30):
        (input_dir / f"{i}.csv").write_text(f"{i},1\n" * 50)
    (input_dir / "empty.csv").touch()
    (input_dir / "marked +.csv.bz2").write_bytes(
        bz2.compress("\N{BYTE ORDER MARK}77,1\n78,1".encode())
    )
    monkeypatch.setattr(marks, "_read_openings", None)
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toLocalIterator", "inputFiles"):
            patch.setattr(type(spark.range(0)), action, None)
        interactions_df = read_interactions(
            spark, str(input_dir), str(tmp_path / "bad")
        )
    assert_rows_equal(interactions_df, [(i, 1) for i in range(30)] * 50 + [(78, 1)])
    stored_df = spark.read.parquet(*interactions_df.inputFiles(), mergeSchema=True)
    assert_rows_equal(
        stored_df.select("doubtful.line").dropna(), [("77,1",), ("78,1",)]
    )


def test_file_names_are_not_collected_for_spark_only_codecs(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in" / "late"
    bom = "\N{BYTE ORDER MARK}"
    input_dir.mkdir(parents=True)
    for i in range(12):
        (input_dir / f"{i}.deflate").write_bytes(
            zlib.compress(f"{bom * (i % 2)}{i},1".encode())
        )
    (input_dir / "plain.csv").write_text(f"{bom}77,1\n78,1")
    collected_row_counts = []
    original_collect = type(spark.range(0)).collect

    def count_and_collect(df):
        collected_row_counts.append(df.count())
        return original_collect(df)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark.range(0)), "collect", count_and_collect)
        patch.setattr(type(spark.range(0)), "toArrow", None)
        interactions_df = read_interactions(
            spark, str(input_dir.parent), str(tmp_path / "bad")
        )
    assert collected_row_counts == [1]
    assert_rows_equal(interactions_df, [(i, 1) for i in [*range(0, 12, 2), 78]])
    rejected_df = spark.read.parquet(str(tmp_path / "bad")).select("line")
    assert_rows_equal(rejected_df, [(f"{bom}{i},1",) for i in [*range(1, 12, 2), 77]])


def test_file_redelivered_in_another_directory_is_not_duplicated(spark, tmp_path):
    for delivery_dir in ("monday", "on tuesday/late"):
        (tmp_path / delivery_dir / "eu").mkdir(parents=True)
        (tmp_path / delivery_dir / "a.csv").write_text("1,2")
        (tmp_path / delivery_dir / "eu" / "a.csv").write_text("3,4")
    store = RatingsStore(spark, str(tmp_path / "table"))
    for path in (
        "monday",
        "on tuesday/late/",
        "monday/a.csv",
        "on tuesday/late/e*/*.csv",
    ):
        store.load(read_numbered_lines(spark, f"{tmp_path}/{path}"))
    assert_rows_equal(
        store.ratings.read().select("file_name", "user_id"),
        [("a.csv", 1), ("eu/a.csv", 3)],
    )


def test_validation_reports_line_counts_and_first_malformed_line(spark, tmp_path):
    files = {
        "good": [HEADER, *READABLE_LINES, HEADER],
        "Good": ["1,2", *MALFORMED_LINES],
    }
    lines = [
        (file_name, line_no, line)
        for file_name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    report_df = validate_rating_files(
        make_df(spark, lines, LINES_SCHEMA), str(tmp_path / "bad")
    )
    assert_rows_equal(
        report_df, [("good", 8, 2, 6, 0, None, True), ("Good", 18, 0, 1, 17, 2, False)]
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "bad")), lines[-17:])


@pytest.mark.parametrize("ansi", [True, False])
def test_invalid_optional_fields_are_null(spark, tmp_path, ansi):
    store = RatingsStore(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        store.load(
            make_df(
                spark,
                [("a", *row) for row in enumerate([*READABLE_LINES, *MALFORMED_LINES])],
                LINES_SCHEMA,
            )
        )
    assert_rows_equal(
        store.ratings.read(),
        [
            ("a", line_no, *fields)
            for line_no, fields in enumerate(READABLE_LINES.values())
        ],
    )


def test_redelivered_file_overwrites_only_its_own_rows(spark, tmp_path):
    store = RatingsStore(spark, str(tmp_path))
    store.load(
        make_df(
            spark,
            [
                ("a", 1, "1,1"),
                ("a", 2, "1,2"),
                ("a", 3, "x"),
                ("b", 1, "2,1"),
                ("", 1, "3,1"),
            ],
            LINES_SCHEMA,
        )
    )
    for _ in range(2):
        store.load(make_df(spark, [("a", 1, "1,9"), ("b", 1, "y")], LINES_SCHEMA))
        assert_rows_equal(
            store.ratings.read().drop("rating", "rated_at"),
            [("a", 1, 1, 9), ("", 1, 3, 1)],
        )
        assert_rows_equal(store.quarantine.read(), [("b", 1, "y")])


def test_betweenness_is_written_in_numeric_order_and_round_trips(spark, tmp_path):
    scores = [(10, 11, 1e7), (2, LARGE_ID, 11 / 3), (2, 4, 12.0), (-1, 2, 1.0)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        result_text.write_betweenness(
            make_df(spark, scores, "src long, dst long, betweenness double"),
            f"{tmp_path}/out",
        )
    expected_lines = [
        "(-1,2,1.0)",
        "(2,4,12.0)",
        f"(2,{LARGE_ID},3.6666666666666665)",
        "(10,11,1.0E7)",
    ]
    assert read_text_lines(tmp_path / "out") == expected_lines
    assert sorted(
        collect_rows(result_text.read_betweenness(spark, f"{tmp_path}/out"))
    ) == sorted(scores)


def test_clusters_are_written_sorted_by_smallest_member(spark, tmp_path):
    clusters_df = make_df(
        spark,
        [(11, "11"), (-1, "-1,2,10"), (3, "3,4")],
        "cluster_id long, members string",
    )
    result_text.write_communities(clusters_df, f"{tmp_path}/out")
    assert read_text_lines(tmp_path / "out") == ["[-1,2,10]", "[3,4]", "[11]"]
    assert_rows_equal(
        result_text.read_communities(spark, f"{tmp_path}/out").drop("line"),
        [(-1, 3), (3, 2), (11, 1)],
    )


def test_commit_log_ignores_incomplete_commits(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.latest() is None
    with commit_log.writing("run") as committed_path:
        spark.range(1).write.parquet(committed_path)
    with pytest.raises(InterruptedError), commit_log.writing("run") as uncommitted_path:
        spark.range(2).write.parquet(uncommitted_path)
        raise InterruptedError
    assert (commit_log.version(), commit_log.latest().path) == (1, committed_path)


def test_load_graph_returns_latest_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_graph(spark, str(tmp_path))
    save_graph(make_graph(spark, SQUARE_EDGES), str(tmp_path))
    save_graph(make_graph(spark, [(1, 2)], [7]), str(tmp_path))
    graph = load_graph(spark, str(tmp_path))
    assert_rows_equal(graph.edges, [(1, 2)])
    assert_rows_equal(graph.vertices, [(1,), (2,), (7,)])
