"""The command line: run a text job, or check rating files before one."""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cograph.jobs.loading import validate_rating_files
from cograph.jobs.text_jobs import betweenness_job, clustering_job
from cograph.operators.centrality import CUT_SIZE
from cograph.operators.projection import MIN_SHARED
from cograph.session import build_session
from cograph.sources.commits import CommitLog
from cograph.sources.rating_text import MalformedLineError, read_numbered_lines


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its output path and summary as a single line of JSON."""
    options = _build_parser().parse_args(argv)
    try:
        print(json.dumps(options.run(build_session(), options)))
    except MalformedLineError as error:
        raise SystemExit(str(error)) from error


def _run_betweenness(spark: SparkSession, options: argparse.Namespace) -> dict:
    output = betweenness_job(
        spark,
        options.input,
        options.output,
        min_shared=options.min_shared,
        strict=options.strict,
    )
    return {"folder": output.folder}


def _run_clusters(spark: SparkSession, options: argparse.Namespace) -> dict:
    output = clustering_job(
        spark,
        options.input,
        options.output,
        min_shared=options.min_shared,
        k=options.cut,
        strict=options.strict,
    )
    return {"folder": output.folder} | output.report().first().asDict()


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> dict:
    with CommitLog(spark, options.output).writing("check") as folder:
        file_stats = validate_rating_files(
            read_numbered_lines(spark, options.input), f"{folder}/malformed"
        )
        file_stats.write.parquet(f"{folder}/files")
    totals = spark.read.parquet(f"{folder}/files").selectExpr(
        "count(*) AS files", "count_if(NOT passes) AS failing"
    )
    return {"folder": folder} | totals.first().asDict()


def _build_parser() -> argparse.ArgumentParser:
    path_args = argparse.ArgumentParser(add_help=False)
    path_args.add_argument("input", help="rating text: a file, a folder or a glob")
    path_args.add_argument(
        "output", help="the folder in which each run adds a numbered folder"
    )
    job_args = argparse.ArgumentParser(add_help=False, parents=[path_args])
    job_args.add_argument(
        "--min-shared",
        type=int,
        default=MIN_SHARED,
        help="common products that link two users",
    )
    job_args.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed line instead of setting it aside",
    )

    parser = argparse.ArgumentParser(prog="cograph", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser(
        "betweenness", parents=[job_args], help="score every edge"
    ).set_defaults(run=_run_betweenness)
    clusters = commands.add_parser(
        "clusters",
        parents=[job_args],
        help="score the edges, cut, and list the clusters",
    )
    clusters.add_argument(
        "--cut", type=int, default=CUT_SIZE, help="the number of edges to cut"
    )
    clusters.set_defaults(run=_run_clusters)
    commands.add_parser(
        "validate", parents=[path_args], help="find malformed lines"
    ).set_defaults(run=_run_validate)
    return parser
