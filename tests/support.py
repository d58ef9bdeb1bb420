"""Test helpers for building small inputs and comparing results."""

import os
import random
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cograph.graph import Graph
from cograph.sources import commits
from cograph.sources.tables import SCHEMAS

LARGE_ID = 20_000_000_000

# A triangle and a diamond joined by the bridge (2, 4).
TWO_CLUSTER_EDGES = [
    (1, 2),
    (1, 3),
    (2, 3),
    (2, 4),
    (4, 5),
    (4, 6),
    (4, 7),
    (5, 6),
    (6, 7),
]

SQUARE_EDGES = [(1, 2), (1, 4), (2, 3), (3, 4)]

# Three connected components. The first exceeds the tight size limit and has a hub, unequal path counts, a bridge,
# a negative id and an id wider than 32 bits. The other two, a square with a tail and a single edge, fit the limit.
MIXED_EDGES = [
    *[(-7, 1), (1, 2), (1, 4), (2, 3), (2, 5), (3, 6), (4, 5), (5, 6)],
    *[(6, 9), (9, 10), (9, 11), (9, 12), (9, LARGE_ID), (10, 11), (12, LARGE_ID)],
    *[(20, 21), (20, 100), (21, 22), (22, 100), (22, 23)],
    (30, 31),
]
ISOLATED_VERTICES = [0, 40]


def make_arrow_table(rows, schema):
    struct = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow so that reading it does not start a Python worker."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_graph(spark, edges, isolated_vertices=()):
    ids = sorted({vertex for edge in edges for vertex in edge} | set(isolated_vertices))
    return Graph(
        make_df(spark, [(vertex,) for vertex in ids], "id long"),
        make_df(spark, edges, "src long, dst long"),
    )


def make_interactions_df(spark, pairs):
    return make_df(spark, pairs, "user_id long, product_id long")


def make_ratings_for_edges(edges, isolated_users=(), n_shared=7):
    """Return user-product pairs whose co-rating graph has exactly the given edges."""
    pairs = [
        (user, n_shared * j + i)
        for j, edge in enumerate(edges)
        for user in edge
        for i in range(n_shared)
    ]
    return pairs + [(user, -1 - i) for i, user in enumerate(isolated_users)]


def make_random_edges(seed, n_vertices, n_edges):
    return sorted(
        random.Random(seed).sample(list(combinations(range(n_vertices), 2)), n_edges)
    )


def make_skewed_pairs(seed, users=40, products=25, rows=260):
    """Generate user-product pairs with hot products, a user who rates every product, duplicates and nulls."""
    rng = random.Random(seed)
    sampled_products = rng.choices(
        range(products), [1 / (rank + 1) for rank in range(products)], k=rows
    )
    pairs = [(rng.randrange(-3, users - 3), product) for product in sampled_products]
    return [
        *pairs,
        *((LARGE_ID, product) for product in range(products)),
        (None, 1),
        (999, None),
        (None, None),
    ]


def make_random_changes(seed, count):
    """Generate a change feed that repeatedly updates a few users and products and includes invalid rows."""
    rng = random.Random(seed)
    ops = ["upsert", "delete"] * 4 + ["flag", None]
    users = [None, *range(30, 40)]
    return [
        (n, rng.choice(users), rng.randrange(6), rng.choice(ops), 3.0, at(-n))
        for n in range(count)
    ]


def write_tables(data_dir, **tables):
    """Write the given tables as Parquet, write all other tables empty, and return the directory path."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def at(days=0, **parts):
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days, **parts)


def arrow_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df):
    """Collect a DataFrame as a list of tuples, with timestamps in UTC."""
    return arrow_to_tuples(df.toArrow())


def assert_rows_equal(df, expected):
    """Assert that a DataFrame has exactly the expected rows, in any order and within floating-point tolerance."""

    def sort_key(row):
        exact_values = [
            value for value in row if not isinstance(value, float | Fraction)
        ]
        return [
            (value is None, 0 if value is None else value) for value in exact_values
        ]

    def with_tolerance(value):
        if isinstance(value, float | Fraction):
            return pytest.approx(float(value), rel=1e-9, abs=1e-12, nan_ok=True)
        return value

    expected_rows = [
        tuple(map(with_tolerance, row)) for row in sorted(expected, key=sort_key)
    ]
    assert sorted(collect_rows(df), key=sort_key) == expected_rows


def flatten_to_rows(mapping):
    """Convert a dict to rows, flattening tuple keys and values into separate columns."""
    return [
        sum((part if isinstance(part, tuple) else (part,) for part in item), ())
        for item in mapping.items()
    ]


def read_table_rows(data_dir, name, *columns):
    return arrow_to_tuples(
        pq.read_table(os.path.join(data_dir, f"{name}.parquet"), columns=list(columns))
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{os.path.join(data_dir, name)}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows_equal(df, arrow_to_tuples(expected))


def read_text_lines(output_dir):
    """Read all lines from a text output directory, in part file order."""
    return [
        line
        for part_file in sorted(Path(output_dir).glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


@contextmanager
def recording(owner, name):
    """Spy on a function of a module or class, yielding a list that collects the return value of each call."""
    original, results = getattr(owner, name), []

    def call_and_record(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, call_and_record)
        yield results


@contextmanager
def failing_commit(part_of_path):
    """Simulate a job failure after a commit's data files are written but before its commit marker is created."""
    original_create_marker = commits.create_marker

    def create_marker_or_fail(spark, path):
        if part_of_path in path:
            raise InterruptedError(path)
        original_create_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(commits, "create_marker", create_marker_or_fail)
        yield
