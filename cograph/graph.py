"""The graph type and helpers for building it from an edge list."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.plans.scratch import materialize


@dataclass(frozen=True)
class Graph:
    """A simple undirected graph.

    ``vertices`` has one row per ``id``, including isolated vertices. ``edges`` has one row per edge, with
    ``src < dst`` and both endpoints present in ``vertices``.
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph from already normalized edges, using their endpoints as the vertices."""
        return cls(arcs(edges).select("id").distinct(), edges)

    @classmethod
    def from_links(cls, raw_edges: DataFrame) -> "Graph":
        """Build a graph from raw ``src, dst`` rows, normalized and materialized once for downstream operators."""
        return cls.from_edges(materialize(normalize_edges(raw_edges)))


def canonical_edges(raw_edges: DataFrame) -> DataFrame:
    """Put the smaller endpoint of each edge in ``src``. Only rows with a null endpoint are dropped."""
    non_null_edges = raw_edges.filter("src IS NOT NULL AND dst IS NOT NULL")
    return non_null_edges.withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    )


def normalize_edges(raw_edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges, dropping self-loops and rows with a null endpoint."""
    typed_edges = raw_edges.selectExpr(
        "CAST(src AS bigint) AS src", "CAST(dst AS bigint) AS dst"
    )
    return canonical_edges(typed_edges.filter("src <> dst")).distinct()


def arcs(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each edge into one row per direction, with columns ``id, neighbor`` and ``extra_cols``."""
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (id, neighbor)", *extra_cols
    )
