"""Input graphs and tables shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from cograph.graph import Graph
from cograph.operators.projection import build_graph
from cograph.operators.structure import remove_edges
from cograph.sources.tables import read_table

# Minimum number of shared products for an edge in the loose co-rating graph.
LOOSE_MIN_SHARED = 3


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ratings table."""
    return read_table(spark, data_dir, "ratings")


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviewers table, which has one row per open account."""
    return read_table(spark, data_dir, "reviewers")


def load_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load club memberships as a cluster assignment; many users have a null ``cluster_id``."""
    return load_accounts(spark, data_dir).selectExpr(
        "user_id AS id", "club_id AS cluster_id"
    )


def load_rating_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the co-rating graph: a vertex per rater and an edge between users who share at least 7 products."""
    return build_graph(ratings(spark, data_dir))


def load_link_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the undirected link graph from follower relationships."""
    return Graph.from_links(read_table(spark, data_dir, "user_links"))


def load_pruned_and_original_graphs(
    spark: SparkSession, data_dir: str
) -> tuple[Graph, Graph]:
    """Return the link graph with ``link_removals`` applied, followed by the original graph."""
    original = load_link_graph(spark, data_dir)
    return (
        remove_edges(original, read_table(spark, data_dir, "link_removals")),
        original,
    )


def roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the root users for traversals of the link graph."""
    return read_table(spark, data_dir, "root_users").selectExpr("user_id AS root")
