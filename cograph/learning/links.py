"""Link prediction for users with a common neighbour (features based on Liben-Nowell and Kleinberg, 2007)."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.graph import arcs, canonical_edges
from cograph.learning.scorer import apply_scorer, train_scorer
from cograph.plans.pairing import tiled_pairs
from cograph.plans.scratch import materialize, row_count
from cograph.plans.shapes import with_ends

_EDGE_KEYS = ["src", "dst"]

# Ages are in days. ``circle_age`` is the age of the oldest edge incident to either user or a common neighbour.
# ``options`` counts a user's candidate pairs: the fewer there are, the more likely each is to become an edge.
_FEATURE_EXPRESSIONS = {
    "log_common": "ln(common)",
    "log_allocation": "ln(allocation)",
    "log_smaller_degree": "ln(least(src_degree, dst_degree))",
    "log_larger_degree": "ln(greatest(src_degree, dst_degree))",
    "log_options": "ln(src_options) + ln(dst_options)",
    "circle_age": "greatest(src_age, dst_age, common_age)",
}


def get_earliest_edges(links: DataFrame) -> DataFrame:
    """Deduplicate links to undirected ``src < dst`` edges with their earliest ``linked_at``, ignoring null times."""
    valid_edges = canonical_edges(links.filter("src <> dst AND linked_at IS NOT NULL"))
    return valid_edges.groupBy(*_EDGE_KEYS).agg(F.min("linked_at").alias("linked_at"))


def train_link_model(
    edges: DataFrame,
    as_of: datetime,
    model_path: str,
    horizon: timedelta = timedelta(days=183),
) -> None:
    """Train on which candidate pairs became edges in the ``horizon`` before ``as_of``. Later edges are never used."""
    known_edges = edges.filter(F.col("linked_at") < as_of)
    examples = _build_candidate_pairs(known_edges, as_of - horizon).join(
        known_edges, _EDGE_KEYS, "left"
    )
    examples = examples.withColumn("label", F.isnotnull("linked_at"))
    train_scorer(
        examples,
        list(_FEATURE_EXPRESSIONS),
        model_path,
        fallback="1 / (1 + exp(-log_allocation))",
    )


def predict_links(edges: DataFrame, as_of: datetime, model_path: str) -> DataFrame:
    """Return ``src < dst, score`` for every pair that has a common neighbour but no edge before ``as_of``."""
    return apply_scorer(_build_candidate_pairs(edges, as_of), model_path).select(
        *_EDGE_KEYS, "score"
    )


def _build_candidate_pairs(edges: DataFrame, as_of: datetime) -> DataFrame:
    age_days = (F.unix_seconds(F.lit(as_of)) - F.unix_seconds("linked_at")) / timedelta(
        days=1
    ).total_seconds()
    known_edges = materialize(
        edges.filter(F.col("linked_at") < as_of).select(
            *_EDGE_KEYS, age_days.alias("age")
        )
    )
    known_arcs = arcs(known_edges, "age")
    user_stats = materialize(
        known_arcs.groupBy("id").agg(
            F.count("*").alias("degree"), F.max("age").alias("age")
        )
    )
    neighbors = (
        arcs(known_edges)
        .join(user_stats, "id")
        .selectExpr("id", "(neighbor, degree, age) AS member", "degree AS group_rows")
    )
    pairs = materialize(
        tiled_pairs(neighbors, ["id"], row_count(known_edges))
        .groupBy(
            F.col("low.neighbor").alias("src"), F.col("high.neighbor").alias("dst")
        )
        .agg(
            F.count("*").alias("common"),
            F.expr("sum(1 / low.degree) AS allocation"),
            F.max("low.age").alias("common_age"),
        )
        .join(known_edges, _EDGE_KEYS, "left_anti")
    )
    candidate_counts = arcs(pairs).groupBy("id").agg(F.count("*").alias("options"))
    enriched_pairs = with_ends(
        pairs, materialize(user_stats.join(candidate_counts, "id"))
    )
    return enriched_pairs.selectExpr(
        *_EDGE_KEYS, *(f"{sql} AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items())
    )
