"""Detect accounts in paid rating rings with a classifier trained on moderator verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.functions.times import utc_date
from cograph.graph import arcs
from cograph.learning.scorer import apply_scorer, train_scorer
from cograph.operators.holdings import filter_valid_interactions
from cograph.operators.overlap import find_overlaps
from cograph.plans.scratch import materialize

# Two accounts are co-raters (``partners``) if they share at least this many (product, rating day) pairs.
_MIN_SHARED_PRODUCTS = 3

# ``burst`` is the mean fraction of a product's ratings that others submitted on the same day as this account.
_FEATURE_EXPRESSIONS = {
    "log_ratings": "log1p(ratings)",
    "mean_rating": "mean_rating - 3",
    "extreme_share": "extreme_share",
    "burst": "burst",
    "log_account_age": "log1p(greatest(mean_day - unix_seconds(joined_at) / 86400, 0))",
    "age_unknown": "double(joined_at IS NULL OR mean_day IS NULL)",
    "log_partners": "log1p(partners)",
    "log_closest_partner": "log1p(closest_partner)",
}


def build_account_features(accounts: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build one row of rating-behaviour and co-rater features for each ``user_id, joined_at`` in ``accounts``."""
    valid_ratings = filter_valid_interactions(ratings).select(
        "user_id",
        "product_id",
        F.unix_date(utc_date("rated_at")).alias("day"),
        F.expr("IF(rating BETWEEN 1 AND 5, rating, NULL) AS rating"),
    )
    daily_counts = materialize(
        valid_ratings.groupBy("product_id", "day").agg(F.count("*").alias("that_day"))
    )
    product_counts = materialize(
        daily_counts.groupBy("product_id").agg(F.sum("that_day").alias("ever"))
    )
    bursts = daily_counts.filter("that_day > 1").join(product_counts, "product_id")
    rating_stats = (
        valid_ratings.join(bursts, ["product_id", "day"], "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("ratings"),
            F.avg("rating").alias("mean_rating"),
            F.expr("avg(double(rating IN (1, 5))) AS extreme_share"),
            F.expr("avg(coalesce((that_day - 1) / ever, 0)) AS burst"),
            F.avg("day").alias("mean_day"),
        )
    )
    co_raters = count_co_raters(valid_ratings)
    joined = (
        accounts.select("user_id", "joined_at")
        .join(rating_stats, "user_id", "left")
        .join(co_raters, "user_id", "left")
    )
    feature_exprs = [
        f"coalesce({sql}, 0D) AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items()
    ]
    return materialize(joined.selectExpr("user_id", *feature_exprs))


def count_co_raters(ratings: DataFrame) -> DataFrame:
    """Return ``user_id, partners, closest_partner`` from ``user_id, product_id, day`` rows.

    ``partners`` is the number of co-raters and ``closest_partner`` is the largest overlap with any of them. Accounts
    that took part in the same rating bursts are counted as a group, so the pairs within a ring are never enumerated.
    """
    product_days = ratings.filter("day IS NOT NULL").selectExpr(
        "user_id", "xxhash64(product_id, day) AS product_id"
    )
    overlaps = find_overlaps(product_days, _MIN_SHARED_PRODUCTS).stored()
    max_overlaps = materialize(
        arcs(overlaps.skeleton(), "shared")
        .groupBy("id")
        .agg(F.max("shared").alias("shared"))
    )
    co_rater_counts = overlaps.partners_by_group(
        max_overlaps.selectExpr("id", "0 AS group")
    )
    return co_rater_counts.join(max_overlaps, "id").selectExpr(
        "id AS user_id", "partners", "shared AS closest_partner"
    )


def train_abuse_model(
    features: DataFrame, verdicts: DataFrame, model_path: str
) -> None:
    """Train on ``user_id, is_abusive`` labels. A null verdict means unreviewed, not negative, and is excluded."""
    labels = verdicts.filter("is_abusive IS NOT NULL").selectExpr(
        "user_id", "is_abusive AS label"
    )
    train_scorer(
        features.join(labels, "user_id"), list(_FEATURE_EXPRESSIONS), model_path
    )


def score_accounts(features: DataFrame, model_path: str) -> DataFrame:
    """Return ``user_id, score``; higher means more likely abusive. Scores are all equal if training lacked a class."""
    return apply_scorer(features, model_path).select("user_id", "score")
