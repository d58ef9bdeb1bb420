"""Predict ratings with a baseline model: global mean plus product bias plus user bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.operators.holdings import USER_PRODUCT_COLUMNS, filter_valid_interactions
from cograph.operators.temporal import filter_timestamped_ratings
from cograph.plans.scratch import materialize, materialize_measuring

LOWEST, HIGHEST = 1.0, 5.0

# Each bias (``offset``) is shrunk towards 0 as if it had this many additional ratings with zero residual.
_REGULARIZATION = {"product_id": 1.5, "user_id": 2.0}


def get_earliest_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``user_id, product_id, rated_at, rating``: each pair's earliest valid rating, the highest on ties."""
    valid_ratings = filter_timestamped_ratings(ratings).filter(
        F.col("rating").between(LOWEST, HIGHEST)
    )
    earliest = valid_ratings.groupBy(*USER_PRODUCT_COLUMNS).agg(
        F.expr("min((rated_at, -rating AS dislike)) AS first")
    )
    return earliest.selectExpr(
        *USER_PRODUCT_COLUMNS, "first.rated_at", "-first.dislike AS rating"
    )


def train_rating_model(
    ratings: DataFrame, model_path: str, iterations: int = 3
) -> None:
    """Fit the user and product biases by alternating ridge regression (Koren, 2008), and save them as Parquet."""
    ratings, metrics = materialize_measuring(
        ratings.select(*USER_PRODUCT_COLUMNS, "rating"), mean=F.avg("rating")
    )
    global_mean = (LOWEST + HIGHEST) / 2 if metrics["mean"] is None else metrics["mean"]
    biases: dict[str, DataFrame] = {}
    # All steps share one plan and one filter, so the ratings are shuffled once per join key rather than once per step.
    valid_ratings = filter_valid_interactions(ratings)
    for key, other_key in [
        ("product_id", "user_id"),
        ("user_id", "product_id"),
    ] * iterations:
        df = (
            valid_ratings.join(biases[other_key], other_key)
            if biases
            else ratings.withColumn("offset", F.lit(0.0))
        )
        bias = F.sum(F.col("rating") - global_mean - F.col("offset")) / (
            F.count("*") + _REGULARIZATION[key]
        )
        biases[key] = df.groupBy(key).agg(bias.alias("offset"))
    if biases:
        all_biases = materialize(
            biases["user_id"].unionByName(
                biases["product_id"], allowMissingColumns=True
            )
        )
        for key in biases:
            all_biases.filter(F.isnotnull(key)).select(key, "offset").write.parquet(
                f"{model_path}/{key}"
            )
    ratings.sparkSession.range(0, 1, 1, 1).select(
        F.lit(global_mean).alias("mean")
    ).write.parquet(f"{model_path}/mean")


def predict_ratings(pairs: DataFrame, model_path: str) -> DataFrame:
    """Add a ``prediction`` to each ``user_id, product_id`` pair. Unknown users and products have zero bias."""
    reader = pairs.sparkSession.read
    df = pairs.withColumn("prediction", reader.parquet(f"{model_path}/mean").scalar())
    for key in USER_PRODUCT_COLUMNS:
        df = df.join(reader.parquet(f"{model_path}/{key}"), key, "left")
        df = df.withColumn(
            "prediction", F.col("prediction") + F.zeroifnull("offset")
        ).drop("offset")
    return df.select(
        *pairs.columns,
        F.expr(f"least(greatest(prediction, {LOWEST}D), {HIGHEST}D) AS prediction"),
    )
