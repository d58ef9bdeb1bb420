"""Predict each user's favourite category with a classifier trained on the users who declared one."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cograph.graph import Graph, arcs
from cograph.operators.holdings import holdings
from cograph.plans.messaging import Fanout
from cograph.plans.ranking import with_rank
from cograph.plans.scratch import materialize, row_count

_VOCABULARY_SCHEMA = "rank long, kind string, value string"
_MAX_DENSE_FEATURES = 64


def build_user_profiles(
    users: DataFrame,
    interactions: DataFrame,
    products: DataFrame,
    graph: Graph,
    declared: DataFrame,
) -> DataFrame:
    """Return ``user_id, kind, value, share``: exact category shares of own ratings, neighbour ratings and labels.

    A user without any signal gets one row with nulls. ``declared`` has columns ``user_id, interest`` and must contain
    only training labels. Popular products say little about a user's preferences, so each product is down-weighted by
    its number of raters.
    """
    user_products = materialize(holdings(interactions))
    product_weights = materialize(
        user_products.groupBy("product_id")
        .count()
        .join(products.filter("category IS NOT NULL"), "product_id")
        .selectExpr("product_id", "category AS value", "1 / sqrt(count + 10) AS weight")
    )
    user_shares = _compute_shares(
        user_products.join(product_weights, "product_id").selectExpr(
            "user_id", "'rates' AS kind", "value", "weight"
        )
    )
    user_shares = materialize(user_shares)
    messages = user_shares.selectExpr(
        "user_id AS id", "'neighbor rates' AS kind", "value", "share AS weight"
    ).union(
        declared.filter("interest IS NOT NULL").selectExpr(
            "user_id", "'neighbor declares'", "interest", "1D"
        )
    )
    neighbor_shares = _compute_shares(
        Fanout(arcs(graph.edges))
        .send(messages)
        .withColumnRenamed("neighbor", "user_id")
    )
    return materialize(
        users.select("user_id").join(
            user_shares.union(neighbor_shares), "user_id", "left"
        )
    )


def train_interest_model(
    profiles: DataFrame, declared: DataFrame, model_path: str
) -> None:
    """Fit and save a multinomial logistic regression from profiles to the non-null ``interest`` in ``declared``.

    Every ``kind, value`` pair of a labelled user becomes a feature, with no minimum frequency.
    """
    labelled_users = declared.select("user_id", "interest").dropna()
    profiles = materialize(profiles.join(labelled_users, "user_id", "left_semi"))
    vocabulary = with_rank(
        profiles.select("kind", "value").dropna().distinct(), ["kind", "value"]
    )
    vocabulary.write.parquet(f"{model_path}/vocabulary")
    examples = materialize(
        build_feature_vectors(profiles, model_path).join(labelled_users, "user_id")
    )
    if row_count(examples):
        label_indexer = StringIndexer(inputCol="interest", outputCol="label").fit(
            examples
        )
        stages = [
            LogisticRegression(family="multinomial", maxIter=20, regParam=0.02),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted",
                labels=label_indexer.labels,
            ),
        ]
        examples = label_indexer.transform(examples)
    else:
        stages = [
            SQLTransformer(
                statement="SELECT *, string(NULL) AS predicted FROM __THIS__"
            )
        ]
    Pipeline(stages=stages).fit(examples).save(f"{model_path}/classifier")


def predict_interests(profiles: DataFrame, model_path: str) -> DataFrame:
    """Return ``user_id, predicted``. The prediction is one of the training labels, or null if there were none."""
    classifier = PipelineModel.load(f"{model_path}/classifier")
    return classifier.transform(build_feature_vectors(profiles, model_path)).select(
        "user_id", "predicted"
    )


def build_feature_vectors(profiles: DataFrame, model_path: str) -> DataFrame:
    """Return ``user_id, features``: a vector of the user's shares, indexed by rank in the model's vocabulary."""
    vocabulary = profiles.sparkSession.read.schema(_VOCABULARY_SCHEMA).parquet(
        f"{model_path}/vocabulary"
    )
    indexed = profiles.join(vocabulary, ["kind", "value"], "left")
    num_features = vocabulary.count() + 1
    if num_features <= _MAX_DENSE_FEATURES:
        shares_sql = ", ".join(
            f"sum(IF(rank = {rank}, share, 0))" for rank in range(num_features)
        )
        return indexed.groupBy("user_id").agg(
            array_to_vector(F.expr(f"array({shares_sql})")).alias("features")
        )
    entries_expr = (
        "sort_array(collect_list(IF(rank IS NULL, NULL, (rank, share)))) AS known"
    )
    user_entries = indexed.groupBy("user_id").agg(F.expr(entries_expr))
    # Spark has no built-in function to create a sparse vector, but it can parse one from the JSON of its UDT struct.
    vector_struct = f"named_struct('type', 0, 'size', {num_features}, 'indices', known.rank, 'values', known.share)"
    parsed = F.from_json(
        F.expr(f"to_json(struct({vector_struct} AS vector))"),
        StructType().add("vector", VectorUDT()),
    )
    return user_entries.select("user_id", parsed["vector"].alias("features"))


def _compute_shares(weights: DataFrame) -> DataFrame:
    """Return ``user_id, kind, value, share``, with weights normalised to sum to 1 per user and kind."""
    sums = weights.groupBy("user_id", "kind", "value").agg(
        F.sum("weight").alias("weight")
    )
    # Each window partition has at most one row per category, which bounds its size.
    total = F.sum("weight").over(Window.partitionBy("user_id", "kind"))
    return sums.select(
        "user_id", "kind", "value", (F.col("weight") / total).alias("share")
    )
