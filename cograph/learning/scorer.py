"""Train, save and apply a logistic regression that maps numeric feature columns to a ``score`` from 0 to 1."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.plans.scratch import materialize_measuring


def train_scorer(
    examples: DataFrame,
    feature_cols: Sequence[str],
    model_path: str,
    fallback: str = "0.5D",
) -> None:
    """Fit to a boolean ``label`` and save the model. If a class is missing, save the ``fallback`` SQL instead."""
    examples, metrics = materialize_measuring(
        examples.select(*feature_cols, F.col("label").cast("double")),
        both=F.expr("min(label) < max(label)"),
    )
    if metrics["both"]:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        stages = [assembler, LogisticRegression(maxIter=20, regParam=0.01)]
    else:
        stages = [
            SQLTransformer(statement=f"SELECT *, {fallback} AS score FROM __THIS__")
        ]
    Pipeline(stages=stages).fit(examples).save(model_path)


def apply_scorer(df: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``score`` to ``df``, which must contain the model's feature columns."""
    scored = PipelineModel.load(model_path).transform(df)
    if "probability" in scored.columns:
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select(*df.columns, "score")
