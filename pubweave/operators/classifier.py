"""Score rows with a logistic regression trained on a labelled subset."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.workspace import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def assign_split(label: Column, is_holdout: Column) -> Column:
    """Return ``unlabelled`` for a null label, ``test`` if ``is_holdout``, otherwise ``train``."""
    return F.when(label.isNull(), UNLABELLED).when(is_holdout, TEST).otherwise(TRAIN)


def as_features(features: Mapping[str, Column]) -> list[Column]:
    """Cast named boolean and numeric features to double, filling nulls with 0."""
    return [
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in features.items()
    ]


def train_and_score(
    examples: DataFrame, featurizer: Transformer, target: Column, penalty: float = 1.0
) -> DataFrame:
    """Add ``score``, the predicted probability of ``target``, to every row.

    The model is fitted only on rows whose ``split`` is ``train``. ``featurizer`` must add the
    ``features`` vector without being fitted, to prevent data leakage from the other rows.
    ``penalty`` weights the L2 term against the summed loss, so its effect shrinks as the training
    set grows. If either class is missing from that set, every row gets the smoothed base rate.
    """
    materialized = materialize(examples, "examples")
    training = materialized.filter(F.col("split") == TRAIN).withColumn(
        "_target", target.cast("double")
    )
    num_rows, num_positives = training.agg(F.count("*"), F.count_if(target)).first()
    if num_positives in (0, num_rows):
        return materialized.withColumn(
            "score", F.lit((num_positives + 1) / (num_rows + 2))
        )
    model = LogisticRegression(
        labelCol="_target",
        regParam=penalty / num_rows,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    ).fit(featurizer.transform(training))
    # Round to six decimals to hide floating-point noise from the order of distributed sums.
    score = F.round(vector_to_array("probability")[1], 6)
    scored = model.transform(featurizer.transform(materialized))
    return scored.select(*materialized.columns, score.alias("score"))
