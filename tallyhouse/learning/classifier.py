"""Logistic regression on numeric and categorical features that handles null and unseen values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.workspace import create_small_dataframe

NUM_HASH_FEATURES = 4_096
REGULARISATION = 1e-3


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit a model that predicts the probability that the boolean `label` is true.

    Duplicate examples are aggregated into weighted rows, so the solver only iterates over distinct
    ones. Feature hashing needs no vocabulary and handles null and unseen values. A pseudo-count of
    0.5 per class acts as a prior, which keeps the model defined on single-class or empty input.
    """
    weighted = examples.groupBy(
        *features, col(label).cast("double").alias("_label")
    ).agg(count("*").cast("double").alias("_weight"))
    prior = create_small_dataframe(
        examples.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "_label double, _weight double"
    )
    hasher = FeatureHasher(
        inputCols=features, outputCol="_features", numFeatures=NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="_weight",
        probabilityCol="_chances",
        predictionCol="",
        rawPredictionCol="",
        regParam=REGULARISATION,
    )
    return Pipeline(stages=[hasher, regression]).fit(union_by_name([weighted, prior]))


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    return model.transform(df).select(
        *df.columns, vector_to_array("_chances")[1].alias(output_col)
    )
