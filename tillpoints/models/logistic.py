"""Logistic regression shared by the member models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from tillpoints.session import create_literal_df


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a model that predicts the ``probability`` of a 0/1 label from numeric features.

    Iteratively reweighted least squares makes several passes over the examples, so they should be
    materialized. One example with all-zero features is added per class, as in Laplace smoothing,
    so that fitting succeeds even when the input has only one class or is empty.
    """
    columns = [label_col, *feature_cols]
    prior_rows = [[label] + [0.0] * len(feature_cols) for label in (0.0, 1.0)]
    prior = create_literal_df(
        examples.sparkSession, prior_rows, ", ".join(f"{c} double" for c in columns)
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol=label_col,
        predictionCol="probability",
        regParam=1e-4,
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(
        examples.select(columns).union(prior)
    )
