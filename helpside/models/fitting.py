"""Helpers to train, save, apply and evaluate linear models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    var_pop,
)

_PRIOR_WEIGHT = 1e-6


def fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    feature_cols: Sequence[str],
    prior_labels: Sequence[float],
    model_dir: str,
) -> None:
    """Fit ``estimator`` on rows with ``label`` and ``weight``, and save it to a new ``model_dir``.

    ``prior_labels`` are added as synthetic rows with negligible weight. They determine the model
    only when a league has no training data yet.
    """
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        *[lit(0.0).alias(name) for name in feature_cols],
        explode(lit(list(prior_labels))).alias("label"),
        lit(_PRIOR_WEIGHT).alias("weight"),
    )
    training = (
        examples.where(col("label").isNotNull()).select(prior.columns).union(prior)
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    Pipeline(stages=[assembler, estimator.setWeightCol("weight")]).fit(training).save(
        model_dir
    )


def score(df: DataFrame, model_dir: str) -> DataFrame:
    """Load the model from ``model_dir`` and add its output columns to ``df``."""
    return PipelineModel.load(model_dir).transform(df)


def clamp(col_name: str, low: float, high: float) -> Column:
    """Clamp a column to the range from ``low`` to ``high``."""
    return least(greatest(col_name, lit(low)), lit(high))


def compute_mse_by_season(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the mean squared error and the label variance for each season."""
    labelled = predictions.where(col(label_col).isNotNull())
    return labelled.groupBy("season").agg(
        count("*").alias("n_rows"),
        avg(F.pow(col(prediction_col) - col(label_col), 2)).alias("mean_squared_error"),
        var_pop(label_col).alias("variance"),
    )
