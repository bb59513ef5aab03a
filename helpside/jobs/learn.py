"""Backtest a model by training on earlier seasons and evaluating on later ones."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from helpside.sources.warehouse import Warehouse
from helpside.workspace import pin


class Model(Protocol):
    """Interface implemented by the predictive model modules."""

    def train(self, history: DataFrame, model_dir: str) -> None:
        """Fit the model to ``history`` and save it in ``model_dir``."""

    def predict(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Score ``df`` with the saved model."""

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Compute error metrics for the predictions with known outcomes."""


def backtest(
    warehouse: Warehouse,
    model_name: str,
    model: Model,
    examples: DataFrame,
    first_holdout_season: str,
) -> DataFrame:
    """Train on the seasons before ``first_holdout_season`` and return predictions for the rest.

    The model, predictions and error metrics are saved under ``models/<model_name>``.
    """
    examples = pin(examples)
    is_holdout = col("season") >= first_holdout_season
    model_dir = warehouse.new_model_dir(model_name)
    model.train(examples.where(~is_holdout), model_dir)
    scored = model.predict(examples.where(is_holdout), model_dir)
    predictions = warehouse.save(f"models/{model_name}/predictions", scored).read()
    warehouse.save(f"models/{model_name}/errors", model.errors(predictions))
    return predictions
