"""Forecast each defender's versatility percentile for the next season.

A single season's rank is noisy, so the forecast shrinks it towards an estimate based on the
previous season and the defender's height: medium-height players can guard the most height bands.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, when, zeroifnull

from helpside.functions.parsing import season_start_year
from helpside.models import fitting
from helpside.operators.league import League
from helpside.operators.profiles import rank_defenders
from helpside.schemas import PLAYER_KEY

# Boundary between the two middle height bands, in inches.
_HEIGHT_MIDPOINT = 78.5
_FEATURES = (
    "current_rank",
    "last_rank",
    "own_height",
    "off_middle",
    "lopsided",
    "log_poss",
)


def _rank_at_season_offset(offset: int) -> Column:
    season_window = (
        Window.partitionBy("player")
        .orderBy(season_start_year())
        .rangeBetween(offset, offset)
    )
    return when(
        season_start_year().isNotNull(),
        F.max("versatility_score_rank").over(season_window),
    )


def examples(league: League) -> DataFrame:
    """Build end-of-season features and the ``next_rank`` label per ranked defender and season."""
    ranked = league.regulars(rank_defenders(league.height_mixes, league.rules))
    centred_height = zeroifnull(col("height_in") - _HEIGHT_MIDPOINT)
    tall_score, short_score = (
        3 * col(outer_band) + col(inner_band)
        for outer_band, inner_band in (
            ("freq_gte82", "freq_lte81"),
            ("freq_lte75", "freq_lte78"),
        )
    )
    return ranked.select(
        *PLAYER_KEY,
        col("versatility_score_rank").alias("current_rank"),
        _rank_at_season_offset(1).alias("next_rank"),
        coalesce(_rank_at_season_offset(-1), "versatility_score_rank").alias(
            "last_rank"
        ),
        centred_height.alias("own_height"),
        F.abs(centred_height).alias("off_middle"),
        F.abs(tall_score - short_score).alias("lopsided"),
        log("poss_matched").alias("log_poss"),
    )


def train(history: DataFrame, model_dir: str) -> None:
    """Train and save the model on the rows from ``examples`` that have a ``next_rank``."""
    labelled = history.withColumns({"label": col("next_rank"), "weight": lit(1.0)})
    fitting.fit(LinearRegression(regParam=0.01), labelled, _FEATURES, [0.5], model_dir)


def predict(defenders: DataFrame, model_dir: str) -> DataFrame:
    """Predict next season's rank for each row from ``examples``."""
    predicted_rank = fitting.clamp("prediction", 0.0, 1.0).alias("predicted_rank")
    scored = fitting.score(defenders, model_dir)
    return scored.select(*PLAYER_KEY, "current_rank", "next_rank", predicted_rank)


def errors(predictions: DataFrame) -> DataFrame:
    """Compute the per-season MSE for defenders who were also ranked in the following season."""
    return fitting.compute_mse_by_season(predictions, "next_rank", "predicted_rank")
