"""Predict whether a defender file is truncated, using features of its own entries.

Pages list the longest matchups first, so a complete file ends with very short matchups and a
partially loaded file does not. This is a much stronger signal than the row count.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    size,
    try_divide,
    when,
    zeroifnull,
)

from helpside.distributed.joins import lookup_join
from helpside.distributed.ordering import percentile_ranks
from helpside.models import fitting
from helpside.operators.batches import filter_non_empty_batches
from helpside.operators.pages import sum_entry_possessions
from helpside.schemas import FILE_KEY
from helpside.workspace import pin

# A version is labelled partial if its row count is below this percentage of the file's maximum.
_COMPLETE_PERCENT = 90
_FEATURES = (
    "log_rows",
    "log_least_poss",
    "log_most_poss",
    "log_mean_poss",
    "log_missing_tail",
)


def build_training_examples(batches: DataFrame) -> DataFrame:
    """Build one row per distinct non-empty batch; ``is_partial`` is null for single-batch files."""
    n_rows = size("entries").cast("bigint")
    poss = col("entries.poss")
    min_poss = array_min(poss)
    mean_poss = sum_entry_possessions() / n_rows
    # The shortest of n matchups is usually about mean / n, unless the file is truncated.
    raw_features = (
        n_rows,
        min_poss,
        array_max(poss),
        mean_poss,
        try_divide(n_rows * min_poss, mean_poss),
    )
    features = [
        log1p(zeroifnull(value)).alias(name)
        for name, value in zip(_FEATURES, raw_features)
    ]
    batch_features = filter_non_empty_batches(batches).select(
        "batch_id", *FILE_KEY, n_rows.alias("n_rows"), *features
    )
    versions = pin(batch_features.distinct())
    max_row_counts = versions.groupBy(FILE_KEY).agg(
        when(count("*") > 1, F.max("n_rows")).alias("longest")
    )
    is_partial = 100 * col("n_rows") < _COMPLETE_PERCENT * col("longest")
    return (
        lookup_join(versions, max_row_counts, FILE_KEY)
        .withColumn("is_partial", is_partial)
        .drop("longest")
    )


def train(history: DataFrame, model_dir: str) -> None:
    """Train and save the classifier on the labelled rows from ``build_training_examples``."""
    label = col("is_partial").cast("double")
    labelled = history.withColumns({"label": label, "weight": lit(1.0)})
    fitting.fit(
        LogisticRegression(regParam=0.001), labelled, _FEATURES, [0.0, 1.0], model_dir
    )


def predict(versions: DataFrame, model_dir: str) -> DataFrame:
    """Return as ``score`` the probability that each ``build_training_examples`` row is partial."""
    probability = vector_to_array(col("probability"))[1].alias("score")
    scored = fitting.score(versions, model_dir)
    return scored.select("batch_id", *FILE_KEY, "n_rows", "is_partial", probability)


def errors(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC for each season from the rank sum of the partial files."""
    labelled = predictions.where(col("is_partial").isNotNull())
    ranked = percentile_ranks(labelled, ["season"], {"percentile": col("score")})
    n_rows = count("*")
    n_partial = count_if("is_partial")
    mean_rank = n_rows * avg(when(col("is_partial"), col("percentile")))
    auc = try_divide(mean_rank - (n_partial + 1) / 2, n_rows - n_partial)
    return ranked.groupBy("season").agg(
        n_rows.alias("n_rows"),
        n_partial.alias("n_partial"),
        auc.alias("area_under_roc"),
    )
