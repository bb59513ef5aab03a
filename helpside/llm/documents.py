"""Document keys and join helpers that let operators process documents without shuffling text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, struct

# The version is a checksum of the text. It distinguishes different texts that share an id and
# orders them deterministically. Rows with the same id and version count as one document.
KEY = ["doc_id", "version"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit("")).alias("text")


def key_columns() -> list[Column]:
    """Return the expressions that compute the ``KEY`` columns from a corpus row."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        crc32(text_or_empty()).alias("version"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key and text of every row with a non-null ``doc_id``."""
    return docs.where(col("doc_id").isNotNull()).select(*key_columns(), text_or_empty())


def join_by_key(texts: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``texts`` to the narrower ``results`` with a shuffle hash join to avoid sorting text."""
    return texts.join(results.hint("shuffle_hash"), KEY, how)


def attach_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``docs`` by document key.

    The input columns are nested in the ``row`` struct to avoid column name collisions.
    """
    return join_by_key(
        docs.select(struct("*").alias("row"), *key_columns()), results, "left"
    )
