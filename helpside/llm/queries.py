"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains ``documents.parquet`` and, for the quality model, ``labels.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    size,
    sort_array,
    xxhash64,
)

from helpside.llm.documents import text_or_empty
from helpside.llm.exact_dedup import mark_exact_duplicates
from helpside.llm.licenses import scan_licenses
from helpside.llm.line_dedup import remove_repeated_lines
from helpside.llm.near_dedup import NearDedupConfig, group_near_duplicates
from helpside.llm.packing import pack_documents, explode_pieces
from helpside.llm.piece_lattice import decode, encode
from helpside.llm.piece_model import load_piece_model
from helpside.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from helpside.llm.sharding import assign_shards
from helpside.sources.inputs import repartition_small_scan

N_SHARDS = 8
NEAR_SIMILARITY = 0.85
PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# The number of matched mandatory words at which the licence confidence score reaches 0.5.
_HALF_SCORE_WORDS = 3


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out())


def is_held_out() -> Column:
    """Return whether a document is in the 25% split held out for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in ``folder``, which defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_corpus(spark, data_dir)
    model = fit_quality_model(docs, read_training_labels(spark, data_dir))
    return score_quality(repartition_small_scan(docs, "doc_id"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
        size("line_scores").alias("n_lines"),
        size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, with shards balanced by row count."""
    return assign_shards(read_corpus(spark, data_dir), N_SHARDS).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    cleaned = remove_repeated_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select("doc_id", "text", "removed_lines", "removed_runs")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    docs = repartition_small_scan(read_corpus(spark, data_dir), "doc_id")
    return group_near_duplicates(docs, NearDedupConfig(NEAR_SIMILARITY)).drop("version")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names, applies or quotes.

    The ``base`` columns cover matches on plain licence family names. The ``score`` increases from
    0 towards 1 with the number of mandatory words in the longest match.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    name_matches = F.filter("licenses", lambda match: match["kind"] == "name")
    max_mandatory_words = coalesce(array_max("licenses.n_mandatory"), lit(0))
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["first_word"]).alias("first_word"),
        array_max(name_matches["first_word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        (max_mandatory_words / (max_mandatory_words + _HALF_SCORE_WORDS)).alias(
            "score"
        ),
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the exact text."""
    model = load_piece_model(tokenizer_file(PIECE_MODEL))
    docs = repartition_small_scan(read_corpus(spark, data_dir), "doc_id")
    hashed = docs.withColumn("text_hash", xxhash64(text_or_empty()))
    return encode(hashed, model, keep=["doc_id", "text_hash"]).select(
        "doc_id",
        "ids",
        size("ids").alias("n_pieces"),
        (xxhash64(decode(col("ids"), model)) == col("text_hash")).alias("round_trip"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    return mark_exact_duplicates(read_corpus(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = repartition_small_scan(read_corpus(spark, data_dir), "doc_id")
    return checksummed_pieces(
        pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))
    ).drop("ids")


def checksummed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into pieces and add a checksum of each piece's token ids."""
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
