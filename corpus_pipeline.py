"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage
except the last returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from helpside.llm import queries
from helpside.llm.batches import limit_arrow_batch_size
from helpside.llm.exact_dedup import drop_exact_duplicates
from helpside.llm.near_dedup import drop_near_duplicates
from helpside.llm.packing import pack_documents
from helpside.llm.quality import fit_quality_model, keep_good_documents
from helpside.llm.scratch import stores_result
from helpside.llm.substring_dedup import remove_repeated_passages
from helpside.sources.inputs import repartition_small_scan


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = fit_quality_model(docs, queries.read_training_labels(spark, sf_dir))
    return keep_good_documents(repartition_small_scan(docs, "doc_id"), model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long passages and drop any documents this leaves empty."""
    metadata = struct("*").withField("text", lit("")).alias("others")
    deduped = remove_repeated_passages(docs.select("doc_id", "text", metadata))
    is_unchanged = col("removed_words") == 0
    row = col("others").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length("text"))
        row = row.withField("n_chars", n_chars)
    return (
        deduped.where(is_unchanged | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents. Each output row is a sequence segment with its ids."""
    # Earlier shuffles have filled the executor heaps, leaving less memory for the Python workers.
    limit_arrow_batch_size(spark)
    tokenizer = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    return queries.checksummed_pieces(pack_documents(docs, tokenizer))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, storing each result as Parquet."""
    return _run_stages(queries.read_corpus(spark, sf_dir), len(STAGES), sf_dir)


@stores_result
def _run_stages(docs: DataFrame, n_stages: int, sf_dir: str) -> DataFrame:
    """Run the first ``n_stages`` stages. Each output is deleted once the next one is written."""
    if n_stages > 1:
        docs = _run_stages(docs, n_stages - 1, sf_dir)
    _, stage = STAGES[n_stages - 1]
    return stage(docs.sparkSession, docs, sf_dir)
