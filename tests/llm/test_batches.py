import pyarrow as pa
from pyspark.sql.functions import col, rpad

from helpside.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
    map_chunks,
)

MEGABYTE = 1 << 20


def test_map_chunks_limits_batch_size_without_truncating_texts(spark):
    def measure_sizes(chunk: pa.RecordBatch) -> dict:
        text_lengths = [len(text) for text in chunk["text"].to_pylist()]
        return {
            "own": text_lengths,
            "batch": [chunk.get_total_buffer_size()] * len(text_lengths),
        }

    expected_lengths = [MEGABYTE] * 30
    texts_df = spark.newSession().range(len(expected_lengths), numPartitions=1)
    texts_df = texts_df.select(
        rpad(col("id").cast("string"), MEGABYTE, "x").alias("text")
    )
    actual = map_chunks(
        texts_df, measure_sizes, pa.schema({"own": pa.int64(), "batch": pa.int64()})
    ).collect()
    assert [row.own for row in actual] == expected_lengths
    assert max(row.batch for row in actual) < BATCH_BYTES + 2 * MEGABYTE


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "100m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "100m"
