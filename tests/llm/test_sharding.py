from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from helpside.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    preserves_extra_columns,
    uses_python_udf,
)

ROWS = [(doc_id, f"text {doc_id % 7}") for doc_id in range(200)] + EDGE_CASE_ROWS


def get_global_positions(rows: list, n_shards: int) -> list[int]:
    return sorted(row.slot * n_shards + row.shard for row in rows)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_is_bijective_with_few_fixed_points(spark, size):
    positions = [
        row[0]
        for row in spark.range(size).select(permute(col("id"), size, 5)).collect()
    ]
    assert sorted(positions) == list(range(size))
    assert sum(i == position for i, position in enumerate(positions)) <= 6


def test_permute_preserves_precision_for_large_tables(spark):
    size = 2**60 + 3
    permuted_df = spark.range(size - 99, size).select(permute(col("id"), size))
    positions = {row[0] for row in permuted_df.collect()}
    assert (
        len(positions) == 99
        and 0 <= min(positions) < size // 4
        and max(positions) < size
    )


def test_shard_assignment_is_complete_and_deterministic_per_seed(spark):
    sharded_df = assign_shards(make_corpus(spark, ROWS), 8)
    rows = sharded_df.collect()
    assert get_global_positions(rows, 8) == list(
        range(len(ROWS))
    ) and not uses_python_udf(sharded_df)
    assert to_multiset(rows, "doc_id", "text") == Counter(
        ROWS
    ) and preserves_extra_columns(rows, "shard", "slot")

    columns = ("doc_id", "text", "shard", "slot")
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    repartitioned = assign_shards(
        make_corpus(other_session, ROWS[::-1], 7), 8
    ).collect()
    reseeded = assign_shards(make_corpus(spark, ROWS), 8, seed=1).collect()
    assert (
        to_multiset(repartitioned, *columns)
        == to_multiset(rows, *columns)
        != to_multiset(reseeded, *columns)
    )


def test_heavily_duplicated_row_does_not_cause_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sharded_df = assign_shards(make_corpus(session, ROWS + [(5, "again")] * 1000), 3)
    rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert get_global_positions(rows, 3) == list(range(len(ROWS) + 1000))
    assert max(Counter(row.task for row in rows).values()) < 600


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_corpus(spark, ROWS[:50]), 2), str(tmp_path / "shards"), 10
    )
    [file] = (tmp_path / "shards/shard=1/file_number=1").glob("*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(range(10, 20))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_corpus(spark, []), 8).collect() == []
