"""Test the shuffle volume of the iterative ratings."""

import pytest
from pyspark.sql.functions import col

from helpside.distributed import tiles
from helpside.distributed.linear import BlockLayout, SparseMatrix
from helpside.operators.network import compute_adjusted_ratings
from tests.comparing import assert_rows_equal
from tests.metering import metered
from tests.test_shuffle_sizes import make_round_robin_league

N_NODES = 300


def measure_product_shuffle_overhead(spark) -> int:
    """Count records shuffled to partition and multiply a dense matrix, minus one per entry."""
    edge_exprs = f"id % {N_NODES} AS source", f"id DIV {N_NODES} AS target"
    entries_df = (
        spark.range(N_NODES**2)
        .selectExpr(*edge_exprs)
        .withColumn("weight", col("target") / 2)
    )
    vector_df = spark.range(N_NODES).selectExpr("id AS node", "double(id) AS value")
    expected = [(node, node / 2 * sum(range(N_NODES))) for node in range(N_NODES)]
    with metered(spark, partitions=64) as stages, SparseMatrix(
        entries_df, N_NODES, 10**7
    ) as matrix:
        assert_rows_equal(matrix.times(vector_df), expected)
    return sum(stage.shuffleWriteRecords() for stage in stages) - N_NODES**2


def test_matrix_vector_product_shuffles_few_rows_per_node(spark, no_broadcasts):
    assert measure_product_shuffle_overhead(spark) < 25 * N_NODES


def test_vector_over_hash_table_limit_uses_more_grid_columns(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_HASH_TABLE_BYTES", 1000)
    assert 8 * N_NODES < measure_product_shuffle_overhead(spark) < 25 * N_NODES


def test_adjusted_ratings_partition_pairs_once_for_both_directions(
    spark, no_broadcasts
):
    matchups_df = make_round_robin_league(spark, 120).raw_matchups
    with metered(spark) as stages:
        assert len(compute_adjusted_ratings(matchups_df).collect()) == 2 * 120
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3.25 * 120**2


@pytest.mark.parametrize("table_bytes", [1000, 1 << 20])
def test_packed_products_shuffle_less_than_one_row_per_node(
    spark, monkeypatch, table_bytes
):
    monkeypatch.setattr(tiles, "MAX_HASH_TABLE_BYTES", table_bytes)
    edge_exprs = f"id % {N_NODES} AS source", f"id DIV {N_NODES} AS target"
    entries_df = (
        spark.range(N_NODES**2)
        .selectExpr(*edge_exprs)
        .withColumn("weight", col("target") / 2)
    )
    blocks = BlockLayout(bits=5)
    nodes = range(N_NODES)
    packed_df = blocks.pack(
        spark.range(N_NODES).selectExpr("id AS node", "double(id) AS value")
    )
    with SparseMatrix(entries_df, N_NODES, N_NODES**2, blocks=blocks) as matrix:
        forward_df, backward_df = map(
            blocks.unpack, (matrix.forward(packed_df), matrix.backward(packed_df))
        )
        with metered(spark) as stages:
            assert_rows_equal(
                forward_df, [(node, node / 2 * sum(nodes)) for node in nodes]
            )
            assert_rows_equal(
                backward_df, [(node, sum(n * n / 2 for n in nodes)) for node in nodes]
            )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * N_NODES
