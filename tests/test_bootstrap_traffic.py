"""Tests for shuffle volume when ranking bootstrap replicates."""

import pytest

from helpside.distributed.replicates import rank_quantiles
from tests.metering import metered, with_settings


def test_histograms_are_shuffled_once_per_core(spark):
    n_cores = spark.sparkContext.defaultParallelism
    columns = "'all' AS group", "id", "array_repeat(double(id % 10), 200) AS values"
    replicates_df = (
        spark.range(0, 200, 1, 5 * n_cores).selectExpr(*columns).localCheckpoint()
    )
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        with metered(spark) as stages:
            ranked = rank_quantiles(replicates_df, "id", [0.5]).collect()
    medians = {row.id: row.quantiles[0] for row in ranked}
    # Each value appears in 20 rows, and tied rows get their average rank.
    assert medians == pytest.approx({i: (i % 10 * 20 + 10.5) / 200 for i in range(200)})
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 200 * n_cores
