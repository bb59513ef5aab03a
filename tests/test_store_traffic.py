"""Test that KeyedTable reads avoid shuffling rows when there are too many keys to broadcast."""

import pytest

from helpside.sources.tables import KeyedTable
from tests.metering import metered, with_settings


@pytest.mark.parametrize(
    ("limit", "most_shuffled"), [("8k", 15_000), ("200", None), ("-1", None)]
)
def test_read_excludes_superseded_rows_without_shuffling_them(
    spark, tmp_path, limit, most_shuffled
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), {"key": "bigint", "n": "int"}, ["key"], ["n"]
    )
    for version, n_keys in enumerate((1000, 600, 200)):
        key_expr = f"nullif(id % {n_keys}, 0) AS key"
        keyed_table.upsert(
            spark.range(50 * n_keys).selectExpr(key_expr, f"{version} AS n")
        )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        with metered(spark) as stages:
            rows = keyed_table.read().collect()
    latest_rows = [(key, (key < 600) + (key < 200)) for key in range(1, 1000)]
    null_key_rows = [(0, 0), (0, 1), (0, 2)]
    assert sorted((key or 0, version) for key, version in rows) == sorted(
        50 * (null_key_rows + latest_rows)
    )
    if most_shuffled:
        assert sum(stage.shuffleWriteRecords() for stage in stages) < most_shuffled
