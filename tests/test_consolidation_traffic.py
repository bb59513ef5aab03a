"""Tests for consolidation shuffle volume when the file list exceeds the broadcast threshold."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from helpside.jobs.consolidate import load_stored_rows
from tests.building import at, make_matchup_row, table
from tests.metering import metered, with_settings


def files(spark, save_times: list[tuple[int, int]], pts: int):
    rows = [
        make_matchup_row("a", "d", defender_slug=slug, saved_at=at(t), pts=pts)
        for slug, t in save_times
    ]
    replicated_df = table(spark, "raw_matchups", rows).withColumn(
        "gp", explode(lit([1] * 40))
    )
    return replicated_df.localCheckpoint()


def test_load_stored_rows_avoids_full_shuffle(spark, warehouse):
    store = warehouse.consolidated
    initial_df = files(spark, [*((slug, 10) for slug in range(500)), (0, 20)], pts=1)
    updates_df = files(
        spark, [*((slug, 5 + slug % 2 * 10) for slug in range(500)), (2, 30)], pts=2
    )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        with metered(spark) as stages:
            load_stored_rows(store, initial_df)
            load_stored_rows(store, updates_df)
    assert max(stage.shuffleWriteRecords() for stage in stages) < 2000

    base_timestamp = initial_df.agg(F.min("saved_at").cast("long")).first()[0] - 10
    offset_seconds = col("saved_at").cast("long") - base_timestamp
    actual = (
        store.read()
        .select("defender_slug", offset_seconds, "pts", "source", "origin")
        .collect()
    )
    expected = {
        (slug, *((15, 2) if slug % 2 else (10, 1))): 40 for slug in (1, *range(3, 500))
    }
    expected |= {(0, 20, 1): 80, (2, 30, 2): 80}
    assert Counter(map(tuple, actual)) == {
        (*row, "store", None): n for row, n in expected.items()
    }
