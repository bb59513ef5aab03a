"""Test the shuffle volume of name repair when the names exceed the broadcast threshold."""

from collections import Counter

from pyspark.sql.functions import explode, lit

from helpside.operators.name_repair import with_repaired_names
from tests.building import make_roster_row, make_matchup_row, table
from tests.metering import metered, with_settings


def test_rows_with_valid_names_are_not_shuffled(spark):
    names = [f"p{i}" for i in range(400)]
    roster_df = table(
        spark,
        "raw_roster",
        [make_roster_row(name, slug) for slug, name in enumerate(names)],
    )
    raw_names = [*map(str.upper, names[:40]), *names[40:], None]
    base_df = table(
        spark, "raw_matchups", [make_matchup_row(name, "d") for name in raw_names]
    )
    matchups_df = base_df.withColumn("gp", explode(lit([1] * 100))).localCheckpoint()
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        with metered(spark) as stages:
            repaired_rows = (
                with_repaired_names(roster_df, matchups_df)
                .select("offense_player")
                .collect()
            )
    assert Counter(row[0] for row in repaired_rows) == dict.fromkeys(
        [*names, None], 100
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 10_000
