"""Test that expensive jobs shuffle each row only a few times with broadcast joins disabled."""

from pyspark.sql.functions import explode, lit, spark_partition_id

from helpside import League
from helpside.distributed import set_similarity
from tests.building import at, make_roster_row, make_matchup_row, table
from tests.metering import metered

SECONDS_PER_DAY = 86_400


def make_round_robin_league(spark, n_players: int) -> League:
    """Build a league with every player pairing, spreading defender file save times over 30 days."""
    roster_df = table(
        spark,
        "raw_roster",
        [make_roster_row(f"p{slug}", slug) for slug in range(n_players)],
    )
    defender_rows = [
        make_matchup_row(
            None,
            f"p{slug}",
            defender_slug=slug,
            saved_at=at(slug % 30 * SECONDS_PER_DAY),
            fga=1,
            pts=2,
        )
        for slug in range(n_players)
    ]
    attackers = explode(lit([f"p{slug}" for slug in range(n_players)]))
    matchups_df = table(spark, "raw_matchups", defender_rows).withColumn(
        "offense_player", attackers
    )
    return League(roster_df, matchups_df.coalesce(1).localCheckpoint())


def test_each_set_is_deduplicated_in_one_partition(spark, monkeypatch):
    pinned_dfs, original_pin = [], set_similarity.pin

    def pin_and_record(df):
        pinned_dfs.append(original_pin(df))
        return pinned_dfs[-1]

    monkeypatch.setattr(set_similarity, "pin", pin_and_record)
    members_df = spark.range(600).selectExpr(
        "'' AS season", "id % 3 AS owner", "id % 100 AS item"
    )
    # Checkpoint to prevent constant folding, so season stays a real column as in a stored table.
    members_df = members_df.localCheckpoint()
    with metered(spark):
        assert set_similarity.find_similar_sets(members_df, 0.3, 20).count() == 3
    assert pinned_dfs[0].select("owner", spark_partition_id()).distinct().count() == 3
