"""Test the shuffle volume of defender stats when the attacker table is too large to broadcast."""

from pyspark.sql.functions import sha2

from helpside import League
from helpside.distributed import tiles
from tests.metering import metered
from tests.test_shuffle_sizes import make_round_robin_league


def test_shuffles_few_partial_aggregates_per_defender(spark, no_broadcasts):
    league = make_round_robin_league(spark, 150)
    with metered(spark, partitions=100) as stages:
        assert len(league.defenders.collect()) == 150
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.25 * 150**2


def test_pairs_are_shuffled_without_attacker_names(spark, no_broadcasts):
    league = make_round_robin_league(spark, 400)
    # Use SHA-512 digests as long synthetic names that compress poorly.
    roster_df = league.raw_roster.withColumn("player", sha2("player", 512))
    matchups_df = league.raw_matchups.withColumn(
        "offense_player", sha2("offense_player", 512)
    )
    with metered(spark) as stages:
        assert len(League(roster_df, matchups_df).defenders.collect()) == 400
    assert max(stage.shuffleWriteBytes() for stage in stages) < 20 * 400**2


def test_grid_width_depends_only_on_joined_attacker_data(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(tiles, "MAX_HASH_TABLE_BYTES", 1000)
    league = make_round_robin_league(spark, 150)
    with metered(spark) as stages:
        assert len(league.defenders.collect()) == 150
    *_, n_partial_sums, n_pairs = sorted(
        stage.shuffleWriteRecords() for stage in stages
    )
    assert n_pairs == 150**2 and n_partial_sums <= 9 * 150
