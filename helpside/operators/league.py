"""The pipeline from the raw roster and matchup tables to the defender stats."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from helpside.distributed.joins import Measured, materialize_with_stats
from helpside.functions.measures import meets_min_sample
from helpside.operators import profiles
from helpside.operators.tables import build_matchups_table, get_rostered_players
from helpside.rules import DEFAULT_RULES, Rules
from helpside.schemas import STATS_SCHEMA
from helpside.sources.inputs import read_table


class League:
    """Any number of seasons of raw data, and the tables derived from them.

    Each table is built lazily on first access and then reused, so analyses that start from the
    same ``League`` share their work.
    """

    def __init__(
        self,
        raw_roster: DataFrame,
        raw_matchups: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        self.raw_roster = raw_roster
        self.raw_matchups = raw_matchups
        self.rules = rules

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ) -> "League":
        """Load a league from the input tables in ``data_dir``."""
        raw_roster = read_table(spark, data_dir, "raw_roster")
        return cls(raw_roster, read_table(spark, data_dir, "raw_matchups"), rules)

    @cached_property
    def matchups(self) -> DataFrame:
        """The matchups table."""
        return build_matchups_table(self.raw_matchups)

    @cached_property
    def players(self) -> DataFrame:
        """One row per season and rostered player name."""
        return self.roster.rows

    @cached_property
    def roster(self) -> Measured:
        """``players``, materialized for joins to matchup rows."""
        return materialize_with_stats(get_rostered_players(self.raw_roster))

    @cached_property
    def named_attackers(self) -> Measured:
        """All attackers with a non-null name, rostered or not."""
        return materialize_with_stats(
            profiles.named_attackers(self.matchups, self.players, self.rules)
        )

    @cached_property
    def attackers(self) -> Measured:
        """Usage and size of the rostered attackers, materialized for joins to matchup rows."""
        return materialize_with_stats(
            profiles.filter_rostered(self.named_attackers.rows)
        )

    @cached_property
    def defenders(self) -> DataFrame:
        """Unranked metrics of all defenders with matched rows, rostered or not."""
        metrics = profiles.compute_defender_metrics(
            self.matchups, self.named_attackers, self.rules
        )
        return metrics.where(col("poss_matched") > 0)

    @cached_property
    def height_mixes(self) -> DataFrame:
        """The height columns of ``defenders``, computed without usage to save a pass."""
        matched = profiles.get_matched_rows(self.raw_matchups, self.roster, "height_in")
        return profiles.with_height_distribution(
            profiles.compute_band_totals(matched, self.rules), self.rules
        )

    @cached_property
    def ranked_defenders(self) -> DataFrame:
        """``defenders`` with both season percentiles."""
        return profiles.rank_defenders(self.defenders, self.rules)

    @cached_property
    def defender_profiles(self) -> DataFrame:
        """``ranked_defenders`` filtered to rostered players, with their roster columns."""
        return self.rostered(self.ranked_defenders)

    @cached_property
    def stats(self) -> DataFrame:
        """The stats table."""
        return self.defender_profiles.select(*STATS_SCHEMA)

    def rostered(self, defender_rows: DataFrame) -> DataFrame:
        """Return the rows of rostered defenders, keyed by ``player`` and with roster columns."""
        return profiles.join_roster(defender_rows, self.players, "defense_player")

    def regulars(self, defender_rows: DataFrame) -> DataFrame:
        """Return the ``rostered`` rows of defenders who meet the minimum sample size."""
        return self.rostered(defender_rows.where(meets_min_sample(self.rules)))
