"""Opponent breakdowns per defender, and sensitivity analysis of the published ranks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    countDistinct,
    explode,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from helpside.distributed.joins import lookup_join, materialize_with_stats
from helpside.distributed.ordering import percentile_ranks
from helpside.functions.measures import (
    meets_min_sample,
    tenths,
    total,
    total_poss,
    weighted_mean,
)
from helpside.operators.league import League
from helpside.operators.profiles import build_attacker_profiles, get_matched_rows
from helpside.operators.tables import (
    join_player_columns,
    has_possessions,
    compute_pair_totals,
)
from helpside.rules import DEFAULT_RULES, Rules
from helpside.schemas import ATTACKER_KEY, DEFENDER_KEY, PAIR_KEY, PLAYER_KEY

# Maps each usage formula name to its exponent in plays / poss ** exponent.
USAGE_FORMULAS = {"adjusted": 0.5, "rate": 1.0}
MINIMUM_SAMPLES = (50, 100, 200)


def compute_possession_coverage(league: League) -> DataFrame:
    """Compute each defender's matched possession share; ``status`` explains missing stats or ranks."""
    defender_rows = league.raw_matchups.where(col("defense_player").isNotNull())
    matched_poss = when(has_possessions() & col("slug").isNotNull(), col("poss"))
    defenders = (
        join_player_columns(
            defender_rows, league.roster, "offense_player", {"slug": "slug"}, how="left"
        )
        .groupBy("season", col("defense_player").alias("player"))
        .agg(
            total_poss().alias("poss_total"),
            total_poss(matched_poss).alias("poss_matched"),
        )
    )
    status = (
        when(col("slug").isNull(), "unrostered")
        .when(col("poss_total").isNull(), "no_rows")
        .when(col("poss_matched") == 0, "no_matched_rows")
        .when(meets_min_sample(league.rules), "ranked")
        .otherwise("small_sample")
    )
    return defenders.join(league.roster.rows, PLAYER_KEY, "full").select(
        *PLAYER_KEY,
        zeroifnull("poss_total").alias("poss_total"),
        zeroifnull("poss_matched").alias("poss_matched"),
        try_divide("poss_matched", "poss_total").alias("coverage"),
        status.alias("status"),
    )


def compute_size_profile(league: League) -> DataFrame:
    """Compute each defender's mean and median opponent size and share against taller opponents."""
    matched = get_matched_rows(
        league.raw_matchups, league.roster, "height_in", "weight_lb"
    )
    # Pre-aggregate by height so window partitions stay small regardless of a defender's row count.
    height_totals = matched.groupBy(*DEFENDER_KEY, "height_in").agg(
        total_poss().alias("poss"), weighted_mean("weight_lb").alias("weight_lb")
    )
    defender_heights = league.roster.rows.select(
        "season",
        col("player").alias("defense_player"),
        col("height_in").alias("own_height"),
    )
    window = Window.partitionBy(DEFENDER_KEY)
    poss_with_height = F.sum(when(col("height_in").isNotNull(), tenths("poss")))
    reaches_median = 2 * poss_with_height.over(
        window.orderBy("height_in")
    ) >= poss_with_height.over(window)
    poss_vs_taller = total_poss(when(col("height_in") > col("own_height"), col("poss")))
    return (
        height_totals.join(defender_heights, DEFENDER_KEY, "left")
        .withColumn("past_half", reaches_median)
        .groupBy(DEFENDER_KEY)
        .agg(
            total_poss().alias("poss_matched"),
            weighted_mean("height_in").alias("height"),
            weighted_mean("weight_lb").alias("weight"),
            F.min(when(col("past_half"), col("height_in"))).alias("median_height"),
            when(count("own_height") > 0, poss_vs_taller / total_poss()).alias(
                "share_vs_taller"
            ),
        )
    )


def compute_rank_sensitivity(
    league: League,
    formulas: Mapping[str, float] = USAGE_FORMULAS,
    minimum_samples: Sequence[int] = MINIMUM_SAMPLES,
) -> DataFrame:
    """Compute the usage percentile for each formula and minimum sample size in a single pass.

    ``base_rank`` is the defender's rank under ``league.rules``, or null if the parameter grid
    does not include those settings.
    """
    usage_cols = [
        try_divide("plays", F.pow("poss", exponent)).alias(name)
        for name, exponent in formulas.items()
    ]
    profiles = build_attacker_profiles(league.matchups, league.players, league.rules)
    attackers = materialize_with_stats(profiles.select(*PLAYER_KEY, *usage_cols))
    defenders = (
        get_matched_rows(league.raw_matchups, attackers, *formulas)
        .groupBy(DEFENDER_KEY)
        .agg(
            total_poss().alias("matched"),
            *[weighted_mean(name).alias(name) for name in formulas],
        )
    )
    grid = (
        defenders.unpivot(
            [*DEFENDER_KEY, "matched"], list(formulas), "formula", "opp_usage"
        )
        .withColumn("min_poss", explode(lit(list(minimum_samples))))
        .where(col("matched") >= col("min_poss"))
        .select("formula", "min_poss", *DEFENDER_KEY, "opp_usage")
    )
    partition_cols = ["formula", "min_poss", "season"]
    ranked = percentile_ranks(grid, partition_cols, {"usage_rank": col("opp_usage")})
    base_formulas = [
        name for name in formulas if formulas[name] == league.rules.usage_exponent
    ]
    is_base = col("formula").isin(base_formulas) & (
        col("min_poss") == league.rules.min_poss
    )
    base_rank = F.max(when(is_base, col("usage_rank"))).over(
        Window.partitionBy(DEFENDER_KEY)
    )
    return ranked.withColumn("base_rank", base_rank)


def compute_tier_exposure(league: League, n_tiers: int = 4) -> DataFrame:
    """Aggregate each defender's possessions by attacker usage tier, where 1 is the lowest."""
    profiles = build_attacker_profiles(league.matchups, league.players, league.rules)
    active_attackers = profiles.where(has_possessions()).select(*PLAYER_KEY, "adj_usg")
    ranked = percentile_ranks(
        active_attackers, ["season"], {"percentile": col("adj_usg")}
    )
    tier = ceil(n_tiers * col("percentile")).cast("int").alias("tier")
    exposure = (
        get_matched_rows(
            league.raw_matchups,
            materialize_with_stats(ranked.select(*PLAYER_KEY, tier)),
            "tier",
        )
        .groupBy(*DEFENDER_KEY, "tier")
        .agg(
            total_poss().alias("poss"),
            countDistinct("offense_player").alias("n_attackers"),
        )
    )
    total_tenths = F.sum(tenths("poss")).over(Window.partitionBy(DEFENDER_KEY))
    return exposure.withColumn("share", tenths("poss") / total_tenths)


def compute_points_vs_expected(
    raw_matchups: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each defender's points allowed with the same attackers' leave-one-out scoring."""
    valid_rows = raw_matchups.where(has_possessions()).dropna(subset=[*PAIR_KEY, "pts"])
    attackers = valid_rows.groupBy(ATTACKER_KEY).agg(
        total_poss().alias("season_poss"), total("pts").alias("season_pts")
    )
    pairs = lookup_join(
        compute_pair_totals(valid_rows, "pts"),
        attackers,
        ATTACKER_KEY,
        key_source=valid_rows,
    )
    other_poss_tenths = tenths("season_poss") - tenths("poss")
    expected_pts = tenths("poss") * (col("season_pts") - col("pts")) / other_poss_tenths
    defenders = (
        pairs.where(other_poss_tenths > 0)
        .groupBy(DEFENDER_KEY)
        .agg(
            total_poss().alias("poss"),
            total("pts").alias("pts"),
            F.sum(expected_pts).alias("expected_pts"),
        )
    )
    ratio = when(col("poss") >= rules.min_poss, try_divide("pts", "expected_pts"))
    return defenders.withColumn("pts_ratio", ratio)
