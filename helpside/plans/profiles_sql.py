"""DuckDB reference SQL for the profile queries."""

from helpside.plans.shared_sql import (
    BAND_FREQ_COLUMNS,
    LEAGUE_CTES,
    MATCHUP_COLUMNS,
    band,
    percentile,
)

OFFENSE_TOTALS = f"WITH {LEAGUE_CTES} SELECT * FROM offense"

ATTACKER_USAGE_PROFILE = f"WITH {LEAGUE_CTES} SELECT * FROM attackers"

ENRICHED_MATCHUPS = f"""
WITH {LEAGUE_CTES}
SELECT {MATCHUP_COLUMNS}, adj_usg, height_in, weight_lb, {band("height_in")} AS height_band
FROM with_attacker WHERE poss > 0"""

USAGE_PERCENTILE = f"""
WITH {LEAGUE_CTES} SELECT season, defense_player, poss_matched, opp_usage, adj_usg_rank FROM ranked"""

VERSATILITY_PERCENTILE = f"""
WITH {LEAGUE_CTES}
SELECT season, defense_player, poss_matched, {BAND_FREQ_COLUMNS}, entropy, versatility_score_rank
FROM ranked"""

DEFENDER_POSSESSION_COVERAGE = f"""
WITH {LEAGUE_CTES},
defended AS (
    SELECT season, defense_player AS player, poss_total AS overall, poss_matched AS counted
    FROM defense LEFT JOIN faced USING (season, defense_player))
SELECT season, player, coalesce(overall, 0) AS poss_total, coalesce(counted, 0) AS poss_matched,
       poss_matched / nullif(poss_total, 0) AS coverage,
       CASE WHEN slug IS NULL THEN 'unrostered' WHEN overall IS NULL THEN 'no_rows'
            WHEN counted IS NULL THEN 'no_matched_rows' WHEN counted < 100 THEN 'small_sample'
            ELSE 'ranked' END AS status
FROM defended FULL JOIN players USING (season, player)"""

OPPONENT_SIZE_PROFILE = f"""
WITH {LEAGUE_CTES},
compared AS (
    SELECT m.season, defense_player, poss, m.height_in, m.height_in > p.height_in AS taller,
           p.height_in AS own_height,
           sum(poss) FILTER (m.height_in IS NOT NULL) OVER (
               PARTITION BY m.season, defense_player ORDER BY m.height_in) AS up_to_here,
           sum(poss) FILTER (m.height_in IS NOT NULL) OVER (
               PARTITION BY m.season, defense_player) AS known
    FROM matched m LEFT JOIN players p ON p.season = m.season AND player = defense_player),
spread AS (
    SELECT season, defense_player,
           min(height_in) FILTER (2 * up_to_here >= known) AS median_height,
           CASE WHEN count(own_height) > 0 THEN coalesce(sum(poss) FILTER (taller), 0) / sum(poss)
                END::DOUBLE AS share_vs_taller
    FROM compared GROUP BY season, defense_player)
SELECT season, defense_player, poss_matched, height, weight, median_height, share_vs_taller
FROM faced JOIN spread USING (season, defense_player)"""

USAGE_RANK_SENSITIVITY = f"""
WITH {LEAGUE_CTES},
grid AS (
    SELECT formula, min_poss, m.season, defense_player,
           sum(m.poss * plays / CASE formula WHEN 'rate' THEN a.poss ELSE sqrt(a.poss) END)
               / sum(m.poss) AS opp_usage
    FROM matched m JOIN attackers a ON a.season = m.season AND player = offense_player,
         (VALUES ('adjusted'), ('rate')) f(formula), (VALUES (50), (100), (200)) s(min_poss)
    GROUP BY formula, min_poss, m.season, defense_player HAVING sum(m.poss) >= min_poss),
grid_ranks AS (
    SELECT *, {percentile("opp_usage", "formula, min_poss, season", "min_poss > 0")} AS usage_rank
    FROM grid)
SELECT g.*, adj_usg_rank AS base_rank
FROM grid_ranks g JOIN ranked USING (season, defense_player)"""

USAGE_TIER_EXPOSURE = f"""
WITH {LEAGUE_CTES},
tiers AS (
    SELECT season, player AS offense_player,
           ceil(4 * {percentile("adj_usg", among="poss > 0")})::INT AS tier
    FROM attackers)
SELECT season, defense_player, tier, sum(m.poss)::DOUBLE AS poss,
       count(DISTINCT offense_player) AS n_attackers, sum(m.poss) / poss_matched AS share
FROM matched m JOIN tiers USING (season, offense_player) JOIN faced USING (season, defense_player)
GROUP BY season, defense_player, tier, poss_matched"""

DEFENDER_POINTS_VS_EXPECTED = """
WITH pairs AS (
    SELECT season, defense_player, offense_player, sum(poss) AS pair_poss, sum(pts) AS pair_pts
    FROM raw_matchups
    WHERE defense_player IS NOT NULL AND offense_player IS NOT NULL AND poss > 0
      AND pts IS NOT NULL
    GROUP BY ALL),
compared AS (
    SELECT *, sum(pair_poss) OVER attacker - pair_poss AS other_poss,
           sum(pair_pts) OVER attacker - pair_pts AS other_pts
    FROM pairs WINDOW attacker AS (PARTITION BY season, offense_player))
SELECT season, defense_player, sum(pair_poss)::DOUBLE AS poss, sum(pair_pts)::BIGINT AS pts,
       sum(pair_poss::DOUBLE * other_pts / other_poss) AS expected_pts,
       CASE WHEN poss >= 100 THEN pts / nullif(expected_pts, 0) END AS pts_ratio
FROM compared WHERE other_poss > 0 GROUP BY season, defense_player"""
