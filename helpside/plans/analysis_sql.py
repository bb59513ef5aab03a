"""DuckDB SQL reference implementations of the analysis queries."""

from helpside.plans.shared_sql import (
    BAND_SHARES,
    BAND_SUMS,
    ENTROPY,
    LEAGUE_CTES,
    band,
    percentile,
    sums,
)

_ROSTERED_MATCHUPS_JOIN = """
raw_matchups m
JOIN players d ON d.season = m.season AND d.player = defense_player
JOIN players o ON o.season = m.season AND o.player = offense_player"""

TOUGHEST_ASSIGNMENTS = f"""
WITH {LEAGUE_CTES}
SELECT season, {band("height_in")} AS height_band,
       row_number() OVER (
           PARTITION BY season, height_band ORDER BY round(opp_usage, 9) DESC, player)::INT
           AS place,
       player, team, opp_usage, poss_matched
FROM profiles WHERE poss_matched >= 100 AND height_in IS NOT NULL QUALIFY place <= 10"""

PRIMARY_DEFENDERS = f"""
WITH pairs AS (
    SELECT season, offense_player, defense_player, sum(poss) AS exact_poss, {sums("pts")}
    FROM raw_matchups WHERE defense_player IS NOT NULL AND offense_player IS NOT NULL AND poss > 0
    GROUP BY season, offense_player, defense_player)
SELECT season, offense_player,
       row_number() OVER (
           PARTITION BY season, offense_player ORDER BY exact_poss DESC, defense_player)::INT
           AS place,
       defense_player, exact_poss::DOUBLE AS poss,
       poss / sum(exact_poss) OVER (PARTITION BY season, offense_player) AS share,
       100 * pts / poss AS pts_per_100
FROM pairs QUALIFY place <= 3"""

TWO_WAY_LOAD = f"""
WITH {LEAGUE_CTES},
loads AS (
    SELECT a.season, player, poss AS off_poss, poss_matched AS def_poss, adj_usg AS own_usage,
           opp_usage
    FROM attackers a JOIN faced f ON f.season = a.season AND defense_player = player
    WHERE poss >= 100 AND poss_matched >= 100)
SELECT *, NOT EXISTS (
    SELECT 1 FROM loads o
    WHERE o.season = p.season AND round(o.own_usage, 9) >= round(p.own_usage, 9)
      AND round(o.opp_usage, 9) >= round(p.opp_usage, 9)
      AND (round(o.own_usage, 9) > round(p.own_usage, 9)
           OR round(o.opp_usage, 9) > round(p.opp_usage, 9))) AS on_frontier
FROM loads p"""

SIMILAR_DEFENDERS = f"""
WITH {LEAGUE_CTES},
pairs AS (
    SELECT season, a.player, b.player AS neighbor,
           round(sqrt((a.freq_lte75 - b.freq_lte75) ^ 2 + (a.freq_lte78 - b.freq_lte78) ^ 2
                      + (a.freq_lte81 - b.freq_lte81) ^ 2 + (a.freq_gte82 - b.freq_gte82) ^ 2), 9)
               AS distance
    FROM stats a JOIN stats b USING (season)
    WHERE a.player <> b.player AND a.poss_matched >= 100 AND b.poss_matched >= 100)
SELECT season, player,
       row_number() OVER (PARTITION BY season, player ORDER BY distance, neighbor)::INT AS place,
       neighbor, distance
FROM pairs QUALIFY place <= 5"""

TEAM_DEFENSE_PROFILE = f"""
WITH {LEAGUE_CTES},
teams AS (
    SELECT season, team, count(*) AS n_defenders, count(adj_usg_rank) AS n_ranked,
           sum(p.poss_matched::DECIMAL(18, 1))::DOUBLE AS poss_matched,
           sum(p.opp_usage * p.poss_matched) / sum(p.poss_matched) AS opp_usage,
           sum(p.entropy * p.poss_matched) / sum(p.poss_matched) AS entropy,
           first(player ORDER BY adj_usg_rank DESC, player)
               FILTER (adj_usg_rank IS NOT NULL) AS stopper
    FROM profiles p WHERE team IS NOT NULL GROUP BY season, team)
SELECT *, {percentile("entropy")} AS versatility_rank FROM teams"""

TEAM_HEAD_TO_HEAD = f"""
WITH {LEAGUE_CTES}
SELECT m.season, d.team AS defense_team, o.team AS offense_team,
       count(DISTINCT (defense_player, offense_player)) AS n_pairs, sum(poss)::DOUBLE AS poss,
       {sums("pts", "tov")}, 100 * coalesce(sum(m.pts), 0) / sum(m.poss)::DOUBLE AS pts_per_100,
       (coalesce(sum(fgm), 0) + coalesce(sum(fg3m), 0) / 2) / nullif(sum(fga), 0) AS efg
FROM {_ROSTERED_MATCHUPS_JOIN}
WHERE m.poss > 0 AND d.team IS NOT NULL AND o.team IS NOT NULL GROUP BY 1, 2, 3"""

HEIGHT_BAND_CUBE = f"""
WITH {LEAGUE_CTES},
banded AS (
    SELECT m.*, {band("d.height_in")} AS own_band, {band("o.height_in")} AS other_band
    FROM {_ROSTERED_MATCHUPS_JOIN}
    WHERE poss > 0 AND d.height_in IS NOT NULL AND o.height_in IS NOT NULL)
SELECT coalesce(b.season, 'all') AS season, coalesce(own_band, 'all') AS defender_band,
       coalesce(other_band, 'all') AS attacker_band, count(*) AS n_rows,
       count(DISTINCT defense_player) AS n_defenders, sum(b.poss)::DOUBLE AS poss,
       100 * coalesce(sum(pts), 0) / sum(b.poss)::DOUBLE AS pts_per_100,
       coalesce(sum(fg3a), 0) / nullif(sum(fga), 0) AS three_share
FROM banded b GROUP BY CUBE (b.season, own_band, other_band) HAVING count(*) > 0"""

DEFENSE_BY_AGE = f"""
WITH {LEAGUE_CTES}
SELECT age, {band("height_in")} AS height_band, count(*) AS n_player_seasons,
       avg(adj_usg_rank) AS mean_usage_rank, median(adj_usg_rank) AS median_usage_rank,
       avg(versatility_score_rank) AS mean_versatility_rank,
       median(versatility_score_rank) AS median_versatility_rank
FROM profiles WHERE poss_matched >= 100 AND age IS NOT NULL AND height_in IS NOT NULL
GROUP BY ALL"""

SEASON_OVER_SEASON = f"""
WITH {LEAGUE_CTES},
single AS (SELECT * FROM profiles QUALIFY count(*) OVER (PARTITION BY slug, season) = 1)
SELECT slug, n.season, n.player, n.team <> p.team AS changed_team,
       n.poss_matched, p.poss_matched AS prev_poss_matched,
       n.adj_usg_rank, p.adj_usg_rank AS prev_adj_usg_rank,
       n.versatility_score_rank, p.versatility_score_rank AS prev_versatility_score_rank,
       n.height, p.height AS prev_height
FROM single n JOIN single p USING (slug) WHERE n.season[:4]::INT = p.season[:4]::INT + 1"""

CAREER_DEFENDER_PROFILE = f"""
WITH {LEAGUE_CTES},
played AS (
    SELECT slug, m.season, poss, adj_usg, m.height_in
    FROM matched m JOIN players p ON p.season = m.season AND player = defense_player),
careers AS (
    SELECT slug, s.season, count(DISTINCT p.season) AS n_seasons, sum(poss)::DOUBLE AS poss_matched,
           sum(adj_usg * poss) / sum(poss) AS opp_usage, {BAND_SUMS}
    FROM (SELECT DISTINCT slug, season FROM played) s JOIN played p USING (slug)
    WHERE p.season <= s.season GROUP BY slug, s.season)
SELECT slug, season, n_seasons, poss_matched AS career_poss, opp_usage, {ENTROPY} AS entropy
FROM (SELECT *, {BAND_SHARES} FROM careers)"""

CAREER_RIVALRIES = """
WITH meetings AS (
    SELECT *, least(offense_player, defense_player) AS player_a,
           greatest(offense_player, defense_player) AS player_b,
           offense_player < defense_player AS a_attacks
    FROM raw_matchups WHERE poss > 0 AND offense_player <> defense_player)
SELECT player_a, player_b,
       (sum(poss) FILTER (a_attacks))::DOUBLE AS a_poss,
       coalesce(sum(pts) FILTER (a_attacks), 0)::BIGINT AS a_pts,
       (sum(poss) FILTER (NOT a_attacks))::DOUBLE AS b_poss,
       coalesce(sum(pts) FILTER (NOT a_attacks), 0)::BIGINT AS b_pts,
       count(DISTINCT season) AS n_seasons, min(season) AS first_season, max(season) AS last_season
FROM meetings GROUP BY ALL HAVING count(DISTINCT a_attacks) = 2"""

SHARED_OPPONENT_PAIRS = """
WITH guarded AS (
    SELECT *, count(*) OVER (PARTITION BY season, defense_player) AS n_attackers
    FROM (SELECT DISTINCT season, defense_player, offense_player FROM raw_matchups
          WHERE poss > 0 AND offense_player <> defense_player)
    QUALIFY n_attackers >= 20)
SELECT season, a.defense_player AS defender_a, b.defense_player AS defender_b,
       count(*) AS n_shared, n_shared / (a.n_attackers + b.n_attackers - n_shared) AS jaccard
FROM guarded a JOIN guarded b USING (season, offense_player)
WHERE a.defense_player < b.defense_player
GROUP BY season, defender_a, defender_b, a.n_attackers, b.n_attackers HAVING jaccard >= 0.3"""

COMPARISON_POOLS = """
WITH RECURSIVE meetings AS (
    SELECT season, unnest([offense_player, defense_player]) AS player,
           unnest([defense_player, offense_player]) AS other, poss
    FROM raw_matchups WHERE poss > 0 AND offense_player <> defense_player),
links AS (SELECT season, player, other FROM meetings GROUP BY ALL HAVING sum(poss) >= 20),
reached AS (
    SELECT DISTINCT season, player, player AS origin FROM meetings
    UNION
    SELECT season, other, origin FROM reached JOIN links USING (season, player)
    WHERE origin < other)
SELECT *, count(*) OVER (PARTITION BY season, pool) AS pool_size
FROM (SELECT season, player, min(origin) AS pool FROM reached GROUP BY ALL)"""
