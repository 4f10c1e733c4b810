"""DuckDB SQL reference queries for the team and match reports. Tests compare the Spark results against these."""

from peerpitch.plans.ingestion_sql import is_on_pitch
from peerpitch.plans.peers_sql import metric_rows, percentile_query
from peerpitch.plans.players_sql import (
    APPEARANCES,
    COUNTING_AGGREGATES,
    MEASURED_EVENTS,
    PASS_COMPLETION,
    PROGRESSION_AGGREGATES,
    RATE_COLUMNS,
    TIMED_EVENTS,
)

_SHOTS = f"""
SELECT DISTINCT *, CASE WHEN NOT isnan(shot_xg) THEN shot_xg ELSE 0 END AS xg,
    coalesce(shot_outcome = 'Goal', false) AS is_goal
FROM ({TIMED_EVENTS}) WHERE type = 'Shot'"""

_MATCH_SIDES = """
SELECT *, unnest(['home', 'away']) AS side, unnest([home_team_id, away_team_id]) AS team_id,
    unnest([away_team_id, home_team_id]) AS opponent_id, unnest([home_score, away_score]) AS scored,
    unnest([away_score, home_score]) AS conceded
FROM match_list WHERE home_score IS NOT NULL AND away_score IS NOT NULL"""

_TEAM_SEASONS = f"""
WITH totals AS (
    SELECT competition_id, season_id, team_id, {COUNTING_AGGREGATES}, {PROGRESSION_AGGREGATES}
    FROM ({MEASURED_EVENTS}) GROUP BY ALL),
played AS (
    SELECT competition_id, season_id, team_id, coalesce(sum(end_ms), 0) / 60000 AS minutes
    FROM (SELECT DISTINCT competition_id, season_id, team_id, match_id, end_ms FROM ({TIMED_EVENTS})) GROUP BY ALL)
SELECT competition_id, season_id, team_id, minutes, {RATE_COLUMNS}
FROM totals JOIN played USING (competition_id, season_id, team_id)"""

TEAM_PERCENTILES = f"""
SELECT competition_id, season_id, team_id, metric, minutes, value, percentile
FROM ({percentile_query(metric_rows(_TEAM_SEASONS), "competition_id, season_id")})"""

LEAGUE_TABLE_BY_WEEK = f"""
WITH sides AS (
    SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END AS earned FROM ({_MATCH_SIDES})),
weeks AS (SELECT DISTINCT competition_id, season_id, stage, match_week AS week FROM sides),
dated AS (SELECT *, (match_week <= week)::INT AS counts FROM sides JOIN weeks USING (competition_id, season_id, stage)),
standings AS (
    SELECT competition_id, season_id, stage, week AS match_week, team_id, sum(counts)::BIGINT AS played,
        sum(counts * (earned = 3)::INT)::BIGINT AS won, sum(counts * (earned = 1)::INT)::BIGINT AS drawn,
        sum(counts * (earned = 0)::INT)::BIGINT AS lost, sum(counts * scored)::BIGINT AS goals_for,
        sum(counts * conceded)::BIGINT AS goals_against, sum(counts * earned)::BIGINT AS points,
        sum(counts * earned * (side = 'home')::INT)::BIGINT AS home_points
    FROM dated GROUP BY competition_id, season_id, stage, week, team_id)
SELECT competition_id, season_id, stage, match_week, team_id,
    row_number() OVER (PARTITION BY competition_id, season_id, stage, match_week
        ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team_id)::INT AS place,
    played, won, drawn, lost, goals_for, goals_against, points, home_points
FROM standings"""

LEAGUE_SEASON_TRENDS = f"""
WITH totals AS (
    SELECT competition_id, season_id, count(DISTINCT match_id) AS n_matches, count(DISTINCT team_id) AS n_teams,
        {COUNTING_AGGREGATES}, {PROGRESSION_AGGREGATES}
    FROM ({MEASURED_EVENTS}) GROUP BY ALL)
SELECT competition_id, season_id, n_matches, n_teams, np_goals / n_matches AS np_goals_per_match,
    npxg / n_matches AS npxg_per_match, shots / n_matches AS shots_per_match,
    progressive_passes / n_matches AS progressive_passes_per_match,
    progressive_carries / n_matches AS progressive_carries_per_match,
    tackles_won / n_matches AS tackles_won_per_match, {PASS_COMPLETION},
    lag(npxg / n_matches) OVER (PARTITION BY competition_id ORDER BY season_id) AS previous_npxg_per_match
FROM totals"""

ROLLING_XG_FORM = f"""
WITH team_xg AS (SELECT match_id, team_id, sum(xg) AS xg FROM ({_SHOTS}) WHERE period BETWEEN 1 AND 4 GROUP BY ALL),
sides AS (
    SELECT s.match_id, side, competition_id, season_id, s.team_id, kick_off, scored AS goals_for,
        coalesce(own.xg, 0) AS xg_for, coalesce(other.xg, 0) AS xg_against
    FROM ({_MATCH_SIDES}) s LEFT JOIN team_xg own ON own.match_id = s.match_id AND own.team_id = s.team_id
        LEFT JOIN team_xg other ON other.match_id = s.match_id AND other.team_id = s.opponent_id
    WHERE s.match_id IN (SELECT match_id FROM match_events))
SELECT *, count(*) OVER recent AS n_form, avg(xg_for) OVER recent AS form_xg_for,
    avg(xg_against) OVER recent AS form_xg_against, avg(goals_for) OVER recent AS form_goals_for
FROM sides
WINDOW recent AS (PARTITION BY competition_id, season_id, team_id ORDER BY kick_off, match_id, side ROWS 4 PRECEDING)"""

MATCH_XG_TIMELINE = f"""
WITH shots AS (SELECT * FROM ({_SHOTS}) WHERE period BETWEEN 1 AND 4)
SELECT a.match_id, a.event_seq, a.team_id, a.player_id, a.period, a.elapsed_ms / 1000 AS elapsed_seconds, a.xg,
    a.is_goal, sum(b.xg) FILTER (a.team_id = b.team_id) AS team_xg,
    coalesce(sum(b.xg) FILTER (a.team_id <> b.team_id), 0) AS opponent_xg,
    count(*) FILTER (b.is_goal AND a.team_id = b.team_id) AS team_goals,
    count(*) FILTER (b.is_goal AND a.team_id <> b.team_id) AS opponent_goals
FROM shots a JOIN shots b ON a.match_id = b.match_id AND b.event_seq <= a.event_seq GROUP BY ALL"""

SHOT_MAP = f"""
WITH cells AS (
    SELECT competition_id, season_id, team_id, least(floor(location[1] / 5), 23)::INT AS cell_x,
        least(floor(location[2] / 5), 15)::INT AS cell_y, count(*) AS shots, count(*) FILTER (is_goal) AS goals,
        sum(xg) AS npxg
    FROM ({_SHOTS}) WHERE shot_type IS DISTINCT FROM 'Penalty' AND {is_on_pitch("location")} GROUP BY ALL)
SELECT *, shots / sum(shots) OVER (PARTITION BY competition_id, season_id, team_id) AS shot_share FROM cells"""

ON_PITCH_IMPACT = f"""
WITH seen AS (
    SELECT a.competition_id, a.season_id, a.player_id, a.match_id, a.played_ms,
        count(*) FILTER (is_goal AND a.team_id = s.team_id) AS scored,
        count(*) FILTER (is_goal AND a.team_id <> s.team_id) AS conceded,
        sum(xg) FILTER (a.team_id = s.team_id) AS created, sum(xg) FILTER (a.team_id <> s.team_id) AS allowed
    FROM ({APPEARANCES}) a
        LEFT JOIN ({_SHOTS}) s ON a.match_id = s.match_id AND period IN (1, 2)
            AND on_ms < elapsed_ms AND elapsed_ms <= off_ms
    WHERE played_ms IS NOT NULL GROUP BY ALL)
SELECT competition_id, season_id, player_id, sum(played_ms) / 60000 AS minutes, sum(scored)::BIGINT AS goals_for,
    sum(conceded)::BIGINT AS goals_against, coalesce(sum(created), 0) AS xg_for,
    coalesce(sum(allowed), 0) AS xg_against
FROM seen GROUP BY ALL"""

POSSESSION_XG_CHAIN = f"""
WITH actions AS (SELECT DISTINCT * FROM ({MEASURED_EVENTS}) WHERE type IN ('Pass', 'Carry', 'Dribble', 'Shot')),
attacks AS (
    SELECT match_id, possession, team_id, coalesce(sum(xg) FILTER (is_open_shot), 0) AS worth
    FROM actions GROUP BY ALL),
joined AS (
    SELECT match_id, possession, team_id, competition_id, season_id, player_id,
        count(*) FILTER (type = 'Shot' OR pass_shot_assist OR pass_goal_assist) AS n_finishing
    FROM actions WHERE player_id IS NOT NULL GROUP BY ALL)
SELECT competition_id, season_id, player_id, count(*) AS n_attacks, sum(worth) AS xg_chain,
    coalesce(sum(worth) FILTER (n_finishing = 0), 0) AS xg_buildup
FROM joined JOIN attacks USING (match_id, possession, team_id) GROUP BY ALL"""

HOME_AWAY_SPLITS = f"""
SELECT competition_id, season_id, team_id, side, count(*) AS played, count(*) FILTER (scored > conceded) AS won,
    count(*) FILTER (scored = conceded) AS drawn, played - won - drawn AS lost, sum(scored)::BIGINT AS goals_for,
    sum(conceded)::BIGINT AS goals_against, 3 * won + drawn AS points, points / played AS points_per_match
FROM ({_MATCH_SIDES}) GROUP BY competition_id, season_id, team_id, side"""

_MATCH_METRICS = "shots npxg passes_attempted passes_completed progressive_passes npxg_against n_players player_minutes"

STAR_SCHEMA_BUILD = f"""
WITH sides AS (
    SELECT *, unnest(['home', 'away']) AS side, unnest([home_team_id, away_team_id]) AS team_id,
        unnest([home_team, away_team]) AS listed_name, unnest([away_team_id, home_team_id]) AS opponent_id,
        unnest([home_score, away_score]) AS goals_for, unnest([away_score, home_score]) AS goals_against,
        match_id IN (SELECT match_id FROM match_events) AS has_events
    FROM match_list),
totals AS (
    SELECT match_id, team_id, {COUNTING_AGGREGATES}, {PROGRESSION_AGGREGATES} FROM ({MEASURED_EVENTS}) GROUP BY ALL),
conceded AS (SELECT match_id, team_id AS opponent_id, npxg AS npxg_against FROM totals),
squads AS (
    SELECT match_id, team_id, count(*) AS n_players, sum(played_ms) / 60000 AS player_minutes
    FROM ({APPEARANCES}) GROUP BY ALL)
SELECT match_id, side, competition_id, season_id, league, season, kick_off, team_id,
    first(listed_name) OVER (PARTITION BY team_id ORDER BY kick_off DESC, match_id DESC, side DESC) AS team,
    opponent_id, goals_for, goals_against, has_events,
    {", ".join(f"CASE WHEN has_events THEN coalesce({name}, 0) END AS {name}" for name in _MATCH_METRICS.split())}
FROM sides LEFT JOIN totals USING (match_id, team_id) LEFT JOIN squads USING (match_id, team_id)
    LEFT JOIN conceded USING (match_id, opponent_id)"""
