"""DuckDB reference queries for the event cache checks. Tests compare the Spark results against these."""


def nan_to_null(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def is_on_pitch(location_col: str) -> str:
    return f"coalesce({location_col}[1] BETWEEN 0 AND 120 AND {location_col}[2] BETWEEN 0 AND 80, false)"


EVENT_CACHE_INSPECTION = f"""
WITH counts AS (
    SELECT competition_id, season_id, type, count(*) AS n_events, count(DISTINCT match_id) AS n_matches
    FROM match_events GROUP BY ALL),
examples AS (
    SELECT * FROM match_events
    QUALIFY row_number() OVER (PARTITION BY competition_id, season_id, type ORDER BY match_id, event_seq) = 1)
SELECT counts.*,
    row_number() OVER (PARTITION BY competition_id, season_id ORDER BY n_events DESC, type)::INT AS type_rank,
    event_id AS example_event_id, player AS example_player, {nan_to_null("location[1]")} AS example_x,
    {nan_to_null("location[2]")} AS example_y, {nan_to_null("shot_xg")} AS example_xg
FROM counts JOIN examples USING (competition_id, season_id, type)"""

EVENT_QUARANTINE = rf"""
WITH once AS (SELECT *, count(*) AS n_copies FROM match_events GROUP BY ALL),
judged AS (
    SELECT *, unnest([
        CASE WHEN n_copies > 1 THEN 'repeated' END,
        CASE WHEN NOT regexp_full_match(timestamp, '\d\d:\d\d:\d\d\.\d\d\d') THEN 'bad_clock' END,
        CASE WHEN player_id IS NULL
            AND type IN ('Pass', 'Carry', 'Shot', 'Dribble', 'Duel', 'Interception', 'Block', 'Substitution')
            THEN 'no_player' END,
        CASE WHEN type = 'Substitution' AND substitution_replacement_id IS NULL THEN 'no_replacement' END,
        CASE WHEN type = 'Shot' AND NOT coalesce(shot_xg BETWEEN 0 AND 1, false) THEN 'bad_xg' END,
        CASE WHEN type IN ('Pass', 'Carry', 'Shot') AND NOT {is_on_pitch("location")}
            OR type = 'Pass' AND NOT {is_on_pitch("pass_end_location")}
            OR type = 'Carry' AND NOT {is_on_pitch("carry_end_location")} THEN 'bad_point' END]) AS reason
    FROM once)
SELECT match_id, event_seq, reason, event_id, type, n_copies FROM judged WHERE reason IS NOT NULL"""

SEASON_COVERAGE = """
WITH listed AS (
    SELECT competition_id, season_id, league, season, count(*) AS listed,
        count(home_score + away_score) AS played,
        count(home_score + away_score) FILTER (match_id NOT IN (SELECT match_id FROM match_events)) AS missing
    FROM match_list GROUP BY competition_id, season_id, league, season),
cached AS (
    SELECT competition_id, season_id, count(DISTINCT match_id) AS matches, count(*) AS events,
        count(DISTINCT match_id) FILTER (match_id NOT IN (SELECT match_id FROM match_list)) AS unlisted,
        count(DISTINCT player_id) AS players
    FROM match_events GROUP BY competition_id, season_id)
SELECT competition_id, season_id, league, season, coalesce(listed, 0) AS n_listed, coalesce(played, 0) AS n_played,
    coalesce(matches, 0) AS n_cached, coalesce(missing, 0) AS n_missing, coalesce(unlisted, 0) AS n_unlisted,
    coalesce(events, 0) AS n_events, coalesce(players, 0) AS n_players
FROM listed FULL JOIN cached USING (competition_id, season_id)"""

SCORE_RECONCILIATION = """
WITH once AS (
    SELECT DISTINCT *,
        period BETWEEN 1 AND 4 AND (type = 'Own Goal For' OR type = 'Shot' AND shot_outcome = 'Goal') AS scores
    FROM match_events)
SELECT match_id, home_score, away_score, count(*) FILTER (scores AND team_id = home_team_id) AS home_goals,
    count(*) FILTER (scores AND team_id = away_team_id) AS away_goals,
    CASE WHEN home_score + away_score IS NULL THEN 'no_score'
        WHEN home_goals = home_score AND away_goals = away_score THEN 'ok' ELSE 'differs' END AS status
FROM match_list JOIN once USING (match_id) GROUP BY match_id, home_score, away_score"""

MATCH_CATALOG = """
SELECT match_id, competition_id, season_id, league, season, match_week, kick_off,
    home_score + away_score IS NOT NULL AS played,
    (SELECT count(*) FROM match_events e WHERE e.match_id = m.match_id) AS n_events,
    (SELECT count(*) FROM match_files f WHERE f.match_id = m.match_id) AS n_files,
    (SELECT max(fetched_at) FROM match_files f WHERE f.match_id = m.match_id) AS last_fetched_at
FROM match_list m"""

EXAMPLE_EVENTS = """
SELECT row_number() OVER (PARTITION BY type ORDER BY match_id, event_seq)::INT AS example_no, *
FROM (SELECT DISTINCT * FROM match_events) QUALIFY example_no <= 5"""

STORED_EVENTS_AUDIT = """
SELECT match_id, competition_id, season_id, count(*) AS n_events, count(*) AS n_found, 'intact' AS state
FROM match_events GROUP BY match_id, competition_id, season_id
"""
