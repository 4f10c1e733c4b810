"""DuckDB SQL reference queries for the player reports, kept simple. Tests compare the Spark results against these."""

_CLOCK_MS = r"""CASE WHEN regexp_full_match(timestamp, '[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
    THEN timestamp[1:2]::BIGINT * 3600000 + timestamp[4:5]::BIGINT * 60000 + replace(timestamp[7:], '.', '')::BIGINT
    END"""

TIMED_EVENTS = f"""
WITH clocked AS (SELECT *, {_CLOCK_MS} AS clock_ms FROM match_events),
halves AS (
    SELECT match_id, max(clock_ms) FILTER (period = 1) AS h1, max(clock_ms) FILTER (period = 2) AS h2
    FROM clocked WHERE type = 'Half End' GROUP BY match_id)
SELECT *, CASE WHEN period = 1 THEN clock_ms ELSE h1 + clock_ms END AS elapsed_ms, h1 + h2 AS end_ms
FROM clocked LEFT JOIN halves USING (match_id)"""

APPEARANCES = f"""
WITH timed AS ({TIMED_EVENTS}),
own AS (
    SELECT match_id, competition_id, season_id, player_id, max(end_ms) AS end_ms,
        first(player ORDER BY event_seq) FILTER (player IS NOT NULL) AS player,
        first(team_id ORDER BY event_seq) AS team_id,
        coalesce(min(elapsed_ms) FILTER (type = 'Substitution'), max(end_ms)) AS due_ms,
        min(elapsed_ms) FILTER (foul_committed_card IN ('Red Card', 'Second Yellow')
            OR bad_behaviour_card IN ('Red Card', 'Second Yellow')) AS card_ms
    FROM timed WHERE player_id IS NOT NULL GROUP BY match_id, competition_id, season_id, player_id),
arrivals AS (
    SELECT match_id, substitution_replacement_id AS player_id, min(elapsed_ms) AS arrival_ms
    FROM timed WHERE type = 'Substitution' GROUP BY 1, 2)
SELECT *, coalesce(arrival_ms, 0) AS on_ms,
    card_ms IS NOT NULL AND (due_ms IS NULL OR card_ms < due_ms) AS sent_off,
    CASE WHEN sent_off THEN card_ms ELSE due_ms END AS off_ms,
    CASE WHEN off_ms IS NOT NULL THEN greatest(off_ms - on_ms, 0) END AS played_ms
FROM own LEFT JOIN arrivals USING (match_id, player_id)"""

MEASURED_EVENTS = """
SELECT *, CASE WHEN type = 'Carry' THEN carry_end_location ELSE pass_end_location END AS finish,
    CASE WHEN isfinite(location[1]) AND isfinite(location[2]) THEN location[1] END AS start_x,
    sqrt((120 - start_x) ** 2 + (40 - location[2]) ** 2) AS start_distance,
    CASE WHEN isfinite(finish[1]) AND isfinite(finish[2])
        THEN sqrt((120 - finish[1]) ** 2 + (40 - finish[2]) ** 2) END AS end_distance,
    CASE WHEN start_x >= 40 THEN start_distance - end_distance END AS gain,
    type = 'Pass' AND pass_outcome IS NULL AS is_completed,
    type = 'Shot' AND coalesce(shot_type <> 'Penalty', true) AS is_open_shot,
    CASE WHEN NOT isnan(shot_xg) THEN shot_xg ELSE 0 END AS xg
FROM match_events"""

COUNTING_AGGREGATES = """
    count(*) FILTER (is_open_shot AND shot_outcome = 'Goal') AS np_goals,
    coalesce(sum(xg) FILTER (is_open_shot), 0) AS npxg,
    count(*) FILTER (type = 'Shot') AS shots,
    count(*) FILTER (pass_goal_assist) AS assists,
    count(*) FILTER (pass_goal_assist OR pass_shot_assist) AS key_passes,
    count(*) FILTER (type = 'Pass') AS passes_attempted,
    count(*) FILTER (is_completed) AS passes_completed,
    count(*) FILTER (type = 'Duel' AND duel_type = 'Tackle'
        AND duel_outcome IN ('Won', 'Success In Play', 'Success Out')) AS tackles_won,
    count(*) FILTER (type = 'Interception') AS interceptions,
    count(*) FILTER (type = 'Block') AS blocks"""

PROGRESSION_AGGREGATES = """
    count(*) FILTER (is_completed AND gain >= 10) AS progressive_passes,
    count(*) FILTER (type = 'Carry' AND gain >= 10) AS progressive_carries,
    count(*) FILTER (type = 'Dribble' AND dribble_outcome = 'Complete') AS successful_dribbles"""

PASS_COMPLETION = (
    "100.0 * passes_completed / nullif(passes_attempted, 0) AS pass_completion_pct"
)

_COUNTING_COLUMNS = "np_goals, npxg, shots, assists, key_passes, passes_attempted, passes_completed, tackles_won, interceptions, blocks"
_PROGRESSION_COLUMNS = "progressive_passes, progressive_carries, successful_dribbles"


def _per90(columns: str) -> str:
    return ", ".join(
        f"{column} * 90 / nullif(minutes, 0) AS {column}_per90"
        for column in columns.split(", ")
    )


RATE_COLUMNS = (
    f"{PASS_COMPLETION}, {_per90(_COUNTING_COLUMNS)}, {_per90(_PROGRESSION_COLUMNS)}"
)

MATCH_CLOCK = f"""
SELECT match_id, event_seq, period, clock_ms / 1000 AS clock_seconds, h1 / 1000 AS first_half_seconds,
    elapsed_ms / 1000 AS elapsed_seconds, end_ms / 1000 AS match_end_seconds
FROM ({TIMED_EVENTS})"""

PLAYER_MATCH_MINUTES = f"""
SELECT match_id, player_id, player, team_id, on_ms / 1000 AS on_seconds, off_ms / 1000 AS off_seconds, sent_off,
    played_ms / 60000 AS minutes, end_ms / 1000 AS match_end_seconds
FROM ({APPEARANCES})"""

TEAM_MINUTES_AUDIT = f"""
WITH teams AS (
    SELECT match_id, team_id, count(*) AS n_players, count(*) FILTER (sent_off) AS n_sent_off,
        coalesce(sum(played_ms), 0) AS actual,
        11 * max(end_ms) - coalesce(sum(greatest(end_ms - off_ms, 0)) FILTER (sent_off), 0) AS expected
    FROM ({APPEARANCES}) GROUP BY match_id, team_id)
SELECT match_id, team_id, n_players, n_sent_off, actual / 60000 AS actual_minutes,
    expected / 60000 AS expected_minutes, (actual - expected)::BIGINT AS gap_ms,
    CASE sign(gap_ms) WHEN 0 THEN 'ok' WHEN -1 THEN 'short' WHEN 1 THEN 'over' ELSE 'unknown' END AS status
FROM teams"""

_POSITIONS = """
SELECT competition_id, season_id, player_id, position, count(*) AS n_events,
    count(*) OVER (PARTITION BY competition_id, season_id, player_id) AS n_positions
FROM match_events WHERE player_id IS NOT NULL AND position <> 'Substitute'
GROUP BY competition_id, season_id, player_id, position
QUALIFY row_number() OVER (PARTITION BY competition_id, season_id, player_id ORDER BY count(*) DESC, position) = 1"""

MODAL_POSITION = f"""
SELECT competition_id, season_id, player_id, position, position_group, n_events, n_positions
FROM ({_POSITIONS}) LEFT JOIN position_map USING (position)"""

COUNTING_METRICS = f"""
SELECT competition_id, season_id, player_id, {COUNTING_AGGREGATES}
FROM ({MEASURED_EVENTS}) WHERE player_id IS NOT NULL GROUP BY ALL"""

PROGRESSION_METRICS = f"""
SELECT competition_id, season_id, player_id, {PROGRESSION_AGGREGATES}
FROM ({MEASURED_EVENTS}) WHERE player_id IS NOT NULL GROUP BY ALL"""

PROGRESSIVE_ACTIONS = f"""
SELECT match_id, event_seq, player_id, type, start_x, start_distance, end_distance,
    coalesce(gain >= 10, false) AS is_progressive
FROM ({MEASURED_EVENTS}) WHERE is_completed OR type = 'Carry'"""

PLAYER_SEASON_BUILD = f"""
WITH names AS (
    SELECT competition_id, season_id, player_id,
        first(player ORDER BY match_id, event_seq) FILTER (player IS NOT NULL) AS player
    FROM match_events GROUP BY ALL),
played AS (
    SELECT competition_id, season_id, player_id, coalesce(sum(played_ms), 0) / 60000 AS minutes
    FROM ({APPEARANCES}) GROUP BY ALL)
SELECT competition_id, season_id, player, player_id, position, minutes, {_COUNTING_COLUMNS}, {PASS_COMPLETION},
    {_per90(_COUNTING_COLUMNS)}, {_PROGRESSION_COLUMNS}, {_per90(_PROGRESSION_COLUMNS)}
FROM played JOIN names USING (competition_id, season_id, player_id)
    JOIN ({COUNTING_METRICS}) USING (competition_id, season_id, player_id)
    JOIN ({PROGRESSION_METRICS}) USING (competition_id, season_id, player_id)
    LEFT JOIN ({_POSITIONS}) USING (competition_id, season_id, player_id)"""

PLAYER_MATCH_LOG = f"""
WITH totals AS (
    SELECT match_id, player_id, {COUNTING_AGGREGATES}, {PROGRESSION_AGGREGATES} FROM ({MEASURED_EVENTS}) GROUP BY ALL)
SELECT match_id, player_id, a.competition_id, a.season_id, kick_off, team_id,
    CASE WHEN team_id = home_team_id THEN 'home' WHEN team_id = away_team_id THEN 'away' END AS side,
    CASE side WHEN 'home' THEN away_team_id WHEN 'away' THEN home_team_id END AS opponent_id,
    played_ms / 60000 AS minutes, {_COUNTING_COLUMNS}, {_PROGRESSION_COLUMNS}
FROM ({APPEARANCES}) a JOIN totals USING (match_id, player_id) LEFT JOIN match_list USING (match_id)"""

PLAYER_CAREERS = f"""
WITH reach AS (
    SELECT player_id, first(player ORDER BY match_id, event_seq) FILTER (player IS NOT NULL) AS player,
        count(DISTINCT competition_id) AS n_competitions, count(DISTINCT season_id) AS n_seasons,
        count(DISTINCT team_id) AS n_teams, count(DISTINCT match_id) AS n_matches
    FROM match_events GROUP BY player_id),
sums AS (
    SELECT player_id, sum(minutes) AS minutes, sum(np_goals)::BIGINT AS np_goals, sum(npxg) AS npxg,
        sum(assists)::BIGINT AS assists, sum(progressive_passes)::BIGINT AS progressive_passes,
        sum(passes_completed) AS passes_completed, sum(passes_attempted) AS passes_attempted
    FROM ({PLAYER_SEASON_BUILD}) GROUP BY player_id)
SELECT reach.*, minutes, np_goals, npxg, assists, progressive_passes,
    {_per90("np_goals, npxg, assists, progressive_passes")}, {PASS_COMPLETION}
FROM reach JOIN sums USING (player_id)"""

POSITION_SPELLS = """
WITH held AS (
    SELECT e.competition_id, e.season_id, player_id, match_id, kick_off, position
    FROM match_events e JOIN match_list USING (match_id)
    WHERE player_id IS NOT NULL AND position <> 'Substitute'
    GROUP BY e.competition_id, e.season_id, player_id, match_id, kick_off, position
    QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY count(*) DESC, position) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY competition_id, season_id, player_id ORDER BY kick_off, match_id) AS n,
        row_number() OVER (PARTITION BY competition_id, season_id, player_id, position ORDER BY kick_off, match_id) AS k
    FROM held)
SELECT competition_id, season_id, player_id,
    row_number() OVER (PARTITION BY competition_id, season_id, player_id ORDER BY min(n))::INT AS spell_no,
    position, count(*) AS n_matches, min(kick_off) AS first_kick_off, max(kick_off) AS last_kick_off
FROM numbered GROUP BY competition_id, season_id, player_id, position, n - k"""

DEFERRED_METRICS = f"""
WITH events AS ({MEASURED_EVENTS}),
played AS (
    SELECT competition_id, season_id, player_id, coalesce(sum(played_ms), 0) / 60000 AS minutes
    FROM ({APPEARANCES}) GROUP BY ALL),
key_passes AS (
    SELECT * FROM events WHERE type = 'Pass'
    QUALIFY row_number() OVER (PARTITION BY match_id, event_id ORDER BY event_seq) = 1),
assisted AS (
    SELECT p.competition_id, p.season_id, p.player_id, sum(s.xg) AS created
    FROM events s JOIN key_passes p ON s.match_id = p.match_id AND s.shot_key_pass_id = p.event_id
    WHERE s.type = 'Shot' GROUP BY ALL),
won AS (
    SELECT competition_id, season_id, winner_id AS player_id, count(*) AS n_won
    FROM events JOIN (SELECT DISTINCT * FROM aerial_duels) USING (match_id, event_seq)
    WHERE type = 'Duel' AND duel_type = 'Aerial Lost' GROUP BY ALL),
counted AS (
    SELECT competition_id, season_id, player_id,
        count(*) FILTER (type IN ('Pass', 'Carry', 'Shot', 'Dribble', 'Interception', 'Block', 'Clearance',
                                  'Ball Recovery', 'Goal Keeper')) AS touches
    FROM events GROUP BY ALL),
credited AS (
    SELECT competition_id, season_id, player_id, minutes, coalesce(created, 0) AS xa, touches,
        coalesce(n_won, 0) AS aerials_won
    FROM played JOIN counted USING (competition_id, season_id, player_id)
        LEFT JOIN assisted USING (competition_id, season_id, player_id)
        LEFT JOIN won USING (competition_id, season_id, player_id))
SELECT *, {_per90("xa, touches, aerials_won")} FROM credited"""

PERIOD_LENGTHS = f"""
SELECT DISTINCT match_id, h1 / 1000 AS first_half_seconds, h2 / 1000 AS second_half_seconds
FROM ({TIMED_EVENTS}) WHERE type = 'Half End'"""

SUBSTITUTION_TIMES = f"""
SELECT DISTINCT match_id, event_seq, competition_id, season_id, team_id, player_id AS off_player_id,
    substitution_replacement_id AS on_player_id, elapsed_ms / 1000 AS elapsed_seconds
FROM ({TIMED_EVENTS}) WHERE type = 'Substitution'"""

SENDING_OFFS = f"""
SELECT DISTINCT match_id, event_seq, competition_id, season_id, team_id, player_id, player,
    CASE WHEN foul_committed_card IN ('Red Card', 'Second Yellow') THEN foul_committed_card
        WHEN bad_behaviour_card IN ('Red Card', 'Second Yellow') THEN bad_behaviour_card END AS card,
    elapsed_ms / 1000 AS elapsed_seconds, end_ms / 1000 AS match_end_seconds
FROM ({TIMED_EVENTS}) WHERE card IS NOT NULL"""

EVENT_FLAGS = f"""
SELECT * EXCLUDE (row_no) FROM (
    SELECT row_no, match_id, event_seq, competition_id, season_id, player_id, type,
        {COUNTING_AGGREGATES}, {PROGRESSION_AGGREGATES}
    FROM (SELECT *, row_number() OVER () AS row_no FROM ({MEASURED_EVENTS})) WHERE player_id IS NOT NULL
    GROUP BY ALL)"""

PROGRESSIVE_PASSES_RECEIVED = f"""
WITH played AS (SELECT competition_id, season_id, player_id, sum(played_ms) AS ms FROM ({APPEARANCES}) GROUP BY ALL),
received AS (
    SELECT competition_id, season_id, pass_recipient_id AS player_id, count(*) AS n, count(*) FILTER (gain >= 10) AS far
    FROM (SELECT DISTINCT * FROM ({MEASURED_EVENTS})) WHERE is_completed AND pass_recipient_id IS NOT NULL
    GROUP BY competition_id, season_id, pass_recipient_id)
SELECT competition_id, season_id, player_id, coalesce(ms, 0) / 60000 AS minutes, coalesce(n, 0) AS passes_received,
    coalesce(far, 0) AS progressive_passes_received, {_per90("passes_received, progressive_passes_received")}
FROM played FULL JOIN received USING (competition_id, season_id, player_id)"""

PLAYER_TEAM_SPLITS = f"""
WITH played AS (
    SELECT team_id, competition_id, season_id, player_id, sum(played_ms) AS ms,
        first(player ORDER BY match_id) FILTER (player IS NOT NULL) AS player
    FROM ({APPEARANCES}) GROUP BY ALL),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY team_id, competition_id, season_id, player_id, position) AS n
    FROM ({MEASURED_EVENTS}) WHERE player_id IS NOT NULL),
totals AS (
    SELECT team_id, competition_id, season_id, player_id,
        first(position ORDER BY n DESC, position) FILTER (position <> 'Substitute') AS position,
        {COUNTING_AGGREGATES}, {PROGRESSION_AGGREGATES}
    FROM counted GROUP BY team_id, competition_id, season_id, player_id)
SELECT team_id, competition_id, season_id, player, player_id, position, coalesce(ms, 0) / 60000 AS minutes,
    {_COUNTING_COLUMNS}, {PASS_COMPLETION}, {_per90(_COUNTING_COLUMNS)}, {_PROGRESSION_COLUMNS}, {_per90(_PROGRESSION_COLUMNS)}
FROM totals LEFT JOIN played USING (team_id, competition_id, season_id, player_id)"""
