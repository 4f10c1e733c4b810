"""DuckDB reference queries for the streaming jobs' final output. Tests compare the Spark results against these."""

from peerpitch.plans.ingestion_sql import nan_to_null
from peerpitch.plans.peers_sql import PEER_PERCENTILES
from peerpitch.plans.players_sql import (
    APPEARANCES,
    COUNTING_AGGREGATES,
    MEASURED_EVENTS,
    PROGRESSION_AGGREGATES,
)

STREAM_PLAYER_TOTALS = f"""
SELECT competition_id, season_id, player_id, count(*) AS n_events, max(received_at) AS last_received_at,
    {COUNTING_AGGREGATES}, {PROGRESSION_AGGREGATES}
FROM (SELECT DISTINCT * FROM ({MEASURED_EVENTS})) WHERE player_id IS NOT NULL GROUP BY ALL"""

STREAM_MATCH_MINUTES = f"""
SELECT match_id, player_id, CASE WHEN end_ms IS NULL THEN 'open' ELSE 'final' END AS status,
    CASE WHEN end_ms IS NOT NULL THEN played_ms / 60000 END AS minutes,
    CASE WHEN end_ms IS NOT NULL THEN sent_off END AS sent_off
FROM ({APPEARANCES})"""

STREAM_PERCENTILE_REFRESH = f"""
SELECT competition_id, season_id, player_id, metric, value, percentile, n_ranked
FROM ({PEER_PERCENTILES}) WHERE position_group = 'Forward'"""

STREAM_FEED_MONITOR = """
SELECT e.competition_id, date_trunc('hour', received_at) AS window_start, count(*) AS n_rows,
    count(*) - count(kick_off) AS n_unlisted, count(*) FILTER (received_at > kick_off + INTERVAL 3 HOUR) AS n_late,
    floor(max(epoch_us(received_at) - epoch_us(kick_off)) / 1e6)::BIGINT AS max_delay_seconds
FROM match_events e LEFT JOIN match_list USING (match_id) GROUP BY ALL"""

STREAM_ASSISTED_SHOTS = f"""
SELECT DISTINCT s.match_id, s.event_seq AS shot_seq, p.event_seq AS pass_seq, s.player_id AS shooter_id,
    p.player_id AS passer_id, {nan_to_null("s.shot_xg")} AS xg,
    coalesce(s.shot_outcome = 'Goal', false) AS is_goal, greatest(s.received_at, p.received_at) AS paired_at
FROM match_events s JOIN match_events p ON s.match_id = p.match_id AND s.shot_key_pass_id = p.event_id
WHERE s.type = 'Shot' AND p.type = 'Pass' AND abs(epoch_us(s.received_at) - epoch_us(p.received_at)) <= 600e6"""
