"""DuckDB reference queries for the peer reports, kept deliberately simple. Tests compare Spark results against these."""

from peerpitch.chart import STANDARD_METRICS
from peerpitch.plans.players_sql import MEASURED_EVENTS, PLAYER_SEASON_BUILD

_POOL_KEY = "competition_id, season_id, position_group"


def metric_rows(players_query: str) -> str:
    """Return SQL that unpivots ``players_query`` to one row per input row and chart metric, with a ``value`` column."""
    return f"""
    SELECT * FROM (
        SELECT * FROM ({players_query}) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('_per90$|_pct$')))
    ) JOIN metric_defs USING (metric)"""


def percentile_query(values_query: str, partition_cols: str) -> str:
    """Return SQL adding percentiles per ``partition_cols`` and metric. Rounds to ten decimals so equal values tie."""
    return f"""
    SELECT *, count(value) OVER (PARTITION BY {partition_cols}, metric) AS n_ranked,
        count(*) OVER (PARTITION BY {partition_cols}, metric) AS pool_size,
        CASE WHEN value IS NOT NULL THEN 100 * avg(nth) OVER (PARTITION BY {partition_cols}, metric, round(value, 10))
            / count(value) OVER (PARTITION BY {partition_cols}, metric) END AS percentile
    FROM (SELECT *, row_number() OVER (PARTITION BY {partition_cols}, metric ORDER BY value NULLS LAST) AS nth FROM ({values_query}))"""


_REGULARS = f"SELECT * FROM ({PLAYER_SEASON_BUILD}) WHERE minutes >= 900"
_MEMBERS = f"SELECT * FROM ({_REGULARS}) JOIN position_map USING (position)"
RANKED_MEMBERS = percentile_query(metric_rows(_MEMBERS), _POOL_KEY)

PEER_POOLS = f"""
SELECT competition_id, season_id, player_id, player, position, position_group, minutes,
    count(*) OVER (PARTITION BY {_POOL_KEY}) AS pool_size
FROM ({_MEMBERS})"""

PEER_PERCENTILES = f"""
SELECT competition_id, season_id, player_id, metric, position_group, metric_order, category_key, value, percentile,
    n_ranked
FROM ({RANKED_MEMBERS})"""

_PERCENTILE_COLUMNS = ", ".join(
    f"max(percentile) FILTER (metric = '{metric.name}') AS {metric.name}_percentile"
    for metric in STANDARD_METRICS
)

PERCENTILE_TABLE = f"""
SELECT competition_id, season_id, player_id, player, position_group, {_PERCENTILE_COLUMNS}
FROM ({RANKED_MEMBERS}) GROUP BY ALL"""

PLAYER_COMPARISON = f"""
SELECT request_id, metric, player_id, metric_order, label, category, value, percentile, minutes, pool_size
FROM search_requests
    JOIN (SELECT DISTINCT competition_id, season_id, league, season FROM match_list) USING (league, season)
    JOIN ({RANKED_MEMBERS}) USING (competition_id, season_id)
    JOIN category_defs USING (category_key)
WHERE player = search_text AND position_group = 'Forward'
QUALIFY player_id = min(player_id) OVER (PARTITION BY request_id)"""

LEADERBOARDS = f"""
SELECT competition_id, season_id, metric,
    row_number() OVER (
        PARTITION BY competition_id, season_id, metric ORDER BY round(value, 10) DESC, player_id)::INT AS place,
    player_id, player, position, minutes, value
FROM ({metric_rows(_REGULARS)}) WHERE value IS NOT NULL QUALIFY place <= 5"""

CROSS_LEAGUE_PERCENTILES = f"""
SELECT competition_id, season_id, player_id, metric, home.position_group, home.value,
    home.percentile AS league_percentile, wide.percentile AS overall_percentile, wide.n_ranked
FROM ({RANKED_MEMBERS}) home JOIN ({percentile_query(metric_rows(_MEMBERS), "season_id, position_group")}) wide
    USING (competition_id, season_id, player_id, metric)"""

_ROLES = f"""
SELECT *, CASE WHEN position LIKE 'Left %' THEN position[6:] WHEN position LIKE 'Right %' THEN position[7:]
    ELSE position END AS role
FROM ({_REGULARS}) WHERE position IS NOT NULL"""

ROLE_PERCENTILES = f"""
SELECT competition_id, season_id, player_id, metric, role, value, percentile, n_ranked
FROM ({percentile_query(metric_rows(_ROLES), "competition_id, season_id, role")})"""

PERCENTILE_MOVERS = f"""
WITH standing AS ({PEER_PERCENTILES}),
dated AS (
    SELECT *, (SELECT max(e.season_id) FROM match_events e
        WHERE e.competition_id = standing.competition_id AND e.season_id < standing.season_id) AS previous_season_id
    FROM standing)
SELECT a.competition_id, a.season_id, a.player_id, a.metric, a.previous_season_id, a.position_group,
    b.position_group AS previous_group, a.percentile, b.percentile AS previous_percentile,
    CASE WHEN b.player_id IS NULL THEN 'new'
        ELSE ['down', 'same', 'up'][2 + sign(round(a.percentile - b.percentile, 9))::INT] END AS direction
FROM dated a LEFT JOIN standing b ON a.competition_id = b.competition_id AND a.previous_season_id = b.season_id
    AND a.player_id = b.player_id AND a.metric = b.metric"""

_MEMBERS_BY_MIN_MINUTES = f"""
SELECT * FROM (SELECT *, unnest([450, 900, 1200]) AS min_minutes FROM ({PLAYER_SEASON_BUILD}))
    JOIN position_map USING (position)
WHERE minutes >= min_minutes"""

MINUTES_FLOOR_SWEEP = f"""
SELECT min_minutes, competition_id, season_id, player_id, category_key, position_group, pool_size,
    avg(percentile) AS mean_percentile
FROM ({percentile_query(metric_rows(_MEMBERS_BY_MIN_MINUTES), f"min_minutes, {_POOL_KEY}")}) GROUP BY ALL"""

PROGRESSION_THRESHOLD_SWEEP = f"""
WITH counts AS (
    SELECT competition_id, season_id, player_id, threshold,
        count(*) FILTER (is_completed AND gain >= threshold) AS progressive_passes,
        count(*) FILTER (type = 'Carry' AND gain >= threshold) AS progressive_carries
    FROM (SELECT *, unnest([5, 10, 15, 20]) AS threshold FROM ({MEASURED_EVENTS})) GROUP BY ALL),
rates AS (
    SELECT c.*, (c.progressive_passes + c.progressive_carries) * 90 / minutes AS progressive_per90
    FROM counts c JOIN ({_REGULARS}) USING (competition_id, season_id, player_id))
SELECT *, rank() OVER (
    PARTITION BY competition_id, season_id, threshold ORDER BY round(progressive_per90, 10) DESC)::INT AS place
FROM rates"""

SIMILAR_PLAYERS = f"""
WITH standing AS ({PEER_PERCENTILES}),
pairs AS (
    SELECT {_POOL_KEY}, a.player_id, b.player_id AS similar_player_id,
        round(sqrt(sum((coalesce(a.percentile, 50) - coalesce(b.percentile, 50)) ** 2)), 6) AS distance
    FROM standing a JOIN standing b USING ({_POOL_KEY}, metric) WHERE a.player_id <> b.player_id GROUP BY ALL)
SELECT competition_id, season_id, player_id,
    row_number() OVER (PARTITION BY {_POOL_KEY}, player_id ORDER BY distance, similar_player_id)::INT AS place,
    position_group, similar_player_id, distance
FROM pairs QUALIFY place <= 5"""
