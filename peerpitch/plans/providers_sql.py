"""DuckDB SQL reference queries for the provider lookups. Tests compare the Spark results against these."""

XG_TABLE_INSPECTION = """
SELECT league, season,
    row_number() OVER (PARTITION BY league, season ORDER BY count(*) DESC, position NULLS LAST)::INT AS position_rank,
    position, count(*) AS n_rows, count(DISTINCT xg_player_id) AS n_players,
    count(position) FILTER (NOT isnan(
        xg + np_xg + xa + shots + key_passes + xg_chain + xg_buildup + goals + np_goals + assists + minutes
    )) AS n_complete
FROM xg_players GROUP BY league, season, position"""

WATCHLIST_LOOKUP = """
SELECT watch_id,
    CASE WHEN contains(lower(team), lower(coalesce(team_text, '')))
        AND contains(lower(league), lower(coalesce(league_text, ''))) THEN 'all' ELSE 'player' END AS matched_on,
    xg_player_id, player, team, league, season, minutes, goals
FROM watchlist JOIN xg_players ON contains(lower(player), lower(player_text))
QUALIFY matched_on = min(matched_on) OVER (PARTITION BY watch_id)"""

PREFIX_SUGGESTIONS = """
SELECT watch_id, row_number() OVER (PARTITION BY watch_id ORDER BY player)::INT AS suggestion_no, player
FROM watchlist JOIN (SELECT DISTINCT player FROM xg_players) ON lower(player)[1] = lower(player_text)[1]
WHERE NOT EXISTS (SELECT 1 FROM xg_players x WHERE contains(lower(x.player), lower(player_text)))
QUALIFY suggestion_no <= 40"""

NAME_VARIANTS = """
SELECT watch_id, player, row_number() OVER (PARTITION BY watch_id ORDER BY player)::INT AS variant_no,
    count(*) AS n_events, count(DISTINCT player_id) AS n_player_ids
FROM watchlist JOIN match_events ON contains(player, player_text) GROUP BY watch_id, player"""
