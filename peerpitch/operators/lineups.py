"""Extract starting line-ups, found only in the match files' nested ``tactics``, and use them to audit minutes played.

Minutes are otherwise inferred from events alone, which misses players with no events and counts players who were only
booked on the bench as starters. The line-ups show how often each error occurs.
"""

from pyspark.sql import DataFrame

from peerpitch.functions.clock import minutes
from peerpitch.functions.sql import aliased_columns
from peerpitch.keys import SCOPE_KEYS
from peerpitch.operators import playtime
from peerpitch.sources.deliveries import nested_field

TACTICS_COLUMN = "tactics"

# Roles in precedence order: a player is assigned the first that applies.
ROLES = ("starter", "substitute", "other")

_PLAYER_MATCH_KEY = ["match_id", "player_id"]


def with_lineup(parsed_events: DataFrame) -> DataFrame:
    """Replace the raw tactics column with the ``formation`` and ``lineup`` of each ``Starting XI`` event."""
    player_id = nested_field("entry", "player.id", "bigint")
    position = nested_field("entry", "position.name", "string")
    entries = f"try_variant_get(if(type = 'Starting XI', {TACTICS_COLUMN}, NULL), '$.lineup', 'array<variant>')"
    return parsed_events.selectExpr(
        f"* EXCEPT ({TACTICS_COLUMN})",
        f"{nested_field(TACTICS_COLUMN, 'formation', 'int')} AS formation",
        f"transform({entries}, entry -> struct({player_id} AS player_id, {position} AS position)) AS lineup",
    )


def starting_lineups(events: DataFrame) -> DataFrame:
    """Explode each line-up into one row per entry, numbered from 1. Missing or malformed fields are null."""
    event_columns = ["match_id", "file_id", "event_seq", "team_id", "formation"]
    entries = events.selectExpr(*event_columns, "posexplode(lineup) AS (place, entry)")
    return entries.selectExpr(
        *event_columns, "place + 1 AS entry_no", "entry.*"
    ).distinct()


def _assign_roles(event_aggregates: DataFrame, lineups: DataFrame) -> DataFrame:
    """Assign each player a ``role_no``, with the team, formation and position of the first event implying that role."""
    unpivot_players = (
        "stack(2, 1, replacement_id, 2, player_id) AS (role_no, player_id)"
    )
    role_candidates = event_aggregates.selectExpr(
        "match_id", "file_id", "first_seq AS event_seq", "team_id", unpivot_players
    )
    best_candidate = "min(struct(role_no, event_seq IS NULL, event_seq, entry_no, team_id, formation, position))"
    return (
        role_candidates.unionByName(
            lineups.selectExpr("*", "0 AS role_no"), allowMissingColumns=True
        )
        .filter("player_id IS NOT NULL")
        .groupBy(*_PLAYER_MATCH_KEY, "file_id")
        .agg(*aliased_columns(claim=best_candidate))
        .select(
            *_PLAYER_MATCH_KEY,
            "file_id",
            "claim.role_no",
            "claim.team_id",
            "claim.formation",
            "claim.position",
        )
    )


def audit_minutes(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Return one row per match and player who is in a line-up, is substituted on, or has an event, with their ``role``.

    ``inferred_minutes`` is derived from events alone and is 0 for a player with no events of their own.
    ``lineup_minutes`` follows the same rules but requires no such event and counts from minute 0 for a starter. It is
    null for players who neither started nor were substituted on. Duplicate events do not affect the result.
    """
    unscoped_events = events.selectExpr(
        "*", *(f"bigint(NULL) AS {name}" for name in SCOPE_KEYS)
    )
    event_aggregates = playtime.pre_aggregate_events(unscoped_events, "file_id")
    all_players = event_aggregates.unionByName(
        lineups.select(*_PLAYER_MATCH_KEY), allowMissingColumns=True
    )
    playing_times = playtime.participants_from_aggregates(all_players).select(
        *_PLAYER_MATCH_KEY, "n_events", "off_ms", "played_ms"
    )
    return (
        _assign_roles(event_aggregates, lineups)
        .join(playing_times, _PLAYER_MATCH_KEY)
        .selectExpr(
            *_PLAYER_MATCH_KEY,
            "file_id",
            "team_id",
            f"array{ROLES}[role_no] AS role",
            "formation",
            "position",
            f"{minutes('CASE role_no WHEN 0 THEN off_ms WHEN 1 THEN played_ms END')} AS lineup_minutes",
            f"{minutes('if(n_events > 0, played_ms, 0)')} AS inferred_minutes",
        )
    )
