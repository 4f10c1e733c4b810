"""Schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from peerpitch.errors import MissingColumnsError
from peerpitch.functions.sql import literal, quoted

EVENT_TYPES = {
    "event_id": "string",
    "match_id": "bigint",
    "competition_id": "bigint",
    "season_id": "bigint",
    "event_seq": "bigint",
    "period": "int",
    "timestamp": "string",
    "minute": "int",
    "second": "int",
    "type": "string",
    "possession": "int",
    "team": "string",
    "team_id": "bigint",
    "player": "string",
    "player_id": "bigint",
    "position": "string",
    "location": "array<double>",
    "under_pressure": "boolean",
    "related_events": "array<string>",
    "pass_end_location": "array<double>",
    "pass_outcome": "string",
    "pass_height": "string",
    "pass_recipient_id": "bigint",
    "pass_shot_assist": "boolean",
    "pass_goal_assist": "boolean",
    "carry_end_location": "array<double>",
    "dribble_outcome": "string",
    "shot_outcome": "string",
    "shot_type": "string",
    "shot_xg": "double",
    "shot_body_part": "string",
    "shot_key_pass_id": "string",
    "duel_type": "string",
    "duel_outcome": "string",
    "interception_outcome": "string",
    "substitution_replacement": "string",
    "substitution_replacement_id": "bigint",
    "foul_committed_card": "string",
    "bad_behaviour_card": "string",
    "received_at": "timestamp_ntz",
}

# Any additional flat provider fields are stored in a single VARIANT object, such as {"duration":1.5}.
EXTRAS = "extras"
STORED_COLUMNS = (*EVENT_TYPES, EXTRAS)

# Event columns added during ingestion; all others come from the provider's file.
STAMPED_COLUMNS = ("match_id", "competition_id", "season_id", "received_at")

# Provider columns required to compute a season's metrics.
REQUIRED_PROVIDER_COLUMNS = (
    "type",
    "player",
    "player_id",
    "team",
    "team_id",
    "position",
    "period",
    "minute",
    "second",
    "timestamp",
    "shot_outcome",
    "shot_type",
    "shot_xg",
    "pass_outcome",
    "pass_goal_assist",
    "pass_shot_assist",
    "duel_type",
    "duel_outcome",
    "interception_outcome",
    "substitution_replacement",
    "substitution_replacement_id",
    "foul_committed_card",
    "bad_behaviour_card",
    "location",
    "pass_end_location",
    "carry_end_location",
    "dribble_outcome",
)
REQUIRED_COLUMNS = (
    "match_id",
    "competition_id",
    "season_id",
    "event_seq",
    *REQUIRED_PROVIDER_COLUMNS,
)

# A season may legitimately have no cards or dribbles, but no player can be ranked without these columns.
ESSENTIAL_COLUMNS = ("type", "player_id", "team_id", "period", "timestamp")

MATCH_EVENTS = ", ".join(
    f"{name} {data_type}" for name, data_type in EVENT_TYPES.items()
)
STORED_EVENTS = f"{MATCH_EVENTS}, {EXTRAS} variant"
MATCH_LIST = """match_id bigint, competition_id bigint, season_id bigint, league string, season string, stage string,
    match_week int, kick_off timestamp_ntz, home_team_id bigint, home_team string, away_team_id bigint,
    away_team string, home_score int, away_score int, stadium string"""
MATCH_FILES = "file_id bigint, match_id bigint, fetched_at timestamp_ntz, body string"
AERIAL_DUELS = (
    "match_id bigint, event_seq bigint, winner_team_id bigint, winner_id bigint"
)
PUBLISHED_FILES = "file_path string, body string"
STAT_FILES = """sheet_id bigint, league string, season string, team string, stat_type string,
    fetched_at timestamp_ntz, body string"""
SEARCH_REQUESTS = "request_id bigint, requested_at timestamp_ntz, league string, season string, search_text string"
WATCHLIST = "watch_id bigint, player_text string, team_text string, league_text string"
POSITION_MAP = "position string, position_group string"
METRIC_DEFS = "metric string, metric_order int, label string, category_key string"
CATEGORY_DEFS = "category_key string, category_order int, category string, color string"


def _is_nested(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        data_type = data_type.elementType
    return isinstance(data_type, StructType | MapType)


def get_nested_columns(schema: StructType) -> list[str]:
    """Return the sorted names of columns holding structs, maps or arrays of either. Arrays of scalars count as flat."""
    return sorted(field.name for field in schema if _is_nested(field.dataType))


def conform_events(events: DataFrame) -> DataFrame:
    """Validate that events have the required columns and conform them to the standard flat schema.

    Columns with type drift, such as ids stored as doubles, are cast to the standard type. Missing optional columns
    are filled with nulls, extra flat columns are kept at the end, and nested columns are dropped.
    """
    nested_columns = get_nested_columns(events.schema)
    flat_types = {
        name: data_type
        for name, data_type in events.dtypes
        if name not in nested_columns
    }
    if missing := set(REQUIRED_COLUMNS) - set(flat_types):
        raise MissingColumnsError(missing)
    if not nested_columns and EVENT_TYPES.items() <= flat_types.items():
        return events
    cast_exprs = [
        f"try_cast({name if name in flat_types else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in EVENT_TYPES.items()
    ]
    return events.selectExpr(
        *cast_exprs, *(quoted(name) for name in flat_types if name not in EVENT_TYPES)
    )


def to_extras_expr(map_expr: str) -> str:
    """Return SQL that converts a map of variants to the ``extras`` object, or to null if the map is empty."""
    return f"if(size({map_expr}) > 0, to_variant_object({map_expr}), NULL)"


def to_storage_schema(events: DataFrame) -> DataFrame:
    """Pack the extra columns of conformed events into ``extras``, unless it is already the only extra column."""
    extra_types = {
        name: data_type for name, data_type in events.dtypes if name not in EVENT_TYPES
    }
    if extra_types == {EXTRAS: "variant"}:
        return events.selectExpr(*STORED_COLUMNS)
    fields = ", ".join(f"{literal(name)}, {quoted(name)}" for name in extra_types)
    map_expr = (
        f"CAST(to_variant_object(named_struct({fields})) AS map<string, variant>)"
    )
    extras = to_extras_expr(
        f"map_filter({map_expr}, (key, value) -> value IS NOT NULL AND NOT is_variant_null(value))"
    )
    return events.selectExpr(
        *EVENT_TYPES,
        f"{extras if extra_types else 'CAST(NULL AS variant)'} AS {EXTRAS}",
    )
