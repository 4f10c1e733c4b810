"""Data quality checks for the input tables: profiling, completeness and row-level validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerpitch import metrics
from peerpitch.functions import pitch
from peerpitch.functions.clock import is_valid_clock
from peerpitch.functions.numbers import nan_to_null
from peerpitch.functions.sql import aliased_columns, literal, literal_list, quoted
from peerpitch.keys import EVENT_KEYS, LEAGUE_SEASON_KEYS, SCOPE_KEYS
from peerpitch.operators.events import deduplicate_events, count_events_per_match
from peerpitch.operators.groups import over_clause
from peerpitch.operators.teams import IS_PLAYED
from peerpitch.sources.deliveries import delivered_values
from peerpitch.sources.schemas import REQUIRED_PROVIDER_COLUMNS
from peerpitch.staging import lookup, materialize_with_metrics

# Columns of the expected-goals provider's table that downstream analyses require.
WANTED_XG_COLUMNS = (
    "xg",
    "np_xg",
    "xa",
    "shots",
    "key_passes",
    "xg_chain",
    "xg_buildup",
    "goals",
    "np_goals",
    "assists",
    "minutes",
    "position",
)

# Event types that contribute to minutes or metrics and therefore require a player_id.
PLAYER_ACTIONS = (
    "Pass",
    "Carry",
    "Shot",
    "Dribble",
    "Duel",
    "Interception",
    "Block",
    "Substitution",
)

# Predicates for data errors that would silently distort minutes or metrics, keyed by reason.
EVENT_FAULTS = {
    "repeated": "n_copies > 1",
    "bad_clock": f"NOT {is_valid_clock('timestamp')}",
    "no_player": f"player_id IS NULL AND type IN ({literal_list(PLAYER_ACTIONS)})",
    "no_replacement": "type = 'Substitution' AND substitution_replacement_id IS NULL",
    "bad_xg": f"{metrics.SHOT} AND (shot_xg >= 0 AND shot_xg <= 1) IS NOT TRUE",
    "bad_point": f"""type IN ('Pass', 'Carry', 'Shot') AND NOT {pitch.is_on_pitch("location")}
        OR type = 'Pass' AND NOT {pitch.is_on_pitch("pass_end_location")}
        OR type = 'Carry' AND NOT {pitch.is_on_pitch("carry_end_location")}""",
}


def build_column_report(
    table: DataFrame, expected_columns: Sequence[str] = ()
) -> DataFrame:
    """List a table's columns and types, followed by any missing ``expected_columns``. Only the schema is read."""
    dtypes = dict(table.dtypes)
    rows = (
        f"({literal(name)}, {literal(dtypes[name]) if name in dtypes else 'NULL'}, {name in dtypes}, {name in expected_columns})"
        for name in dict.fromkeys([*dtypes, *expected_columns])
    )
    query = f"SELECT * FROM VALUES {', '.join(rows)} AS listing(column_name, data_type, present, wanted)"
    return table.sparkSession.sql(query).coalesce(1)


def value_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct value, including null, for each of ``columns`` in a single pass."""
    stack_args = ", ".join(
        f"{literal(name)}, string({quoted(name)})" for name in columns
    )
    return (
        table.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, value)")
        .groupBy("column_name", "value")
        .agg(*aliased_columns(n_rows="count(1)"))
    )


def summarize_event_types(events: DataFrame) -> DataFrame:
    """Count events per scope and exact event type, with the first event of each as an example.

    Only numeric values are aggregated, which avoids a sort. The few example rows are joined back afterwards.
    """
    example_struct = f"""struct(event_id AS example_event_id, player AS example_player,
        {nan_to_null(pitch.x_coord("location"))} AS example_x, {nan_to_null(pitch.y_coord("location"))} AS example_y,
        {nan_to_null("shot_xg")} AS example_xg)"""
    type_counts = lookup(
        events.groupBy("match_id", *SCOPE_KEYS, "type")
        .agg(*aliased_columns(n_events="count(1)", first_seq="min(event_seq)"))
        .groupBy(*SCOPE_KEYS, "type")
        .agg(
            *aliased_columns(
                n_events="sum(n_events)",
                n_matches="count(1)",
                event_seq="min_by(first_seq, match_id)",
                match_id="min(match_id)",
            )
        )
        .selectExpr(
            "*",
            f"row_number() {over_clause(SCOPE_KEYS, ['n_events DESC', 'type'])} AS type_rank",
        )
    )
    with_examples = events.selectExpr(*EVENT_KEYS, f"{example_struct} AS example").join(
        type_counts, EVENT_KEYS
    )
    return with_examples.selectExpr(
        *SCOPE_KEYS, "type", "n_events", "n_matches", "type_rank", "example.*"
    ).distinct()


def select_example_events(events: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` events of each exact type with all columns, numbered by ``example_no``.

    Examples are selected by key first, so the remaining columns are read only for the match range that contains them.
    """
    ranked_keys = events.selectExpr(
        *EVENT_KEYS, f"dense_rank() {over_clause(['type'], EVENT_KEYS)} AS example_no"
    )
    example_keys, observed_metrics = materialize_with_metrics(
        ranked_keys.filter(f"example_no <= {int(n)}").distinct(),
        last_match="coalesce(max(match_id), 0)",
    )
    return (
        events.filter(f"match_id <= {observed_metrics['last_match']}")
        .join(lookup(example_keys), EVENT_KEYS)
        .dropDuplicates(EVENT_KEYS)
        .selectExpr("example_no", *map(quoted, events.columns))
    )


def summarize_xg_positions(xg_players: DataFrame) -> DataFrame:
    """Rows, players and complete rows for each position of each league season, most common position first."""
    column_exprs = {
        name: nan_to_null(name) if data_type == "double" else name
        for name, data_type in xg_players.dtypes
    }
    is_complete = " AND ".join(
        f"{column_exprs.get(name, 'NULL')} IS NOT NULL" for name in WANTED_XG_COLUMNS
    )
    rank_window = over_clause(
        LEAGUE_SEASON_KEYS, ["n_rows DESC", "position NULLS LAST"]
    )
    return (
        xg_players.groupBy(*LEAGUE_SEASON_KEYS, "position")
        .agg(
            *aliased_columns(
                n_rows="count(1)",
                n_players="count(DISTINCT xg_player_id)",
                n_complete=f"count_if({is_complete})",
            )
        )
        .selectExpr(
            *LEAGUE_SEASON_KEYS,
            f"row_number() {rank_window} AS position_rank",
            "* EXCEPT (league, season)",
        )
    )


def list_delivered_columns(files: DataFrame) -> DataFrame:
    """List every key populated in a readable match file. A key is marked ``dropped`` if any of its values is nested."""
    return (
        delivered_values(files)
        .filter("column_name IS NOT NULL")
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                n_files="count(DISTINCT file_id)",
                n_values="count(1)",
                n_nested="count_if(is_nested)",
            )
        )
        .selectExpr("*", "n_nested > 0 AS dropped")
    )


def find_unpopulated_columns(validated_deliveries: DataFrame) -> DataFrame:
    """For each scope, list the required columns that are not populated in any of its readable files."""
    required_cols = sorted(REQUIRED_PROVIDER_COLUMNS)
    missing_exprs = ", ".join(
        f"if(bool_or(array_contains(filled_keys, '{name}')), NULL, '{name}')"
        for name in required_cols
    )
    return (
        validated_deliveries.filter("fault IS NULL")
        .groupBy(*SCOPE_KEYS)
        .agg(
            *aliased_columns(
                n_files="count(1)",
                missing_columns=f"array_compact(array({missing_exprs}))",
            )
        )
        .selectExpr("*", "size(missing_columns) = 0 AS is_complete")
    )


def build_match_catalog(
    match_list: DataFrame, events: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each listed match with its cached event and delivered file counts, to preview an ingest without parsing."""
    file_stats = files.groupBy("match_id").agg(
        *aliased_columns(n_files="count(1)", last_fetched_at="max(fetched_at)")
    )
    return (
        match_list.selectExpr(
            "match_id",
            *SCOPE_KEYS,
            *LEAGUE_SEASON_KEYS,
            "match_week",
            "kick_off",
            f"{IS_PLAYED} AS played",
        )
        .join(
            events.groupBy("match_id").agg(*aliased_columns(n_events="count(1)")),
            "match_id",
            "left",
        )
        .join(file_stats, "match_id", "left")
        .fillna(0, ["n_events", "n_files"])
    )


def compute_season_coverage(match_list: DataFrame, events: DataFrame) -> DataFrame:
    """Compare the match list with the cache, counting listed, played, cached, missing and unlisted matches per scope."""
    listed_matches = match_list.selectExpr(
        "match_id", *SCOPE_KEYS, *LEAGUE_SEASON_KEYS, f"{IS_PLAYED} AS played"
    )
    match_counts = (
        listed_matches.join(
            count_events_per_match(events), ["match_id", *SCOPE_KEYS], "full"
        )
        .groupBy(*SCOPE_KEYS)
        .agg(
            *aliased_columns(
                league="max(league)",
                season="max(season)",
                n_listed="count(played)",
                n_played="count_if(played)",
                n_cached="count(n_events)",
                n_missing="count_if(played AND n_events IS NULL)",
                n_unlisted="count_if(played IS NULL)",
                n_events="coalesce(sum(n_events), 0)",
            )
        )
    )
    player_counts = events.groupBy(*SCOPE_KEYS).agg(
        *aliased_columns(n_players="count(DISTINCT player_id)")
    )
    return match_counts.join(player_counts, SCOPE_KEYS, "left").fillna(0, ["n_players"])


def find_invalid_events(events: DataFrame) -> DataFrame:
    """Return deduplicated invalid events with all columns, plus ``n_copies`` and the failure ``reasons``.

    Duplicates are counted using only the event key. As long as the duplicate keys are small enough to broadcast,
    full rows of valid events are never shuffled.
    """
    duplicate_keys = (
        events.groupBy(*EVENT_KEYS)
        .agg(*aliased_columns(n_copies="count(1)"))
        .filter(EVENT_FAULTS["repeated"])
    )
    reason_exprs = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in EVENT_FAULTS.items()
    )
    return (
        events.join(lookup(duplicate_keys), EVENT_KEYS, "left")
        .filter(" OR ".join(f"({condition})" for condition in EVENT_FAULTS.values()))
        .dropDuplicates(EVENT_KEYS)
        .selectExpr(
            "* EXCEPT (n_copies)",
            "coalesce(n_copies, 1) AS n_copies",
            f"array_compact(array({reason_exprs})) AS reasons",
        )
    )


def reconcile_scores(match_list: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each cached match's listed score with its goal events, including own goals and excluding shoot-outs."""
    is_goal = f"{metrics.BEFORE_SHOOTOUT} AND ({metrics.SHOT} AND {metrics.GOAL} OR type = 'Own Goal For')"
    goals = (
        deduplicate_events(events.filter(is_goal), "team_id")
        .groupBy("match_id", "team_id")
        .agg(*aliased_columns(goals="count(1)"))
    )
    return (
        match_list.join(events.select("match_id").distinct(), "match_id", "left_semi")
        .join(goals, "match_id", "left")
        .groupBy("match_id", "home_score", "away_score")
        .agg(
            *aliased_columns(
                **{
                    f"{side}_goals": f"sum(if(team_id = {side}_team_id, goals, 0))"
                    for side in ("home", "away")
                }
            )
        )
        .selectExpr(
            "*",
            """CASE WHEN home_score IS NULL OR away_score IS NULL THEN 'no_score'
                WHEN home_score = home_goals AND away_score = away_goals THEN 'ok' ELSE 'differs' END AS status""",
        )
    )
