"""Expected-goals (xG) analyses. Duplicate rows are counted once, and a null ``shot_xg`` is treated as 0."""

from math import ceil

from pyspark.sql import DataFrame

from peerpitch import metrics, settings
from peerpitch.functions import pitch
from peerpitch.functions.clock import minutes, ms_to_seconds
from peerpitch.functions.sql import aliased_columns, literal_list, sum_exprs
from peerpitch.keys import EVENT_KEYS, PLAYER_SEASON_KEYS, SCOPE_KEYS, TEAM_SEASON_KEYS
from peerpitch.operators import playtime
from peerpitch.operators.events import deduplicate_events
from peerpitch.operators.groups import Groups, over_clause
from peerpitch.operators.teams import filter_matches_with_events, unpivot_match_sides
from peerpitch.staging import lookup_with_row_count, materialize_with_metrics

# Event types that count as involvement in an attack.
ATTACKING_ACTIONS = ("Pass", "Carry", "Dribble", "Shot")

_SIDE = ["match_id", "team_id"]
_ATTACK = [*_SIDE, "possession"]
_OUTCOME = [f"{metrics.XG} AS xg", f"{metrics.GOAL} AS is_goal"]


def _get_timed_shots(events: DataFrame, condition: str) -> DataFrame:
    shots = deduplicate_events(
        events.filter(condition),
        "team_id",
        "player_id",
        "period",
        "timestamp",
        *_OUTCOME,
    )
    return playtime.with_match_clock(shots, playtime.compute_period_lengths(events))


def _with_running_score(rows: DataFrame, order_by: list[str]) -> DataFrame:
    """Add running totals of goals and xG, both for the match and for the row's team."""
    matches = Groups.measure(rows, ["match_id"])
    with_match_totals = matches.running(
        order_by, match_xg="xg", match_goals="int(is_goal)"
    )
    return matches.refine(with_match_totals, "team_id").running(
        order_by, team_xg="xg", team_goals="int(is_goal)"
    )


def build_xg_timeline(events: DataFrame) -> DataFrame:
    """Return every shot, excluding shoot-outs, with both teams' running goals and xG."""
    shots = _get_timed_shots(events, metrics.MATCH_SHOT).selectExpr(
        *EVENT_KEYS,
        "team_id",
        "player_id",
        "period",
        f"{ms_to_seconds('elapsed_ms')} AS elapsed_seconds",
        "xg",
        "is_goal",
    )
    return _with_running_score(shots, ["event_seq"]).selectExpr(
        *EVENT_KEYS,
        "team_id",
        "player_id",
        "period",
        "elapsed_seconds",
        "double(xg) AS xg",
        "is_goal",
        "double(team_xg) AS team_xg",
        "double(match_xg - team_xg) AS opponent_xg",
        "team_goals",
        "match_goals - team_goals AS opponent_goals",
    )


def compute_on_pitch_impact(events: DataFrame) -> DataFrame:
    """Compute goals and xG for and against each player's team while they were on the pitch in normal time.

    To avoid joining shots to players, entries and exits are unioned into the match's shot timeline. A player's total
    is the running total at exit minus that at entry. Shots sort before entries and exits with the same timestamp.
    """
    shots = _get_timed_shots(events, f"{metrics.SHOT} AND period IN (1, 2)").filter(
        "elapsed_ms IS NOT NULL"
    )
    entries_and_exits = (
        playtime.compute_appearances(events)
        .filter("played_ms IS NOT NULL")
        .selectExpr(
            "*", "stack(2, on_ms, -1, on_ms + played_ms, 1) AS (elapsed_ms, direction)"
        )
    )
    common_cols = ["match_id", "team_id", "elapsed_ms"]
    timeline = shots.selectExpr(
        *common_cols, "event_seq AS subject", "xg", "is_goal"
    ).unionByName(
        entries_and_exits.selectExpr(
            *common_cols,
            "player_id AS subject",
            "0 AS xg",
            "false AS is_goal",
            *SCOPE_KEYS,
            "direction",
        ),
        allowMissingColumns=True,
    )
    return (
        _with_running_score(timeline, ["elapsed_ms", "direction", "subject"])
        .filter("direction IS NOT NULL")
        .groupBy(*SCOPE_KEYS, *aliased_columns(player_id="subject"))
        .agg(
            *aliased_columns(
                minutes=minutes("sum(direction * elapsed_ms)"),
                goals_for="sum(direction * team_goals)",
                goals_against="sum(direction * (match_goals - team_goals))",
                xg_for="double(sum(if(direction > 0, team_xg, -team_xg)))",
                xg_against="double(sum(if(direction > 0, match_xg - team_xg, team_xg - match_xg)))",
            )
        )
    )


def build_shot_map(events: DataFrame, cell_yards: int = 5) -> DataFrame:
    """Aggregate each team's non-penalty shots, goals and xG by pitch cell, with the cell's share of the team's shots."""
    cells = (
        deduplicate_events(
            events.filter(
                f"{metrics.NON_PENALTY_SHOT} AND {pitch.is_on_pitch('location')}"
            ),
            *TEAM_SEASON_KEYS,
            f"{pitch.cell_x('location', cell_yards)} AS cell_x",
            f"{pitch.cell_y('location', cell_yards)} AS cell_y",
            *_OUTCOME,
        )
        .groupBy(*TEAM_SEASON_KEYS, "cell_x", "cell_y")
        .agg(
            *aliased_columns(
                shots="count(1)", goals="count_if(is_goal)", npxg="double(sum(xg))"
            )
        )
    )
    return cells.selectExpr(
        "*", f"shots / sum(shots) {over_clause(TEAM_SEASON_KEYS)} AS shot_share"
    )


def compute_rolling_form(
    match_list: DataFrame, events: DataFrame, n_matches: int = 5
) -> DataFrame:
    """Compute each team's xG per match with event data, and rolling averages over its last ``n_matches`` in the scope."""
    team_xg = (
        deduplicate_events(
            events.filter(metrics.MATCH_SHOT), "team_id", f"{metrics.XG} AS xg"
        )
        .groupBy("match_id", "team_id")
        .agg(*aliased_columns(xg="double(sum(xg))"))
    )
    matches = (
        filter_matches_with_events(match_list, events)
        .join(team_xg, "match_id", "left")
        .groupBy(
            "match_id",
            *SCOPE_KEYS,
            "kick_off",
            "home_team_id",
            "away_team_id",
            "home_score",
            "away_score",
        )
        .agg(
            *aliased_columns(
                **{
                    f"{side}_xg": f"sum(if(team_id = {side}_team_id, xg, 0))"
                    for side in ("home", "away")
                }
            )
        )
    )
    team_matches = unpivot_match_sides(matches).selectExpr(
        "match_id",
        "side",
        *TEAM_SEASON_KEYS,
        "kick_off",
        "goals_for",
        "if(side = 'home', home_xg, away_xg) AS xg_for",
        "if(side = 'home', away_xg, home_xg) AS xg_against",
    )
    avg_exprs = {
        f"form_{name}": f"avg({name})" for name in ("xg_for", "xg_against", "goals_for")
    }
    teams = Groups.measure(team_matches, TEAM_SEASON_KEYS)
    return teams.trailing(
        ["kick_off", "match_id", "side"], n_matches, n_form="count(1)", **avg_exprs
    )


def _attacks_joined(actions: DataFrame) -> DataFrame:
    """Return one row per attack and player, with the attack's npxG (``worth``) and the player's ``finishes`` flag.

    All windows share one sort, which puts a player's shots and key passes first and makes duplicate shots adjacent.
    """
    player_window = over_clause(
        [*_ATTACK, *PLAYER_SEASON_KEYS], ["finishes DESC", "shot_seq", "npxg"]
    )
    is_duplicate = f"shot_seq <=> lag(shot_seq) {player_window} AND npxg = lag(npxg) {player_window}"
    return (
        actions.selectExpr(
            "*",
            f"row_number() {player_window} AS action_no",
            f"{is_duplicate} AS is_copy",
        )
        .selectExpr(
            "*",
            f"coalesce(sum(if(is_copy, NULL, npxg)) {over_clause(_ATTACK)}, 0) AS worth",
        )
        .filter("action_no = 1 AND player_id IS NOT NULL")
    )


def _join_attacks_by_match(actions: DataFrame) -> DataFrame:
    """Run :func:`_attacks_joined` after one shuffle that puts all of a player's attacks in a match in one partition.

    To handle skew, matches too large for one task are instead deduplicated first and then partitioned by attack.
    """
    spark = actions.sparkSession
    is_large = f"count > {settings.GROUP_ROWS.of(spark)}"
    match_sizes, stats = materialize_with_metrics(
        actions.groupBy("match_id").count(),
        n_actions="coalesce(sum(count), 0)",
        n_large=f"count_if({is_large})",
    )
    # Size partitions by row count: Spark would use compressed bytes, and these rows compress very well.
    n_partitions = max(
        ceil(stats["n_actions"] / settings.RANGE_ROWS.of(spark)),
        spark.sparkContext.defaultParallelism,
    )
    if not stats["n_large"]:
        return _attacks_joined(actions.repartition(n_partitions, *_SIDE))
    large_matches = lookup_with_row_count(
        match_sizes.filter(is_large).selectExpr("match_id AS large_id"),
        stats["n_large"],
    )
    join_condition = actions["match_id"].eqNullSafe(large_matches["large_id"])
    regular, oversized = (
        actions.join(large_matches, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return _attacks_joined(regular.repartition(n_partitions, *_SIDE)).unionByName(
        _attacks_joined(oversized.distinct())
    )


def xg_chain(events: DataFrame) -> DataFrame:
    """Credit each player with the non-penalty xG of the attacks they were involved in.

    An attack is one team's actions in one possession. ``xg_buildup`` excludes attacks in which the player
    shot or played the key pass.
    """
    actions = events.filter(f"type IN ({literal_list(ATTACKING_ACTIONS)})").selectExpr(
        *SCOPE_KEYS,
        *_ATTACK,
        "player_id",
        f"{metrics.SHOT} OR {metrics.KEY_PASS} AS finishes",
        f"if({metrics.SHOT}, event_seq, NULL) AS shot_seq",
        f"{metrics.TOTALS['npxg']} AS npxg",
    )
    return (
        _join_attacks_by_match(actions)
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(
            *aliased_columns(
                n_attacks="count(1)",
                xg_chain="double(sum(worth))",
                xg_buildup="double(sum(if(finishes, 0, worth)))",
            )
        )
    )
