"""Match player names on a club's stat sheet to the expected-goals provider's rows.

Two names match if their normalized keys are equal (preferred), or if one is a short form of the other: its leading
words, its initial and last word, or any single-character deletion. A name has about twenty such forms, so the few names
in a squad are compared pairwise. Teams, and sheets with too many pairs for that, use an equi-join on the forms.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerpitch import settings
from peerpitch.functions import text
from peerpitch.functions.sql import aliased_columns
from peerpitch.keys import CLUB_SEASON_KEYS, LEAGUE_SEASON_KEYS
from peerpitch.operators.groups import Groups, top_n_per_group, over_clause
from peerpitch.staging import lookup

SPELL = [*CLUB_SEASON_KEYS, "xg_player_id"]
SHEET = [*LEAGUE_SEASON_KEYS, "sheet_team"]
SHEET_PLAYER = [*SHEET, "sheet_player"]

_SHORT_FORMS = """array_distinct(concat(
    transform(slice(words, 2, size(words)), (word, i) -> array_join(slice(words, 1, i + 1), ' ')),
    if(size(words) > 1, array(left(key, 1) || '. ' || element_at(words, -1)), array()),
    transform(sequence(1, length(key)), i -> left(key, i - 1) || substr(key, i + 1))))"""


def _forms(rows: DataFrame, name: str, side: str, other_side: str) -> DataFrame:
    """Explode each name into its candidate join keys (``form``), tagged with the side that is ``shortened``."""
    full_forms = f"array(struct(key AS form, 'neither' AS shortened), struct(key AS form, '{other_side}' AS shortened))"
    short_forms = f"transform({_SHORT_FORMS}, form -> struct(form AS form, '{side}' AS shortened))"
    return (
        rows.withColumn("key", text.name_key(name))
        .selectExpr("*", "split(key, ' ') AS words")
        .selectExpr(
            *rows.columns,
            f"inline(if(key <> '', concat({full_forms}, {short_forms}), NULL))",
        )
    )


def _join_on_name_forms(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    join_keys: Sequence[str],
) -> DataFrame:
    """Join rows with equal ``join_keys`` and matching names, flagging exact matches with ``is_equal``."""
    exploded = _forms(left, left_col, "left", "right"), _forms(
        right, right_col, "right", "left"
    )
    # Force a sort-merge join: Spark estimates sizes before the explode and would broadcast far more than it expects.
    joined = exploded[0].join(
        exploded[1].hint("merge"), [*join_keys, "form", "shortened"]
    )
    return joined.selectExpr(
        "* EXCEPT (form, shortened)", "shortened = 'neither' AS is_equal"
    ).distinct()


def _is_equal_or_short_form(candidate: str, key: str) -> str:
    """Return a SQL predicate that checks whether ``candidate`` equals ``key`` or is one of its short forms."""
    initial_form = f"left({key}, 1) || '. ' || substring_index({key}, ' ', -1)"
    return f"""{candidate} <> '' AND ({candidate} = {key} OR startswith({key}, {candidate} || ' ')
        OR contains({candidate}, '. ') AND contains({key}, ' ') AND {candidate} = {initial_form}
        OR length({candidate}) = length({key}) - 1 AND levenshtein({candidate}, {key}, 1) = 1)"""


def _match_clubs(spells: DataFrame, sheet_players: DataFrame) -> DataFrame:
    """Match teams to sheets by name. ``is_large`` flags sheets with too many spell-name pairs for one task."""
    teams = spells.groupBy(*CLUB_SEASON_KEYS).agg(*aliased_columns(n_spells="count(1)"))
    sheets = sheet_players.groupBy(*SHEET).agg(*aliased_columns(n_names="count(1)"))
    is_large = f"sum(n_spells * n_names) {over_clause(SHEET)} > {settings.GROUP_ROWS.of(spells.sparkSession)}"
    clubs = _join_on_name_forms(teams, "team", sheets, "sheet_team", LEAGUE_SEASON_KEYS)
    return clubs.selectExpr(*CLUB_SEASON_KEYS, "sheet_team", f"{is_large} AS is_large")


def _match_names_on_small_sheets(
    seeking: DataFrame, sheet_players: DataFrame
) -> Groups:
    """Match names pairwise, grouped by sheet player. Rows shuffle once, and one task compares all of a sheet's pairs."""
    candidates = (
        seeking.withColumn("key", text.name_key("player"))
        .join(
            sheet_players.withColumn("sheet_key", text.name_key("sheet_player")), SHEET
        )
        .filter(
            f"{_is_equal_or_short_form('key', 'sheet_key')} OR {_is_equal_or_short_form('sheet_key', 'key')}"
        )
        .selectExpr("* EXCEPT (key, sheet_key)", "key = sheet_key AS is_equal")
    )
    deduplicated = top_n_per_group(
        candidates,
        [*SHEET_PLAYER, "team", "xg_player_id", "player"],
        ["is_equal"],
        1,
        "copy_no",
    )
    return Groups(deduplicated.drop("copy_no"), SHEET_PLAYER, oversized=False)


def _match_names_on_large_sheets(
    seeking: DataFrame, sheet_players: DataFrame
) -> Groups:
    """Match names by form, grouped by sheet player. This spreads a sheet over all tasks and scales with its row count."""
    candidates = _join_on_name_forms(
        seeking.distinct(),
        "player",
        sheet_players.select(*SHEET_PLAYER),
        "sheet_player",
        SHEET,
    )
    return Groups.measure(candidates.join(sheet_players, SHEET_PLAYER), SHEET_PLAYER)


def _flag_unique_best_match(candidates: Groups, name: str) -> DataFrame:
    """Add a boolean column ``name`` that marks the unique best match in each group."""
    return candidates.totals(n_fits="1", n_equal="int(is_equal)").selectExpr(
        *candidates.rows.columns, f"if(is_equal, n_equal, n_fits) = 1 AS {name}"
    )


def match_spells_to_sheets(spells: DataFrame, sheet_players: DataFrame) -> DataFrame:
    """Match spells to names on their team's sheet, keeping pairs where each is the other's unique best match.

    ``spells`` may contain duplicates. ``sheet_players`` has one row per sheet and name; its other columns are kept.
    """
    clubs = lookup(_match_clubs(spells, sheet_players))
    small_clubs, large_clubs = (
        clubs.filter(condition).drop("is_large")
        for condition in ("NOT is_large", "is_large")
    )
    spell_names = spells.select(*SPELL, "player")
    small = _match_names_on_small_sheets(
        spell_names.join(small_clubs, CLUB_SEASON_KEYS),
        sheet_players.join(large_clubs, SHEET, "left_anti"),
    )
    large = _match_names_on_large_sheets(
        spell_names.join(large_clubs, CLUB_SEASON_KEYS),
        sheet_players.join(large_clubs, SHEET, "left_semi"),
    )
    candidates = _flag_unique_best_match(small, "best_for_name").unionByName(
        _flag_unique_best_match(large, "best_for_name")
    )
    # Group size is bounded: a spell has at most one candidate per name on its team's sheets.
    flagged = _flag_unique_best_match(
        Groups(candidates, SPELL, oversized=False), "best_for_spell"
    )
    return flagged.filter("best_for_name AND best_for_spell").select(
        "team", "xg_player_id", *sheet_players.columns
    )
