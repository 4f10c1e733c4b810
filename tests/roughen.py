"""Perturb the sample tables with nulls, misplaced values, a heavily duplicated event, 64-bit IDs and name clashes."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_NON_NULL_COLUMNS = {
    "match_events": "competition_id event_id event_seq match_id minute period possession received_at season_id second "
    "team team_id timestamp type",
    "match_list": "away_team away_team_id competition_id home_team home_team_id kick_off league match_id match_week "
    "season season_id stage",
    "xg_players": "league player season team xg_player_id",
    "search_requests": "league request_id requested_at season",
}
# Columns occasionally overwritten with another row's value, producing rows that a valid feed would never contain.
_MISPLACED_COLUMNS = {
    "match_events": "type period timestamp possession team_id player_id position location pass_end_location "
    "carry_end_location pass_outcome pass_recipient_id pass_goal_assist shot_outcome shot_type shot_xg "
    "substitution_replacement_id bad_behaviour_card received_at",
    "match_list": "home_team_id kick_off match_week stage",
    "xg_players": "player position",
}
_LARGE_ID_COLUMNS = (
    "match_id",
    "file_id",
    "sheet_id",
    "request_id",
    "xg_player_id",
    "competition_id",
)
_ID_OFFSET = 5 * 2**59

# Synthetic names whose slugs collide with each other or with the manifest's slug.
_COLLIDING_NAMES = (
    "Tavé",
    "Tave",
    "Tave 2",
    "TAVE",
    "Tave 2 2",
    "Índex",
    "Index 2",
    "Tave 3",
    "Таве",
    "Tave_2",
)


def _misplace_values(rows: list[dict], column: str, rng: random.Random) -> None:
    non_null_values = [
        (index, row[column])
        for index, row in enumerate(rows)
        if row[column] is not None
    ]
    for index, value in rng.choices(non_null_values, k=max(20, len(rows) // 200)):
        rows[(index + rng.randint(-9, 9)) % len(rows)][column] = value


def _perturb_rows(name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    if name == "match_events":
        rows = list({(row["match_id"], row["event_seq"]): row for row in rows}.values())
    if name == "xg_players":
        rows = list({tuple(row.values())[:4]: row for row in rows}.values())
    for column in _MISPLACED_COLUMNS.get(name, "").split():
        _misplace_values(rows, column, rng)
    for row in rows:
        for column in row:
            if column in _LARGE_ID_COLUMNS:
                row[column] += _ID_OFFSET
            elif (
                name in _NON_NULL_COLUMNS
                and column not in _NON_NULL_COLUMNS[name].split()
                and rng.random() < 0.03
            ):
                row[column] = None
        if (
            name == "match_events"
            and row["player"]
            and row["player_id"]
            and row["player_id"] % 3
        ):
            row["player"] = _COLLIDING_NAMES[
                row["player_id"] * 7 % len(_COLLIDING_NAMES)
            ]
    if name in ("match_events", "xg_players"):
        rows += rng.sample(rows, len(rows) // 30)
    if name == "match_events":
        goal = next(
            row
            for row in rows
            if row["shot_outcome"] == "Goal"
            and row["player_id"]
            and row["shot_key_pass_id"]
        )
        rows += [goal] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def write_perturbed_tables(
    source_dir: Path, target_dir: Path, table_names: list[str]
) -> None:
    """Write each perturbed table as a directory of two Parquet files, mimicking the layout of a larger table."""
    rng = random.Random(11)
    for name in table_names:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = _perturb_rows(name, table.to_pylist(), rng)
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], table.schema),
                target_dir / f"{name}.parquet" / f"{part}.parquet",
            )
