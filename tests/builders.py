"""Builders for small test inputs. All names and values are synthetic."""

import json
from datetime import datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerpitch.sources import schemas

KICK_OFF = datetime(2023, 8, 19, 18)


@cache
def _to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_arrow_table(rows, ddl: str) -> pa.Table:
    schema = _to_arrow_schema(ddl)
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_df(spark: SparkSession, rows, ddl: str) -> DataFrame:
    """Create a DataFrame from dicts or tuples, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, ddl))


def add_file(folder: Path, name: str, rows) -> None:
    """Append a Parquet file to the input table ``name``."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, getattr(schemas, name.upper())),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def clock(minutes: float) -> str:
    ms = round(minutes * 60_000)
    return f"{ms // 3_600_000:02d}:{ms // 60_000 % 60:02d}:{ms // 1000 % 60:02d}.{ms % 1000:03d}"


def make_event(
    kind: str = "Pass",
    player_id: int | None = None,
    at: float = 1,
    period: int = 1,
    **columns,
) -> dict:
    player_fields = (
        {"player": f"Player {player_id}", "position": "Center Forward"}
        if player_id
        else {}
    )
    return {
        "type": kind,
        "player_id": player_id,
        "period": period,
        "timestamp": clock(at),
        **player_fields,
        **columns,
    }


def make_half_ends(
    first_half_minutes: float = 45, second_half_minutes: float = 45
) -> list[dict]:
    return [
        make_event("Half End", at=first_half_minutes),
        make_event("Half End", at=second_half_minutes, period=2),
    ]


def make_match(match_id: int, events: list[dict], **columns) -> list[dict]:
    """Build the event rows for one match, assigning ``event_seq`` in the given order."""
    defaults = {
        "competition_id": 1,
        "season_id": 1,
        "team": "Home",
        "team_id": 1,
        "minute": 0,
        "second": 0,
        "possession": 1,
    }
    return [
        {
            **defaults,
            "match_id": match_id,
            "event_seq": seq,
            "event_id": f"e{seq}",
            "received_at": KICK_OFF,
            **columns,
            **row,
        }
        for seq, row in enumerate(events, 1)
    ]


def make_events_df(spark: SparkSession, *matches: list[dict]) -> DataFrame:
    return make_df(
        spark, [row for rows in matches for row in rows], schemas.MATCH_EVENTS
    )


def make_fixture(match_id: int, competition_id: int = 1, **columns) -> dict:
    return {
        "match_id": match_id,
        "competition_id": competition_id,
        "season_id": 1,
        "league": f"Lígue {competition_id}",
        "season": "2023/24",
        "stage": "Regular Season",
        "match_week": 1,
        "kick_off": KICK_OFF,
        "home_team_id": 1,
        "home_team": "Home",
        "away_team_id": 2,
        "away_team": "Away",
        "home_score": 0,
        "away_score": 0,
        **columns,
    }


def make_delivery(
    file_id: int,
    match_id: int,
    content: list[dict] | str | None,
    offset_hours: int | None = None,
) -> dict:
    """Build a ``match_files`` row from events or a raw body. Fetch order follows id unless ``offset_hours`` is set."""
    if isinstance(content, list):
        raw_events = [
            {
                key: value
                for key, value in row.items()
                if key not in schemas.STAMPED_COLUMNS
            }
            for row in make_match(0, content)
        ]
        content = json.dumps(raw_events)
    fetched_at = KICK_OFF + timedelta(
        hours=file_id if offset_hours is None else offset_hours
    )
    return {
        "file_id": file_id,
        "match_id": match_id,
        "fetched_at": fetched_at,
        "body": content,
    }


def collect_as_dict(df: DataFrame, key: str, *values: str) -> dict:
    """Collect a DataFrame into a dict that maps a unique key to one value column, or to a tuple of several."""
    rows = df.selectExpr(key, *values).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(values) == 1 else tuple(row[1:]) for row in rows}


class Stop(Exception):
    """Raised to simulate a job being killed."""


def inject_failure(
    monkeypatch, target, name: str, predicate=lambda *args: True, call: int = 1
) -> None:
    """Patch a function to raise :class:`Stop` on the ``call``-th call whose positional args satisfy ``predicate``."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if predicate(*args) and next(call_counter) == call:
            raise Stop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
