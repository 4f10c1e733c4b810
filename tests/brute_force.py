"""Plain-Python reference implementations of the reports that SQL cannot express, run on a ``SampleDataset``."""

import csv
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import count, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from peerpitch.operators.stat_tables import COLUMN_TYPES, WANTED_METRICS
from peerpitch.plans import peers_sql, players_sql
from peerpitch.sources.schemas import EVENT_TYPES, REQUIRED_PROVIDER_COLUMNS
from tests.comparing import connect_duckdb, records

BATCH_TIME = "2024-07-01T00:00:00+00:00"


def get_fields(row: dict, names: str) -> tuple:
    return tuple(row.get(name) for name in names.split())


def group_by(rows, names: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[get_fields(row, names)].append(row)
    return groups


def scope(row: dict) -> tuple:
    return get_fields(row, "competition_id season_id")


def distinct_events(sample) -> list[dict]:
    return [
        duplicates[0]
        for duplicates in group_by(
            sample.table("match_events"), "match_id event_seq"
        ).values()
    ]


def nan_to_none(value):
    return None if value != value else value


# Match files


def elements(file: dict) -> list[dict] | None:
    try:
        parsed = json.loads(file["body"] or "")
    except ValueError:
        return None
    return (
        parsed
        if isinstance(parsed, list)
        and parsed
        and all(isinstance(item, dict) for item in parsed)
        else None
    )


def parse_file_events(file: dict) -> list[dict]:
    def cast_value(name, value):
        return (
            int(value)
            if value is not None and EVENT_TYPES[name].endswith("int")
            else value
        )

    events = [
        {name: cast_value(name, element.get(name)) for name in EVENT_TYPES}
        for element in elements(file) or []
    ]
    return [
        {**event, "match_id": file["match_id"], "received_at": file["fetched_at"]}
        for event in events
    ]


def group_files_by_match(sample) -> dict[tuple, list]:
    return group_by(
        sorted(
            sample.table("match_files"),
            key=lambda file: get_fields(file, "fetched_at file_id"),
        ),
        "match_id",
    )


def match_file_events(sample):
    output_columns = """match_id event_id event_seq period timestamp type team_id player player_id position location
        pass_end_location pass_outcome pass_goal_assist shot_outcome shot_xg substitution_replacement_id"""
    for file in sample.table("match_files"):
        for number, event in enumerate(parse_file_events(file), 1):
            yield file["file_id"], number, *get_fields(event, output_columns)


def is_nested(value) -> bool:
    return isinstance(value[0] if isinstance(value, list) and value else value, dict)


def dropped_columns_ledger(sample):
    occurrences = defaultdict(list)
    for file in sample.table("match_files"):
        for key, value in (
            pair
            for element in elements(file) or []
            for pair in element.items()
            if pair[1] is not None
        ):
            occurrences[key].append((file["file_id"], is_nested(value)))
    for key, values in occurrences.items():
        n_nested = sum(nested for _, nested in values)
        yield key, len({file_id for file_id, _ in values}), len(
            values
        ), n_nested, n_nested > 0


def infer_item_type(items: list) -> str:
    if items and all(isinstance(item, bool) for item in items):
        return "boolean"
    if not items or any(type(item) not in (int, float) for item in items):
        return "string"
    return (
        "bigint"
        if all(item % 1 == 0 and -(2**63) <= item < 2**63 for item in items)
        else "double"
    )


def infer_type_and_items(values: list) -> tuple[str, list]:
    if all(
        isinstance(value, list) and not any(isinstance(x, list | dict) for x in value)
        for value in values
    ):
        items = [item for value in values for item in value if item is not None]
        return f"array<{infer_item_type(items)}>", items
    return infer_item_type(values), values


def typed_event_store(sample):
    raw_events = [
        element
        for file in sample.table("match_files")
        for element in elements(file) or []
    ]
    for key, *_, is_dropped in dropped_columns_ledger(sample):
        values = [
            element[key] for element in raw_events if element.get(key) is not None
        ]
        data_type, items = infer_type_and_items(values)
        min_max = (
            (float(min(items)), float(max(items)))
            if infer_item_type(items) in ("bigint", "double")
            else (None, None)
        )
        if not is_dropped:
            yield key, data_type, len(values), len(items), *min_max


def required_columns_check(sample):
    files = group_files_by_match(sample)
    for key, matches in group_by(
        sample.table("match_list"), "competition_id season_id"
    ).items():
        bodies = [
            body
            for match in matches
            for file in files[match["match_id"],]
            if (body := elements(file))
        ]
        populated = {
            name
            for body in bodies
            for element in body
            for name, value in element.items()
            if value is not None
        }
        if bodies:
            missing = sorted(set(REQUIRED_PROVIDER_COLUMNS) - populated)
            yield *key, len(bodies), missing, not missing


def loads(sample) -> dict[int, tuple]:
    """Return the load status, attempt count, file id and events for each listed match."""
    cached = group_by(sample.table("match_events"), "match_id")
    files = group_files_by_match(sample)
    outcomes = {}
    for match in sample.table("match_list"):
        key, candidates = match["match_id"], files[match["match_id"],][:2]
        valid_file = next((file for file in candidates if elements(file)), None)
        if (key,) in cached:
            outcomes[key] = "cached", 0, None, cached[key,]
        elif valid_file:
            scope_fields = {
                "competition_id": match["competition_id"],
                "season_id": match["season_id"],
            }
            outcomes[key] = (
                "loaded",
                candidates.index(valid_file) + 1,
                valid_file["file_id"],
                [event | scope_fields for event in parse_file_events(valid_file)],
            )
        else:
            outcomes[key] = "failed", len(candidates), None, []
    return outcomes


def loaded_events(sample) -> list[dict]:
    return [
        event
        for status, _, _, events in loads(sample).values()
        if status == "loaded"
        for event in events
    ]


def query_with_events(sample, events: list[dict], statement: str) -> list[dict]:
    """Run a SQL statement with ``events`` substituted for the ``match_events`` table and return its rows."""
    connection = connect_duckdb(sample.folder)
    schema = pq.read_table(sample.folder / "match_events.parquet").schema
    connection.register("chosen_events", pa.Table.from_pylist(events, schema))
    connection.execute("CREATE OR REPLACE VIEW match_events AS FROM chosen_events")
    return records(connection, statement)


def season_ingest(sample):
    outcomes = loads(sample)
    for match in sample.table("match_list"):
        *outcome, events = outcomes[match["match_id"]]
        yield match["match_id"], *scope(match), *outcome, len(events)


def ingest_ledger(sample):
    def get_failure_reason(body):
        text = (body or "").strip()
        reasons = {"": "empty_body", "[]": "no_events"}
        return (
            "no_body"
            if body is None
            else reasons.get(text, "malformed" if text[:1] == "[" else "not_an_array")
        )

    files = group_files_by_match(sample)
    for match_id, competition, season, status, attempts, file_id, _ in season_ingest(
        sample
    ):
        if status != "cached":
            reason = (
                get_failure_reason(files[match_id,][attempts - 1]["body"])
                if attempts
                else "no_file"
            )
            yield match_id, competition, season, status, attempts, file_id, (
                reason if status == "failed" else None
            )


def loaded_extras(sample) -> tuple[dict[int, dict[str, list]], dict[str, str | None]]:
    """Return each loaded match's extra column values, and each column's type across the load (None if dropped)."""
    files = group_by(sample.table("match_files"), "file_id")
    extras = {}
    all_values = defaultdict(list)
    for match_id, (status, _, file_id, _) in loads(sample).items():
        extras[match_id] = defaultdict(list)
        for element in elements(files[file_id,][0]) if status == "loaded" else []:
            for key in (
                key
                for key, value in element.items()
                if value is not None and key not in EVENT_TYPES
            ):
                extras[match_id][key].append(element[key])
                all_values[key].append(element[key])
    return extras, {
        key: None if any(map(is_nested, v)) else infer_type_and_items(v)[0]
        for key, v in all_values.items()
    }


def stored_match_ledger(sample):
    (extras, types), changed_scopes = loaded_extras(sample), set(
        map(scope, loaded_events(sample))
    )
    for (match_id,), events in group_by(
        sample.table("match_events"), "match_id"
    ).items():
        yield match_id, *scope(events[0]), None, len(events), scope(
            events[0]
        ) in changed_scopes, [], [], []
    for match_id, (status, _, file_id, events) in loads(sample).items():
        if status == "loaded":
            stored_keys = sorted(filter(types.get, extras[match_id]))
            schema_info = (
                stored_keys,
                [types[key] for key in stored_keys],
                sorted(extras[match_id].keys() - stored_keys),
            )
            yield match_id, *scope(events[0]), file_id, len(events), True, *schema_info


def stored_extra_columns(sample):
    extras, types = loaded_extras(sample)
    for key, matches in group_by(
        sample.table("match_list"), "competition_id season_id"
    ).items():
        for name in filter(types.get, types):
            if counts := [
                len(values)
                for match in matches
                if (values := extras[match["match_id"]].get(name))
            ]:
                yield *key, name, types[name], len(counts), sum(counts)


def _get_on_off_minutes(
    events: list[dict], player_id: int
) -> tuple[float, float | None]:
    """Return the match minutes at which a player enters and leaves the pitch."""

    def iter_event_times(predicate):
        for event in filter(predicate, events):
            if re.fullmatch(r"\d\d:\d\d:\d\d\.\d\d\d", event["timestamp"], re.ASCII):
                hours, minutes, seconds = map(float, event["timestamp"].split(":"))
                yield event["period"], 60 * hours + minutes + seconds / 60

    def get_earliest_minute(predicate, default):
        times = (
            minute if period == 1 else first_half + minute
            for period, minute in iter_event_times(predicate)
            if period == 1 or first_half is not None
        )
        return min(times, default=default)

    def is_sent_off(event):
        return {"Red Card", "Second Yellow"} & set(
            get_fields(event, "foul_committed_card bad_behaviour_card")
        )

    half_ends = list(iter_event_times(lambda event: event["type"] == "Half End"))
    first_half, second_half = (
        max((minute for period, minute in half_ends if period == half), default=None)
        for half in (1, 2)
    )
    match_end = None if None in (first_half, second_half) else first_half + second_half
    on_minute = get_earliest_minute(
        lambda event: get_fields(event, "type substitution_replacement_id")
        == ("Substitution", player_id),
        0.0,
    )
    off_minute = get_earliest_minute(
        lambda event: get_fields(event, "type player_id")
        == ("Substitution", player_id),
        match_end,
    )
    sent_off_minute = get_earliest_minute(
        lambda event: event["player_id"] == player_id and is_sent_off(event), None
    )
    return on_minute, min({off_minute, sent_off_minute} - {None}, default=None)


def lineup_minutes_audit(sample):
    for (match_id,), files in group_files_by_match(sample).items():
        if not (file := next(filter(elements, reversed(files)), None)):
            continue
        events, candidates = parse_file_events(file), []
        for event, element in zip(events, elements(file)):
            tactics = (
                element.get("tactics", {}) if event["type"] == "Starting XI" else {}
            )
            for entry in tactics.get("lineup", []):
                candidates.append(
                    (
                        0,
                        event,
                        entry["player"]["id"],
                        tactics["formation"],
                        entry["position"]["name"],
                    )
                )
            if event["type"] == "Substitution":
                candidates.append(
                    (1, event, event["substitution_replacement_id"], None, None)
                )
            candidates.append((2, event, event["player_id"], None, None))
        candidates.sort(key=lambda candidate: (candidate[0], candidate[1]["event_seq"]))
        for role, event, player_id, *lineup_fields in {
            c[2]: c for c in reversed(candidates) if c[2] is not None
        }.values():
            on_minute, off_minute = _get_on_off_minutes(events, player_id)
            minutes_played = (
                None if off_minute is None else max(off_minute - on_minute, 0.0)
            )
            inferred_minutes = (
                minutes_played
                if any(other["player_id"] == player_id for other in events)
                else 0.0
            )
            attributes = (
                event["team_id"],
                ("starter", "substitute", "other")[role],
                *lineup_fields,
            )
            yield match_id, int(player_id), file["file_id"], *attributes, (
                off_minute,
                minutes_played,
                None,
            )[role], inferred_minutes


def stream_match_ingest(sample):
    listed_ids = {match["match_id"] for match in sample.table("match_list")}
    for (match_id,), files in group_files_by_match(sample).items():
        valid_files = [file for file in files if elements(file)]
        status = (
            "unlisted"
            if match_id not in listed_ids
            else "stored" if valid_files else "waiting"
        )
        stored = (
            (valid_files[0]["file_id"], len(elements(valid_files[0])))
            if status == "stored"
            else (None, 0)
        )
        yield match_id, status, len(files), len(files) - len(valid_files), *stored


def match_corrections_merge(sample):
    def index_by_seq(events):
        compare_columns = (
            "period timestamp type player_id pass_outcome shot_outcome shot_xg"
        )
        return {
            event["event_seq"]: [
                nan_to_none(value) for value in get_fields(event, compare_columns)
            ]
            for event in reversed(events)
        }

    files = group_files_by_match(sample)
    for key, events in group_by(sample.table("match_events"), "match_id").items():
        if valid_files := [file for file in files[key] if elements(file)]:
            old, new = index_by_seq(events), index_by_seq(
                parse_file_events(valid_files[-1])
            )
            unchanged = [old[seq] == new[seq] for seq in old.keys() & new.keys()]
            counts = (
                len(new.keys() - old.keys()),
                unchanged.count(False),
                len(old.keys() - new.keys()),
                unchanged.count(True),
            )
            yield *key, valid_files[-1]["file_id"], *counts, len(new)


def group_forwards_by_season(members: list[dict]) -> dict[tuple, list]:
    return group_by(
        (member for member in members if member["position_group"] == "Forward"),
        "competition_id season_id",
    )


def season_refresh(sample):
    cached_scopes = {scope(event) for event in sample.table("match_events")}
    events = sample.table("match_events") + [
        event for event in loaded_events(sample) if scope(event) not in cached_scopes
    ]
    pools = group_forwards_by_season(
        query_with_events(sample, events, peers_sql.PEER_POOLS)
    )
    by_scope = group_by(events, "competition_id season_id")
    for key, folder in site_folders(sample).items():
        if key not in by_scope:
            yield *key, "failed", *[None] * 6
            continue
        players, pool = {event["player_id"] for event in by_scope[key]} - {None}, pools[
            key
        ]
        source = "cache" if key in cached_scopes else "ingest"
        minutes = math.fsum(member["minutes"] for member in pool)
        yield *key, source, len(by_scope[key]), len(players), len(pool), len(
            pool
        ) + 1, f"{folder}index.json", minutes


def weekly_refresh(sample):
    outcomes = loads(sample)
    events = sample.table("match_events") + loaded_events(sample)
    pools = [
        group_forwards_by_season(rows)
        for rows in (
            sample.query(peers_sql.PEER_POOLS),
            query_with_events(sample, events, peers_sql.PEER_POOLS),
        )
    ]
    for key, matches in group_by(
        sample.table("match_list"), "competition_id season_id"
    ).items():
        statuses = [outcomes[match["match_id"]][0] for match in matches]
        before, after = (
            {member["player_id"] for member in pool[key]} for pool in pools
        )
        sizes = map(len, (before, after, after - before, before - after))
        yield *key, statuses.count("loaded"), statuses.count(
            "failed"
        ), "loaded" in statuses, *sizes


def player_season_upsert(sample):
    key_columns = "competition_id season_id player_id"
    added = group_by(loaded_events(sample), key_columns)
    existing = group_by(sample.table("match_events"), key_columns)
    for row in query_with_events(
        sample,
        sample.table("match_events") + loaded_events(sample),
        players_sql.PLAYER_SEASON_BUILD,
    ):
        key = get_fields(row, key_columns)
        n_new = len({event["match_id"] for event in added[key]})
        change_type = (
            "inserted" if key not in existing else "updated" if n_new else "unchanged"
        )
        output_columns = "player position minutes np_goals npxg passes_attempted progressive_passes npxg_per90 pass_completion_pct"
        yield *key, change_type, n_new, *get_fields(row, output_columns)


def weekly_percentile_history(sample):
    connection = connect_duckdb(sample.folder)
    connection.execute(
        "CREATE TABLE dated AS SELECT e.*, match_week FROM match_events e JOIN match_list USING (match_id)"
    )
    weeks = records(
        connection, "SELECT DISTINCT competition_id, season_id, match_week FROM dated"
    )
    for (week,), scopes in group_by(weeks, "match_week").items():
        connection.execute(
            f"CREATE OR REPLACE VIEW match_events AS FROM dated WHERE match_week <= {week}"
        )
        for row in records(connection, peers_sql.RANKED_MEMBERS):
            if row["position_group"] == "Forward" and scope(row) in map(scope, scopes):
                yield *scope(row), week, *get_fields(
                    row, "player_id metric minutes value percentile n_ranked"
                )


# Slugs and site export


def slugify(text: str) -> str:
    ascii_chars = [
        char.lower() for char in unicodedata.normalize("NFKD", text) if ord(char) < 128
    ]
    return "_".join(
        "".join(char if char.isalnum() else " " for char in ascii_chars).split()
    )


def normalize_text(text: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFKD", text)
        if not unicodedata.combining(char)
    ).lower()


def assign_slugs(names: dict[int, str | None]) -> dict[int, tuple[str, str]]:
    """Return the base slug and the unique slug for each player id."""
    slugs = {None: ("", "index")}
    for player_id in sorted(names):
        base = slugify(names[player_id] or "") or f"player_{player_id}"
        candidates = (
            base if suffix == 1 else f"{base}_{suffix}" for suffix in count(1)
        )
        slugs[player_id] = base, next(
            candidate
            for candidate in candidates
            if all(candidate != assigned for _, assigned in slugs.values())
        )
    del slugs[None]
    return slugs


def members_with_slugs(sample) -> list[dict]:
    members = []
    for pool in group_by(
        sample.query(peers_sql.PEER_POOLS), "competition_id season_id position_group"
    ).values():
        slugs = assign_slugs({member["player_id"]: member["player"] for member in pool})
        members += [
            member | dict(zip(("base_slug", "slug"), slugs[member["player_id"]]))
            for member in pool
        ]
    return members


def unique_slugs(sample):
    return [
        get_fields(
            row,
            "competition_id season_id player_id position_group player base_slug slug",
        )
        for row in members_with_slugs(sample)
    ]


def site_folders(sample) -> dict[tuple, str]:
    return {
        scope(match): f"v3/{slugify(match['league'])}_{slugify(match['season'])}/"
        for match in sample.table("match_list")
    }


def standings(sample) -> dict[tuple, list]:
    percentiles = sorted(
        sample.query(peers_sql.PEER_PERCENTILES), key=lambda row: row["metric_order"]
    )
    return group_by(percentiles, "competition_id season_id player_id")


def exported_profiles(sample) -> dict[str, dict]:
    folders = site_folders(sample)
    percentiles = standings(sample)
    return {
        f"{folders[key]}{member['slug']}.json": member
        | {"metrics": percentiles[*key, member["player_id"]]}
        for key, pool in group_forwards_by_season(members_with_slugs(sample)).items()
        if key in folders
        for member in pool
    }


def search_manifest(sample):
    for key, pool in group_forwards_by_season(
        list(exported_profiles(sample).values())
    ).items():
        pool.sort(
            key=lambda member: (
                member["player"] is None,
                member["player"] or "",
                member["player_id"],
            )
        )
        for number, member in enumerate(pool, 1):
            yield *key, number, f"{site_folders(sample)[key]}index.json", *get_fields(
                member, "player slug position minutes"
            )


def site_documents(sample) -> dict[str, dict]:
    """Map each published path to its parsed JSON object, or to an empty dict if the file is not a JSON object."""
    documents = {}
    for file in sample.table("published_files"):
        try:
            documents[file["file_path"]] = dict(
                json.loads(file["body"], parse_constant=lambda _: None)
            )
        except ValueError:
            documents[file["file_path"]] = {}
    return documents


def published_profiles(sample) -> dict[str, dict | None]:
    documents = site_documents(sample).items()
    return {
        path: body if "metrics" in body else None
        for path, body in documents
        if not path.endswith("/index.json")
    }


def published_manifests(sample) -> dict[str, dict]:
    return {
        path: body
        for path, body in sorted(site_documents(sample).items())
        if path.endswith("/index.json") and "players" in body
    }


def peer_group_export(sample):
    documents = site_documents(sample)
    for path, member in exported_profiles(sample).items():
        existing = documents.get(path, {})
        reuse_timestamp = (
            existing.get("generated_at") is not None
            and existing["player"]["name"] == member["player"]
        )
        percentiles = [metric["percentile"] for metric in member["metrics"]]
        generated_at = existing["generated_at"] if reuse_timestamp else BATCH_TIME
        yield *scope(member), member["player_id"], path, *get_fields(
            member, "player minutes pool_size"
        ), percentiles, generated_at, reuse_timestamp


def export_change_report(sample):
    planned = exported_profiles(sample)
    published = {
        path: body
        for path, body in published_profiles(sample).items()
        if path.startswith("v3/")
    }
    for path in planned.keys() | published.keys():
        new, old = planned.get(path), published.get(path)
        if new and old and old["player"]["name"] == new["player"]:
            new_percentiles = {
                metric["metric"]: metric["percentile"] for metric in new["metrics"]
            }
            pairs = [
                (new_percentiles.get(metric["metric"]), metric["percentile"])
                for metric in old["metrics"]
            ]
            max_delta = max(
                (round(abs(a - b), 6) for a, b in pairs if None not in (a, b)),
                default=None,
            )
            yield path, new["player_id"], "refreshed", old["player"]["minutes"], new[
                "minutes"
            ], max_delta
        else:
            status = (
                "stale"
                if not new
                else (
                    "new"
                    if path not in published
                    else "other_name" if old else "unreadable"
                )
            )
            yield path, new and new["player_id"], status, None, None, None


def published_metrics(sample):
    for path, body in published_profiles(sample).items():
        for number, metric in enumerate(body["metrics"] if body else [], 1):
            yield path, number, body, metric


def published_profiles_scan(sample):
    for path, number, body, metric in published_metrics(sample):
        yield (
            path,
            number,
            *get_fields(body, "schema_version generated_at"),
            *get_fields(body["player"], "name position_group minutes"),
            *get_fields(body["competition"], "league season"),
            body["peer_group"]["n_players"],
            *get_fields(
                metric, "metric category_key value_per90 percentile higher_is_better"
            ),
        )


def profile_report(sample):
    for path, number, _, metric in published_metrics(sample):
        if None in get_fields(metric, "value_per90 percentile"):
            continue
        rounded = math.floor(metric["percentile"] + 0.5)
        ordinal = f"{rounded}{'th' if 11 <= rounded % 100 <= 13 else {1: 'st', 2: 'nd', 3: 'rd'}.get(rounded % 10, 'th')}"
        digits, unit = (
            (1, "%") if metric["metric"] == "pass_completion_pct" else (2, " per 90")
        )
        text = f"{math.floor(metric['value_per90'] * 10**digits + 0.5) / 10**digits:.{digits}f}{unit}"
        summary = (
            f"{metric['label']}, {metric['category']}, {text}, {ordinal} percentile"
        )
        yield path, number, metric["metric"], rounded, ordinal, text, summary


def manifest_link_audit(sample):
    profiles = published_profiles(sample)
    for manifest_path, manifest in published_manifests(sample).items():
        folder, linked_paths = manifest_path.removesuffix("index.json"), set()
        for number, entry in enumerate(manifest["players"], 1):
            linked_paths.add(path := f"{folder}{entry['slug']}.json")
            status = "missing" if path not in profiles else "unreadable"
            if profiles.get(path):
                status = (
                    "ok"
                    if profiles[path]["player"]["name"] == entry["name"]
                    else "other_name"
                )
            yield manifest_path, number, path, entry["name"], status
        yield from (
            (manifest_path, None, path, None, "orphan")
            for path in profiles.keys() - linked_paths
            if path.startswith(folder)
        )


def profile_schema_upgrade(sample):
    category_lookup = {
        row["category"]: row["category_key"] for row in sample.table("category_defs")
    }
    documents = site_documents(sample)
    for path, body in published_profiles(sample).items():
        if body and body["schema_version"] in (1, 2):
            new_path = "v3/" + path.split("/", 1)[1]
            category_keys = [
                category_lookup.get(metric["category"]) for metric in body["metrics"]
            ]
            status = (
                "rejected"
                if None in category_keys
                else "superseded" if new_path in documents else "upgraded"
            )
            percentiles = [metric["percentile"] for metric in body["metrics"]]
            yield path, body["schema_version"], new_path, status, body.get(
                "generated_at", BATCH_TIME
            ), category_keys, percentiles


def run_searches(sample):
    manifests = {
        get_fields(body["competition"], "league season"): (path, body["players"])
        for path, body in published_manifests(sample).items()
    }
    for request in sample.table("search_requests"):
        path, entries = manifests.get(get_fields(request, "league season"), (None, []))
        search_term = normalize_text((request["search_text"] or "").strip())
        yield request["request_id"], path, [
            pair
            for pair in enumerate(entries, 1)
            if search_term in normalize_text(pair[1]["name"] or "")
        ]


def search_players(sample):
    return [
        (request_id, number, *get_fields(entry, "name slug"))
        for request_id, _, hits in run_searches(sample)
        for number, entry in hits
    ]


def search_and_view(sample):
    profiles = published_profiles(sample)
    for request_id, path, hits in run_searches(sample):
        slug = hits[0][1]["slug"] if hits else None
        if body := hits and profiles.get(
            f"{path.removesuffix('index.json')}{slug}.json"
        ):
            player = body["player"]
            peers = body["peer_group"]
            season_label = " ".join(get_fields(body["competition"], "league season"))
            subtitle = f"{season_label}  ·  {player['position_group']}  ·  {math.floor(player['minutes'] + 0.5):,} minutes"
            peer_caption = "Percentile rank vs {n_players} {position_group}s with ≥ {min_minutes} minutes".format(
                **peers
            )
            yield request_id, "shown", len(hits), slug, player[
                "name"
            ], subtitle, peer_caption
        else:
            yield request_id, (
                "load_error" if hits else "no_hit" if path else "no_manifest"
            ), len(hits), slug, None, None, None


# External providers


def parse_sheet_lines(sheet: dict) -> list[list[str]] | None:
    lines = [line for line in re.split("\r?\n", sheet["body"] or "") if line]
    cells = [next(csv.reader([line])) for line in lines]
    is_well_formed = len(lines) > 1 and not any(line.count('"') % 2 for line in lines)
    return (
        cells
        if is_well_formed and len(set(map(len, cells))) == 1 and len(cells[0]) > 1
        else None
    )


def flatten_headers(lines: list[list[str]]) -> list[str]:
    replacements = str.maketrans({"%": " pct", "+": " plus ", "/": " ", "-": " "})
    header_levels = (
        [
            level
            for level in pair
            if level.strip() and level.strip().lower()[:7] != "unnamed"
        ]
        or pair
        for pair in zip(*lines[:2])
    )
    return [
        "_".join(" ".join(levels).translate(replacements).lower().split())
        for levels in header_levels
    ]


def current_sheets(sample) -> dict[tuple, dict]:
    sorted_sheets = sorted(
        sample.table("stat_files"),
        key=lambda sheet: get_fields(sheet, "fetched_at sheet_id"),
    )
    return {
        get_fields(sheet, "league season team stat_type"): sheet
        for sheet in sorted_sheets
        if parse_sheet_lines(sheet)
    }


def stat_tables_load(sample):
    latest_ids = {sheet["sheet_id"] for sheet in current_sheets(sample).values()}
    for sheet in sample.table("stat_files"):
        lines = parse_sheet_lines(sheet)
        shape = (True, len(lines[0]), len(lines) - 2) if lines else (False, None, None)
        yield *get_fields(
            sheet, "sheet_id league season team stat_type"
        ), *shape, sheet["sheet_id"] in latest_ids


def stat_headers_flatten(sample):
    for sheet in sample.table("stat_files"):
        lines = parse_sheet_lines(sheet) or [[], []]
        names = flatten_headers(lines)
        for index, name in enumerate(names):
            yield sheet["sheet_id"], index + 1, lines[0][index], lines[1][
                index
            ], name, names.index(name) == index


def stat_metric_coverage(sample):
    for key, sheets in group_by(
        current_sheets(sample).values(), "league season"
    ).items():
        for metric, (stats, group_keyword) in WANTED_METRICS.items():
            sources = [
                (sheet["team"], f"{sheet['stat_type']}.{name}")
                for sheet in sheets
                for group, stat, name in zip(
                    *parse_sheet_lines(sheet)[:2],
                    flatten_headers(parse_sheet_lines(sheet)),
                )
                if stat in stats and group_keyword in group.lower()
            ]
            yield *key, metric, bool(sources), len(
                {team for team, _ in sources}
            ), sorted({source for _, source in sources})


def stat_tables_merge(sample):
    def cast_cell(cell, data_type):
        try:
            return (
                cell or None
                if data_type == "string"
                else {"int": int, "double": float}[data_type](cell.replace(",", ""))
            )
        except ValueError:
            return None

    sheets = {
        key: parse_sheet_lines(sheet) for key, sheet in current_sheets(sample).items()
    }
    for (*team_key, stat_type), standard in sheets.items():
        if stat_type != "standard" or not {
            "xG",
            "npxG",
            "xAG",
            "PrgC",
            "PrgP",
            "PrgR",
        } <= set(standard[1]):
            continue
        team_sheets = [
            lines
            for name in ("standard", "shooting", "misc")
            if (lines := sheets.get((*team_key, name)))
        ]
        column_sources = {}
        for sheet_no, lines in enumerate(team_sheets):
            for column_no, name in enumerate(flatten_headers(lines)):
                column_sources.setdefault(name, (sheet_no, column_no))
        for player in {line[0] for lines in team_sheets for line in lines[2:]}:
            player_lines = (
                [line for line in lines[2:] if line[0] == player]
                or [[""] * len(lines[0])]
                for lines in team_sheets
            )
            for combination in product(*player_lines):
                cells = {
                    name: combination[sheet_no][column_no]
                    for name, (sheet_no, column_no) in column_sources.items()
                }
                yield *team_key, player, *(
                    cast_cell(cells.get(name, ""), data_type)
                    for name, data_type in COLUMN_TYPES.items()
                )


def value_counts(sample):
    counts = Counter(
        pair
        for row in stat_tables_merge(sample)
        for pair in (("league", row[0]), ("pos", row[5]))
    )
    return [(*pair, n_rows) for pair, n_rows in counts.items()]


def cross_provider_links(sample):
    def normalize_name(name):
        return " ".join(normalize_text(name or "").split())

    def sum_column(rows, name):
        values = [row[name] for row in rows if nan_to_none(row[name]) is not None]
        return sum(values) if values else None

    provider_seasons = {
        scope(match): (match["league"], match["season"][2:4] + match["season"][5:7])
        for match in sample.table("match_list")
    }
    provider_rows = [
        duplicates[0]
        for duplicates in group_by(
            sample.table("xg_players"), "league season team xg_player_id"
        ).values()
    ]
    player_seasons = [
        row
        for row in sample.query(players_sql.PLAYER_SEASON_BUILD)
        if scope(row) in provider_seasons
    ]
    for row in player_seasons:
        join_key = normalize_name(row["player"])
        matched_rows = [
            other
            for other in provider_rows
            if get_fields(other, "league season") == provider_seasons[scope(row)]
            and normalize_name(other["player"]) == join_key != ""
        ]
        ids = {other["xg_player_id"] for other in matched_rows}
        is_linked = (
            len(ids)
            == 1
            == sum(
                scope(other) == scope(row)
                and normalize_name(other["player"]) == join_key
                for other in player_seasons
            )
        )
        status, matched_rows = (
            ("linked", matched_rows)
            if is_linked
            else ("ambiguous" if ids else "unmatched", [])
        )
        link_fields = (
            min(ids) if is_linked else None,
            row["minutes"],
            sum_column(matched_rows, "minutes"),
            row["npxg"],
            sum_column(matched_rows, "np_xg"),
        )
        yield *scope(row), row["player_id"], row["player"], status, len(
            ids
        ), *link_fields


# Iterative reports


def played_matches(sample) -> list[dict]:
    played = (
        match
        for match in sample.table("match_list")
        if None not in get_fields(match, "home_score away_score")
    )
    return sorted(played, key=lambda match: get_fields(match, "kick_off match_id"))


def compute_elo(matches: list[dict]):
    ratings = defaultdict(lambda: 1500.0)
    for match in matches:
        home = get_fields(match, "competition_id home_team_id")
        away = get_fields(match, "competition_id away_team_id")
        if home != away:
            before = ratings[home], ratings[away]
            expected = 1 / (1 + 10 ** ((before[1] - before[0]) / 400))
            result = (
                0.5
                if match["home_score"] == match["away_score"]
                else float(match["home_score"] > match["away_score"])
            )
            ratings[home] += 20 * (result - expected)
            ratings[away] -= 20 * (result - expected)
            yield match["match_id"], *home, away[1], *before, expected, ratings[
                home
            ], ratings[away]


def elo_ratings(sample):
    return compute_elo(played_matches(sample))


def compute_page_rank(edges: list[tuple[int, int]]):
    """Return each node with its out-degree, in-degree and PageRank, solving the linear system directly."""
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes.index(source), nodes.index(target)] += 1
    transition = np.array(
        [
            row / row.sum() if row.any() else np.full(len(nodes), 1 / len(nodes))
            for row in adjacency
        ]
    )
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition.T, np.full(len(nodes), 0.15 / len(nodes))
    )
    return zip(
        nodes,
        map(int, adjacency.sum(axis=1)),
        map(int, adjacency.sum(axis=0)),
        map(float, ranks),
    )


def pass_network_centrality(sample):
    passes = (
        event
        for event in distinct_events(sample)
        if get_fields(event, "type pass_outcome") == ("Pass", None)
    )
    for team, events in group_by(passes, "competition_id season_id team_id").items():
        edges = (get_fields(event, "player_id pass_recipient_id") for event in events)
        yield from (
            (*team, *node)
            for node in compute_page_rank(
                [edge for edge in edges if None not in edge and edge[0] != edge[1]]
            )
        )


def get_pitch_zone(point: list | None) -> tuple[int, int] | None:
    x, y = (*(point or []), None, None)[:2]
    is_on_pitch = None not in (x, y) and 0 <= x <= 120 and 0 <= y <= 80
    return (min(int(x // 10), 11), min(int(y // 10), 7)) if is_on_pitch else None


def target_zone(event: dict) -> tuple[int, int] | None:
    if event["type"] == "Pass" and event["pass_outcome"] is None:
        return get_pitch_zone(event["pass_end_location"])
    return (
        get_pitch_zone(event["carry_end_location"])
        if event["type"] == "Carry"
        else None
    )


def zoned_actions(sample) -> list[dict]:
    actions = (
        event
        for event in distinct_events(sample)
        if event["type"] in ("Pass", "Carry", "Shot")
    )
    return [
        event
        for event in actions
        if event["shot_type"] != "Penalty" and get_pitch_zone(event["location"])
    ]


def expected_threat_grid(sample):
    for (competition,), events in group_by(
        zoned_actions(sample), "competition_id"
    ).items():
        actions = Counter(get_pitch_zone(event["location"]) for event in events)
        goals = Counter(
            get_pitch_zone(e["location"])
            for e in events
            if get_fields(e, "type shot_outcome") == ("Shot", "Goal")
        )
        moves, threat = defaultdict(list), {}
        for event in filter(target_zone, events):
            moves[get_pitch_zone(event["location"])].append(target_zone(event))
        for _ in range(200):
            threat = {
                zone: (goals[zone] + sum(threat.get(end, 0) for end in moves[zone]))
                / actions[zone]
                for zone in actions
            }
        yield from (
            (
                competition,
                *zone,
                actions[zone],
                len(moves[zone]),
                goals[zone],
                threat[zone],
            )
            for zone in actions
        )


def player_threat_added(sample):
    threat = defaultdict(
        float, {(row[0], row[1:3]): row[-1] for row in expected_threat_grid(sample)}
    )
    moves = (
        event
        for event in zoned_actions(sample)
        if target_zone(event) and event["player_id"] is not None
    )
    for key, player_moves in group_by(
        moves, "competition_id season_id player_id"
    ).items():
        yield *key, len(player_moves), sum(
            threat[key[0], target_zone(e)]
            - threat[key[0], get_pitch_zone(e["location"])]
            for e in player_moves
        )


def expected_points(sample):
    def compute_goal_distribution(events, team_id):
        probabilities = [1.0]
        for event in events:
            xg = event.get("shot_xg")
            is_eligible_shot = (
                get_fields(event, "type team_id") == ("Shot", team_id)
                and 1 <= event["period"] <= 4
            )
            if is_eligible_shot and xg is not None and 0 <= xg <= 1:
                probabilities = [
                    miss * (1 - xg) + hit * xg
                    for miss, hit in zip([*probabilities, 0], [0, *probabilities])
                ]
        return list(enumerate(probabilities))

    def get_points(scored, conceded):
        return 3 * (scored > conceded) + (scored == conceded)

    by_match = group_by(distinct_events(sample), "match_id")
    results_by_team = defaultdict(list)
    for match in played_matches(sample):
        for side, opponent in (("home", "away"), ("away", "home")):
            if events := by_match[match["match_id"],]:
                outcomes = product(
                    compute_goal_distribution(events, match[f"{side}_team_id"]),
                    compute_goal_distribution(events, match[f"{opponent}_team_id"]),
                )
                expected = sum(
                    p * q * get_points(scored, conceded)
                    for (scored, p), (conceded, q) in outcomes
                )
                results_by_team[*scope(match), match[f"{side}_team_id"]].append(
                    (
                        get_points(match[f"{side}_score"], match[f"{opponent}_score"]),
                        expected,
                    )
                )
    return [
        (*team, len(results), *map(sum, zip(*results)))
        for team, results in results_by_team.items()
    ]
