"""Audit the event table against its ledger and restore matches whose files are missing, corrupt or duplicated.

Other jobs trust the ledger instead of scanning the table, which keeps them cheap. A file lost after loading would
therefore silently drop matches from a season, and no ingest would reload them.
"""

import logging

from pyspark.sql import DataFrame

from peerpitch.jobs.corrections import each_event_once
from peerpitch.keys import SCOPE_KEYS
from peerpitch.operators.events import count_events_per_match
from peerpitch.operators.filters import Scopes, fetch, only, scopes_of, within
from peerpitch.operators.load_columns import without_keys
from peerpitch.sources.deliveries import as_stored_events, parse_deliveries
from peerpitch.sources.event_store import LEDGER_ARRAY_COLUMNS, EventStore
from peerpitch.sources.schemas import to_storage_schema
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import Warehouse, range_partition_by_scope
from peerpitch.staging import (
    lookup,
    materialize_with_metrics,
    narrow_scans,
    spill,
    spread,
)

log = logging.getLogger(__name__)

_MATCH_KEYS = ["match_id", *SCOPE_KEYS]
_REPORT_COLUMNS = [*_MATCH_KEYS, "n_events", "n_found", "state"]
_STATE_EXPR = """CASE WHEN n_events IS NULL THEN 'unrecorded' WHEN n_found = n_events THEN 'intact'
    WHEN n_found = 0 THEN 'lost' WHEN n_found < n_events THEN 'partial' ELSE 'surplus' END"""


def _reconcile_event_counts(warehouse: Warehouse, scopes: Scopes) -> DataFrame:
    stored_counts = count_events_per_match(
        within(warehouse.events.salvage(), scopes)
    ).withColumnRenamed("n_events", "n_found")
    ledger_entries = within(warehouse.events.ledger(), scopes).join(
        stored_counts, _MATCH_KEYS, "full"
    )
    return ledger_entries.fillna(0, ["n_found"]).selectExpr(
        "*", f"{_STATE_EXPR} AS state"
    )


def audit_store(warehouse: Warehouse, scopes: Scopes = None) -> DataFrame:
    """Return one row per match with the ledger count ``n_events`` and the stored count ``n_found``.

    ``state`` is ``intact``, ``lost``, ``partial``, ``surplus`` or, if the match is not in the ledger, ``unrecorded``.
    The stored match ids are scanned once. Rows in unreadable files or missing load directories count as not found.
    """
    return _reconcile_event_counts(warehouse, scopes).select(*_REPORT_COLUMNS)


def _reload_events_from_files(ledger_entries: DataFrame, files: DataFrame) -> DataFrame:
    """Reload events from the source files recorded in the ledger, omitting the keys that the original load dropped.

    A regular load stores every record in a file, whereas a correction deduplicates events. The ledger's event count
    determines which of the two applies.
    """
    parsed = spill(
        parse_deliveries(
            fetch(
                spread(files), ledger_entries.select("file_id", *SCOPE_KEYS), "file_id"
            )
        )
    )
    full_loads = lookup(
        count_events_per_match(parsed)
        .join(ledger_entries, [*_MATCH_KEYS, "n_events"])
        .select("match_id")
    )
    deduplicated = each_event_once(parsed.join(full_loads, "match_id", "left_anti"))
    return as_stored_events(
        without_keys(
            parsed.join(full_loads, "match_id", "left_semi").unionByName(deduplicated),
            ledger_entries,
        )
    )


def _restore_matches(tables: Tables, warehouse: Warehouse, scopes: Scopes) -> DataFrame:
    """Rewrite damaged matches in a single commit and return their previous ledger entries with a ``restored`` flag."""
    damaged, damage_metrics = materialize_with_metrics(
        _reconcile_event_counts(warehouse, scopes).filter("state <> 'intact'"),
        n_matches="count(1)",
        n_files="count(file_id)",
    )
    if not damage_metrics["n_matches"]:
        return damaged.selectExpr("*", "false AS restored")

    cached_matches = damaged.filter("file_id IS NULL AND n_events IS NOT NULL")
    cached_events = within(
        to_storage_schema(tables.match_events_or_empty), scopes_of(cached_matches)
    )
    events = fetch(
        cached_events, cached_matches.select("match_id"), "match_id", "left_semi"
    )
    with narrow_scans(warehouse.spark):
        events = spill(
            events.unionByName(_reload_events_from_files(damaged, tables.match_files))
            if damage_metrics["n_files"]
            else events
        )
    source_counts = count_events_per_match(events).selectExpr("*", "true AS restored")
    report, restore_metrics = materialize_with_metrics(
        damaged.join(source_counts, [*_MATCH_KEYS, "n_events"], "left").fillna(
            False, ["restored"]
        ),
        n="count_if(restored)",
        n_events="sum(if(restored, n_events, 0))",
    )
    if restore_metrics["n"]:
        ledger_entries = report.filter("restored").select(
            *_MATCH_KEYS, "file_id", *LEDGER_ARRAY_COLUMNS
        )
        restored_events = only(
            events, ledger_entries.select("match_id"), present=report
        )
        warehouse.events.replace(
            range_partition_by_scope(restored_events, restore_metrics["n_events"]),
            ledger_entries,
        )
    log.warning(
        "%d stored matches were damaged, and %d of them are restored",
        damage_metrics["n_matches"],
        restore_metrics["n"],
    )
    return report


def _discard_unrecoverable(
    unrestored: DataFrame, store: EventStore, scopes: Scopes
) -> None:
    """Discard only the files and loads that no match still needs, so a transient storage failure loses no events."""
    unreferenced_files = within(store.unreadable_files(), scopes).join(
        unrestored, ["run", *SCOPE_KEYS], "left_anti"
    )
    paths = sorted(row.place for row in unreferenced_files.select("place").collect())
    run_ids = [
        run
        for run in store.vanished_loads()
        if store.ledger().filter(f"run = {run} AND n_events > 0").isEmpty()
    ]
    if run_ids or paths:
        store.write_off(run_ids, paths)
        log.warning(
            "%d vanished loads and %d unreadable files are no longer read",
            len(run_ids),
            len(paths),
        )


def repair_store(
    tables: Tables, warehouse: Warehouse, scopes: Scopes = None
) -> DataFrame:
    """Reload each damaged match from its original source, either its file or the cache.

    Returns the non-intact rows of :func:`audit_store` with a ``restored`` flag. A match is left unchanged if it is not
    in the ledger, or if its source is missing or no longer yields the recorded event count. Restored matches are marked
    as changed, so the next weekly run or upsert reprocesses them. Nothing is written if the table is intact.

    A corrupt file or missing load is excluded from reads once every match it may have contained is restored. Until
    then, reads of the table keep failing instead of returning an incomplete season.
    """
    report = _restore_matches(tables, warehouse, scopes)
    _discard_unrecoverable(report.filter("NOT restored"), warehouse.events, scopes)
    return report.select(*_REPORT_COLUMNS, "restored")
