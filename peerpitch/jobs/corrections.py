"""Apply the provider's later deliveries to matches that are already stored."""

from pyspark.sql import DataFrame

from peerpitch.functions.numbers import nan_to_null
from peerpitch.functions.sql import aliased_columns
from peerpitch.jobs.ingest import decide_columns
from peerpitch.keys import EVENT_KEYS, SCOPE_KEYS
from peerpitch.operators.events import count_events_per_match
from peerpitch.operators.filters import only, scopes_of, within
from peerpitch.operators.groups import top_n_per_group
from peerpitch.sources.deliveries import (
    as_stored_events,
    one_row_per_file,
    parse_deliveries,
)
from peerpitch.sources.schemas import to_storage_schema
from peerpitch.sources.warehouse import (
    Warehouse,
    repartition_if_fragmented,
    range_partition_by_scope,
    with_file_positions,
)
from peerpitch.staging import (
    lookup,
    materialize,
    materialize_with_metrics,
    narrow_scans,
    spill,
    spread,
)

# Change detection columns: an event counts as updated if any of these differs.
_COMPARED = f"struct(period, timestamp, type, player_id, pass_outcome, shot_outcome, {nan_to_null('shot_xg')} AS shot_xg)"


def import_cached_matches(
    cached_events: DataFrame, warehouse: Warehouse, matches: DataFrame | None = None
) -> None:
    """Append cached matches that are missing from the ledger to the event table. The cache is never modified.

    Pass the cache's precomputed ``matches`` to skip the scan that lists them.
    """
    matches = (
        materialize(count_events_per_match(cached_events))
        if matches is None
        else matches
    )
    new_matches, counts = materialize_with_metrics(
        matches.join(warehouse.events.ledger(), "match_id", "left_anti"), n="count(1)"
    )
    if counts["n"] or not warehouse.events.exists():
        new_events = only(
            with_file_positions(to_storage_schema(cached_events)),
            new_matches.select("match_id"),
            present=matches,
        )
        warehouse.events.append(repartition_if_fragmented(new_events), new_matches)


def _get_latest_files(parsed: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each match's latest readable delivery, with the match's scope."""
    return lookup(
        one_row_per_file(parsed)
        .filter("fault IS NULL")
        .groupBy("match_id", *SCOPE_KEYS)
        .agg(*aliased_columns(file_id="max(struct(fetched_at, file_id)).file_id"))
    )


def each_event_once(parsed: DataFrame) -> DataFrame:
    """Deduplicate parsed events by key, keeping the first occurrence. Rows with a null ``event_seq`` are dropped."""
    return top_n_per_group(
        parsed.filter("event_seq IS NOT NULL"), EVENT_KEYS, ["element_no"], 1, "copy_no"
    ).drop("copy_no")


def _compare(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count the changes per match. ``is_merged`` is true if the stored rows already match this exact delivery."""
    before = stored.groupBy(
        *EVENT_KEYS, *aliased_columns(before=_COMPARED, stored_at="received_at")
    ).count()
    return (
        before.join(
            delivered.selectExpr(*EVENT_KEYS, f"{_COMPARED} AS after", "received_at"),
            EVENT_KEYS,
            "full",
        )
        .groupBy("match_id")
        .agg(
            *aliased_columns(
                n_inserted="count_if(before IS NULL)",
                n_updated="count_if(before <> after)",
                n_deleted="count_if(after IS NULL)",
                n_unchanged="count_if(before = after)",
                is_merged="bool_and(before <=> after AND stored_at <=> received_at AND count <=> 1)",
            )
        )
    )


def merge_corrections(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace each stored match with its latest readable delivery, if any, and return the change counts per match.

    All matches are replaced in a single commit, and only their events are written. The merge is idempotent: rerunning
    it on the same deliveries writes nothing. Events are deduplicated by ``event_seq`` within each match.
    """
    candidate_files = (
        warehouse.events.ledger()
        .select("match_id", *SCOPE_KEYS)
        .join(files.select("match_id", "file_id"), "match_id")
    )
    # Keep input splits small: before each shuffle, a task sorts all its delivered events or groups all its stored ones.
    with narrow_scans(warehouse.spark):
        parsed = spill(
            parse_deliveries(
                spread(files).join(lookup(candidate_files.drop("match_id")), "file_id")
            )
        )
        latest_files = _get_latest_files(parsed)
        delivered = materialize(
            each_event_once(parsed.join(latest_files, "file_id", "left_semi"))
        )
        stored = within(warehouse.events.read(), scopes_of(latest_files)).join(
            latest_files, "match_id", "left_semi"
        )
        changes, counts = materialize_with_metrics(
            _compare(stored, as_stored_events(delivered)),
            n_due="count_if(NOT is_merged)",
            n_events="sum(if(is_merged, 0, n_inserted + n_updated + n_unchanged))",
        )
    if counts["n_due"]:
        pending_matches = changes.filter("NOT is_merged").select("match_id")
        corrected_events = only(delivered, pending_matches, present=changes)
        columns = decide_columns(corrected_events, warehouse)
        ledger_entries = pending_matches.join(latest_files, "match_id").join(
            columns.by_file(), "file_id", "left"
        )
        events = as_stored_events(columns.without_dropped(corrected_events))
        warehouse.events.replace(
            range_partition_by_scope(events, counts["n_events"]), ledger_entries
        )

    event_counts = warehouse.events.ledger().select("match_id", "n_events")
    return (
        latest_files.drop(*SCOPE_KEYS)
        .join(changes.drop("is_merged"), "match_id")
        .join(event_counts, "match_id")
    )
