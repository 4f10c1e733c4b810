"""Streaming jobs for the event feed: file ingestion, hourly volume, and shots joined to their key passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerpitch import metrics
from peerpitch.functions.numbers import nan_to_null
from peerpitch.functions.sql import aliased_columns
from peerpitch.keys import EVENT_KEYS, SCOPE_KEYS
from peerpitch.sources.deliveries import (
    as_stored_events,
    parse_deliveries,
    screen_deliveries,
)
from peerpitch.sources.warehouse import (
    LIVE_EVENTS_TABLE,
    Warehouse,
    range_partition_by_scope,
)
from peerpitch.staging import lookup, run_concurrently, spill, spread
from peerpitch.streaming.runner import write_batch_idempotently, start_stateful_query

DELIVERIES_TABLE = "live_deliveries"
QUARANTINE_TABLE = "live_quarantined_deliveries"
VOLUME_TABLE = "live_feed_volume"
ASSISTS_TABLE = "live_assisted_shots"

# An event is late if it arrives more than this long after kick-off.
LATENESS_THRESHOLD = "3 hours"

# A shot is joined to its key pass if they arrive within this interval of each other.
ASSIST_JOIN_WINDOW = "10 minutes"

# Aggregate over a match's deliveries that selects the earliest readable file, provided the match is listed.
_SELECTED_FILE_ID = (
    "min(if(fault IS NULL AND listed, struct(fetched_at, file_id), NULL)).file_id"
)


def _seconds(interval: str) -> str:
    return f"CAST({interval} AS DECIMAL(18, 6))"


def start_deliveries_stream(
    files: DataFrame,
    match_list: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest each listed match into ``live_events`` once, from its earliest fetched readable file.

    If that file arrives out of order, it overwrites the match's events. Every file is logged in ``live_deliveries``,
    and unreadable or unlisted files are stored in full in ``live_quarantined_deliveries``. The state holds the
    validation results for each match's files, and only the selected file is parsed into events.
    """
    deliveries_table = warehouse.table(DELIVERIES_TABLE)
    quarantine_table = warehouse.table(QUARANTINE_TABLE)
    events_table = warehouse.table(LIVE_EVENTS_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_files = batch_df.filter("file_id IS NOT NULL").select(*files.columns)
        candidates = batch_df.selectExpr("match_id", "inline(verdicts)")
        new_deliveries = candidates.join(new_files, "file_id", "left_semi")

        def build_quarantine_rows() -> tuple[DataFrame, None]:
            reasons = new_deliveries.filter(
                "fault IS NOT NULL OR NOT listed"
            ).selectExpr("file_id", "coalesce(fault, 'unlisted') AS reason")
            return new_files.join(lookup(reasons), "file_id"), None

        def build_event_rows() -> tuple[DataFrame, DataFrame]:
            selected_ids = candidates.groupBy("match_id").agg(
                *aliased_columns(file_id=_SELECTED_FILE_ID)
            )
            selected_files = lookup(
                new_deliveries.join(selected_ids, ["match_id", "file_id"]).select(
                    "file_id", "match_id", *SCOPE_KEYS
                )
            )
            parsed_df = parse_deliveries(
                spread(new_files).drop("match_id").join(selected_files, "file_id")
            )
            staged_df = spill(as_stored_events(parsed_df))
            return range_partition_by_scope(
                staged_df, staged_df.count()
            ), selected_files.select("match_id")

        run_concurrently(
            warehouse.spark,
            lambda: write_batch_idempotently(
                deliveries_table, batch_id, lambda: (new_deliveries, None)
            ),
            lambda: write_batch_idempotently(
                quarantine_table, batch_id, build_quarantine_rows
            ),
            lambda: write_batch_idempotently(events_table, batch_id, build_event_rows),
        )

    validation_expr = f"struct(file_id, {', '.join(SCOPE_KEYS)}, fetched_at, fault, competition_id IS NOT NULL AS listed)"
    validated_files = screen_deliveries(files).join(
        match_list.select("match_id", *SCOPE_KEYS), "match_id", "left"
    )
    results_by_match = validated_files.groupBy("match_id").agg(
        *aliased_columns(verdicts=f"collect_set({validation_expr})")
    )
    return start_stateful_query(
        results_by_match.unionByName(files, allowMissingColumns=True),
        process_batch,
        warehouse,
        LIVE_EVENTS_TABLE,
        trigger_interval,
    )


def get_delivery_status(warehouse: Warehouse) -> DataFrame:
    """Return each match's :func:`start_deliveries_stream` status: stored, waiting for a readable file, or unlisted."""
    event_counts = (
        warehouse.table(LIVE_EVENTS_TABLE)
        .read()
        .groupBy("match_id")
        .agg(*aliased_columns(n_events="count(1)"))
    )
    return (
        warehouse.table(DELIVERIES_TABLE)
        .read()
        .groupBy("match_id")
        .agg(
            *aliased_columns(
                listed="bool_or(listed)",
                n_deliveries="count(1)",
                n_unreadable="count(fault)",
                file_id=_SELECTED_FILE_ID,
            )
        )
        .join(event_counts, "match_id", "left")
        .selectExpr(
            "match_id",
            "CASE WHEN NOT listed THEN 'unlisted' WHEN file_id IS NULL THEN 'waiting' ELSE 'stored' END AS status",
            "n_deliveries",
            "n_unreadable",
            "file_id",
            "coalesce(n_events, 0) AS n_events",
        )
    )


def start_volume_stream(
    events: DataFrame,
    match_list: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert total, late and unlisted row counts per competition and arrival hour into ``live_feed_volume``."""
    hourly_volume = (
        events.select("match_id", "competition_id", "received_at")
        .join(match_list.select("match_id", "kick_off"), "match_id", "left")
        .groupBy("competition_id", F.window("received_at", "1 hour"))
        .agg(
            *aliased_columns(
                n_rows="count(1)",
                n_unlisted="count_if(kick_off IS NULL)",
                n_late=f"count_if(received_at - kick_off > INTERVAL {LATENESS_THRESHOLD})",
                max_delay_seconds=f"bigint(floor({_seconds('max(received_at - kick_off)')}))",
            )
        )
        .selectExpr(
            "competition_id",
            "window.start AS window_start",
            "* EXCEPT (competition_id, window)",
        )
    )
    table = warehouse.table(VOLUME_TABLE)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch_idempotently(
            table,
            batch_id,
            lambda: (batch_df, batch_df.select("competition_id", "window_start")),
        )

    return start_stateful_query(
        hourly_volume, upsert_batch, warehouse, VOLUME_TABLE, trigger_interval
    )


def start_assisted_shots_stream(
    events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each shot and key pass pair received within ``ASSIST_JOIN_WINDOW`` to ``live_assisted_shots`` once.

    This is a stream-stream join of deduplicated inputs. Files may be read out of order and a watermark would drop late
    rows, so the state retains a few fields for every pass and assisted shot.
    """
    table = warehouse.table(ASSISTS_TABLE)

    def build_join_side(condition: str, alias: str, *columns: str) -> DataFrame:
        filtered_df = events.filter(condition).selectExpr(
            *EVENT_KEYS, "player_id", "received_at", *columns
        )
        return filtered_df.dropDuplicates(EVENT_KEYS).alias(alias)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch_idempotently(table, batch_id, lambda: (batch_df, None))

    outcome_exprs = f"{nan_to_null('shot_xg')} AS xg", f"{metrics.GOAL} AS is_goal"
    assisted_shots = (
        build_join_side(
            f"{metrics.SHOT} AND shot_key_pass_id IS NOT NULL",
            "shot",
            "shot_key_pass_id AS pass_id",
            *outcome_exprs,
        )
        .join(
            build_join_side("type = 'Pass'", "pass", "event_id AS pass_id"),
            ["match_id", "pass_id"],
        )
        .filter(
            f"abs(shot.received_at - pass.received_at) <= INTERVAL {ASSIST_JOIN_WINDOW}"
        )
        .selectExpr(
            "match_id",
            "shot.event_seq AS shot_seq",
            "pass.event_seq AS pass_seq",
            "shot.player_id AS shooter_id",
            "pass.player_id AS passer_id",
            "shot.xg",
            "shot.is_goal",
            "greatest(shot.received_at, pass.received_at) AS paired_at",
        )
    )
    return start_stateful_query(
        assisted_shots,
        append_batch,
        warehouse,
        ASSISTS_TABLE,
        trigger_interval,
        "append",
    )
