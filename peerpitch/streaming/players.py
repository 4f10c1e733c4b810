"""Streaming player statistics from a feed with duplicate and late events. Late events are never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peerpitch import metrics as definitions
from peerpitch.chart import DEFAULT_GROUP, MIN_MINUTES, Metric
from peerpitch.functions.clock import minutes
from peerpitch.functions.sql import aliased_columns, sum_exprs
from peerpitch.keys import EVENT_KEYS, PLAYER_SEASON_KEYS
from peerpitch.operators import playtime, ranking, seasons
from peerpitch.operators.filters import scopes_of, within
from peerpitch.sources.warehouse import Warehouse
from peerpitch.streaming.runner import write_batch_idempotently, start_stateful_query

TOTALS_TABLE = "live_player_totals"
MINUTES_TABLE = "live_match_minutes"
PERCENTILES_TABLE = "live_percentiles"

_TOTALS_MERGE_EXPRS = {
    **sum_exprs(["n_events"]),
    "last_received_at": "max(last_received_at)",
    **sum_exprs(definitions.TOTALS),
}


def _select_event_totals(events: DataFrame, *columns: str) -> DataFrame:
    total_exprs = (f"{sql} AS {name}" for name, sql in definitions.TOTALS.items())
    return events.filter("player_id IS NOT NULL").selectExpr(
        *PLAYER_SEASON_KEYS, *columns, *total_exprs
    )


def start_player_totals_stream(
    events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each player's thirteen season totals into ``live_player_totals``, deduplicating events first.

    Duplicates may arrive at any time, so the state cannot be bounded by a watermark. It holds every event key and each
    player's totals. Each micro-batch writes only the players it updated.
    """
    table = warehouse.table(TOTALS_TABLE)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch_idempotently(
            table, batch_id, lambda: (batch_df, batch_df.select(*PLAYER_SEASON_KEYS))
        )

    deduplicated_df = _select_event_totals(
        events, *EVENT_KEYS, "1L AS n_events", "received_at AS last_received_at"
    ).dropDuplicates(EVENT_KEYS)
    return start_stateful_query(
        deduplicated_df.groupBy(*PLAYER_SEASON_KEYS).agg(
            *aliased_columns(**_TOTALS_MERGE_EXPRS)
        ),
        upsert_batch,
        warehouse,
        TOTALS_TABLE,
        trigger_interval,
    )


def read_live_totals(warehouse: Warehouse) -> DataFrame:
    """Read the output of :func:`start_player_totals_stream`, casting the exact expected-goals sums to doubles."""
    return (
        warehouse.table(TOTALS_TABLE)
        .read()
        .selectExpr(
            *PLAYER_SEASON_KEYS, *definitions.report_columns(_TOTALS_MERGE_EXPRS)
        )
    )


def start_match_minutes_stream(
    events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert minutes played into ``live_match_minutes``, marked ``open`` until both halves end and then ``final``.

    A late substitution, card or period-end event still updates a final match. The state holds one row per match.
    """
    table = warehouse.table(MINUTES_TABLE)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        minutes_df = playtime.appearances_from_facts(batch_df).selectExpr(
            "match_id",
            "player_id",
            "if(match_end_ms IS NULL, 'open', 'final') AS status",
            f"if(match_end_ms IS NULL, NULL, {minutes('played_ms')}) AS minutes",
            "if(match_end_ms IS NULL, NULL, sent_off) AS sent_off",
        )
        write_batch_idempotently(
            table, batch_id, lambda: (minutes_df, batch_df.select("match_id"))
        )

    return start_stateful_query(
        playtime.collect_timing_facts(events),
        upsert_batch,
        warehouse,
        MINUTES_TABLE,
        trigger_interval,
    )


def start_percentiles_stream(
    events: DataFrame,
    position_map: DataFrame,
    metrics: Sequence[Metric],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    group: str = DEFAULT_GROUP,
    min_minutes: float = MIN_MINUTES,
) -> StreamingQuery:
    """Maintain a position group's percentiles in ``live_percentiles``, matching a batch run over all events so far.

    Totals are summed incrementally, and minutes are recomputed for matches whose state changed. Each affected pool is
    then re-ranked and overwritten in full, so players can enter or leave it, or change rank when only their peers have
    played. Unaffected scopes are neither read nor written.
    """
    partials_table, percentiles_table = (
        warehouse.player_table(PERCENTILES_TABLE + suffix) for suffix in ("_parts", "")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_matches = batch_df.filter("match_id IS NOT NULL")
        new_totals = batch_df.filter("match_id IS NULL").drop("facts")
        scopes = scopes_of(updated_matches)

        def merge_partials() -> tuple[DataFrame, DataFrame]:
            appearances = playtime.appearances_from_facts(updated_matches).select(
                "match_id", *PLAYER_SEASON_KEYS, "played_ms"
            )
            combined_df = new_totals.unionByName(appearances, allowMissingColumns=True)
            if partials_table.exists():
                existing_df = within(partials_table.read(), scopes)
                unchanged_df = existing_df.filter("match_id IS NOT NULL").join(
                    updated_matches, "match_id", "left_anti"
                )
                combined_df = combined_df.unionByName(
                    existing_df.filter("match_id IS NULL")
                ).unionByName(unchanged_df)
            agg_exprs = sum_exprs(["position_events", "played_ms", *definitions.TOTALS])
            return (
                combined_df.groupBy(*PLAYER_SEASON_KEYS, "position", "match_id").agg(
                    *aliased_columns(**agg_exprs)
                ),
                updated_matches,
            )

        def compute_percentiles() -> tuple[DataFrame, DataFrame]:
            partials = within(partials_table.read(), scopes).selectExpr(
                "*", "CAST(NULL AS struct<player: string>) AS named"
            )
            members = ranking.pool_members(
                seasons.seasons_from_partials(partials),
                position_map,
                min_minutes,
                group,
            )
            percentiles = ranking.compute_peer_percentiles(members, metrics)
            return (
                percentiles.selectExpr(
                    *PLAYER_SEASON_KEYS, "metric", "value", "percentile", "n_ranked"
                ),
                updated_matches,
            )

        write_batch_idempotently(partials_table, batch_id, merge_partials)
        write_batch_idempotently(percentiles_table, batch_id, compute_percentiles)

    event_totals = _select_event_totals(
        events, f"{seasons.FIELD_POSITION} AS position", "1L AS position_events"
    )
    stream_df = playtime.collect_timing_facts(events).unionByName(
        event_totals, allowMissingColumns=True
    )
    return start_stateful_query(
        stream_df, process_batch, warehouse, PERCENTILES_TABLE, trigger_interval
    )
