"""Extract starting line-ups from the nested fields that ingest drops, and validate inferred minutes against them."""

from pyspark.sql import DataFrame

from peerpitch.functions.sql import aliased_columns
from peerpitch.keys import SCOPE_KEYS
from peerpitch.operators import lineups
from peerpitch.operators.playtime import TIMING_COLUMNS
from peerpitch.sources.deliveries import one_row_per_file, parse_deliveries
from peerpitch.sources.warehouse import Warehouse
from peerpitch.staging import (
    lookup_with_row_count,
    materialize_with_metrics,
    run_concurrently,
    spill,
    spread,
)

LINEUPS_TABLE = "starting_lineups"
UNREADABLE_TABLE = "matches_without_readable_file"

_REQUIRED_COLUMNS = [
    *("file_id", "fetched_at", "fault", "element_no", "formation", "lineup"),
    *(name for name in TIMING_COLUMNS if name not in SCOPE_KEYS),
]


def audit_lineups(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compare each player's line-up minutes with those inferred from events, using each match's latest readable file.

    Line-ups are saved to ``starting_lineups``, and matches with no readable file to ``matches_without_readable_file``.
    Each file body is parsed once, and only the columns needed to compute playing time are kept.
    """
    parsed = spill(
        lineups.with_lineup(
            parse_deliveries(spread(files), keeping=[lineups.TACTICS_COLUMN])
        ).select(*_REQUIRED_COLUMNS)
    )
    agg_exprs = aliased_columns(
        file_id="max(if(fault IS NULL, struct(fetched_at, file_id), NULL)).file_id",
        n_files="count(1)",
        last_fault="max(struct(fetched_at, file_id, fault)).fault",
    )
    matches, counts = materialize_with_metrics(
        one_row_per_file(parsed).groupBy("match_id").agg(*agg_exprs), n="count(1)"
    )
    events = parsed.join(
        lookup_with_row_count(matches.select("file_id"), counts["n"]),
        "file_id",
        "left_semi",
    )
    starters, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(LINEUPS_TABLE, lineups.starting_lineups(events)),
        lambda: warehouse.save(
            UNREADABLE_TABLE, matches.filter("file_id IS NULL").drop("file_id")
        ),
    )
    return lineups.audit_minutes(events, starters)
