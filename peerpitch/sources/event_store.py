"""Warehouse storage for events, with a ledger that tracks the stored matches::

    rows/run=0000000003/competition_id=11/season_id=27/...    the events added by a load
    ledger/run=0000000003/...                                 one row per match in that load
    commits/0000000003.json                                   written last; lists the committed loads

Events and ledger are committed atomically, so they stay consistent if a job is interrupted. Match existence checks,
season sizes and changed seasons all come from the ledger, which is hundreds of times smaller than the events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from peerpitch.errors import RoundTripError
from peerpitch.functions.sql import aliased_columns, literal, literal_list, quoted
from peerpitch.keys import SCOPE_KEYS
from peerpitch.sources.paths import HadoopPath
from peerpitch.sources.runs import RunDirectories
from peerpitch.sources.schemas import EXTRAS, STORED_COLUMNS, STORED_EVENTS
from peerpitch.sources.stored import write_parquet
from peerpitch.staging import lookup, narrow_scans

LEDGER_ARRAY_COLUMNS = ("extra_columns", "extra_types", "dropped_columns")
_LEDGER_SCHEMA = """match_id bigint, competition_id bigint, season_id bigint, file_id bigint, n_events bigint,
    extra_columns array<string>, extra_types array<string>, dropped_columns array<string>, replaced_run bigint"""

_EMPTY_COMMIT_METADATA = {
    "loads": [],
    "corrections": [],
    "lost_loads": [],
    "lost_files": [],
}

# The schema of Spark's ``binaryFile`` source, and a file's path relative to ``rows``: run, scope and file name.
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCOPE_SCHEMA = "competition_id bigint, season_id bigint"
_RELATIVE_FILE_PATH = (
    f"substring_index(_metadata.file_path, '/', -{len(SCOPE_KEYS) + 2})"
)

# Aggregate that widens a column's types across loads to the narrowest type that can hold all their values.
_WIDEST_TYPE = """CASE WHEN min(data_type) = max(data_type) THEN min(data_type)
    WHEN bool_and(data_type IN ('bigint', 'double')) THEN 'double'
    WHEN bool_and(data_type IN ('array<bigint>', 'array<double>')) THEN 'array<double>'
    WHEN bool_and(startswith(data_type, 'array')) THEN 'array<string>' ELSE 'string' END"""


def _get_loads_with_events(metadata: dict) -> list[int]:
    return [run for run in metadata["loads"] if run not in metadata["lost_loads"]]


class EventStore(RunDirectories):
    """Stores the flattened events of complete matches, partitioned by load and scope.

    Writes take the events and a ``matches`` DataFrame with one row per match: ``match_id``, the scope keys and, for
    matches loaded from a file, ``file_id``, ``extra_columns``, ``extra_types`` and ``dropped_columns``.
    """

    def ledger(self, after: int = -1) -> DataFrame:
        """Return one row per stored match with its ``n_events`` and ``run``, optionally only since version ``after``."""
        metadata = self._last_note() if self.exists() else _EMPTY_COMMIT_METADATA
        entries = self._loads(
            "ledger", _LEDGER_SCHEMA, [run for run in metadata["loads"] if run > after]
        )
        return self._current(entries, metadata, after).drop("replaced_run")

    def read(self, after: int = -1) -> DataFrame:
        """Read all events, or only those stored since version ``after``. Filters on the scope keys prune partitions."""
        metadata = self._last_note()
        events = self._events(
            metadata, [run for run in _get_loads_with_events(metadata) if run > after]
        )
        return self._current(events, metadata, after).selectExpr(*STORED_COLUMNS)

    def salvage(self) -> DataFrame:
        """Read the events, skipping the corrupt files and missing loads that would make :meth:`read` fail."""
        metadata = self._last_note()
        events = self._events(
            metadata, self._loads_in_place(metadata), ignoreCorruptFiles=True
        )
        return self._current(events, metadata).selectExpr(*STORED_COLUMNS)

    def vanished_loads(self) -> list[int]:
        """Return the loads whose event directory is missing."""
        metadata = self._last_note()
        return sorted(
            {*_get_loads_with_events(metadata)} - {*self._loads_in_place(metadata)}
        )

    def unreadable_files(self) -> DataFrame:
        """Return the ``run``, scope and relative path (``place``) of files yielding no rows. Loads never write empty files."""
        metadata = self._last_note()
        file_columns = ["run", *SCOPE_KEYS, f"{_RELATIVE_FILE_PATH} AS place"]
        if not (runs := self._loads_in_place(metadata)):
            return self._loads("rows", f"{_SCOPE_SCHEMA}, place string", [])
        all_files = self._events(
            metadata,
            runs,
            f"{_FILE_LISTING_SCHEMA}, {_SCOPE_SCHEMA}",
            format="binaryFile",
        ).selectExpr(*file_columns)
        readable_files = (
            self._events(metadata, runs, ignoreCorruptFiles=True)
            .selectExpr(*file_columns)
            .distinct()
        )
        return all_files.join(readable_files, all_files.columns, "left_anti")

    def write_off(self, loads: Sequence[int], file_paths: Sequence[str]) -> None:
        """Mark missing loads and unreadable files as lost so that later reads skip them. No files are moved or deleted."""
        metadata = self._last_note()
        updates = {
            "lost_loads": [*metadata["lost_loads"], *loads],
            "lost_files": [*metadata["lost_files"], *file_paths],
        }
        self._finish(self._next_run(), metadata | updates)

    def extra_types(self) -> DataFrame:
        """Return each extra ``column_name`` in the ledger with a ``data_type`` wide enough for all its stored values."""
        column_types = self.ledger().selectExpr(
            "inline(arrays_zip(extra_columns, extra_types)) AS (column_name, data_type)"
        )
        return (
            column_types.distinct()
            .groupBy("column_name")
            .agg(*aliased_columns(data_type=_WIDEST_TYPE))
        )

    def read_with(self, *names: str) -> DataFrame:
        """Read the events with a typed column for each given extra key. Unknown keys become null string columns."""
        requested_types = self.extra_types().filter(
            f"array_contains(array({literal_list(names)}), column_name)"
        )
        types = dict.fromkeys(names, "string") | dict(requested_types.take(len(names)))
        extras_map = f"CAST({EXTRAS} AS map<string, variant>)"
        return self.read().selectExpr(
            "*",
            *(
                f"try_cast({extras_map}[{literal(name)}] AS {types[name]}) AS {quoted(name)}"
                for name in names
            ),
        )

    def append(self, events: DataFrame, matches: DataFrame) -> None:
        """Append new matches. They must not already be in the store."""
        self._write(
            events,
            matches,
            self._last_note() if self.exists() else _EMPTY_COMMIT_METADATA,
        )

    def replace(self, events: DataFrame, matches: DataFrame) -> None:
        """Write new versions of existing matches. The ledger records which load held the previous version."""
        previous_runs = self.ledger().selectExpr("match_id", "run AS replaced_run")
        self._write(
            events,
            matches.join(previous_runs, "match_id", "left"),
            self._last_note(),
            is_correction=True,
        )

    def compact(self) -> None:
        """Compact all loads into a single load."""
        if len(self._last_note()["loads"]) > 1:
            self._write(
                self.read().hint("rebalance", *SCOPE_KEYS),
                self.ledger().drop("run"),
                _EMPTY_COMMIT_METADATA,
            )

    def _last_note(self) -> dict:
        return _EMPTY_COMMIT_METADATA | super()._last_note()

    def _loads_in_place(self, metadata: dict) -> list[int]:
        return [
            run
            for run in _get_loads_with_events(metadata)
            if HadoopPath(self.spark, self._folder(run)).exists()
        ]

    def _loads(
        self, subdir: str, schema: str, runs: list[int], **options: str | bool
    ) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], f"{schema}, run bigint").limit(0)
        return self._scan(
            StructType.fromDDL(schema),
            (self._folder(run, subdir) for run in runs),
            subdir,
            **options,
        )

    def _events(
        self,
        metadata: dict,
        runs: list[int],
        schema: str = STORED_EVENTS,
        **options: str | bool,
    ) -> DataFrame:
        """Read the runs' events. Spark applies the path filter during file listing, so lost files are never opened."""
        df = self._loads("rows", schema, runs, **options)
        return (
            df.filter(
                f"{_RELATIVE_FILE_PATH} NOT IN ({literal_list(metadata['lost_files'])})"
            )
            if runs and metadata["lost_files"]
            else df
        )

    def _current(self, df: DataFrame, metadata: dict, after: int = -1) -> DataFrame:
        if not (corrections := [run for run in metadata["corrections"] if run > after]):
            return df
        replaced = self._loads("ledger", _LEDGER_SCHEMA, corrections).selectExpr(
            "match_id", "replaced_run AS run"
        )
        return df.join(lookup(replaced), ["match_id", "run"], "left_anti").select(
            *df.columns
        )

    def _write(
        self,
        events: DataFrame,
        matches: DataFrame,
        metadata: dict,
        is_correction: bool = False,
    ) -> None:
        """Write and commit a load. Ledger counts come from reading the events back and must sum to the rows written."""
        run = self._next_run()
        events_observation = Observation()
        ledger_observation = Observation()
        observed_events = events.selectExpr(*STORED_COLUMNS).observe(
            events_observation, *aliased_columns(n_rows="count(1)")
        )
        # Each task of a partitioned write sorts all its rows, so the input split size determines its memory use.
        with narrow_scans(self.spark):
            write_parquet(observed_events, self._folder(run), SCOPE_KEYS)
        event_counts = (
            self._loads("rows", STORED_EVENTS, [run])
            .groupBy("match_id")
            .agg(*aliased_columns(n_events="count(1)"))
        )
        entries = (
            self._loads("ledger", _LEDGER_SCHEMA, [])
            .unionByName(
                matches.drop("n_events").join(event_counts, "match_id", "left"),
                allowMissingColumns=True,
            )
            .selectExpr(
                "match_id",
                *SCOPE_KEYS,
                "file_id",
                "coalesce(n_events, 0) AS n_events",
                *(
                    f"coalesce({name}, array()) AS {name}"
                    for name in LEDGER_ARRAY_COLUMNS
                ),
                "replaced_run",
            )
            .observe(
                ledger_observation,
                *aliased_columns(n_rows="coalesce(sum(n_events), 0)"),
            )
        )
        write_parquet(entries, self._folder(run, "ledger"))
        n_written = events_observation.get["n_rows"]
        n_in_ledger = ledger_observation.get["n_rows"]
        if n_in_ledger != n_written:
            raise RoundTripError(
                f"{self._folder(run)} holds {n_in_ledger} listed rows after {n_written} were written"
            )
        corrections = metadata["corrections"] + [run] * is_correction
        self._finish(
            run,
            metadata | {"loads": [*metadata["loads"], run], "corrections": corrections},
        )
