"""Command-line interface. Run ``python -m peerpitch COMMAND``, or pass ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from peerpitch.chart import DEFAULT_GROUP, MIN_MINUTES
from peerpitch.errors import PeerpitchError
from peerpitch.jobs import (
    build,
    compare,
    corrections,
    export,
    holdings,
    ingest,
    lineups,
    providers,
    refresh,
    repair,
    star,
    train,
)
from peerpitch.metrics import PROGRESSION_YARDS
from peerpitch.models.actions import EXPECTED_GOALS, PASS_COMPLETION
from peerpitch.operators.profiles import DataSource, Edition
from peerpitch.plans import ingestion, learning, live, peers, players, publishing, teams
from peerpitch.plans import providers as provider_plans
from peerpitch.session import build_session
from peerpitch.sources import schemas
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import EVENTS_TABLE, Warehouse
from peerpitch.streaming import feed
from peerpitch.streaming import players as live_players
from peerpitch.streaming.runner import read_parquet_stream

REPORTS = {
    name: report
    for module in (
        publishing,
        ingestion,
        players,
        peers,
        provider_plans,
        teams,
        learning,
        live,
    )
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__
    and list(inspect.signature(report).parameters)[:2] == ["spark", "folder"]
}
MODELS = {"xg": EXPECTED_GOALS, "passing": PASS_COMPLETION}
STREAMS = ("deliveries", "totals", "minutes", "percentiles", "volume", "assists")


def _scope(text: str) -> tuple[int, int]:
    competition, season = text.split(":")
    return int(competition), int(season)


_OPTIONS = {
    "--tables": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the folder of input tables",
    },
    "--warehouse": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the shared folder that holds outputs",
    },
    "--scope": {
        "type": _scope,
        "action": "append",
        "metavar": "COMPETITION:SEASON",
        "help": "repeatable; default all",
    },
    "--group": {
        "default": DEFAULT_GROUP,
        "help": "the position group (default %(default)s)",
    },
    "--min-minutes": {
        "type": int,
        "default": MIN_MINUTES,
        "help": "the minutes floor (default %(default)s)",
    },
    "--provider": {
        "default": DataSource.provider,
        "help": "the data provider that profiles credit",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on unreadable clocks and on any unfilled required column",
    },
    "--threshold": {
        "type": float,
        "default": PROGRESSION_YARDS,
        "help": "yards that make an action progressive",
    },
    "--league": {"required": True},
    "--season": {"required": True, "help": "such as 2023/24"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep polling, such as '30 seconds'; by default stop once caught up",
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files that one micro-batch reads",
    },
    "player": {"help": "the player's exact name"},
    "table": {
        "help": "a warehouse table, such as player_seasons, match_ledger or failed_matches"
    },
    "model": {"choices": MODELS},
    "stream": {"choices": STREAMS},
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of %(choices)s"},
}
_FOLDERS = ("--tables", "--warehouse")
_EDITION = ("--group", "--min-minutes", "--provider")


def command(*options: str) -> Callable:
    """Mark a method of :class:`Commands` as a subcommand that accepts the given options."""

    def decorator(method: Callable) -> Callable:
        method.options = options
        return method

    return decorator


class Commands:
    """Subcommand handlers. Each returns the DataFrame to print or write, if there is one."""

    def __init__(self, spark: SparkSession, arguments: argparse.Namespace):
        self.spark, self.arguments = spark, arguments
        self.tables = Tables(spark, arguments.tables) if "tables" in arguments else None
        self.warehouse = (
            Warehouse(spark, arguments.warehouse) if "warehouse" in arguments else None
        )

    def _edition(self) -> Edition:
        args = self.arguments
        return Edition(
            args.group, args.min_minutes, data_source=DataSource(args.provider)
        )

    def _events(self) -> DataFrame:
        return holdings.known_events(
            self.tables, self.warehouse, getattr(self.arguments, "scope", None)
        )

    @command(*_FOLDERS, "--scope", *_EDITION, "--strict")
    def refresh(self) -> DataFrame:
        """Run every stage: events, player-season table, profiles and manifests."""
        args = self.arguments
        return refresh.refresh(
            self.tables, self.warehouse, self._edition(), args.scope, args.strict
        )

    @command(*_FOLDERS, *_EDITION)
    def weekly(self) -> DataFrame:
        """Load missing matches and republish the seasons that changed; intended for scheduled runs."""
        return refresh.weekly_refresh(self.tables, self.warehouse, self._edition())

    @command(*_FOLDERS, "--scope")
    def ingest(self) -> DataFrame:
        """Ingest every listed match into the event table."""
        return ingest.ingest(self.tables, self.warehouse, self.arguments.scope)

    @command(*_FOLDERS)
    def store(self) -> DataFrame:
        """Store all cached matches and every listed match that can be loaded, and show the match ledger."""
        return ingest.store_everything(self.tables, self.warehouse)

    @command("--warehouse", "--scope")
    def audit(self) -> DataFrame:
        """Reconcile stored event counts with the match ledger, and list the matches that differ."""
        return repair.audit_store(self.warehouse, self.arguments.scope).filter(
            "state <> 'intact'"
        )

    @command(*_FOLDERS, "--scope")
    def repair(self) -> DataFrame:
        """Restore stored matches with missing or duplicate rows from their source files or the cache."""
        return repair.repair_store(self.tables, self.warehouse, self.arguments.scope)

    @command(*_FOLDERS)
    def lineups(self) -> DataFrame:
        """Save the starting line-ups, and check the minutes inferred from events against them."""
        return lineups.audit_lineups(self.tables.match_files, self.warehouse)

    @command(*_FOLDERS)
    def correct(self) -> DataFrame:
        """Replace stored matches with their latest deliveries."""
        cached = holdings.cached_matches(self.tables, self.warehouse)
        corrections.import_cached_matches(
            self.tables.match_events_or_empty, self.warehouse, cached
        )
        return corrections.merge_corrections(self.tables.match_files, self.warehouse)

    @command(*_FOLDERS, "--scope", "--strict", "--threshold")
    def build(self) -> DataFrame:
        """Rebuild the player-season table from the available events."""
        args = self.arguments
        return build.build_player_seasons(
            self._events(), self.warehouse, args.strict, args.threshold
        )

    @command(*_FOLDERS)
    def upsert(self) -> DataFrame:
        """Load missing matches and upsert their stats into the player-season table."""
        return refresh.upsert_player_seasons(self.tables, self.warehouse)

    @command(*_FOLDERS, "--scope", *_EDITION)
    def export(self) -> DataFrame:
        """Publish profiles and manifests from the stored player-season table."""
        return export.export_profiles(
            self.tables, self.warehouse, self._edition(), self.arguments.scope
        )

    @command(*_FOLDERS, "--scope")
    def star(self) -> DataFrame:
        """Build the team and league star schema, and show its team-match fact table."""
        star.build_star_schema(self.tables, self.warehouse, self.arguments.scope)
        return star.read_team_matches(self.warehouse)

    @command(*_FOLDERS)
    def upgrade(self) -> DataFrame:
        """Migrate older published profiles to the current schema version."""
        return export.upgrade_profiles(
            self.tables, self.warehouse, Edition().generated_at
        )

    @command("player", "--league", "--season", *_FOLDERS, "--group", "--min-minutes")
    def compare(self) -> DataFrame:
        """Show how one player compares with their peers."""
        args = self.arguments
        return compare.compare_player(
            args.player,
            args.league,
            args.season,
            self.tables,
            self.warehouse,
            args.group,
            args.min_minutes,
        )

    @command(*_FOLDERS)
    def inspect(self) -> DataFrame:
        """Count events by season and type, with examples. Reads the event table, falling back to the cache."""
        use_cache = (
            self.tables.has("match_events") and not self.warehouse.events.exists()
        )
        events = (
            self.tables.raw_match_events if use_cache else self.warehouse.events.read()
        )
        return providers.inspect_events(events, self.warehouse)

    @command(*_FOLDERS)
    def quarantine(self) -> DataFrame:
        """Quarantine invalid events and record why they failed validation."""
        return providers.quarantine_events(self._events(), self.warehouse)

    @command(*_FOLDERS)
    def sheets(self) -> DataFrame:
        """Merge the stat provider's sheets into one player table."""
        return providers.merge_stat_sheets(self.tables.stat_files, self.warehouse)

    @command("model", *_FOLDERS)
    def train(self) -> DataFrame:
        """Train and save a model, and show its evaluation on held-out matches."""
        model_spec = MODELS[self.arguments.model]
        train.train(model_spec, self._events(), self.warehouse)
        return self.warehouse.table(f"{model_spec.name}_evaluation").read()

    @command("model", *_FOLDERS)
    def score(self) -> DataFrame:
        """Score the available events with a saved model."""
        return train.score(MODELS[self.arguments.model], self._events(), self.warehouse)

    @command("stream", *_FOLDERS, "--every", "--files-per-batch")
    def stream(self) -> None:
        """Read an input table as a stream, and keep a live table up to date."""
        args = self.arguments
        tables = self.tables
        warehouse = self.warehouse
        name = "match_events"
        schema = schemas.MATCH_EVENTS
        if args.stream == "deliveries":
            name, schema = "match_files", schemas.MATCH_FILES
        stream_df = read_parquet_stream(
            self.spark, tables.path(name), schema, args.files_per_batch
        )
        match args.stream:
            case "deliveries":
                query = feed.start_deliveries_stream(
                    stream_df, tables.match_list, warehouse, args.every
                )
            case "totals":
                query = live_players.start_player_totals_stream(
                    stream_df, warehouse, args.every
                )
            case "minutes":
                query = live_players.start_match_minutes_stream(
                    stream_df, warehouse, args.every
                )
            case "percentiles":
                definitions = tables.position_map, tables.metrics
                query = live_players.start_percentiles_stream(
                    stream_df, *definitions, warehouse, args.every
                )
            case "volume":
                query = feed.start_volume_stream(
                    stream_df, tables.match_list, warehouse, args.every
                )
            case _:
                query = feed.start_assisted_shots_stream(
                    stream_df, warehouse, args.every
                )
        query.awaitTermination()

    @command("report", "--tables")
    def report(self) -> DataFrame:
        """Run a built-in report."""
        return REPORTS[self.arguments.report](self.spark, self.arguments.tables)

    @command("table", "--warehouse")
    def show(self) -> DataFrame:
        """Read a warehouse table."""
        return self.warehouse.read(self.arguments.table)

    @command("table", "--warehouse")
    def compact(self) -> None:
        """Compact the event table, a report or a live table into a single batch. Player tables never need it."""
        name = self.arguments.table
        (
            self.warehouse.events
            if name == EVENTS_TABLE
            else self.warehouse.table(name)
        ).compact()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="peerpitch", description="Match events to peer percentiles, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            subparser = subparsers.add_parser(
                name, help=method.__doc__, description=method.__doc__
            )
            subparser.set_defaults(run=method)
            for option in method.options:
                subparser.add_argument(option, **_OPTIONS[option])
            subparser.add_argument(
                "--output",
                metavar="FOLDER",
                help="write the whole result to this new Parquet folder",
            )
            subparser.add_argument(
                "--rows",
                type=int,
                default=20,
                help="otherwise, how many of its rows to print",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if the job raised a ``PeerpitchError``."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("peerpitch").setLevel(logging.INFO)
    try:
        result = arguments.run(Commands(build_session(), arguments))
    except PeerpitchError as error:
        print(f"peerpitch: {error}", file=sys.stderr)
        return 1
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None:
        result.show(arguments.rows, truncate=60)
    return 0
