"""Command-line interface: one command per scheduled job, plus ``run`` to execute any plan."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from songtide.functions.dates import Days, day_range
from songtide.ingest import config, playlists, retention
from songtide.ingest.daily import STAGES, DailyRun
from songtide.ingest.logged_lookups import replay_lookups
from songtide.ingest.posts import process_post_tasks
from songtide.ingest.tracks import process_track_tasks, process_pending_lookups
from songtide.master import library, repairs
from songtide.master.load import QUARANTINE, insert_missing_rows, load_slice
from songtide.master.snapshots import MASTER
from songtide.plans.index import all_plans, parse_arguments
from songtide.session import build_session
from songtide.sources.dataset import DataSet
from songtide.sources.landing import (
    ArchivedLanding,
    CombinedLanding,
    FolderLanding,
    Landing,
    Landings,
)
from songtide.sources.tables import Table, Warehouse
from songtide.streaming import jobs, monitors

_STORE_PREFIX = "store:"
_LANDING_HELP = (
    "a template such as /data/%s/{folder}/*.tsv or, for reading, a .parquet archive or "
    f"{_STORE_PREFIX}FOLDER for a file store"
)

_OPTIONS = {
    "--data": {"required": True, "help": "the folder of the input tables"},
    "--warehouse": {
        "required": True,
        "help": "the folder of the tables that jobs write",
    },
    "--posts": {"required": True, "help": _LANDING_HELP % "posts"},
    "--tracks": {"required": True, "help": _LANDING_HELP % "tracks"},
    "--done": {"help": "a track landing whose folders need no lookup"},
    "--lookups": {
        "required": True,
        "help": "the template of a landing for the missing lookups",
    },
    "--quoted": {
        "action": "store_true",
        "help": "honour quotes in the landings that are read",
    },
    "--literal-folders": {
        "action": "store_true",
        "help": "do not undo %%XX in their folder names",
    },
    "--store": {"help": "the file store's folder, if it is not in the warehouse"},
    "--table": {
        "default": MASTER.name,
        "help": "the master table's name in the warehouse",
    },
    "--config": {
        "help": "a JSON configuration file, in place of the table run_configs"
    },
    "--day": {"required": True, "type": date.fromisoformat, "help": "the run date"},
    "--slice-start": {
        "type": date.fromisoformat,
        "help": "the first day; without it, all days",
    },
    "--slice-end": {
        "type": date.fromisoformat,
        "help": "the last day, if not the first",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse bad lines instead of quarantining them",
    },
    "--register": {
        "metavar": "NAME",
        "help": "also make the table known to the SQL catalog",
    },
    "--stages": {
        "nargs": "+",
        "choices": STAGES,
        "default": STAGES,
        "help": "the stages to run",
    },
    "--now": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "a time with its zone",
    },
    "--max-age-days": {
        "type": int,
        "default": retention.MAX_AGE_DAYS,
        "help": "the age limit",
    },
    "--every": {
        "help": "an interval such as '5 minutes'; without it, catch up and end"
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it, show some rows"
    },
    "plan": {
        "choices": sorted(all_plans()),
        "metavar": "PLAN",
        "help": "see the command 'plans'",
    },
    "settings": {
        "nargs": "*",
        "metavar": "NAME=VALUE",
        "help": "the plan's keyword arguments",
    },
}


class Call:
    """A command's parsed arguments, with access to the tables and landing zones they specify."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    @property
    def data(self) -> DataSet:
        return DataSet(self.spark, self.args.data)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def master(self) -> Table:
        return self.warehouse.table(MASTER, self.args.table)

    @property
    def configs(self) -> DataFrame:
        if self.args.config:
            return config.read_config_file(self.spark, self.args.config, self.args.day)
        return self.data.read("run_configs")

    @property
    def days(self) -> Days:
        start = self.args.slice_start
        end = self.args.slice_end
        return day_range(start, end or start) if start else None

    @property
    def landings(self) -> Landings:
        return Landings(self.source("posts"), self.source("tracks"))

    @property
    def store(self) -> Table:
        if self.args.store:
            return Table(self.spark, self.args.store, retention.FILE_STORE)
        return self.warehouse.table(retention.FILE_STORE)

    def source(self, name: str, location: str | None = None) -> Landing:
        """Return the post or track landing zone to read; ``location`` defaults to its CLI option."""
        location = location or getattr(self.args, name)
        quoted = self.args.quoted
        if location.startswith(_STORE_PREFIX):
            return ArchivedLanding(
                self.spark, location.removeprefix(_STORE_PREFIX), name, quoted
            )
        if location.endswith(".parquet"):
            return ArchivedLanding(self.spark, location, quoted=quoted)
        escaped = not self.args.literal_folders
        return FolderLanding.from_template(
            self.spark, location, quoted=quoted, escaped=escaped
        )

    def target(self, template: str) -> FolderLanding:
        """Return a writable landing zone for the path template."""
        return FolderLanding.from_template(self.spark, template)


def queue_tasks(call: Call) -> None:
    """Queue a post task in the outbox for each community configured for the run date."""
    configs = call.configs
    config.queue_post_tasks(configs.filter(configs.dt == call.args.day), call.warehouse)


def ingest_posts(call: Call) -> None:
    """Process the queued post tasks."""
    messages = call.data.read("task_messages")
    listings = call.data.read("hot_listings")
    process_post_tasks(messages, listings, call.target(call.args.posts), call.warehouse)


def ingest_tracks(call: Call) -> None:
    """Process the queued track tasks."""
    posts = call.source("posts")
    tracks = call.target(call.args.tracks)
    messages = call.data.read("task_messages")
    process_track_tasks(messages, posts, call.data.catalog(), tracks, call.warehouse)


def replay_tracks(call: Call) -> None:
    """Rebuild the track landing zone from the catalog service's logged responses."""
    logs = call.data.read("search_responses"), call.data.read("detail_responses")
    replay_lookups(call.master.read(), *logs, call.target(call.args.tracks))


def import_master(call: Call) -> None:
    """Initialise a master table from the existing rows of a data set."""
    if call.master.exists():
        raise FileExistsError(f"there is a table at {call.master.path} already")
    call.master.append_scan(call.data.read("post_master"))


def load(call: Call) -> None:
    """Upsert landed data for one date, a date range or all dates into the master table."""
    quarantine = call.warehouse.table(QUARANTINE)
    load_slice(call.landings, call.master, quarantine, call.days, call.args.strict)
    if call.args.register:
        call.master.register(call.args.register)


def load_missing(call: Call) -> None:
    """Insert late-arriving rows without overwriting existing ones."""
    insert_missing_rows(
        call.landings, call.master, call.warehouse.table(QUARANTINE), call.days
    )


def load_retained(call: Call) -> None:
    """Expire old files in the file store and insert missing master rows from the remaining files."""
    tables = call.store, call.master, call.warehouse.table(QUARANTINE)
    _write_or_show(
        call, retention.load_retained(*tables, call.args.now, call.args.max_age_days)
    )


def take_over(call: Call) -> None:
    """Complete the pending lookups for another writer's landing zones, then load the data."""
    existing = call.landings
    lookups = call.target(call.args.lookups)
    process_pending_lookups(existing, call.data.catalog(), lookups, call.days)
    combined = Landings(existing.posts, CombinedLanding(existing.tracks, lookups))
    load_slice(combined, call.master, call.warehouse.table(QUARANTINE), call.days)


def daily(call: Call) -> None:
    """Run the daily pipeline for one date, from configuration to the master table."""
    DailyRun(
        configs=call.configs,
        listings=call.data.read("hot_listings"),
        catalog=call.data.catalog(),
        posts=call.target(call.args.posts),
        tracks=call.target(call.args.tracks),
        master=call.master,
        warehouse=call.warehouse,
    ).run(call.args.day, call.args.stages)


def refresh_playlists(call: Call) -> None:
    """Refresh the playlists configured for the run date."""
    listings = call.data.read("hot_listings")
    tracks = call.data.read("catalog_tracks")
    playlists.PlaylistRefresh(call.configs, listings, tracks, call.args.day).apply(
        call.warehouse
    )


def update_library(call: Call) -> None:
    """Merge the selected dates of the master table into the track library."""
    library.merge_into_library(call.master.read(call.days), call.warehouse)


def expire(call: Call) -> None:
    """Add newly landed files to the file store and delete those past the retention period."""
    retention.store_files(call.landings, call.store)
    retention.expire_files(call.store, call.args.now, call.args.max_age_days)


def repair_flags(call: Call) -> None:
    """Recompute the current and original flags of all posts."""
    repairs.repair_flags(call.master)


def repair_duplicates(call: Call) -> None:
    """Deduplicate the master table by post and date."""
    repairs.remove_duplicates(call.master, call.warehouse.table(repairs.REMOVED_ROWS))


def repair_quotes(call: Call) -> None:
    """Remove one level of CSV quoting from the text columns."""
    repairs.repair_quotes(call.master)


def repair_columns(call: Call) -> None:
    """Backfill missing liveness and duration values."""
    repairs.backfill_columns(call.master, call.data.read("audio_features"))


def repair_matches(call: Call) -> None:
    """Retry the catalog lookup for unmatched songs."""
    repairs.rematch(call.master, call.data.catalog())


def match_loosely(call: Call) -> None:
    """Fuzzy-match misspelt and free-form posts, storing each match with its method and score."""
    repairs.fuzzy_match_posts(call.master, call.data.catalog())


def stream_posts(call: Call) -> None:
    """Land posts as their task messages arrive."""
    messages = call.data.stream("task_messages")
    posts = call.target(call.args.posts)
    query = jobs.ingest_posts(
        messages, call.data, posts, call.warehouse, call.args.every
    )
    query.awaitTermination()


def stream_tracks(call: Call) -> None:
    """Look up songs as post files land."""
    posts = call.source("posts")
    tracks = call.target(call.args.tracks)
    completed = call.source("tracks", call.args.done) if call.args.done else None
    query = jobs.ingest_tracks(
        posts, call.data, tracks, call.warehouse, call.args.every, completed
    )
    query.awaitTermination()


def stream_master(call: Call) -> None:
    """Upsert into the master table as files land."""
    query = jobs.upsert_master(
        call.landings, call.master, call.warehouse, call.args.every
    )
    query.awaitTermination()


def monitor(call: Call) -> None:
    """Stream updates to the monitoring tables for messages, posts, artists and landing zones."""
    warehouse = call.warehouse
    trigger_interval = call.args.every
    queries = [
        monitors.watch_messages(
            call.data.stream("task_messages"), warehouse, trigger_interval
        ),
        monitors.watch_posts(
            call.data.stream("hot_listings"), warehouse, trigger_interval
        ),
        monitors.watch_artists(
            call.data.stream("hot_listings"), warehouse, trigger_interval
        ),
        monitors.watch_landings(call.landings, warehouse, trigger_interval),
    ]
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]


def run(call: Call) -> None:
    """Run a report or dry-run a job without modifying the data set."""
    plan = all_plans()[call.args.plan]
    _write_or_show(
        call,
        plan(call.spark, call.args.data, **parse_arguments(plan, call.args.settings)),
    )


def _write_or_show(call: Call, result: DataFrame) -> None:
    if call.args.output:
        result.write.parquet(call.args.output)
    else:
        result.show()


_MASTER_OPTIONS = ("--warehouse", "--table")
_LANDING_OPTIONS = ("--posts", "--tracks", "--quoted", "--literal-folders")
_RETENTION_OPTIONS = ("--store", "--now", "--max-age-days")
_SLICE_OPTIONS = ("--slice-start", "--slice-end")
_RUN_OPTIONS = ("--data", "--config", "--day")

COMMANDS: dict[Callable[[Call], None], tuple[str, ...]] = {
    daily: (*_RUN_OPTIONS, *_LANDING_OPTIONS, *_MASTER_OPTIONS, "--stages"),
    queue_tasks: (*_RUN_OPTIONS, "--warehouse"),
    ingest_posts: ("--data", "--posts", "--warehouse"),
    ingest_tracks: ("--data", *_LANDING_OPTIONS, "--warehouse"),
    replay_tracks: ("--data", "--tracks", *_MASTER_OPTIONS),
    import_master: ("--data", *_MASTER_OPTIONS),
    load: (
        *_LANDING_OPTIONS,
        *_MASTER_OPTIONS,
        *_SLICE_OPTIONS,
        "--strict",
        "--register",
    ),
    load_missing: (*_LANDING_OPTIONS, *_MASTER_OPTIONS, *_SLICE_OPTIONS),
    load_retained: (*_MASTER_OPTIONS, *_RETENTION_OPTIONS, "--output"),
    take_over: (
        "--data",
        *_LANDING_OPTIONS,
        "--lookups",
        *_MASTER_OPTIONS,
        *_SLICE_OPTIONS,
    ),
    refresh_playlists: (*_RUN_OPTIONS, "--warehouse"),
    update_library: (*_MASTER_OPTIONS, *_SLICE_OPTIONS),
    expire: (*_LANDING_OPTIONS, "--warehouse", *_RETENTION_OPTIONS),
    repair_flags: _MASTER_OPTIONS,
    repair_duplicates: _MASTER_OPTIONS,
    repair_quotes: _MASTER_OPTIONS,
    repair_columns: ("--data", *_MASTER_OPTIONS),
    repair_matches: ("--data", *_MASTER_OPTIONS),
    match_loosely: ("--data", *_MASTER_OPTIONS),
    stream_posts: ("--data", "--posts", "--warehouse", "--every"),
    stream_tracks: ("--data", *_LANDING_OPTIONS, "--done", "--warehouse", "--every"),
    stream_master: (*_LANDING_OPTIONS, *_MASTER_OPTIONS, "--every"),
    monitor: ("--data", *_LANDING_OPTIONS, "--warehouse", "--every"),
    run: ("plan", "settings", "--data", "--output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="songtide")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("plans", help="List the plans.").set_defaults(command=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, reusing the active Spark session if there is one."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if (
        getattr(args, "slice_end", None)
        and (args.slice_start or date.max) > args.slice_end
    ):
        parser.error("--slice-end needs a --slice-start that is not after it")
    if args.command is None:
        for name, plan in all_plans().items():
            print(f"{name}: {inspect.getdoc(plan)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("songtide").setLevel(logging.INFO)
    args.command(Call(SparkSession.getActiveSession() or build_session(), args))
