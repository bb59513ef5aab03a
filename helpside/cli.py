"""Head-to-head basketball analytics on Spark."""

import argparse
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import SparkSession

from helpside.jobs.aggregate import aggregate_folders
from helpside.jobs.consolidate import SOURCES, consolidate
from helpside.jobs.ingest import ingest, ingest_and_publish, replay, write_work_list
from helpside.jobs.logs import ingest_logs
from helpside.jobs.publish import publish_rank_history, publish_raw_csv, publish_stored
from helpside.jobs.refresh import merge_batches, refresh_stats
from helpside.jobs.validate import validate_matchups
from helpside.plans import catalog, streams
from helpside.session import build_session
from helpside.sources.inputs import (
    FILES_PER_BATCH,
    read_documents,
    read_table,
    stream_raw_folders,
)
from helpside.sources.warehouse import Warehouse
from helpside.streaming.files import append_csv_files

Arguments = argparse.Namespace


def _aggregate(spark: SparkSession, args: Arguments) -> None:
    """Aggregate raw CSV season folders into players, matchups and stats CSV."""
    _print_published(
        aggregate_folders(spark, args.raw_dir, args.warehouse, args.seasons)
    )


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append the defender CSV files that have arrived since the last run to a matchups table."""
    append_csv_files(
        Warehouse(spark, args.warehouse), stream_raw_folders(spark, args.raw_dir)
    )


def _import(spark: SparkSession, args: Arguments) -> None:
    """Initialise the raw stores from the raw_roster and raw_matchups tables."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.import_rosters(read_table(spark, args.data_dir, "raw_roster"))
    warehouse.import_defender_files(read_table(spark, args.data_dir, "raw_matchups"))


def _write_work_list(spark: SparkSession, args: Arguments) -> None:
    """Write the list of URLs for a fetcher to download."""
    warehouse = Warehouse(spark, args.warehouse)
    stored = warehouse.raw_roster(), warehouse.defender_files.stored_keys()
    table = write_work_list(
        warehouse, *stored, args.base_url, args.seasons, not args.resume, args.division
    )
    print(table.commits()[-1].folder)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest saved pages into the raw stores."""
    captures = read_documents(spark, args.data_dir, "captures")
    ingest(Warehouse(spark, args.warehouse), captures, args.seasons, not args.resume)


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Ingest the pages of past runs, using each run's original mode."""
    captures = read_documents(spark, args.data_dir, "captures")
    runs = read_table(spark, args.data_dir, "scrape_runs")
    replay(Warehouse(spark, args.warehouse), captures, runs, args.seasons)


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Quarantine the stored rows that fail box score validation, and show the counts."""
    warehouse = Warehouse(spark, args.warehouse)
    validate_matchups(
        warehouse, warehouse.defender_files.read(args.seasons), args.seasons
    )
    for row in sorted(warehouse.load("reports/broken_rules").collect()):
        print(*row, sep="\t")


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact each raw store into one commit, and list the superseded folders."""
    warehouse = Warehouse(spark, args.warehouse)
    for store in (warehouse.rosters, warehouse.defender_files):
        store.compact()
        print(*store.superseded(), sep="\n")


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Build players, matchups and stats from the raw stores."""
    warehouse = Warehouse(spark, args.warehouse, args.csv)
    publish_stored(warehouse, args.seasons)
    _print_published(warehouse)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Ingest saved pages and publish; an interrupted run resumes from the last completed stage."""
    warehouse = Warehouse(spark, args.warehouse, args.csv)
    captures = read_documents(spark, args.data_dir, "captures")
    ingest_and_publish(
        warehouse, captures, args.run_name, args.seasons, not args.resume
    )
    _print_published(warehouse)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge newly fetched defender files and rebuild the stats of the affected seasons."""
    warehouse = Warehouse(spark, args.warehouse, args.csv)
    merge_batches(warehouse, read_table(spark, args.data_dir, "matchup_batches"))
    print(
        "Rebuilt:",
        ", ".join(refresh_stats(warehouse, warehouse.raw_roster())) or "nothing",
    )


def _consolidate(spark: SparkSession, args: Arguments) -> None:
    """Consolidate the latest version of each defender file into one store, recording its source."""
    consolidate(
        Warehouse(spark, args.warehouse), args.data_dir, args.sources or SOURCES
    )


def _backfill_history(spark: SparkSession, args: Arguments) -> None:
    """Backfill the history of end-of-day defender ranks."""
    table_names = ("raw_roster", "raw_matchups", "matchup_batches")
    inputs = [read_table(spark, args.data_dir, name) for name in table_names]
    publish_rank_history(Warehouse(spark, args.warehouse), *inputs, args.seasons)


def _export_raw(spark: SparkSession, args: Arguments) -> None:
    """Write the raw stores as CSV, with all their columns."""
    warehouse = Warehouse(spark, args.warehouse)
    stored = warehouse.rosters.read(args.seasons), warehouse.defender_files.read(
        args.seasons
    )
    for table in publish_raw_csv(warehouse, *stored, args.seasons):
        print(*table.folders().values(), sep="\n")


def _ingest_logs(spark: SparkSession, args: Arguments) -> None:
    """Load the fetcher's log files into a table of typed events."""
    ingest_logs(Warehouse(spark, args.warehouse), args.log_dir)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the data that has arrived since its last run."""
    job = catalog.discover_queries(streams)[args.stream]
    job(spark, args.data_dir, args.warehouse, args.files_per_batch).show()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query, and show its first rows or write the full result."""
    result = catalog.discover_queries(*catalog.MODULES)[args.query](
        spark, args.data_dir
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _print_published(warehouse: Warehouse) -> None:
    for name, table in warehouse.published.items():
        for season, folder in table.folders().items():
            print(name, season, folder, sep="\t")


def _query_name_argument(*modules: ModuleType) -> dict:
    return {
        "choices": list(catalog.discover_queries(*modules)),
        "metavar": "name",
        "help": "%(choices)s",
    }


_ARGUMENTS = {
    "raw_dir": {"help": "folder that holds the raw season folders, at any depth"},
    "data_dir": {"help": "folder that holds the input tables as NAME.parquet"},
    "log_dir": {"help": "folder that holds dDIVISION/logs/SEASON_DATE_TIME.log"},
    "warehouse": {"help": "folder for everything that the jobs store"},
    "run_name": {"help": "a new name for each run; repeat it to go on after a stop"},
    "base_url": {"help": "scheme and host of the site"},
    "query": _query_name_argument(*catalog.MODULES),
    "stream": _query_name_argument(streams),
    "--season": {
        "dest": "seasons",
        "action": "append",
        "help": "may be repeated; default: all",
    },
    "--division": {
        "type": int,
        "action": "append",
        "default": [],
        "help": "also list this division's roster page for each --season; may be repeated",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the defenders who already have a file",
    },
    "--csv": {"action": "store_true", "help": "publish as CSV instead of Parquet"},
    "--source": {
        "dest": "sources",
        "action": "append",
        "choices": SOURCES,
        "help": "may be repeated; default: all",
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "the most input files in a micro-batch; default: %(default)s",
    },
    "--output": {"help": "new folder to write the result to, as Parquet"},
}

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], list[str]]] = {
    "aggregate": (_aggregate, ["raw_dir", "warehouse", "--season"]),
    "append": (_append, ["raw_dir", "warehouse"]),
    "import": (_import, ["data_dir", "warehouse"]),
    "work-list": (
        _write_work_list,
        ["warehouse", "base_url", "--season", "--division", "--resume"],
    ),
    "ingest": (_ingest, ["data_dir", "warehouse", "--season", "--resume"]),
    "replay": (_replay, ["data_dir", "warehouse", "--season"]),
    "validate": (_validate, ["warehouse", "--season"]),
    "compact": (_compact, ["warehouse"]),
    "publish": (_publish, ["warehouse", "--season", "--csv"]),
    "run": (
        _run,
        ["data_dir", "warehouse", "run_name", "--season", "--resume", "--csv"],
    ),
    "refresh": (_refresh, ["data_dir", "warehouse", "--csv"]),
    "consolidate": (_consolidate, ["data_dir", "warehouse", "--source"]),
    "history": (_backfill_history, ["data_dir", "warehouse", "--season"]),
    "export-raw": (_export_raw, ["warehouse", "--season"]),
    "logs": (_ingest_logs, ["log_dir", "warehouse"]),
    "stream": (_stream, ["stream", "data_dir", "warehouse", "--files-per-batch"]),
    "query": (_query, ["query", "data_dir", "--output"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="helpside", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    args.run(build_session(), args)
