"""Ingest captured pages into the raw stores and publish the downstream tables."""

from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from helpside.distributed.joins import lookup_join
from helpside.jobs.publish import publish_stored
from helpside.operators.batches import explode_file_entries
from helpside.operators.captures import (
    validate_defender_pages,
    validate_roster_pages,
    get_latest_rosters,
    plan_writes,
    add_roster_outcomes,
    work_list,
)
from helpside.operators.pages import parse_defender_pages, parse_roster_records
from helpside.rules import DEFAULT_RULES, MAX_ATTEMPTS, Rules
from helpside.schemas import (
    FILE_KEY,
    FILE_LINEAGE_SCHEMA,
    ROSTER_KEY,
    with_lineage_columns,
)
from helpside.sources import filesystem
from helpside.sources.inputs import Seasons, filter_by_seasons, normalize_seasons
from helpside.sources.tables import Table
from helpside.sources.warehouse import Warehouse
from helpside.workspace import run_concurrently, pin, materialize_as_parquet


class _IngestMode(NamedTuple):
    """Strategy for setting ``from_scratch`` on pages and writing the resulting files."""

    mark: Callable[[DataFrame], DataFrame]
    write: Callable[[DataFrame], object]
    max_attempts: int


def write_work_list(
    warehouse: Warehouse,
    raw_roster: DataFrame,
    raw_matchups: DataFrame,
    base_url: str,
    seasons: Seasons = None,
    from_scratch: bool = False,
    new_divisions: Sequence[int] = (),
) -> Table:
    """Write the URLs that the external fetcher should capture next.

    To bootstrap a season with no roster yet, pass it in ``seasons`` with its ``new_divisions``.
    """
    if new_rosters := list(product(normalize_seasons(seasons), new_divisions)):
        unfetched = warehouse.spark.createDataFrame(new_rosters, ROSTER_KEY)
        raw_roster = raw_roster.unionByName(unfetched, allowMissingColumns=True)
    urls = work_list(raw_roster, raw_matchups, base_url, from_scratch)
    return warehouse.save("work_list", filter_by_seasons(urls, seasons))


def parse_rosters(captures: DataFrame) -> DataFrame:
    """Parse all roster pages and materialize the records so they are parsed only once."""
    return pin(parse_roster_records(captures, "run_id", "fetched_at"))


def ingest_rosters(
    warehouse: Warehouse, captures: DataFrame, seasons: Seasons = None
) -> None:
    """Upsert each roster that has a valid page, and quarantine failed pages and malformed rows."""
    captures = filter_by_seasons(captures, seasons)
    _store_rosters(warehouse, captures, parse_rosters(captures), seasons)


def audit_roster_pages(
    warehouse: Warehouse,
    captures: DataFrame,
    raw_roster: DataFrame,
    seasons: Seasons = None,
) -> DataFrame:
    """Quarantine roster pages with no records, and return each page's dry-run ingest outcome."""
    captures = filter_by_seasons(captures, seasons)
    validated = pin(validate_roster_pages(captures, parse_roster_records(captures)))
    _quarantine_roster_pages(warehouse, validated, seasons)
    return add_roster_outcomes(validated, raw_roster)


def ingest(
    warehouse: Warehouse,
    captures: DataFrame,
    seasons: Seasons = None,
    from_scratch: bool = True,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Update the raw stores from captured pages, and return the outcome for each file.

    Rosters are always upserted. Defender files are upserted if ``from_scratch``; otherwise only
    missing files are inserted. Stored data for a defender without a usable page is left unchanged.
    """

    def with_mode(pages: DataFrame) -> DataFrame:
        return pages.withColumn("from_scratch", lit(from_scratch))

    store = warehouse.defender_files
    mode = _IngestMode(
        with_mode, store.upsert if from_scratch else store.insert, max_attempts
    )
    return _ingest_pages(warehouse, captures, seasons, mode)


def replay(
    warehouse: Warehouse,
    captures: DataFrame,
    runs: DataFrame,
    seasons: Seasons = None,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Like ``ingest``, but use each page's own run mode. Unknown runs default to resume mode."""

    def with_mode(pages: DataFrame) -> DataFrame:
        run_modes = runs.select("run_id", "from_scratch")
        return lookup_join(pages, run_modes, ["run_id"], "left").fillna(
            {"from_scratch": False}
        )

    mode = _IngestMode(with_mode, warehouse.defender_files.upsert, max_attempts)
    return _ingest_pages(warehouse, captures, seasons, mode)


def _ingest_pages(
    warehouse: Warehouse, captures: DataFrame, seasons: Seasons, mode: _IngestMode
) -> DataFrame:
    captures = filter_by_seasons(captures, seasons)
    roster_records, pages = run_concurrently(
        warehouse.spark,
        lambda: parse_rosters(captures),
        lambda: materialize_as_parquet(parse_defender_pages(captures)),
    )
    _, write_plan = run_concurrently(
        warehouse.spark,
        lambda: _store_rosters(warehouse, captures, roster_records, seasons),
        lambda: _store_files(warehouse, roster_records, pages, seasons, mode),
    )
    return write_plan


def _store_rosters(
    warehouse: Warehouse,
    captures: DataFrame,
    roster_records: DataFrame,
    seasons: Seasons,
) -> None:
    malformed = roster_records.where(col("status") != "ok").select(
        "season", "division_id", "capture_id", "row_no", "status", "bad_values"
    )
    warehouse.rosters.upsert(get_latest_rosters(roster_records))
    warehouse.save("quarantine/roster_rows", malformed, seasons)
    _quarantine_roster_pages(
        warehouse, validate_roster_pages(captures, roster_records), seasons
    )


def _quarantine_roster_pages(
    warehouse: Warehouse, validated: DataFrame, seasons: Seasons
) -> None:
    warehouse.save(
        "quarantine/roster_pages", validated.where(col("status") != "ok"), seasons
    )


def _store_files(
    warehouse: Warehouse,
    roster_records: DataFrame,
    pages: DataFrame,
    seasons: Seasons,
    mode: _IngestMode,
) -> DataFrame:
    store = warehouse.defender_files
    # Select pages using only their metadata columns, so their entries are shuffled only once.
    validated = pin(validate_defender_pages(pages, roster_records, mode.max_attempts))
    is_usable = col("status") == "usable"
    write_plan = pin(
        plan_writes(mode.mark(validated.where(is_usable)), store.stored_keys(seasons))
    )
    to_write = write_plan.where(col("n_writes") > 0).withColumnRenamed(
        "fetched_at", "saved_at"
    )
    skipped = write_plan.where(col("n_writes") == 0).select(FILE_KEY)
    files = pages.select("capture_id", "entries").join(to_write, "capture_id")

    def save_files() -> None:
        mode.write(
            with_lineage_columns(
                explode_file_entries(files, "capture_id"), FILE_LINEAGE_SCHEMA
            )
        )
        warehouse.save("reports/saved_pages", to_write, seasons)

    run_concurrently(
        warehouse.spark,
        save_files,
        lambda: warehouse.save(
            "quarantine/pages", validated.where(~is_usable), seasons
        ),
        lambda: warehouse.save("reports/skipped_defenders", skipped, seasons),
    )
    return write_plan


def ingest_and_publish(
    warehouse: Warehouse,
    captures: DataFrame,
    run_name: str,
    seasons: Seasons = None,
    from_scratch: bool = True,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Ingest captured pages and publish the tables.

    Rerunning with the same ``run_name`` resumes after the last completed stage.
    """
    stages = {
        "ingested": lambda: ingest(warehouse, captures, seasons, from_scratch),
        "published": lambda: publish_stored(warehouse, seasons, rules),
    }
    for stage_name, run_stage in stages.items():
        marker_path = f"{warehouse.root}/runs/{run_name}/{stage_name}"
        if not filesystem.exists(warehouse.spark, marker_path):
            run_stage()
            filesystem.touch(warehouse.spark, marker_path)
