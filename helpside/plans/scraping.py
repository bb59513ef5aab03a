"""Queries that parse, audit and ingest captured pages and analyze scraper logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from helpside.functions.measures import total_poss
from helpside.jobs.ingest import (
    audit_roster_pages,
    ingest,
    ingest_rosters,
    ingest_and_publish,
    parse_rosters,
    replay,
    write_work_list,
)
from helpside.operators import pages
from helpside.operators.captures import (
    get_fetch_outcomes,
    get_latest_rosters,
    find_partial_captures,
    build_refetch_list,
)
from helpside.operators.changes import diff_rosters
from helpside.operators.logs import summarize_error_causes, log_events, summarize_runs
from helpside.schemas import DEFENDER_ROW_SCHEMA, FILE_KEY
from helpside.sources.inputs import read_documents, read_table
from helpside.sources.warehouse import Warehouse
from helpside.workspace import run_concurrently

BASE_URL = "https://stats.example"


def _read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "captures")


def _create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.import_defender_files(read_table(spark, data_dir, "raw_matchups"))
    return warehouse


def _read_stored_lines(warehouse: Warehouse) -> DataFrame:
    return warehouse.defender_files.read().select(*DEFENDER_ROW_SCHEMA, "capture_id")


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first table of each captured page into rows of cell text and links."""
    return pages.table_rows(_read_captures(spark, data_dir))


def html_roster_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse roster pages into typed player records, with a reason for each malformed row."""
    return pages.parse_roster_records(_read_captures(spark, data_dir)).drop(
        "bad_values"
    )


def html_matchup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first table of each captured defender page into typed columns, mapped by header."""
    return pages.page_rows(
        pages.parse_defender_pages(_read_captures(spark, data_dir)), "season", "slug"
    )


def first_successful_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first of up to ten attempts with a table, if any, per run and defender page."""
    attempts = pages.filter_defender_pages(read_table(spark, data_dir, "captures"))
    return get_fetch_outcomes(attempts.withColumn("has_table", pages.contains_table()))


def partial_capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful captures with fewer rows than another copy of the same page."""
    return find_partial_captures(
        _read_captures(spark, data_dir), read_table(spark, data_dir, "raw_matchups")
    )


def fetch_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the URLs that a resumed scrape must fetch."""
    raw_roster = read_table(spark, data_dir, "raw_roster")
    raw_matchups = read_table(spark, data_dir, "raw_matchups")
    return write_work_list(
        Warehouse.scratch(spark), raw_roster, raw_matchups, BASE_URL
    ).read()


def refetch_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs for stored files with too few rows, or fewer than a capture of their page."""
    raw_matchups = read_table(spark, data_dir, "raw_matchups")
    return build_refetch_list(_read_captures(spark, data_dir), raw_matchups, BASE_URL)


def roster_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that ingesting captured roster pages would apply."""
    new_rosters = get_latest_rosters(parse_rosters(_read_captures(spark, data_dir)))
    return diff_rosters(read_table(spark, data_dir, "raw_roster"), new_rosters)


def ingest_roster_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert whole rosters from captured pages and return the roster store."""
    warehouse = Warehouse.scratch(spark)
    warehouse.import_rosters(read_table(spark, data_dir, "raw_roster"))
    ingest_rosters(warehouse, _read_captures(spark, data_dir))
    return warehouse.rosters.read()


def roster_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each roster fetch's record count or failure reason, and the resulting roster state."""
    raw_roster = read_table(spark, data_dir, "raw_roster")
    return audit_roster_pages(
        Warehouse.scratch(spark), _read_captures(spark, data_dir), raw_roster
    )


def sink_raw_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest captured roster pages into an empty warehouse and return the roster store."""
    warehouse = Warehouse.scratch(spark)
    ingest_rosters(warehouse, _read_captures(spark, data_dir))
    return warehouse.rosters.read()


def ingest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest captured pages into an empty warehouse and return the defender store."""
    warehouse = Warehouse.scratch(spark)
    ingest(warehouse, _read_captures(spark, data_dir))
    return _read_stored_lines(warehouse)


def ingest_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the file of each defender with a usable capture and return the defender store."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    ingest(warehouse, _read_captures(spark, data_dir), from_scratch=True)
    return _read_stored_lines(warehouse)


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only defenders with no existing file and return the defender store."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    ingest(warehouse, _read_captures(spark, data_dir), from_scratch=False)
    return _read_stored_lines(warehouse)


def replay_scrape_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each run in its original mode and return each file's source capture and size."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    runs = read_table(spark, data_dir, "scrape_runs")
    writes = replay(warehouse, _read_captures(spark, data_dir), runs).select(
        *FILE_KEY, "capture_id", "run_id", "n_writes"
    )
    file_stats = warehouse.defender_files.summarize(
        count("*").alias("n_rows"), total_poss().alias("poss_total")
    )
    stats_with_lineage = file_stats.join(writes, FILE_KEY, "left").fillna(
        {"n_writes": 0}
    )
    return stats_with_lineage.select(*writes.columns, "n_rows", "poss_total")


def pages_to_defender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both stores from captured pages, publish all tables and return the stats."""
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.import_rosters(read_table(spark, data_dir, "raw_roster")),
        lambda: warehouse.import_defender_files(
            read_table(spark, data_dir, "raw_matchups")
        ),
    )
    ingest_and_publish(warehouse, _read_captures(spark, data_dir), run_name="first")
    return warehouse.stats.read()


def parse_scrape_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scraper log lines into typed events."""
    return log_events(read_table(spark, data_dir, "scrape_logs"))


def scrape_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the progress, failures and throughput of each scraper run."""
    runs = read_table(spark, data_dir, "scrape_runs")
    return summarize_runs(runs, parse_scrape_logs(spark, data_dir))


def scrape_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scraper errors by day and cause, with time lost and recoveries after retry."""
    return summarize_error_causes(read_table(spark, data_dir, "scrape_logs"))
