"""Incrementally update tables as defender files arrive, as CSV or as typed batches."""

from pyspark.sql import DataFrame

from helpside.jobs.refresh import refresh_stats, select_newer_rows
from helpside.operators.csv_files import DEFENDER, QUARANTINE_SCHEMA, scan_files
from helpside.operators.tables import build_matchups_table
from helpside.rules import DEFAULT_RULES, Rules
from helpside.schemas import MATCHUPS_SCHEMA
from helpside.sources.inputs import repartition_small_scan
from helpside.sources.tables import AppendTable
from helpside.sources.warehouse import Warehouse
from helpside.streaming.runner import process_available_batches
from helpside.workspace import run_concurrently


def append_csv_files(warehouse: Warehouse, stream_df: DataFrame) -> DataFrame:
    """Ingest each new defender CSV exactly once and return the cumulative matchups table."""
    spark = warehouse.spark
    folder = warehouse.stream_dir("csv_files")
    matchups = AppendTable(spark, f"{folder}/matchups", MATCHUPS_SCHEMA)
    quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def append_batch(batch_df: DataFrame, label: str) -> None:
        scan = scan_files(
            repartition_small_scan(batch_df, "file_path"), kinds=(DEFENDER,)
        )
        run_concurrently(
            spark,
            lambda: matchups.append(build_matchups_table(scan.matchups), label),
            lambda: quarantine.append(scan.quarantine, label),
        )

    process_available_batches(stream_df, folder, append_batch)
    return matchups.read()


def maintain_defender_files(warehouse: Warehouse, stream_df: DataFrame) -> DataFrame:
    """Upsert the latest version of each file into the defender table and return its rows."""
    _upsert_batches(warehouse, stream_df, "defender_files")
    return warehouse.defender_files.read()


def maintain_stats(
    warehouse: Warehouse, stream_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert incoming files, republish the affected seasons and return the stats table.

    Ranks depend on a whole season, so they are recomputed after all available input is stored.
    """
    _upsert_batches(warehouse, stream_df, "stats")
    refresh_stats(warehouse, warehouse.raw_roster(), rules)
    return warehouse.stats.read()


def _upsert_batches(warehouse: Warehouse, stream_df: DataFrame, job_name: str) -> None:
    table = warehouse.defender_files

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(select_newer_rows(table, batch_df), label)

    process_available_batches(stream_df, warehouse.stream_dir(job_name), upsert_batch)
