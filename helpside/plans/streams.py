"""Streaming jobs that process all data currently available in the input tables.

Rerunning a job with the same ``output_dir`` processes only the files added since the last run. Each
micro-batch reads up to ``files_per_batch`` files, which limits the work lost on failure.
"""

from pyspark.sql import DataFrame, SparkSession

from helpside.jobs.refresh import bootstrap_raw_stores
from helpside.schemas import DEFENDER_ROW_SCHEMA
from helpside.sources.inputs import FILES_PER_BATCH, read_table, stream_table
from helpside.sources.warehouse import Warehouse
from helpside.streaming import files, monitoring, pages, totals


def _get_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, output_dir) if output_dir else Warehouse.scratch(spark)


def incremental_matchup_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each incoming defender CSV once and return the resulting matchups table."""
    csv_stream = stream_table(spark, data_dir, "csv_files", files_per_batch)
    return files.append_csv_files(_get_warehouse(spark, output_dir), csv_stream)


def stream_replace_defender_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert incoming defender files and return the latest version of each."""
    batch_stream = stream_table(spark, data_dir, "matchup_batches", files_per_batch)
    latest_df = files.maintain_defender_files(
        _get_warehouse(spark, output_dir), batch_stream
    )
    return latest_df.select(*DEFENDER_ROW_SCHEMA, "entry_no", "batch_id")


def stream_defender_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the stats table from a stream of refreshed defender files."""
    warehouse = _get_warehouse(spark, output_dir)
    raw_roster_df = read_table(spark, data_dir, "raw_roster")
    bootstrap_raw_stores(
        warehouse, raw_roster_df, read_table(spark, data_dir, "raw_matchups")
    )
    batch_stream = stream_table(spark, data_dir, "matchup_batches", files_per_batch)
    return files.maintain_stats(warehouse, batch_stream)


def stream_attacker_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Compute attackers' adjusted usage from the latest version of each delivered file."""
    batch_stream = stream_table(spark, data_dir, "matchup_batches", files_per_batch)
    return totals.maintain_attacker_usage(
        _get_warehouse(spark, output_dir), batch_stream
    )


def stream_band_possessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each defender's running possession totals per height band."""
    matchup_stream = stream_table(spark, data_dir, "raw_matchups", files_per_batch)
    raw_roster_df = read_table(spark, data_dir, "raw_roster")
    return totals.maintain_band_possessions(
        _get_warehouse(spark, output_dir), matchup_stream, raw_roster_df
    )


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the latest valid capture and the fetch attempt count for each defender page."""
    capture_stream = stream_table(spark, data_dir, "captures", files_per_batch)
    return pages.maintain_pages(_get_warehouse(spark, output_dir), capture_stream).drop(
        "entries"
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Compute fetch volume and failure rate over sliding one-hour windows."""
    capture_stream = stream_table(spark, data_dir, "captures", files_per_batch)
    return monitoring.monitor_fetch_health(
        _get_warehouse(spark, output_dir), capture_stream
    )


def stream_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Detect bursts of failed fetches within each scraper run."""
    capture_stream = stream_table(spark, data_dir, "captures", files_per_batch)
    return monitoring.monitor_failure_bursts(
        _get_warehouse(spark, output_dir), capture_stream
    )


def stream_unconfirmed_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Find captured pages that contain a table but have no matching save event in the logs."""
    capture_stream = stream_table(spark, data_dir, "captures", files_per_batch)
    log_stream = stream_table(spark, data_dir, "scrape_logs", files_per_batch)
    return monitoring.monitor_unconfirmed_pages(
        _get_warehouse(spark, output_dir), capture_stream, log_stream
    )


def stream_delivery_lag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Compute delivered file counts and delivery lag per season and day."""
    batch_stream = stream_table(spark, data_dir, "matchup_batches", files_per_batch)
    return monitoring.monitor_delivery_lag(
        _get_warehouse(spark, output_dir), batch_stream
    )
