"""Ingest the fetcher's log files into an events table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, regexp_replace, when

from helpside.operators.logs import log_file_columns, add_line_numbers, parse_lines
from helpside.schemas import LOG_FILE_KEY
from helpside.sources import filesystem
from helpside.sources.inputs import read_lines, list_skipped_files
from helpside.sources.tables import KeyedTable
from helpside.sources.warehouse import Warehouse
from helpside.workspace import materialize_as_parquet


def ingest_logs(warehouse: Warehouse, log_dir: str) -> KeyedTable:
    """Write one event per line of every ``dDIVISION/logs/SEASON_DATE_TIME.log`` in ``log_dir``.

    Events are upserted per file, so a file can be reloaded after it grows, and its events are
    retained if it is deleted. Empty files and files that don't match the pattern are quarantined.
    """
    spark = warehouse.spark
    root_depth = sum(map(bool, filesystem.qualified(spark, log_dir).split("/")))
    relative_path = regexp_replace("file_path", rf"\A(?:[^/]+/+){{{root_depth}}}", "")
    metadata_columns = log_file_columns()

    def with_file_metadata(df: DataFrame) -> DataFrame:
        return df.withColumn("file_path", relative_path).withColumns(metadata_columns)

    lines = materialize_as_parquet(
        with_file_metadata(read_lines(spark, log_dir)).withColumnRenamed(
            "line", "log_line"
        )
    )
    is_log = isnotnull("started_at")
    skipped_files = with_file_metadata(list_skipped_files(spark, log_dir)).select(
        "file_path", "started_at"
    )
    rejected_files = (
        lines.where(~is_log)
        .select(skipped_files.columns)
        .distinct()
        .union(skipped_files)
    )
    reason = when(is_log, "empty").otherwise("stray_file").alias("reason")
    warehouse.save("quarantine/log_files", rejected_files.select("file_path", reason))

    events = parse_lines(
        add_line_numbers(lines.where(is_log)), "file_path", "line_no", *metadata_columns
    )
    path = f"{warehouse.root}/tables/log_events"
    table = KeyedTable(spark, path, dict(events.dtypes), LOG_FILE_KEY)
    table.upsert(events)
    return table
