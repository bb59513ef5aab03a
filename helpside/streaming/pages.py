"""Ingest defender pages as they are fetched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct

from helpside.distributed.ordering import first_per_group
from helpside.operators.captures import (
    PAGE_KEY,
    get_first_successful_captures,
    latest_first_order,
)
from helpside.operators.pages import sum_entry_possessions, parse_defender_pages
from helpside.schemas import PAGE_SCHEMA, to_ddl
from helpside.sources.inputs import repartition_small_scan
from helpside.sources.tables import AppendTable, KeyedTable
from helpside.sources.warehouse import Warehouse
from helpside.streaming.runner import process_available_batches

_PAGE_VERSION_SCHEMA = {
    "season": "string",
    "slug": "bigint",
    "capture_id": "bigint",
    "n_rows": "bigint",
    "entries": f"array<struct<row_no int, {to_ddl(PAGE_SCHEMA)}>>",
}
_ATTEMPTS_SCHEMA = {
    **_PAGE_VERSION_SCHEMA,
    "run_id": "bigint",
    "attempt": "int",
    "fetched_at": "timestamp",
    "has_table": "boolean",
}
_PAGE_STATE_SCHEMA = {
    **_PAGE_VERSION_SCHEMA,
    "poss_total": "double",
    "n_runs": "bigint",
    "n_attempts": "bigint",
}


def compute_page_states(attempts: DataFrame) -> DataFrame:
    """Return each page's run count, attempt count and current version.

    The current version is the latest non-empty capture among each run's first successful one.
    """
    candidates = get_first_successful_captures(attempts.drop("entries")).where(
        col("n_rows") > 0
    )
    latest_captures = first_per_group(
        candidates, PAGE_KEY, latest_first_order()
    ).select(*PAGE_KEY, "capture_id")
    attempts_per_run = attempts.groupBy(*PAGE_KEY, "run_id").agg(
        countDistinct("attempt").alias("tries")
    )
    page_stats = attempts_per_run.groupBy(PAGE_KEY).agg(
        count("*").alias("n_runs"), F.sum("tries").alias("n_attempts")
    )
    page_versions = attempts.where(col("n_rows") > 0).select(*_PAGE_VERSION_SCHEMA)
    return (
        page_stats.join(latest_captures, PAGE_KEY, "left")
        .join(page_versions, [*PAGE_KEY, "capture_id"], "left")
        .withColumn("poss_total", sum_entry_possessions())
    )


def maintain_pages(warehouse: Warehouse, captures: DataFrame) -> DataFrame:
    """Maintain the current valid version of each defender page, with typed rows in ``entries``.

    A late-arriving capture can replace a run's selected capture and restore an older version.
    Every attempt is therefore parsed once and stored, and a page's state is recomputed whenever
    one of its attempts arrives.
    """
    spark = warehouse.spark
    stream_dir = warehouse.stream_dir("pages")
    attempts_table = AppendTable(spark, f"{stream_dir}/attempts", _ATTEMPTS_SCHEMA)
    pages_table = KeyedTable(
        spark, f"{stream_dir}/current", _PAGE_STATE_SCHEMA, PAGE_KEY
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        commit = attempts_table.append(
            parse_defender_pages(repartition_small_scan(batch_df, "capture_id")),
            batch_label,
        )
        history_df = attempts_table.read_matching(
            attempts_table.rows_of(commit), PAGE_KEY
        )
        pages_table.upsert(compute_page_states(history_df), batch_label)

    process_available_batches(captures, stream_dir, process_batch)
    return pages_table.read()
