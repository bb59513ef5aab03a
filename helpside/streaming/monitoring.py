"""Streaming monitors for scraper health and batch delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    current_timestamp,
    explode,
    isnull,
    lag,
    lit,
    size,
    when,
    window,
)

from helpside.distributed.joins import lookup_join
from helpside.functions.times import seconds_between, time_slot, utc_date
from helpside.operators.logs import extract_saved_file_events
from helpside.operators.pages import filter_defender_pages, contains_table
from helpside.sources.tables import AppendTable, KeyedTable
from helpside.sources.warehouse import Warehouse
from helpside.streaming.runner import add_to_totals, process_available_batches
from helpside.workspace import pin

_DAILY_LAG_SCHEMA = {
    "season": "string",
    "saved_date": "date",
    **dict.fromkeys(("n_batches", "n_empty", "n_late", "n_entries"), "bigint"),
    "max_lag_secs": "double",
}

_TIME_SPAN_SCHEMA = {
    "run_id": "bigint",
    "first_at": "timestamp",
    "last_at": "timestamp",
}
_FAILURES_SCHEMA = {
    **_TIME_SPAN_SCHEMA,
    "n_failures": "bigint",
    "slot": "bigint",
    "slug": "bigint",
}
_BURSTS_SCHEMA = {**_TIME_SPAN_SCHEMA, "n_failures": "bigint", "n_players": "bigint"}

_SAVES_SCHEMA = {"run_id": "bigint", "slug": "bigint", "logged_at": "timestamp"}
_FETCHED_PAGE_SCHEMA = {
    "capture_id": "bigint",
    "run_id": "bigint",
    "season": "string",
    "slug": "bigint",
    "fetched_at": "timestamp",
}


def monitor_fetch_health(
    warehouse: Warehouse,
    captures: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Track fetch volume and failure rate per season over sliding event-time windows."""
    outcomes = captures.select(
        "season",
        "fetched_at",
        isnull("html").alias("lost"),
        (~contains_table()).alias("failed"),
    )
    window_counts = outcomes.groupBy(
        window("fetched_at", window_duration, slide_duration), "season"
    ).agg(
        count("*").alias("n_captures"),
        count_if("lost").alias("n_lost"),
        count_if("failed").alias("n_failed"),
    )
    health_df = window_counts.select(
        col("window.start").alias("window_start"),
        "season",
        "n_captures",
        "n_lost",
        (col("n_failed") - col("n_lost")).alias("n_no_table"),
        (col("n_failed") / col("n_captures")).alias("failure_rate"),
    )
    stream_dir = warehouse.stream_dir("fetch_health")
    keys = ["window_start", "season"]
    health_table = KeyedTable(
        warehouse.spark, f"{stream_dir}/windows", dict(health_df.dtypes), keys
    )
    process_available_batches(health_df, stream_dir, health_table.upsert, "update")
    return health_table.read()


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Emit each distinct row only in the first micro-batch that contains it. Requires update mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
    """
    flagged_df = (
        deliveries.withColumn("micro_batch", current_timestamp())
        .groupBy(deliveries.columns)
        .agg((F.min("micro_batch") == F.max("micro_batch")).alias("is_new"))
    )
    return flagged_df.where("is_new").drop("is_new")


def monitor_delivery_lag(
    warehouse: Warehouse, batches: DataFrame, late_after_secs: int = 3600
) -> DataFrame:
    """Track distinct batch counts and delivery lag per season and save date."""
    deliveries = batches.select(
        "batch_id",
        "season",
        utc_date("saved_at").alias("saved_date"),
        size("entries").alias("size"),
        seconds_between("saved_at", "arrived_at").alias("lag"),
    )
    stream_dir = warehouse.stream_dir("delivery_lag")
    daily_table = KeyedTable(
        warehouse.spark,
        f"{stream_dir}/days",
        _DAILY_LAG_SCHEMA,
        ["season", "saved_date"],
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        delta_df = batch_df.groupBy(daily_table.keys).agg(
            count("*").alias("n_batches"),
            count_if(col("size") == 0).alias("n_empty"),
            count_if(col("lag") > late_after_secs).alias("n_late"),
            F.sum("size").alias("n_entries"),
            F.max("lag").alias("max_lag_secs"),
        )
        add_to_totals(daily_table, delta_df, batch_label, {"max_lag_secs": F.max})

    process_available_batches(
        _deduplicate_deliveries(deliveries), stream_dir, process_batch, "update"
    )
    return daily_table.read()


def _sessionize_failures(failures: DataFrame, max_gap_secs: int) -> DataFrame:
    """Sessionize each run's failures into bursts, splitting on gaps over ``max_gap_secs``.

    A time slot is no longer than the maximum gap, so all its failures belong to the same burst.
    The window function therefore processes one row per run and slot, regardless of failure volume.
    """
    time_span_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    run_window = Window.partitionBy("run_id").orderBy("slot")
    gap_secs = seconds_between(lag("last_at").over(run_window), "first_at")
    slot_bursts = (
        failures.groupBy("run_id", "slot")
        .agg(*time_span_aggs)
        .withColumn("after_pause", gap_secs > max_gap_secs)
        .select(
            "run_id", "slot", count_if("after_pause").over(run_window).alias("burst")
        )
    )
    return (
        lookup_join(failures, slot_bursts, ["run_id", "slot"])
        .groupBy("run_id", "burst")
        .agg(
            *time_span_aggs,
            F.sum("n_failures").alias("n_failures"),
            countDistinct("slug").alias("n_players"),
        )
    )


def monitor_failure_bursts(
    warehouse: Warehouse,
    captures: DataFrame,
    max_gap_secs: int = 60,
    min_failures: int = 3,
) -> DataFrame:
    """Track bursts of failed fetches per run. A late-arriving failure may merge two bursts."""
    spark = warehouse.spark
    stream_dir = warehouse.stream_dir("failure_bursts")
    failures_table = AppendTable(spark, f"{stream_dir}/failures", _FAILURES_SCHEMA)
    bursts_table = KeyedTable(spark, f"{stream_dir}/bursts", _BURSTS_SCHEMA, ["run_id"])

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        slot = time_slot("fetched_at", max_gap_secs).alias("slot")
        failure_counts = batch_df.groupBy("run_id", slot, "slug").agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("n_failures"),
        )
        new_failures = failures_table.rows_of(
            failures_table.append(failure_counts, batch_label)
        )
        bursts = _sessionize_failures(
            failures_table.read_matching(new_failures, ["run_id"]), max_gap_secs
        )
        bursts_table.upsert(
            bursts.where(col("n_failures") >= min_failures), batch_label
        )

    process_available_batches(
        captures.where(~contains_table()).select("run_id", "slug", "fetched_at"),
        stream_dir,
        process_batch,
    )
    return bursts_table.read()


def _with_confirmation(
    pages: DataFrame, save_events: DataFrame, within_secs: int
) -> DataFrame:
    """Add ``confirmed``: whether the page was logged as saved within ``within_secs`` of its fetch.

    With time slots of that length, only the last save in the fetch's slot and the first save in
    the next slot matter, which avoids a many-to-many join between fetches and saves.
    """
    join_keys = ["run_id", "slug", "slot"]
    save_slot = time_slot("logged_at", within_secs)
    is_same_slot = col("slot") == save_slot
    save_bounds = (
        save_events.withColumn("slot", explode(array(save_slot, save_slot - 1)))
        .groupBy(join_keys)
        .agg(
            F.max(when(is_same_slot, col("logged_at"))).alias("last_here"),
            F.min(when(~is_same_slot, col("logged_at"))).alias("first_next"),
        )
    )
    is_saved_in_time = (col("last_here") >= col("fetched_at")) | (
        seconds_between("fetched_at", "first_next") <= within_secs
    )
    pages_with_slot = pages.withColumn("slot", time_slot("fetched_at", within_secs))
    confirmed = coalesce(is_saved_in_time, lit(False)).alias("confirmed")
    return lookup_join(pages_with_slot, save_bounds, join_keys, "left").select(
        *pages.columns, confirmed
    )


def monitor_unconfirmed_pages(
    warehouse: Warehouse, captures: DataFrame, logs: DataFrame, within_secs: int = 60
) -> DataFrame:
    """Track defender pages that contain a table but have no matching save event in the logs.

    Either stream may run ahead of the other, so a page is reported only until its event arrives.
    """
    spark = warehouse.spark
    stream_dir = warehouse.stream_dir("unconfirmed_pages")
    saves_table = AppendTable(spark, f"{stream_dir}/saves", _SAVES_SCHEMA)
    pages_table = KeyedTable(
        spark,
        f"{stream_dir}/pages",
        {**_FETCHED_PAGE_SCHEMA, "confirmed": "boolean"},
        ["capture_id"],
    )
    page_key = ["run_id", "slug"]

    def filter_unconfirmed(pages: DataFrame) -> DataFrame:
        return pages.where(~col("confirmed")).select(*_FETCHED_PAGE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_df = pin(batch_df)
        is_page = col("capture_id").isNotNull()
        saves_table.append(batch_df.where(~is_page), batch_label)
        pending_pages = filter_unconfirmed(
            pages_table.read_matching(batch_df.where(~is_page), page_key)
        )
        new_pages = batch_df.where(is_page).select(*_FETCHED_PAGE_SCHEMA)
        pages = pending_pages.withColumn("was_listed", lit(True)).union(
            new_pages.withColumn("was_listed", lit(False))
        )
        checked_pages = _with_confirmation(
            pages, saves_table.read_matching(pages, page_key), within_secs
        )
        pages_table.upsert(
            checked_pages.where(col("confirmed") == col("was_listed")), batch_label
        )

    fetched_pages = (
        filter_defender_pages(captures)
        .where(contains_table())
        .select(*_FETCHED_PAGE_SCHEMA)
    )
    process_available_batches(
        fetched_pages.unionByName(
            extract_saved_file_events(logs), allowMissingColumns=True
        ),
        stream_dir,
        process_batch,
    )
    return filter_unconfirmed(pages_table.read())
