"""Validate captured pages and determine which pages still need to be fetched."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    countDistinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    rank,
    struct,
    when,
)

from helpside.distributed.joins import lookup_join
from helpside.distributed.ordering import first_per_group
from helpside.functions.urls import defender_url, roster_url
from helpside.operators.pages import (
    count_body_rows,
    filter_defender_pages,
    roster_pages,
    contains_table,
)
from helpside.rules import MAX_ATTEMPTS, MIN_FILE_ROWS
from helpside.schemas import FILE_KEY, ROSTER_KEY, ROSTER_STORE_SCHEMA
from helpside.workspace import pin

PAGE_KEY = ["season", "slug"]
RUN_PAGE_KEY = ["run_id", *PAGE_KEY]


def latest_first_order() -> list[Column]:
    """Return sort expressions that order captures from newest to oldest."""
    return [desc("fetched_at"), desc("capture_id")]


def _is_successful(max_attempts: int) -> Column:
    return col("has_table") & (col("attempt") <= max_attempts)


def get_first_successful_captures(
    attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the first successful capture per run and page. Requires a ``has_table`` column."""
    successes = attempts.where(_is_successful(max_attempts))
    return first_per_group(successes, RUN_PAGE_KEY, ["attempt", "capture_id"])


def get_fetch_outcomes(
    attempts: DataFrame, *detail_cols: str, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the status (``ok``, ``gave_up`` or ``open``) and first success per run and page."""
    success = when(
        _is_successful(max_attempts), struct("attempt", "capture_id", *detail_cols)
    )
    pages = attempts.groupBy(RUN_PAGE_KEY).agg(
        F.min(success).alias("first"),
        F.max("attempt").alias("last_attempt"),
        countDistinct("attempt").alias("n_attempts"),
    )
    status = (
        when(col("first").isNotNull(), "ok")
        .when(col("last_attempt") >= max_attempts, "gave_up")
        .otherwise("open")
    )
    success_cols = [f"first.{name}" for name in ("capture_id", "attempt", *detail_cols)]
    return pages.select(
        *RUN_PAGE_KEY, status.alias("status"), *success_cols, "n_attempts"
    )


def get_latest_rosters(records: DataFrame) -> DataFrame:
    """Return the valid records from the latest page that has any, per season and division."""
    page_rank = rank().over(
        Window.partitionBy(ROSTER_KEY).orderBy(latest_first_order())
    )
    valid_records = records.where(col("status") == "ok").withColumn("page", page_rank)
    return valid_records.where(col("page") == 1).select(*ROSTER_STORE_SCHEMA)


def validate_roster_pages(captures: DataFrame, records: DataFrame) -> DataFrame:
    """Count valid and dropped records per roster capture; ``status`` gives any failure reason."""
    is_valid = col("status") == "ok"
    counts = records.groupBy("capture_id").agg(
        count_if(is_valid).alias("n_records"), count_if(~is_valid).alias("n_dropped")
    )
    failure_reason = when(isnull("html"), "no_html").when(~contains_table(), "no_table")
    pages = roster_pages(captures).select(
        "capture_id",
        "run_id",
        *ROSTER_KEY,
        "fetched_at",
        failure_reason.alias("status"),
    )
    parse_status = when(col("n_records") > 0, "ok").otherwise("no_records")
    with_counts = pages.join(counts, "capture_id", "left").fillna(
        0, ["n_records", "n_dropped"]
    )
    return with_counts.withColumn("status", coalesce("status", parse_status))


def add_roster_outcomes(validated_pages: DataFrame, raw_roster: DataFrame) -> DataFrame:
    """Add the ``is_applied`` flag and the final ``roster_state`` to validated roster pages."""
    valid_page = when(col("status") == "ok", struct("fetched_at", "capture_id"))
    latest_valid = validated_pages.groupBy(ROSTER_KEY).agg(
        F.max(valid_page)["capture_id"].alias("applied")
    )
    stored = raw_roster.select(*ROSTER_KEY, lit(True).alias("is_stored")).distinct()
    state = when(isnotnull("applied"), "refreshed").when(col("is_stored"), "kept")
    return lookup_join(
        validated_pages, latest_valid.join(stored, ROSTER_KEY, "left"), ROSTER_KEY
    ).select(
        *validated_pages.drop("fetched_at").columns,
        col("applied").eqNullSafe(col("capture_id")).alias("is_applied"),
        state.otherwise("missing").alias("roster_state"),
    )


def validate_defender_pages(
    pages: DataFrame, records: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Validate defender pages per run, setting ``status`` to ``usable`` or a rejection reason.

    The run's first successful capture must have rows. The defender must also be on a roster page
    from the same run, since the defender page doesn't include their name.
    """
    rostered = records.where(col("status") == "ok").withColumnRenamed(
        "player_url", "slug"
    )
    names = first_per_group(rostered, RUN_PAGE_KEY, ["capture_id", "row_no"]).select(
        *RUN_PAGE_KEY, col("player").alias("defense_player"), lit(True).alias("listed")
    )
    outcomes = get_fetch_outcomes(
        pages, "fetched_at", "n_rows", max_attempts=max_attempts
    )
    status = (
        when(col("status") != "ok", col("status"))
        .when(col("n_rows") == 0, "no_rows")
        .when(col("listed").isNull(), "not_on_roster")
        .otherwise("usable")
    )
    validated_pages = outcomes.join(names, RUN_PAGE_KEY, "left").withColumn(
        "status", status
    )
    return validated_pages.withColumnRenamed("slug", "defender_slug").drop("listed")


def plan_writes(usable_pages: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return the number of writes and the last page written for each defender file.

    Pages are applied in fetch order. A ``from_scratch`` page is always written; any other page is
    written only if the file doesn't exist yet. That can only hold for the first page, so a single
    aggregation gives the result without replaying the history.
    """
    detail_cols = ["fetched_at", "capture_id", "run_id", "defense_player", "n_rows"]
    page = struct(*detail_cols, "from_scratch")
    files = usable_pages.groupBy(FILE_KEY).agg(
        F.min(page).alias("first"),
        F.max(when(col("from_scratch"), page)).alias("last_refresh"),
        count_if("from_scratch").alias("n_refreshes"),
    )
    stored = stored_files.select(*FILE_KEY, lit(True).alias("stored"))
    is_incremental_insert = col("stored").isNull() & ~col("first.from_scratch")
    planned = files.join(stored, FILE_KEY, "left").select(
        *FILE_KEY,
        (col("n_refreshes") + is_incremental_insert.cast("int")).alias("n_writes"),
        coalesce("last_refresh", when(is_incremental_insert, col("first"))).alias(
            "page"
        ),
    )
    return planned.select(
        *FILE_KEY, "n_writes", *[f"page.{name}" for name in detail_cols]
    )


def find_pending_players(
    raw_roster: DataFrame, raw_matchups: DataFrame, from_scratch: bool = False
) -> DataFrame:
    """Return season and slug for rostered players with no stored file (all if ``from_scratch``)."""
    rostered = (
        raw_roster.select("season", col("player_url").alias("slug")).dropna().distinct()
    )
    if from_scratch:
        return rostered
    stored = raw_matchups.select(
        "season", col("defender_slug").alias("slug")
    ).distinct()
    return rostered.join(stored, PAGE_KEY, "left_anti")


def work_list(
    raw_roster: DataFrame,
    raw_matchups: DataFrame,
    base_url: str,
    from_scratch: bool = False,
) -> DataFrame:
    """Return the URLs to fetch: every roster page and every pending player's page."""
    rosters = raw_roster.select(ROSTER_KEY).distinct().toDF("season", "page_id")
    players = find_pending_players(raw_roster, raw_matchups, from_scratch).toDF(
        "season", "page_id"
    )

    def select_urls(pages: DataFrame, kind: str, url: Column) -> DataFrame:
        return pages.select(
            lit(kind).alias("kind"), "season", "page_id", url.alias("url")
        )

    return select_urls(
        rosters, "roster", roster_url(base_url, "season", "page_id")
    ).union(
        select_urls(players, "defender", defender_url(base_url, "season", "page_id"))
    )


def _count_stored_rows(raw_matchups: DataFrame) -> DataFrame:
    return raw_matchups.groupBy(FILE_KEY).count().toDF(*PAGE_KEY, "n_rows")


def build_refetch_list(
    captures: DataFrame,
    raw_matchups: DataFrame,
    base_url: str,
    min_rows: int = MIN_FILE_ROWS,
) -> DataFrame:
    """Return the URLs of stored files that look incomplete, which a resumed run would skip.

    ``reason`` is ``longer_copy`` if a capture of the page has more rows, and otherwise ``short``.
    """
    captured_counts = (
        filter_defender_pages(captures)
        .groupBy(PAGE_KEY)
        .agg(F.max(count_body_rows()).alias("seen"))
    )
    n_rows = col("n_rows")
    reason = when(n_rows < col("seen"), "longer_copy").when(n_rows < min_rows, "short")
    url = defender_url(base_url, *PAGE_KEY)
    files = (
        _count_stored_rows(raw_matchups)
        .join(captured_counts, PAGE_KEY, "left")
        .where(reason.isNotNull())
    )
    return files.select(*PAGE_KEY, "n_rows", reason.alias("reason"), url.alias("url"))


def find_partial_captures(captures: DataFrame, raw_matchups: DataFrame) -> DataFrame:
    """Return captures with fewer table rows than another capture of the page or its stored file."""
    tables = filter_defender_pages(captures).where(contains_table())
    row_counts = pin(
        tables.select(
            "capture_id", *PAGE_KEY, "fetched_at", count_body_rows().alias("n_rows")
        )
    )
    page_stats = row_counts.groupBy(PAGE_KEY).agg(
        F.max("n_rows").alias("longest"),
        F.max(struct("fetched_at", "capture_id"))["capture_id"].alias("latest"),
    )
    max_row_counts = page_stats.join(
        _count_stored_rows(raw_matchups), PAGE_KEY, "left"
    ).select(*PAGE_KEY, greatest("longest", "n_rows").alias("best_rows"), "latest")
    partial_captures = lookup_join(row_counts, max_row_counts, PAGE_KEY).where(
        col("n_rows") < col("best_rows")
    )
    is_latest = (col("capture_id") == col("latest")).alias("is_latest")
    return partial_captures.select(
        "capture_id", *PAGE_KEY, "n_rows", "best_rows", is_latest
    )
