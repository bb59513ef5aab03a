"""Test that streaming jobs match batch results regardless of arrival order or crashes."""

import pytest
from pyspark.sql.functions import col

from helpside import Warehouse
from helpside.plans import catalog, streams, streams_sql
from helpside.sources.inputs import stream_table
from helpside.sources.tables import Table
from helpside.streaming.files import maintain_defender_files
from helpside.streaming.pages import maintain_pages
from tests.building import (
    SEASON,
    at,
    batch,
    capture,
    render_defender_page,
    entry,
    write_input_tables,
    log_line,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.odd_league import generate_edge_case_tables
from tests.stopping import stopped_at

# Each job's streaming inputs and the table where a post-commit replay could double-count input.
JOBS = {
    "incremental_matchup_ingest": (["csv_files"], "matchups"),
    "stream_replace_defender_files": (["matchup_batches"], "defender_files"),
    "stream_defender_stats": (["matchup_batches"], "defender_files"),
    "stream_attacker_usage": (["matchup_batches"], "totals"),
    "stream_band_possessions": (["raw_matchups"], "totals"),
    "stream_page_ingest": (["captures"], "attempts"),
    "stream_fetch_health": (["captures"], "windows"),
    "stream_failure_bursts": (["captures"], "failures"),
    "stream_unconfirmed_pages": (["captures", "scrape_logs"], "pages"),
    "stream_delivery_lag": (["matchup_batches"], "days"),
}


@pytest.mark.parametrize("name", catalog.discover_queries(streams))
def test_matches_sql_after_out_of_order_input_and_crash_recovery(spark, tmp_path, name):
    source_tables, crash_table = JOBS[name]
    tables = generate_edge_case_tables(seed=1)
    initial_inputs = {table: tables[table][::2] for table in source_tables}
    data_dir = write_input_tables(tmp_path / "input", **(tables | initial_inputs))

    def run_job():
        return getattr(streams, name)(spark, data_dir, str(tmp_path / "output"))

    run_job()
    write_input_tables(
        tmp_path / "input", **{table: tables[table][1::2] for table in source_tables}
    )
    with stopped_at(crash_table, committed=True):
        run_job()
    assert_matches_sql(run_job(), getattr(streams_sql, name.upper()), data_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends input data and resumes a job from its checkpoint."""
    return lambda job, **tables: job(
        spark, write_input_tables(tmp_path / "in", **tables), str(tmp_path / "out")
    )


def test_replacing_file_retracts_its_attackers(deliver):
    job = streams.stream_attacker_usage
    old_batch = batch(1, 7, 10, [entry("Gone", 4, fga=2), entry("Ann", 0.1, fga=9)])
    deliver(job, matchup_batches=[old_batch])
    with stopped_at("totals"):
        deliver(job, matchup_batches=[batch(2, 7, 20, [entry("Ann", 2, fga=3)] * 2)])
    late_batches = [old_batch, batch(3, 7, 15, [entry("Late")]), batch(4, 7, 30, [])]
    assert_rows_equal(
        deliver(job, matchup_batches=late_batches), [(SEASON, "Ann", 1, 4.0, 6.0, 3.0)]
    )


def test_processes_backlog_one_file_per_micro_batch(spark, tmp_path, warehouse):
    for batch_id in (2, 3, 1):
        write_input_tables(
            tmp_path / "in",
            matchup_batches=[batch(batch_id, 7, 10, [entry("Ann", batch_id)])],
        )
    stream_df = stream_table(
        spark, str(tmp_path / "in"), "matchup_batches", files_per_batch=1
    )
    assert_rows_equal(
        maintain_defender_files(warehouse, stream_df).select("batch_id"), [(3,)]
    )
    assert len(warehouse.defender_files.commits()) == 3


def test_small_batches_preserve_base_commit_and_publish_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Table, "max_live_commits", 3)
    tables = generate_edge_case_tables(seed=1)
    batches = tables.pop("matchup_batches")
    data_dir = write_input_tables(tmp_path / "in", **tables)
    for offset in range(4):
        write_input_tables(tmp_path / "in", matchup_batches=batches[offset::4])
    stats_df = streams.stream_defender_stats(
        spark, data_dir, str(tmp_path / "out"), files_per_batch=1
    )
    assert_matches_sql(stats_df, streams_sql.STREAM_DEFENDER_STATS, data_dir)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    store = warehouse.defender_files
    assert store.superseded() and store.commits()[0].folder not in store.superseded()
    assert len(warehouse.stats.commits()) == 1


def test_batch_first_seen_in_replayed_run_is_counted_once(deliver):
    job = streams.stream_delivery_lag
    late_batch = batch(1, 7, 0, [], arrived_at=at(9000))
    on_time_batch = batch(2, 7, 0, [entry("Ann")])
    with stopped_at("days", committed=True):
        deliver(job, matchup_batches=[late_batch] * 3)
    deliver(job)
    actual_df = deliver(job, matchup_batches=[late_batch, on_time_batch])
    assert_rows_equal(actual_df, [(SEASON, at(0).date(), 2, 1, 1, 1, 9000.0)])


def test_late_failure_merges_two_bursts(deliver):
    def make_failures(*times: int) -> list[dict]:
        return [capture(time, time % 2, None) for time in times]

    job = streams.stream_failure_bursts
    assert (
        deliver(job, captures=make_failures(0, 1, 2, 122, 123, 124, 185)).count() == 2
    )
    assert_rows_equal(
        deliver(job, captures=make_failures(62)), [(1, at(0), at(124), 7, 2)]
    )


def test_page_is_confirmed_regardless_of_stream_arrival_order(deliver):
    def make_success_log(slug: int, seconds: float) -> dict:
        return log_line(slug, seconds, f"SUCCESS : Ann = (1, 20) = {slug}.csv")

    job = streams.stream_unconfirmed_pages
    deliver(job, scrape_logs=[make_success_log(1, 50), make_success_log(2, 49.999)])
    pages = [
        capture(slug, slug, render_defender_page(), fetched_at=at(50))
        for slug in (1, 2, 3, 4)
    ]
    assert_rows_equal(deliver(job, captures=pages).select("slug"), zip([2, 3, 4]))
    late_logs = [make_success_log(3, 110), make_success_log(4, 110.001)]
    assert_rows_equal(deliver(job, scrape_logs=late_logs).select("slug"), zip([2, 4]))


def test_late_empty_attempt_restores_previous_page_version(spark, tmp_path, warehouse):
    def ingest_and_get_attackers(*captures: dict) -> list[str] | None:
        stream_df = stream_table(
            spark, write_input_tables(tmp_path / "in", captures=captures), "captures"
        )
        return (
            maintain_pages(warehouse, stream_df)
            .select(col("entries.offense_player"))
            .first()[0]
        )

    older = capture(1, 7, render_defender_page(entry("Older")), attempt=2)
    newer = capture(2, 7, render_defender_page(entry("Newer")), attempt=2, run_id=2)
    assert ingest_and_get_attackers(older, newer) == ["Newer"]
    assert ingest_and_get_attackers(
        capture(3, 7, render_defender_page(), run_id=2)
    ) == ["Older"]
    assert ingest_and_get_attackers(capture(4, 7, render_defender_page())) is None
