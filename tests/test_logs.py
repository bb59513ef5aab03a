"""Tests for parsing scraper logs from shipped lines and log files. All messages are synthetic."""

import pytest

from helpside import Warehouse
from helpside.cli import main
from helpside.jobs.logs import ingest_logs
from helpside.plans import scraping
from tests.building import SEASON, at, write_input_tables, log_line
from tests.comparing import assert_rows_equal
from tests.test_folders import write

LOG_PATH = f"d7/logs/{SEASON}_2011-11-01_000105.log"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_input_tables(tmp_path, **tables))


def make_raw_log_row(line_no: int, text: str) -> dict:
    return {"run_id": 1, "line_no": line_no, "log_line": text}


def test_parses_each_message_format(run):
    cases = [
        ("INFO", "Bio = (540, 6)", "roster", None, None, 540, None),
        ("INFO", "SUCCESS : Al = (12, 20) = 42.csv", "saved", "Al", 42, 12, None),
        ("ERROR", "SUCCESS : Al = (12, 20)", "saved", "Al", None, 12, None),
        (
            "INFO",
            "SUCCESS : Al - B - 42.csv already exists",
            "skipped",
            "Al - B",
            42,
            None,
            None,
        ),
        ("INFO", "Trying again...", "retry", None, None, None, None),
        ("ERROR", "Unable to parse Al = B", "gave_up", "Al = B", None, None, None),
        (
            "ERROR",
            "Al = code = 5 : gone ",
            "error",
            "Al",
            None,
            None,
            "code = 5 : gone ",
        ),
        ("INFO", "Al = code", "other", None, None, None, None),
        ("INFO", "", "other", None, None, None, None),
    ]
    lines = [log_line(n, n + 0.25, case[1], case[0]) for n, case in enumerate(cases)]
    lines += [
        lines[0],
        make_raw_log_row(20, "INFO : 2011-02-30 00:00:00,000 : x"),
        make_raw_log_row(21, "INFO : 2011-"),
    ]
    expected = [
        (n, level, at(n + 0.25), *fields) for n, (level, _, *fields) in enumerate(cases)
    ]
    expected += [(n, None, None, "unparsed", None, None, None, None) for n in (20, 21)]
    assert_rows_equal(
        run(scraping.parse_scrape_logs, scrape_logs=lines).drop("run_id"), expected
    )


def test_run_is_finished_once_first_roster_is_fully_processed(run):
    messages = [
        "Bio = (3, 6)",
        "SUCCESS : Al = (10, 20)",
        "SUCCESS : Bo - 2.csv already exists",
        "Cy = timeout",
        "Unable to parse Cy",
        "Bio = (9, 6)",
    ]
    lines = [log_line(n, n / 2, message, "ERROR") for n, message in enumerate(messages)]
    defaults = {
        "division_id": 1,
        "season": SEASON,
        "from_scratch": True,
        "started_at": at(0),
    }
    runs = [{"run_id": run_id, **defaults} for run_id in (1, 2)]
    actual = run(scraping.scrape_run_summary, scrape_runs=runs, scrape_logs=lines * 2)
    expected = [
        (1, 3, 1, 1, 1, 1, 10, True, 2.5, 4.0),
        (2, None, 0, 0, 0, 0, 0, False, None, None),
    ]
    assert_rows_equal(actual.drop("season", "from_scratch"), expected)


def test_multiline_error_ends_at_next_message_or_missing_line(run):
    lines = [
        log_line(4093, 1, "SUCCESS : Bo = (1, 20)"),
        log_line(4094, 3.5, "Al = timeout after 30s ", "ERROR"),
        make_raw_log_row(4095, " "),
        make_raw_log_row(4096, "  in frame 12"),
        make_raw_log_row(4098, "after a lost line"),
        log_line(4099, 2, "Bo = timeout after 5s in frame 3", "ERROR"),
        make_raw_log_row(4100, "INFO : cut sh"),
        make_raw_log_row(4101, "not part of the error"),
        log_line(4102, 9, "Al = refused", "ERROR"),
        log_line(4103, 10, "SUCCESS : Al = (1, 20)"),
        log_line(1, 50, "Al = refused", "ERROR", run_id=2),
    ]
    expected = [
        ("timeout after #s in frame #", 2, 1, 1, 2.5),
        ("refused", 2, 2, 1, 7.0),
    ]
    actual = run(scraping.scrape_error_causes, scrape_logs=lines * 2)
    assert_rows_equal(actual, [(at(0).date(), *row) for row in expected])


def test_log_files_can_be_reingested_after_append(tmp_path, warehouse):
    retry_line = log_line(1, 70, "Trying again...")["log_line"]
    invalid_files = {
        LOG_PATH.replace("d7", "d8"): "",
        LOG_PATH.replace("11-01", "13-01"): retry_line,
        "d7/logs/.notes": retry_line,
        f"old/{LOG_PATH}": retry_line,
    }
    for text in (retry_line[:20], f"{retry_line}\r\n\r{retry_line}\n"):
        main(
            [
                "logs",
                write(tmp_path / "all logs", {LOG_PATH: text, **invalid_files}),
                warehouse.root,
            ]
        )
    events = warehouse.load("tables/log_events")
    actual = events.select(
        "file_path", "division_id", "season", "started_at", "line_no", "kind"
    )
    kinds = enumerate(["retry", "unparsed", "retry"], 1)
    assert_rows_equal(actual, [(LOG_PATH, 7, SEASON, at(65), *line) for line in kinds])
    reasons = ["empty", "stray_file", "stray_file", "stray_file"]
    assert_rows_equal(
        warehouse.load("quarantine/log_files"), zip(invalid_files, reasons)
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    text = "\n".join(
        log_line(n, n, f"Bio = ({n}, 6)")["log_line"] for n in range(1, 301)
    )
    warehouse = Warehouse(session, str(tmp_path / "out"))
    table = ingest_logs(warehouse, write(tmp_path / "in", {LOG_PATH: text}))
    assert_rows_equal(
        table.read().select("line_no", "n_rows"), [(n, n) for n in range(1, 301)]
    )
