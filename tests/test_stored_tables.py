"""Test that table writes are atomic and replace only the intended rows."""

from pathlib import Path

import pytest

from helpside import Warehouse
from helpside.jobs.validate import validate_matchups
from helpside.sources.tables import AppendTable, KeyedTable, SeasonTable
from tests.building import SEASON, make_matchup_row, table
from tests.comparing import assert_rows_equal
from tests.metering import metered, with_settings
from tests.stopping import stopped_at

SCHEMA = {"season": "string", "key": "int", "text": "string"}


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "season string, key int, text string"
    )


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["season", "key"])


def test_upsert_replaces_all_rows_with_matching_keys(keyed, frame, either_join):
    assert keyed.read().isEmpty()
    keyed.replace_all(
        frame(("a", 1, "old"), ("a", 1, "old"), ("a", 2, "kept"), ("b", 1, "kept"))
    )
    keyed.upsert(frame(("a", 1, "newer"), ("a", 3, "added"), ("a", 3, "added")))
    keyed.upsert(frame(("a", 1, "newest")))
    season_a_rows = [
        ("a", 1, "newest"),
        ("a", 2, "kept"),
        ("a", 3, "added"),
        ("a", 3, "added"),
    ]
    assert_rows_equal(keyed.read(), [*season_a_rows, ("b", 1, "kept")])
    assert_rows_equal(keyed.read(["a"]), season_a_rows)
    assert_rows_equal(keyed.read_repeatedly(list(SCHEMA), "a"), season_a_rows)
    assert_rows_equal(
        keyed.read_matching(frame(("a", 1, None)), keyed.keys), season_a_rows[:1]
    )


def test_uncommitted_write_is_not_visible(keyed, frame):
    keyed.upsert(frame(("a", 1, "old")))
    with stopped_at("keyed"):
        keyed.upsert(frame(("a", 1, "lost")))
    assert_rows_equal(keyed.read(), [("a", 1, "old")])
    keyed.upsert(frame(("a", 2, "new")))
    assert_rows_equal(keyed.read(), [("a", 1, "old"), ("a", 2, "new")])


def test_reads_have_snapshot_isolation(keyed, frame):
    keyed.upsert(frame(("a", 1, "old")))
    snapshot_df = keyed.read()
    keyed.replace_all(frame(("a", 2, "new")))
    assert_rows_equal(snapshot_df, [("a", 1, "old")])


def test_compaction_preserves_rows_and_base_commit(keyed, frame):
    keyed.max_live_commits = 4
    keyed.replace_all(frame(("a", 0, "old"), ("a", 9, "kept")))
    for version in range(6):
        keyed.upsert(frame(("a", version % 2, f"version {version}")))
    assert_rows_equal(
        keyed.read(), [("a", 0, "version 4"), ("a", 1, "version 5"), ("a", 9, "kept")]
    )
    live_kinds = [
        commit.kind
        for commit in keyed.commits()
        if commit.folder not in keyed.superseded()
    ]
    assert live_kinds == ["full", "from2", "from6", "part"]


def test_compaction_keeps_cleared_season_empty(spark, tmp_path, frame):
    season_table = SeasonTable(spark, str(tmp_path / "seasons"), SCHEMA)
    season_table.max_live_commits = 3
    season_table.replace(frame(("a", 1, "old"), ("b", 1, "old")))
    for season in "abb":
        season_table.replace(frame(("b", 1, "new")), season)
    assert_rows_equal(season_table.read(), [("b", 1, "new")])


def test_warehouse_load_preserves_table_type(spark, tmp_path, keyed, frame):
    append_table = AppendTable(spark, str(tmp_path / "log"), SCHEMA)
    first_batch = [("a", 1, "old"), ("a", 2, "kept")]
    second_batch = [("a", 1, "new")]
    for label, rows in (("first", first_batch), ("second", second_batch)):
        append_table.append(frame(*rows), label)
        keyed.upsert(frame(*rows))
    warehouse = Warehouse(spark, str(tmp_path))
    assert_rows_equal(warehouse.load("log"), first_batch + second_batch)
    assert_rows_equal(warehouse.load("keyed"), first_batch[1:] + second_batch)


def test_append_is_idempotent_per_label(spark, tmp_path, frame):
    append_table = AppendTable(spark, str(tmp_path / "log"), SCHEMA)
    for label in ("epoch-1", "epoch-10", "epoch-1"):
        append_table.append(frame(("a", 1, label)), label)
    assert_rows_equal(append_table.read(), [("a", 1, "epoch-1"), ("a", 1, "epoch-10")])


def test_replace_overwrites_only_requested_seasons_even_with_no_rows(
    spark, tmp_path, frame
):
    season_table = SeasonTable(spark, str(tmp_path / "with space"), SCHEMA)
    season_table.replace(frame(("a", 1, "old"), ("b/../x", 1, "old"), ("c", 1, "old")))
    season_table.replace(
        frame(("a", 2, "new"), ("c", 2, "not asked for")), ["a", "b/../x"]
    )
    assert_rows_equal(season_table.read(), [("a", 2, "new"), ("c", 1, "old")])


# Synthetic names that exercise edge cases in CSV writing and parsing.
EDGE_CASE_NAMES = [
    "A, B",
    'A "B"',
    '"',
    " edge ",
    "Zoë",
    "a\\",
    '\\"',
    "#1",
    "a\nb",
    "a\r\nb",
    "\t",
]


def test_validation_splits_rows_and_counts_violations_per_rule(spark, warehouse):
    valid_rows = [
        make_matchup_row("Ann", "Bo", 0, pts=3, fgm=1, fga=1, fg3m=1, fg3a=1)
    ] * 2
    invalid_rows = [
        make_matchup_row("Ann", "Ann", pts=1),
        make_matchup_row(None, "Bo", pts=None, ftm=1),
    ]
    matchups_df = table(
        spark, "raw_matchups", valid_rows + invalid_rows + invalid_rows[:1]
    )
    reasons = ["wrong_points,self_pair"] * 2 + ["no_name,no_value,makes_over_attempts"]
    assert_rows_equal(
        validate_matchups(warehouse, matchups_df).read().select("reasons"), zip(reasons)
    )
    assert warehouse.load("tables/valid_matchups").count() == 2
    counts = dict(
        warehouse.load("reports/broken_rules").select("rule", "n_rows").collect()
    )
    assert counts["self_pair"] == 2 and counts["no_value"] == 1 and len(counts) == 5


def test_default_session_writes_season_partitions_without_sorting(spark, tmp_path):
    session = spark.newSession()
    df = session.range(1000).selectExpr(
        "string(id % 5) AS season", "int(id) AS key", "'' AS text"
    )
    season_table = SeasonTable(session, str(tmp_path), SCHEMA)
    with metered(session) as stages:
        season_table.replace(df)
    assert max(stage.peakExecutionMemory() for stage in stages) == 0
    assert_rows_equal(season_table.read(), df)


def test_read_does_not_shuffle_unchanged_rows(spark, tmp_path):
    def make_df(n_rows: int, key_expr: str, text: str):
        return spark.range(n_rows).selectExpr(
            f"'{SEASON}' season", f"{key_expr} key", f"'{text}' text"
        )

    base_df = make_df(50_000, "nullif(int(id % 5000), 7)", "old")
    updates_df = make_df(500, "int(id * 10)", "new")
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["season", "key"])
    keyed_table.replace_all(base_df)
    keyed_table.upsert(updates_df)
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        with metered(spark) as stages:
            assert_rows_equal(
                keyed_table.read(),
                base_df.where("key IS NULL OR key % 10 != 0").union(updates_df),
            )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 10_000


def get_write_stage_memory(stages: list) -> int:
    """Return the peak execution memory of stages that write output without a shuffle read."""
    write_stages = [
        stage
        for stage in stages
        if stage.outputBytes() and not stage.shuffleReadBytes()
    ]
    return max(stage.peakExecutionMemory() for stage in write_stages)


def test_default_session_writes_validated_rows_without_sorting(spark, tmp_path):
    session = spark.newSession()
    matchups_df = table(
        session,
        "raw_matchups",
        [make_matchup_row("Bo", "Ann"), make_matchup_row(None, "Ann")],
    )
    with metered(session) as stages:
        validate_matchups(Warehouse(session, str(tmp_path)), matchups_df)
    assert get_write_stage_memory(stages) == 0
