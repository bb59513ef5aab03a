"""Merge newly fetched defender files into the store and incrementally refresh the stats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from helpside.distributed.joins import lookup_join
from helpside.jobs.publish import publish_stats
from helpside.operators.batches import (
    explode_file_entries,
    filter_newer_batches,
    unapplied_batches,
)
from helpside.rules import DEFAULT_RULES, Rules
from helpside.schemas import (
    FILE_KEY,
    FILE_LINEAGE_SCHEMA,
    ROSTER_KEY,
    ROSTER_LINEAGE_SCHEMA,
    with_lineage_columns,
)
from helpside.sources.inputs import collect_seasons
from helpside.sources.tables import COMPACTION, KeyedTable
from helpside.sources.warehouse import IMPORT, Warehouse

# Each stats commit is labelled with the last defender store commit that it processed.
_SOURCE_VERSION_PREFIX = "files-"


def bootstrap_raw_stores(
    warehouse: Warehouse, raw_roster: DataFrame, raw_matchups: DataFrame
) -> None:
    """Run the initial import for each raw store that has not had one, even if it holds other data.

    Existing rosters are preserved, as are stored files that are newer than the incoming version.
    """
    rosters = warehouse.rosters
    files = warehouse.defender_files
    if not rosters.find(IMPORT):
        new_rosters = lookup_join(
            raw_roster, rosters.stored_keys(), ROSTER_KEY, "left_anti"
        )
        rosters.insert(with_lineage_columns(new_rosters, ROSTER_LINEAGE_SCHEMA), IMPORT)
    if not files.find(IMPORT):
        incoming = raw_matchups.groupBy(FILE_KEY).agg(
            F.max("saved_at").alias("given_at")
        )
        newer_stored = (
            files.versions()
            .join(incoming, FILE_KEY)
            .where(col("saved_at") > col("given_at"))
        )
        updates = lookup_join(
            raw_matchups, newer_stored.select(FILE_KEY), FILE_KEY, "left_anti"
        )
        files.upsert(with_lineage_columns(updates, FILE_LINEAGE_SCHEMA), IMPORT)


def select_newer_rows(store: KeyedTable, batches: DataFrame) -> DataFrame:
    """Return the rows of the batches that are newer than the files in ``store``."""
    versions = store.versions(collect_seasons(batches))
    return with_lineage_columns(
        explode_file_entries(filter_newer_batches(batches, versions), "batch_id"),
        FILE_LINEAGE_SCHEMA,
    )


def merge_batches(warehouse: Warehouse, batches: DataFrame) -> None:
    """Upsert each file that has a newer batch, and report the stale and empty batches."""
    store = warehouse.defender_files
    applied = store.rows_of(store.upsert(select_newer_rows(store, batches)))
    warehouse.save("reports/unapplied_batches", unapplied_batches(batches, applied))


def refresh_stats(
    warehouse: Warehouse, raw_roster: DataFrame, rules: Rules = DEFAULT_RULES
) -> list[str]:
    """Rebuild stats for seasons whose files changed since the last refresh; return those seasons.

    A single file affects its attackers' usage and therefore every rank, so seasons are rebuilt in
    full. Pending work is derived from the commit logs, so the next run catches up after an
    interrupted refresh.
    """
    store = warehouse.defender_files
    refresh_commits = warehouse.stats.commits(f"{_SOURCE_VERSION_PREFIX}*")
    last_processed = (
        int(refresh_commits[-1].label.removeprefix(_SOURCE_VERSION_PREFIX))
        if refresh_commits
        else 0
    )
    pending = [commit for commit in store.commits() if commit.number > last_processed]
    # Skip compactions, which change no data, unless they replace commits that have been removed.
    data_commits = [
        commit
        for expected_number, commit in enumerate(pending, last_processed + 1)
        if commit.label != COMPACTION or commit.number != expected_number
    ]
    seasons = sorted(
        set().union(*(store.season_folders(commit.folder) for commit in data_commits))
    )
    if seasons:
        label = f"{_SOURCE_VERSION_PREFIX}{pending[-1].number}"
        matchups = warehouse.rows_to_publish(seasons)
        publish_stats(warehouse, raw_roster, matchups, seasons, rules, label)
    return seasons
