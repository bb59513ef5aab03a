"""Stored tables with atomic commits.

Every write goes to a new ``commit=N`` folder and is committed once its marker file exists. A job
that fails midway leaves a folder without a marker, which readers ignore. Nothing is overwritten or
deleted, so the cost of an update is proportional to the change, and a running query keeps reading
the snapshot it started with. Each table supports only one writer at a time.
"""

import json
import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, lit

from helpside.distributed.joins import Measured, lookup_join, materialize_with_stats
from helpside.distributed.ordering import first_per_group
from helpside.distributed.sieve import exclude_keys, split_by_bloom_filter
from helpside.schemas import Schema, conform_to_schema, to_ddl
from helpside.session import enable_concurrent_writers
from helpside.sources import filesystem
from helpside.sources.inputs import Seasons, filter_by_seasons, normalize_seasons
from helpside.workspace import pin, materialize_as_parquet

_SCHEMA_FILE = "_SCHEMA.json"
_INDEX_FOLDER = "_index/keys"
_COMMIT_MARKER_PATTERN = re.compile(
    r"(?P<folder>.*/commit=(?P<number>\d+))/_DONE\.(?P<kind>\w+)\.(?P<label>.*)"
)

# The label of a commit that rewrites existing rows without changing them.
COMPACTION = "compaction"


class Commit(NamedTuple):
    """A completed write.

    Its ``kind`` is ``full`` for a full snapshot, ``part`` for a partial update, ``new`` for an
    insert-only write, or ``fromN`` for a compaction of all commits from number N onward.
    """

    number: int
    folder: str
    kind: str
    label: str

    @property
    def since(self) -> int:
        """The lowest commit number that this commit covers."""
        if self.kind.startswith("from"):
            return int(self.kind.removeprefix("from"))
        return 0 if self.kind == "full" else self.number


class Table:
    """A Parquet table that is replaced in full, partitioned by season if it has that column."""

    folder_key = "season"
    # Recent commits are compacted once a table has this many live commits.
    max_live_commits = 100

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path
        self.schema = schema

    @property
    def definition(self) -> dict:
        """The constructor arguments needed to reopen this table, stored with every commit."""
        return {"schema": self.schema}

    def replace_all(self, rows: DataFrame, label: str = "run") -> None:
        """Replace the entire contents of the table with ``rows``."""
        self._commit(rows, label, "full")

    def read(self, seasons: Seasons = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``seasons``."""
        return self._current(self._live(), seasons)

    def read_matching(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on ``keys`` (a left semi join)."""
        return self._matching(self._scan_live(), lookup_df, keys).select(*self.schema)

    def rows_of(self, commit: Commit) -> DataFrame:
        """Return the rows written by ``commit``."""
        return self._scan_commits([commit]).drop("commit")

    def season_folders(self, commit_folder: str) -> dict[str, str]:
        """Map each season in a commit to its partition folder."""
        folders = filesystem.glob(self.spark, f"{commit_folder}/{self.folder_key}=*")
        return {unquote(folder.rpartition("=")[2]): folder for folder in folders}

    def find(self, label: str) -> Commit | None:
        """Return the latest commit with ``label``, if any, so a restarted job can skip it."""
        return max(self.commits(label), default=None)

    def commits(self, label_pattern: str = "*") -> list[Commit]:
        """List the commits whose label matches a glob pattern, oldest first."""
        markers = filesystem.glob(
            self.spark, f"{self.path}/commit=*/_DONE.*.{label_pattern}"
        )
        return sorted(
            Commit(int(match["number"]), match["folder"], match["kind"], match["label"])
            for match in map(_COMMIT_MARKER_PATTERN.match, markers)
        )

    def compact(self) -> None:
        """Rewrite the current rows as a single commit, so that reads need only a plain scan."""
        self.replace_all(self.read(), COMPACTION)

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer need and a retention policy may delete."""
        live_commits = self._live()
        return [
            commit.folder for commit in self.commits() if commit not in live_commits
        ]

    def _live(self) -> list[Commit]:
        live_commits: list[Commit] = []
        for commit in self.commits():
            live_commits = [
                prior for prior in live_commits if prior.number < commit.since
            ] + [commit]
        return live_commits

    def _commit(
        self, rows: DataFrame, label: str, kind: str, seasons: Seasons = None
    ) -> Commit:
        """Write ``rows`` as a new commit, creating partitions for ``seasons`` even if empty."""
        if (
            kind in ("part", "new")
            and len(live_commits := self._live()) >= self.max_live_commits
        ):
            self._merge_recent(live_commits)
        number, folder = filesystem.get_next_numbered_path(
            self.spark, f"{self.path}/commit="
        )
        enable_concurrent_writers(self.spark)
        self._write(conform_to_schema(rows, self.schema), folder)
        for season in normalize_seasons(seasons):
            partition_name = f"{self.folder_key}={quote(season, safe='')}"
            filesystem.make_folder(self.spark, f"{folder}/{partition_name}")
        definition_json = json.dumps({"kind": type(self).__name__, **self.definition})
        filesystem.write_text(self.spark, f"{folder}/{_SCHEMA_FILE}", definition_json)
        filesystem.touch(self.spark, f"{folder}/_DONE.{kind}.{label}")
        return Commit(number, folder, kind, label)

    def _merge_recent(self, live_commits: Sequence[Commit]) -> None:
        """Compact recent commits into one, excluding the base commit, which holds most of the data.

        An earlier compaction is included only once it is followed by as many commits as it covers,
        so the number of times a row is rewritten is logarithmic in the length of the history.
        """
        to_compact = list(live_commits[1:][-2:])
        for commit in reversed(live_commits[1:-2]):
            if (
                commit.number - commit.since
                > live_commits[-1].number - to_compact[0].since
            ):
                break
            to_compact.insert(0, commit)
        seasons = sorted(
            set().union(*(self.season_folders(commit.folder) for commit in to_compact))
        )
        self._commit(
            self._current(to_compact), COMPACTION, f"from{to_compact[0].since}", seasons
        )

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(
            folder, partitionBy="season" if "season" in self.schema else None
        )

    def _scan_live(self, seasons: Seasons = None) -> DataFrame:
        return filter_by_seasons(self._scan_commits(self._live()), seasons)

    def _current(self, commits: Sequence[Commit], seasons: Seasons = None) -> DataFrame:
        return filter_by_seasons(self._scan_commits(commits), seasons).select(
            *self.schema
        )

    def _matching(
        self, rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        if not self.commits():
            return rows
        lookup_keys = materialize_with_stats(lookup_df.select(*keys).distinct())
        # New input mostly covers recent seasons and runs, so min/max filters skip most old files.
        key_ranges = lookup_keys.rows.agg(
            *[array(F.min(key), F.max(key)) for key in keys]
        ).first()
        for key, (low, high) in zip(keys, key_ranges):
            rows = rows.where(col(key).between(low, high))
        return lookup_join(rows, lookup_keys, keys, "left_semi")

    def _scan_commits(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan([commit.folder for commit in commits])

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = {**self.schema, "commit": "int"}
        if not folders:
            null_columns = [
                lit(None).cast(dtype).alias(name) for name, dtype in schema.items()
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema)


class AppendTable(Table):
    """An append-only table."""

    def append(self, rows: DataFrame, label: str) -> Commit:
        """Append ``rows`` idempotently, skipping the write if a commit with ``label`` exists."""
        return self.find(label) or self._commit(rows, label, "new")


class KeyedTable(Table):
    """A table that supports upserts: a write replaces all rows for the keys it contains.

    With ``versioned_by``, every commit also writes an index with one row per key and the maximum
    of each of those columns. Key and version lookups then read only the index.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        versioned_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.versioned_by = list(versioned_by)

    @property
    def definition(self) -> dict:
        """The base table definition, plus the key and version columns."""
        return {
            "schema": self.schema,
            "keys": self.keys,
            "versioned_by": self.versioned_by,
        }

    def upsert(self, rows: DataFrame, label: str = "run") -> Commit:
        """Insert or replace the rows for every key in ``rows``, leaving other keys unchanged."""
        return self._commit(rows, label, "part")

    def insert(self, rows: DataFrame, label: str = "run") -> Commit:
        """Insert rows whose keys are known to be new. Unlike an upsert, it adds no join on read."""
        return self._commit(rows, label, "new")

    def read_matching(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on ``keys``.

        ``keys`` must be columns whose values no upsert changes for a given table key.
        """
        live_commits = self._live()
        rows = self._scan_commits(live_commits)
        if self.versioned_by and set(keys) <= set(self.keys):
            latest_df = self._latest(
                self._matching(self._key_rows(live_commits), lookup_df, keys)
            )
            latest_df = latest_df.withColumnRenamed("latest", "commit")
            return self._matching(rows, latest_df, latest_df.columns).select(
                *self.schema
            )
        rows = self._matching(rows, lookup_df, keys)
        if upsert_commits := _get_upsert_commits(live_commits):
            newer_df = rows.where(col("commit") >= upsert_commits[0].number)
            rows = self._without_replaced(
                rows, materialize_with_stats(self._latest(newer_df)), is_scan=False
            )
        return rows.select(*self.schema)

    def read_repeatedly(
        self, columns: Sequence[str], seasons: Seasons = None
    ) -> DataFrame:
        """Return ``columns`` of the current rows, for a job that scans them multiple times.

        If the upserted keys are too large to broadcast, the result is materialized so that
        superseded rows are filtered out only once.
        """
        current_df, is_expensive = self._resolve(self._live(), seasons)
        return (
            materialize_as_parquet(current_df.select(*columns))
            if is_expensive
            else current_df.select(*columns)
        )

    def stored_keys(self, seasons: Seasons = None) -> DataFrame:
        """Return the distinct keys in the table."""
        return self._key_rows(self._live(), seasons).select(self.keys).distinct()

    def versions(self, seasons: Seasons = None) -> DataFrame:
        """Return the current maximum of every ``versioned_by`` column for each key."""
        index_df = self._key_rows(self._live(), seasons)
        latest_df = first_per_group(index_df, self.keys, [desc("commit")])
        return latest_df.select(*self.keys, *self.versioned_by)

    def summarize(self, *aggregates: Column, seasons: Seasons = None) -> DataFrame:
        """Compute ``aggregates`` over each key's current rows. Unlike ``read``, needs no join."""
        per_commit_df = (
            self._scan_live(seasons).groupBy(*self.keys, "commit").agg(*aggregates)
        )
        return first_per_group(per_commit_df, self.keys, [desc("commit")]).drop(
            "commit"
        )

    def _write(self, rows: DataFrame, folder: str) -> None:
        super()._write(rows, folder)
        if self.versioned_by:
            max_versions = [F.max(name).alias(name) for name in self.versioned_by]
            index_df = (
                self._scan([folder]).groupBy(*self.keys, "commit").agg(*max_versions)
            )
            index_df.write.parquet(f"{folder}/{_INDEX_FOLDER}")

    def _key_rows(
        self, commits: Sequence[Commit], seasons: Seasons = None
    ) -> DataFrame:
        """Read the key index of ``commits``, falling back to their data files if there is none."""
        if not (self.versioned_by and commits):
            return filter_by_seasons(self._scan_commits(commits), seasons)
        index_schema = {
            name: self.schema[name] for name in (*self.keys, *self.versioned_by)
        }
        reader = self.spark.read.schema(to_ddl({**index_schema, "commit": "int"}))
        folders = [f"{commit.folder}/{_INDEX_FOLDER}" for commit in commits]
        return filter_by_seasons(reader.parquet(*folders), seasons)

    def _current(self, commits: Sequence[Commit], seasons: Seasons = None) -> DataFrame:
        return self._resolve(commits, seasons)[0]

    def _resolve(
        self, commits: Sequence[Commit], seasons: Seasons
    ) -> tuple[DataFrame, bool]:
        """Return each key's rows from its latest commit, and whether that query is expensive."""
        upsert_commits = _get_upsert_commits(commits)
        if not upsert_commits:
            return super()._current(commits, seasons), False
        # Rows from the last upsert and from later inserts cannot have been superseded.
        last_upsert_pos = commits.index(upsert_commits[-1])
        updates = materialize_with_stats(
            self._latest(self._key_rows(upsert_commits, seasons))
        )
        older_df = filter_by_seasons(
            self._scan_commits(commits[:last_upsert_pos]), seasons
        )
        if updates.fits_broadcast:
            retained_df = self._without_replaced(
                older_df, updates, is_scan=True
            ).select(*self.schema)
        elif self.versioned_by:
            index_df = self._key_rows(commits[:last_upsert_pos], seasons)
            retained_df = self._without_replaced_by_index(older_df, index_df, updates)
        else:
            candidates_df, unmatched_df = split_by_bloom_filter(
                older_df, updates, self.keys
            )
            filtered_df = self._without_replaced(candidates_df, updates, is_scan=True)
            retained_df = filtered_df.select(*self.schema).union(
                unmatched_df.select(*self.schema)
            )
        current_df = retained_df.union(
            super()._current(commits[last_upsert_pos:], seasons)
        )
        return current_df, not updates.fits_broadcast

    def _latest(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.keys).agg(F.max("commit").alias("latest"))

    def _without_replaced(
        self, rows: DataFrame, updates: Measured, is_scan: bool
    ) -> DataFrame:
        joined_df = lookup_join(rows, updates, self.keys, "left", stable_order=is_scan)
        return joined_df.where(col("commit") == coalesce("latest", "commit"))

    def _without_replaced_by_index(
        self, rows: DataFrame, index_df: DataFrame, updates: Measured
    ) -> DataFrame:
        """Drop superseded rows using the index (one row per key) to avoid shuffling ``rows``."""
        version_key = [*self.keys, "commit"]
        joined_df = pin(
            index_df.select(version_key).join(updates.rows, self.keys, "left")
        )
        is_current = col("commit") == coalesce("latest", "commit")
        superseded_keys = materialize_with_stats(
            joined_df.where(~is_current).select(version_key)
        )
        current_keys_df = joined_df.where(is_current).select(version_key)
        return exclude_keys(rows, superseded_keys, current_keys_df, version_key).select(
            *self.schema
        )


def _get_upsert_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits that may supersede rows from an earlier commit."""
    return [commit for commit in commits[1:] if commit.kind != "new"]


class SeasonTable(Table):
    """A table whose season partitions can be replaced individually."""

    def replace(
        self, rows: DataFrame, seasons: Seasons = None, label: str = "run"
    ) -> None:
        """Replace ``seasons`` (all if None) with their ``rows``. Seasons with none become empty."""
        kind = "full" if seasons is None else "part"
        self._commit(filter_by_seasons(rows, seasons), label, kind, seasons)

    def folders(self) -> dict[str, str]:
        """Map each season to its current partition folder, for readers outside this library."""
        return self._newest_folders(self._live())

    def _scan_commits(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(list(self._newest_folders(commits).values()))

    def _newest_folders(self, commits: Sequence[Commit]) -> dict[str, str]:
        """Map each season to its partition folder in the latest of ``commits`` that contains it."""
        latest_folders: dict[str, str] = {}
        for commit in commits:
            latest_folders |= self.season_folders(commit.folder)
        return dict(sorted(latest_folders.items()))


def read_table_definition(spark: SparkSession, path: str) -> dict:
    """Read the ``kind`` and ``definition`` of the table at ``path`` from its latest commit."""
    commits = Table(spark, path, schema={}).commits()
    if not commits:
        raise FileNotFoundError(f"Nothing has been written to {path}.")
    return json.loads(
        filesystem.read_text(spark, f"{commits[-1].folder}/{_SCHEMA_FILE}")
    )
