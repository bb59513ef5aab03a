"""Consolidate the latest version of each defender file from all sources into one persistent store.

Each load compares its file versions against the store's index and upserts whole files, so loads
are idempotent and sources can be loaded separately, in any order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, isnull, lit, struct, when

from helpside.distributed.joins import lookup_join, materialize_with_stats
from helpside.distributed.ordering import first_per_group
from helpside.distributed.sieve import exclude_keys, bloom_lookup_join
from helpside.jobs.ingest import parse_rosters
from helpside.operators.batches import explode_file_entries, filter_non_empty_batches
from helpside.operators.captures import validate_defender_pages
from helpside.operators.csv_files import DEFENDER, scan_files
from helpside.operators.pages import parse_defender_pages
from helpside.schemas import FILE_KEY
from helpside.sources.inputs import read_documents, read_table
from helpside.sources.tables import KeyedTable
from helpside.sources.warehouse import Warehouse
from helpside.workspace import pin, materialize_as_parquet

# Sources in descending priority, used to break ties between versions with the same saved_at.
SOURCES = ("store", "csv", "batch", "page")


def consolidate(
    warehouse: Warehouse, data_dir: str, sources: Sequence[str] = SOURCES
) -> None:
    """Load the input tables of the given ``sources`` into the warehouse's consolidated store."""
    loaders = {
        "store": (load_stored_rows, read_table, "raw_matchups"),
        "csv": (load_csv_files, read_documents, "csv_files"),
        "batch": (load_batches, read_table, "matchup_batches"),
        "page": (load_pages, read_documents, "captures"),
    }
    for source in sources:
        load, read, table_name = loaders[source]
        load(warehouse.consolidated, read(warehouse.spark, data_dir, table_name))


def load_stored_rows(store: KeyedTable, raw_matchups: DataFrame) -> None:
    """Upsert typed rows, using each file's maximum ``saved_at`` as its timestamp.

    Only files with mixed row timestamps need a join to apply the latest one to every row.
    """
    min_saved_at = when(count("saved_at") == count("*"), F.min("saved_at"))
    file_rows = raw_matchups.dropna(subset=FILE_KEY)
    versions = pin(
        file_rows.groupBy(FILE_KEY).agg(
            F.max("saved_at").alias("saved_at"),
            F.max("saved_at").eqNullSafe(min_saved_at).alias("is_dated"),
        )
    )
    latest = materialize_with_stats(
        _select_latest_copies(store, versions, "store", lit(None))
    )
    without_timestamp = file_rows.drop("saved_at")
    if latest.fits_broadcast:
        updates = lookup_join(without_timestamp, latest, FILE_KEY)
    else:
        uniform_keys = latest.rows.where("is_dated").select(FILE_KEY)
        excluded_keys = materialize_with_stats(
            versions.select(FILE_KEY).join(uniform_keys, FILE_KEY, "left_anti")
        )
        unchanged = exclude_keys(
            file_rows, excluded_keys, uniform_keys, FILE_KEY
        ).withColumn("source", lit("store"))
        mixed_files = materialize_with_stats(latest.rows.where(~col("is_dated")))
        restamped = bloom_lookup_join(without_timestamp, mixed_files, FILE_KEY, "inner")
        updates = restamped.unionByName(unchanged, allowMissingColumns=True)
    store.upsert(updates, "store")


def load_csv_files(store: KeyedTable, files: DataFrame) -> None:
    """Upsert the valid rows of raw defender files, versioned by file modification time."""
    matchups = scan_files(files, kinds=(DEFENDER,)).matchups
    timestamps = files.select("file_path", col("modified_at").alias("saved_at"))
    versions = (
        matchups.select(*FILE_KEY, "file_path").distinct().join(timestamps, "file_path")
    )
    latest = _select_latest_copies(store, versions, "csv", col("file_path"))
    store.upsert(lookup_join(matchups, latest, [*FILE_KEY, "file_path"]), "csv")


def load_batches(store: KeyedTable, batches: DataFrame) -> None:
    """Upsert the files delivered in non-empty batches."""
    latest = _select_latest_copies(
        store, filter_non_empty_batches(batches), "batch", col("batch_id")
    )
    store.upsert(explode_file_entries(latest, "source", "origin"), "batch")


def load_pages(store: KeyedTable, captures: DataFrame) -> None:
    """Upsert usable defender pages, versioned by fetch time."""
    pages = materialize_as_parquet(parse_defender_pages(captures))
    usable = validate_defender_pages(pages, parse_rosters(captures)).where(
        col("status") == "usable"
    )
    versions = usable.withColumnRenamed("fetched_at", "saved_at")
    latest = _select_latest_copies(store, versions, "page", col("capture_id"))
    files = pages.select("capture_id", "entries").join(latest, "capture_id")
    store.upsert(explode_file_entries(files, "source", "origin"), "page")


def _precedence() -> Column:
    """Return the sort key for file versions (highest wins). Numeric origins compare as numbers."""
    source_priority = -array_position(lit(list(SOURCES)), col("source"))
    origin_id = col("origin").try_cast("bigint")
    return struct(
        "saved_at",
        source_priority.alias("by_source"),
        origin_id.alias("by_id"),
        "origin",
    )


def _select_latest_copies(
    store: KeyedTable, versions: DataFrame, source: str, origin: Column
) -> DataFrame:
    """Return each file's highest-precedence version if it is new or supersedes the stored one."""
    tagged = versions.withColumns(
        {"source": lit(source), "origin": origin.cast("string")}
    )
    latest = first_per_group(tagged, FILE_KEY, [_precedence().desc()])
    stored = store.versions().select(*FILE_KEY, _precedence().alias("to_beat"))
    joined = latest.join(stored, FILE_KEY, "left")
    return joined.where(isnull("to_beat") | (_precedence() > col("to_beat"))).drop(
        "to_beat"
    )
