"""Process batches: full snapshots of defender files that may be duplicated, late or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from helpside.distributed.ordering import first_per_group, running_max, running_sum
from helpside.functions.hashing import row_hash
from helpside.functions.times import time_slot
from helpside.schemas import (
    FILE_KEY,
    FILE_VERSION_COLUMNS,
    PAGE_SCHEMA,
    RAW_MATCHUPS_SCHEMA,
)
from helpside.workspace import pin

# Each file's history is sorted in time buckets of this many seconds.
_HISTORY_BUCKET_SECS = 60


def filter_non_empty_batches(batches: DataFrame) -> DataFrame:
    """Return the batches with entries. An empty batch is a failed fetch and never replaces a file."""
    return batches.where(size("entries") > 0)


def get_latest_batches(batches: DataFrame) -> DataFrame:
    """Return the most recently saved non-empty batch for each defender file."""
    latest_first = [desc("saved_at"), desc("batch_id")]
    return first_per_group(filter_non_empty_batches(batches), FILE_KEY, latest_first)


def explode_file_entries(files: DataFrame, *lineage_cols: str) -> DataFrame:
    """Explode files into one raw matchup row per entry, with ``entry_no`` and ``lineage_cols``."""
    entries = files.select("*", posexplode("entries").alias("index", "entry"))
    columns = [
        f"entry.{name}" if name in PAGE_SCHEMA else name for name in RAW_MATCHUPS_SCHEMA
    ]
    return entries.select(*columns, (col("index") + 1).alias("entry_no"), *lineage_cols)


def union_matchup_batches(raw_matchups: DataFrame, batches: DataFrame) -> DataFrame:
    """Union the stored rows with the rows of the deduplicated batches, by column name."""
    deduplicated = first_per_group(batches, ["batch_id"], ["arrived_at"])
    batch_rows = explode_file_entries(deduplicated, "batch_id").drop("entry_no")
    return raw_matchups.select(*RAW_MATCHUPS_SCHEMA).unionByName(
        batch_rows, allowMissingColumns=True
    )


def file_version_aggregates() -> list[Column]:
    """Return the aggregate expressions that derive a stored file's version from its rows."""
    return [F.max(name).alias(name) for name in FILE_VERSION_COLUMNS]


def filter_newer_batches(batches: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Return each file's latest non-empty batch if it is newer than any stored version.

    Timestamp ties go to the higher ``batch_id``, or to the stored rows if they have no batch ID.
    """
    is_same_time = col("saved_at") == col("stored_at")
    is_newer = (
        col("stored_at").isNull()
        | (col("saved_at") > col("stored_at"))
        | (is_same_time & (col("batch_id") > col("stored_batch_id")))
    )
    renames = {"saved_at": "stored_at", "batch_id": "stored_batch_id"}
    stored = stored_versions.withColumnsRenamed(renames)
    joined = get_latest_batches(batches).join(stored, FILE_KEY, "left")
    return joined.where(is_newer).select(batches.columns)


def unapplied_batches(batches: DataFrame, applied: DataFrame) -> DataFrame:
    """Return distinct batches not in ``applied``, with a ``reason`` of ``empty`` or ``stale``."""
    reason = when(size("entries") == 0, "empty").otherwise("stale").alias("reason")
    deduplicated = batches.select("batch_id", *FILE_KEY, "saved_at", reason).distinct()
    return deduplicated.join(
        applied.select("batch_id").distinct(), "batch_id", "left_anti"
    )


def build_version_history(batches: DataFrame) -> DataFrame:
    """Build each file's SCD Type 2 history. An unchanged batch does not create a new version."""
    # Shuffle only a content hash. Sort the entry hashes rather than the entries: for a large batch,
    # Spark would read the entries from the Parquet file on several threads at once and fail.
    entry_hashes = transform(
        "entries", lambda entry: row_hash(entry[name] for name in PAGE_SCHEMA)
    )
    content_hash = xxhash64(sort_array(entry_hashes))
    hashed_batches = filter_non_empty_batches(batches).select(
        *FILE_KEY,
        "batch_id",
        "saved_at",
        size("entries").cast("bigint").alias("n_rows"),
        content_hash.alias("content"),
    )
    order_cols = ["saved_at", "batch_id"]
    bucket = time_slot("saved_at", _HISTORY_BUCKET_SECS)
    with_previous = running_max(
        pin(hashed_batches.distinct()),
        FILE_KEY,
        order_cols,
        bucket,
        struct(*order_cols, "content"),
    )
    is_changed = ~col("content").eqNullSafe(col("max_before.content"))
    flagged = pin(
        with_previous.select(
            *FILE_KEY, *order_cols, "n_rows", is_changed.alias("opens")
        )
    )
    change_flag = col("opens").cast("int")
    versioned = running_sum(
        flagged, FILE_KEY, order_cols, bucket, change_flag
    ).withColumn("own_version", (col("sum_before") + change_flag).cast("int"))

    # A version's first batch is also grouped with the previous version to set its valid_to.
    versions = sequence(
        greatest(col("own_version") - change_flag, lit(1)), "own_version"
    )
    is_own_version = col("version_no") == col("own_version")

    def get_first_batch_value(name: str) -> Column:
        return F.max(when(is_own_version & col("opens"), col(name)))

    return (
        versioned.withColumn("version_no", explode(versions))
        .groupBy(*FILE_KEY, "version_no")
        .agg(
            get_first_batch_value("batch_id").alias("batch_id"),
            get_first_batch_value("saved_at").alias("valid_from"),
            F.max(when(~is_own_version, col("saved_at"))).alias("valid_to"),
            get_first_batch_value("n_rows").alias("n_rows"),
            count_if(is_own_version).alias("n_batches"),
        )
    )
