"""Batch and streaming readers for the input tables and raw CSV folders."""

import json
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, when

from helpside import schemas
from helpside.sources import filesystem
from helpside.workspace import get_shared_dir, materialize_as_parquet

# One season, several, or None for all.
Seasons = str | Sequence[str] | None

INPUT_TABLES = {
    "raw_matchups": schemas.RAW_MATCHUPS_SCHEMA,
    "raw_roster": schemas.RAW_ROSTER_SCHEMA,
    "matchup_batches": schemas.MATCHUP_BATCHES_SCHEMA,
    "captures": schemas.CAPTURES_SCHEMA,
    "csv_files": schemas.CSV_FILES_SCHEMA,
    "scrape_runs": schemas.SCRAPE_RUNS_SCHEMA,
    "scrape_logs": schemas.SCRAPE_LOGS_SCHEMA,
}

# Maximum files per micro-batch, for large Parquet files and small raw files respectively.
FILES_PER_BATCH = 1000
RAW_FILES_PER_BATCH = 200_000

# By default a file stream skips files that are a week older than the newest it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_SKIPPED_FILES_SCHEMA = "file_path string, is_hidden boolean"
_PATHS_PER_BATCH = 10_000

# The unique ID column of each table that stores one document per row.
_DOCUMENT_ID_COLUMNS = {"captures": "capture_id", "csv_files": "file_path"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from the file or folder ``name.parquet`` in ``data_dir``."""
    return spark.read.schema(schemas.to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``captures`` or ``csv_files``, repartitioning if needed to parse on all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, name), _DOCUMENT_ID_COLUMNS[name]
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the input table ``name`` as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(schemas.to_ddl(INPUT_TABLES[name])).options(
        **_MAX_FILE_AGE_OPTIONS
    )
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream accepts a single file only as a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` across all cores if it has few files and partitions.

    Text compresses so well that a single row group can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        df.rdd.getNumPartitions() < 2 * parallelism
        and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism, key) if is_small_scan else df


def read_raw_folders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files under ``input_dir`` as ``csv_files`` rows. Hidden files have null text."""
    files_df = _as_csv_files(
        spark.read.text(input_dir, wholetext=True, recursiveFileLookup=True)
    )
    file_text = when(~col("is_hidden"), "").alias("file_text")
    skipped_df = list_skipped_files(spark, input_dir).select("file_path", file_text)
    return files_df.unionByName(skipped_df, allowMissingColumns=True)


def list_skipped_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``file_path`` and ``is_hidden`` for the empty or hidden files that Spark skips.

    The folders in ``input_dir`` are traversed in Spark tasks, and the full listing is never held
    in memory.
    """
    walk_skipped_files = filesystem.make_skipped_file_walker()

    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (row for batch in batches for row in batch.to_pylist()):
            skipped_files = walk_skipped_files(folder["file_path"], folder["is_hidden"])
            for chunk in batched(skipped_files, _PATHS_PER_BATCH):
                yield pa.record_batch(
                    list(map(pa.array, zip(*chunk))), ["file_path", "is_hidden"]
                )

    listing_path = (
        f"{filesystem.create_temp_folder(spark, get_shared_dir(spark))}/files.json"
    )
    records = (
        json.dumps({"file_path": path, "is_hidden": is_hidden, "is_folder": is_folder})
        for path, is_hidden, is_folder in filesystem.list_top_level_entries(
            spark, input_dir
        )
    )
    filesystem.write_lines(spark, listing_path, records)
    top_level_df = spark.read.json(
        listing_path, f"{_SKIPPED_FILES_SCHEMA}, is_folder boolean"
    )
    folders_df = top_level_df.where("is_folder").repartition(
        spark.sparkContext.defaultParallelism
    )
    nested_df = materialize_as_parquet(
        folders_df.mapInArrow(walk_folders, _SKIPPED_FILES_SCHEMA)
    )
    skipped_df = top_level_df.where("NOT is_folder").drop("is_folder").union(nested_df)
    # The result is usually empty; limit(0) lets later scans avoid tasks for these listings.
    return skipped_df.limit(0) if skipped_df.isEmpty() else skipped_df


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files under ``input_dir`` as one row per ``line``, so they can be of any size.

    Files are read in blocks. Lines within a ``block`` have consecutive ``serial`` values.
    """
    return spark.read.text(input_dir, recursiveFileLookup=True).select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )


def stream_raw_folders(
    spark: SparkSession, input_dir: str, files_per_batch: int = RAW_FILES_PER_BATCH
) -> DataFrame:
    """Streaming version of ``read_raw_folders``. Each path is read once, regardless of file age."""
    reader = spark.readStream.options(
        **_MAX_FILE_AGE_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _as_csv_files(
        reader.text(input_dir, wholetext=True, recursiveFileLookup=True)
    )


def _as_csv_files(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("value").alias("file_text"),
        col("_metadata.file_modification_time").alias("modified_at"),
    )


def normalize_seasons(seasons: Seasons) -> list[str]:
    """Return ``seasons`` as a list of labels, which is empty for None."""
    return [seasons] if isinstance(seasons, str) else list(seasons or ())


def filter_by_seasons(df: DataFrame, seasons: Seasons) -> DataFrame:
    """Filter ``df`` to ``seasons``. None keeps all rows."""
    return (
        df
        if seasons is None
        else df.where(col("season").isin(normalize_seasons(seasons)))
    )


def collect_seasons(df: DataFrame) -> list[str]:
    """Return the sorted, distinct season labels. Safe to collect, as there is only one per year."""
    return sorted(row.season for row in df.select("season").distinct().collect())
