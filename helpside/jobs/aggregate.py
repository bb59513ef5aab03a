"""Aggregate raw CSV folders into the three published tables."""

from pyspark.sql import DataFrame, SparkSession

from helpside.jobs.publish import publish_tables
from helpside.operators.csv_files import ALL_KINDS, FolderScan, scan_files
from helpside.rules import DEFAULT_RULES, Rules
from helpside.sources.inputs import Seasons, read_raw_folders
from helpside.sources.warehouse import Warehouse


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    seasons: Seasons = None,
    kinds: tuple[str, ...] = ALL_KINDS,
) -> FolderScan:
    """Parse raw files, quarantining unrecognized or rejected files and bad lines with a reason."""
    scan = scan_files(files, seasons, kinds)
    warehouse.save("quarantine/csv_files", scan.quarantine, seasons)
    return scan


def aggregate_files(
    warehouse: Warehouse,
    files: DataFrame,
    seasons: Seasons = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Publish ``seasons`` from raw files, combining all folders named after the same season."""
    scan = load_files(warehouse, files, seasons)
    publish_tables(
        warehouse, scan.roster.drop("file_path"), scan.matchups, seasons, rules
    )


def aggregate_folders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seasons: Seasons = None,
    rules: Rules = DEFAULT_RULES,
) -> Warehouse:
    """Aggregate the season folders under ``input_dir`` into CSV tables under ``output_dir``."""
    warehouse = Warehouse(spark, output_dir, as_csv=True)
    aggregate_files(warehouse, read_raw_folders(spark, input_dir), seasons, rules)
    return warehouse
