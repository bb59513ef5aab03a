"""Validate stored matchup rows against the box score rules and quarantine invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from helpside.operators.quality import count_rule_violations, validate_rows
from helpside.sources.inputs import Seasons
from helpside.sources.tables import Table
from helpside.sources.warehouse import Warehouse
from helpside.workspace import run_concurrently


def validate_matchups(
    warehouse: Warehouse, raw_matchups: DataFrame, seasons: Seasons = None
) -> Table:
    """Write valid rows, invalid rows and per-rule violation counts; return the quarantine table."""
    validated = validate_rows(raw_matchups)
    valid_rows = validated.where(col("reasons") == "").drop("reasons")
    invalid_rows = validated.where(col("reasons") != "")

    def quarantine_invalid_rows() -> Table:
        table = warehouse.save("quarantine/matchups", invalid_rows, seasons)
        warehouse.save(
            "reports/broken_rules", count_rule_violations(table.read(seasons)), seasons
        )
        return table

    quarantine_table, _ = run_concurrently(
        warehouse.spark,
        quarantine_invalid_rows,
        lambda: warehouse.save("tables/valid_matchups", valid_rows, seasons),
    )
    return quarantine_table
