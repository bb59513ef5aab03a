"""Running season totals, updated incrementally without a full recompute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, countDistinct

from helpside.distributed.joins import materialize_with_stats
from helpside.functions.measures import (
    adjusted_usage,
    plays,
    meets_min_sample,
    total,
    total_poss,
    two_point_split,
)
from helpside.jobs.refresh import select_newer_rows
from helpside.operators.profiles import compute_band_totals, get_matched_rows
from helpside.operators.tables import get_rostered_players
from helpside.rules import BAND_POSS, DEFAULT_RULES, Rules
from helpside.schemas import (
    ATTACKER_KEY,
    DEFENDER_KEY,
    DEFENDER_STORE_SCHEMA,
    FILE_KEY,
    FILE_VERSION_COLUMNS,
    PAIR_KEY,
)
from helpside.sources.tables import KeyedTable
from helpside.sources.warehouse import Warehouse
from helpside.streaming.runner import add_to_totals, process_available_batches
from helpside.workspace import pin

_PLAY_COUNT_COLUMNS = ("fg2a", "fg3a", "tov", "fta")
_USAGE_TOTALS_SCHEMA = {
    **dict.fromkeys(ATTACKER_KEY, "string"),
    "poss": "double",
    **dict.fromkeys(("n_files", *_PLAY_COUNT_COLUMNS), "bigint"),
}
_BAND_METRIC_COLUMNS = (*BAND_POSS, "poss_matched")
_BAND_TOTALS_SCHEMA = {
    **dict.fromkeys(DEFENDER_KEY, "string"),
    **dict.fromkeys(_BAND_METRIC_COLUMNS, "double"),
}


def _compute_usage_delta(file_rows: DataFrame, sign: int) -> DataFrame:
    attacker_rows = file_rows.where(col("offense_player").isNotNull()).withColumns(
        two_point_split()
    )
    return attacker_rows.groupBy(ATTACKER_KEY).agg(
        (sign * countDistinct("defender_slug")).alias("n_files"),
        (sign * total_poss()).alias("poss"),
        *[(sign * total(name)).alias(name) for name in _PLAY_COUNT_COLUMNS],
    )


def maintain_attacker_usage(
    warehouse: Warehouse, batches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Maintain attacker usage by adding each new file and retracting the version it replaces."""
    spark = warehouse.spark
    stream_dir = warehouse.stream_dir("attacker_usage")
    files_table = KeyedTable(
        spark,
        f"{stream_dir}/files",
        DEFENDER_STORE_SCHEMA,
        FILE_KEY,
        FILE_VERSION_COLUMNS,
    )
    totals_table = KeyedTable(
        spark, f"{stream_dir}/totals", _USAGE_TOTALS_SCHEMA, ATTACKER_KEY
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_df = pin(select_newer_rows(files_table, batch_df))
        replaced_df = files_table.read_matching(new_df, FILE_KEY)
        delta_df = _compute_usage_delta(new_df, 1).unionByName(
            _compute_usage_delta(replaced_df, -1)
        )
        # Commit the totals first: until they are stored, a replay needs the old file versions.
        add_to_totals(totals_table, delta_df, batch_label, {"poss": total_poss})
        files_table.upsert(new_df, batch_label)

    process_available_batches(batches, stream_dir, process_batch)
    current_totals = totals_table.read().where(col("n_files") > 0)
    return current_totals.select(
        *ATTACKER_KEY,
        "n_files",
        "poss",
        plays(rules).alias("plays"),
        adjusted_usage(rules).alias("adj_usg"),
    )


def maintain_band_possessions(
    warehouse: Warehouse,
    matchups: DataFrame,
    raw_roster: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain possessions per defender and height band, flagging who meets the minimum sample."""
    stream_dir = warehouse.stream_dir("band_possessions")
    totals_table = KeyedTable(
        warehouse.spark, f"{stream_dir}/totals", _BAND_TOTALS_SCHEMA, DEFENDER_KEY
    )
    roster = materialize_with_stats(
        get_rostered_players(raw_roster).select("season", "player", "height_in")
    )

    # Join per micro-batch because a stream-static join cannot mitigate skew on hot attacker keys.
    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        delta_df = compute_band_totals(
            get_matched_rows(batch_df, roster, "height_in"), rules
        )
        add_to_totals(
            totals_table,
            delta_df,
            batch_label,
            dict.fromkeys(_BAND_METRIC_COLUMNS, total_poss),
        )

    process_available_batches(
        matchups.select(*PAIR_KEY, "poss"), stream_dir, process_batch
    )
    return totals_table.read().withColumn("qualified", meets_min_sample(rules))
