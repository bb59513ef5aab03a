"""Shared helpers for running streaming queries and maintaining running totals."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpside.sources.tables import KeyedTable
from helpside.workspace import pin


def process_available_batches(
    stream_df: DataFrame,
    stream_dir: str,
    on_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Pass all unprocessed input to ``on_batch`` and stop, checkpointing under ``stream_dir``.

    ``on_batch`` also receives a label that is stable across replays of a micro-batch.
    """
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, epoch_id: on_batch(batch_df, f"epoch-{epoch_id}")
        )
        .option("checkpointLocation", f"{stream_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def add_to_totals(
    totals_table: KeyedTable,
    delta_df: DataFrame,
    batch_label: str,
    agg_overrides: Mapping[str, Callable[[str], Column]],
) -> None:
    """Merge ``delta_df`` into the stored totals. Idempotent per ``batch_label``.

    Metric columns are summed unless ``agg_overrides`` specifies another aggregate function.
    """
    # Evaluate the batch even on a no-op replay, or the streaming state store would miss it.
    delta_df = pin(delta_df)
    if totals_table.find(batch_label):
        return
    metric_columns = [
        name for name in totals_table.schema if name not in totals_table.keys
    ]
    agg_exprs = [
        agg_overrides.get(name, F.sum)(name).alias(name) for name in metric_columns
    ]
    existing_df = totals_table.read_matching(delta_df, totals_table.keys)
    totals_table.upsert(
        existing_df.unionByName(delta_df).groupBy(totals_table.keys).agg(*agg_exprs),
        batch_label,
    )
