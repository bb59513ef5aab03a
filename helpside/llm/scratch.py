"""Materialize intermediate tables in the shared directory so jobs recover from executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from helpside.distributed.joins import get_shuffle_partitions
from helpside.sources.filesystem import create_temp_folder, scratch_scope
from helpside.workspace import get_shared_dir, materialize_as_parquet

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, cleaning up its upstream shuffle files."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize_as_parquet(df)


def stores_result(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``func`` to materialize its result and delete its intermediate tables."""

    @wraps(func)
    def wrapper(*args, **kwargs) -> DataFrame:
        all_args = (*args, *kwargs.values())
        spark = next(
            value for value in all_args if isinstance(value, DataFrame)
        ).sparkSession
        folder = f"{create_temp_folder(spark, get_shared_dir(spark))}/rows"
        with scratch_scope():
            df = func(*args, **kwargs)
            with _shuffle_cleanup(spark):
                df.write.parquet(folder, compression="zstd")
        return spark.read.schema(df.schema).parquet(folder)

    return wrapper


def store_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` as a bucketed table so it can be grouped by ``key`` without a shuffle.

    A task writes one file per bucket it has rows for, so each task should hold only a few keys.
    """
    spark = df.sparkSession
    table_name = f"helpside_scratch_{uuid.uuid4().hex}"
    folder = f"{create_temp_folder(spark, get_shared_dir(spark))}/rows"
    writer = df.write.bucketBy(get_shuffle_partitions(spark), key)
    writer.saveAsTable(table_name, "parquet", path=folder, compression="zstd")
    bucketed = spark.table(table_name)
    # The table is external: its files and the plan that reads them outlive the catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, with a ``summary`` of one row per key.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a
    shuffle. An aggregate on the join key does not, so the summary is materialized first. For the
    same reason, the result must be materialized before it is grouped by ``key`` again.
    """
    return df.join(store(summary).hint("merge"), key, how)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of shuffle files, which otherwise stay on executor disks until GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
