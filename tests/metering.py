"""Helpers for collecting Spark stage metrics in tests."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def with_settings(spark: SparkSession, overrides: dict) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def metered(spark: SparkSession, partitions: int = 8) -> Iterator[list]:
    """Yield a list populated with the block's stage metrics on exit. AQE coalescing is disabled."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    overrides = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    with with_settings(spark, overrides):
        yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - existing_job_ids
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    stages += map(jvm_context.statusStore().lastStageAttempt, tracked_stage_ids)
