"""Tests that distributed joins and rankings match reference implementations and handle data skew."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, repeat, spark_partition_id, when

from helpside.distributed.joins import (
    aggregate_after_shuffle,
    find_hot_keys,
    lookup_join,
    materialize_with_stats,
)
from helpside.distributed.ordering import (
    approx_percentile_ranks,
    exact_medians,
    percentile_ranks,
    running_max,
    top_per_group,
)
from tests.comparing import assert_rows_equal, get_physical_plan


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return skewed data: a third of the rows share one hot key and another third have a null key."""
    remainder = col("id") % 3
    key = when(remainder == 0, 0).when(remainder == 1, col("id") % 1000)
    return spark.range(30_000, numPartitions=8).select(key.alias("key"))


@pytest.fixture
def labels(spark) -> DataFrame:
    return spark.range(500).select(
        col("id").cast("int").alias("key"), F.hex("id").alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(skewed, labels, either_join, how):
    assert_rows_equal(
        lookup_join(skewed, labels, ["key"], how), skewed.join(labels, "key", how)
    )


@pytest.mark.parametrize("stable_order", [False, True])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, skewed, labels, no_broadcasts, stable_order
):
    facts = skewed.coalesce(1) if stable_order else skewed
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = lookup_join(facts, labels, ["key"], "left", stable_order=stable_order)
        partition_counts = joined.groupBy("key", "label", spark_partition_id()).count()
        max_count = partition_counts.agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max_count <= 10_000 / 2
    assert_rows_equal(joined, facts.join(labels, "key", "left"))


def test_lookup_join_salts_all_hot_keys_at_high_cardinality(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "256")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts = session.range(1100 * 7000, numPartitions=8).select(
        (col("id") % 1100).alias("key")
    )
    assert sorted(find_hot_keys(facts, col("key"), 256)) == list(range(1100))

    small_facts = session.range(1100 * 16, numPartitions=16).select(
        (col("id") % 1100).alias("key")
    )
    lookup = session.range(1100).select(
        col("id").alias("key"), F.hex("id").alias("label")
    )
    joined = lookup_join(small_facts, lookup, ["key"], key_source=facts)
    with_partition_ids = joined.withColumn("task", spark_partition_id()).toPandas()
    assert with_partition_ids.groupby("key").task.nunique().min() > 1
    assert_rows_equal(
        with_partition_ids[["key", "label"]].itertuples(index=False),
        small_facts.join(lookup, "key"),
    )


def test_lookup_join_broadcasts_by_measured_size_not_estimate(spark, skewed, labels):
    large_labels = materialize_with_stats(
        labels.withColumn("label", repeat(lit("x"), 200_000))
    )
    broadcast_pattern = re.compile(r"BroadcastExchange\nInput .*label")
    assert broadcast_pattern.search(
        get_physical_plan(lookup_join(skewed, labels, ["key"], "left"))
    )
    assert not broadcast_pattern.search(
        get_physical_plan(lookup_join(skewed, large_labels, ["key"], "left"))
    )


def test_lookup_join_rejects_join_types_incompatible_with_salting(skewed, labels):
    with pytest.raises(ValueError):
        lookup_join(skewed, labels, ["key"], "full")


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    """Return scores of mixed magnitude and sign, with nulls and about a third tied on one value."""
    rng = np.random.default_rng(0)
    values = (rng.normal(size=6000) * 10.0 ** rng.integers(-4, 6, 6000)).round(5)
    values[::3], values[::11] = 1.25, np.nan
    groups = np.append(rng.choice(["a", "b"], 5998), ["lone", "unscored"])
    values[-2:] = 3.0, np.nan
    return pd.DataFrame({"id": range(6000), "group": groups, "score": values})


def compute_ranks(rank_fn, spark, scores: pd.DataFrame) -> pd.DataFrame:
    rank_exprs = {"up": col("score"), "down": -col("score")}
    ranked = rank_fn(
        spark.createDataFrame(scores).replace(np.nan, None), ["group"], rank_exprs
    )
    return ranked.toPandas().set_index("id").sort_index()


@pytest.mark.parametrize(
    ("method", "tolerance"),
    [(percentile_ranks, 1e-12), (approx_percentile_ranks, 0.005)],
)
def test_percentiles_match_pandas_average_ranks(
    spark, scores, either_join, method, tolerance
):
    actual = compute_ranks(method, spark, scores)
    for name, ascending in (("up", True), ("down", False)):
        expected = scores.groupby("group").score.rank(pct=True, ascending=ascending)
        np.testing.assert_allclose(actual[name], expected, atol=tolerance, rtol=0)


def test_approx_percentiles_preserve_order_and_ties(spark, scores):
    for _, group in (
        compute_ranks(approx_percentile_ranks, spark, scores).dropna().groupby("group")
    ):
        assert group.sort_values("score").up.is_monotonic_increasing
        assert (group.groupby("score").up.nunique() == 1).all()
        assert group.up.between(0, 1).all()


def test_floating_point_error_does_not_break_ties(spark):
    df = spark.createDataFrame(
        [(1, 0.1), (1, 0.3), (1, 0.1 + 0.2), (1, 0.5)], "g int, x double"
    )
    ranked = percentile_ranks(df, ["g"], {"rank": col("x")})
    assert sorted(row.rank for row in ranked.collect()) == [0.25, 0.625, 0.625, 1.0]


def test_exact_medians(spark):
    groups = {
        "odd": [9, 1, 4],
        "even": [1, 2, 6, 50],
        "tied": [1, 5, 5, 8],
        "split": [2, 2, 4, 4],
    }
    rows = [
        (group, float(value)) for group, values in groups.items() for value in values
    ]
    actual = exact_medians(
        spark.createDataFrame(rows, "g string, x double"), ["g"], {"median": "x"}
    )
    assert_rows_equal(
        actual, [("odd", 4.0), ("even", 4.0), ("tied", 5.0), ("split", 3.0)]
    )


def test_running_max_propagates_across_buckets(spark):
    df = spark.createDataFrame(list(enumerate([3, 9, 2, 4, 12, 1])), "at int, x int")
    actual = running_max(
        df.withColumn("g", lit(1)), ["g"], ["at"], expr("at div 2"), df.x
    )
    assert_rows_equal(
        actual.select("at", "max_before"), enumerate([None, 3, 9, 9, 9, 12])
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(
        top_per_group(skewed.withColumn("x", F.hash("key")), ["key"], ["x"], 3)
    )
    assert plan.index("Partial") < plan.rindex("Exchange")


def test_aggregate_after_shuffle_shuffles_once_and_distributes_hot_key(spark):
    key = when(col("id") % 2 == 0, col("id") % 1000).alias("key")
    df = spark.range(40_000).select("id", key, (col("id") % 7001).alias("item"))
    aggregated = aggregate_after_shuffle(df, ["key"], ["item"], F.sum("id"))
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|HashAggregate)",
        get_physical_plan(aggregated),
        re.MULTILINE,
    )
    assert plan_nodes == ["Exchange", "HashAggregate", "HashAggregate"]
    assert_rows_equal(aggregated, df.groupBy("key", "item").sum("id"))
    hot_key_partitions = (
        aggregated.select("key", spark_partition_id()).where("key IS NULL").distinct()
    )
    assert hot_key_partitions.count() == spark.sparkContext.defaultParallelism
