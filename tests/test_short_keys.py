"""Test that hashes replace names as join keys only when there are no collisions within a group."""

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from helpside.distributed.joins import build_compact_key

NAMES = [("a", "Ann"), ("a", "Bob"), ("b", "Ann"), ("b", None)]


def collect_keys(spark) -> list:
    names_df = spark.createDataFrame(NAMES, "season string, player string")
    key_fn = build_compact_key(names_df, ["season"], "player")
    return [row[0] for row in names_df.select(key_fn("player")).collect()]


def test_hashes_names_to_integers_and_preserves_nulls(spark):
    ann_key, bob_key, second_ann_key, null_key = collect_keys(spark)
    assert isinstance(ann_key, int) and ann_key == second_ann_key != bob_key
    assert null_key is None


def test_falls_back_to_names_on_hash_collision_within_group(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", length)
    assert collect_keys(spark) == [name for _, name in NAMES]
