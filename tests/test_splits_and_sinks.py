import math
import os

import pytest
from pyspark.sql import functions as F

from faresight.operators import splitting as S
from faresight.plans import clean_fares, predictions


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "row_id")
    a = S.with_bucket(df.repartition(1), "row_id").collect()
    b = S.with_bucket(df.repartition(13), "row_id").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert S.holdout_cut(80, 0.7) == 56 and S.holdout_cut(80, 0.8) == 64


def test_random_split_is_disjoint_and_sized(spark, sf01):
    parts = clean_fares.random_train_test_split(spark, sf01)
    rows = parts.collect()
    ids = [r["row_id"] for r in rows]
    assert len(ids) == len(set(ids)) == spark.read.parquet(os.path.join(sf01, "fare_quotes_clean.parquet")).count()
    n = len(ids)
    test_share = sum(r["part"] == "test" for r in rows) / n
    assert abs(test_share - 0.2) <= 4 * math.sqrt(0.16 / n) + 0.001


def test_sample_preview_rows_come_from_their_part(spark, sf01):
    prev = clean_fares.sample_preview(spark, sf01, seed=7).collect()
    assert 0 < len(prev) <= 4
    for r in prev:
        b = spark.range(1).select(S.keyed_bucket(F.lit(r["row_id"]))).first()[0]
        assert (b < 80) == (r["part"] == "train")


def test_seeded_preview_repeats(spark):
    df = spark.range(0, 10_000, numPartitions=16)
    first = S.sample_preview(df, 0.01, 5, seed=3).collect()
    assert len(first) == 5
    assert all(S.sample_preview(df, 0.01, 5, seed=3).collect() == first for _ in range(3))
