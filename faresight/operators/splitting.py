"""Reproducible and random splits, folds, hold-outs and previews.

A keyed split puts a row in a bucket from 0 to 99 computed from its key alone,
so the split does not depend on partitioning, order or run, and rows with the
same key always fall together.  It is a projection: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def keyed_bucket(key: str | Column) -> Column:
    """Bucket 0..99 of a non-negative integer key.

    With x = key mod 1000003: (x*x*43 + x*611953 + 42) mod 1000033 mod 100.
    The products stay below 2**63 for every x.
    """
    k = F.col(key) if isinstance(key, str) else key
    x = F.pmod(k.cast("bigint"), F.lit(1000003))
    return F.pmod(F.pmod(x * x * 43 + x * 611953 + 42, F.lit(1000033)), F.lit(100)).cast("int")


def with_bucket(df: DataFrame, key: str, name: str = "bucket") -> DataFrame:
    return df.withColumn(name, keyed_bucket(key))


def keyed_part(bucket: Column, train_percent: int = 80) -> Column:
    return F.when(bucket < train_percent, F.lit(TRAIN)).otherwise(F.lit(TEST))


def keyed_split(df: DataFrame, key: str, train_percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """(train, test) by key bucket: train is bucket < train_percent."""
    b = keyed_bucket(key)
    return df.filter(b < train_percent), df.filter(b >= train_percent)


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2),
                 seed: int = 42) -> list[DataFrame]:
    """Seeded random split into disjoint parts by weights.

    Which rows go where depends on the input's partitioning, so persist or
    checkpoint the input before splitting if it is read more than once.
    """
    return df.randomSplit(list(weights), seed)


def fold_of(bucket: Column, num_folds: int = 3) -> Column:
    """Cross-validation fold of a training row: its bucket mod the number of folds."""
    return F.pmod(bucket, F.lit(num_folds)).cast("int")


def holdout_cut(train_percent: int, train_ratio: float) -> int:
    """The bucket below which a training row is in the fit part."""
    return int(round(train_percent * train_ratio))


def holdout_role(bucket: Column, train_percent: int = 80, train_ratio: float = 0.8) -> Column:
    return F.when(bucket < holdout_cut(train_percent, train_ratio), F.lit("fit")).otherwise(
        F.lit("validation")
    )


def sample_preview(df: DataFrame, fraction: float, n: int = 2,
                   seed: int | None = None) -> DataFrame:
    """Up to ``n`` rows of a Bernoulli sample at ``fraction``; exactly min(n, sampled).

    With a seed, the rows are those of the sample with the smallest seeded hash,
    whichever task finishes first.
    """
    if fraction <= 0:
        return df.limit(0)
    sampled = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (sampled if seed is None else sampled.orderBy(F.xxhash64(F.lit(seed), *df.columns))).limit(n)
