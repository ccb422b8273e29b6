"""Distributed dense numbering inside groups.

``row_number()`` over a window partitioned by a group puts every row of a group
in one task.  When a group can be unbounded (the distinct values of a growing
column), numbering is done instead with a global range-partitioned sort and
per-partition offsets, so every task handles only its own range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.session import materialize


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add ``name``: 0-based bigint position of each row under ``order``.

    ``order`` must be a total order, so the numbering is deterministic.  Cost: one
    range-partitioned sort and one tiny count per partition.
    """
    tagged = materialize(
        df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
            "_mid", F.monotonically_increasing_id()
        )
    )
    # Row position inside its partition: monotonically_increasing_id puts the
    # partition id in the upper 31 bits and the position in the lower 33.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is small by construction.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).fillna(0, subset=["_off"])
    return tagged.join(offsets, "_pid").withColumn(name, F.col("_off") + local).drop("_pid", "_mid", "_off")


def number_within(df: DataFrame, group: str, order: Sequence[Column],
                  name: str = "idx") -> DataFrame:
    """Add ``name``: 0-based position of each row inside its group under ``order``.

    ``order`` must be a total order inside a group (ties broken by a unique
    column).  Costs one per-group minimum more than ``number_rows``.
    """
    positioned = number_rows(df, [F.col(group).asc_nulls_first(), *order], "_pos")
    starts = positioned.groupBy(group).agg(F.min("_pos").alias("_start"))
    return (
        positioned.join(starts, on=positioned[group].eqNullSafe(starts[group]))
        .drop(starts[group])
        .withColumn(name, (F.col("_pos") - F.col("_start")).cast("int"))
        .drop("_pos", "_start")
    )
