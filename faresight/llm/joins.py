"""Joining large tables to small ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def lookup(rows: DataFrame, small: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join ``rows`` to a written table of one short row per key; null keys match null keys.

    The table is broadcast only if it has at most BROADCAST_ROWS rows, counted
    here; a larger one is joined by a shuffle, in which Spark splits hot keys.
    """
    if small.count() <= BROADCAST_ROWS:
        small = F.broadcast(small)
    a, b = rows.alias("a"), small.alias("b")
    on = reduce(lambda x, y: x & y, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])
    return a.join(b, on, how).select("a.*", *[f"b.{c}" for c in small.columns if c not in keys])
