"""Row filters and the label column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is null (empty text is not missing)."""
    return df.filter(F.col(col).isNull())


def drop_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is present; no other column is checked.

    Written as ``IS NOT NULL`` so the filter reaches the Parquet scan.
    """
    return df.filter(F.col(col).isNotNull())


def with_label(df: DataFrame, target: str, label: str = "label") -> DataFrame:
    """Replace the target column by a double ``label``, keeping the column order.

    The target is found case-insensitively, as Spark resolves names.
    """
    match = [c for c in df.columns if c.lower() == target.lower()]
    if not match:
        raise ValueError(f"no column {target!r} in {df.columns}")
    src = match[0]
    return df.select(
        *[F.col(c) for c in df.columns if c != src],
        F.col(src).cast("double").alias(label),
    )
