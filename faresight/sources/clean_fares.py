"""Clean, ready-to-train fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.operators.cleaning import with_label


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV and infer its column types (an extra pass over the file)."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def clean_training_table(df: DataFrame, target: str = "price") -> DataFrame:
    """The clean job's training input: every row, with ``label`` in place of the price."""
    return with_label(df, target)
