"""Names and loaders of the fare tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.session import read_table

RAW_QUOTES = "fare_quotes_raw"
CLEAN_FARES = "fare_quotes_clean"
PREDICTIONS = "fare_predictions"
TUNING_GRID = "tuning_grid"


def raw_quotes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, RAW_QUOTES)


def clean_fares(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CLEAN_FARES)


def predictions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PREDICTIONS)


def tuning_grid(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TUNING_GRID)
