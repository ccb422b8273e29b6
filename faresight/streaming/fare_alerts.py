"""Alerts when a trip becomes cheaper than it has ever been.

A trip is a departure city, an arrival city and a journey date.  All that later
quotes need to be compared with is the trip's falling series of lowest fares: its
first fare and every lower one since.  The series of all quotes follows from the
series of the earlier ones and the new quotes, whatever the cut between them, so a
repeated quote or a replayed batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faresight.plans.raw_quotes import READ_RAW_FARES_TYPED_SQL
from faresight.session import fresh_dir, path_exists
from faresight.sources.raw_quotes import type_raw_quotes
from faresight.streaming.queries import _run, _trigger, publish_result, read_result
from faresight.streaming.sources import raw_quote_stream

TRIP = ("Source", "Destination", "Date_of_Journey")
NEWS_HOURS = 24  # a fare that arrives later after it was seen is no news
LOWEST = (*TRIP, "received_at", "fare", "quote_id")


def fresh_fares(raw: DataFrame) -> DataFrame:
    """Trip, arrival, fare and id of the quotes that are complete, readable and fresh."""
    age = F.unix_micros("received_at") - F.unix_micros("scraped_at")
    typed = type_raw_quotes(raw).where(age <= NEWS_HOURS * 3_600_000_000)
    return typed.dropna(subset=["Route", "Price", *TRIP]).select(*TRIP, "received_at", F.col("Price").alias("fare"), "quote_id")


def falling_fares(fares: DataFrame) -> DataFrame:
    """Each trip's first fare and every later one below all before, with ``previous_lowest`` (null for the first)."""
    lowest = fares.groupBy(*TRIP, "received_at").agg(F.min(F.struct("fare", "quote_id")).alias("low"))
    before = Window.partitionBy(*TRIP).orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    series = lowest.select(*TRIP, "received_at", "low.*").withColumn("previous_lowest", F.min("fare").over(before))
    return series.where(F.col("previous_lowest").isNull() | (F.col("fare") < F.col("previous_lowest")))


def fare_drop_query(raw: DataFrame, result_path: str, checkpoint: str, trigger_once: bool | str = True) -> StreamingQuery:
    """Keep the falling fares of all trips as a result table, a whole new version for each batch.

    The table has a few rows per trip, however many quotes arrive.
    """
    publish = publish_result(result_path, falling_fares)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fares = fresh_fares(batch)
        if batch_id and path_exists(batch.sparkSession, result_path):
            fares = fares.unionByName(read_result(batch.sparkSession, result_path, before=batch_id).select(*LOWEST))
        publish(fares, batch_id)

    return _trigger(raw.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger_once).start()


def fare_drops(series: DataFrame) -> DataFrame:
    """The alerts in a table of falling fares: all but each trip's first fare."""
    return series.where(F.col("previous_lowest").isNotNull()).select(*TRIP, "received_at", "quote_id", "fare", "previous_lowest")


def stream_fare_drop_alerts(spark: SparkSession, base: str) -> DataFrame:
    """One alert for each time a trip's fare fell below all its earlier ones, over a stream of quotes."""
    out = fresh_dir(spark, "stream-fare-drops")
    result = os.path.join(out, "result")
    _run(fare_drop_query(raw_quote_stream(spark, base), result, os.path.join(out, "_checkpoint")))
    return fare_drops(read_result(spark, result))


STREAM_FARE_DROP_ALERTS_SQL = f"""
WITH q AS (SELECT * FROM ({READ_RAW_FARES_TYPED_SQL})
           WHERE Route IS NOT NULL AND Source IS NOT NULL AND Destination IS NOT NULL AND Date_of_Journey IS NOT NULL
             AND Price IS NOT NULL AND epoch_us(received_at) - epoch_us(scraped_at) <= 24 * 3600000000),
low AS (SELECT Source, Destination, Date_of_Journey, received_at, min(Price) AS fare, arg_min(quote_id, (Price, quote_id)) AS quote_id
        FROM q GROUP BY ALL),
o AS (SELECT *, min(fare) OVER (PARTITION BY Source, Destination, Date_of_Journey ORDER BY received_at
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_lowest FROM low)
SELECT Source, Destination, Date_of_Journey, received_at, quote_id, fare, previous_lowest FROM o WHERE fare < previous_lowest"""
