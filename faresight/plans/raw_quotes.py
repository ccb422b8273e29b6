"""Queries over the raw booking quotes: typing, parsing rules, checks, quarantine.

Each function takes a session and the folder holding the tables and returns a
DataFrame.  All of them are scans with filters and projections, except the
validation report (one aggregate) and the jobs that write tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions import parsing as P
from faresight.operators import cleaning, features
from faresight.session import fresh_dir
from faresight.sources import raw_quotes as R
from faresight.sources import tables


def read_raw_fares_typed(spark: SparkSession, base: str) -> DataFrame:
    """Raw quotes with the declared types: date as date, price as int, text unchanged."""
    return R.type_raw_quotes(tables.raw_quotes(spark, base))


def rows_missing_route(spark: SparkSession, base: str) -> DataFrame:
    """Quotes whose Route is null: the rows the raw job throws away first."""
    return cleaning.rows_missing(tables.raw_quotes(spark, base), "Route")


def drop_missing_route(spark: SparkSession, base: str) -> DataFrame:
    """Quotes whose Route is present; nothing else is checked."""
    return cleaning.drop_missing(tables.raw_quotes(spark, base), "Route")


#: What the traveller was quoted; the id and the delivery time are not part of it.
QUOTE_CONTENT = ("Airline", "Date_of_Journey", "Source", "Destination", "Route", "Dep_Time", "Arrival_Time",
                 "Duration", "Total_Stops", "Additional_Info", "Price", "scraped_at")


def unique_raw_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Each quote once, as first delivered, with the number of its deliveries.

    Two rows are the same quote if all of QUOTE_CONTENT agrees, nulls included.
    Copies are combined in every task before the shuffle, so a record that is
    redelivered without end costs one row per task.
    """
    raw = tables.raw_quotes(spark, base)
    first = F.min(F.struct(F.col("received_at").isNull(), "received_at", F.col("quote_id").isNull(), "quote_id"))
    quotes = raw.groupBy(*QUOTE_CONTENT).agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
    return quotes.select("first.quote_id", *QUOTE_CONTENT, "first.received_at", "deliveries")


def raw_price_label(spark: SparkSession, base: str) -> DataFrame:
    """quote_id and the price as a double label (null when not a 32-bit integer)."""
    raw = tables.raw_quotes(spark, base)
    return raw.select("quote_id", P.price_label("Price").alias("label"))


def journey_date_parts(spark: SparkSession, base: str) -> DataFrame:
    """Day of month and month of each quote's d/MM/yyyy journey date (null when unreadable)."""
    raw = tables.raw_quotes(spark, base)
    parts = features.journey_date_parts(raw)
    return raw.select("quote_id", *[c.alias(n) for n, c in parts.items()])


def journey_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Day of week of the journey date, Sunday = 1 to Saturday = 7 (a feature kept off by default)."""
    raw = tables.raw_quotes(spark, base)
    return raw.select("quote_id", features.journey_weekday(raw).alias("Journey_WeekDay"))


def departure_clock_parts(spark: SparkSession, base: str) -> DataFrame:
    """Integer hour and minute of the HH:mm departure time; no range check."""
    raw = tables.raw_quotes(spark, base)
    return raw.select("quote_id", *[c.alias(n) for n, c in features.departure_parts().items()])


def arrival_clock_parts(spark: SparkSession, base: str) -> DataFrame:
    """Integer hour and minute of the arrival time, ignoring its arrival-day suffix."""
    raw = tables.raw_quotes(spark, base)
    return raw.select("quote_id", *[c.alias(n) for n, c in features.arrival_parts().items()])


def duration_parts(spark: SparkSession, base: str, on_invalid: str = P.ON_INVALID_NULL) -> DataFrame:
    """Hours and minutes of every quote's duration; unreadable h/m forms are null, or fail on request."""
    raw = tables.raw_quotes(spark, base)
    return raw.select(
        "quote_id", *[c.alias(n) for n, c in features.duration_parts(on_invalid).items()]
    )


def normalize_additional_info(spark: SparkSession, base: str) -> DataFrame:
    """The extra-information note with every 'No info' spelled 'No Info'."""
    raw = tables.raw_quotes(spark, base)
    return raw.select("quote_id", P.normalize_info("Additional_Info").alias("Additional_Info"))


def stops_to_number(spark: SparkSession, base: str, on_invalid: str = P.ON_INVALID_FAIL) -> DataFrame:
    """Stop counts of quotes with a Route, as 0 to 4; other values fail by default."""
    present = cleaning.drop_missing(tables.raw_quotes(spark, base), "Route")
    return present.select("quote_id", P.stops_number("Total_Stops", on_invalid).alias("Total_Stops"))


def raw_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The 13-feature table with label, built lazily from the raw quotes."""
    return features.build_feature_table(read_raw_fares_typed(spark, base))


def write_feature_table(features_df: DataFrame, path: str) -> DataFrame:
    """Write the feature table as Parquet and return it read back."""
    features_df.write.mode("errorifexists").parquet(path)
    return features_df.sparkSession.read.parquet(path)


def raw_fare_feature_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Build the raw feature table and write it; fails naming any unreadable stops or duration."""
    path = out_dir or fresh_dir(spark, "raw-features")
    return write_feature_table(raw_feature_table(spark, base), path)


def raw_fare_validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows hit by each check of the raw job, one row per check."""
    return features.validation_counts(tables.raw_quotes(spark, base))


def quarantine_unreadable_raw_fares(spark: SparkSession, base: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Write quarantined quotes (with a reason) and the readable rest; return the quarantine.

    The two writes read the source once each; the readable rows are exactly
    the ones the feature build accepts without failing.
    """
    root = out_dir or fresh_dir(spark, "raw-quarantine")
    readable, quarantined = features.split_quarantine(tables.raw_quotes(spark, base))
    quarantined.write.mode("errorifexists").parquet(os.path.join(root, "quarantine"))
    readable.write.mode("errorifexists").parquet(os.path.join(root, "readable"))
    return spark.read.parquet(os.path.join(root, "quarantine"))


# DuckDB SQL stating the results of the queries above, over views named after the
# tables; the tests compare each query with it.
# Shared fragments: a strict 32-bit integer, the d/MM/yyyy date, and duration parts.
def _strict_int_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def _date_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(TRY_STRPTIME({x}, '%d/%m/%Y') AS DATE) END")


def _clock_sql(x: str, i: int) -> str:
    piece = f"NULLIF(trim(split_part({x}, ':', {i})), '')"
    return _strict_int_sql(piece)


_FORM_SQL = ("CASE WHEN contains(Duration, 'h ') AND ends_with(Duration, 'm') THEN 'hm' "
             "WHEN ends_with(Duration, 'h') THEN 'h' WHEN ends_with(Duration, 'm') THEN 'm' "
             "ELSE 'none' END")
_DURATION_CTE = f"""
d AS (
  SELECT *,
    {_FORM_SQL} AS form,
    CASE WHEN {_FORM_SQL} = 'hm' THEN {_strict_int_sql("split_part(Duration, 'h ', 1)")}
         WHEN {_FORM_SQL} = 'h' THEN {_strict_int_sql("substr(Duration, 1, length(Duration) - 1)")}
    END AS hh,
    CASE WHEN {_FORM_SQL} = 'hm'
           THEN {_strict_int_sql("substr(Duration, strpos(Duration, 'h ') + 2, length(Duration) - strpos(Duration, 'h ') - 2)")}
         WHEN {_FORM_SQL} = 'm' THEN {_strict_int_sql("substr(Duration, 1, length(Duration) - 1)")}
    END AS mm
  FROM fare_quotes_raw),
dd AS (
  SELECT *,
    CASE WHEN Duration IS NULL OR form = 'none' THEN FALSE
         WHEN form = 'hm' THEN hh IS NULL OR mm IS NULL
         WHEN form = 'h' THEN hh IS NULL ELSE mm IS NULL END AS fatal_duration,
    COALESCE(Total_Stops IN ('non-stop', '1 stop', '2 stops', '3 stops', '4 stops'), FALSE) AS stops_ok
  FROM d)"""
_RAW_COLUMNS = ("quote_id, Airline, Date_of_Journey, Source, Destination, Route, Dep_Time, "
                "Arrival_Time, Duration, Total_Stops, Additional_Info, Price, scraped_at, received_at")
_STOPS_SQL = ("CASE Total_Stops WHEN 'non-stop' THEN 0 WHEN '1 stop' THEN 1 WHEN '2 stops' THEN 2 "
              "WHEN '3 stops' THEN 3 WHEN '4 stops' THEN 4 END")

READ_RAW_FARES_TYPED_SQL = f"""
SELECT quote_id, Airline, {_date_sql('Date_of_Journey')} AS Date_of_Journey, Source, Destination,
       Route, Dep_Time, Arrival_Time, Duration, Total_Stops, Additional_Info,
       {_strict_int_sql('Price')} AS Price, scraped_at, received_at
FROM fare_quotes_raw"""
ROWS_MISSING_ROUTE_SQL = "SELECT * FROM fare_quotes_raw WHERE Route IS NULL"
DROP_MISSING_ROUTE_SQL = "SELECT * FROM fare_quotes_raw WHERE Route IS NOT NULL"
RAW_PRICE_LABEL_SQL = f"SELECT quote_id, CAST({_strict_int_sql('Price')} AS DOUBLE) AS label FROM fare_quotes_raw"
JOURNEY_DATE_PARTS_SQL = f"""
SELECT quote_id, CAST(dayofmonth(j) AS INTEGER) AS Journey_Day, CAST(month(j) AS INTEGER) AS Journey_Month
FROM (SELECT quote_id, {_date_sql('Date_of_Journey')} AS j FROM fare_quotes_raw)"""
JOURNEY_WEEKDAY_SQL = f"""
SELECT quote_id, CAST(dayofweek(j) + 1 AS INTEGER) AS Journey_WeekDay
FROM (SELECT quote_id, {_date_sql('Date_of_Journey')} AS j FROM fare_quotes_raw)"""
DEPARTURE_CLOCK_PARTS_SQL = f"""
SELECT quote_id, {_clock_sql('Dep_Time', 1)} AS Departure_Hour, {_clock_sql('Dep_Time', 2)} AS Departure_Minute
FROM fare_quotes_raw"""
ARRIVAL_CLOCK_PARTS_SQL = f"""
SELECT quote_id, {_clock_sql('a', 1)} AS Arrival_Hour, {_clock_sql('a', 2)} AS Arrival_Minute
FROM (SELECT quote_id, split_part(Arrival_Time, ' ', 1) AS a FROM fare_quotes_raw)"""
NORMALIZE_ADDITIONAL_INFO_SQL = """
SELECT quote_id, replace(Additional_Info, 'No info', 'No Info') AS Additional_Info FROM fare_quotes_raw"""
STOPS_TO_NUMBER_SQL = f"SELECT quote_id, {_STOPS_SQL} AS Total_Stops FROM fare_quotes_raw WHERE Route IS NOT NULL"
RAW_FARE_FEATURE_JOB_SQL = f"""
WITH {_DURATION_CTE.strip()}
SELECT quote_id, Airline, Source, Destination, {_STOPS_SQL} AS Total_Stops,
  replace(Additional_Info, 'No info', 'No Info') AS Additional_Info,
  CAST(dayofmonth({_date_sql('Date_of_Journey')}) AS INTEGER) AS Journey_Day,
  CAST(month({_date_sql('Date_of_Journey')}) AS INTEGER) AS Journey_Month,
  {_clock_sql('Dep_Time', 1)} AS Departure_Hour, {_clock_sql('Dep_Time', 2)} AS Departure_Minute,
  {_clock_sql("split_part(Arrival_Time, ' ', 1)", 1)} AS Arrival_Hour,
  {_clock_sql("split_part(Arrival_Time, ' ', 1)", 2)} AS Arrival_Minute,
  CASE WHEN form IN ('hm', 'h') THEN hh ELSE 0 END AS Duration_hours,
  CASE WHEN form IN ('hm', 'm') THEN mm ELSE 0 END AS Duration_minutes,
  CAST({_strict_int_sql('Price')} AS DOUBLE) AS label
FROM dd WHERE Route IS NOT NULL"""
RAW_FARE_VALIDATION_REPORT_SQL = f"""
WITH {_DURATION_CTE.strip()},
c AS (
  SELECT
    count(*) FILTER (WHERE Route IS NULL) AS null_route,
    count(*) FILTER (WHERE {_date_sql('Date_of_Journey')} IS NULL) AS bad_date,
    count(*) FILTER (WHERE {_clock_sql('Dep_Time', 1)} IS NULL OR {_clock_sql('Dep_Time', 2)} IS NULL) AS bad_dep_time,
    count(*) FILTER (WHERE {_clock_sql("split_part(Arrival_Time, ' ', 1)", 1)} IS NULL
                        OR {_clock_sql("split_part(Arrival_Time, ' ', 1)", 2)} IS NULL) AS bad_arrival_time,
    count(*) FILTER (WHERE NOT fatal_duration AND (CASE WHEN form IN ('hm', 'h') THEN hh ELSE 0 END) = 0
                       AND (CASE WHEN form IN ('hm', 'm') THEN mm ELSE 0 END) = 0) AS zero_duration,
    count(*) FILTER (WHERE fatal_duration) AS fatal_duration,
    count(*) FILTER (WHERE NOT stops_ok) AS fatal_stops,
    count(*) FILTER (WHERE Route IS NOT NULL AND (fatal_duration OR NOT stops_ok)) AS fatal_kept,
    count(*) FILTER (WHERE {_strict_int_sql('Price')} IS NULL) AS bad_price
  FROM dd),
r AS (SELECT COALESCE(sum(n) FILTER (WHERE n > 1), 0) AS repeated_quote_id
      FROM (SELECT quote_id, count(*) AS n FROM fare_quotes_raw GROUP BY quote_id))
SELECT 'null_route' AS "check", null_route AS rows FROM c UNION ALL
SELECT 'bad_date', bad_date FROM c UNION ALL
SELECT 'bad_dep_time', bad_dep_time FROM c UNION ALL
SELECT 'bad_arrival_time', bad_arrival_time FROM c UNION ALL
SELECT 'zero_duration', zero_duration FROM c UNION ALL
SELECT 'fatal_duration', fatal_duration FROM c UNION ALL
SELECT 'fatal_stops', fatal_stops FROM c UNION ALL
SELECT 'fatal_kept', fatal_kept FROM c UNION ALL
SELECT 'bad_price', bad_price FROM c UNION ALL
SELECT 'repeated_quote_id', CAST(repeated_quote_id AS BIGINT) FROM r"""
QUARANTINE_UNREADABLE_RAW_FARES_SQL = f"""
WITH {_DURATION_CTE.strip()}
SELECT {_RAW_COLUMNS},
  CASE WHEN Route IS NULL THEN 'null_route' WHEN NOT stops_ok THEN 'bad_stops' ELSE 'bad_duration' END AS reason
FROM dd WHERE Route IS NULL OR NOT stops_ok OR fatal_duration"""
_CONTENT_SQL = ", ".join(QUOTE_CONTENT)
UNIQUE_RAW_QUOTES_SQL = f"""
SELECT quote_id, {_CONTENT_SQL}, received_at, deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY {_CONTENT_SQL}) AS deliveries,
         row_number() OVER (PARTITION BY {_CONTENT_SQL} ORDER BY received_at NULLS LAST, quote_id NULLS LAST) AS place
  FROM fare_quotes_raw)
WHERE place = 1"""
ORACLE_SQL = {
    "unique_raw_quotes": UNIQUE_RAW_QUOTES_SQL,
    "read_raw_fares_typed": READ_RAW_FARES_TYPED_SQL,
    "rows_missing_route": ROWS_MISSING_ROUTE_SQL,
    "drop_missing_route": DROP_MISSING_ROUTE_SQL,
    "raw_price_label": RAW_PRICE_LABEL_SQL,
    "journey_date_parts": JOURNEY_DATE_PARTS_SQL,
    "journey_weekday": JOURNEY_WEEKDAY_SQL,
    "departure_clock_parts": DEPARTURE_CLOCK_PARTS_SQL,
    "arrival_clock_parts": ARRIVAL_CLOCK_PARTS_SQL,
    "normalize_additional_info": NORMALIZE_ADDITIONAL_INFO_SQL,
    "stops_to_number": STOPS_TO_NUMBER_SQL,
    "raw_fare_feature_job": RAW_FARE_FEATURE_JOB_SQL,
    "raw_fare_validation_report": RAW_FARE_VALIDATION_REPORT_SQL,
    "quarantine_unreadable_raw_fares": QUARANTINE_UNREADABLE_RAW_FARES_SQL,
}
