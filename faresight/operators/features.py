"""Raw quotes to the 13-feature training table, and the checks behind it.

The whole derivation is one filter and one projection of built-in
expressions: no shuffle, no Python per row.  The ``Route`` filter runs first
and is pushed to the scan, so rows with a missing route never reach the stop
and duration rules that would fail on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.functions import parsing as P
from faresight.operators.cleaning import drop_missing

# Numeric features of the raw job, in feature-vector order.
RAW_NUMERIC = (
    "Total_Stops", "Journey_Day", "Journey_Month", "Departure_Hour", "Departure_Minute",
    "Arrival_Hour", "Arrival_Minute", "Duration_hours", "Duration_minutes",
)
# Categorical features of the raw job, in feature-vector order.
RAW_CATEGORICAL = ("Airline", "Source", "Destination", "Additional_Info")

# Columns of the feature table, in output order (after any kept key columns).
FEATURE_COLUMNS = (
    "Airline", "Source", "Destination", "Total_Stops", "Additional_Info",
    "Journey_Day", "Journey_Month", "Departure_Hour", "Departure_Minute",
    "Arrival_Hour", "Arrival_Minute", "Duration_hours", "Duration_minutes", "label",
)


def _date_col(df: DataFrame) -> Column:
    """The journey date as a date, whether the table is already typed or text."""
    dtype = dict(df.dtypes)["Date_of_Journey"]
    return F.col("Date_of_Journey") if dtype == "date" else P.journey_date("Date_of_Journey")


def _price_label(df: DataFrame) -> Column:
    dtype = dict(df.dtypes)["Price"]
    if dtype == "string":
        return P.price_label("Price")
    return F.col("Price").cast("double")


def journey_date_parts(df: DataFrame) -> dict[str, Column]:
    d = _date_col(df)
    return {"Journey_Day": F.dayofmonth(d), "Journey_Month": F.month(d)}


def journey_weekday(df: DataFrame) -> Column:
    """Day of week of the journey date, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_date_col(df))


def departure_parts() -> dict[str, Column]:
    return {
        "Departure_Hour": P.clock_hour("Dep_Time"),
        "Departure_Minute": P.clock_minute("Dep_Time"),
    }


def arrival_parts() -> dict[str, Column]:
    arrival = P.before_first_space("Arrival_Time")
    return {"Arrival_Hour": P.clock_hour(arrival), "Arrival_Minute": P.clock_minute(arrival)}


def duration_parts(on_invalid: str = P.ON_INVALID_FAIL) -> dict[str, Column]:
    return {
        "Duration_hours": P.duration_hours("Duration", on_invalid),
        "Duration_minutes": P.duration_minutes("Duration", on_invalid),
    }


def feature_columns(df: DataFrame, on_invalid: str = P.ON_INVALID_FAIL) -> list[Column]:
    """The 13 features and the label, as expressions over a raw quote table."""
    exprs: dict[str, Column] = {
        "Airline": F.col("Airline"),
        "Source": F.col("Source"),
        "Destination": F.col("Destination"),
        "Total_Stops": P.stops_number("Total_Stops", on_invalid),
        "Additional_Info": P.normalize_info("Additional_Info"),
        **journey_date_parts(df),
        **departure_parts(),
        **arrival_parts(),
        **duration_parts(on_invalid),
        "label": _price_label(df),
    }
    return [exprs[c].alias(c) for c in FEATURE_COLUMNS]


def build_feature_table(raw: DataFrame, keep: Sequence[str] = ("quote_id",),
                        on_invalid: str = P.ON_INVALID_FAIL) -> DataFrame:
    """Raw quotes (text or typed) to the feature table with a double ``label``.

    Rows with a null ``Route`` are dropped before any rule is applied.  An
    unreadable stop count or duration fails the job naming the value, unless
    ``on_invalid="null"``.  ``keep`` columns are carried in front.
    """
    kept = [c for c in keep if c in raw.columns]
    present = drop_missing(raw, "Route")
    return present.select(*[F.col(c) for c in kept], *feature_columns(present, on_invalid))


def fatal_stops(c: str = "Total_Stops") -> Column:
    return ~P.stops_is_known(c)


def fatal_duration(c: str = "Duration") -> Column:
    return P.duration_is_fatal(c)


def quarantine_reason() -> Column:
    """Why the raw job cannot use a row: the first of null_route, bad_stops, bad_duration."""
    return (
        F.when(F.col("Route").isNull(), F.lit("null_route"))
        .when(fatal_stops(), F.lit("bad_stops"))
        .when(fatal_duration(), F.lit("bad_duration"))
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw quotes into (readable rows, quarantined rows with a ``reason``).

    Readable rows never fail the feature build; together the two parts give the
    input back as a multiset.
    """
    tagged = raw.withColumn("reason", quarantine_reason())
    readable = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return readable, quarantined


def validation_counts(raw: DataFrame) -> DataFrame:
    """Rows hit by each check of the raw job, one row per check, zero when none.

    One pass of conditional counts, plus one aggregate for repeated quote ids
    (partially aggregated before its shuffle).
    """
    date_ok = _date_col(raw).isNotNull()
    dep = departure_parts()
    arr = arrival_parts()
    price = F.col("Price") if dict(raw.dtypes)["Price"] != "string" else P.strict_int("Price")
    route_present = F.col("Route").isNotNull()
    checks: dict[str, Column] = {
        "null_route": ~route_present,
        "bad_date": ~date_ok,
        "bad_dep_time": dep["Departure_Hour"].isNull() | dep["Departure_Minute"].isNull(),
        "bad_arrival_time": arr["Arrival_Hour"].isNull() | arr["Arrival_Minute"].isNull(),
        "zero_duration": P.duration_is_zero("Duration"),
        "fatal_duration": fatal_duration(),
        "fatal_stops": fatal_stops(),
        "fatal_kept": route_present & (fatal_duration() | fatal_stops()),
        "bad_price": price.isNull(),
    }
    counts = raw.agg(
        *[F.count_if(cond).alias(name) for name, cond in checks.items()]
    )
    repeated = (
        raw.groupBy("quote_id").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeated_quote_id"))
    )
    names = list(checks)
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    per_check = counts.selectExpr(f"stack({len(names)}, {stacked}) AS (check, rows)")
    repeats = repeated.select(F.lit("repeated_quote_id").alias("check"),
                              F.col("repeated_quote_id").alias("rows"))
    return per_check.unionByName(repeats).select(
        "check", F.col("rows").cast("bigint").alias("rows")
    )
