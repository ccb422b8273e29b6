"""Structured Streaming jobs over arriving quotes and scored rows.

Every job keeps its progress in a checkpoint folder under the shared folder,
so stopping and restarting it resumes from the last committed micro-batch.
Writes are exactly-once: append jobs use the file sink (which records
committed files in its own log) or write each micro-batch to a folder named by
its batch id, replacing it on replay; aggregating jobs keep their groups in
the state store and publish a small result table, as a whole new version, on
every batch.

``run_*`` functions start a query and process everything available
(``availableNow``), then return the result table read back, so they can run as
scheduled batch-like jobs; the ``*_query`` builders return the running query
for continuous use.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faresight.functions import parsing as P
from faresight.operators import encoding as E
from faresight.operators import features as FT
from faresight.operators import metrics as M
from faresight.operators import splitting as S
from faresight.operators.models import FAMILIES, FOREST, FareEncoder, FareModel, fit_fare_model, saved_validation_rmse
from faresight.plans import predictions as PRED
from faresight.plans import raw_quotes as RAW
from faresight.plans.models import train_and_save_fare_model
from faresight.session import fresh_dir, hadoop_path, path_exists, written_copy
from faresight.sources import tables

QUARANTINE_COLUMNS = ("quote_id", "Duration", "Total_Stops", "Route", "received_at", "reason")
RAW_INFO_COLUMNS = ("Airline", "Source", "Destination", "Additional_Info")
KEPT_VERSIONS = 3  # of a result table
OUTCOMES = ("unreadable", "category", "numeric", "scored")


def _trigger(writer, trigger_once: bool | str):
    """``True``: process what is available, then stop; a string such as
    ``"1 minute"``: run continuously on that processing-time interval;
    ``False``: Spark's default (next batch as soon as the last one ends)."""
    if trigger_once is True:
        return writer.trigger(availableNow=True)
    if isinstance(trigger_once, str):
        return writer.trigger(processingTime=trigger_once)
    return writer


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batches written under ``root``; no rows if no batch was written yet."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).select(*[f.split()[0] for f in schema.split(", ")])


FEATURE_SCHEMA = (
    "quote_id bigint, Airline string, Source string, Destination string, Total_Stops int, "
    "Additional_Info string, Journey_Day int, Journey_Month int, Departure_Hour int, "
    "Departure_Minute int, Arrival_Hour int, Arrival_Minute int, Duration_hours int, "
    "Duration_minutes int, label double"
)


def feature_stream_query(raw: DataFrame, out_dir: str, checkpoint: str,
                         trigger_once: bool | str = True) -> StreamingQuery:
    """Append feature rows of arriving quotes; unreadable rows go to a quarantine.

    Each micro-batch writes ``features/batch=<id>`` and ``quarantine/batch=<id>``
    with overwrite, so a replayed batch replaces its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", FT.quarantine_reason()).persist()
        bad = tagged.filter(F.col("reason").isin("bad_stops", "bad_duration"))
        good = tagged.filter(F.col("reason").isNull()).drop("reason")
        bad.write.mode("overwrite").parquet(_batch_dir(os.path.join(out_dir, "quarantine"), batch_id))
        FT.build_feature_table(good).write.mode("overwrite").parquet(
            _batch_dir(os.path.join(out_dir, "features"), batch_id))
        tagged.unpersist()

    writer = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = _trigger(writer, trigger_once)
    return writer.start()


def quarantine_stream_query(raw: DataFrame, out_dir: str, checkpoint: str,
                            trigger_once: bool | str = True) -> StreamingQuery:
    """Append quotes the raw job cannot read, with their reason, through the file sink."""
    bad = raw.withColumn("reason", FT.quarantine_reason()).filter(F.col("reason").isNotNull())
    writer = (bad.select(*QUARANTINE_COLUMNS).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint))
    writer = _trigger(writer, trigger_once)
    return writer.start(out_dir)


def publish_result(path: str, finish=lambda groups: groups):
    """foreachBatch writer of a small result table; ``finish`` derives it from the groups in state.

    Every batch writes a version of its own, so readers always find a whole table.
    The last few versions stay for readers that have begun; a replayed batch
    replaces its own.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        version = os.path.join(path, f"version-{batch_id:020d}")
        finish(batch).write.mode("overwrite").parquet(version)
        if version not in written:
            written.append(version)
        if len(written) > KEPT_VERSIONS:
            old, fs = hadoop_path(batch.sparkSession, written.pop(0))
            fs.delete(old, True)
    return write


def read_result(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The latest whole version of a stream's result table, or the latest from before a batch."""
    root, fs = hadoop_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    versions = [os.path.join(path, n) for n in names if before is None or n < f"version-{before:020d}"]
    return spark.read.parquet(max(v for v in versions if path_exists(spark, os.path.join(v, "_SUCCESS"))))


def metrics_stream_query(preds: DataFrame, result_path: str, checkpoint: str,
                         trigger_once: bool | str = True) -> StreamingQuery:
    """Running metrics per model: mergeable partial aggregates kept in the state store."""
    agg = preds.groupBy("model").agg(*M.metric_aggregates())
    finish = publish_result(result_path, lambda groups: M.finish_metrics(groups, ("model",)))
    writer = (agg.writeStream.outputMode("complete").foreachBatch(finish)
              .option("checkpointLocation", checkpoint))
    writer = _trigger(writer, trigger_once)
    return writer.start()


def category_domain_query(raw: DataFrame, result_path: str, checkpoint: str,
                          trigger_once: bool | str = True) -> StreamingQuery:
    """Distinct raw category values seen so far, with counts and first arrival."""
    present = raw.filter(F.col("Route").isNotNull()).withColumn(
        "Additional_Info", P.normalize_info("Additional_Info"))
    pairs = ", ".join(f"'{c}', `{c}`" for c in RAW_INFO_COLUMNS)
    values = present.selectExpr("received_at", f"stack({len(RAW_INFO_COLUMNS)}, {pairs}) AS (column_name, value)")
    agg = values.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.min("received_at").alias("first_received"))
    writer = (agg.writeStream.outputMode("complete").foreachBatch(publish_result(result_path))
              .option("checkpointLocation", checkpoint))
    writer = _trigger(writer, trigger_once)
    return writer.start()


def lag_by_day_query(raw: DataFrame, result_path: str, checkpoint: str,
                     trigger_once: bool | str = True) -> StreamingQuery:
    """Quotes per UTC scrape day, late arrivals (> 24 h) and the largest lag in hours.

    No watermark: a late quote still updates its day, so nothing is dropped; the
    state holds one small row per day.
    """
    lag_hours = (F.unix_micros("received_at") - F.unix_micros("scraped_at")) / F.lit(3_600_000_000.0)
    agg = raw.groupBy(M.utc_day("scraped_at").alias("scraped_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag_hours > 24).alias("late_rows"),
        F.max(lag_hours).alias("max_lag_hours"),
    )
    writer = (agg.writeStream.outputMode("complete").foreachBatch(publish_result(result_path))
              .option("checkpointLocation", checkpoint))
    writer = _trigger(writer, trigger_once)
    return writer.start()


def score_stream_query(raw: DataFrame, model: FareModel, out_dir: str, checkpoint: str,
                       trigger_once: bool | str = True) -> StreamingQuery:
    """Score arriving quotes with a loaded model; each batch replaces its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        good = batch.filter(FT.quarantine_reason().isNull())
        feats = FT.build_feature_table(good)
        model.score(feats, keep=("quote_id",)).write.mode("overwrite").parquet(
            _batch_dir(out_dir, batch_id))

    writer = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = _trigger(writer, trigger_once)
    return writer.start()


def train_raw_model(spark: SparkSession, base: str, path: str, family: str = FOREST, train_percent: int = 100) -> str:
    """Fit an encoder plus model on the raw feature table and save it at ``path``.

    ``train_percent`` of the quotes, by key, are trained on.
    """
    quotes = tables.raw_quotes(spark, base).filter(S.keyed_bucket("quote_id") < train_percent)
    feats = FT.build_feature_table(quotes.filter(FT.quarantine_reason().isNull()))
    model = fit_fare_model(feats.filter(F.col("label").isNotNull()), family, {},
                           FT.RAW_CATEGORICAL, FT.RAW_NUMERIC)
    model.save(path)
    return path


def accounting_stream_query(raw: DataFrame, encoder: FareEncoder, result_path: str, checkpoint: str,
                            trigger_once: bool | str = True) -> StreamingQuery:
    """Running counts of arriving quotes that a model scores, or drops for one of three reasons.

    Each quote is looked up in the saved vocabulary as it arrives; the state holds
    one number per outcome.
    """
    read = raw.select(FT.quarantine_reason().alias("reason"), *FT.feature_columns(raw, P.ON_INVALID_NULL))
    known = E.first_failing_column(read, encoder.vocabulary, encoder.categorical)
    outcome = (F.when(F.col("reason").isNotNull(), "unreadable").when(F.col("fail_column").isNotNull(), "category")
               .when(~E.numerics_usable(encoder.numeric), "numeric").otherwise("scored"))
    counts = known.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish_result(result_path))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger_once).start()


def all_outcomes(counts: DataFrame) -> DataFrame:
    """One row for every outcome, zero where none was counted."""
    every = counts.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return every.join(counts, "outcome", "left").select("outcome", F.coalesce("rows", F.lit(0)).alias("rows"))


def drift_stream_query(preds: DataFrame, result_path: str, checkpoint: str,
                       minutes: int = 10, trigger_once: bool | str = True) -> StreamingQuery:
    """Rows and error per model and window of scored_at, kept in state.

    Windows of ``minutes`` (60 at most) follow each other from every full UTC hour.
    """
    now, length = F.unix_micros("scored_at"), F.lit(60_000_000 * minutes)
    start = F.timestamp_micros(now - F.pmod(F.pmod(now, F.lit(3_600_000_000)), length))
    keys = ("model", "window_start")
    agg = preds.withColumn("window_start", start).groupBy(*keys).agg(*M.metric_aggregates())
    finish = publish_result(result_path, lambda groups: M.finish_metrics(groups, keys))
    writer = (agg.writeStream.outputMode("complete").foreachBatch(finish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger_once).start()


def error_drift(windows: DataFrame, training_rmse: dict[str, float | None]) -> DataFrame:
    """Each window's error beside the validation error that its model had in training."""
    training = windows.sparkSession.createDataFrame(list(training_rmse.items()), "model string, training_rmse double")
    ratio = F.when(F.col("training_rmse") != 0, F.col("rmse") / F.col("training_rmse"))
    return windows.join(training, "model", "left").select(
        "model", "window_start", "n", "rmse", "training_rmse", ratio.alias("rmse_ratio"))


# DuckDB SQL stating the final results of the streams above, over views
# named after the tables.
STREAM_QUARANTINE_RAW_QUOTES_SQL = f"""
SELECT quote_id, Duration, Total_Stops, Route, received_at, reason
FROM ({RAW.QUARANTINE_UNREADABLE_RAW_FARES_SQL})"""
STREAM_CATEGORY_DOMAIN_SQL = """
WITH p AS (SELECT received_at, Airline, Source, Destination,
                  replace(Additional_Info, 'No info', 'No Info') AS Additional_Info
           FROM fare_quotes_raw WHERE Route IS NOT NULL),
u AS (SELECT 'Airline' AS column_name, Airline AS value, received_at FROM p UNION ALL
      SELECT 'Source', Source, received_at FROM p UNION ALL
      SELECT 'Destination', Destination, received_at FROM p UNION ALL
      SELECT 'Additional_Info', Additional_Info, received_at FROM p)
SELECT column_name, value, count(*) AS rows, min(received_at) AS first_received
FROM u WHERE value IS NOT NULL GROUP BY column_name, value"""
STREAM_QUOTE_LAG_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS scraped_day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(scraped_at) > 24 * 3600000000) AS late_rows,
       max((epoch_us(received_at) - epoch_us(scraped_at)) / 3600000000.0) AS max_lag_hours
FROM fare_quotes_raw GROUP BY 1"""

_KNOWN = " AND ".join(
    f"{c} IN (SELECT {c} FROM tr WHERE {' AND '.join(f'{b} IS NOT NULL' for b in RAW_INFO_COLUMNS[:i + 1])})"
    for i, c in enumerate(RAW_INFO_COLUMNS))
STREAM_SCORED_ROW_ACCOUNTING_SQL = f"""
WITH f AS ({RAW.RAW_FARE_FEATURE_JOB_SQL}),
tr AS (SELECT * FROM f WHERE label IS NOT NULL AND ((quote_id % 1000003) * (quote_id % 1000003) * 43
       + (quote_id % 1000003) * 611953 + 42) % 1000033 % 100 < 90),
o AS (SELECT CASE WHEN NOT coalesce({_KNOWN}, FALSE) THEN 'category'
                  WHEN {" OR ".join(f"{c} IS NULL" for c in FT.RAW_NUMERIC)} THEN 'numeric' ELSE 'scored' END AS outcome FROM f),
c AS (SELECT outcome, count(*) AS rows FROM o GROUP BY outcome UNION ALL
      SELECT 'unreadable', (SELECT count(*) FROM fare_quotes_raw) - (SELECT count(*) FROM f))
SELECT outcome, CAST(coalesce(rows, 0) AS BIGINT) AS rows
FROM (VALUES ('unreadable'), ('category'), ('numeric'), ('scored')) AS every(outcome) LEFT JOIN c USING (outcome)"""

STREAM_PREDICTION_METRICS_SQL = PRED.REGRESSION_METRICS_SQL

ORACLE_SQL = {
}
