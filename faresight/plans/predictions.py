"""Queries over scored rows: metrics, comparisons, checks, plots and exports."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.operators import metrics as M
from faresight.operators.splitting import keyed_bucket
from faresight.session import fresh_dir, materialize
from faresight.sources import tables
from faresight.sources.sinks import read_prediction_folders, write_prediction_folders as write_folders


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """n and five held-out error metrics per model."""
    return M.regression_metrics(tables.predictions(spark, base))


def validation_score(spark: SparkSession, base: str, metric: str = "rmse") -> DataFrame:
    """The search's selection metric per model (RMSE, or R squared on request)."""
    return M.validation_score(tables.predictions(spark, base), metric)


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Models side by side, ranked by RMSE, with the best one named."""
    return M.compare_models(tables.predictions(spark, base))


def regression_metrics_by_category(spark: SparkSession, base: str,
                                   column: str = "class") -> DataFrame:
    """Metrics per model and value of one categorical column of the scored fares.

    A shuffle join on row_id (unique on the fares side), then a partially
    aggregated group-by on (model, value).
    """
    preds = tables.predictions(spark, base)
    fares = tables.clean_fares(spark, base).select("row_id", F.col(column).cast("string").alias("value"))
    joined = preds.join(fares, "row_id", "inner")
    return M.regression_metrics(joined, by=("model", "value"))


def approx_abs_error_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles, 90th and 99th percentiles of |error| per model."""
    return M.abs_error_quantiles(tables.predictions(spark, base))


def metric_rollup_by_scored_day(spark: SparkSession, base: str) -> DataFrame:
    """Metrics per model and UTC day of scoring."""
    return M.metrics_by_day(tables.predictions(spark, base), "scored_at")


def prediction_label_check(spark: SparkSession, base: str) -> DataFrame:
    """Per model: rows, rows pointing at no fare, labels differing from the price, repeats.

    One shuffle join on row_id (unique on the fares side); the per-(model, row_id)
    aggregate reuses the join's row_id partitioning, and the per-model totals
    are partially aggregated before their small shuffle.
    """
    preds = tables.predictions(spark, base).select("model", "row_id", "label")
    fares = tables.clean_fares(spark, base).select(
        "row_id", F.col("price").cast("double").alias("_price"), F.lit(True).alias("_found")
    )
    per_pair = preds.join(fares, "row_id", "left").groupBy("model", "row_id").agg(
        F.count(F.lit(1)).alias("_c"),
        F.count_if(F.col("_found").isNull()).alias("_missing"),
        F.count_if(F.col("_found").isNotNull() & ~F.col("label").eqNullSafe(F.col("_price")))
        .alias("_mismatch"),
    )
    return per_pair.groupBy("model").agg(
        F.sum("_c").cast("bigint").alias("n"),
        F.sum("_missing").cast("bigint").alias("missing_rows"),
        F.sum("_mismatch").cast("bigint").alias("label_mismatch"),
        F.sum(F.col("_c") - 1).cast("bigint").alias("duplicate_pairs"),
    )


def _top_per_model(df: DataFrame, order, n: int) -> DataFrame:
    # row_number() <= n lets Spark insert a partial per-task group limit before
    # the shuffle, so only n rows per model and task are moved.
    w = Window.partitionBy("model").orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)


def prediction_series(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """Per model, the n scored rows with the smallest row_id, numbered for a chart."""
    preds = tables.predictions(spark, base)
    top = _top_per_model(preds, [F.col("row_id").asc(), F.col("pred_id").asc()], n)
    return top.select("model", F.col("_rn").cast("int").alias("seq"), "row_id", "prediction", "label")


def worst_predictions_top_k(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Per model, the k rows with the largest |error|, with flight and class."""
    preds = tables.predictions(spark, base).withColumn(
        "abs_error", F.abs(F.col("label") - F.col("prediction"))
    )
    top = _top_per_model(preds, [F.col("abs_error").desc_nulls_last(), F.col("row_id").asc()], k)
    top = materialize(top)  # k rows per model
    fares = tables.clean_fares(spark, base).select("row_id", "flight", "class")
    # The fares are cut down to those of the top rows where they are read.
    fares = fares.join(F.broadcast(top.select("row_id").distinct()), "row_id", "left_semi")
    return top.join(fares, "row_id", "left").select(
        "model", F.col("_rn").cast("int").alias("rank"), "row_id", "flight", "class",
        "prediction", "label", "abs_error",
    )


def metrics_by_training_twin(spark: SparkSession, base: str, train_percent: int = 80) -> DataFrame:
    """Metrics per model, apart for fares with and without an identical fare among the training rows.

    A twin agrees in every column but row_id, price included, so its answer was
    seen in training.  Scored rows whose fare is unknown have none.
    """
    fares = tables.clean_fares(spark, base)
    content = [c for c in fares.columns if c != "row_id"]
    seen = fares.filter(keyed_bucket("row_id") < train_percent).select(content).distinct().alias("t")
    same = reduce(and_, [F.col(f"f.{c}").eqNullSafe(F.col(f"t.{c}")) for c in content])
    twins = fares.alias("f").join(seen, same, "left_semi").select("row_id").distinct()
    scored = tables.predictions(spark, base).join(twins.withColumn("has_twin", F.lit(True)), "row_id", "left")
    return M.regression_metrics(scored.withColumn("has_twin", F.coalesce("has_twin", F.lit(False))), ("model", "has_twin"))


def write_prediction_folders(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write each model's rows as headed CSV under <out_dir>/<model>; return them read back."""
    root = out_dir or fresh_dir(spark, "prediction-folders")
    preds = tables.predictions(spark, base)
    models = write_folders(preds, root)
    return read_prediction_folders(spark, root, models)


# DuckDB SQL stating the results of the queries above, over views named after the
# tables; the tests compare each query with it.
def _metrics_sql(src: str, keys: str) -> str:
    return f"""
SELECT {keys}, count(*) FILTER (WHERE ok) AS n,
  avg(CASE WHEN ok THEN (label - prediction) * (label - prediction) END) AS mse,
  sqrt(avg(CASE WHEN ok THEN (label - prediction) * (label - prediction) END)) AS rmse,
  CASE WHEN var_pop(CASE WHEN ok THEN label END) <> 0
       THEN 1 - avg(CASE WHEN ok THEN (label - prediction) * (label - prediction) END)
                / var_pop(CASE WHEN ok THEN label END) END AS r2,
  avg(CASE WHEN ok THEN abs(label - prediction) END) AS mae,
  avg(CASE WHEN ok THEN (prediction - avg_y) * (prediction - avg_y) END) AS explained_variance
FROM (SELECT *, label IS NOT NULL AND prediction IS NOT NULL AS ok,
             avg(CASE WHEN label IS NOT NULL AND prediction IS NOT NULL THEN label END)
               OVER (PARTITION BY {keys}) AS avg_y
      FROM {src})
GROUP BY {keys}"""


REGRESSION_METRICS_SQL = _metrics_sql("fare_predictions", "model")
VALIDATION_SCORE_SQL = f"""
SELECT model, 'rmse' AS metric, rmse AS value, TRUE AS better_is_lower FROM ({REGRESSION_METRICS_SQL})"""
COMPARE_MODELS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY rmse ASC NULLS LAST, model) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY rmse ASC NULLS LAST, model) = 1 AS is_best
FROM ({REGRESSION_METRICS_SQL})"""
REGRESSION_METRICS_BY_CATEGORY_SQL = _metrics_sql(
    "(SELECT p.*, c.class AS value FROM fare_predictions p JOIN fare_quotes_clean c ON p.row_id = c.row_id)",
    "model, value")
METRIC_ROLLUP_BY_SCORED_DAY_SQL = _metrics_sql(
    "(SELECT *, CAST(timezone('UTC', scored_at) AS DATE) AS scored_day FROM fare_predictions)",
    "model, scored_day")
PREDICTION_LABEL_CHECK_SQL = """
WITH j AS (SELECT p.model, p.row_id, p.label, c.row_id AS found, CAST(c.price AS DOUBLE) AS price
           FROM fare_predictions p LEFT JOIN fare_quotes_clean c ON p.row_id = c.row_id),
a AS (SELECT model, count(*) AS n, count(*) FILTER (WHERE found IS NULL) AS missing_rows,
             count(*) FILTER (WHERE found IS NOT NULL AND label IS DISTINCT FROM price) AS label_mismatch
      FROM j GROUP BY model),
d AS (SELECT model, CAST(sum(c - 1) AS BIGINT) AS duplicate_pairs
      FROM (SELECT model, row_id, count(*) AS c FROM fare_predictions GROUP BY model, row_id) GROUP BY model)
SELECT a.model, n, missing_rows, label_mismatch, duplicate_pairs FROM a JOIN d ON a.model = d.model"""
PREDICTION_SERIES_SQL = """
SELECT model, CAST(seq AS INTEGER) AS seq, row_id, prediction, label FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY row_id, pred_id) AS seq FROM fare_predictions)
WHERE seq <= 1000"""
WORST_PREDICTIONS_TOP_K_SQL = """
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY abs_error DESC NULLS LAST, row_id) AS rk
  FROM (SELECT *, abs(label - prediction) AS abs_error FROM fare_predictions))
SELECT model, CAST(rk AS INTEGER) AS rank, t.row_id, c.flight, c.class, prediction, label, abs_error
FROM t LEFT JOIN fare_quotes_clean c ON t.row_id = c.row_id WHERE rk <= 20"""
METRICS_BY_TRAINING_TWIN_SQL = _metrics_sql("""(
  SELECT p.*, coalesce(f.twin, FALSE) AS has_twin
  FROM fare_predictions p LEFT JOIN (
    SELECT row_id, bool_or(twin) AS twin FROM (
      SELECT row_id, bool_or(((row_id % 1000003) * (row_id % 1000003) * 43 + (row_id % 1000003) * 611953 + 42)
                             % 1000033 % 100 < 80)
               OVER (PARTITION BY airline, flight, source_city, departure_time, stops, arrival_time,
                                  destination_city, class, duration, days_left, price) AS twin
      FROM fare_quotes_clean) GROUP BY row_id) f ON p.row_id = f.row_id)""", "model, has_twin")
WRITE_PREDICTION_FOLDERS_SQL = "SELECT model, row_id, prediction, label FROM fare_predictions"

ORACLE_SQL = {
    "metrics_by_training_twin": METRICS_BY_TRAINING_TWIN_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "validation_score": VALIDATION_SCORE_SQL,
    "compare_models": COMPARE_MODELS_SQL,
    "regression_metrics_by_category": REGRESSION_METRICS_BY_CATEGORY_SQL,
    "metric_rollup_by_scored_day": METRIC_ROLLUP_BY_SCORED_DAY_SQL,
    "prediction_label_check": PREDICTION_LABEL_CHECK_SQL,
    "prediction_series": PREDICTION_SERIES_SQL,
    "worst_predictions_top_k": WORST_PREDICTIONS_TOP_K_SQL,
    "write_prediction_folders": WRITE_PREDICTION_FOLDERS_SQL,
}
