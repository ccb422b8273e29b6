"""Regression error metrics as grouped aggregates.

With label y and prediction p over the rows where both are present:

* mse = avg((y - p)^2), rmse = sqrt(mse), mae = avg(|y - p|)
* r2 = 1 - mse / var_pop(y), null when var_pop(y) = 0
* explained_variance = avg((p - avg(y))^2), computed in one pass as
  var_pop(p) + (avg(p) - avg(y))^2; it is in squared fare units.

Every metric is a mergeable aggregate, so Spark combines partial results on
the map side and shuffles one small buffer per group and task.  A group whose
rows all lack a prediction or label still appears, with n = 0 and null metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRIC_COLUMNS = ("mse", "rmse", "r2", "mae", "explained_variance")


def _usable(label: str, prediction: str) -> Column:
    return F.col(label).isNotNull() & F.col(prediction).isNotNull()


def metric_aggregates(label: str = "label", prediction: str = "prediction") -> list[Column]:
    """Partial aggregates from which ``finish_metrics`` derives the five metrics."""
    ok = _usable(label, prediction)
    y = F.when(ok, F.col(label).cast("double"))
    p = F.when(ok, F.col(prediction).cast("double"))
    err = y - p
    return [
        F.count(y).alias("n"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("_mae"),
        F.var_pop(y).alias("_var_y"),
        F.var_pop(p).alias("_var_p"),
        F.avg(y).alias("_avg_y"),
        F.avg(p).alias("_avg_p"),
    ]


def finish_metrics(agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    mse = F.col("_mse")
    return agg.select(
        *[F.col(k) for k in keys],
        F.col("n").cast("bigint").alias("n"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(F.col("_var_y") != 0, F.lit(1.0) - mse / F.col("_var_y")).alias("r2"),
        F.col("_mae").alias("mae"),
        (F.col("_var_p") + F.pow(F.col("_avg_p") - F.col("_avg_y"), 2)).alias("explained_variance"),
    )


def regression_metrics(scored: DataFrame, by: Sequence[str] = ("model",),
                       label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row per group: n and the five metrics."""
    agg = scored.groupBy(*by).agg(*metric_aggregates(label, prediction))
    return finish_metrics(agg, by)


def validation_score(scored: DataFrame, metric: str = "rmse", by: Sequence[str] = ("model",),
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """The selection metric per group, and whether lower is better."""
    if metric not in ("rmse", "r2"):
        raise ValueError("metric must be 'rmse' or 'r2'")
    m = regression_metrics(scored, by, label, prediction)
    return m.select(
        *by, F.lit(metric).alias("metric"), F.col(metric).alias("value"),
        F.lit(metric == "rmse").alias("better_is_lower"),
    )


def rank_models(metrics: DataFrame, key: str = "model") -> DataFrame:
    """Add rank (1 = lowest rmse; ties by name; null rmse last) and is_best.

    The input has one row per model, so the unpartitioned window runs over a
    handful of rows.
    """
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col(key).asc())
    ranked = metrics.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("is_best", F.col("rank") == 1)


def compare_models(scored: DataFrame, key: str = "model") -> DataFrame:
    """Models side by side: n, five metrics, rank by rmse and the best one."""
    return rank_models(regression_metrics(scored, (key,)), key)


def abs_error_quantiles(scored: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99),
                        by: Sequence[str] = ("model",), accuracy: int = 10000,
                        label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Approximate quantiles of |label - prediction| per group.

    ``percentile_approx`` keeps a mergeable quantile sketch per group and task;
    the rank error is at most n / accuracy.
    """
    e = F.abs(F.col(label) - F.col(prediction))
    agg = scored.groupBy(*by).agg(
        F.percentile_approx(e, list(probs), accuracy).alias("_vals")
    )
    qs = F.array(*[F.lit(float(q)) for q in probs])
    return agg.select(
        *by, F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_vals").alias("value")))
    ).select(*by, F.col("col.q").alias("q"), F.col("col.value").alias("value"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def metrics_by_day(scored: DataFrame, ts: str = "scored_at", by: Sequence[str] = ("model",),
                   day_name: str = "scored_day") -> DataFrame:
    """Metrics per group and UTC day of ``ts``."""
    keyed = scored.withColumn(day_name, utc_day(ts))
    return regression_metrics(keyed, (*by, day_name))
