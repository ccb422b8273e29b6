"""Model queries on the clean fares: fits, searches, saved models and checks.

Training rows are bucket < 80 of the keyed split and test rows the rest, so
results do not depend on partitioning.  Fits run as Spark ML jobs over the
indexed training rows.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators import metrics as M
from faresight.operators import splitting as S
from faresight.operators import tuning as T
from faresight.operators.models import BOOSTED, FAMILIES, FOREST, LINEAR, FareEncoder, FareModel, fit_fare_model
from faresight.plans.clean_fares import KEY, _keyed_parts
from faresight.session import fresh_dir
from faresight.sources import tables

# Default forest settings of a single fit.
FOREST_DEFAULTS = {"num_trees": 20, "max_depth": 5}


def _fit_and_score(spark: SparkSession, base: str, family: str, params: dict,
                   seed: int = 42) -> DataFrame:
    train, test = _keyed_parts(spark, base)
    model = fit_fare_model(train, family, params, seed=seed)
    return model.score(test, keep=(KEY,))


def fit_linear_fare_model(spark: SparkSession, base: str, reg_param: float = 0.1,
                          elastic_net_param: float = 0.0, fit_intercept: bool = True) -> DataFrame:
    """One elastic-net least-squares fit on the training rows; test predictions."""
    return _fit_and_score(spark, base, LINEAR, {"reg_param": reg_param,
                                                "elastic_net_param": elastic_net_param,
                                                "fit_intercept": fit_intercept})


def fit_forest_fare_model(spark: SparkSession, base: str, num_trees: int = 20,
                          max_depth: int = 5, seed: int = 42) -> DataFrame:
    """One random-forest fit on the training rows; test predictions."""
    return _fit_and_score(spark, base, FOREST, {"num_trees": num_trees, "max_depth": max_depth}, seed)


def fit_boosted_fare_model(spark: SparkSession, base: str, max_iter: int = 20,
                           seed: int = 42) -> DataFrame:
    """One gradient-boosted-trees fit on the training rows; test predictions."""
    return _fit_and_score(spark, base, BOOSTED, {"max_iter": max_iter}, seed)


def score_fares(spark: SparkSession, base: str, keep=(KEY,)) -> DataFrame:
    """Fit the default linear model on the training rows and score every clean fare."""
    train, _ = _keyed_parts(spark, base)
    model = fit_fare_model(train, LINEAR, {})
    fares = tables.clean_fares(spark, base).withColumn("label", F.col("price").cast("double"))
    return model.score(fares, keep=keep)


def search_keyed(train: DataFrame, grid: DataFrame, family: str, parallelism: int | None = None,
                 seed: int = 42, refit: bool = True, encode: type[FareEncoder] = FareEncoder,
                 train_percent: int = 80) -> T.SearchResult:
    """One family's search on training rows of the keyed split; row_id decides folds and hold-out."""
    candidates, bucket = T.grid_candidates(grid, family), S.keyed_bucket(KEY)
    train = train.withColumn("fold", S.fold_of(bucket, 3))
    if family == LINEAR:
        return T.cross_validate(train, candidates, "fold", seed=seed, parallelism=parallelism, refit=refit)
    ratio = grid.filter(F.col("model") == family).agg(F.max("train_ratio")).first()[0]
    ratio = float(ratio) if ratio is not None else 0.8 if family == FOREST else 0.7
    train = train.withColumn("role", S.holdout_role(bucket, train_percent, ratio))
    return T.holdout_validate(train, candidates, "role", seed=seed, parallelism=parallelism, refit=refit, encode=encode)


def search(spark: SparkSession, base: str, family: str, parallelism: int | None = None,
           seed: int = 42, refit: bool = True,
           encode: type[FareEncoder] = FareEncoder) -> tuple[T.SearchResult, DataFrame]:
    """Run one family's search on the keyed training rows; returns it and the test rows."""
    train, test = _keyed_parts(spark, base)
    return search_keyed(train, tables.tuning_grid(spark, base), family, parallelism, seed, refit, encode), test


def _tuned_predictions(spark: SparkSession, base: str, family: str) -> DataFrame:
    result, test = search(spark, base, family)
    return result.model.score(test, keep=(KEY,)).select(
        F.lit(result.winner.grid_id).cast("bigint").alias("grid_id"), KEY, "prediction", "label"
    )


def tune_linear_cv(spark: SparkSession, base: str) -> DataFrame:
    """3-fold search over the linear candidates, winner refitted, test predictions."""
    return _tuned_predictions(spark, base, LINEAR)


def tune_forest_holdout(spark: SparkSession, base: str) -> DataFrame:
    """80/20 hold-out search over the forest candidates, winner refitted, test predictions."""
    return _tuned_predictions(spark, base, FOREST)


def tune_boosted_holdout(spark: SparkSession, base: str) -> DataFrame:
    """70/30 hold-out search over the boosted candidates, winner refitted, test predictions."""
    return _tuned_predictions(spark, base, BOOSTED)


def candidate_validation_scores(spark: SparkSession, base: str) -> DataFrame:
    """Validation RMSE and rows of every candidate of the three searches, winners marked."""
    rows = []
    for family in FAMILIES:
        result, _ = search(spark, base, family, refit=False)
        for grid_id, rmse, n in result.scores:
            rows.append((grid_id, family, rmse, n, grid_id == result.winner.grid_id))
    return spark.createDataFrame(
        rows, "grid_id bigint, model string, validation_rmse double, n_validation bigint, "
              "is_winner boolean",
    )


def train_and_evaluate_all_models(spark: SparkSession, base: str) -> DataFrame:
    """All three tuned families on the keyed split, compared on the test rows."""
    scored = None
    for family in FAMILIES:
        result, test = search(spark, base, family)
        part = result.model.score(test, keep=(KEY,)).withColumn("model", F.lit(family))
        scored = part if scored is None else scored.unionByName(part)
    return M.compare_models(scored)


def train_and_save_fare_model(spark: SparkSession, base: str, family: str = FOREST,
                              path: str | None = None) -> DataFrame:
    """Tune one family, save the winning encoder plus model at ``path`` and report it."""
    path = path or fresh_dir(spark, f"saved-{family}")
    result, _ = search(spark, base, family)
    result.save(path)
    train, _ = _keyed_parts(spark, base)
    return spark.createDataFrame(
        [(family, result.winner.grid_id, result.validation_rmse, train.count(), path)],
        "model string, grid_id bigint, validation_rmse double, n_train bigint, path string",
    )


def score_with_saved_model(spark: SparkSession, base: str, path: str | None = None,
                           test_only: bool = True) -> DataFrame:
    """Load a saved encoder plus model and score clean fares (keyed test rows by default).

    Without a path, a forest is tuned and saved first, so the query is self-contained.
    """
    if path is None:
        path = train_and_save_fare_model(spark, base, FOREST).first()["path"]
    model = FareModel.load(spark, path)
    fares = tables.clean_fares(spark, base).withColumn("label", F.col("price").cast("double"))
    if test_only:
        fares = fares.filter(S.keyed_bucket(KEY) >= 80)
    return model.score(fares, keep=(KEY,))


def _single_stats(train: DataFrame, x: str, y: str):
    return train.agg(
        F.corr(x, y).alias("r"), F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
    ).first()


def elastic_net_days_left(spark: SparkSession, base: str) -> DataFrame:
    """Exact elastic-net optimum on the single feature days_left, per linear candidate.

    With r = corr(x, y), population deviations sx, sy, l = reg_param / sy and
    a = elastic_net_param: slope = sign(r) * max(|r| - a*l, 0) / (1 + (1 - a)*l) * sy / sx
    and intercept = avg(y) - slope * avg(x).  One aggregate pass over the training rows.
    """
    train, _ = _keyed_parts(spark, base)
    train = train.filter(F.col("days_left").isNotNull())
    st = _single_stats(train, "days_left", "label")
    grid = tables.tuning_grid(spark, base).filter(
        (F.col("model") == LINEAR) & F.col("fit_intercept")
    )
    r, sx, sy, mx, my = (F.lit(st[k]).cast("double") for k in ("r", "sx", "sy", "mx", "my"))
    lam = F.col("reg_param") / sy
    a = F.col("elastic_net_param")
    slope = F.when(
        (sx == 0) | sx.isNull() | r.isNull(), F.lit(0.0)
    ).otherwise(
        F.signum(r) * F.greatest(F.abs(r) - a * lam, F.lit(0.0)) / (1 + (1 - a) * lam) * sy / sx
    )
    return grid.select("grid_id", slope.alias("slope")).withColumn(
        "intercept", my - F.col("slope") * mx
    )


def fit_single_feature_linear(train: DataFrame, x: str, reg_param: float,
                              elastic_net_param: float) -> tuple[float, float]:
    """Spark ML elastic net on one feature: (slope, intercept), for checking the closed form."""
    rows = VectorAssembler(inputCols=[x], outputCol="features").transform(train)
    m = LinearRegression(regParam=reg_param, elasticNetParam=elastic_net_param, fitIntercept=True,
                         standardization=True, maxIter=100, tol=1e-10).fit(rows)
    return float(m.coefficients[0]), float(m.intercept)


def grouped_for_fit(rows: DataFrame, features: list[str]) -> DataFrame:
    """One row per combination of the features: the mean label and, as ``weight``, the number of rows.

    A squared-error tree fitted on these rows has the splits and means of one fitted
    on all rows, and every pass of the fit reads a few rows however large the table is.
    """
    return rows.groupBy(*features).agg(F.avg("label").alias("label"), F.count("label").cast("double").alias("weight"))


def forest_stump_class_means(spark: SparkSession, base: str) -> DataFrame:
    """Depth-one, unbootstrapped forest on is-Business: predictions are group means."""
    train, test = _keyed_parts(spark, base)
    feat = F.coalesce(F.col("class") == "Business", F.lit(False)).cast("double").alias("b")
    asm = VectorAssembler(inputCols=["b"], outputCol="features")
    tr = asm.transform(grouped_for_fit(train.select(feat, "label"), ["b"]))
    model = RandomForestRegressor(numTrees=1, maxDepth=1, bootstrap=False, weightCol="weight",
                                  featureSubsetStrategy="all", seed=42).fit(tr)
    te = asm.transform(test.select(KEY, feat, "label"))
    return model.transform(te).select(KEY, "prediction", "label")


def boosted_two_stumps(spark: SparkSession, base: str) -> DataFrame:
    """Two boosting rounds of depth-one trees on is-Business and days_left <= 14."""
    train, test = _keyed_parts(spark, base)
    feats = [
        F.coalesce(F.col("class") == "Business", F.lit(False)).cast("double").alias("b"),
        (F.col("days_left") <= 14).cast("double").alias("s"),
    ]
    asm = VectorAssembler(inputCols=["b", "s"], outputCol="features")
    tr = asm.transform(grouped_for_fit(train.filter(F.col("days_left").isNotNull()).select(*feats, "label"), ["b", "s"]))
    model = GBTRegressor(maxIter=2, maxDepth=1, stepSize=0.1, lossType="squared", weightCol="weight",
                         featureSubsetStrategy="all", seed=42).fit(tr)
    te = asm.transform(test.filter(F.col("days_left").isNotNull()).select(KEY, *feats, "label"))
    return model.transform(te).select(KEY, "prediction", "label")


# DuckDB SQL stating the results of the queries above that SQL can state exactly;
# the tests compare each query with it.
_BUCKET_SQL = ("((row_id % 1000003) * (row_id % 1000003) * 43 + (row_id % 1000003) * 611953 + 42)"
               " % 1000033 % 100")
ELASTIC_NET_DAYS_LEFT_SQL = f"""
WITH s AS (SELECT corr(days_left, price) AS r, stddev_pop(days_left) AS sx, stddev_pop(price) AS sy,
                  avg(days_left) AS mx, avg(price) AS my
           FROM fare_quotes_clean WHERE {_BUCKET_SQL} < 80 AND days_left IS NOT NULL),
g AS (SELECT grid_id, reg_param, elastic_net_param FROM tuning_grid
      WHERE model = 'linear-regression' AND fit_intercept),
k AS (SELECT grid_id,
        CASE WHEN sx = 0 OR sx IS NULL OR r IS NULL THEN 0.0
             ELSE sign(r) * greatest(abs(r) - elastic_net_param * (reg_param / sy), 0.0)
                  / (1 + (1 - elastic_net_param) * (reg_param / sy)) * sy / sx END AS slope,
        mx, my
      FROM g, s)
SELECT grid_id, slope, my - slope * mx AS intercept FROM k"""
FOREST_STUMP_CLASS_MEANS_SQL = f"""
WITH f AS (SELECT row_id, COALESCE(class = 'Business', FALSE) AS b, CAST(price AS DOUBLE) AS label,
                  {_BUCKET_SQL} < 80 AS is_train FROM fare_quotes_clean),
m AS (SELECT b, avg(label) AS mean FROM f WHERE is_train GROUP BY b)
SELECT row_id, mean AS prediction, label FROM f JOIN m USING (b) WHERE NOT is_train"""
BOOSTED_TWO_STUMPS_SQL = f"""
WITH f AS (SELECT row_id, COALESCE(class = 'Business', FALSE) AS b, days_left <= 14 AS s,
                  CAST(price AS DOUBLE) AS label, {_BUCKET_SQL} < 80 AS is_train
           FROM fare_quotes_clean WHERE days_left IS NOT NULL),
m1 AS (SELECT b, avg(label) AS m1 FROM f WHERE is_train GROUP BY b),
m2 AS (SELECT s, avg(label - m1) AS r FROM f JOIN m1 USING (b) WHERE is_train GROUP BY s)
SELECT row_id, m1 + 0.2 * r AS prediction, label
FROM f JOIN m1 USING (b) JOIN m2 USING (s) WHERE NOT is_train"""

ORACLE_SQL = {
    "elastic_net_days_left": ELASTIC_NET_DAYS_LEFT_SQL,
    "forest_stump_class_means": FOREST_STUMP_CLASS_MEANS_SQL,
    "boosted_two_stumps": BOOSTED_TWO_STUMPS_SQL,
}
