import math

from faresight.operators import metrics as M


def test_metric_formulas(spark):
    df = spark.createDataFrame([("m", 2.0, 1.0), ("m", 2.0, 3.0), ("m", 7.0, 5.0), ("m", 9.0, 7.0)],
                               "model string, prediction double, label double")
    r = M.regression_metrics(df).first()
    assert r["n"] == 4
    assert math.isclose(r["mse"], 2.5)
    assert math.isclose(r["rmse"], math.sqrt(2.5))
    assert math.isclose(r["r2"], 0.5)
    assert math.isclose(r["mae"], 1.5)
    assert math.isclose(r["explained_variance"], 10.5)


def test_null_rules(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("b", 3.0, 5.0), ("b", 4.0, 5.0)],
                               "model string, prediction double, label double")
    rows = {r["model"]: r for r in M.regression_metrics(df).collect()}
    assert rows["a"]["n"] == 0 and rows["a"]["mse"] is None and rows["a"]["r2"] is None
    assert rows["b"]["n"] == 2 and rows["b"]["r2"] is None


def test_ranking_puts_null_rmse_last(spark):
    df = spark.createDataFrame([("z", 1.0, 1.0), ("a", 1.0, 1.0), ("n", None, 1.0)],
                               "model string, prediction double, label double")
    ranks = {r["model"]: (r["rank"], r["is_best"]) for r in M.compare_models(df).collect()}
    assert ranks == {"a": (1, True), "z": (2, False), "n": (3, False)}


def test_quantiles_within_rank_error(spark, sf01):
    from faresight.plans.predictions import approx_abs_error_quantiles
    import duckdb, os

    got = approx_abs_error_quantiles(spark, sf01).collect()
    con = duckdb.connect()
    path = os.path.join(sf01, "fare_predictions.parquet")
    for r in got:
        n, below = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE abs(label - prediction) <= {r['value']}) "
            f"FROM '{path}' WHERE model = '{r['model']}'").fetchone()
        assert abs(below - r["q"] * n) <= 0.001 * n + 1


def test_validation_score_r2_option(spark, sf01):
    from faresight.plans import predictions

    r2 = {r["model"]: (r["value"], r["better_is_lower"], r["metric"])
          for r in predictions.validation_score(spark, sf01, "r2").collect()}
    full = {r["model"]: r["r2"] for r in predictions.regression_metrics(spark, sf01).collect()}
    assert set(r2) == set(full)
    for model, (value, lower, metric) in r2.items():
        assert metric == "r2" and lower is False and math.isclose(value, full[model])
