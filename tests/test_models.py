import math

import pytest
from pyspark.sql import functions as F

from faresight.operators.models import FOREST, LINEAR, FareModel, fit_fare_model
from faresight.plans import clean_fares, models


@pytest.fixture(scope="module")
def parts(spark, sf001):
    return clean_fares._keyed_parts(spark, sf001)


def test_saved_model_scores_the_same(spark, parts, tmp_path):
    train, test = parts
    model = fit_fare_model(train, FOREST, {"num_trees": 5, "max_depth": 4})
    first = model.score(test, keep=("row_id",))
    path = str(tmp_path / "saved")
    model.save(path)
    again = FareModel.load(spark, path).score(test, keep=("row_id",))
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_loaded_model_survives_a_new_save(spark, parts, tmp_path):
    train, test = parts
    path = str(tmp_path / "replaced")
    fit_fare_model(train, LINEAR, {}).save(path)
    running = FareModel.load(spark, path)
    before = running.score(test, keep=("row_id",)).collect()
    newer = fit_fare_model(train.filter("days_left > 10"), LINEAR, {})
    newer.save(path)
    assert sorted(running.score(test, keep=("row_id",)).collect()) == sorted(before)
    now = FareModel.load(spark, path).score(test, keep=("row_id",))
    assert sorted(now.collect()) == sorted(newer.score(test, keep=("row_id",)).collect())


def test_missing_saved_model_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FareModel.load(spark, str(tmp_path))


def test_forest_predictions_within_label_range(spark, parts):
    train, test = parts
    scored = fit_fare_model(train, FOREST, {"num_trees": 5, "max_depth": 5}).score(test)
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    assert scored.filter((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def test_scored_rows_equal_encoder_survivors(spark, sf001, parts):
    train, test = parts
    scored = fit_fare_model(train, LINEAR, {}).score(test, keep=("row_id",))
    survivors = clean_fares.fit_fare_encoder(spark, sf001)
    assert scored.count() == survivors.count()


def test_linear_fit_reaches_closed_form(spark, sf01):
    expected = {r["grid_id"]: r for r in models.elastic_net_days_left(spark, sf01).collect()}
    train = clean_fares.keyed_training_rows(spark, sf01).filter(F.col("days_left").isNotNull())
    for grid_id, reg, a in [(1, 0.1, 0.0), (9, 0.01, 0.5), (13, 0.1, 1.0)]:
        slope, intercept = models.fit_single_feature_linear(train, "days_left", reg, a)
        assert math.isclose(slope, expected[grid_id]["slope"], rel_tol=1e-4)
        assert math.isclose(intercept, expected[grid_id]["intercept"], rel_tol=1e-4)


def test_stump_fits_read_one_row_per_combination_of_their_features(spark):
    rows = spark.range(1000).selectExpr("double(id % 2) AS b", "double(id % 3 = 0) AS s", "double(id) AS label")
    grouped = models.grouped_for_fit(rows, ["b", "s"]).collect()
    assert len(grouped) == 4 and sum(r["weight"] for r in grouped) == 1000
    assert abs(sum(r["weight"] * r["label"] for r in grouped) - 999 * 500) < 1e-6
