"""Other encodings, feature importance and booking days, with small searches."""

import pytest
from pyspark.sql import functions as F
from faresight.operators.models import FOREST, LINEAR, FareModel, IndexEncoder, MeanFareEncoder, fit_fare_model
from faresight.plans import clean_fares


@pytest.fixture(scope="module")
def parts(spark, fares):
    return clean_fares._keyed_parts(spark, fares)


def test_every_category_value_has_a_bin_of_its_own(spark, parts, tmp_path):
    model = fit_fare_model(parts[0], FOREST, {"num_trees": 3, "max_depth": 4}, encoder=IndexEncoder)
    assert model.fitted.stages[-1].numFeatures == 10
    assert model.encoder.max_bins == parts[0].select("flight").distinct().count()
    model.save(str(tmp_path / "nominal"))
    again = FareModel.load(spark, str(tmp_path / "nominal"))
    assert sorted(again.score(parts[1], ("row_id",)).collect()) == sorted(model.score(parts[1], ("row_id",)).collect())


def test_no_training_row_sees_its_own_fare(spark, tmp_path):
    rows = [("a", 0, 10.0), ("a", 1, 20.0), ("a", 1, 40.0), ("b", 2, 7.0), (None, 0, 1.0), ("b", 2, 9.0)]
    train = spark.createDataFrame(rows, "c string, fold int, label double").withColumn("days_left", F.lit(1))
    encoder = MeanFareEncoder.fit(train, ("c",), ("days_left",))
    own = sorted((r["label"], r["c_fare"]) for r in encoder.index_training(train).collect())
    # No other fold holds b: the mean of all fares outside fold 2.
    assert own == [(7.0, 71 / 4), (9.0, 71 / 4), (10.0, 30.0), (20.0, 10.0), (40.0, 10.0)]
    new = spark.createDataFrame([("a", 5), ("b", 5), ("z", 5), (None, 5)], "c string, days_left int")
    assert sorted(r["c_fare"] for r in encoder.index(new).collect()) == [8.0, 70 / 3]


def test_saved_mean_encoder_scores_the_same(spark, parts, tmp_path):
    train = parts[0].withColumn("fold", F.pmod("row_id", F.lit(3)).cast("int"))
    model = fit_fare_model(train, LINEAR, {}, encoder=MeanFareEncoder)
    model.save(str(tmp_path / "means"))
    again = FareModel.load(spark, str(tmp_path / "means"))
    assert sorted(again.score(parts[1], ("row_id",)).collect()) == sorted(model.score(parts[1], ("row_id",)).collect())
