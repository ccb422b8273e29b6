"""Laws of the two whole jobs, on the smallest tables."""

import math
import os

import pytest


def _check_laws(rows, expected_models, total):
    assert sorted(r["model"] for r in rows) == sorted(expected_models)
    for r in rows:
        assert r["n_train"] + r["n_test"] == total
        assert 0 < r["n_scored"] <= r["n_test"]
        assert math.isclose(r["rmse"], math.sqrt(r["mse"]))


def test_inferred_csv_round_trip_feeds_the_training_table(spark, sf001, tmp_path):
    from faresight.sources.clean_fares import clean_training_table, read_inferred_csv

    src = spark.read.parquet(os.path.join(sf001, "fare_quotes_clean.parquet"))
    path = str(tmp_path / "clean.csv")
    src.write.csv(path, header=True)
    back = read_inferred_csv(spark, path)
    assert dict(back.dtypes)["days_left"] == "int" and dict(back.dtypes)["duration"] == "double"
    table = clean_training_table(back)
    assert table.columns[-1] == "label" and "price" not in table.columns
    assert table.count() == src.count()
    assert table.select("row_id", "label").exceptAll(
        src.selectExpr("row_id", "CAST(price AS DOUBLE) AS label")).count() == 0
