"""Properties of queries whose exact output SQL cannot state."""

import os

import duckdb
from pyspark.sql import functions as F

from faresight.operators.encoding import CLEAN_CATEGORICAL
from faresight.operators.models import BOOSTED, LINEAR, fit_fare_model
from faresight.plans import clean_fares


def test_distinct_estimates(spark, sf01):
    got = {r["column_name"]: r["distinct_estimate"]
           for r in clean_fares.approx_distinct_categories(spark, sf01).collect()}
    con = duckdb.connect()
    path = os.path.join(sf01, "fare_quotes_clean.parquet")
    for c in CLEAN_CATEGORICAL:
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM '{path}'").fetchone()[0]
        if exact <= 100:
            assert got[c] == exact, c
        else:
            assert abs(got[c] - exact) <= 0.05 * exact, c


def test_boosted_is_deterministic_and_feature_wise(spark, sf001):
    train, test = clean_fares._keyed_parts(spark, sf001)
    a = fit_fare_model(train, BOOSTED, {"max_iter": 5}).score(test, keep=("row_id",))
    b = fit_fare_model(train, BOOSTED, {"max_iter": 5}).score(test, keep=("row_id",))
    assert a.exceptAll(b).count() == 0
    feats = [*CLEAN_CATEGORICAL, "duration", "days_left"]
    joined = a.join(test.select("row_id", *feats), "row_id")
    spread = joined.groupBy(*feats).agg((F.max("prediction") - F.min("prediction")).alias("d"))
    assert spread.filter(F.col("d") > 1e-9).count() == 0


def test_scoring_is_row_wise(spark, sf001):
    train, test = clean_fares._keyed_parts(spark, sf001)
    model = fit_fare_model(train, LINEAR, {})
    whole = model.score(test, keep=("row_id",))
    part = model.score(test.filter(F.col("row_id") % 2 == 0).repartition(5), keep=("row_id",))
    expected = whole.filter(F.col("row_id") % 2 == 0)
    assert part.exceptAll(expected).count() == 0 and expected.exceptAll(part).count() == 0
