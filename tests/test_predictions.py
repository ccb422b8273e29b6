import pytest

from faresight.plans import models, predictions
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(predictions.ORACLE_SQL))
def test_prediction_query_matches_sql(spark, sf01, name):
    df = getattr(predictions, name)(spark, sf01)
    assert_same(df, sf01, predictions.ORACLE_SQL[name], rel=1e-7)


@pytest.mark.parametrize("name", sorted(models.ORACLE_SQL))
def test_small_model_matches_closed_form(spark, sf01, name):
    df = getattr(models, name)(spark, sf01)
    assert_same(df, sf01, models.ORACLE_SQL[name], rel=1e-7)
