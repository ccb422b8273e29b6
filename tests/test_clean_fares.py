import pytest

from faresight.plans import clean_fares
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(clean_fares.ORACLE_SQL))
def test_clean_query_matches_sql(spark, sf01, name):
    df = getattr(clean_fares, name)(spark, sf01)
    assert_same(df, sf01, clean_fares.ORACLE_SQL[name])
