import pytest

from faresight.plans import raw_quotes
from tests.compare import assert_same

CASES = sorted(k for k in raw_quotes.ORACLE_SQL if not k.startswith("stream_"))


@pytest.mark.parametrize("name", CASES)
def test_raw_query_matches_sql(spark, sf01, name):
    df = getattr(raw_quotes, name)(spark, sf01)
    assert_same(df, sf01, raw_quotes.ORACLE_SQL[name])
