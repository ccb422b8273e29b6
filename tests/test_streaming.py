import pytest

from faresight.streaming import queries as streams
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(streams.ORACLE_SQL))
def test_stream_final_result_matches_sql(spark, sf01, name):
    df = getattr(streams, name)(spark, sf01)
    assert_same(df, sf01, streams.ORACLE_SQL[name], rel=1e-7)
