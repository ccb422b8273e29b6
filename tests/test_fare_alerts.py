"""Fare drops over a stream, at once and in parts."""

import os

from faresight.streaming import fare_alerts as A
from tests.compare import assert_same


def test_alerts_match_sql(spark, sf01):
    assert_same(A.stream_fare_drop_alerts(spark, sf01), sf01, A.STREAM_FARE_DROP_ALERTS_SQL)
