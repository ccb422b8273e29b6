"""Edge cases of the raw-quote parsing rules, on small rows built here."""

import pytest

from faresight.functions import parsing as P
from faresight.operators import features


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "x string").select(expr.alias("y")).first()["y"]


@pytest.mark.parametrize("text, expected", [
    ("1/05/2019", "2019-05-01"), ("01/05/2019", "2019-05-01"), ("1/5/2019", None),
    ("31/02/2019", None), ("30/02/2019", None), ("2019-05-06", None), ("", None), (None, None),
    ("1/05/20190", None),
])
def test_journey_date(spark, text, expected):
    got = _one(spark, text, P.journey_date("x"))
    assert (str(got) if got else None) == expected


@pytest.mark.parametrize("text, hour, minute", [
    ("22:20", 22, 20), ("22", 22, None), ("xx:10", None, 10), ("25:99", 25, 99),
    (" 5: 7", 5, 7), (None, None, None), ("99999999999:1", None, 1),
])
def test_clock_parts(spark, text, hour, minute):
    assert _one(spark, text, P.clock_hour("x")) == hour
    assert _one(spark, text, P.clock_minute("x")) == minute


def test_arrival_suffix_is_dropped(spark):
    assert _one(spark, "04:25 10 Jun", P.clock_hour(P.before_first_space("x"))) == 4
    assert _one(spark, "04:25 10 Jun", P.clock_minute(P.before_first_space("x"))) == 25


@pytest.mark.parametrize("text, hours, minutes", [
    ("2h 50m", 2, 50), ("19h", 19, 0), ("5m", 0, 5), ("1h 75m", 1, 75), ("-2h", -2, 0),
    ("abc", 0, 0), ("2h 50", 0, 0), ("", 0, 0), (None, 0, 0), ("unknown", 0, 0),
])
def test_duration(spark, text, hours, minutes):
    assert _one(spark, text, P.duration_hours("x")) == hours
    assert _one(spark, text, P.duration_minutes("x")) == minutes


@pytest.mark.parametrize("text", ["2h50m", "xh", "1.5h", "h m"])
def test_bad_duration_fails_naming_value(spark, text):
    with pytest.raises(Exception, match=text.replace(".", r"\.")):
        _one(spark, text, P.duration_hours("x"))
    assert _one(spark, text, P.duration_hours("x", "null")) is None
    assert _one(spark, text, P.duration_is_fatal("x")) is True


@pytest.mark.parametrize("text, n", [("non-stop", 0), ("1 stop", 1), ("2 stops", 2), ("4 stops", 4)])
def test_stops(spark, text, n):
    assert _one(spark, text, P.stops_number("x")) == n


@pytest.mark.parametrize("text", ["5 stops", "Non-stop", None])
def test_bad_stops_fail(spark, text):
    with pytest.raises(Exception, match="unreadable stop count"):
        _one(spark, text, P.stops_number("x"))
    assert _one(spark, text, P.stops_number("x", "null")) is None


@pytest.mark.parametrize("text, expected", [
    ("No info", "No Info"), ("No information", "No Information"), ("no info", "no info"),
    (None, None), ("x No info y No info", "x No Info y No Info"),
])
def test_info_rewrite(spark, text, expected):
    assert _one(spark, text, P.normalize_info("x")) == expected


@pytest.mark.parametrize("text, expected", [("3897", 3897), ("+12", 12), (" 12", None), ("N/A", None),
                                            ("", None), ("99999999999", None), (None, None)])
def test_strict_price(spark, text, expected):
    assert _one(spark, text, P.strict_int("x")) == expected


def test_feature_table_from_sample_rows(spark):
    # Three quotes and one broken record, all made up for the test.
    rows = [
        (1, "Larkwing", "17/04/2019", "Tarnholm", "Ostrava Bay", "TRN → OSB", "23:15", "00:45 18 Apr",
         "1h 30m", "non-stop", "No info", "2150"),
        (2, "Fenair", "2/06/2019", "Quillport", "Tarnholm", "QLP → MIR → SOL → TRN", "11:10", "20:35",
         "9h 25m", "2 stops", "Window seat", "6405"),
        (3, "Larkwing", "30/05/2019", "Ostrava Bay", "Mirefield", "OSB → QLP → MIR", "08:05",
         "02:05 31 May", "18h", "1 stop", "No info", "9120"),
        (4, "Fenair", "8/05/2019", "Mirefield", "Quillport", None, "14:20", "16:00", "1h 40m",
         None, "No info", "1800"),
    ]
    schema = ("quote_id long, Airline string, Date_of_Journey string, Source string, Destination string, "
              "Route string, Dep_Time string, Arrival_Time string, Duration string, Total_Stops string, "
              "Additional_Info string, Price string")
    out = features.build_feature_table(spark.createDataFrame(rows, schema)).orderBy("quote_id").collect()
    assert [tuple(r)[1:] for r in out] == [
        ("Larkwing", "Tarnholm", "Ostrava Bay", 0, "No Info", 17, 4, 23, 15, 0, 45, 1, 30, 2150.0),
        ("Fenair", "Quillport", "Tarnholm", 2, "Window seat", 2, 6, 11, 10, 20, 35, 9, 25, 6405.0),
        ("Larkwing", "Ostrava Bay", "Mirefield", 1, "No Info", 30, 5, 8, 5, 2, 5, 18, 0, 9120.0),
    ]


def test_route_filter_reaches_scan(spark, sf01):
    from faresight.plans.raw_quotes import raw_feature_table

    plan = raw_feature_table(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(Route)" in plan
    assert "Exchange" not in plan and "Python" not in plan
