from pyspark.sql import functions as F

from faresight.operators import encoding as E
from faresight.operators.models import FareEncoder


def test_chained_vocabularies(spark):
    rows = [("b", "x"), ("a", "y"), ("c", "y"), ("c", "y"), (None, "x"), (None, "x"), (None, "x"), (None, "z")]
    df = spark.createDataFrame(rows, "p string, q string")
    vocab = E.learn_vocabulary(df, ("p", "q")).orderBy("column_name", "idx").collect()
    got = {}
    for r in vocab:
        got.setdefault(r["column_name"], []).append(r["value"])
    assert got == {"p": ["c", "a", "b"], "q": ["y", "x"]}


def test_single_category_has_width_one(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 2.0, 3.0)], "c string, duration double, label double")
    enc = FareEncoder.fit(df, ("c",), ("duration",))
    assert enc.sizes == {"c": 1}
    assert enc.width == 2


def test_numeric_rows_kept_and_dropped(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", None), ("a", float("nan")), ("a", float("inf"))], "c string, duration double")
    kept = df.filter(E.numerics_usable(("duration",))).collect()
    assert sorted(r["duration"] for r in kept) == [1.0, float("inf")]


def test_unseen_and_null_charged_to_first_column(spark):
    train = spark.createDataFrame([("a", "x")], "p string, q string")
    vocab = E.learn_vocabulary(train, ("p", "q"))
    test = spark.createDataFrame([("a", "x"), ("b", "x"), (None, "z"), ("a", "z")], "p string, q string")
    out = E.first_failing_column(test, vocab, ("p", "q")).select("p", "q", "fail_column", "fail_reason")
    got = sorted((tuple(r) for r in out.collect()), key=str)
    assert got == sorted([("a", "x", None, None), ("b", "x", "p", "unseen"), (None, "z", "p", "null"),
                          ("a", "z", "q", "unseen")], key=str)


def test_numbering_is_independent_of_partitioning(spark):
    df = spark.range(0, 2000).select(
        (F.col("id") % 7).cast("string").alias("g"), F.col("id").cast("string").alias("value"),
        (F.col("id") % 13).alias("rows"))
    from faresight.operators.ranking import number_within

    a = number_within(df.repartition(1), "g", E.frequency_order()).collect()
    b = number_within(df.repartition(16), "g", E.frequency_order()).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for g, rows in __import__("itertools").groupby(sorted(a, key=lambda r: (r["g"], r["idx"])), key=lambda r: r["g"]):
        idx = [r["idx"] for r in rows]
        assert idx == list(range(len(idx)))
