"""Usual spellings against a comparison of all pairs."""

import collections
import unicodedata

from faresight.operators import features as FT
from faresight.plans import spellings


def apart_by_a_letter(a, b):
    if min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return [x.isalpha() and y.isalpha() for x, y in zip(a, b) if x != y] == [True]
    a, b = sorted((a, b), key=len)
    return any(b[i].isalpha() and b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_spellings(counts):
    form = {v: unicodedata.normalize("NFC", v).lower().strip() for v in counts}
    group = {v: v for v in counts}
    for a in counts:
        for b in counts:
            if a < b and group[a] != group[b] and (form[a] == form[b] or apart_by_a_letter(form[a], form[b])):
                old, new = group[b], group[a]
                group.update({v: new for v in group if group[v] == old})
    return {v: min((w for w in counts if group[w] == group[v]), key=lambda w: (-counts[w], w)) for v in counts}


def test_made_up_values_are_grouped_like_all_pairs(spark):
    values = (["Blue Heron"] * 3 + ["blue heron ", "Blue Hero", "Blu Hero", "Blue Heron 1", "Blue Heron 2", "Blue-Heron", "abcd", "abce",
              "abcde", "abcdef", "Cafés", "Cafés", "Cafes", "", " ", None, "x" * 4000, "x" * 3999 + "y", "Bleu Heron"])
    rows = spark.createDataFrame([(v,) for v in values], "name string")
    got = {r["value"]: (r["rows"], r["spelling"]) for r in spellings.usual_spellings(rows, ("name",)).collect()}
    counts = collections.Counter(v for v in values if v is not None)
    want = plain_spellings(counts)
    assert got == {v: (counts[v], want[v]) for v in counts}
    assert spellings.usual_spellings(rows.limit(0), ("name",)).count() == 0


def test_feature_rows_are_written_with_their_spellings(spark, sf001, tmp_path):
    table = spellings.raw_category_spellings(spark, sf001, str(tmp_path / "rows")).collect()
    written = spark.read.parquet(str(tmp_path / "rows"))
    for c in FT.RAW_CATEGORICAL:
        own = {r["value"]: r for r in table if r["column_name"] == c}
        assert {v: r["spelling"] for v, r in own.items()} == plain_spellings({v: r["rows"] for v, r in own.items()})
        found = {r[0]: r[1] for r in written.where(f"{c} IS NOT NULL").groupBy(c).count().collect()}
        want = collections.Counter()
        for r in own.values():
            want[r["spelling"]] += r["rows"]
        assert found == dict(want)
