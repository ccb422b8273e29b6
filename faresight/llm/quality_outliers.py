"""Quality rules: plain per-text limits, then robust multivariate outliers.

Every text is described by a few statistics.  For each language and source the
location and scatter of the transformed statistics are estimated by the minimum
covariance determinant: from a robust start, the half of the texts closest to
the current estimate gives the next one.  A text whose Mahalanobis distance from
its group exceeds the limit is rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.llm.joins import lookup
from faresight.llm.text_bytes import repeated, slices, windows
from faresight.session import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marked")
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_NEWLINE = np.arange(256) == 10
#: First bytes of code points that are not white space.
_IN_WORD = ((np.arange(256) & 0xC0) != 0x80) & ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_END_MARK = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>!"])


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """Counts of each whole text; a null text counts as empty (all 0).

    n_words: words between white space; word_chars: their code points;
    n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines with a word that
    equal an earlier line; n_repeat_words: words in three-word windows that occur
    twice or more; n_upper: ASCII capitals; n_marked: words that end in a symbol
    or an exclamation mark.
    """
    out = np.zeros((len(COUNTS), len(texts)), np.int64)
    for t in slices(texts):
        doc, start, end = t.words()
        at = slice(t.first, t.first + t.n)
        if not len(doc):
            out[2, at] = t.per_text(_SYMBOL[t.data])
            continue
        count = lambda d, t=t: np.bincount(d, minlength=t.n)
        out[0, at] = count(doc)
        out[1, at] = t.per_text(_IN_WORD[t.data])
        out[2, at] = t.per_text(_SYMBOL[t.data])
        line, first, last = t.runs(_NEWLINE)
        worded = np.searchsorted(start, last) > np.searchsorted(start, first)
        line, first, last = line[worded], first[worded], last[worded]
        lines = t.range_hashes(first, last)
        again = repeated(line, lines)
        line, lines = line[again], lines[again]
        kinds = np.unique(np.stack([line.astype(np.uint64), lines]), axis=1)[0]
        out[3, at] = count(line) - count(kinds.astype(np.int64))  # all but the first of each
        at3, h = windows(doc, t.range_hashes(start, end), 3)
        again = at3[repeated(doc[at3], h)]
        covered = np.zeros(len(doc), bool)
        for k in range(3):
            covered[again + k] = True
        out[4, at] = count(doc[covered])
        out[5, at] = t.per_text(_UPPER[t.data])
        out[6, at] = count(doc[_END_MARK[t.data[end - 1]]])
    return pa.StructArray.from_arrays([pa.array(c) for c in out], list(COUNTS))


def base_failed(s: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too few words, or too many of them in repeated three-word windows."""
    return (s["n_words"] < min_words) | (100 * s["n_repeat_words"] > max_repeat_percent * s["n_words"])


#: Transformed statistics and the smallest spread that counts for each.  Shares
#: of a text near 0 hardly vary among clean texts, so without a floor a single odd
#: word would stand out.
FLOORS = {"length": 0.1, "symbols": 0.05, "repeats": 0.25, "capitals": 0.1, "marked": 0.1}


def features(s: Column) -> Column:
    """The transformed statistics of one text as an array, in the order of FLOORS."""
    words = F.greatest(s["n_words"], F.lit(1))
    chars = F.greatest(s["word_chars"], F.lit(1))
    return F.array(F.log(chars / words + 1), F.sqrt(s["n_symbols"] / chars), F.sqrt(s["n_repeat_words"] / words),
                   F.sqrt(s["n_upper"] / chars), F.sqrt(s["n_marked"] / words))


def _distance(x: Column, center: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance; ``precision`` is the inverse scatter, row after row."""
    p = len(FLOORS)
    d = [x[i] - center[i] for i in range(p)]
    return sum((d[i] * d[j] * precision[i * p + j] for i in range(p) for j in range(p)), F.lit(0.0))


_ESTIMATE = T.StructType([T.StructField("center", T.ArrayType(T.DoubleType())),
                          T.StructField("precision", T.ArrayType(T.DoubleType()))])


@F.pandas_udf(_ESTIMATE)
def _estimate(n: pd.Series, sums: pd.Series, squares: pd.Series) -> pd.DataFrame:
    """Center and inverse scatter from a count, sums and sums of products per group."""
    p, floors = len(FLOORS), np.diag(np.square(list(FLOORS.values())))
    centers, inverses = [], []
    for k, s, q in zip(n, sums, squares):
        center = np.asarray(s, float) / k
        scatter = np.asarray(q, float).reshape(p, p) / k - np.outer(center, center)
        centers.append(center)
        inverses.append(np.linalg.inv(scatter + floors).ravel())
    return pd.DataFrame({"center": centers, "precision": inverses})


def robust_groups(stats: DataFrame, core: float = 0.5, steps: int = 3, shared_rows: float = 50.0) -> DataFrame:
    """Minimum-covariance-determinant estimate for each (lang, source).

    ``stats`` has lang, source and the features ``x``.  Each step keeps the share
    ``core`` of every group's texts that lie closest to its current estimate and
    estimates anew from those.  So that small groups have an estimate too, each
    one also counts ``shared_rows`` texts spread like the core of its language,
    and the language as many spread like the core of all.  Nulls form groups of
    their own.  Work per step is two aggregations of one row per group; no group
    is gathered in one place.
    """
    p = len(FLOORS)
    keys = ["lang", "source"]
    middle = F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(p)])
    start = stats.groupBy("lang").agg(middle.alias("center"))
    flat = [1.0 / f ** 2 if i == j else 0.0 for i, f in enumerate(FLOORS.values()) for j in range(p)]
    estimate = materialize(stats.select(*keys).distinct().alias("k").join(
        start.alias("s"), _same(F.col("k.lang"), F.col("s.lang"))).select(
        "k.lang", "k.source", "center", F.array(*map(F.lit, flat)).alias("precision")))
    for _ in range(steps):
        placed = lookup(stats, estimate, keys).select(
            *keys, "x", _distance(F.col("x"), F.col("center"), F.col("precision")).alias("d"))
        cut = materialize(placed.groupBy(*keys).agg(F.percentile_approx("d", core, 1000).alias("cut")))
        near = lookup(placed, cut, keys).where("d <= cut")
        x = F.col("x")
        sums = near.groupBy(*keys).agg(
            F.count(F.lit(1)).cast("double").alias("n"), *[F.sum(x[i]).alias(f"s{i}") for i in range(p)],
            *[F.sum(x[i] * x[j]).alias(f"q{i}{j}") for i in range(p) for j in range(i, p)])
        names = [c for c in sums.columns if c not in keys]
        groups = materialize(sums)  # one row per group
        whole = groups.agg(*[F.sum(c).alias(c) for c in names])
        languages = _blend(groups.groupBy("lang").agg(*[F.sum(c).alias(c) for c in names]).alias("g"),
                           whole.alias("w"), F.lit(True), ["lang"], names, shared_rows)
        blended = _blend(groups.alias("g"), languages.alias("w"), _same(F.col("g.lang"), F.col("w.lang")),
                         keys, names, shared_rows)
        made = _estimate(F.col("n"), F.array(*[F.col(f"s{i}") for i in range(p)]),
                         F.array(*[F.col(f"q{min(i, j)}{max(i, j)}") for i in range(p) for j in range(p)]))
        estimate = materialize(blended.select(*keys, made.alias("e")).select(*keys, "e.center", "e.precision"))
    return estimate


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _blend(groups: DataFrame, wider: DataFrame, on: Column, keys: list[str], names: list[str], rows: float) -> DataFrame:
    """Add to each group's sums those of ``rows`` texts spread like the wider group."""
    return groups.join(wider, on).select(
        *[F.col(f"g.{k}") for k in keys],
        *[(F.col(f"g.{c}") + rows * F.col(f"w.{c}") / F.col("w.n")).alias(c) for c in names])


def judge_quality(docs: DataFrame, limit: float = 30.0) -> DataFrame:
    """Add a struct ``quality`` to every document: its counts, base_failed, distance and kept.

    ``limit`` bounds the squared Mahalanobis distance.  Documents that fail the
    base rules are not kept and do not shape the estimates.  All rows stay, with
    all their columns in the struct ``row``; null texts count as empty and fail.
    """
    described = docs.select(F.struct("*").alias("row"), text_statistics("text").alias("counts"))
    described = described.select("row", "counts", F.col("row.lang").alias("lang"), F.col("row.source").alias("source"),
                                 features(F.col("counts")).alias("x"), base_failed(F.col("counts")).alias("base_failed"))
    learned = materialize(described.where("NOT base_failed").select("lang", "source", "x"))
    estimate = robust_groups(learned)
    judged = lookup(described, estimate, ["lang", "source"])
    distance = F.when(~F.col("base_failed"), _distance(F.col("x"), F.col("center"), F.col("precision")))
    return judged.select("row", F.struct(
        "counts.*", "base_failed", distance.alias("distance"),
        (~F.col("base_failed") & (distance <= limit)).alias("kept")).alias("quality"))


def keep_quality(docs: DataFrame, limit: float = 30.0) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge_quality(docs, limit).where("quality.kept").select("row.*")
