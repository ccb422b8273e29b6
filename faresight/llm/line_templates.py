"""Recurring lines by template: boilerplate that many documents share.

Lines are parsed by a tree of fixed depth: the number of words, then the leading
words, then the rest with its variable fields left open.  Words with a digit are
always variable.  In a line of at least eight words one in four of the later
words may vary as well: the line has four templates, each of which leaves out
every fourth word.  A template says at least one word, so numbers alone are none.
One that occurs in enough different texts is boilerplate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.llm.joins import lookup
from faresight.llm.text_bytes import BASE, mix, slices
from faresight.session import materialize

LEADING = 2
OPEN = 4  # one of so many later words may vary
SHORT = 8  # lines of fewer words vary in words with digits only
MIN_DOCS = 3

_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_NEWLINE = np.arange(256) == 10

_LINES = T.ArrayType(T.StructType([T.StructField("line", T.IntegerType()), T.StructField("template", T.LongType())]))


@F.arrow_udf(_LINES)
def line_templates(texts: pa.Array) -> pa.Array:
    """(line number from 0, template) for every template of every line with a word."""
    lines, templates, sizes = [], [], []
    for t in slices(texts):
        doc, start, end = t.words()
        word = t.range_hashes(start, end) if len(doc) else np.zeros(0, np.uint64)
        digits = np.concatenate([[0], np.cumsum(_DIGIT[t.data])])
        fixed = digits[end] == digits[start]
        word[~fixed] = 1
        breaks = np.concatenate([[0], np.cumsum(_NEWLINE[t.data])])
        line = breaks[start]  # counted over the slice
        fresh = np.ones(len(doc), bool)
        fresh[1:] = (line[1:] != line[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(fresh)
        n = np.diff(np.append(first, len(doc)))
        place = np.arange(len(doc)) - np.repeat(first, n)
        weighed = mix(word + place.astype(np.uint64) * BASE)
        per_line = lambda values: np.add.reduceat(values, first) if len(first) else values
        total = per_line(weighed)
        says = per_line(fixed.astype(np.int64)) > 0
        keys = [np.where((n < SHORT) & says, mix(total + n.astype(np.uint64)), np.uint64(0))]
        for k in range(OPEN):
            is_open = (place >= LEADING) & (place % OPEN == k)
            rest = total - per_line(np.where(is_open, weighed, np.uint64(0)))
            says = per_line((fixed & ~is_open).astype(np.int64)) > 0
            keys.append(np.where((n >= SHORT) & says, mix(rest + n.astype(np.uint64) * BASE + np.uint64(k)), np.uint64(0)))
        keys = np.stack(keys, 1)
        row, column = np.nonzero(keys)
        lines.append((line[first] - breaks[t.offsets[doc[first]]])[row])
        templates.append(keys[row, column])
        sizes.append(np.bincount(doc[first][row], minlength=t.n))
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
    offsets = np.concatenate([[0], np.cumsum(join(sizes, np.int64))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
        [pa.array(join(lines, np.int32)), pa.array(join(templates, np.uint64).view(np.int64))], ["line", "template"]))


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Every document without the lines whose template occurs in at least ``min_docs`` different texts.

    Returns row (the document as it was), text (what is left), n_lines and
    n_dropped.  All rows stay; a text may end up empty, and a null text stays
    null with no lines.  Copies of a text count once, so they do not empty each other.
    """
    key = F.xxhash64("doc_id", "text")
    parsed = materialize(docs.select(key.alias("key"), F.xxhash64("text").alias("text"), line_templates("text").alias("lines")))
    once = parsed.select("text", F.explode(F.array_distinct("lines.template")).alias("template"))
    texts = once.groupBy("template").agg(F.count_distinct("text").alias("texts"))
    recurring = materialize(texts.where(F.col("texts") >= min_docs).select("template", F.lit(True).alias("recurs")))
    lines = parsed.select("key", F.explode("lines").alias("l")).select("key", "l.line", "l.template")
    dropped = lookup(lines, recurring, ["template"], "inner").groupBy("key").agg(F.collect_set("line").alias("dropped"))
    marked = lookup(docs.select(F.struct("*").alias("row"), key.alias("key")), materialize(dropped), ["key"])
    split = F.split("row.text", "\n", -1)
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    left = F.filter(split, lambda _, i: ~F.array_contains(gone, i))
    return marked.select("row", F.array_join(left, "\n").alias("text"), F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
                         F.size(gone).alias("n_dropped"))
