"""Fill-in-the-middle training texts: a text cut in three, its middle moved to the end.

A text is cut between units, a unit being a word with the white space before it.
One match of repeated units keeps the end of every repetition, which gives the
number of units and both cuts.  Drawing and rearranging are built-in Spark
functions, so only the text goes to Python and only three numbers come back.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPACE = r"\x20\x09-\x0D"
UNITS = rf"([{SPACE}]*[^{SPACE}]+|[{SPACE}]+)*"

PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in ("n", "first", "second")]))
def cut_units(texts: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
    """Units of each text and the character offsets after x % (n + 1) and y % (n + 1) of them, in order."""
    import regex

    units = regex.compile(UNITS)
    rows = np.zeros((len(texts), 3), np.int64)
    for row, text, a, b in zip(rows, texts, x.to_pylist(), y.to_pylist()):
        ends = units.fullmatch(text.as_py()).ends(1)
        n = len(ends)
        ends.append(0)  # no unit: the place before the first one
        a, b = sorted((a % (n + 1), b % (n + 1)))
        row[:] = n, ends[a - 1], ends[b - 1]
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], ["n", "first", "second"])


def _draw(k: int, seed: int) -> Column:
    """The k-th of a document's seeded draws, an unsigned 32-bit number."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint")


def move_middles(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Every document with its training text: row, n, form, prefix_chars, middle_chars, output.

    ``row`` holds all columns of the document, whatever their names.  ``percent``
    of the texts are cut; of those, ``suffix_first_percent`` start with the suffix
    and the others with the prefix.  A text that is null (taken as empty), empty or
    holds one of the markers stays as it is.  The draws follow seed and doc_id
    alone, so equal ids give equal draws; a null id counts as empty text.
    """
    text = F.col("text")
    marked = reduce(lambda a, b: a | b, [F.contains(text, F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)])
    form = (F.when((text == "") | marked | (_draw(2, seed) % 100 >= percent), PLAIN)
            .when(_draw(3, seed) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    cut = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    cut = cut.select("row", "text", form.alias("form"), cut_units("text", _draw(0, seed), _draw(1, seed)).alias("cut"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.substring(text, F.lit(1), first)
    middle = F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    parts = {PREFIX_FIRST: (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle),
             SUFFIX_FIRST: (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)}
    output = F.when(F.col("form") == PLAIN, text)
    for name, order in parts.items():
        output = output.when(F.col("form") == name, F.concat(*[F.lit(p) if isinstance(p, str) else p for p in order]))
    split = F.col("form") != PLAIN
    return cut.select("row", "cut.n", "form", F.when(split, F.col("cut.first")).alias("prefix_chars"),
                      F.when(split, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"))


def restored_text(output: str | Column, form: str | Column) -> Column:
    """The original text of a training text, from the text and its form alone.

    A marker occurs only where it was put, so the parts lie between markers.
    """
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, "<[PSM]>")  # the first one is empty
    return (F.when(form == PLAIN, output)
            .when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
            .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1])))
