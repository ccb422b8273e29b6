"""Usual spellings of carriers, cities and notes, so that one value does not become several features."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from faresight.operators import features as FT
from faresight.operators.components import components
from faresight.session import fresh_dir, materialize
from faresight.sources import tables

MIN_LETTERS = 5  # shorter forms are different words if a letter differs


@F.pandas_udf(StringType())
def plain_form(values: pd.Series) -> pd.Series:
    """The text without differences of case, outer white space and Unicode composition."""
    return values.map(lambda v: unicodedata.normalize("NFC", v).lower().strip(), na_action="ignore")


def _one_letter_links(forms: DataFrame) -> DataFrame:
    """(a, b) links that connect all forms with one letter added, dropped or replaced.

    ``forms`` has column_name, form and id.  Two forms of the same length differ in
    one letter if they are equal without it; a form with one letter more is equal to
    the other without it.  So forms meet by equal remainders, never pair by pair.
    """
    long = forms.where(F.char_length("form") >= MIN_LETTERS)
    form, n = F.col("form"), F.char_length("form")
    letters = F.filter(F.sequence(F.lit(1), n), lambda i: form.substr(i, F.lit(1)).rlike(r"^\p{L}$"))
    rest = lambda i: F.struct(i.alias("place"), F.md5(F.concat(form.substr(F.lit(1), i - 1), form.substr(i + 1, n))).alias("rest"))
    without = materialize(long.select("column_name", "id", F.explode(F.transform(letters, rest)).alias("r")).select(
        "column_name", "id", "r.*"))
    first = without.groupBy("column_name", "place", "rest").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    replaced = without.join(first, ["column_name", "place", "rest"]).select(F.col("id").alias("a"), "b")
    whole = long.select("column_name", F.col("id").alias("b"), F.md5("form").alias("rest"))
    return replaced.union(without.join(whole, ["column_name", "rest"]).select(F.col("id").alias("a"), "b"))


def usual_spellings(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """column_name, value, rows and spelling of every distinct value of some text columns.

    Values that differ in case, outer white space or one letter belong together, also
    through others; the most frequent one is the spelling of all.
    """
    counts = rows.unpivot([], list(columns), "column_name", "value").where("value IS NOT NULL").groupBy(
        "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    values = counts.withColumn("form", plain_form("value"))
    values = materialize(values.withColumn("id", F.md5(F.concat_ws("\n", "column_name", "form"))))
    groups = components(_one_letter_links(values.select("column_name", "form", "id").distinct()))
    grouped = values.join(groups, "id", "left").withColumn("root", F.coalesce("root", "id"))
    best = grouped.groupBy("root").agg(F.min(F.struct(-F.col("rows"), F.col("value"))).getField("value").alias("spelling"))
    return grouped.join(best, "root").select("column_name", "value", "rows", "spelling")


def respell(rows: DataFrame, spellings: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The rows with every value of the columns replaced by its spelling."""
    for c in columns:
        own = spellings.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("spelling").alias("_spelling"))
        rows = rows.join(own, c, "left").withColumn(c, F.col("_spelling")).drop("_spelling").select(*rows.columns)
    return rows


def raw_category_spellings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The usual spelling of every carrier, city and note of the raw quotes.

    Also writes the feature rows with these spellings to ``out``, a new folder of the
    shared folder unless given.
    """
    readable = tables.raw_quotes(spark, base).filter(FT.quarantine_reason().isNull())
    rows = FT.build_feature_table(readable)
    spellings = materialize(usual_spellings(rows, FT.RAW_CATEGORICAL))
    respell(rows, spellings, FT.RAW_CATEGORICAL).write.parquet(out or fresh_dir(spark, "respelled-features"))
    return spellings
