"""Mixing sources to target weights by repeating or thinning whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.joins import lookup
from faresight.operators.ranking import number_within
from faresight.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   max_repeats: float = 2.0) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times the words of all.  None gives more than ``max_repeats`` times
    its own words; what exceeds that goes to the others by weight, until none is
    above.  The documents are summed per source before anything is shuffled.
    """
    sizes = docs.select("source", word_count(F.col("text")).alias("size")).groupBy("source").agg(
        F.sum("size").alias("source_size"))
    ranked = number_within(sizes.withColumn("all", F.lit(0)), "all", [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("rank") % len(weights) + 1)
    sources = materialize(ranked.select("source", "source_size", weight.alias("weight"),
                                        (max_repeats * F.col("source_size")).alias("most")))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, found = -1.0, 0.0
    while found > level:  # words per unit of weight; it only rises, once for each set of full sources
        level = found
        full = F.col("most") <= level * F.col("weight")
        taken, open_weight = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        found = (total - (taken or 0.0)) / open_weight
    return sources.select("source", "source_size", F.least("most", level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """Decide how often each document is taken: columns row (the document), size, source_size, target, copies.

    With r = target / source_size, a document is taken floor(r) times, and once
    more with probability r - floor(r) by a draw from a hash of its id, size and
    the seed, so reruns agree.  Null texts have size 0.  No row is dropped here.
    """
    sized = docs.select(F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"))
    joined = lookup(sized, targets, ["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "size"), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")
    return joined.select("row", "size", "source_size", "target", copies.alias("copies"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
