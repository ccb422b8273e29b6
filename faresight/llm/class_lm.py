"""A class-based bigram language model (Brown et al.) and text scores under it.

Exchange clustering gives every word a class.  A text's probability is the
product, over its words, of the step from the last word's class to this one's and
of the word within its class.  Words are runs of bytes between white space with
A to Z lower-cased; every text ends with one end token.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.session import materialize

END = b""  # no word is empty
CLASSES = 32
#: Words with clusters of their own; the others are clustered by their last three
#: bytes, which every word has, whether it was seen or not.
NAMED, ENDINGS = 16_384, 4_096
UNITS = NAMED + ENDINGS
#: Most frequent words whose counts every task holds; the counts of the others are joined.
HELD = 400_000
ROUNDS = 6


def tokens(text: bytes) -> list[bytes]:
    """Words of a text, then the end token."""
    return [*text.lower().split(), END]


def _texts(column: pa.Array) -> Iterator[bytes]:
    for t in column.cast(pa.binary()):
        yield t.as_py() or b""


def count_words(texts: DataFrame) -> DataFrame:
    """Count of every token (word, c) of the column ``text``, summed in each task first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def out() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "c"])
            seen.clear()
            return batch

        for batch in batches:
            for text in _texts(batch.column(0)):
                seen.update(tokens(text))
                if len(seen) > 1_000_000:
                    yield out()
        yield out()

    return texts.select("text").mapInArrow(counted, "word binary, c bigint").groupBy("word").agg(F.sum("c").alias("c"))


class Lexicon:
    """The most frequent words with their counts, and the clustering unit of any word."""

    def __init__(self, words: list[bytes], counts: np.ndarray):
        order = np.lexsort((np.array(words, object), -counts)) if len(words) else []
        self.index = {words[i]: k for k, i in enumerate(order)}
        self.log_counts = np.log10(counts[order] + 1.0) if len(words) else np.zeros(0)

    def units(self, words: list[bytes], index: np.ndarray) -> np.ndarray:
        """Unit of each word, given its place in ``index`` or -1."""
        units = index.copy()
        for i in np.flatnonzero((index < 0) | (index >= NAMED)).tolist():
            units[i] = NAMED + zlib.crc32(words[i][-3:]) % ENDINGS
        return units.astype(np.uint16)


_ENCODED = T.StructType([
    T.StructField("units", T.BinaryType()), T.StructField("n_tokens", T.LongType()), T.StructField("n_held", T.LongType()),
    T.StructField("log_counts", T.DoubleType()), T.StructField("others", T.ArrayType(T.BinaryType()))])


def _encoder(lexicon):
    """A column function: units of a text, what is known of its counts, and its words outside the lexicon."""

    @F.arrow_udf(_ENCODED)
    def encode(texts: pa.Array) -> pa.Array:
        held: Lexicon = lexicon.value
        get, rows = held.index.get, []
        for text in _texts(texts):
            words = tokens(text)
            index = np.fromiter(map(get, words, repeat(-1)), np.int32, len(words))
            known = index[index >= 0]
            rows.append((held.units(words, index).tobytes(), len(words), len(known), float(held.log_counts[known].sum()),
                         [words[i] for i in np.flatnonzero(index < 0).tolist()]))
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary())]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _ENCODED.names)

    return encode


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Units of all texts in a row and where each text starts."""
    parts = [np.frombuffer(x.as_buffer(), np.uint16) for x in column]
    return np.concatenate([np.zeros(0, np.uint16), *parts]), np.cumsum([0, *map(len, parts)])


def neighbour_counts(encoded: DataFrame, classes: np.ndarray) -> np.ndarray:
    """For each unit, how often each class stands before it and after it: UNITS x 2 x CLASSES.

    A text's first word follows the end token.  Every task adds up its texts in
    one table of that fixed size and passes on the cells that are not 0.
    """
    end = classes[0]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(UNITS * 2 * CLASSES, np.int64)
        for batch in batches:
            unit, starts = _joined(batch.column(0))
            if not len(unit):
                continue
            group = classes[unit].astype(np.int64)
            before = np.concatenate([[end], group[:-1]])
            before[starts[:-1]] = end
            cell = unit.astype(np.int64) * (2 * CLASSES)
            after = np.ones(len(unit), bool)
            after[starts[1:] - 1] = False  # nothing follows the end token
            keys = np.concatenate([cell + before, cell[after] + CLASSES + group[1:][after[:-1]]])
            table += np.bincount(keys, minlength=len(table))
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(table[cells])], ["cell", "n"])

    sums = encoded.select("units").mapInArrow(counted, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    found = sums.toArrow()  # at most UNITS * 2 * CLASSES rows, whatever the corpus
    table = np.zeros(UNITS * 2 * CLASSES)
    table[found["cell"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(UNITS, 2, CLASSES)


def exchange_classes(encoded: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Class of every unit.

    At first each of the most frequent words has its own class and the others
    share one.  In every round each word moves to the class whose neighbours
    resemble its own most, by mutual information; every second round moves the
    odd units, the others the even ones, so that two words don't chase each other.
    """
    classes = np.minimum(np.arange(UNITS), CLASSES - 1)
    for k in range(rounds):
        table = neighbour_counts(encoded, classes)
        steps = np.zeros((CLASSES, CLASSES))
        np.add.at(steps.T, classes, table[:, 0])  # from class x to this unit's class
        share = np.log((steps + 0.1) / (steps.sum(1, keepdims=True) + 1) / (steps.sum(0, keepdims=True) + 1))
        gain = table[:, 0] @ share + table[:, 1] @ share.T
        seen = table[:, 0].sum(1) > 0
        moving = seen & ((np.arange(UNITS) % 2 == k % 2) | (k == 0)) & (np.arange(UNITS) > 0)
        classes = np.where(moving, gain.argmax(1), classes)
    return classes


@dataclass
class ClassModel:
    """Logarithms (base 10) of class steps and of the smoothed sizes of the classes."""

    classes: np.ndarray
    steps: np.ndarray
    sizes: np.ndarray

    def score(self, units: pa.Array) -> np.ndarray:
        """Class part of each text's score: its steps less the sizes of its words' classes."""
        unit, starts = _joined(units)
        if not len(unit):
            return np.zeros(len(units))
        group = self.classes[unit]
        before = np.concatenate([[self.classes[0]], group[:-1]])
        before[starts[:-1]] = self.classes[0]
        return np.add.reduceat(self.steps[before, group] - self.sizes[group], starts[:-1])


def _fit(encoded: DataFrame, vocabulary: DataFrame, lexicon) -> ClassModel:
    classes = exchange_classes(encoded)
    table = neighbour_counts(encoded, classes)
    steps = np.zeros((CLASSES, CLASSES))
    np.add.at(steps.T, classes, table[:, 0])
    totals = steps.sum(0)  # tokens of each class
    back = (totals + 1) / (totals.sum() + CLASSES)
    smooth = (steps + 10 * back) / (steps.sum(1, keepdims=True) + 10)

    @F.arrow_udf(T.IntegerType())
    def word_class(words: pa.Array) -> pa.Array:
        held, words = lexicon.value, words.to_pylist()
        index = np.fromiter((held.index.get(w, -1) for w in words), np.int32, len(words))
        return pa.array(classes[held.units(words, index)].astype(np.int32))

    kinds = np.zeros(CLASSES)
    for r in vocabulary.select(word_class("word").alias("class")).groupBy("class").count().collect():
        kinds[r[0]] = r[1]
    return ClassModel(classes, np.log10(smooth), np.log10(totals + kinds + 1))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every document; ``docs`` has doc_id, text and the boolean held_out.

    The model learns from all whole texts that are not held out.  Returns doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (word counts alone, add-one) and score (the class model), both
    log10 probabilities of the text.  A word's probability in its class is also
    add-one, and each class keeps one share for words never seen.  Null texts
    count as empty and hold the end token; without training texts all words are
    unseen.  Repeated rows are scored each.
    """
    vocabulary = materialize(count_words(docs.where("NOT held_out")))
    train_tokens, distinct = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    ranks = sorted(vocabulary.groupBy("c").count().collect(), reverse=True)
    least, held = 1 << 62, 0
    for c, n in ranks:
        held += n
        if held > HELD:
            break
        least = c
    top = vocabulary.where(F.col("c") >= least).toArrow()  # at most HELD rows
    words = top["word"].to_pylist()
    lexicon = docs.sparkSession.sparkContext.broadcast(Lexicon(words, top["c"].to_numpy()))

    encoded = materialize(docs.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"),
                                      _encoder(lexicon)("text").alias("e")).select("doc_id", "held_out", "row", "e.*"))
    model = _fit(encoded.where("NOT held_out"), vocabulary, lexicon)

    others = encoded.select("row", F.explode("others").alias("word")).join(
        vocabulary.where(F.col("c") < least), "word").groupBy("row").agg(
        F.sum(F.log10(F.col("c") + 1)).alias("more"), F.count(F.lit(1)).alias("n_more"))

    @F.arrow_udf(T.DoubleType())
    def class_score(units: pa.Array) -> pa.Array:
        return pa.array(model.score(units))

    scored = encoded.select("doc_id", "held_out", "row", "n_tokens", "n_held", "log_counts", class_score("units").alias("class_score"))
    counts = F.col("log_counts") + F.coalesce("more", F.lit(0.0))
    base = counts - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_held") + F.coalesce("n_more", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"),
        (counts + F.col("class_score")).alias("score"))
