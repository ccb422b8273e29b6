"""Benchmark passages in training texts: n-gram seeds, then local alignment.

Words count without case and punctuation.  Seeds are runs of three words of a test
item.  A seed that few texts hold proposes an alignment alone.  Common seeds, which
may be all that is left of an item that was copied often, propose one only where as
many of them lie on nearby diagonals as a copy must keep: a changed word breaks
three seeds at most.  Smith-Waterman alignment then scores the place, so copies with
changed, missing or added words score nearly as high as exact ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.llm.text_bytes import plain_words, slices, windows

SEED = 3
RARE_SHARE = 1e-4  # of all texts: seeds in no more texts than this are rare
BLOCK_ITEMS = 20_000
SCORE = 0.5
WORDS = 8  # least alignment score in words; shorter items must be there whole


class Items:
    """A block of test items: their words and the item and place of every seed."""

    def __init__(self, ids: list, texts: list[str], least: float):
        self.ids, self.words = ids, [np.zeros(0, np.uint64)] * len(ids)
        seeds = []
        for t in slices(pa.array(texts, pa.string())):
            doc, word = plain_words(t)
            cuts = np.searchsorted(doc, np.arange(t.n + 1))
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]), t.first):
                self.words[i] = word[a:b]
            at, seed = windows(doc, word, SEED)
            seeds.append((seed, doc[at] + t.first, at - cuts[doc[at]]))
        seed, item, place = (np.concatenate(c) for c in zip(*seeds)) if seeds else [np.zeros(0, np.int64)] * 3
        seed = seed.astype(np.uint64)
        order = np.argsort(seed, kind="stable")
        self.seed, self.item, self.place = seed[order], item[order], place[order]
        self.rare = np.ones(len(order), bool)
        self.size = np.array([len(w) for w in self.words], np.int64)
        self.score = np.maximum(np.ceil(least * self.size), np.minimum(self.size, WORDS)).astype(np.int64)
        self.kept = np.maximum(self.size - SEED + 1 - SEED * ((self.size - self.score) // 2), 1)  # seeds of a copy
        self.short = {}
        for i in np.flatnonzero((self.size > 0) & (self.size < SEED)):
            self.short.setdefault(self.words[i].tobytes(), []).append(i)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.seed >> np.uint64(44)).astype(np.int64)] = True

    def known(self, seeds: np.ndarray) -> np.ndarray:
        """Which hashes are seeds of an item."""
        found = self.maybe[(seeds >> np.uint64(44)).astype(np.int64)]
        near = np.flatnonzero(found)
        if len(near):
            place = np.minimum(np.searchsorted(self.seed, seeds[near]), len(self.seed) - 1)
            found[near] = self.seed[place] == seeds[near]
        return found

    def hits(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index into ``seeds``, index of the item seed) of all equal pairs."""
        near = np.flatnonzero(self.maybe[(seeds >> np.uint64(44)).astype(np.int64)])
        first = np.searchsorted(self.seed, seeds[near], "left")
        n = np.searchsorted(self.seed, seeds[near], "right") - first
        at = np.repeat(near, n)
        return at, np.repeat(first, n) + np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best local alignment score (match 1, else -1) and the text word after its end."""
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    steps = np.arange(len(text) + 1)
    for word in item:
        now = np.maximum(row - 1, 0)
        now[1:] = np.maximum(now[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(now + steps) - steps  # gaps in the item
        k = int(row.argmax())
        if row[k] > best:
            best, end = int(row[k]), k
    return best, end


def _places(items: Items, doc: np.ndarray, at: np.ndarray, which: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, start, end) of the word ranges worth aligning, given the texts and places of all seed hits.

    Diagonals are taken in bands of half an item's length, each together with the
    next one, so that a copy with added or missing words lies in one range.
    """
    item, place = items.item[which], items.place[which]
    width = np.maximum(items.size[item] // 2, 1)
    band = (at - place) // width
    doc, item, place, rare = (np.tile(c, 2) for c in (doc, item, place, items.rare[which]))
    band = np.concatenate([band, band - 1])
    order = np.lexsort((place, band, item, doc))
    if not len(order):
        return
    doc, item, place, band, rare = (c[order] for c in (doc, item, place, band, rare))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (band[1:] != band[:-1])
    other = fresh.copy()
    other[1:] |= place[1:] != place[:-1]
    first = np.flatnonzero(fresh)
    seeds = np.add.reduceat(other.astype(np.int64), first)
    wanted = (seeds >= items.kept[item[first]]) | np.logical_or.reduceat(rare, first)
    for k in first[wanted]:
        size = int(items.size[item[k]])
        start = int(band[k]) * max(size // 2, 1)
        yield int(doc[k]), int(item[k]), start - size // 4, start + 2 * size + size // 4


def _blocks(benchmark: DataFrame, least: float) -> Iterator[Items]:
    """The test items in blocks of bounded size, whatever the number of items."""
    ids, texts = [], []
    for r in benchmark.select("item_id", F.coalesce("text", F.lit(""))).toLocalIterator():
        ids.append(r[0])
        texts.append(r[1])
        if len(ids) == BLOCK_ITEMS:
            yield Items(ids, texts, least)
            ids, texts = [], []
    if ids:
        yield Items(ids, texts, least)


LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("score", T.DoubleType()),
                                  T.StructField("end_word", T.LongType())]))


def _mark_common(docs: DataFrame, items: Items) -> None:
    """Find out which seeds of the items stand in too many texts to count alone.

    The driver gets common seeds of this block of items only.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in slices(batch.column(0)):
                doc, word = plain_words(t)
                at, seed = windows(doc, word, SEED)
                hit = np.flatnonzero(items.known(seed))
                seed, doc = seed[hit], doc[at[hit]]
                order = np.lexsort((doc, seed))
                seed, doc = seed[order], doc[order]
                once = np.ones(len(seed), bool)
                once[1:] = (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1])
                names, n = np.unique(seed[once], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n.astype(np.int64))], ["seed", "texts"])

    counts = docs.select("text").mapInArrow(seeds, "seed long, texts long").groupBy("seed").agg(F.sum("texts").alias("texts"))
    common = counts.where(F.col("texts") > max(1.0, RARE_SHARE * docs.count())).select("seed").toPandas()["seed"]
    items.rare = ~np.isin(items.seed, common.to_numpy(np.int64).view(np.uint64))


def _leaks(items: Items):
    """A column function that finds the items of one block in texts."""

    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        out = [[] for _ in range(len(texts))]
        for t in slices(texts):
            doc, word = plain_words(t)
            cuts = np.searchsorted(doc, np.arange(t.n + 1))
            at, seed = windows(doc, word, SEED)
            hit, which = items.hits(seed)
            hit = at[hit]
            best = {}
            for d, i, start, end in _places(items, doc[hit], hit - cuts[doc[hit]], which):
                start = max(start, 0)
                text = word[cuts[d] + start:min(cuts[d] + end, cuts[d + 1])]
                if np.isin(items.words[i], text).sum() >= items.score[i]:
                    score, last = align(items.words[i], text)
                    if score >= items.score[i]:
                        best[d, i] = max(best.get((d, i), (0, 0)), (score, start + last))
            for d in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(cuts) < SEED)) if items.short else ():
                text = word[cuts[d]:cuts[d + 1]]
                best.update({(d, i): (len(text), len(text)) for i in items.short.get(text.tobytes(), ())})
            for (d, i), (score, last) in best.items():
                out[t.first + d].append({"item_id": items.ids[i], "score": score / int(items.size[i]), "end_word": last})
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("end_word", pa.int64())])))

    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = SCORE) -> DataFrame:
    """Add ``leaks`` to every document: item_id, score and end_word of each test item found in it.

    ``score`` is the alignment score over the item's words, at least ``least``;
    1 is an exact copy.  An alignment counts from a score of WORDS words on; of a
    shorter item every word must be there, and items of one or two words are found
    only in texts that say nothing else.  The result has the columns row (the
    document) and leaks.  Items go through in blocks of BLOCK_ITEMS, each against
    all texts.  Null and empty texts hold no item; repeated items and documents
    each count.
    """
    found = F.array().cast(LEAKS)
    for items in _blocks(benchmark, least):
        _mark_common(docs, items)
        found = F.concat(found, _leaks(items)("text"))
    return docs.select(F.struct("*").alias("row"), found.alias("leaks"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, with their own columns."""
    return find_leaks(docs, benchmark).where(F.size("leaks") == 0).select("row.*")
