"""Near-duplicate documents by Order MinHash and banded alignment.

A text is the sequence of its five-word shingles, letters lower-cased and
punctuation left out.  For each of several hash functions the sketch keeps the
texts' few smallest shingles, told apart by how often they occurred before, in
the order of the text; so it is sensitive to order and edits, not only to the set
of shingles.  Texts with an equal sketch are aligned, and linked if the aligned
shingles are at least 0.8 of all.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.llm.joins import lookup
from faresight.llm.text_bytes import BASE, mix, plain_words, repeated, slices, windows
from faresight.operators.components import components
from faresight.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
#: Two texts at the threshold share a table's two smallest shingles with
#: probability 0.64, so 12 tables miss such a pair five times in a million.  The
#: longer sketches part texts that only have a passage in common.
TABLES = 12
KEPT = (2, 4)
BLOCK = 256  # texts of a bucket that one task compares with each other
SLOTS = 1 << 16  # counters for the frequency of shingles

_RANDOM = np.random.default_rng(11)
_XOR = _RANDOM.integers(0, 1 << 63, TABLES, dtype=np.uint64)
_ODD = _RANDOM.integers(0, 1 << 63, TABLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _labelled(doc: np.ndarray, shingle: np.ndarray) -> np.ndarray:
    """Shingle hashes that also depend on how often the shingle occurred before in its text."""
    again = np.flatnonzero(repeated(doc, shingle))
    if not len(again):
        return shingle
    order = again[np.lexsort((shingle[again], doc[again]))]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (shingle[order][1:] != shingle[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    at = np.arange(len(order))
    out = shingle.copy()
    out[order] = mix(shingle[order] + (at - np.maximum.accumulate(np.where(fresh, at, 0))).astype(np.uint64) * BASE)
    return out


def order_sketch(shingles: np.ndarray) -> np.ndarray:
    """One hash per table and length in KEPT of the smallest labelled shingles in text order."""
    most = min(KEPT[-1], len(shingles))
    ranks = (shingles ^ _XOR[:, None]) * _ODD[:, None]
    if len(shingles) > most:
        small = np.argpartition(ranks, most - 1, axis=1)[:, :most]
    else:
        small = np.tile(np.arange(most), (TABLES, 1))
    small = np.take_along_axis(small, np.argsort(np.take_along_axis(ranks, small, 1), 1), 1)
    keys = []
    for kept in KEPT:
        chosen = shingles[np.sort(small[:, :kept], 1)]
        key = _XOR + np.uint64(kept)
        for i in range(chosen.shape[1]):
            key = mix(key * BASE + chosen[:, i])
        keys.append(key)
    return np.concatenate(keys)


_SKETCH = T.StructType([T.StructField("text_id", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType()))])


@F.arrow_udf(_SKETCH)
def sketch(texts: pa.Array) -> pa.Array:
    """text_id, equal for texts with the same words, and the sketch keys.

    Texts without a word are equal only if all their characters are; a null text
    counts as empty.  Texts of fewer than five words have no keys and so only
    exact copies.
    """
    ids, keys, sizes = [], [], []
    for t in slices(texts):
        doc, word = plain_words(t)
        ends = np.searchsorted(doc, np.arange(t.n + 1))
        raw = t.range_hashes(t.offsets[:-1], t.offsets[1:])
        place = np.arange(len(word)).astype(np.uint64)
        within = place - ends[doc].astype(np.uint64) if len(doc) else place
        # Two sums of word hashes weighted by position stand for the sequence.
        first = np.concatenate([[np.uint64(0)], np.cumsum(mix(word + within * BASE), dtype=np.uint64)])
        second = np.concatenate([[np.uint64(0)], np.cumsum(mix((word ^ BASE) * np.uint64(3) + within), dtype=np.uint64)])
        both = np.stack([first[ends[1:]] - first[ends[:-1]], second[ends[1:]] - second[ends[:-1]]], 1)
        empty = ends[1:] == ends[:-1]
        both[empty] = np.stack([raw[empty], np.zeros(empty.sum(), np.uint64)], 1)
        ids += [row.tobytes() for row in both]
        at, shingle = windows(doc, word, SHINGLE)
        shingle = _labelled(doc[at], shingle)
        cuts = np.searchsorted(doc[at], np.arange(t.n + 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            found = order_sketch(shingle[a:b]) if b > a else shingle[:0]
            keys.append(found)
            sizes.append(len(found))
    flat = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                                      ["text_id", "keys"])


def _longest_common(a: list[int], b: list[int], band: int) -> int:
    """Length of the longest common subsequence of matches at most ``band`` places apart.

    One row of the alignment is one whole number whose bits are the columns, so a
    row costs a few operations on len(b) / 64 machine words.
    """
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    full, near = (1 << len(b)) - 1, (1 << (2 * band + 1)) - 1
    row = full
    for i, x in enumerate(a):
        match = places.get(x)
        if match:
            match &= near << i - band if i >= band else near >> band - i
            taken = row & match
            row = (row + taken | row & ~match) & full
    return len(b) - row.bit_count()


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned shingles over all shingles of two texts; 0 as soon as ``least`` is out of reach.

    Texts that similar have at most (1 - least) / (1 + least) of their shingles
    unaligned, so the band of that width leaves no match out.
    """
    n = len(a) + len(b)
    if not len(a) or not len(b) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[len(a) - short + head:][::-1] != b[len(b) - short + head:][::-1])
    tail = int(differ[0]) if len(differ) else short - head
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    same = head + tail
    if len(a) and len(b):
        shared = np.isin(a, b).sum()
        if same + shared < least * (n - same - shared):
            return 0.0
        same += _longest_common(a.tolist(), b.tolist(), int(n * (1 - least) / (1 + least)) + 1)
    similarity = same / (n - same)
    return similarity if similarity >= least else 0.0


@F.arrow_udf(T.StructType([T.StructField("text_id", T.BinaryType()), T.StructField("shingles", T.BinaryType())]))
def shingle_rows(texts: pa.Array) -> pa.Array:
    """text_id and the text's shingles as 32-bit hashes, for the alignment."""
    rows = []
    for t in slices(texts):
        doc, word = plain_words(t)
        at, shingle = windows(doc, word, SHINGLE)
        cuts = np.searchsorted(doc[at], np.arange(t.n + 1))
        short = (shingle >> np.uint64(32)).astype(np.uint32)
        rows += [short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.StructArray.from_arrays([sketch.func(texts).field("text_id"), pa.array(rows, pa.binary())], ["text_id", "shingles"])


@F.arrow_udf(T.BooleanType())
def similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two texts, given by their shingles, are near copies."""
    rows = lambda c: (np.frombuffer(x.as_buffer(), np.uint32) for x in c)
    return pa.array([aligned_similarity(x, y) > 0 for x, y in zip(rows(a), rows(b))], pa.bool_())


def block_links(table: pa.Table) -> pa.Table:
    """Links (a, b) that join the components of one block of texts, or of two blocks with each other.

    Has the columns text_id, root, shingles, block and the group's ``first`` and
    ``second`` block.  A pair is left out only if its texts are in one component
    by then or share too few shingles to be similar.
    """
    texts = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["shingles"].combine_chunks()]
    names = table["text_id"].to_pylist()
    numbers: dict[bytes, int] = {}
    root = np.array([numbers.setdefault(r, len(numbers)) for r in table["root"].to_pylist()])
    block = table["block"].to_numpy()
    two = table["first"][0].as_py() != table["second"][0].as_py()
    sizes = np.array([len(x) for x in texts])
    starts = np.cumsum(sizes) - sizes
    kinds, shingle = np.unique(np.concatenate(texts), return_inverse=True)
    mark, later, links = np.zeros(len(kinds), bool), np.arange(len(texts)), []
    for i, text in enumerate(texts):
        left = (later > i) & (root != root[i])
        if two:
            left &= block != block[i]
        if not left.any():
            continue
        own = shingle[starts[i]:starts[i] + sizes[i]]
        mark[own] = True
        shared = np.minimum(np.add.reduceat(mark[shingle], starts, dtype=np.int64), sizes[i])
        mark[own] = False
        for j in np.flatnonzero(left & (shared >= SIMILARITY * (sizes + sizes[i] - shared))):
            if root[j] != root[i] and aligned_similarity(text, texts[j]) > 0:
                links.append((names[i], names[j]))
                root[root == root[j]] = root[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def links_between_components(buckets: DataFrame, roots: DataFrame, bodies: DataFrame, turn: int) -> DataFrame | None:
    """Links between texts of a bucket that are not yet in one component; None if there are no such texts.

    ``buckets`` has key and text_id.  A bucket of up to BLOCK texts is compared as a
    whole, in turn 0.  A larger one is dealt out to blocks of about BLOCK texts,
    anew in each turn, so a turn's cost is in proportion to the texts.
    """
    placed = materialize(buckets.join(roots.withColumnRenamed("id", "text_id"), "text_id", "left").select(
        "key", "text_id", F.coalesce("root", "text_id").alias("root")))
    apart = placed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("text_id").cast("decimal(38,0)")).alias("ids"),
                                      F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    # Buckets of the same texts need only one comparison.
    apart = materialize(apart.where(F.col("n") > (BLOCK if turn else 0)).groupBy("n", "ids").agg(F.min("key").alias("key")))
    if apart.isEmpty():
        return None
    block = F.pmod(F.xxhash64("text_id", "key", F.lit(turn)), F.ceil(F.col("n") / BLOCK))
    dealt = placed.join(apart, "key").select("key", "text_id", "root", block.alias("block"))
    dealt = dealt.join(bodies, "text_id").select("key", "text_id", "root", "shingles", "block", F.col("block").alias("first"),
                                                 F.col("block").alias("second"))
    return materialize(dealt.groupBy("key", "block").applyInArrow(block_links, "a binary, b binary"))


def _elements(shingles: np.ndarray) -> np.ndarray:
    """A text's shingles as a set: repeats are told apart by how often the shingle occurred before."""
    return _labelled(np.zeros(len(shingles), np.int64), mix(shingles.astype(np.uint64) + BASE))


def _frequencies(bodies: DataFrame) -> np.ndarray:
    """How many shingles fall into each of SLOTS hash slots; common shingles lie in full ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, (_elements(np.frombuffer(text.as_buffer(), np.uint32)) % SLOTS).astype(np.int64), 1)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "n"])

    found = bodies.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(SLOTS, np.int64)
    total[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total


def rarest(shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """The rarest shingles of a text, so many that any two similar texts have one of them in common.

    Similar texts share at least SIMILARITY of the shingles of either.  If all texts
    rank shingles alike, the lowest-ranked shared one is among the first
    n - SIMILARITY * n + 1 of both.
    """
    own = _elements(shingles)
    order = np.lexsort((own, frequencies[(own % SLOTS).astype(np.int64)]))
    return own[order[:len(own) - int(np.ceil(SIMILARITY * len(own) - 1e-6)) + 1]]


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of 256 hash slots whether an odd number of the text's shingles falls into it, as four 64-bit values.

    A shingle that only one of two texts has changes one bit, so texts differ in at
    least as many shingles as they differ in bits.
    """
    odd = np.bincount((_elements(shingles) >> np.uint64(56)).astype(np.int64), minlength=256) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def pairs_still_apart(buckets: DataFrame, roots: DataFrame, bodies: DataFrame) -> DataFrame:
    """All pairs (a, b) that may be similar among texts that share a bucket but no component.

    No bucket is too large for this: its texts are not paired with each other but
    with those that have one of their rarest shingles, which no two similar texts lack.
    """
    roots = roots.withColumnRenamed("id", "text_id")
    placed = buckets.join(roots, "text_id", "left").select("key", "text_id", F.coalesce("root", "text_id").alias("root"))
    apart = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("key")
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def odd(column: pa.Array) -> pa.Array:
        return pa.array([parities(np.frombuffer(x.as_buffer(), np.uint32)) for x in column], pa.list_(pa.int64()))

    texts = placed.join(apart, "key").select("text_id", "root").distinct()
    texts = materialize(texts.join(bodies, "text_id").withColumn("odd", odd("shingles")))
    frequencies = _frequencies(texts)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def rare(column: pa.Array) -> pa.Array:
        return pa.array([rarest(np.frombuffer(x.as_buffer(), np.uint32), frequencies).view(np.int64) for x in column],
                        pa.list_(pa.int64()))

    held = materialize(texts.select("text_id", "root", (F.octet_length("shingles") / 4).alias("size"), "odd",
                                    F.explode(rare("shingles")).alias("rare")))
    groups = held.groupBy("rare").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    parts = F.ceil(F.col("n") / BLOCK)  # of a group, so that no task pairs a large one alone
    held = held.join(groups.where("low <> high").select("rare", parts.alias("parts")), "rare")
    left = held.select("rare", F.pmod(F.xxhash64("text_id"), "parts").alias("part"), F.col("text_id").alias("a"),
                       F.col("root").alias("root_a"), F.col("size").alias("size_a"), F.col("odd").alias("odd_a"))
    right = held.select("rare", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                        F.col("text_id").alias("b"), "root", "size", "odd")
    differ = sum(F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("odd_a")[i])) for i in range(4))
    most = (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("size") + F.col("size_a")) + 1e-6
    near = (F.least("size", "size_a") >= (SIMILARITY - 1e-6) * F.greatest("size", "size_a")) & (differ <= most)
    return materialize(left.join(right, ["rare", "part"]).where((F.col("a") < F.col("b")) & (F.col("root") != F.col("root_a")) & near)
                       .select("a", "b").distinct())


def similar_pairs(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose texts are near copies."""
    sides = pairs.join(bodies.select(F.col("text_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        bodies.select(F.col("text_id").alias("b"), F.col("shingles").alias("y")), "b")
    return materialize(sides.where(similar("x", "y")).select("a", "b"))


def _row_key():
    return F.xxhash64("doc_id", "text")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every document: doc_id, row_key, root, class_id and class_size.

    Documents of one class are exact copies or linked by near copies.  class_id
    is the smallest doc_id of the class (null only if all are null).  Copies are
    first reduced to one text each.  A text is then aligned with three texts of each
    of its sketch buckets: the first, the last and the one that shares most sketches
    with others, which is the base of separately edited copies.  Texts that are
    still apart though they share a longer sketch are compared with each other in
    blocks; buckets of more than BLOCK texts are dealt out again for as long as that
    finds a link.  This joins most copies at little cost.  Whatever texts of a bucket
    are apart even then are paired by their rarest shingles, which leaves no similar
    pair of any bucket out, however large it is.
    """
    sketched = materialize(docs.select("doc_id", _row_key().alias("row_key"), sketch("text").alias("s")).select(
        "doc_id", "row_key", "s.text_id", "s.keys"))
    texts = materialize(sketched.groupBy("text_id").agg(F.min("row_key").alias("row_key"), F.first("keys").alias("keys")))
    # The second half of a text's keys are those of its longer sketches.
    keys = texts.select("text_id", F.size("keys").alias("of"), F.posexplode("keys").alias("at", "key")).select(
        "text_id", "key", (F.col("at") >= F.col("of") / 2).alias("long"))
    shared = keys.join(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key")
    degrees = shared.groupBy("text_id").agg(F.sum("n").alias("degree"))
    keys = materialize(shared.join(degrees, "text_id"))
    ends = keys.groupBy("key").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high"),
                                   F.max(F.struct("degree", "text_id"))["text_id"].alias("hub"))
    pairs = keys.join(ends, "key").select("text_id", F.explode(F.array("low", "high", "hub")).alias("other")).where(
        "text_id <> other").select(F.least("text_id", "other").alias("a"), F.greatest("text_id", "other").alias("b"))
    pairs = materialize(pairs.distinct())
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct().join(
        texts.select("text_id", "row_key"), "text_id").select("row_key", F.lit(True).alias("wanted"))
    bodies = lookup(docs.select("text", _row_key().alias("row_key")), materialize(wanted), ["row_key"], "inner")
    bodies = materialize(bodies.select(shingle_rows("text").alias("s")).select("s.*").dropDuplicates(["text_id"]))
    links = similar_pairs(pairs, bodies)
    roots = components(links)
    # With up to three texts, the two ends leave no pair out.
    crowded = keys.where("n > 3 AND long").select("key", "text_id")
    for turn in itertools.count():
        more = links_between_components(crowded, roots, bodies, turn)
        if more is None or more.isEmpty():
            break
        links = links.union(more)
        roots = components(links)
    rest = similar_pairs(pairs_still_apart(keys.where("n > 3").select("key", "text_id"), roots, bodies), bodies)
    if not rest.isEmpty():
        roots = components(links.union(rest))
    roots = roots.withColumnRenamed("id", "text_id")
    members = sketched.select("doc_id", "row_key", "text_id").join(roots, "text_id", "left").select(
        "doc_id", "row_key", F.coalesce("root", "text_id").alias("root"))
    classes = members.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return members.join(classes, "root")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with its own columns."""
    rows = materialize(duplicate_classes(docs).groupBy("root", "doc_id", "row_key").agg(F.count(F.lit(1)).alias("times")))
    kept = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "times")).alias("k"))
    kept = materialize(kept.select("k.row_key", "k.times"))
    gone = materialize(rows.select("row_key").distinct().join(kept, "row_key", "left_anti").withColumn("gone", F.lit(True)))
    marked = docs.select(F.struct("*").alias("row"), _row_key().alias("row_key"))
    left = lookup(marked, gone, ["row_key"]).where("gone IS NULL").select("row", "row_key")
    again = materialize(kept.where("times > 1"))  # the same row given more than once
    split = lookup(left, again, ["row_key"])
    return split.where("times IS NULL").select("row.*").union(
        split.where("times > 1").dropDuplicates(["row_key"]).select("row.*"))
