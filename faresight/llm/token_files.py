"""Token ids of a corpus in Parquet, laid out for selective reads.

One row is one document: ``part``, ``doc_id``, ``offset`` (ids of the same part
before it), ``n_tokens`` and the list column ``tokens``.  Files follow document
order.  Ids are dictionary-encoded, lengths and offsets delta-encoded (version 2
pages), row groups and pages have a set size, and every page has its minimum and
maximum in the page index.  So a reader that wants some documents, or only
lengths, fetches those pages alone.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CACHE_ENTRIES = 600_000
BLOCK_BYTES = 4 << 20
MARKS = ".,!?;:*%&$#|()"
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PART_BYTES = 64 << 20

FILE_SCHEMA = "part int, doc_id bigint, offset bigint, n_tokens bigint, tokens array<int>"


class WordEncoder:
    """Ids of whole texts by a vocabulary that drops white space and encodes words apart.

    Arrow finds the different words of a block of texts.  Each word, without a
    single mark after it, is encoded once and kept, up to ``CACHE_ENTRIES`` words.
    """

    def __init__(self, vocabulary: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.kept: dict[str, bytes] = {}
        pieces = ["it's", "a", "test", ",", "of", "<b>", "2", "words", "."]
        self.by_word = self._ids(["it's a test,  OF\n<b>2 words."])[0] == b"".join(self._ids(pieces))
        ends = [i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]
        self.last = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.last[ends] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words.

        A run of letters is one unit to the vocabulary, so many of them are encoded
        as one text, in which the last token of each shows where it ends.  Other
        words are encoded one by one.
        """
        runs, rest = [], []
        for w in words:
            letters = w if w.isascii() else unicodedata.normalize("NFC", w).lower()
            (runs if letters.isalpha() else rest).append(w)
        for i in range(0, len(runs), 10_000):
            block = runs[i:i + 10_000]
            ids = np.frombuffer(self._ids([" ".join(block)])[0], np.uint32)
            cuts = np.flatnonzero(self.last[ids]) + 1
            if len(cuts) == len(block):
                data, cuts = ids.tobytes(), (4 * cuts).tolist()
                self.kept.update(zip(block, map(data.__getitem__, map(slice, [0, *cuts], cuts))))
            else:
                rest += block
        self.kept.update(zip(rest, self._ids(rest)))

    def _lookup(self, words: pa.Array) -> pa.Array:
        """The ids of each word, as bytes."""
        found = words.dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.kept) > CACHE_ENTRIES:
            self.kept = {}
        fresh = [w for w in words if w not in self.kept]
        if fresh:
            self._learn(fresh)
        return pa.array(list(map(self.kept.__getitem__, words)), pa.binary()).take(found.indices)

    def encode(self, texts: pa.Array, end: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, ``end`` after each one, and the position after each text."""
        if not self.by_word:
            ids = [i + end for i in self._ids(texts.to_pylist())]
            return np.frombuffer(b"".join(ids), np.int32), np.cumsum([len(i) // 4 for i in ids], dtype=np.int64)
        split = pc.ascii_split_whitespace(texts)  # an empty word has no ids
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary
        plain = pc.and_not(pc.string_is_ascii(distinct), pc.match_substring(distinct, "<|"))
        distinct = pc.if_else(plain, pc.ascii_lower(distinct), distinct)  # special tokens keep their case
        core = pc.ascii_rtrim(distinct, MARKS)
        one_mark = pc.equal(pc.subtract(pc.binary_length(distinct), pc.binary_length(core)), 1)
        apart = pc.and_(one_mark, _end_as_letter_or_digit(core))
        core = pc.if_else(apart, core, distinct)
        marks = pc.if_else(apart, pc.utf8_slice_codeunits(distinct, -1), "")
        ids = pc.binary_join_element_wise(self._lookup(core), self._lookup(marks), b"")
        ends = np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)
        order = np.insert(words.indices.to_numpy(), ends, len(distinct))
        joined = pa.concat_arrays([ids, pa.array([end], pa.binary())]).take(pa.array(order))
        _, offsets, data = joined.buffers()
        stops = np.frombuffer(offsets, np.int32)[ends + np.arange(1, len(ends) + 1)] // 4
        return np.frombuffer(data, np.int32, int(stops[-1])), stops.astype(np.int64)


def _end_as_letter_or_digit(words: pa.Array) -> pa.Array:
    """Whether a mark after the word is a unit of its own to the vocabulary.

    What counts is the last character once normalised and lower-cased: a capital
    dotted I ends in a combining dot, which the vocabulary joins to the mark.
    """
    last = pc.utf8_slice_codeunits(words, -1)
    ends = [c for c in pc.unique(last).to_pylist()
            if c and unicodedata.category(unicodedata.normalize("NFC", c).lower()[-1])[0] in "LN"]
    return pc.is_in(last, pa.array(ends, words.type))


_ENCODERS: dict[int, WordEncoder] = {}


def text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about ``BLOCK_BYTES`` together, one at least."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    first, before = 0, 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        yield texts[first:last]
        first, before = last, int(ends[last - 1])


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode whole texts and write them to a new folder in ascending doc_id order.

    ``vocabulary`` is the text of a tokenizers file; ``end_id`` closes every
    document.  Null and empty texts hold the end id alone.  Repeated doc_ids are
    ordered by their texts and null ids come first.  The texts are dealt out by
    doc_id range once and encoded where they are written, so no task holds more
    than a batch of texts at a time and a lost task repeats its own range only.
    """
    key = hash((vocabulary, end_id))
    end = np.array([end_id], np.uint32).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(key) or _ENCODERS.setdefault(key, WordEncoder(vocabulary))
        part, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            first = 0
            for texts in text_blocks(batch.column(1)):
                values, ends = encoder.encode(texts, end)
                sizes = np.diff(ends, prepend=0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(texts), part, np.int32)),
                    batch.column(0).slice(first, len(texts)),
                    pa.array(offset + ends - sizes), pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values)),
                ], ["part", "doc_id", "offset", "n_tokens", "tokens"])
                offset += int(ends[-1])
                first += len(texts)
        encoder.kept = {}  # the process lives on and serves other stages
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    workers = docs.sparkSession.sparkContext.defaultParallelism
    parts = max(2 * workers, total // PART_BYTES + 1)
    (rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_SCHEMA)
     .write.option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary#tokens.list.element", "true")
     .option("parquet.enable.dictionary", "false")
     .option("compression", "zstd")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and tokens of written files.

    Starts come from the lengths alone: one total per part, summed over the parts.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("part").agg(F.sum("n_tokens").alias("_ids")).select(
        "part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(starts), "part").select(  # one row per written part
        "doc_id", (F.col("_before") + F.col("offset")).alias("start"), "n_tokens", "tokens")


@F.arrow_udf(T.LongType())
def ids_crc32(tokens: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each id list as little-endian 32-bit integers."""
    offsets = tokens.offsets.to_numpy()
    data = memoryview(np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False), "<u4")).cast("B")
    return pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())


def token_digests(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the checksum of the ids of every document."""
    checked: Column = ids_crc32("tokens").alias("ids_crc32")
    return files.select("doc_id", "start", "n_tokens", checked)
