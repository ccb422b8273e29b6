"""Packing of documents into training sequences of a fixed number of tokens.

Documents are cut into pieces no longer than a sequence and the pieces dealt out
to pools of bounded size.  Every pool is packed by best fit, longest piece first.
Dual-feasible functions then give the fewest sequences that any packing of the
pool needs.  Pools above their bound give up the pieces of their unfilled
sequences, which are dealt out anew and packed again for as long as that saves a
sequence.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.token_files import WordEncoder, text_blocks
from faresight.session import fresh_dir, materialize

POOL = 250_000  # pieces that one task packs

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, size: int, with_tokens: bool = True) -> DataFrame:
    """The pieces of at most ``size`` token ids of every document, ``end_id`` closing the document.

    Only a document of more than ``size`` ids has more than one piece, and only its
    last one may be shorter.  Null and empty texts are the end id alone.  A piece
    has doc_id, piece (from 0), start (ids of the document before it), length,
    ids_crc32 (of its ids as little-endian 32-bit integers) and, if wanted, tokens.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column(1)):
                ids, ends = encoder.encode(texts, end)
                lengths = np.diff(ends, prepend=0)
                pieces = -(-lengths // size)
                doc = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = (ends - lengths)[doc] + piece * size
                last = np.minimum(first + size, ends[doc])
                data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
                columns = [batch.column(0).slice(done, len(texts)).take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                           pa.array(piece * size), pa.array(last - first),
                           pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(first.tolist(), last.tolist())], pa.int64())]
                if with_tokens:
                    offsets = np.append(first, len(ids)).astype(np.int32)  # pieces follow each other without a gap
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)))
                yield pa.RecordBatch.from_arrays(columns, names)
                done += len(texts)

    schema = PIECE_SCHEMA + (", tokens array<int>" if with_tokens else "")
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit(""))).mapInArrow(cut, schema)


@cache
def _dual_feasible(size: int) -> np.ndarray:
    """Values of dual-feasible functions for the lengths 0 to ``size``, one function a row.

    Whatever fits one sequence has values of at most 1 together, so the sum over
    all pieces is a lower bound of the number of sequences.
    """
    share = np.arange(size + 1)
    rows = [share / size]
    for least in range(1, size // 2 + 1):  # the long count whole, the short not at all
        rows.append(np.where(share > size - least, 1.0, np.where(share < least, 0.0, share / size)))
    for k in range(1, 65):  # rounded down to k-ths, except where (k + 1) pieces fill a sequence exactly
        whole, rest = np.divmod((k + 1) * share, size)
        rows.append(np.where(rest == 0, share / size, whole / k))
    return np.stack(rows)


def least_sequences(counts: np.ndarray) -> float:
    """What no packing can go below, not rounded up; ``counts[l]`` is the number of pieces of length l."""
    return float((_dual_feasible(len(counts) - 1) @ counts).max()) * (1 - 1e-12)


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece, and what every sequence leaves free.

    The longest piece goes first, each into the sequence with the least room that
    still holds it.  A whole number, whose bit r tells whether a sequence with r
    tokens left exists, finds that room in one step.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, free = 0, []
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            s = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, s = size, len(free)
            free.append(size)
        sequence[i], offset[i] = s, size - room
        free[s] = left = room - length
        if left:
            with_room[left].append(s)
            rooms |= 1 << left
    return sequence, offset, np.array(free, np.int64)


def _pack_pools(pieces: DataFrame, size: int, first_pool: int, pools: int) -> DataFrame:
    """Deal pieces (key, length) out to pools and pack each.

    ``open`` marks the pieces of unfilled sequences in pools above their bound.
    """
    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, size)
        above = len(free) > least_sequences(np.bincount(lengths, minlength=size + 1)) + 1e-6
        return pa.table({"key": table["key"], "length": table["length"],
                         "sequence_id": (table["pool"].to_numpy() << 32) + sequence, "offset": offset,
                         "open": (free > 0)[sequence] & above})

    pool = first_pool + F.pmod(F.xxhash64("key", F.lit(first_pool)), F.lit(pools))
    return materialize(pieces.select("key", "length", pool.alias("pool")).groupBy("pool").applyInArrow(
        pack, "key bigint, length bigint, sequence_id bigint, offset bigint, open boolean"))


def _sequences(packed: DataFrame) -> int:
    return packed.where("offset = 0").count()


def pack_pieces(pieces: DataFrame, size: int, pool_size: int = POOL) -> DataFrame:
    """Place every row of ``pieces`` in a sequence: its columns, then sequence_id and offset.

    ``pieces`` has a column ``length`` from 1 to ``size`` and a column ``key`` that no
    two rows share; it is read twice, so it must be a written table.  No sequence
    holds more than ``size`` tokens, and its pieces follow each other without a
    gap.  An empty table gives an empty one.
    """
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    counts = np.array([lengths.get(i, 0) for i in range(size + 1)])
    bound, pools = math.ceil(least_sequences(counts) - 1e-6), max(1, -(-int(counts.sum()) // pool_size))
    packed, first_pool = _pack_pools(pieces, size, 0, pools), pools
    settled = packed.limit(0)
    total = _sequences(packed)
    while total > bound:
        opened = packed.where("open")
        before, n = _sequences(opened), opened.count()
        pools = max(1, -(-n // pool_size))
        again = _pack_pools(opened, size, first_pool, pools)
        saved = before - _sequences(again)
        if saved <= 0:
            break
        settled, packed = settled.union(packed.where("NOT open")), again
        first_pool, total = first_pool + pools, total - saved
    places = settled.union(packed).select("key", "sequence_id", "offset")
    return pieces.join(places, "key")


def packed_documents(docs: DataFrame, vocabulary: str, end_id: int, size: int, with_tokens: bool = True) -> DataFrame:
    """The pieces of all documents with their place: see ``token_pieces`` and ``pack_pieces``."""
    path = fresh_dir(docs.sparkSession, "token-pieces")
    pieces = token_pieces(docs, vocabulary, end_id, size, with_tokens)
    pieces.withColumn("key", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return pack_pieces(docs.sparkSession.read.parquet(path), size).drop("key")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: sequence_id, its token ids and the doc_id of each piece, in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))  # at most ``size`` tokens
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.tokens").alias("tokens"), F.col("parts.doc_id").alias("doc_ids"))
