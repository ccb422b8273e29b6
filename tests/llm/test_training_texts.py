"""Infilling texts, repaired conversations and packed sequences on small made-up tables."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from faresight.llm import conversation_repair, middle_split, packing
from tests.llm.plain_conversations import plain_repair

SCHEMA = "doc_id long, text string, row string, key long, length string"
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["ka", "lo,", "mi\n", "tué", "漢字", "<", "S>"]) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "\n\t ", "one", "a <S> b", " x" * 30_000, " y ", "😀 z "]
    out = [(i, t, "r", 5, "l") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, "no id <P", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_cut(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) by the definition."""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = re.findall(UNIT, text)
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if draws[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_middles_move_and_texts_come_back(docs, rows):
    moved = middle_split.move_middles(docs)
    got = moved.select("row.*", "n", "form", "prefix_chars", "middle_chars", "output",
                       middle_split.restored_text("output", "form").alias("back")).collect()
    assert len(got) == len(rows) and {r["form"] for r in got} == {"plain", "spm", "psm"}
    for r in got:
        text = r["text"] or ""
        assert tuple(r)[5:10] == plain_cut(r["doc_id"], text)
        assert r["back"] == text
    assert middle_split.move_middles(docs.limit(0)).count() == 0


def test_packed_sequences_hold_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        vocabulary = f.read()
    library, size = Tokenizer.from_str(vocabulary), 64
    packed = packing.packed_documents(docs, vocabulary, end_id=0, size=size)
    got = packed.collect()
    want = collections.Counter()
    for r in rows:
        ids = [*library.encode(r[1] or "", add_special_tokens=False).ids, 0]
        want.update((r[0], i // size, i, tuple(ids[i:i + size])) for i in range(0, len(ids), size))
    assert collections.Counter((r["doc_id"], r["piece"], r["start"], tuple(r["tokens"])) for r in got) == want
    for r in got:
        assert r["length"] == len(r["tokens"]) and r["ids_crc32"] == zlib.crc32(np.array(r["tokens"], "<u4").tobytes())
    places = collections.defaultdict(list)
    for r in got:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in places.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= size
    assert len(places) == -(-sum(r["length"] for r in got) // size)  # no packing needs fewer
    joined = {r["sequence_id"]: r["tokens"] for r in packing.sequences(packed).collect()}
    assert sum(map(len, joined.values())) == sum(r["length"] for r in got)
    assert all(joined[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == r["tokens"] for r in got)
    assert packing.packed_documents(docs.limit(0), vocabulary, 0, size).count() == 0


def test_bounds_hold_and_are_reached_where_pieces_cannot_share():
    counts = np.zeros(101)
    counts[[51, 60]] = 5, 7  # no two fit together, though half the room stays free
    assert packing.least_sequences(counts) == pytest.approx(12)
    counts = np.zeros(101)
    counts[[34, 50]] = 9, 2  # at most two of the shorter ones to a sequence
    assert 5 < packing.least_sequences(counts) <= 6
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths = rng.integers(1, 101, 200)
        sequence, offset, free = packing.best_fit_decreasing(lengths, 100)
        assert len(free) >= packing.least_sequences(np.bincount(lengths, minlength=101))
        assert np.array_equal(np.bincount(sequence, lengths), 100 - free)


def test_pools_exchange_pieces_until_no_sequence_is_saved(spark):
    pieces = spark.createDataFrame([(i, 1 + i * 37 % 60) for i in range(3000)], "key long, length long").coalesce(1)
    packed = packing.pack_pieces(pieces, 100, pool_size=100)
    total = sum(1 + i * 37 % 60 for i in range(3000))
    assert packed.count() == 3000
    assert packed.select("sequence_id").distinct().count() <= -(-total // 100) + 1


def test_a_long_conversation_is_repaired_across_fragments(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "FRAGMENT", 4)
    rng = random.Random(6)  # made-up turns
    chats = {c: [(t, rng.choice(["user", "assistant", "assistant", "system", "tool"]), rng.choice(["Yes.", "", "No", f"Line {t}!", f"Cut {t}"]))
                 for t in range(n)] for c, n in ((1, 90), (2, 1), (3, 9), (None, 13))}
    turns = spark.createDataFrame([(c, *t, "x") for c, rows in chats.items() for t in rows],
                                  "conv_id long, turn long, role string, text string, place string").repartition(5)
    conversations, repaired = conversation_repair.repair_conversations(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.collect()}
    lines = collections.defaultdict(list)
    for r in repaired.orderBy("place", "step").collect():
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    for c, rows in chats.items():
        assert (*got[c], hashlib.sha256("\n".join(lines[c]).encode()).hexdigest()) == plain_repair(tuple(rows)), c
    for part in conversation_repair.repair_conversations(turns.limit(0)):
        assert part.count() == 0
