"""The text operators on small made-up tables, against plain Python versions."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from faresight.llm import (
    class_lm, decontamination, kd_shards, line_templates, near_duplicates, quality_outliers, source_mix, token_counts,
    token_files, url_templates,
)
from faresight.session import fresh_dir

# Invented vocabulary; the texts mean nothing.
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("ra", "den", "vu", "lim", "po", "she", "nar", "t")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, key long"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Plain texts, copies, near copies and odd rows; three columns bear names that operators use too."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(60, 160)) + ".\n" + sentence(rng, 20) for _ in range(60)]
    near = texts[0].split(" ")
    near[30] = "changed"
    texts += [texts[1], texts[1], " ".join(near), None, "", "  \n ", "!!!", "é ñ 漢字 😀", "x" * 3000, sentence(rng, 6000)]
    out = [(i, t, ("en", "fr", None)[i % 3], ("a", "b", "c", None)[i % 4], 0, "r", 1, 2) for i, t in enumerate(texts)]
    return [*out, out[5], (None, "no id", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_equal_the_library(docs, empty, rows):
    import sentencepiece

    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = token_counts.count_tokens(docs, model).collect()
    want = sorted((r[0] or -1, len(library.encode(r[1] or ""))) for r in rows)
    assert sorted((r["doc_id"] or -1, r["n_tokens"]) for r in got) == want
    assert token_counts.count_tokens(empty, model).count() == 0


def test_token_files_round_trip(spark, docs, empty, rows):
    from tokenizers import Tokenizer

    text = vocabulary("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(text)
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(docs, path, text, end_id=2)
    files = token_files.read_token_files(spark, path)
    start = 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    got = files.join(token_files.token_digests(files).select("start", "ids_crc32"), "start").orderBy("start").collect()
    assert len(got) == len(rows)
    for r, g in zip(ordered, got):
        ids = [*library.encode(r[1] or "", add_special_tokens=False).ids, 2]
        assert (g["doc_id"], g["start"], g["n_tokens"], g["tokens"]) == (r[0], start, len(ids), ids)
        assert g["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(empty, path, text, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_words_apart_have_the_ids_of_whole_texts():
    texts = ["", " ", "It's DON'T 'S x's. can't!'s \t\x0b\x0c\r\n.,.", "a<|startoftext|>b. <|ENDOFTEXT|>. <|endoftext|>.",
             "H\u0331 \u1e96. \u0130stanbul. \u03a3\u0391\u03a3, \u00bd! x\u00b2 12,5. a\u0301, \u0301.", "\u00a0x\u2003y.\x85z. \x1c.q (a) ((b)). a|. a|>.",
             "BELED\u0130YES\u0130, x \u0130. \u0958, \u212a! \u1e9e?",
             "\u65e5\u672c\u8a9e\u3002\u30c6\u30b9\u30c8. \u0e44\u0e17\u0e22. \u0939\u093f\u0928\u094d\u0926\u0940, \U0001f44d\U0001f3fd! \ufeffa. \x00b."]
    rng = random.Random(12)
    texts += ["".join(rng.choice("ab\u0130\u0130K2\u00e9\u0958\u0307\u00df.,!;(' ") for _ in range(30)) for _ in range(500)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        encoder = token_files.WordEncoder(f.read())
    ids, ends = encoder.encode(pa.array(texts), b"\2\0\0\0")
    assert encoder.by_word
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == whole


def test_near_duplicates_equal_all_pairs(docs, empty, rows):
    def shingles(text):
        w = [x.lower() for x in re.findall(r"[^\W_]+", text or "")]
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    classes = near_duplicates.duplicate_classes(docs).where("doc_id IS NOT NULL").collect()
    found = {r["doc_id"]: r["class_id"] for r in classes}
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                same = len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
                assert (found[a] == found[b]) == same, (a, b)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r["root"] for r in near_duplicates.duplicate_classes(docs).collect()})
    assert near_duplicates.keep_one_of_each(empty).count() == 0


def test_separately_edited_copies_join_their_base(spark):
    rng = random.Random(21)
    base = sentence(rng, 200).split()
    texts = [" ".join(base)]
    for i in range(250):  # 0.81 similar to the base, about 0.66 to each other
        copy = list(base)
        for k in range(4):
            copy[rng.randrange(k * 50 + 5, k * 50 + 45)] = f"edit{i}x{k}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = near_duplicates.duplicate_classes(docs).collect()
    assert {(r["class_id"], r["class_size"]) for r in classes} == {(0, len(texts))}


def test_similar_texts_among_unlike_texts_with_a_common_passage_are_linked():
    rng = np.random.default_rng(4)
    shared = rng.integers(0, 1 << 32, 40, dtype=np.uint32)
    texts = [np.concatenate([shared, rng.integers(0, 1 << 32, 60, dtype=np.uint32)]) for _ in range(30)]
    texts.append(np.append(texts[12], np.uint32(7)))
    names = [b"%02d" % i for i in range(len(texts))]
    block = [i % 2 for i in range(30)] + [1]
    table = lambda rows, second: pa.table({
        "text_id": [names[i] for i in rows], "root": [names[i] for i in rows], "shingles": [texts[i].tobytes() for i in rows],
        "block": [block[i] for i in rows], "first": [0] * len(rows), "second": [second] * len(rows)})
    assert near_duplicates.block_links(table(range(31), 1)).to_pylist() == [{"a": b"12", "b": b"30"}]
    assert near_duplicates.block_links(table(range(0, 30, 2), 0)).num_rows == 0


def test_no_bucket_is_too_large_for_its_similar_pairs(spark):
    rng = np.random.default_rng(6)
    shared = rng.integers(0, 1 << 32, 40, dtype=np.uint32)
    texts = [np.concatenate([shared, rng.integers(0, 1 << 32, 60, dtype=np.uint32)]) for _ in range(3 * near_duplicates.BLOCK)]
    for i in range(0, 40, 2):
        texts[i + 1] = np.concatenate([texts[i][:92], rng.integers(0, 1 << 32, 8, dtype=np.uint32)])
    name = lambda i: b"%04d" % i
    buckets = spark.createDataFrame([(1, name(i)) for i in range(len(texts))], "key long, text_id binary")
    bodies = spark.createDataFrame([(name(i), t.tobytes()) for i, t in enumerate(texts)], "text_id binary, shingles binary")
    roots = spark.createDataFrame([(name(0), name(0)), (name(1), name(0))], "id binary, root binary")
    pairs = near_duplicates.pairs_still_apart(buckets, roots, bodies)
    assert pairs.count() < len(texts) / 10  # not even those that have a rare shingle in common by chance
    found = {(bytes(r["a"]), bytes(r["b"])) for r in near_duplicates.similar_pairs(pairs, bodies).collect()}
    assert found == {(name(i), name(i + 1)) for i in range(2, 40, 2)}  # the first pair is in one component already


@pytest.mark.parametrize("times", [15, 20, 1000])
def test_an_edited_item_is_found_however_many_texts_hold_it(spark, times):
    rng = random.Random(17)
    item = [f"{w}{i}" for i, w in enumerate(sentence(rng, 30).split())]
    edited = list(item)
    edited[7], edited[15], edited[23] = "three", "other", "words"
    texts = [" ".join([sentence(rng, 20), *edited, sentence(rng, 20)]) for _ in range(times)] + [sentence(rng, 70)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).selectExpr("row.doc_id", "explode(leaks) AS l").select("doc_id", "l.score").collect()
    assert sorted((r["doc_id"], r["score"]) for r in found) == [(i, 0.8) for i in range(times)]
    assert [r["doc_id"] for r in decontamination.drop_leaks(docs, items).collect()] == [times]


def test_changed_and_exact_benchmark_passages_are_found(spark, docs, empty, rows):
    rng = random.Random(9)
    item = [f"{w}{i}" for i, w in enumerate(sentence(rng, 30).split())]
    edited = list(item)
    edited[8], edited[20] = "other", "words"
    del edited[14]
    extra = [(900, rows[3][1] + " " + " ".join(item), *rows[3][2:]), (901, " ".join(edited).upper() + ". " + rows[4][1], *rows[4][2:])]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "two words"), (5, sentence(rng, 25))],
                                  "item_id long, text string")
    all_docs = docs.union(spark.createDataFrame(extra, SCHEMA))
    hits = decontamination.find_leaks(all_docs, items).selectExpr("row.doc_id", "explode(leaks) AS l").select("doc_id", "l.*").collect()
    assert {(h["doc_id"], h["item_id"]) for h in hits} == {(900, 1), (901, 1)}
    assert {h["doc_id"]: h["score"] for h in hits}[900] == 1.0
    clean = decontamination.drop_leaks(all_docs, items)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    assert decontamination.drop_leaks(empty, items).count() == 0
    assert decontamination.drop_leaks(docs, items.limit(0)).count() == len(rows)


def test_short_items_must_be_there_whole(spark):
    texts = ["In France it is the baker, not the capital of a firm, that makes bread.", "He asked: what is the capital of France?",
             "Paris!", "They met in Paris.", None]  # invented sentences
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Paris")], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).selectExpr("row.doc_id", "explode(leaks) AS l").select("doc_id", "l.*").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1.0, 8), (2, 2, 1.0, 1)]


def test_leaks_equal_an_alignment_of_all_pairs(spark):
    rng = random.Random(31)
    few = WORDS[:12]  # common words, so that most seeds are common too
    items = [[rng.choice(few) for _ in range(rng.randint(9, 40))] for _ in range(40)]
    texts = []
    for i in range(60):
        copy = list(items[i % 40])
        for _ in range(i % 5):
            copy[rng.randrange(len(copy))] = "edit"
        texts.append([rng.choice(few) for _ in range(50)] + (copy if i % 3 else []) + [rng.choice(few) for _ in range(50)])
    number = {w: np.uint64(k) for k, w in enumerate([*few, "edit"])}
    coded = lambda words: np.array([number[w] for w in words], np.uint64)
    want = {}
    for d, t in enumerate(texts):
        for i, item in enumerate(items):
            score, _ = decontamination.align(coded(item), coded(t))
            if score >= max(0.7 * len(item), 8):
                want[d, i] = score / len(item)
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(docs, table, 0.7).selectExpr("row.doc_id", "explode(leaks) AS l").collect()
    assert len(want) >= 35
    assert {(r["doc_id"], r["l"]["item_id"]): r["l"]["score"] for r in found} == want


def test_recurring_lines_are_dropped_with_their_variable_fields(spark, empty):
    rng = random.Random(3)
    notice = "printed by the house of lomi on page {} of the {} edition for all readers"
    texts = [sentence(rng, 12) + "\n" + notice.format(i, w) + "\n" + sentence(rng, 9)
             for i, w in enumerate(("first", "second", "third", "fourth"))] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["row"]["doc_id"]: r for r in line_templates.drop_recurring_lines(docs).collect()}
    for i, t in enumerate(texts[:4]):
        lines = t.split("\n")
        assert got[i]["text"] == lines[0] + "\n" + lines[2] and got[i]["n_dropped"] == 1
    assert got[4]["text"] is None and got[5]["text"] == ""
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_numbers_and_copies_are_no_boilerplate(spark):
    rng = random.Random(6)
    copied = sentence(rng, 12) + "\n" + sentence(rng, 15)
    numbers = "1 2 3 4 5 6 7 8 {}"
    texts = [f"{1900 + i}\n{sentence(rng, 10)}\n{numbers.format(i)}\nPage {i}" for i in range(5)] + [copied] * 6
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["row"]["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {i: t.rsplit("\n", 1)[0] if i < 5 else t for i, t in enumerate(texts)}


def test_base_scores_and_held_out_gain(spark, empty):
    rng = random.Random(2)
    groups = [[g + w for w in WORDS] for g in ("", "z")]  # two invented languages
    texts = [" ".join(rng.choice(groups[i % 2]) for _ in range(80)) for i in range(120)] + [None, "", "Unseen word"]
    docs = spark.createDataFrame([(i, t, i % 5 == 0) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    split = lambda t: [*(t or "").encode().lower().split(), b""]
    counts = collections.Counter(w for i, t in enumerate(texts) if i % 5 for w in split(t))
    total = sum(counts.values()) + len(counts) + 1
    got = class_lm.score_texts(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        words = split(texts[r["doc_id"]])
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / total) for w in words), abs_tol=1e-6)
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert class_lm.score_texts(docs.limit(0)).count() == 0


def test_mix_meets_targets(docs, empty, rows):
    targets = {r["source"]: r for r in source_mix.source_targets(docs).collect()}
    sizes = collections.Counter()
    for r in rows:
        sizes[r[3]] += len(words_of(r[1]))
    assert {k: r["source_size"] for k, r in targets.items()} == dict(sizes)
    assert math.isclose(sum(r["target"] for r in targets.values()), 1.5 * sum(sizes.values()))
    assert all(r["target"] <= 2 * r["source_size"] for r in targets.values())
    mixed = source_mix.mix_sources(docs, source_mix.source_targets(docs))
    copies = [r["copies"] for r in mixed.collect()]
    assert len(copies) == len(rows) and max(copies) <= 2
    out = source_mix.repeat_documents(mixed)
    assert out.columns == docs.columns and out.count() == sum(copies)
    assert source_mix.mix_sources(empty, source_mix.source_targets(empty)).count() == 0


def test_statistics_and_outliers(spark, rows, empty):
    rng = random.Random(8)
    junk = " ".join(w + "###" for w in sentence(rng, 90).split())  # deliberately corrupted text, made up
    docs = spark.createDataFrame([*rows, (950, junk, "en", "a", 0, None, None, None)], SCHEMA)
    got = {r["row"]["doc_id"]: r["quality"] for r in quality_outliers.judge_quality(docs).collect()}
    assert not got[950]["base_failed"] and not got[950]["kept"]
    for r in rows:
        w, q = words_of(r[1]), got[r[0]]
        three = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if three[x] > 1 for k in range(3)}
        assert (q["n_words"], q["word_chars"], q["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))
        assert q["kept"] == (len(w) >= 50 and 2 * len(covered) <= len(w))
    assert quality_outliers.keep_quality(empty).count() == 0


def test_shards_are_whole_and_nearly_equal(docs, empty, rows):
    placed = kd_shards.assign_shards(docs, kd_shards.shard_tree(docs, 3))
    got = kd_shards.number_slots(placed.select("row.doc_id", "size", "text_crc32", "shard")).collect()
    assert len(got) == len(rows)
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(sizes.values()) == sum(8 + len((r[1] or "").encode()) for r in rows)
    largest = max(r["size"] for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    assert kd_shards.assign_shards(empty, kd_shards.shard_tree(empty, 3)).count() == 0


def test_url_rules_and_templates(spark):
    rules = [url_templates.Rule("org/", True), url_templates.Rule("shop.org/ads/", False)]
    urls = ["http://A.shop.org/ads/1?x", "http://shop.org/adsy", "http://notshop.org/ads/2", "no address", None, "ftp://x.net", "://y/z#q"]
    urls += [f"http://b.net/{k}/{i}" for k in ("bad", "good") for i in range(30)]
    rules.append(url_templates.Rule("b.net/bad/1", False))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in range(7)] == [
        ("a.shop.org", "/ads/1", "shop.org/ads/", "block"), ("shop.org", "/adsy", "org/", "allow"),
        ("notshop.org", "/ads/2", "org/", "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("x.net", "", None, "allow"), ("y", "/z", None, "allow")]
    assert len(got) == len(urls)
    assert all(got[i]["verdict"] == "allow" for i in range(37, 67))  # unlike the labelled branch
    assert url_templates.judge_urls(pages.limit(0), rules).count() == 0


def test_few_labels_settle_a_template_if_all_are_bad(spark):
    rules = [url_templates.Rule("c.net/ads/30", False), url_templates.Rule("c.net/ads/31", False)]  # 22 of 400 addresses
    urls = [f"http://c.net/{k}/{i}" for k in ("ads", "news") for i in range(400)]
    urls += [f"http://d.net/{k}/{i}" for k in ("es", "de") for i in range(10)]
    rules.append(url_templates.Rule("d.net/es/", False))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_templates.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(820)] == ["block"] * 400 + ["allow"] * 400 + ["block"] * 10 + ["allow"] * 10


def test_branches_deep_in_a_path_are_told_apart(spark):
    rules = [url_templates.Rule("e.net/a/2024/x/ads/1", False)]  # 11 of the 40 addresses under ads
    urls = [f"http://e.net/a/2024/x/{k}/{i}" for k in ("ads", "news") for i in range(40)] + ["http://e.net" + "/q" * 500]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_templates.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(81)] == ["block"] * 40 + ["allow"] * 41
