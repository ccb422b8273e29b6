"""The whole way from documents to shards, on small made-up tables."""

import random

import corpus_pipeline

SYLLABLES = ("ka", "lo", "mi", "tu", "re", "so", "vu", "den", "lim", "po")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Shard string"


def words(rng, n):
    return [rng.choice(SYLLABLES) + rng.choice(SYLLABLES) + rng.choice(SYLLABLES) for _ in range(n)]


def write(spark, folder, docs, items):
    for name, rows, schema in (("documents", docs, SCHEMA), ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(41)
    texts = {i: words(rng, 120) for i in range(80)}
    item = words(rng, 25)
    texts[80] = texts[3]  # exact copy
    texts[81] = [*texts[4][:60], "changed", *texts[4][61:]]  # near copy
    texts[82] = [*words(rng, 60), *item, *words(rng, 60)]  # benchmark passage
    texts[83] = ["same"] * 90  # junk
    rows = [(i, " ".join(t), "en", "ab"[i % 2], len(t), "x") for i, t in texts.items()]
    write(spark, tmp_path, [*rows, (84, None, None, None, None, None), (85, "", "en", "a", 0, None)], [(1, " ".join(item)), (2, None)])
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    got = out.collect()
    kept = {r["doc_id"] for r in got}
    assert not kept & {82, 83, 84, 85}
    assert not {3, 80} <= kept and not {4, 81} <= kept
    assert all(r["text"] == " ".join(texts[r["doc_id"]]) and 0 <= r["shard"] < corpus_pipeline.SHARDS for r in got)
    taken, there = sum(len(r["text"].split()) for r in got), 120 * 80
    assert abs(taken - 1.5 * there) < 0.1 * there  # the mix repeats documents up to 150% of all words


def test_empty_tables_give_an_empty_corpus(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
