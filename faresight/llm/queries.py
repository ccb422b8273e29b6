"""The text operators applied to a folder of tables.

Every function takes the session and the folder with ``documents.parquet``,
``pages.parquet`` and ``benchmark.parquet``, works on the whole table and returns
its full result.  Vocabulary files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm import (
    class_lm, decontamination, kd_shards, line_templates, middle_split, near_duplicates, packing, quality_outliers, source_mix,
    token_counts, token_files, url_templates,
)
from faresight.session import fresh_dir, materialize, read_table


#: Hosts and paths that are settled without looking at the templates.
URL_RULES = (
    url_templates.Rule("com/", True),
    url_templates.Rule("example.com/en/", False),
    url_templates.Rule("www.example.com/en/", True),
    url_templates.Rule("net/es/", False),
    url_templates.Rule("net/fr/", False),
)


def _vocabulary(name: str) -> bytes:
    """A vocabulary file of a few MB; tasks get its contents, not its path."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def documents_as_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token ids and return start, length and checksum as read back."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, base, "documents"), path,
                                  _vocabulary("word_bpe_49k.json").decode(), end_id=2)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document, the base rules and the outlier verdict."""
    judged = quality_outliers.judge_quality(read_table(spark, base, "documents"))
    return judged.select("row.doc_id", *[f"quality.{c}" for c in quality_outliers.COUNTS[:5]],
                         "quality.base_failed", "quality.kept", "quality.distance")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    return token_counts.count_tokens(read_table(spark, base, "documents"), _vocabulary("piece_bpe_32k.model"))


def documents_mixed_by_source(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "source")
    mixed = source_mix.mix_sources(docs, source_mix.source_targets(docs))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def documents_in_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document in 24 shards of nearly equal bytes."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    placed = kd_shards.assign_shards(docs, kd_shards.shard_tree(docs, 24))
    slots = kd_shards.number_slots(materialize(placed.select("row.doc_id", "size", "text_crc32", "shard")))
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near copies of every document, named by its smallest doc_id, and the size of the class."""
    classes = near_duplicates.duplicate_classes(read_table(spark, base, "documents").select("doc_id", "text"))
    return classes.select("doc_id", "class_id", "class_size")


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its host's path templates."""
    return url_templates.judge_urls(read_table(spark, base, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every test item found in a document, with the alignment score."""
    found = decontamination.find_leaks(read_table(spark, base, "documents").select("doc_id", "text"),
                                       read_table(spark, base, "benchmark"))
    # An inner explode would make Spark search every text twice, once to drop texts without leaks.
    leaks = found.select("row.doc_id", F.explode_outer("leaks").alias("leak")).where("leak IS NOT NULL")
    return leaks.select("doc_id", "leak.*")


def documents_without_recurring_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    cleaned = line_templates.drop_recurring_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return cleaned.select("row.doc_id", "text", "n_lines", "n_dropped")


def document_language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Class-model score of every document, learned from those not in fold 2 of 7 by doc_id."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    docs = read_table(spark, base, "documents").select("doc_id", "text", (fold == 2).alias("held_out"))
    return class_lm.score_texts(docs)


def documents_with_moved_middles(spark: SparkSession, base: str) -> DataFrame:
    """How every document is cut for infilling, with checksums of its training text and of the text restored from it."""
    moved = middle_split.move_middles(read_table(spark, base, "documents").select("doc_id", "text"))
    checksum = lambda text: F.sha2(text, 256)
    return moved.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", checksum("output").alias("output_sha256"),
                        checksum(middle_split.restored_text("output", "form")).alias("restored_sha256"))


def documents_in_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    return packing.packed_documents(read_table(spark, base, "documents"), _vocabulary("word_bpe_49k.json").decode(),
                                    end_id=0, size=2048, with_tokens=False)
