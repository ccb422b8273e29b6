"""From raw documents to sharded training text.

    from corpus_pipeline import run
    run(spark, "/path/to/tables").write.parquet("/path/to/corpus")

Every stage takes (spark, docs, sf_dir), works on all that the stage before kept
and is written before the next one reads it.  The folder holds
``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm import decontamination, kd_shards, near_duplicates, quality_outliers, source_mix
from faresight.session import fresh_dir, read_table

SHARDS = 24  # at least, so that readers can work side by side
SHARD_BYTES = 8 << 30  # more shards once they would be larger than this


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the plain quality limits or stand out from their language and source."""
    return quality_outliers.keep_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out whole documents until each source has its share of the words."""
    return source_mix.repeat_documents(source_mix.mix_sources(docs, source_mix.source_targets(docs)))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document, ``shard``, to its own columns; it replaces a column of that name in any case."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    placed = kd_shards.assign_shards(docs, kd_shards.shard_tree(docs, max(SHARDS, -(-size // SHARD_BYTES))))
    own = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "shard"]
    return placed.select(*own, "shard")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_source),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
