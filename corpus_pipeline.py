"""The corpus pipeline: from raw documents to training shards.

Each stage takes the documents that its predecessor kept and is written as Parquet before the next
one reads it, so that a lost executor costs at most the running stage.

    quality          drops documents that the quality model rejects
    near_duplicates  keeps one document of every group of near copies
    decontamination  drops documents that hold a benchmark item
    mixing           repeats or samples documents so that sources reach their target weights
    sharding         adds a shard and a slot in it, with shards of nearly equal bytes
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.llm.common import read_table, settled
from flightdeck.llm.decontamination import without_leaks
from flightdeck.llm.mixing import mix_documents
from flightdeck.llm.quality_model import keep_good_documents
from flightdeck.llm.sharding import shard_documents
from flightdeck.llm.similarity_join import near_duplicate_groups

N_SHARDS = 40


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that a model trained on ``labels.quality`` rejects."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one document, that of the smallest id, for each group of near copies.

    Rows that repeat a doc_id are copies of one document, of which one stays. Texts without words
    resemble nothing and all stay; so do rows with a null doc_id.
    """
    groups = settled(near_duplicate_groups(docs).where("doc_id is not null"), "pipeline")
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that hold an item of ``benchmark``, in whatever order its passages stand."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` repeated or sampled to 150% of their words, shared by source weight."""
    return mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with their size, shard and slot."""
    return shard_documents(docs, N_SHARDS)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``<data_dir>/documents.parquet``; returns the sharded documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, data_dir), f"pipeline/{name}")
    return docs
