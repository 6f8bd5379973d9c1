"""The corpus pipeline: from raw documents to a clean, mixed and sharded training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.corpus import corpus_table
from restock.llm.decontamination import benchmark_overlaps
from restock.llm.mixing import mix_by_words
from restock.llm.ring_sharding import shard_rows
from restock.llm.simhash import near_duplicate_groups
from restock.llm.toxicity import THRESHOLD, model_of_labels, toxicity_of
from restock.session import scratch_path

SHARDS = 8


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose id is not in ``gone``; other columns may have any names."""
    gone = gone.select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]), "left_anti")


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that score as toxic; null and empty texts stay."""
    return docs.where(toxicity_of(F.col("text"), model_of_labels(spark, data_dir)) < THRESHOLD)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that repeat an id go together, and stay if one of them is to stay. Texts without words,
    null ones included, are near duplicates of each other.
    """
    stays = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id")))
    gone = near_duplicate_groups(docs).groupBy("doc_id").agg(stays.alias("stays")).where("not stays")
    return without(docs, gone)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark items; rows that repeat an id go together.

    Null and empty texts repeat nothing.
    """
    return without(docs, benchmark_overlaps(docs, corpus_table(spark, data_dir, "benchmark")).select("doc_id").distinct())


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words.

    A null source is a source. Texts without words go. All columns come out as they went in.
    """
    whole = docs.select("doc_id", "source", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    copies = F.explode(F.array_repeat("document", F.col("copies")))
    return mix_by_words(whole).where("copies > 0").select(copies.alias("document")).select("document.*")


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add every row's ``shard`` and its ``slot`` there, in place of columns of these names."""
    return shard_rows(docs, SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before it has written."""
    folder, docs = scratch_path(spark, "corpus"), corpus_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
