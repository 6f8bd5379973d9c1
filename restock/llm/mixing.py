"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.llm.corpus import WORD, corpus_table
from restock.session import checkpoint_root

MAX_COPIES = 2
#: Steps of the rank scale that are summed before single documents are looked at.
STEPS = 4_096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add each source's ``target``: its weight's part of ``share`` times all sizes.

    Sources take the weights in turn, in code point order, null last. A target stops at
    ``max_copies`` times its source's size; what is left over is dealt to the others by weight
    until none is above. Takes one row per source with ``source`` and ``source_size``.

    Sources are full in the order of size per weight, so one pass over them in that order,
    with what is left for the rest, finds where dealing ends.
    """
    everyone = Window.partitionBy(F.lit(0))
    weighted = (sizes
                .withColumn("i", F.row_number().over(everyone.orderBy(F.col("source").asc_nulls_last())) - 1)
                .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                   (F.col("i") % len(weights) + 1).cast("int")))
                .withColumn("most", F.col("source_size") * float(max_copies)))
    by_fullness = everyone.orderBy(F.col("most") / F.col("weight"), "i")
    level = ((F.sum("source_size").over(everyone) * share
              - F.coalesce(F.sum("most").over(by_fullness.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(by_fullness.rowsBetween(0, Window.unboundedFollowing)))
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")))
                        .over(everyone))
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, size: Column, weights: Sequence[float], share: float, preference: Column | None = None,
        seed: int = 0) -> DataFrame:
    """Add ``copies``, ``size``, ``source_size`` and ``target`` to every document.

    Every document of a source first gets the whole copies that the source's target allows.
    The rest of the target is a sample: documents are ranked by random odds divided by their
    inclusion odds, and the lowest ranks are taken until the words that are missing are full.
    ``preference`` multiplies a document's inclusion odds.

    The cut is found from sums per source and step of the rank scale, then among the documents
    of the one step that it falls in; texts are never shuffled. Random numbers hash ``doc_id``
    and the size, so reruns agree, and rows that repeat both are taken or left together. A null
    source is a source; a null size counts as 0. Columns of the added names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    added = ["copies", "size", "source_size", "target"]
    size = F.coalesce(size, F.lit(0)).cast("long")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")), size),
                      F.lit(1 << 52)) + 0.5) / float(1 << 52)
    # Dividing by the source's own inclusion odds would not change ranks within the source.
    odds = uniform / (1 - uniform) / F.greatest(preference if preference is not None else F.lit(1.0), F.lit(1e-9))
    ranked = (docs.withColumns({"_size": size, "_odds": odds}).drop(*added)
              .withColumn("_rank", F.col("_odds") / (1 + F.col("_odds")))
              .withColumn("_step", F.floor(F.col("_rank") * STEPS)))
    sums = ranked.groupBy("source", "_step").agg(F.sum("_size").alias("step_size")).checkpoint()
    targets = source_targets(sums.groupBy("source").agg(F.sum("step_size").alias("source_size")), weights, share)
    targets = (targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                  .otherwise(0))
               .withColumn("missing", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
               .withColumnRenamed("source", "_source").checkpoint())
    before = F.sum("step_size").over(Window.partitionBy("source").orderBy("_step")) - F.col("step_size")
    cut_step = (sums.withColumn("before", before)
                .join(targets, F.col("source").eqNullSafe(F.col("_source")))
                .where((F.col("before") <= F.col("missing")) & (F.col("before") + F.col("step_size") > F.col("missing")))
                .select("_source", F.col("_step").alias("_cut_step"), "before", "missing"))
    upto = F.col("before") + F.sum("_size").over(Window.partitionBy("source").orderBy("_rank"))
    near = (ranked.select("source", "_step", "_rank", "_size")
            .join(cut_step, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_step") == F.col("_cut_step")))
            .withColumn("upto", upto)
            # The document that the cut falls into is taken if that ends nearer to the target.
            .where(F.col("upto") - F.col("missing") <= F.col("missing") - (F.col("upto") - F.col("_size")))
            .groupBy("source").agg(F.max("_rank").alias("cut")))
    cuts = (targets.join(cut_step.select(F.col("_source").alias("s"), "_cut_step"), F.col("_source").eqNullSafe(F.col("s")), "left")
            .join(near, F.col("_source").eqNullSafe(F.col("source")), "left")
            .select("_source", "source_size", "target", "whole",
                    F.coalesce("cut", F.col("_cut_step") / STEPS - 1e-15, F.lit(-1.0)).alias("_cut")).checkpoint())
    # One row per source; only a list short enough for every executor is sent to all.
    cuts = F.broadcast(cuts) if cuts.count() <= 100_000 else cuts
    taken = F.col("whole") + F.when(F.col("_rank") <= F.col("_cut"), 1).otherwise(0)
    kept = [c for c in docs.columns if c not in added]
    return (ranked.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
            .select(*(F.col(f"`{c}`") for c in kept), taken.cast("int").alias("copies"), F.col("_size").alias("size"),
                    "source_size", "target"))


def mix_by_words(docs: DataFrame) -> DataFrame:
    """Mix to 150 % of all words, sources weighted 5, 2, 1 in turn; longer texts are a little likelier to be repeated."""
    words = F.regexp_count("text", F.lit(WORD))
    return mix(docs, words, (5, 2, 1), 1.5, F.log2(F.coalesce(F.length("text"), F.lit(0)) + 2))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that the mix takes of it."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_by_words(docs).select("doc_id", "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).alias("taken"))
