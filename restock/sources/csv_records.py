"""Records of CSV files that are split between tasks, though quoted fields may hold line breaks.

Whether a line begins a record depends on all quotes before it. So each part of a file is
first read without knowing whether it begins inside quotes: for both cases, what state does it
end in and how many records begin in it? A pass over these few facts per part settles how every
part begins, and with that its lines. Quotes count as in common CSV dialects: one opens a field only
at its start, and two in a row inside a field stand for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files with the ``file`` and the ``part`` of it that they came from, and their ``place`` there."""
    return spark.read.option("lineSep", "\n").text(path).withColumns({
        "file": F.xxhash64("_metadata.file_path"), "part": F.col("_metadata.file_block_start"), "place": F.monotonically_increasing_id()})


def _after(line: Column, inside: bool) -> Column:
    """Whether a line ends inside quotes, if it begins inside or outside them."""
    quotes = F.regexp_extract_all(F.concat(F.lit(","), F.replace(line, F.lit('""'), F.lit(""))), F.lit(',?"'), F.lit(0))
    return F.aggregate(quotes, F.lit(inside), lambda state, quote: ~state & F.startswith(quote, F.lit(",")))


def _settled_parts(lines: DataFrame) -> DataFrame:
    """How each part of a file begins: inside quotes or not, and after how many records."""
    facts = lines.groupBy("file", "part").agg(
        *(F.max_by(f"after_{case}", "place").alias(f"after_{case}") for case in (0, 1)),
        *(F.sum(F.col(f"begins_{case}").cast("long")).alias(f"records_{case}") for case in (0, 1)))
    parts = F.sort_array(F.collect_list(F.struct("part", "after_0", "after_1", "records_0", "records_1")))
    none = F.array().cast("array<struct<part:bigint,inside:boolean,before:bigint>>")
    start = F.struct(F.lit(False).alias("inside"), F.lit(0).cast("long").alias("before"), none.alias("parts"))

    def step(state, part):
        here = F.struct(part.part.alias("part"), state.inside.alias("inside"), state.before.alias("before"))
        return F.struct(F.when(state.inside, part.after_1).otherwise(part.after_0).alias("inside"),
                        (state.before + F.when(state.inside, part.records_1).otherwise(part.records_0)).alias("before"),
                        F.concat(state.parts, F.array(here)).alias("parts"))

    settled = F.aggregate(parts, start, step, lambda state: state.parts)
    return facts.groupBy("file").agg(settled.alias("parts")).select("file", F.inline("parts"))


def csv_records(lines: DataFrame, *keep: str) -> DataFrame:
    """The records of each file, numbered from 1 in file order: file, number, record and the columns ``keep``.

    Takes what ``read_lines`` gives. Line breaks inside quotes stay in the record; empty lines
    outside quotes are skipped. A quote that is never closed makes the rest of its file one record.
    """
    before = Window.partitionBy("file", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("file", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    # A line either turns both states around, leaves both, or ends in the same state whatever came before it.
    turns, fixed = (F.col("from_0") & ~F.col("from_1")).cast("int"), F.col("from_0") == F.col("from_1")
    states = (lines.withColumns({"from_0": _after(F.col("value"), False), "from_1": _after(F.col("value"), True)})
              .withColumn("turns", F.coalesce(F.sum(turns).over(before), F.lit(0)))
              .withColumn("known", F.last(F.when(fixed, F.struct(F.col("from_0").alias("inside"), "turns")), ignorenulls=True).over(before)))
    turned = F.pmod(F.col("turns") - F.coalesce("known.turns", F.lit(0)), F.lit(2)) == 1
    blank = F.col("value").isin("", "\r")
    for case, start in enumerate((False, True)):
        inside = F.coalesce("known.inside", F.lit(start)) != turned
        states = states.withColumns({f"begins_{case}": ~inside & ~blank, f"outside_{case}": ~inside,
                                     f"after_{case}": F.when(inside, F.col("from_1")).otherwise(F.col("from_0"))})
    states = states.withColumns({f"number_{case}": F.sum(F.col(f"begins_{case}").cast("long")).over(upto) for case in (0, 1)})

    def own(name: str) -> Column:
        return F.when(F.col("inside"), F.col(f"{name}_1")).otherwise(F.col(f"{name}_0")).alias(name)

    numbered = (states.join(_settled_parts(states), ["file", "part"])
                .select("file", *keep, "part", "place", "value", own("outside"), own("begins"), own("after"),
                        (F.col("before") + own("number")).alias("number")).where("begins OR NOT outside"))
    whole = numbered.where("begins AND NOT after").select("file", *keep, "number", F.col("value").alias("record"))
    pieces = F.transform(F.sort_array(F.collect_list(F.struct("part", "place", "value"))), lambda line: line.value)
    joined = (numbered.where("NOT begins OR after").groupBy("file", *keep, "number")
              .agg(F.concat_ws("\n", pieces).alias("record")))
    return whole.union(joined)
