"""Stock kept current between counts, while tickets and their lines arrive as two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from restock.functions.dates import parse_sale_time
from restock.operators.sales import to_quantity, units
from restock.operators.stock import last_counts
from restock.schemas import SERIES_KEY, TICKET_KEY
from restock.streaming import sinks

SOLD = StructType([StructField("branch_id", LongType()), StructField("product_code", StringType()),
                   StructField("sale_time", TimestampNTZType()), StructField("qty", LongType())])


def with_arrival(stream: DataFrame) -> DataFrame:
    """Add ``arrived``, when a row's file was written, to a stream of files."""
    return stream.select("*", F.col("_metadata.file_modification_time").alias("arrived"))


def _timed(tickets: DataFrame, *more: str) -> DataFrame:
    return tickets.select(*TICKET_KEY, parse_sale_time(F.col("sold_at")).alias("sale_time"), *more).where("sale_time IS NOT NULL")


def _counted(lines: DataFrame, *more: str) -> DataFrame:
    return lines.where("qty IS NOT NULL").select(*TICKET_KEY, "product_code", units("qty").alias("qty"), *more)


def sold_items(tickets: DataFrame, lines: DataFrame, keep_for: str) -> DataFrame:
    """Join lines to their tickets, whichever comes first: branch, product, sale time and quantity.

    Both sides (which need ``arrived``) wait in the state store. A row is dropped once the other
    side's rows of ``keep_for`` (such as '90 days') later have come, so state stays bounded.
    """
    tickets = _timed(tickets, "arrived")
    tickets = tickets.toDF(*(f"t_{c}" for c in tickets.columns)).withWatermark("t_arrived", keep_for)
    near = F.expr(f"arrived BETWEEN t_arrived - INTERVAL {keep_for} AND t_arrived + INTERVAL {keep_for}")
    for c in TICKET_KEY:
        near &= F.col(c) == F.col(f"t_{c}")
    joined = _counted(lines, "arrived").withWatermark("arrived", keep_for).join(tickets, near)
    return joined.select(*SERIES_KEY, F.col("t_sale_time").alias("sale_time"), "qty")


def newly_sold(arrived: DataFrame, number: int) -> DataFrame:
    """Pairs of a line and its ticket that micro-batch ``number`` completes, given all rows up to it."""
    arrived = arrived.where(F.col("batch_id") <= number)
    tickets = arrived.where("NOT is_line").select(*TICKET_KEY, "sale_time", "batch_id")
    lines = arrived.where("is_line").select(*TICKET_KEY, "product_code", "qty", "batch_id")
    new, earlier = F.col("batch_id") == number, F.col("batch_id") < number
    pairs = [(lines.where(new), tickets), (lines.where(earlier), tickets.where(new))]
    first, second = (left.drop("batch_id").join(right.drop("batch_id"), TICKET_KEY).select(*SERIES_KEY, "sale_time", "qty")
                     for left, right in pairs)
    return first.unionByName(second)


def live_stock(spark: SparkSession, tickets: DataFrame, lines: DataFrame, stock_levels: DataFrame, work_dir: str,
               keep_for: str | None = None, available_now: bool = True) -> DataFrame:
    """Run (or resume) the join of both streams; return each counted product's stock less its sales since.

    By default nothing is ever too late: what has arrived stays in a table, and each micro-batch joins
    its new rows to it. With ``keep_for`` rows wait in a state store for that long (see ``sold_items``).
    Sales are logged with their time, so a new count in ``stock_levels`` takes effect at the
    next call, and only sales after the oldest count are read. Each micro-batch replaces its
    own part of the log, so a restart neither loses nor repeats sales.
    """
    log, table = f"{work_dir}/sold", f"{work_dir}/arrived"
    if keep_for is None:
        stream = (_timed(tickets).withColumn("is_line", F.lit(False))
                  .unionByName(_counted(lines).withColumn("is_line", F.lit(True)), allowMissingColumns=True))
    else:
        stream = sold_items(tickets, lines, keep_for)

    def write(batch: DataFrame, number: int) -> None:
        if keep_for is None:
            batch.write.mode("overwrite").partitionBy("is_line").parquet(f"{table}/batch_id={number}")
            arrived = spark.read.schema(StructType([*stream.schema, StructField("batch_id", LongType())])).option("basePath", table).parquet(table)
            batch = newly_sold(arrived, number)
        batch.write.mode("overwrite").parquet(f"{log}/batch_id={number}")

    sinks.run(stream.writeStream.outputMode("append").foreachBatch(write), f"{work_dir}/checkpoint", available_now)
    counts = last_counts(stock_levels)
    oldest = counts.agg(F.min("counted_at")).first()[0]
    since = (sinks.read_log(spark, log, SOLD).where(F.col("sale_time") > F.lit(oldest))
             .join(counts.select(*SERIES_KEY, "counted_at"), SERIES_KEY).where("sale_time > counted_at")
             .groupBy(*SERIES_KEY).agg(F.sum("qty").alias("sold")))
    sold_since = F.coalesce("sold", F.lit(0))
    return counts.join(since, SERIES_KEY, "left").select(
        *SERIES_KEY, "counted_at", to_quantity(F.col("counted")).alias("counted"), to_quantity(sold_since).alias("sold_since"),
        to_quantity(F.col("counted") - sold_since).alias("on_hand"))
