"""Streaming jobs: daily sales, hourly sales and refused demand kept current as rows arrive.

Tickets arrive as a stream (in the order they reach the store, late ones included);
lines, movements, refusals and the catalogue are static. Everything that depends
only on static tables is computed once and written to the shared checkpoint folder
before the stream starts, so each micro-batch only joins its own tickets to it.
Totals are sums, so ``foreachBatch`` logs what each micro-batch adds to them and nothing is
kept in a state store; only hours that close by a watermark need one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions.dates import in_date_range, parse_sale_time
from restock.operators.sales import (EXPORT_BRANCHES, HISTORY_END, HISTORY_START, by_folio, branch_filter,
                                     refused_keys, to_quantity, typed_movements, units)
from restock.schemas import DENIED_KEY, MOVE_KEY, SOURCE_SCHEMAS, TICKET_KEY, TICKETS
from restock.streaming import sinks

DAILY_KEY = ["branch_id", "product_code", "sale_date"]
HOUR_PARTITIONS = 8


def _hour(time):
    """The start of a wall-clock hour, the same in every session time zone."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.dayofmonth(time), F.hour(time), zero, zero)


def ticket_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Tickets arriving as Parquet files in ``path`` (declared schema, oldest files first)."""
    reader = spark.readStream.schema(TICKETS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def file_stream(spark: SparkSession, path: str, schema_name: str, files_per_batch: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(SOURCE_SCHEMAS[schema_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def sold_groups(tables, branches=EXPORT_BRANCHES) -> DataFrame:
    """Static per ticket-product contributions: sold = q*k*k and moved = m.

    Groups without a typed movement, refused (product, branch, till) and
    uncatalogued codes are already removed, so a ticket only needs its sale date.
    """
    lines = (by_folio(tables.ticket_lines.where(branch_filter(F.col("branch_id"), branches)), tables)
             .groupBy(*TICKET_KEY, "product_code").agg(F.sum(units("qty")).alias("q")))
    return (lines.join(typed_movements(tables, branches), MOVE_KEY, "inner")
            .join(refused_keys(tables.denied_sales, branches), DENIED_KEY, "left_anti")
            .join(tables.products.select("product_code"), "product_code", "left_semi")
            .select(*TICKET_KEY, "product_code", (F.col("q") * (F.col("k") * F.col("k"))).alias("sold"),
                    F.col("m").alias("moved")))


def _dated(tickets: DataFrame, start: str, end: str, branches) -> DataFrame:
    return (tickets.where(branch_filter(F.col("branch_id"), branches))
            .select(*TICKET_KEY, parse_sale_time(F.col("sold_at")).alias("sale_time"))
            .where(F.col("sale_time").isNotNull()))


def _running_totals(spark: SparkSession, rows: DataFrame, key: list[str], work_dir: str, available_now: bool) -> DataFrame:
    """Run (or resume) a stream of rows; return the sums of their other columns per key so far."""
    log = f"{work_dir}/log"
    sinks.run(rows.writeStream.foreachBatch(sinks.totals_writer(log, key)), f"{work_dir}/checkpoint", available_now)
    return sinks.read_totals(spark, log, key, rows.schema)


def incremental_daily_sales(spark: SparkSession, tickets: DataFrame, tables, work_dir: str,
                            start: str = HISTORY_START, end: str = HISTORY_END,
                            branches=EXPORT_BRANCHES, available_now: bool = True) -> DataFrame:
    """Run (or resume) the streaming daily-sales aggregation; return the current table.

    No watermark is set: a ticket may arrive weeks after its sale day and still adds to that day.
    """
    static_path = f"{work_dir}/sold_groups"
    if not _exists(spark, static_path):
        sold_groups(tables, branches).write.mode("overwrite").parquet(static_path)
    groups = spark.read.parquet(static_path)
    dated = (_dated(tickets, start, end, branches).withColumn("sale_date", F.col("sale_time").cast("date"))
             .where(in_date_range(F.col("sale_date"), start, end)))
    sold = dated.join(groups, TICKET_KEY, "inner").select(*DAILY_KEY, F.col("sold").alias("units_sold"), F.col("moved").alias("units_moved"))
    current = _running_totals(spark, sold, DAILY_KEY, work_dir, available_now)
    return (current.join(tables.products.select("product_code", "product_name"), "product_code", "inner")
            .select("branch_id", "product_code", "product_name", to_quantity(F.col("units_sold")).alias("units_sold"),
                    "sale_date", to_quantity(F.col("units_moved")).alias("units_moved")))


def live_hourly_sales(spark: SparkSession, tickets: DataFrame, tables, work_dir: str,
                      available_now: bool = True) -> DataFrame:
    """Hourly tickets, lines and units per branch, updated as tickets arrive (late ones too)."""
    static_path = f"{work_dir}/ticket_lines"
    if not _exists(spark, static_path):
        (tables.ticket_lines.groupBy(*TICKET_KEY)
         .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("qty").alias("qty"))
         .write.mode("overwrite").parquet(static_path))
    per_ticket = spark.read.parquet(static_path)
    dated = _dated(tickets, "0001-01-01", "9999-12-31", None).withColumn(
        "hour", _hour(F.col("sale_time")))
    counted = (dated.join(per_ticket, TICKET_KEY, "left_outer")
               .select("branch_id", "hour", F.lit(1).alias("tickets"), F.coalesce("n_lines", F.lit(0)).alias("lines"),
                       F.col("qty").alias("units")))
    return (_running_totals(spark, counted, ["branch_id", "hour"], work_dir, available_now)
            .select("branch_id", "hour", "tickets", "lines", F.col("units").cast("double").alias("units")))


def streaming_denied_demand(spark: SparkSession, refusals: DataFrame, work_dir: str,
                            available_now: bool = True) -> DataFrame:
    """Refusals and requested quantity per branch, product and day, accumulated as they arrive."""
    counted = refusals.select("branch_id", "product_code", F.col("denied_at").cast("date").alias("denied_date"),
                              F.lit(1).alias("denials"), "qty_requested")
    return _running_totals(spark, counted, ["branch_id", "product_code", "denied_date"], work_dir, available_now)


def windowed_sales_with_watermark(spark: SparkSession, tickets: DataFrame, tables, work_dir: str,
                                  allowance: str = "2 hours", available_now: bool = True) -> DataFrame:
    """Hourly branch sales that close once the late-data allowance has passed.

    A watermark trails the latest sale time seen by ``allowance``; an hour is emitted
    once, when the watermark passes its end, and tickets for closed hours are
    dropped. State therefore stays bounded by the allowance. Output goes to an
    append-only Parquet table.
    """
    static_path = f"{work_dir}/ticket_lines"
    if not _exists(spark, static_path):
        (tables.ticket_lines.groupBy(*TICKET_KEY)
         .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("qty").alias("qty"))
         .write.mode("overwrite").parquet(static_path))
    per_ticket = spark.read.parquet(static_path)
    # Watermarks need TIMESTAMP; the wall-clock sale time is mapped to the instant with the
    # same UTC reading, so hours line up with the wall clock whatever the session time zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    dated = (_dated(tickets, "0001-01-01", "9999-12-31", None)
             .withColumn("sale_ts", F.timestamp_seconds(F.timestamp_diff("SECOND", epoch, F.col("sale_time"))))
             .withWatermark("sale_ts", allowance))
    # Open hours are few however many tickets there are; only the join needs many partitions.
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    agg = (dated.repartition(spread, *TICKET_KEY).join(per_ticket.repartition(spread, *TICKET_KEY), TICKET_KEY, "left_outer")
           .groupBy("branch_id", F.window("sale_ts", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("tickets"), F.sum(F.coalesce("n_lines", F.lit(0))).alias("lines"),
                F.sum("qty").alias("units"))
           .select("branch_id", F.timestamp_add("SECOND", F.unix_seconds("w.start"), epoch).alias("hour"),
                   F.timestamp_add("SECOND", F.unix_seconds("w.end"), epoch).alias("hour_end"), "tickets", "lines",
                   F.col("units").cast("double").alias("units")))
    out = f"{work_dir}/hours"
    with sinks.state_partitions(spark, HOUR_PARTITIONS):
        sinks.run(agg.writeStream.outputMode("append").format("parquet").option("path", out),
                  f"{work_dir}/checkpoint", available_now)
    return sinks.read_log(spark, out, agg.schema)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")))
