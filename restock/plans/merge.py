"""Keeping the all-branch daily sales table current when tickets arrive late.

The table is Parquet partitioned by sale month. A merge recomputes only the
(branch, product, day) keys that late tickets touch -- from all tickets of the
affected branch-days -- and rewrites only the affected month partitions (dynamic
partition overwrite): keys are updated or inserted, keys left without sales are
deleted, and untouched rows are carried over unchanged. The new partition content
is checkpointed before it replaces the old, so the write never reads the files it
overwrites, and rerunning the same merge gives the same table.

What selects the affected rows (late tickets, touched keys, affected tickets) is written
out first. Its size is then known when the next join is planned, so that a few late tickets
are broadcast and filter lines and movements while these are scanned; many are joined by a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions.dates import in_date_range, parse_sale_time
from restock.operators.sales import EXPORT_BRANCHES, FOLIO_KEY, HISTORY_END, HISTORY_START, branch_filter, daily_sales
from restock.schemas import TICKET_KEY
from restock.session import scratch_path
from restock.sources.tables import load_tables

KEY = ["branch_id", "product_code", "sale_date"]
COLUMNS = ["branch_id", "product_code", "product_name", "units_sold", "sale_date", "units_moved"]


def _dated(tickets: DataFrame, start: str, end: str, branches) -> DataFrame:
    return (tickets.where(branch_filter(F.col("branch_id"), branches))
            .withColumn("_d", parse_sale_time(F.col("sold_at")).cast("date"))
            .where(in_date_range(F.col("_d"), start, end)))


def _written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from shared storage with a known size."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_daily_table(daily: DataFrame, path: str) -> None:
    """Write (replace) the whole daily sales table, partitioned by sale month."""
    (daily.withColumn("sale_month", F.trunc("sale_date", "month"))
     .write.mode("overwrite").partitionBy("sale_month").parquet(path))


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*COLUMNS)


def merge_late_tickets(tables, path: str, late_tickets: DataFrame, start: str = HISTORY_START,
                       end: str = HISTORY_END, branches=EXPORT_BRANCHES) -> None:
    """Upsert the daily sales table at ``path`` with the effect of ``late_tickets``."""
    spark = tables.spark
    late = _written(_dated(late_tickets, start, end, branches).select(*TICKET_KEY, "_d"), "late_tickets")
    touched = _written(tables.ticket_lines.select(*TICKET_KEY, "product_code").join(late, TICKET_KEY, "inner")
                       .select("branch_id", "product_code", F.col("_d").alias("sale_date")).distinct(), "touched_days")
    days = touched.select("branch_id", F.col("sale_date").alias("_d")).distinct()
    affected = _written(_dated(tables.tickets, start, end, branches).join(days, ["branch_id", "_d"], "left_semi")
                        .select(*TICKET_KEY, "sold_at"), "affected_tickets")
    only = (tables.with_table("tickets", affected)
            .with_table("ticket_lines", tables.ticket_lines.join(affected, TICKET_KEY, "left_semi"))
            .with_table("movements", tables.movements.join(affected, FOLIO_KEY, "left_semi")))
    recomputed = (daily_sales(only, start, end, branches)
                  .join(touched, KEY, "left_semi"))
    months = touched.select(F.trunc("sale_date", "month").alias("sale_month")).distinct()
    current = spark.read.parquet(path)
    kept = (current.join(months, "sale_month", "left_semi")
            .join(touched, KEY, "left_anti").select(*COLUMNS))
    new_content = kept.unionByName(recomputed.select(*COLUMNS)).withColumn(
        "sale_month", F.trunc("sale_date", "month")).checkpoint()
    (new_content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("sale_month").parquet(path))
    # A month without any sales left is not in the new content; its folder gets an empty table.
    emptied = months.join(new_content.select("sale_month").distinct(), "sale_month", "left_anti")
    for month in emptied.collect():
        (new_content.drop("sale_month").limit(0).write.mode("overwrite")
         .parquet(f"{path}/sale_month={month.sale_month}"))


def daily_sales_merge(spark: SparkSession, data_dir: str, cutoff: str = "2023-07-01 00:00:00",
                      path: str | None = None) -> DataFrame:
    """Load the history from tickets that arrived before ``cutoff``, then merge the later ones.

    The result equals a full recomputation over all tickets.
    """
    tables = load_tables(spark, data_dir)
    path = path or scratch_path(spark, "daily_sales_table")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    early = tables.with_table("tickets", tables.tickets.where(F.col("loaded_at") < cut))
    write_daily_table(daily_sales(early), path)
    merge_late_tickets(tables, path, tables.tickets.where(F.col("loaded_at") >= cut))
    return read_daily_table(spark, path)
