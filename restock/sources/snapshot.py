"""Typed snapshot of the point-of-sale, catalogue and stock tables in the lake.

Each load writes a new snapshot folder, one table per sub-folder, partitioned by
``branch_id`` where the table has one, then appends the snapshot to the
``_snapshots`` log. Readers use the latest logged snapshot, so the previous
snapshot stays current until every table of the new one has been written.

Tickets, lines and movements are stored in buckets by till and folio within each branch,
as many for each table. Their joins and the sums per ticket, which every sales figure starts
with, then read matching buckets together and shuffle nothing. Spark takes the layout from its
catalog, so ``current_snapshot`` registers these tables in the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.schemas import SOURCE_SCHEMAS
from restock.sources.tables import read_table, registered_name, table_path

SNAPSHOT_TABLES = ["tickets", "ticket_lines", "movements", "denied_sales", "products", "stock_levels", "branches"]

BUCKETED = {"tickets", "ticket_lines", "movements"}
BUCKET_KEY = ["station_id", "folio"]
ROWS_PER_BUCKET = 5_000_000


class SchemaMismatch(ValueError):
    pass


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Fail when the stored column names or types differ from the declared schema."""
    stored = spark.read.parquet(table_path(data_dir, name)).schema
    declared = SOURCE_SCHEMAS[name]
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored {got} differs from declared {want}")


def register(spark: SparkSession, snapshot: str, buckets: int) -> None:
    """Tell the session's catalog how the bucketed tables of a snapshot are stored."""
    for name in BUCKETED:
        table = registered_name(snapshot, name)
        if not spark.catalog.tableExists(table) and buckets:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SOURCE_SCHEMAS[name].fields)
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (branch_id) "
                      f"CLUSTERED BY ({', '.join(BUCKET_KEY)}) INTO {buckets} BUCKETS LOCATION '{table_path(snapshot, name)}'")
            spark.catalog.recoverPartitions(table)


def load_snapshot(spark: SparkSession, data_dir: str, lake_dir: str, tables=SNAPSHOT_TABLES,
                  buckets: int | None = None) -> DataFrame:
    """Write every table of a new snapshot, then publish it; returns rows written per table.

    ``buckets`` is by default one for every 5 million rows of the largest table, and at least
    one for every core.
    """
    for name in tables:
        check_schema(spark, data_dir, name)
    snap = f"{lake_dir}/snapshot={uuid.uuid4().hex}"
    rows = {name: read_table(spark, data_dir, name).count() for name in tables}
    buckets = buckets or max(spark.sparkContext.defaultParallelism, max(rows.values()) // ROWS_PER_BUCKET)
    for name in tables:
        df, path = read_table(spark, data_dir, name), table_path(snap, name)
        if name in BUCKETED:
            (df.repartition(buckets, *BUCKET_KEY).write.partitionBy("branch_id").bucketBy(buckets, *BUCKET_KEY)
             .option("path", path).saveAsTable(registered_name(snap, name)))
        else:
            writer = df.write.mode("errorifexists")
            (writer.partitionBy("branch_id") if "branch_id" in df.columns else writer).parquet(path)
        written = spark.read.parquet(path).count()
        if written != rows[name]:
            raise RuntimeError(f"{name}: wrote {written} rows, source has {rows[name]}")
    (spark.createDataFrame([(snap, buckets)], "path string, buckets int").withColumn("published_at", F.localtimestamp())
     .write.mode("append").parquet(f"{lake_dir}/_snapshots"))
    return spark.createDataFrame(list(rows.items()), "table_name string, rows bigint")


def current_snapshot(spark: SparkSession, lake_dir: str) -> str:
    """The folder of the latest snapshot; every job takes it as its folder of source tables."""
    log = spark.read.schema("path string, buckets int, published_at timestamp_ntz").parquet(f"{lake_dir}/_snapshots")
    latest = log.orderBy(F.desc("published_at")).first()
    register(spark, latest["path"], latest["buckets"] or 0)
    return latest["path"]
