"""Loading the source tables into the lake as a typed, branch-partitioned snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.session import scratch_path
from restock.sources.snapshot import load_snapshot


def pos_snapshot_load(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write a new snapshot of the seven source tables; rows written per table."""
    return load_snapshot(spark, data_dir, lake_dir or scratch_path(spark, "lake"))


POS_SNAPSHOT_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}"
    for t in ["tickets", "ticket_lines", "movements", "denied_sales", "products", "stock_levels", "branches"])
