import pytest

from restock.plans import lake
from restock.session import scratch_path
from restock.sources.snapshot import SchemaMismatch, check_schema
from tests.compare import assert_matches_sql


def test_snapshot_counts(spark, sf001):
    assert_matches_sql(lake.pos_snapshot_load(spark, sf001), sf001, lake.POS_SNAPSHOT_LOAD_SQL)


def test_schema_mismatch_is_refused(spark):
    d = scratch_path(spark, "schema-test")
    spark.createDataFrame([("1", "x")], "product_code string, product_name string").write.parquet(f"{d}/products.parquet")
    check_schema(spark, d, "products")
    spark.createDataFrame([(1, "x")], "product_code int, product_name string").write.parquet(f"{d}/branches.parquet")
    with pytest.raises(SchemaMismatch):
        check_schema(spark, d, "branches")


def test_a_month_that_loses_all_sales_is_cleared(spark, sf0001, tmp_path):
    from restock.plans.merge import merge_late_tickets, read_daily_table, write_daily_table
    from restock.operators.sales import daily_sales
    from restock.sources.tables import load_tables

    tables, path = load_tables(spark, sf0001), str(tmp_path / "daily")
    write_daily_table(daily_sales(tables), path)
    assert read_daily_table(spark, path).where("year(sale_date) = 2022").count() > 0
    # Every product is refused everywhere, so the merge leaves no sale of the tickets that it touches.
    refused = tables.ticket_lines.selectExpr("product_code", "branch_id", "station_id", "timestamp_ntz '2023-01-01' AS denied_at",
                                             "1 AS qty_requested").distinct()
    merge_late_tickets(tables.with_table("denied_sales", refused), path, tables.tickets)
    assert read_daily_table(spark, path).count() == 0
