"""Hours of a stream with late tickets, on small made-up arrivals."""

from datetime import datetime
from decimal import Decimal

from restock.schemas import SOURCE_SCHEMAS, TICKETS
from restock.sources.tables import load_tables
from restock.streaming import incremental

#: Sale times by arrival. 10:50 is late but its hour is still open; 10:20 comes after that hour has closed.
ARRIVALS = [["10:15", "10:40", "11:05"], ["10:50", "14:30"], ["12:45", "14:45"], ["10:20", "14:50"]]


def rows_of(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def arrive(spark, source):
    """Write the tickets as arriving files; return the tables with their lines."""
    folio, lines = 0, []
    for slice_ in ARRIVALS:
        tickets = []
        for time in slice_:
            folio += 1
            key = {"doc_type": 1, "branch_id": 1, "station_id": 1, "folio": folio}
            tickets.append({**key, "sold_at": f"2023-05-01 {time}:00", "loaded_at": datetime(2023, 5, 2)})
            lines += [{**key, "product_code": code, "qty": Decimal(2)} for code in "ab"]
        rows_of(spark, TICKETS, tickets).coalesce(1).write.mode("append").parquet(source)
    return load_tables(spark, source).with_table("ticket_lines", rows_of(spark, SOURCE_SCHEMAS["ticket_lines"], lines))


def test_hours_close_once_the_allowance_has_passed(spark, tmp_path):
    source = str(tmp_path / "arrivals")
    tables = arrive(spark, source)
    hours = incremental.windowed_sales_with_watermark(
        spark, incremental.ticket_stream(spark, source), tables, str(tmp_path / "job"))
    got = sorted((r.hour.hour, r.hour_end.hour, r.tickets, r.lines, r.units) for r in hours.collect())
    assert got == [(10, 11, 3, 6, 12.0), (11, 12, 1, 2, 4.0)]


def test_only_hours_that_close_keep_state_and_in_few_partitions(spark, tmp_path):
    source, before = str(tmp_path / "arrivals"), spark.conf.get("spark.sql.shuffle.partitions")
    tables = arrive(spark, source)
    spark.conf.set("spark.sql.shuffle.partitions", 11)
    try:
        for job in (incremental.live_hourly_sales, incremental.windowed_sales_with_watermark):
            job(spark, incremental.ticket_stream(spark, source), tables, str(tmp_path / job.__name__))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "11"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert not (tmp_path / "live_hourly_sales/checkpoint/state").exists()
    parts = [p for p in (tmp_path / "windowed_sales_with_watermark/checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert len(parts) == incremental.HOUR_PARTITIONS
