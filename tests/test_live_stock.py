from datetime import datetime
from decimal import Decimal

import pytest

from restock.schemas import SOURCE_SCHEMAS
from restock.session import ROCKSDB
from restock.streaming.incremental import file_stream
from restock.streaming.live_stock import live_stock, sold_items, with_arrival

COUNTED = datetime(2024, 1, 1, 12)
COUNTS = [(1, "a", 10, COUNTED), (2, "b", None, COUNTED)]
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture(params=["", ROCKSDB])
def job(spark, tmp_path, request):
    """Appends tickets and lines to the streams and runs the job as if it had just been started."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, request.param or before)

    def table(name, rows):
        rows = [tuple(Decimal(v) if f.name in ("qty", "on_hand") and v is not None else v for v, f in zip(r, SOURCE_SCHEMAS[name]))
                for r in rows]
        return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])

    def run(tickets=(), lines=(), counts=COUNTS):
        table("tickets", [(1, 1, 1, f, t, COUNTED) for f, t in tickets]).write.mode("append").parquet(f"{tmp_path}/tickets")
        table("ticket_lines", [(1, 1, 1, f, p, q) for f, p, q in lines]).write.mode("append").parquet(f"{tmp_path}/lines")
        out = live_stock(spark, file_stream(spark, f"{tmp_path}/tickets", "tickets"), file_stream(spark, f"{tmp_path}/lines", "ticket_lines"),
                         table("stock_levels", counts), f"{tmp_path}/job")
        return [(r.branch_id, r.product_code, r.counted, r.sold_since, r.on_hand) for r in out.collect()]

    yield run
    spark.conf.set(PROVIDER, before)


def test_lines_and_tickets_meet_in_any_order_and_across_restarts(job):
    assert job() == [(1, "a", 10, 0, 10)]
    assert job(lines=[(7, "a", 2), (7, "a", 2), (8, "a", 5)]) == [(1, "a", 10, 0, 10)]
    assert job(tickets=[(7, "2024-01-01 12:00:01"), (8, "2024-01-01 12:00:00")]) == [(1, "a", 10, 4, 6)]
    assert job(lines=[(7, "a", -1), (7, "a", None), (7, "b", 9), (9, "a", 3)], tickets=[(9, "no time")]) == [(1, "a", 10, 3, 7)]
    recount = [(1, "a", 50, datetime(2024, 1, 2)), (1, "a", 40, datetime(2024, 1, 2)), (1, "a", 1, COUNTED)]
    assert job(counts=recount) == [(1, "a", 40, 0, 40)]


def test_what_waits_for_ever_is_in_a_table_not_in_a_state_store(job, tmp_path):
    job(lines=[(7, "a", 2)], tickets=[(7, "2024-01-01 12:00:01")])
    assert (tmp_path / "job/arrived").exists() and not (tmp_path / "job/checkpoint/state").exists()


def test_old_state_is_dropped_only_where_asked(spark, tmp_path):
    for name in ("tickets", "ticket_lines"):
        spark.createDataFrame([], SOURCE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}")
    tickets, lines = (with_arrival(file_stream(spark, f"{tmp_path}/{name}", name)) for name in ("tickets", "ticket_lines"))
    plan = sold_items(tickets, lines, "90 days")._jdf.queryExecution().analyzed().toString()
    assert plan.count("EventTimeWatermark") == 2
    query = sold_items(tickets, lines, "90 days").writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/c")
    query.trigger(availableNow=True).start().awaitTermination()
