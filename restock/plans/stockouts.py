"""Replaying past demand against the order that the report would have placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions.metrics import array_sum, reorder_quantity
from restock.operators.models import current_models, forecast_arrays
from restock.operators.sales import QTY_SCALE, to_quantity, units, valid_tickets
from restock.operators.stock import stock_lookup
from restock.schemas import SERIES_KEY, TICKET_KEY
from restock.sources.tables import load_tables

REPLAY_START, REPLAY_END = "2024-01-01", "2024-02-14"


def _whole(quantity: str) -> Column:
    """In 1/10000 units; what would not fit counts as the most that does."""
    most = F.lit(4e18)
    return F.greatest(-most, F.least(most, F.round(F.col(quantity) * QTY_SCALE))).cast("long")


def orders(tables) -> DataFrame:
    """What the report would order for every product with a model, known stock and a known lead time."""
    planned = (stock_lookup(forecast_arrays(current_models(tables.model_store)).select(*SERIES_KEY, "forecast"), tables.stock_levels)
               .withColumn("order_qty", F.round(reorder_quantity(array_sum(F.col("forecast")), F.col("on_hand")), 4)))
    finite = F.abs("order_qty") < float("inf")
    return (planned.where(F.col("on_hand").isNotNull() & F.col("order_qty").isNotNull() & ~F.isnan("order_qty") & finite)
            .join(tables.lead_times.where("lead_days IS NOT NULL"), SERIES_KEY)
            .select(*SERIES_KEY, F.col("on_hand").alias("opening_stock"), "order_qty", F.greatest("lead_days", F.lit(0)).alias("wait")))


def daily_demand(tables, start: str, end: str) -> DataFrame:
    """Units (in 1/10000) that each branch sold of each product on each day, ``place`` counting from ``start``."""
    tickets = valid_tickets(tables.tickets, start, end)
    return (tables.ticket_lines.join(tickets, TICKET_KEY).groupBy(*SERIES_KEY, F.datediff("sale_date", F.lit(start)).alias("place"))
            .agg(F.sum(units("qty")).alias("demand")).where("demand <> 0"))


def restock_replay(spark: SparkSession, data_dir: str, start: str = REPLAY_START, end: str = REPLAY_END) -> DataFrame:
    """Whether today's stock and order would have lasted: sales lost, the first day short and the stock left.

    A day's delivery comes before its sales; more returns than sales add to the stock. Amounts
    are whole numbers of 1/10000 units, so no rounding builds up over the days.
    """
    tables = load_tables(spark, data_dir)
    sold = (daily_demand(tables, start, end).groupBy(*SERIES_KEY)
            .agg(F.map_from_entries(F.collect_list(F.struct("place", "demand"))).alias("sold"), F.sum("demand").alias("demand")))
    planned = orders(tables).join(sold, SERIES_KEY, "left").withColumns({"stock": _whole("opening_stock"), "order": _whole("order_qty")})

    def day(state, place):
        demand = F.coalesce(F.try_element_at("sold", place), F.lit(0))
        stock = state.stock + F.when(place == F.col("wait"), F.col("order")).otherwise(0)
        served = F.least(demand, F.greatest(stock, F.lit(0)))
        short = F.when(demand > served, place)
        return F.struct((stock - served).alias("stock"), (state.lost + demand - served).alias("lost"),
                        F.coalesce(state.short, short).alias("short"))

    opening = F.struct("stock", F.lit(0).cast("long").alias("lost"), F.lit(None).cast("int").alias("short"))
    days, first = F.sequence(F.lit(0), F.datediff(F.lit(end), F.lit(start))), F.lit(start).cast("date")
    return planned.withColumn("end", F.aggregate(days, opening, day)).select(
        *SERIES_KEY, "opening_stock", "order_qty", F.date_add(first, F.col("wait")).alias("arrival_day"),
        to_quantity(F.coalesce("demand", F.lit(0))).alias("demand"), to_quantity(F.col("end.lost")).alias("lost"),
        F.date_add(first, F.col("end.short")).alias("first_short_day"), to_quantity(F.col("end.stock")).alias("closing_stock"))
