"""The nightly run: take in new tickets, refit the models that sales have moved past, and list the orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from restock.functions.metrics import array_sum, reorder_quantity
from restock.operators.models import current_models, forecast_arrays
from restock.operators.sales import HISTORY_START, daily_sales
from restock.operators.series import sales_series
from restock.operators.stock import stock_lookup
from restock.plans.merge import merge_late_tickets, read_daily_table, write_daily_table
from restock.plans.training import series_to_refit, train
from restock.schemas import SERIES_KEY
from restock.session import scratch_path
from restock.sources.model_store import forecasting_models, read_store
from restock.sources.tables import Tables, load_tables
from restock.streaming.sinks import read_log

NIGHTS = ("2024-01-31", "2024-02-15", "2024-02-29")
NO_END = "9999-12-31"
KIND = "night "


def run_night(tables: Tables, work_dir: str, night: str) -> None:
    """Bring stored sales and models up to the end of ``night``; does nothing if that night is done.

    Sales are carried in one table: only days that newly loaded tickets touch are computed again,
    however old they are. A night that was stopped starts again and keeps the models it has stored.
    """
    spark, daily, store = tables.spark, f"{work_dir}/daily_sales", f"{work_dir}/models"
    done = [r.night for r in read_log(spark, f"{work_dir}/nights", StructType([StructField("night", StringType())])).collect()]
    if night in done:
        return
    loaded = F.col("loaded_at").cast("date")
    seen = tables.with_table("tickets", tables.tickets.where(loaded <= night))
    if done:
        merge_late_tickets(seen, daily, seen.tickets.where(loaded > max(done)), HISTORY_START, NO_END)
    else:
        write_daily_table(daily_sales(seen, HISTORY_START, NO_END), daily)
    series = sales_series(read_daily_table(spark, daily).where(F.col("sale_date") <= night))
    models = current_models(forecasting_models(spark, store, tables.model_store))
    moved_on = series.join(series_to_refit(series, models).select(*SERIES_KEY), SERIES_KEY, "left_semi")
    train(moved_on, store, tables.model_store, kind=f"{KIND}{night}", at_worst_mean=True)
    spark.createDataFrame([(night,)], "night string").write.mode("append").parquet(f"{work_dir}/nights")


def orders_to_place(tables: Tables, work_dir: str) -> DataFrame:
    """What every branch must order by the models now in use, and on which night each was fitted."""
    spark, store = tables.spark, f"{work_dir}/models"
    nights = (read_store(spark, store).where(F.startswith("kind", F.lit(KIND)))
              .select("run_id", F.substring("kind", len(KIND) + 1, 10).cast("date").alias("fitted_on")).distinct())
    models = forecast_arrays(current_models(forecasting_models(spark, store, tables.model_store))).join(nights, "run_id", "left")
    planned = stock_lookup(models, tables.stock_levels).withColumn("forecast_total", array_sum(F.col("forecast")))
    return planned.select(*SERIES_KEY, "fitted_on", "n_obs", "last_date", "forecast_total", "on_hand",
                          reorder_quantity(F.col("forecast_total"), F.col("on_hand")).alias("reorder_qty"))


def nightly_restock(spark: SparkSession, data_dir: str, work_dir: str | None = None, nights: Sequence[str] = NIGHTS) -> DataFrame:
    """Run the given nights in turn and list the orders after the last one."""
    tables, work_dir = load_tables(spark, data_dir), work_dir or scratch_path(spark, "nightly")
    for night in nights:
        run_night(tables, work_dir, night)
    return orders_to_place(tables, work_dir)
