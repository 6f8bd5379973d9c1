"""Demand per calendar day: for deliveries that arrive on a date, and for products that seldom sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions.metrics import array_sum, reorder_quantity
from restock.operators.models import current_models, forecast_arrays
from restock.operators.series import calendar_series
from restock.operators.stock import stock_lookup
from restock.plans.analytics import SALES_SERIES_SQL
from restock.plans.training import train, training_series
from restock.schemas import SERIES_KEY
from restock.session import scratch_path
from restock.sources import model_store
from restock.sources.tables import load_tables

SMOOTHING = 0.1


def calendar_models(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fit a model to every series of at least 2 sales, days without sales included.

    The models join ``store`` as a run of kind 'calendar', which selling-day jobs ignore.
    """
    store = store or scratch_path(spark, "calendar_model_store")
    series = calendar_series(training_series(spark, data_dir).where("n_obs >= 2"))
    run_id = train(series, store, load_tables(spark, data_dir).model_store, kind="calendar",
                   at_worst_mean=True)
    return current_models(model_store.read_store(spark, store).where(F.col("job") == run_id))


def calendar_forecast(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Forecast sales for each of the 45 days after a series' last sale."""
    return (forecast_arrays(calendar_models(spark, data_dir, store))
            .select(*SERIES_KEY, "last_date", F.posexplode("forecast").alias("place", "forecast"))
            .select(*SERIES_KEY, (F.col("place") + 1).alias("step"),
                    F.date_add("last_date", F.col("place") + 1).alias("day"), "forecast"))


def reorder_by_lead_time(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """What to order now so that stock lasts until the next delivery.

    Each forecast runs for as many days as that delivery takes. Without a known lead
    time or stock there is no order quantity, but the series stays in the report.
    """
    tables = load_tables(spark, data_dir)
    models = calendar_models(spark, data_dir, store).join(tables.lead_times, SERIES_KEY, "left")
    demand = F.when(F.col("lead_days") < 1, 0.0).when(F.col("lead_days") >= 1, array_sum(F.col("forecast")))
    planned = forecast_arrays(models, "greatest(lead_days, 1)").select(*SERIES_KEY, "lead_days", demand.alias("demand"))
    order = F.when(F.col("demand").isNotNull(), reorder_quantity(F.col("demand"), F.col("on_hand")))
    return stock_lookup(planned, tables.stock_levels).select(*SERIES_KEY, "lead_days", "demand", "on_hand",
                                                             order.alias("reorder_qty"))


def _smoothed(values):
    """Exponential smoothing that starts at the first value."""
    return F.aggregate(F.slice(values, 2, F.size(values)), F.element_at(values, 1),
                       lambda level, x: level + SMOOTHING * (x - level))


def with_sparse_demand(series: DataFrame) -> DataFrame:
    """Add demand by Croston's method to series of at least 2 sales: smooth the size of sales and the days between them apart.

    Their ratio, less the Syntetos-Boylan correction for its bias, is the demand per day.
    """
    gaps = F.zip_with(F.slice("sale_dates", 2, F.size("sale_dates") - 1),
                      F.slice("sale_dates", 1, F.size("sale_dates") - 1),
                      lambda day, before: F.datediff(day, before).cast("double"))
    daily = (1 - SMOOTHING / 2) * F.col("size") / F.col("gap")
    return (series.withColumn("gaps", gaps)
            .withColumns({"size": _smoothed(F.col("units")), "gap": _smoothed(F.col("gaps"))}).drop("gaps")
            .withColumn("daily_demand", daily).withColumn("demand_45_days", 45 * F.col("daily_demand")))


def sparse_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand of every series with at least 2 sales, by Croston's method."""
    return with_sparse_demand(training_series(spark, data_dir).where("n_obs >= 2")).select(
        *SERIES_KEY, "n_obs", "last_date", "size", "gap", "daily_demand", "demand_45_days")


# ---- Reference SQL (DuckDB) ------------------------------------------------------------

SPARSE_DEMAND_FORECAST_SQL = f"""
WITH s AS ({SALES_SERIES_SQL}),
g AS (SELECT *, list_transform(range(2, n_obs + 1),
                               lambda i: CAST(date_diff('day', sale_dates[i - 1], sale_dates[i]) AS DOUBLE)) AS gaps
      FROM s WHERE n_obs >= 2),
c AS (SELECT branch_id, product_code, n_obs, last_date,
             list_reduce(units, lambda level, x: level + 0.1 * (x - level)) AS size,
             list_reduce(gaps, lambda level, x: level + 0.1 * (x - level)) AS gap FROM g)
SELECT *, 0.95 * size / gap AS daily_demand, 45 * (0.95 * size / gap) AS demand_45_days FROM c"""
