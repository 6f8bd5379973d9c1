"""The forecasting method that did best on each series' own past.

Croston's method suits products that seldom sell, ARIMA those that sell on most days. Both are
made to forecast past periods from what was known before them, and the better one forecasts on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions.metrics import array_sum
from restock.operators.fitting import demand_totals
from restock.operators.series import calendar_series
from restock.plans.daily_demand import with_sparse_demand
from restock.plans.training import HORIZON, training_series
from restock.schemas import SERIES_KEY
from restock.session import checkpoint_root

#: The first days of the periods that the methods are tried on; together, the 180 days before the forecast.
TEST_PERIODS = ("2023-07-05", "2023-08-19", "2023-10-03", "2023-11-17")
FORECAST_START = "2024-01-01"


def known_before(series: DataFrame, starts: tuple[str, ...]) -> DataFrame:
    """One row per series and start: the sales before it, and ``actual``, the units of the 45 days from it.

    A start with fewer than 2 sales before it has no row. ``last_date`` is its eve.
    """
    each_start = F.explode(F.array(*(F.lit(s).cast("date") for s in starts)))
    rows = series.select(*SERIES_KEY, "first_date", F.arrays_zip("sale_dates", "units").alias("sales"), each_start.alias("start"))
    known = F.filter("sales", lambda sale: sale["sale_dates"] < F.col("start"))
    period = F.filter("sales", lambda sale: (sale["sale_dates"] >= F.col("start"))
                      & (sale["sale_dates"] < F.date_add("start", HORIZON)))
    return (rows.withColumns({"known": known, "period": period}).where(F.size("known") >= 2)
            .select(*SERIES_KEY, "start", "first_date", F.date_sub("start", 1).alias("last_date"),
                    F.col("known.sale_dates").alias("sale_dates"), F.col("known.units").alias("units"),
                    array_sum(F.col("period.units")).alias("actual")))


def method_errors(series: DataFrame, periods: tuple[str, ...] = TEST_PERIODS) -> DataFrame:
    """Per series, how many periods both methods forecast, and the root mean square error of each."""
    tried = with_sparse_demand(known_before(series, periods)).withColumnRenamed("demand_45_days", "croston")
    forecasts = demand_totals(calendar_series(tried), [*SERIES_KEY, "start", "actual", "croston"], HORIZON)

    def error(forecast: str):
        miss = F.col(forecast) - F.col("actual")
        return F.sqrt(F.avg(miss * miss))

    return forecasts.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).cast("int").alias("periods"),
                                              error("croston").alias("croston_error"), error("demand").alias("arima_error"))


def forecast_by_best_method(series: DataFrame, periods: tuple[str, ...] = TEST_PERIODS, start: str = FORECAST_START) -> DataFrame:
    """Each series' demand in the 45 days from ``start`` by the method with the smaller past error.

    Croston's method wins ties, and serves series too young to be tried. Only where ARIMA has
    won is a model fitted to the whole series. Series need 2 sales before ``start``.
    """
    checkpoint_root(series.sparkSession)
    series = series.checkpoint()
    columns = [*SERIES_KEY, "periods", "croston_error", "arima_error", "method"]
    method = F.when(F.col("arima_error") < F.col("croston_error"), "arima").otherwise("croston")
    chosen = (known_before(series, (start,)).join(method_errors(series, periods), SERIES_KEY, "left")
              .withColumns({"periods": F.coalesce("periods", F.lit(0)), "method": method}).checkpoint())
    by_croston = with_sparse_demand(chosen.where("method = 'croston'")).select(*columns, "demand_45_days")
    by_arima = demand_totals(calendar_series(chosen.where("method = 'arima'")), columns, HORIZON)
    return by_croston.union(by_arima.select(*columns, "demand"))


def best_method_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of every branch and product in the 45 days after the training period, by its better method."""
    return forecast_by_best_method(training_series(spark, data_dir))
