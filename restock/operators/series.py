"""Per-series views of daily sales: training rows and ordered arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.schemas import SERIES_KEY


def training_filter(units: str = "units_sold", date: str = "sale_date"):
    """Rows that can train: positive quantity (NULL and NaN excluded) and a date.

    In Spark ``NaN > 0`` is true, so NaN is excluded explicitly.
    """
    u = F.col(units)
    return u.isNotNull() & ~F.isnan(u) & (u > 0) & F.col(date).isNotNull()


def selling(daily: DataFrame) -> DataFrame:
    return daily.where(training_filter())


def sales_series(daily: DataFrame, key=SERIES_KEY, order=("sale_date",)) -> DataFrame:
    """One row per series: selling days ascending and their quantities in the same order.

    The per-series arrays are built JVM-side (``collect_list`` + ``sort_array``), which
    is bounded by the number of selling days in the window (at most one value a day).
    """
    rows = selling(daily)
    items = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order],
                                                 F.col("sale_date").alias("_d"),
                                                 F.col("units_sold").alias("_u"))))
    return (rows.groupBy(*key).agg(items.alias("_items"))
            .select(*key, F.size("_items").cast("int").alias("n_obs"),
                    F.col("_items")[0]["_d"].alias("first_date"),
                    F.element_at("_items", -1)["_d"].alias("last_date"),
                    F.col("_items")["_d"].alias("sale_dates"),
                    F.col("_items")["_u"].cast("array<double>").alias("units")))


def calendar_series(series: DataFrame) -> DataFrame:
    """Series re-expressed on the calendar: every day from ``first_date`` to ``last_date``, 0 without sales.

    Takes and returns the layout of ``sales_series`` (``units`` and ``sale_dates``
    arrays), computed per row with array functions, so a model fitted on it forecasts
    calendar days rather than selling days. Each quantity is followed by a zero for
    every day until the next sale, so the work is linear in the number of days.
    """
    following = F.concat(F.slice("sale_dates", 2, F.size("sale_dates")), F.array(F.date_add("last_date", 1)))
    gaps = F.zip_with(following, "sale_dates", F.datediff)
    filled = F.zip_with("units", gaps, lambda u, gap: F.concat(F.array(u), F.array_repeat(F.lit(0.0), gap - 1)))
    days = F.sequence("first_date", "last_date", F.expr("INTERVAL 1 DAY"))
    return series.withColumns({"units": F.flatten(filled), "sale_dates": days}).withColumn(
        "n_obs", F.size("units").cast("int"))
