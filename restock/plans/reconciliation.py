"""Daily forecasts of products, branches and the whole chain that add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators.sales import EXPORT_BRANCHES, HISTORY_END, HISTORY_START, daily_sales
from restock.operators.series import selling
from restock.schemas import SERIES_KEY
from restock.session import checkpoint_root
from restock.sources.tables import load_tables

FORECAST_START, FORECAST_END = "2024-01-01", "2024-02-14"
#: The days after which a sale counts half: single series are sparse and need a longer memory than sums.
SERIES_HALF_LIFE, SUM_HALF_LIFE = 120, 45
LEVELS = [["branch_id", "product_code"], ["branch_id"], ["product_code"], []]
MEMBER = ["level", *SERIES_KEY]


def at_every_level(rows: DataFrame, *also: str, **sums: Column) -> DataFrame:
    """``sums`` for each branch and product, each branch, each product and the chain, by ``also`` too.

    ``level`` names the kind of sum; what is summed over is null.
    """
    totals = rows.groupingSets([[*level, *also] for level in LEVELS], *SERIES_KEY, *also).agg(
        F.grouping("branch_id").alias("all_branches"), F.grouping("product_code").alias("all_products"),
        *(total.alias(name) for name, total in sums.items()))
    level = (F.when(F.expr("all_branches + all_products = 2"), "chain").when(F.col("all_products") == 1, "branch")
             .when(F.col("all_branches") == 1, "product").otherwise("series"))
    return totals.select(level.alias("level"), *SERIES_KEY, *also, *sums)


def weekdays(value) -> Column:
    """An array with one value for each day of the week, Monday first."""
    return F.array(*(value(day) for day in range(7)))


def _weights(half_life: int, step: int, count: Column) -> Column:
    """The sum of ``count`` weights that are ``step`` days apart, the latest being 1."""
    left = 0.5 ** (step / half_life)
    return (1 - F.pow(F.lit(left), count)) / (1 - left)


def base_forecasts(history: DataFrame, end: str) -> DataFrame:
    """Per member of each level, its expected sales on each weekday (``base``), from its own sales alone.

    Sums follow the recent average of the same weekday, single series that of all days. Both
    weigh older days less and count days without sales since the first one as 0.
    """
    age = F.datediff(F.lit(end), "sale_date")
    old = history.withColumns({"recent": F.col("units_sold") * F.pow(F.lit(0.5), age / SUM_HALF_LIFE),
                               "steady": F.col("units_sold") * F.pow(F.lit(0.5), age / SERIES_HALF_LIFE)})
    sums = at_every_level(old, first_day=F.min("sale_date"), steady=F.sum("steady"), recent=weekdays(
        lambda day: F.coalesce(F.sum(F.when(F.weekday("sale_date") == day, F.col("recent"))), F.lit(0.0))))
    days = F.datediff(F.lit(end), "first_day") + 1
    steady = F.col("steady") / _weights(SERIES_HALF_LIFE, 1, days)

    def on(day):
        last = F.pmod(F.weekday(F.lit(end).cast("date")) - day, F.lit(7))  # how long ago this weekday was last
        weights = F.pow(F.lit(0.5), last / SUM_HALF_LIFE) * _weights(SUM_HALF_LIFE, 7, F.floor((days - 1 - last) / 7) + 1)
        return F.when((F.col("level") != "series") & (days > last), F.get("recent", F.lit(day)) / weights).otherwise(steady)

    return sums.select(*MEMBER, weekdays(on).alias("base"))


def reconcile(base: DataFrame) -> DataFrame:
    """Add ``forecast``, the base forecasts adjusted so that every sum equals that of its series.

    Each level's view of a day is handed down to the series in proportion to their own forecasts,
    and the four views are averaged (Hollyman, Petropoulos and Tipping, 2021). Sums are then those
    of the adjusted series. This takes one join for each level and no matrix, so it holds for any
    number of products.
    """
    series = base.where("level = 'series'").select(*SERIES_KEY, F.get("base", F.lit(0)).alias("own"))
    chain = base.where("level = 'chain'").select("base").first()
    total = series.agg(F.sum("own")).first()[0]
    if not chain:
        return base.withColumn("forecast", F.col("base"))

    def share(level: str, key: str) -> DataFrame:
        known = series.groupBy(key).agg(F.sum("own").alias("known")).join(base.where(F.col("level") == level).select(key, "base"), key)
        return known.select(key, F.transform("base", lambda x: x / F.col("known")).alias(level))

    views = series.join(share("branch", "branch_id"), "branch_id").join(share("product", "product_code"), "product_code")
    chain = F.array(*(F.lit(x / total) for x in chain.base))
    adjusted = at_every_level(views, forecast=weekdays(lambda day: F.sum(F.col("own") * (
        1 + F.get("branch", F.lit(day)) + F.get("product", F.lit(day)) + F.get(chain, F.lit(day))) / 4)))
    same = [base[c].eqNullSafe(adjusted[c]) for c in MEMBER]
    return base.join(adjusted, same).select(*(base[c] for c in MEMBER), "base", "forecast")


def reconciled_forecasts(spark: SparkSession, data_dir: str, start: str = FORECAST_START, end: str = FORECAST_END) -> DataFrame:
    """Each member's forecast for every day, before and after adjusting, beside what it then sold."""
    checkpoint_root(spark)
    daily = selling(daily_sales(load_tables(spark, data_dir), HISTORY_START, end, EXPORT_BRANCHES)).checkpoint()
    history = daily.where(F.col("sale_date") <= HISTORY_END)
    known = history.select(*SERIES_KEY).distinct()
    actual = at_every_level(daily.where(F.col("sale_date") >= start).join(known, SERIES_KEY, "left_semi")
                            .withColumnRenamed("sale_date", "day"), "day", actual=F.sum("units_sold"))
    day = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
    forecasts = reconcile(base_forecasts(history, HISTORY_END).checkpoint()).withColumn("day", day)
    same = [forecasts[c].eqNullSafe(actual[c]) for c in [*MEMBER, "day"]]
    return forecasts.join(actual, same, "left").select(
        *(forecasts[c] for c in MEMBER), forecasts["day"], F.get("base", F.weekday(forecasts["day"])).alias("base_forecast"),
        F.get("forecast", F.weekday(forecasts["day"])).alias("forecast"), F.coalesce("actual", F.lit(0.0)).alias("actual"))


def reconciliation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each level's error in percent of its sales, before and after its forecasts were made to add up."""
    off = lambda c: 100 * F.sum(F.abs(F.col(c) - F.col("actual"))) / F.sum("actual")
    return reconciled_forecasts(spark, data_dir).groupBy("level").agg(
        F.count("*").alias("forecasts"), F.sum("actual").alias("units_sold"), off("base_forecast").alias("error_before"),
        off("forecast").alias("error_after"))
