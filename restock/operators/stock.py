"""Current stock per branch and product from a stock table that may hold conflicting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.operators.sales import units
from restock.schemas import SERIES_KEY


def current_stock(stock_levels: DataFrame) -> DataFrame:
    """One figure per (branch_id, product_code): the smallest non-null on_hand.

    ``rows`` counts every row, exact repeats included; ``conflicting`` flags keys with
    more than one distinct non-null value. All-null keys keep a NULL figure, which
    planning reports as unknown rather than as zero.
    """
    return (stock_levels.groupBy(*SERIES_KEY)
            .agg(F.min("on_hand").cast("double").alias("on_hand"),
                 F.count(F.lit(1)).cast("int").alias("rows"),
                 (F.countDistinct("on_hand") > 1).alias("conflicting")))


def last_counts(stock_levels: DataFrame) -> DataFrame:
    """Each product's latest count: counted_at and counted (1/10000 units), the smallest if several share the time."""
    latest = F.max(F.struct("updated_at", (-units("on_hand")).alias("less")))
    return (stock_levels.where("on_hand IS NOT NULL").groupBy(*SERIES_KEY).agg(latest.alias("last"))
            .select(*SERIES_KEY, F.col("last.updated_at").alias("counted_at"), (-F.col("last.less")).alias("counted")))


def stock_lookup(keys: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Attach on_hand to each (branch_id, product_code) of ``keys``.

    No stock row gives 0; rows that are all NULL give NULL. A match flag, not
    ``coalesce``, tells the two apart.
    """
    stock = current_stock(stock_levels).select(*SERIES_KEY, "on_hand", F.lit(True).alias("_has_stock"))
    return (keys.join(stock, SERIES_KEY, "left")
            .withColumn("on_hand", F.when(F.col("_has_stock").isNull(), F.lit(0.0))
                        .otherwise(F.col("on_hand")))
            .drop("_has_stock"))
