"""What to order, keep in reserve or move between branches, from stored and newly fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.functions.metrics import array_sum, reorder_quantity
from restock.operators.models import current_models, forecast_arrays, with_total_error
from restock.operators.stock import stock_lookup
from restock.plans.modeling import FORECAST_STEPS_SQL
from restock.plans.planning import REPORT_COLUMNS, write_report
from restock.plans.training import train, training_series
from restock.schemas import SERIES_KEY
from restock.session import scratch_path
from restock.sources.model_store import forecasting_models
from restock.sources.tables import load_tables

SERVICE_FACTOR = 1.645  # standard deviations that cover demand with 95% certainty


def retrain_and_report(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fit every series anew, store the models, and report from the store.

    ``new_model`` says whether a product's forecast comes from this run; series too
    short to fit keep their earlier model.
    """
    tables = load_tables(spark, data_dir)
    store = store or scratch_path(spark, "model_store")
    run_id = train(training_series(spark, data_dir), store, tables.model_store, at_worst_mean=True)
    models = current_models(forecasting_models(spark, store, tables.model_store))
    report = write_report(tables.plan_requests, tables.sales_uploads, models, tables.stock_levels)
    origin = models.select(*SERIES_KEY, (F.col("run_id") == run_id).alias("new_model"))
    return report.join(origin, SERIES_KEY).select(*REPORT_COLUMNS, "new_model")


def safety_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order quantities that also cover the uncertainty of the forecast.

    A model without a variance has no target and no order quantity.
    """
    tables = load_tables(spark, data_dir)
    models = with_total_error(forecast_arrays(current_models(tables.model_store)))
    planned = (stock_lookup(models, tables.stock_levels)
               .withColumn("forecast_total", array_sum(F.col("forecast")))
               .withColumn("safety_stock", SERVICE_FACTOR * F.col("total_sd"))
               .withColumn("target", F.col("forecast_total") + F.col("safety_stock")))
    order = F.when(F.col("target").isNotNull(), reorder_quantity(F.col("target"), F.col("on_hand")))
    return planned.select(*SERIES_KEY, "forecast_total", "total_sd", "safety_stock", "target", "on_hand",
                          order.alias("reorder_qty"))


def branch_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock to move from branches that won't need it to branches that will run short.

    Per product, the spare units of all senders are laid end to end in branch order, and
    so are the shortages. A new transfer starts wherever a sender or a receiver starts,
    so one pass over these starting points pairs them, whatever the number of branches.
    """
    tables = load_tables(spark, data_dir)
    demand = (forecast_arrays(current_models(tables.model_store))
              .select(*SERIES_KEY, array_sum(F.col("forecast")).alias("demand"))
              .where("demand is not null and not isnan(demand) and abs(demand) < double('infinity')"))
    # Exact decimals: a difference just under a whole number must not lose a unit. No stock
    # comes near the bound on demand, so it changes no transfer.
    exact = F.round(F.greatest(F.least("demand", F.lit(1e30)), F.lit(0.0)), 4).try_cast("decimal(36,4)")
    gap = F.col("on_hand").cast("decimal(36,4)") - exact
    sides = (stock_lookup(demand, tables.stock_levels).where("on_hand is not null").withColumn("gap", gap)
             .select("product_code", "branch_id", (F.col("gap") > 0).alias("sends"),
                     F.floor(F.abs("gap")).alias("spare"), F.ceil(F.abs("gap")).alias("short"))
             .withColumn("quantity", F.when(F.col("sends"), F.col("spare")).otherwise(F.col("short")))
             .where("quantity > 0"))
    in_order = Window.partitionBy("product_code", "sends").orderBy("branch_id")
    starts = (sides.withColumn("start", F.sum("quantity").over(in_order) - F.col("quantity"))
              .groupBy("product_code", "start")
              .agg(F.max(F.when(F.col("sends"), F.col("branch_id"))).alias("sender"),
                   F.max(F.when(~F.col("sends"), F.col("branch_id"))).alias("receiver"),
                   F.sum(F.when(F.col("sends"), F.col("quantity"))).alias("spare"),
                   F.sum(F.when(~F.col("sends"), F.col("quantity"))).alias("short")))
    product, along = Window.partitionBy("product_code"), Window.partitionBy("product_code").orderBy("start")
    movable = F.least(F.coalesce(F.sum("spare").over(product), F.lit(0)),
                      F.coalesce(F.sum("short").over(product), F.lit(0)))
    end = F.least(F.lead("start").over(along), movable)
    return (starts.select("product_code", F.last("sender", ignorenulls=True).over(along).alias("from_branch_id"),
                          F.last("receiver", ignorenulls=True).over(along).alias("to_branch_id"),
                          (end - F.col("start")).alias("units"))
            .where("units > 0").withColumn("units", F.col("units").cast("bigint")))


# ---- Reference SQL (DuckDB) ------------------------------------------------------------

BRANCH_TRANSFERS_SQL = f"""
WITH fs AS ({FORECAST_STEPS_SQL}),
d AS (SELECT branch_id, product_code, list_reduce(list(forecast ORDER BY step), lambda a, b: a + b) AS total
      FROM fs GROUP BY ALL),
st AS (SELECT branch_id, product_code, MIN(on_hand) AS on_hand FROM stock_levels GROUP BY ALL),
g AS (SELECT d.branch_id, d.product_code,
             CASE WHEN st.branch_id IS NULL THEN 0 ELSE st.on_hand END
               - CAST(greatest(round(total, 4), 0) AS DECIMAL(28, 4)) AS gap
      FROM d LEFT JOIN st ON d.branch_id = st.branch_id AND d.product_code = st.product_code
      WHERE isfinite(total)),
q AS (SELECT *, gap > 0 AS sends, CASE WHEN gap > 0 THEN floor(gap) ELSE ceil(-gap) END AS n FROM g),
r AS (SELECT *, SUM(n) OVER (PARTITION BY product_code, sends ORDER BY branch_id) AS hi FROM q WHERE n > 0)
SELECT s.product_code, s.branch_id AS from_branch_id, t.branch_id AS to_branch_id,
       CAST(least(s.hi, t.hi) - greatest(s.hi - s.n, t.hi - t.n) AS BIGINT) AS units
FROM r s JOIN r t ON s.product_code = t.product_code AND s.sends AND NOT t.sends
WHERE least(s.hi, t.hi) > greatest(s.hi - s.n, t.hi - t.n)"""
