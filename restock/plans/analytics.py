"""Reports over the all-branch daily sales history and current stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.operators.sales import EXPORT_BRANCHES, HOLDOUT_END, HOLDOUT_START, daily_sales
from restock.operators.series import calendar_series, sales_series, selling
from restock.operators.stock import current_stock as _current_stock
from restock.plans.history import ALL_BRANCH_SALES_HISTORY_SQL
from restock.schemas import SERIES_KEY
from restock.sources.tables import load_tables


def _history(spark, data_dir, **kw) -> DataFrame:
    return daily_sales(load_tables(spark, data_dir), **kw)


def branch_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and moved per branch and day across all products."""
    return (_history(spark, data_dir).groupBy("branch_id", "sale_date")
            .agg(F.count(F.lit(1)).alias("products"), F.sum("units_sold").alias("units_sold"),
                 F.sum("units_moved").alias("units_moved")))


def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per branch, with branch subtotals and a grand total.

    Rows are first reduced to one per (branch, month, product), so the three-level
    rollup and its distinct-product counts work on a table the size of the assortment.
    """
    per_product = (_history(spark, data_dir)
                   .groupBy("branch_id", F.trunc("sale_date", "month").alias("month"), "product_code")
                   .agg(F.sum("units_sold").alias("units_sold"), F.sum("units_moved").alias("units_moved")))
    rolled = (per_product.rollup("branch_id", "month")
              .agg(F.grouping_id().alias("gid"), F.sum("units_sold").alias("units_sold"),
                   F.sum("units_moved").alias("units_moved"),
                   F.countDistinct("product_code").alias("products")))
    level = (F.when(F.col("gid") == 0, "branch_month").when(F.col("gid") == 1, "branch")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "branch_id", "month", "units_sold", "units_moved", "products")


def top_products_per_branch(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each branch's k best-selling products; ties go to the smaller code (binary order)."""
    totals = (_history(spark, data_dir).groupBy("branch_id", "product_code")
              .agg(F.sum("units_sold").alias("units_sold")).where(F.col("units_sold").isNotNull()))
    w = Window.partitionBy("branch_id").orderBy(F.desc("units_sold"), F.asc("product_code"))
    return (totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("branch_id", "rank", "product_code", "units_sold"))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average units per selling day for each branch and ISO weekday (1 Monday .. 7 Sunday)."""
    return (_history(spark, data_dir)
            .groupBy("branch_id", (F.weekday("sale_date") + 1).cast("int").alias("weekday"))
            .agg(F.countDistinct("sale_date").alias("days"), F.sum("units_sold").alias("units_sold"))
            .withColumn("avg_units_per_day", F.col("units_sold") / F.col("days")))


def active_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products sold, and selling days, per branch and month."""
    return (selling(_history(spark, data_dir))
            .groupBy("branch_id", F.trunc("sale_date", "month").alias("month"))
            .agg(F.countDistinct("product_code").alias("products"),
                 F.countDistinct("sale_date").alias("selling_days")))


def days_since_last_sale(spark: SparkSession, data_dir: str, as_of: str = "2023-12-31") -> DataFrame:
    """Last selling day, days since then and number of selling days per branch and product."""
    return (selling(_history(spark, data_dir)).groupBy(*SERIES_KEY)
            .agg(F.max("sale_date").alias("last_sale_date"), F.count(F.lit(1)).alias("selling_days"))
            .select(*SERIES_KEY, "last_sale_date",
                    F.datediff(F.lit(as_of).cast("date"), "last_sale_date").cast("int").alias("days_since"),
                    "selling_days"))


def cold_start_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products a branch sold in January 2024 without any 2022-2023 history there."""
    return (_history(spark, data_dir, end=HOLDOUT_END).groupBy(*SERIES_KEY)
            .agg(F.sum("units_sold").alias("january_units"), F.count(F.lit(1)).alias("january_days"),
                 F.min("sale_date").alias("first_sale"))
            .where(F.col("first_sale") >= F.lit(HOLDOUT_START).cast("date")).drop("first_sale"))


def series_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series per length class ('1', '2-24', 'over 24') and their rows, per branch."""
    per_series = _history(spark, data_dir).groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("n"))
    cls = (F.when(F.col("n") == 1, "1").when(F.col("n") <= 24, "2-24").otherwise("over 24"))
    return (per_series.groupBy("branch_id", cls.alias("length_class"))
            .agg(F.count(F.lit(1)).alias("series"), F.sum("n").alias("rows")))


def training_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: rows kept by the training filter, rows dropped and why, and series sizes."""
    units = F.col("units_sold")
    is_null = units.isNull() | F.isnan(units)
    kept = ~is_null & (units > 0)
    per_series = (_history(spark, data_dir).groupBy(*SERIES_KEY)
                  .agg(F.count(F.lit(1)).alias("rows"), F.count_if(kept).alias("kept"),
                       F.count_if(~is_null & (units <= 0)).alias("non_positive"),
                       F.count_if(is_null).alias("null_units")))
    return (per_series.groupBy("branch_id")
            .agg(F.sum("rows").alias("rows"), F.sum("kept").alias("kept"),
                 F.sum("non_positive").alias("non_positive"), F.sum("null_units").alias("null_units"),
                 F.count_if(F.col("kept") >= 2).alias("trainable_series"),
                 F.count_if(F.col("kept") == 1).alias("short_series"),
                 F.count_if(F.col("kept") == 0).alias("empty_series")))


def sales_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training series as ordered arrays of selling days and quantities."""
    return sales_series(_history(spark, data_dir))


def calendar_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training series on the calendar: zero on days between first and last sale with no sale.

    Works from each series' arrays, so no join or extra shuffle is needed. Series hold
    only positive quantities, so a zero is a day without a sale.
    """
    series = calendar_series(sales_series(_history(spark, data_dir)).where(F.col("n_obs") >= 2))
    return (series.select(*SERIES_KEY, F.inline(F.arrays_zip("sale_dates", "units")).alias("day", "units_sold"))
            .withColumn("selling_day", F.col("units_sold") > 0))


def current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stock figure per branch and product, flagging conflicting source rows."""
    return _current_stock(load_tables(spark, data_dir).stock_levels)


def stock_coverage(spark: SparkSession, data_dir: str, start: str = "2023-10-03",
                   end: str = "2023-12-31", days: int = 90) -> DataFrame:
    """Days of demand that current stock covers, from sales over the last ``days`` of history.

    Only the recent window of sales is computed: the date filter reaches the ticket scan.
    """
    tables = load_tables(spark, data_dir)
    stock = _current_stock(tables.stock_levels).where(F.col("branch_id").between(1, 39))
    recent = (daily_sales(tables, start, end, EXPORT_BRANCHES).groupBy(*SERIES_KEY)
              .agg(F.sum("units_sold").alias("recent_units")))
    demand = F.col("recent_units") / F.lit(float(days))
    return (stock.join(recent, SERIES_KEY, "left")
            .withColumn("recent_units", F.coalesce("recent_units", F.lit(0.0)))
            .select(*SERIES_KEY, "on_hand", "recent_units", demand.alias("daily_demand"),
                    F.when(demand != 0, F.col("on_hand") / demand).alias("days_of_cover")))


def stock_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """History series whose stock is missing, all NULL, or negative."""
    tables = load_tables(spark, data_dir)
    series = daily_sales(tables).select(*SERIES_KEY).distinct()
    stock = _current_stock(tables.stock_levels).select(*SERIES_KEY, "on_hand", F.lit(True).alias("has_row"))
    joined = series.join(stock, SERIES_KEY, "left")
    gap = (F.when(F.col("has_row").isNull(), "missing").when(F.col("on_hand").isNull(), "null")
           .when(F.col("on_hand") < 0, "negative"))
    return (joined.select(*SERIES_KEY, gap.alias("gap"),
                          F.when(F.col("on_hand") < 0, F.col("on_hand")).alias("on_hand"))
            .where(F.col("gap").isNotNull()))


def approx_distinct_products(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products sold per branch and month (HyperLogLog++, 1% standard error).

    A fixed-size sketch per group merges map-side, so the cost does not grow with
    the number of distinct products.
    """
    return (selling(_history(spark, data_dir))
            .groupBy("branch_id", F.trunc("sale_date", "month").alias("month"))
            .agg(F.approx_count_distinct("product_code", rsd).cast("double").alias("products_estimate")))


def approx_sales_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily product sales per branch.

    Greenwald-Khanna summaries (``percentile_approx``) keep the rank error under
    n / ``accuracy`` with memory independent of n.
    """
    return (_history(spark, data_dir).where(F.col("units_sold").isNotNull()).groupBy("branch_id")
            .agg(F.count("units_sold").alias("n"),
                 F.percentile_approx("units_sold", [0.5, 0.9], accuracy).alias("q"))
            .select("branch_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_top_products(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    """Products holding at least ``threshold`` percent of their branch's units.

    Per-product totals come from one aggregation with map-side partial sums, so
    the result is exact (well inside any error bound); branch totals are a window
    over those per-product rows, not a second pass over the history.
    """
    from pyspark.sql import Window
    per_product = (_history(spark, data_dir).groupBy("branch_id", "product_code")
                   .agg(F.sum("units_sold").alias("u")).where(F.col("u").isNotNull()))
    share = F.col("u") * 100.0 / F.sum("u").over(Window.partitionBy("branch_id"))
    return (per_product.withColumn("share_estimate", share)
            .where(F.col("share_estimate") >= threshold)
            .select("branch_id", "product_code", "share_estimate"))


# ---- Reference SQL (DuckDB) for the reports above ----------------------------------

_H = f"WITH h AS ({ALL_BRANCH_SALES_HISTORY_SQL})"

BRANCH_DAILY_TOTALS_SQL = _H + """
SELECT branch_id, sale_date, COUNT(*) AS products, SUM(units_sold) AS units_sold,
       SUM(units_moved) AS units_moved
FROM h GROUP BY branch_id, sale_date"""

MONTHLY_SALES_ROLLUP_SQL = _H + """
, m AS (SELECT branch_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, product_code,
              units_sold, units_moved FROM h)
SELECT 'branch_month' AS level, branch_id, month, SUM(units_sold) AS units_sold,
       SUM(units_moved) AS units_moved, COUNT(DISTINCT product_code) AS products
FROM m GROUP BY branch_id, month
UNION ALL
SELECT 'branch', branch_id, NULL, SUM(units_sold), SUM(units_moved), COUNT(DISTINCT product_code)
FROM m GROUP BY branch_id
UNION ALL
SELECT 'total', NULL, NULL, SUM(units_sold), SUM(units_moved), COUNT(DISTINCT product_code) FROM m"""

TOP_PRODUCTS_PER_BRANCH_SQL = _H + """
, t AS (SELECT branch_id, product_code, SUM(units_sold) AS units_sold FROM h
        GROUP BY branch_id, product_code HAVING SUM(units_sold) IS NOT NULL)
SELECT branch_id, CAST(rank AS INTEGER) AS rank, product_code, units_sold FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY branch_id ORDER BY units_sold DESC,
                               product_code COLLATE "binary" ASC) AS rank FROM t)
WHERE rank <= 10"""

WEEKDAY_PROFILE_SQL = _H + """
SELECT branch_id, CAST(isodow(sale_date) AS INTEGER) AS weekday, COUNT(DISTINCT sale_date) AS days,
       SUM(units_sold) AS units_sold, SUM(units_sold) / COUNT(DISTINCT sale_date) AS avg_units_per_day
FROM h GROUP BY branch_id, isodow(sale_date)"""

ACTIVE_ASSORTMENT_SQL = _H + """
SELECT branch_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       COUNT(DISTINCT product_code) AS products, COUNT(DISTINCT sale_date) AS selling_days
FROM h WHERE units_sold > 0 GROUP BY 1, 2"""

DAYS_SINCE_LAST_SALE_SQL = _H + """
SELECT branch_id, product_code, MAX(sale_date) AS last_sale_date,
       CAST(DATE '2023-12-31' - MAX(sale_date) AS INTEGER) AS days_since, COUNT(*) AS selling_days
FROM h WHERE units_sold > 0 GROUP BY branch_id, product_code"""

SERIES_LENGTHS_SQL = _H + """
, s AS (SELECT branch_id, product_code, COUNT(*) AS n FROM h GROUP BY 1, 2)
SELECT branch_id, CASE WHEN n = 1 THEN '1' WHEN n <= 24 THEN '2-24' ELSE 'over 24' END AS length_class,
       COUNT(*) AS series, SUM(n) AS rows
FROM s GROUP BY 1, 2"""

TRAINING_ROW_AUDIT_SQL = _H + """
, s AS (SELECT branch_id, product_code, COUNT(*) AS rows,
               COUNT(*) FILTER (WHERE units_sold > 0 AND NOT isnan(units_sold)) AS kept,
               COUNT(*) FILTER (WHERE units_sold <= 0) AS non_positive,
               COUNT(*) FILTER (WHERE units_sold IS NULL OR isnan(units_sold)) AS null_units
        FROM h GROUP BY 1, 2)
SELECT branch_id, SUM(rows) AS rows, SUM(kept) AS kept, SUM(non_positive) AS non_positive,
       SUM(null_units) AS null_units, COUNT(*) FILTER (WHERE kept >= 2) AS trainable_series,
       COUNT(*) FILTER (WHERE kept = 1) AS short_series, COUNT(*) FILTER (WHERE kept = 0) AS empty_series
FROM s GROUP BY branch_id"""

SALES_SERIES_SQL = _H + """
SELECT branch_id, product_code, CAST(COUNT(*) AS INTEGER) AS n_obs, MIN(sale_date) AS first_date,
       MAX(sale_date) AS last_date, LIST(sale_date ORDER BY sale_date) AS sale_dates,
       LIST(units_sold ORDER BY sale_date) AS units
FROM h WHERE units_sold > 0 AND NOT isnan(units_sold) GROUP BY branch_id, product_code"""

CALENDAR_DAILY_SERIES_SQL = _H + """
, s AS (SELECT branch_id, product_code, sale_date, units_sold FROM h
        WHERE units_sold > 0 AND NOT isnan(units_sold)),
  span AS (SELECT branch_id, product_code, MIN(sale_date) AS f, MAX(sale_date) AS l FROM s
           GROUP BY 1, 2 HAVING COUNT(*) >= 2),
  days AS (SELECT branch_id, product_code, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day
           FROM span)
SELECT d.branch_id, d.product_code, d.day, COALESCE(s.units_sold, 0.0) AS units_sold,
       s.units_sold IS NOT NULL AS selling_day
FROM days d LEFT JOIN s ON d.branch_id = s.branch_id AND d.product_code = s.product_code
     AND d.day = s.sale_date"""

COLD_START_PRODUCTS_SQL = (
    "WITH j AS (" + ALL_BRANCH_SALES_HISTORY_SQL.replace("DATE '2022-01-01' AND DATE '2023-12-31'",
                                                        "DATE '2024-01-01' AND DATE '2024-01-31'")
    + "), h AS (" + ALL_BRANCH_SALES_HISTORY_SQL + """)
SELECT branch_id, product_code, SUM(units_sold) AS january_units, COUNT(*) AS january_days
FROM j WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.branch_id = j.branch_id AND h.product_code = j.product_code)
GROUP BY branch_id, product_code""")

CURRENT_STOCK_SQL = """
SELECT branch_id, product_code, CAST(MIN(on_hand) AS DOUBLE) AS on_hand, CAST(COUNT(*) AS INTEGER) AS rows,
       COUNT(DISTINCT on_hand) > 1 AS conflicting
FROM stock_levels GROUP BY branch_id, product_code"""

STOCK_COVERAGE_SQL = _H + """
, cs AS (SELECT branch_id, product_code, CAST(MIN(on_hand) AS DOUBLE) AS on_hand FROM stock_levels
         WHERE branch_id BETWEEN 1 AND 39 GROUP BY 1, 2),
  r AS (SELECT branch_id, product_code, SUM(units_sold) AS u FROM h
        WHERE sale_date BETWEEN DATE '2023-10-03' AND DATE '2023-12-31' GROUP BY 1, 2)
SELECT cs.branch_id, cs.product_code, cs.on_hand, COALESCE(r.u, 0.0) AS recent_units,
       COALESCE(r.u, 0.0) / 90.0 AS daily_demand,
       CASE WHEN COALESCE(r.u, 0.0) <> 0 THEN cs.on_hand / (COALESCE(r.u, 0.0) / 90.0) END AS days_of_cover
FROM cs LEFT JOIN r ON cs.branch_id = r.branch_id AND cs.product_code = r.product_code"""

STOCK_GAPS_SQL = _H + """
, s AS (SELECT DISTINCT branch_id, product_code FROM h),
  cs AS (SELECT branch_id, product_code, CAST(MIN(on_hand) AS DOUBLE) AS on_hand FROM stock_levels GROUP BY 1, 2)
SELECT s.branch_id, s.product_code,
       CASE WHEN cs.branch_id IS NULL THEN 'missing' WHEN cs.on_hand IS NULL THEN 'null' ELSE 'negative' END AS gap,
       CASE WHEN cs.on_hand < 0 THEN cs.on_hand END AS on_hand
FROM s LEFT JOIN cs ON s.branch_id = cs.branch_id AND s.product_code = cs.product_code
WHERE cs.branch_id IS NULL OR cs.on_hand IS NULL OR cs.on_hand < 0"""
