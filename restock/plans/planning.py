"""Planning requests: uploads, validation, the replenishment report and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions.dates import period_label
from restock.functions.metrics import array_sum, mape, mape_label, reorder_quantity
from restock.operators import uploads as U
from restock.operators.models import current_models, forecast_arrays
from restock.operators.stock import stock_lookup
from restock.plans.modeling import CURRENT_MODELS_SQL, FORECAST_STEPS_SQL
from restock.schemas import SERIES_KEY
from restock.session import scratch_path
from restock.sources.csv_records import read_lines
from restock.sources.model_store import forecasting_models
from restock.sources.sales_csv import read_uploaded_files
from restock.sources.tables import load_tables

REPORT_WINDOW = 24
HORIZON = 45
REPORT_COLUMNS = ["upload_id", "branch_id", "product_code", "product_name", "on_hand", "forecast_total",
                  "reorder_qty", "mape", "model", "period_start", "period_end", "mape_label"]


def plan_request_validation(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Parsed planning periods per request; unreadable start dates go to a quarantine table."""
    checked = U.validate_requests(load_tables(spark, data_dir).plan_requests).checkpoint()
    checked.where(F.col("verdict") == "invalid").write.mode("overwrite").parquet(
        quarantine_dir or scratch_path(spark, "request_quarantine"))
    return checked


def sales_upload_ingest(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed upload rows with their use; rows with unreadable non-empty dates are quarantined."""
    typed = U.ingest_uploads(load_tables(spark, data_dir).sales_uploads).checkpoint()
    bad = F.col("sale_date").isNull() & F.col("raw_sale_date").isNotNull() & (F.trim("raw_sale_date") != "")
    typed.where(bad).write.mode("overwrite").parquet(quarantine_dir or scratch_path(spark, "upload_quarantine"))
    return typed.drop("raw_sale_date")


def upload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.upload_profile(load_tables(spark, data_dir).sales_uploads)


def upload_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return U.unknown_codes(t.sales_uploads, t.products)


def recent_observations(spark: SparkSession, data_dir: str, window: int = REPORT_WINDOW) -> DataFrame:
    """The last rows of each product per file, in file order, as planning uses them."""
    rows = load_tables(spark, data_dir).sales_uploads.where(F.col("product_code").isNotNull())
    return U.recent_rows(rows, window).select("upload_id", "product_code", "row_seq", "recency", "units_sold")


def products_in_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.products_in_upload(load_tables(spark, data_dir).sales_uploads)


def search_products(products: DataFrame, text: str, columns=("product_name",)) -> DataFrame:
    """Catalogue rows whose searched columns contain ``text`` as a literal substring.

    Both sides are upper-cased by Unicode rules, so case is ignored but accents are
    not; '%' and '_' are ordinary characters. Empty text returns every row.
    """
    if text == "":
        return products
    needle = F.upper(F.lit(text))
    cond = None
    for c in columns:
        hit = F.coalesce(F.upper(F.col(c)).contains(needle), F.lit(False))
        cond = hit if cond is None else (cond | hit)
    return products.where(cond)


def product_search(spark: SparkSession, data_dir: str, text: str = "cápsulas") -> DataFrame:
    return search_products(load_tables(spark, data_dir).products, text).select("product_code", "product_name")


def _valid_requests(tables) -> DataFrame:
    return U.validate_requests(tables.plan_requests).where(F.col("verdict") != "invalid")


def replenish(requests: DataFrame, uploads: DataFrame, models: DataFrame, stock_levels: DataFrame,
              window: int = REPORT_WINDOW, horizon: int = HORIZON) -> DataFrame:
    """The replenishment report for the given requests.

    Per request and uploaded product: the product's last ``window`` rows (file order)
    must number at least 2, and its (branch, product) must have a current model that
    can forecast. The forecast comes from the stored model alone; uploaded quantities
    only select and name products. Stock is one join, not a lookup per product.
    """
    rows = U.upload_rows_for_requests(uploads, requests)
    recent = U.recent_rows(rows, window)
    per_product = (recent.groupBy("upload_id", "branch_id", "product_code")
                   .agg(F.count(F.lit(1)).alias("n_recent"),
                        F.sort_array(F.collect_list(F.struct("row_seq", "units_sold"))).alias("_r"))
                   .where(F.col("n_recent") >= 2)
                   .withColumn("actuals", F.col("_r")["units_sold"]).drop("_r"))
    names = rows.groupBy("upload_id", "product_code").agg(F.min_by("product_name", "row_seq").alias("product_name"))
    fc = forecast_arrays(models, horizon).select(*SERIES_KEY, "forecast")
    scored = (per_product.join(fc, SERIES_KEY, "inner")
              .join(names, ["upload_id", "product_code"], "inner"))
    with_stock = stock_lookup(scored, stock_levels)
    total = array_sum(F.col("forecast"))
    m = mape(F.col("actuals"), F.slice("forecast", 1, F.size("actuals")))
    gated = F.when(F.size("actuals") == F.size("forecast"), m)
    return (with_stock
            .select("upload_id", "branch_id", "product_code", "product_name", "on_hand",
                    total.alias("forecast_total"), "forecast", gated.alias("mape"))
            .withColumn("reorder_qty", reorder_quantity(F.col("forecast_total"), F.col("on_hand")))
            .join(requests.select("upload_id", "period_start", "period_end"), "upload_id", "inner")
            .select("upload_id", "branch_id", "product_code", "product_name", "on_hand", "forecast_total",
                    "reorder_qty", "mape", F.lit("ARIMA").alias("model"),
                    period_label(F.col("period_start")).alias("period_start"),
                    period_label(F.col("period_end")).alias("period_end"),
                    mape_label(F.col("mape")).alias("mape_label")))


def _report(tables) -> DataFrame:
    return replenish(_valid_requests(tables), tables.sales_uploads, current_models(tables.model_store),
                     tables.stock_levels)


def write_report(requests: DataFrame, uploads: DataFrame, models: DataFrame, stock_levels: DataFrame,
                 out_dir: str | None = None) -> DataFrame:
    """Write the replenishment report of ``requests`` and read it back.

    Writes ``out_dir/report``, one table ordered by upload_id (range-partitioned, so
    readers prune by file statistics), and ``out_dir/quarantine`` with the requests
    whose start date cannot be read, raw text included; those requests are skipped
    rather than failing the run.
    """
    spark = requests.sparkSession
    out_dir = out_dir or scratch_path(spark, "replenishment")
    checked = U.validate_requests(requests)
    checked.where(F.col("verdict") == "invalid").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    report = replenish(checked.where(F.col("verdict") != "invalid"), uploads, models, stock_levels)
    (report.repartitionByRange("upload_id").sortWithinPartitions("upload_id", "product_code")
     .write.mode("overwrite").parquet(f"{out_dir}/report"))
    return spark.read.parquet(f"{out_dir}/report").select(*REPORT_COLUMNS)


def replenishment_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         store: str | None = None) -> DataFrame:
    """Stock, 45-step demand and reorder quantity per request and uploaded product.

    Forecasts come from the latest models of the source tables and, if given, of ``store``,
    where training jobs put theirs.
    """
    tables = load_tables(spark, data_dir)
    models = current_models(forecasting_models(spark, store, tables.model_store))
    return write_report(tables.plan_requests, tables.sales_uploads, models, tables.stock_levels, out_dir)


def plan_uploaded_file(spark: SparkSession, data_dir: str, file: str, branch_id: int, start_date: str = "",
                       out_dir: str | None = None, store: str | None = None) -> DataFrame:
    """The report for one sales CSV, a branch and a start date as typed (empty: today)."""
    tables = load_tables(spark, data_dir)
    request = spark.range(1).select(F.col("id").alias("upload_id"), F.lit(branch_id).cast("bigint").alias("branch_id"),
                                    F.lit(start_date).alias("start_date"), F.localtimestamp().alias("submitted_at"))
    upload = read_lines(spark, file).withColumn("upload_id", F.lit(0).cast("bigint"))
    models = current_models(forecasting_models(spark, store, tables.model_store))
    return write_report(request, read_uploaded_files(upload), models, tables.stock_levels, out_dir)


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One heading line per valid request, whether or not it reported anything."""
    tables = load_tables(spark, data_dir)
    counts = _report(tables).groupBy("upload_id").agg(F.count(F.lit(1)).cast("int").alias("products"))
    return (_valid_requests(tables).join(counts, "upload_id", "left")
            .select("upload_id", "branch_id", F.coalesce("products", F.lit(0)).alias("products"),
                    (F.coalesce("products", F.lit(0)) > 0).alias("has_results"),
                    period_label(F.col("period_start")).alias("period_start"),
                    period_label(F.col("period_end")).alias("period_end")))


def reorder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the report per request that reported at least one product."""
    report = _report(load_tables(spark, data_dir))
    return report.groupBy("upload_id", "branch_id").agg(
        F.count(F.lit(1)).alias("products"), F.sum("forecast_total").alias("total_forecast"),
        F.sum("reorder_qty").alias("total_reorder"), F.count_if(F.col("reorder_qty") > 0).alias("to_reorder"),
        F.count_if(F.col("on_hand").isNull()).alias("unknown_stock"))


def series_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each uploaded product of a valid request did or did not reach the report."""
    tables = load_tables(spark, data_dir)
    rows = U.upload_rows_for_requests(tables.sales_uploads, _valid_requests(tables))
    per_product = rows.groupBy("upload_id", "branch_id", "product_code").agg(
        F.count(F.lit(1)).cast("int").alias("rows"))
    models = current_models(tables.model_store)
    can = forecast_arrays(models).select(*SERIES_KEY, F.lit(True).alias("can_forecast"))
    flags = models.select(*SERIES_KEY, F.lit(True).alias("has_model")).join(can, SERIES_KEY, "left")
    status = (F.when(F.col("rows") < 2, "too_short").when(F.col("has_model").isNull(), "no_model")
              .when(F.col("can_forecast").isNull(), "forecast_failed").otherwise("reported"))
    return (per_product.join(flags, SERIES_KEY, "left")
            .select("upload_id", "branch_id", "product_code", "rows", status.alias("status")))


# ---- Reference SQL (DuckDB) ------------------------------------------------------------

_REQUESTS_SQL = """
SELECT upload_id, branch_id, start_date,
       CASE WHEN start_date IS NULL OR trim(start_date) = '' THEN 'defaulted'
            WHEN regexp_full_match(start_date, '\\d{4}-\\d{1,2}-\\d{1,2}')
                 AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL THEN 'ok'
            ELSE 'invalid' END AS verdict,
       CASE WHEN start_date IS NULL OR trim(start_date) = '' THEN CAST(submitted_at AS DATE)
            WHEN regexp_full_match(start_date, '\\d{4}-\\d{1,2}-\\d{1,2}')
            THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS period_start
FROM plan_requests"""

PLAN_REQUEST_VALIDATION_SQL = f"""
SELECT upload_id, branch_id, start_date, verdict, period_start,
       CAST(period_start + INTERVAL 45 DAY AS DATE) AS period_end
FROM ({_REQUESTS_SQL})"""

_ISO = "CASE WHEN regexp_full_match(sale_date, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END"

SALES_UPLOAD_INGEST_SQL = f"""
SELECT upload_id, row_seq, product_code, product_name,
       CASE WHEN isnan(units_sold) THEN NULL ELSE units_sold END AS units_sold,
       {_ISO} AS sale_date, branch_id, units_moved,
       CASE WHEN product_code IS NULL THEN 'rejected'
            WHEN units_sold > 0 AND NOT isnan(units_sold) AND {_ISO} IS NOT NULL THEN 'training'
            ELSE 'planning_only' END AS verdict
FROM sales_uploads"""

UPLOAD_PROFILE_SQL = f"""
WITH t AS (SELECT upload_id, row_seq, product_code, units_sold, {_ISO} AS d FROM sales_uploads),
     o AS (SELECT upload_id, COUNT(*) FILTER (WHERE d < prev) AS breaks FROM (
             SELECT upload_id, d, LAG(d) OVER (PARTITION BY upload_id ORDER BY row_seq) AS prev
             FROM t WHERE d IS NOT NULL) GROUP BY upload_id)
SELECT t.upload_id, COUNT(*) AS rows, COUNT(DISTINCT product_code) AS products, MIN(d) AS first_date,
       MAX(d) AS last_date, COALESCE(MAX(o.breaks), 0) = 0 AS date_ordered,
       COUNT(*) FILTER (WHERE d IS NULL) AS bad_dates,
       COUNT(*) FILTER (WHERE units_sold IS NULL OR isnan(units_sold) OR units_sold <= 0) AS non_positive
FROM t LEFT JOIN o ON t.upload_id = o.upload_id GROUP BY t.upload_id"""

UPLOAD_UNKNOWN_CODES_SQL = """
WITH u AS (SELECT upload_id, product_code, COUNT(*) AS rows FROM sales_uploads
           WHERE product_code IS NOT NULL GROUP BY 1, 2),
     v AS (SELECT regexp_replace(product_code, '^0+', '') AS s,
                  LIST(product_code ORDER BY product_code COLLATE "binary") AS c
           FROM products GROUP BY 1)
SELECT u.upload_id, u.product_code, u.rows, COALESCE(v.c, []::VARCHAR[]) AS candidates
FROM u LEFT JOIN v ON regexp_replace(u.product_code, '^0+', '') = v.s
WHERE u.product_code NOT IN (SELECT product_code FROM products)"""

RECENT_OBSERVATIONS_SQL = """
SELECT upload_id, product_code, row_seq, CAST(recency AS INTEGER) AS recency, units_sold FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY upload_id, product_code ORDER BY row_seq DESC) AS recency
  FROM sales_uploads WHERE product_code IS NOT NULL) WHERE recency <= 24"""

PRODUCTS_IN_UPLOAD_SQL = """
WITH p AS (SELECT upload_id, product_code, MIN(row_seq) AS first_row_seq, CAST(COUNT(*) AS INTEGER) AS rows,
                  list(product_name ORDER BY row_seq)[1] AS first_name
           FROM sales_uploads WHERE product_code IS NOT NULL GROUP BY 1, 2)
SELECT upload_id, product_code,
       CAST(ROW_NUMBER() OVER (PARTITION BY upload_id ORDER BY first_row_seq) AS INTEGER) AS position,
       first_row_seq, rows, first_name
FROM p"""

PRODUCT_SEARCH_SQL = """
SELECT product_code, product_name FROM products
WHERE contains(upper(product_name), upper('cápsulas'))"""

_VALID_REQUESTS_SQL = f"SELECT * FROM ({PLAN_REQUEST_VALIDATION_SQL}) WHERE verdict <> 'invalid'"

_REPORT_BASE_SQL = f"""
WITH fs AS ({FORECAST_STEPS_SQL}),
ft AS (SELECT branch_id, product_code, list_reduce(list(forecast ORDER BY step), lambda a, b: a + b) AS total
       FROM fs GROUP BY branch_id, product_code),
req AS ({_VALID_REQUESTS_SQL}),
pp AS (SELECT u.upload_id, r.branch_id, u.product_code, COUNT(*) AS n,
              list(u.product_name ORDER BY u.row_seq)[1] AS product_name
       FROM sales_uploads u JOIN req r ON u.upload_id = r.upload_id
       WHERE u.product_code IS NOT NULL GROUP BY 1, 2, 3),
st AS (SELECT branch_id, product_code, CAST(MIN(on_hand) AS DOUBLE) AS on_hand FROM stock_levels GROUP BY 1, 2),
rep AS (
  SELECT pp.upload_id, pp.branch_id, pp.product_code, pp.product_name,
         CASE WHEN st.branch_id IS NULL THEN 0.0 ELSE st.on_hand END AS on_hand,
         ft.total AS forecast_total,
         CASE WHEN st.branch_id IS NOT NULL AND st.on_hand IS NULL THEN NULL
              WHEN isnan(ft.total) THEN 0.0
              ELSE greatest(0.0, ft.total - COALESCE(st.on_hand, 0.0)) END AS reorder_qty,
         CAST(NULL AS DOUBLE) AS mape, 'ARIMA' AS model,
         strftime(req.period_start, '%Y-%m-%d') AS period_start, strftime(req.period_end, '%Y-%m-%d') AS period_end,
         'No disponible' AS mape_label
  FROM pp JOIN ft ON pp.branch_id = ft.branch_id AND pp.product_code = ft.product_code
  JOIN req ON pp.upload_id = req.upload_id
  LEFT JOIN st ON pp.branch_id = st.branch_id AND pp.product_code = st.product_code
  WHERE pp.n >= 2)"""

REPLENISHMENT_REPORT_SQL = _REPORT_BASE_SQL + " SELECT * FROM rep"

REORDER_TOTALS_SQL = _REPORT_BASE_SQL + """
SELECT upload_id, branch_id, COUNT(*) AS products, SUM(forecast_total) AS total_forecast,
       SUM(reorder_qty) AS total_reorder, COUNT(*) FILTER (WHERE reorder_qty > 0) AS to_reorder,
       COUNT(*) FILTER (WHERE on_hand IS NULL) AS unknown_stock
FROM rep GROUP BY upload_id, branch_id"""

REPORT_SUMMARY_SQL = _REPORT_BASE_SQL + """
SELECT req.upload_id, req.branch_id, CAST(COUNT(rep.product_code) AS INTEGER) AS products,
       COUNT(rep.product_code) > 0 AS has_results,
       strftime(req.period_start, '%Y-%m-%d') AS period_start, strftime(req.period_end, '%Y-%m-%d') AS period_end
FROM req LEFT JOIN rep ON req.upload_id = rep.upload_id
GROUP BY req.upload_id, req.branch_id, req.period_start, req.period_end"""

SERIES_STATUS_SQL = f"""
WITH req AS ({_VALID_REQUESTS_SQL}),
cm AS ({CURRENT_MODELS_SQL}),
pp AS (SELECT u.upload_id, r.branch_id, u.product_code, CAST(COUNT(*) AS INTEGER) AS rows
       FROM sales_uploads u JOIN req r ON u.upload_id = r.upload_id
       WHERE u.product_code IS NOT NULL GROUP BY 1, 2, 3)
SELECT pp.upload_id, pp.branch_id, pp.product_code, pp.rows,
       CASE WHEN pp.rows < 2 THEN 'too_short' WHEN cm.branch_id IS NULL THEN 'no_model'
            WHEN cm.p IS NULL OR cm.d IS NULL OR cm.q IS NULL
              OR len(COALESCE(cm.last_values, [])) < cm.p + cm.d OR len(COALESCE(cm.last_residuals, [])) < cm.q
              OR len(COALESCE(cm.ar, [])) < cm.p OR len(COALESCE(cm.ma, [])) < cm.q THEN 'forecast_failed'
            ELSE 'reported' END AS status
FROM pp LEFT JOIN cm ON pp.branch_id = cm.branch_id AND pp.product_code = cm.product_code"""
