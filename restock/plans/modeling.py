"""Model-store jobs: the models in use, their history, and forecasts from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import models as M
from restock.sources.tables import load_tables


def current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest successful model of each branch and product."""
    return M.current_models(load_tables(spark, data_dir).model_store)


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training history per series: runs, latest outcome, run in use and staleness."""
    return M.model_registry(load_tables(spark, data_dir).model_store)


def arima_forecast(spark: SparkSession, data_dir: str, horizon: int = 45) -> DataFrame:
    """Point forecasts for ``horizon`` selling days from every current model."""
    return M.arima_forecast(M.current_models(load_tables(spark, data_dir).model_store), horizon)


# ---- Reference SQL (DuckDB) ------------------------------------------------------------

CURRENT_MODELS_SQL = """
SELECT branch_id, product_code, run_id, trained_at, p, d, q, mean, ar, ma, sigma2, aic, n_obs, last_date,
       last_values, last_residuals
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY branch_id, product_code ORDER BY run_id DESC) AS rn
      FROM model_store WHERE status = 'ok') WHERE rn = 1"""

MODEL_REGISTRY_SQL = """
SELECT branch_id, product_code, CAST(COUNT(*) AS INTEGER) AS runs, MAX(run_id) AS latest_run_id,
       arg_max(status, run_id) AS latest_status, MAX(run_id) FILTER (WHERE status = 'ok') AS current_run_id,
       COALESCE(MAX(run_id) FILTER (WHERE status = 'ok') <> MAX(run_id), false) AS stale
FROM model_store GROUP BY branch_id, product_code"""

# Forecasts from every current model, replayed step by step with a recursive CTE in the
# same arithmetic order as ``forecast_path`` (left folds, sequential integration).
FORECAST_STEPS_SQL = """
WITH RECURSIVE cm AS (""" + CURRENT_MODELS_SQL + """),
m AS (
  SELECT branch_id, product_code, run_id, p, d, q, COALESCE(mean, 0.0) AS mu, ar, ma,
         COALESCE(last_values, []) AS y, COALESCE(last_residuals, []) AS e0,
         list_transform(range(2, len(COALESCE(last_values, [])) + 1),
                        lambda i: last_values[i] - last_values[i - 1]) AS w1
  FROM cm WHERE p IS NOT NULL AND d IS NOT NULL AND q IS NOT NULL
    AND len(COALESCE(last_values, [])) >= p + d AND len(COALESCE(last_residuals, [])) >= q
    AND len(COALESCE(ar, [])) >= p AND len(COALESCE(ma, [])) >= q
),
m2 AS (
  SELECT *, CASE WHEN d = 0 THEN y WHEN d = 1 THEN w1
                 ELSE list_transform(range(2, len(w1) + 1), lambda i: w1[i] - w1[i - 1]) END AS w0,
         y[len(y)] AS yn, CASE WHEN d = 2 THEN y[len(y)] - y[len(y) - 1] END AS dyn
  FROM m
),
rec(branch_id, product_code, h, w, e, lvl, dlvl, f) AS (
  SELECT branch_id, product_code, 0, w0, e0, yn, dyn, CAST(NULL AS DOUBLE) FROM m2
  UNION ALL
  SELECT r.branch_id, r.product_code, r.h + 1, list_append(r.w, s.v), list_append(r.e, 0.0),
         CASE WHEN m2.d = 1 THEN r.lvl + s.v WHEN m2.d = 2 THEN r.lvl + (r.dlvl + s.v) END,
         CASE WHEN m2.d = 2 THEN r.dlvl + s.v END,
         CASE WHEN m2.d = 0 THEN s.v WHEN m2.d = 1 THEN r.lvl + s.v ELSE r.lvl + (r.dlvl + s.v) END
  FROM rec r JOIN m2 ON r.branch_id = m2.branch_id AND r.product_code = m2.product_code,
  LATERAL (SELECT m2.mu
      + (CASE WHEN m2.p = 0 THEN 0.0 ELSE list_reduce(list_transform(range(1, m2.p + 1),
             lambda i: m2.ar[i] * (r.w[len(r.w) - i + 1] - m2.mu)), lambda a, b: a + b) END)
      + (CASE WHEN m2.q = 0 THEN 0.0 ELSE list_reduce(list_transform(range(1, m2.q + 1),
             lambda j: m2.ma[j] * r.e[len(r.e) - j + 1]), lambda a, b: a + b) END) AS v) s
  WHERE r.h < 45
)
SELECT rec.branch_id, rec.product_code, m2.run_id, CAST(rec.h AS INTEGER) AS step, rec.f AS forecast
FROM rec JOIN m2 ON rec.branch_id = m2.branch_id AND rec.product_code = m2.product_code
WHERE rec.h >= 1"""

ARIMA_FORECAST_SQL = FORECAST_STEPS_SQL
