"""Training and model-quality jobs over the sales history and the model store."""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.functions.dates import parse_iso_date
from restock.functions.metrics import array_sum
from restock.operators import fitting
from restock.operators.models import current_models, forecast_arrays
from restock.operators.sales import EXPORT_BRANCHES, HISTORY_START, HOLDOUT_END, HOLDOUT_START, daily_sales
from restock.operators.series import calendar_series, sales_series, training_filter
from restock.plans.analytics import SALES_SERIES_SQL as _SERIES_SQL
from restock.plans.history import _history_sql
from restock.plans.modeling import FORECAST_STEPS_SQL
from restock.schemas import SERIES_KEY
from restock.session import checkpoint_root, scratch_path
from restock.sources import model_store as store_io
from restock.sources.tables import load_tables

MODEL_COLUMNS = ["branch_id", "product_code", "run_id", "status", "p", "d", "q", "mean", "ar", "ma", "sigma2",
                 "aic", "n_obs", "last_date", "last_values", "last_residuals"]
HORIZON = 45
SERIES_PER_WRITE = 50_000  # what a stopped run loses at most


def training_series(spark: SparkSession, data_dir: str, start: str = HISTORY_START, end: str = "2023-12-31",
                    branches=EXPORT_BRANCHES, calendar: bool = False) -> DataFrame:
    """Per (branch, product): selling-day quantities in date order (days without sales absent).

    ``calendar=True`` fills the days between a series' first and last sale with 0, so
    that steps are calendar days.
    """
    series = sales_series(daily_sales(load_tables(spark, data_dir), start, end, branches))
    return calendar_series(series) if calendar else series


def train(series: DataFrame, store: str, earlier: DataFrame | None = None, key=SERIES_KEY,
          series_per_write: int | None = None, order=None, kind: str = "training", places: DataFrame | None = None,
          at_worst_mean: bool = False) -> int:
    """Fit every series and append the models to ``store`` as one new training run.

    With ``places`` (upload_id, place from 0) every upload is a run of its own, numbered by place.

    The run id is larger than any in ``store`` or ``earlier``. About ``series_per_write`` models (50,000)
    are appended at a time (by hash of the key); if the job stops, calling ``train`` again
    resumes the unfinished run and fits only the series it has not stored.
    Returns the run id.
    """
    spark = series.sparkSession
    run_id, stored = store_io.open_run(spark, store, earlier, kind, 1 if places is None else places.count())
    todo = series if stored is None else series.join(stored.select(*key), list(key), "left_anti")
    checkpoint_root(spark)
    todo = todo.checkpoint()
    writes = max(1, -(-todo.count() // (series_per_write or SERIES_PER_WRITE)))
    for i in range(writes):
        part = todo.where(F.pmod(F.xxhash64(*key), F.lit(writes)) == i)
        models = fitting.fit_models(part, key, order, at_worst_mean)
        if places is not None:
            models = models.join(places, "upload_id").withColumn("run_id", F.lit(run_id) + F.col("place")).drop("place")
        store_io.append_run(models.withColumn("trained_at", F.localtimestamp()), store, run_id, kind)
    store_io.finish_run(spark, store, run_id)
    return run_id


def own_store(spark: SparkSession, data_dir: str) -> str:
    """The model store of one folder of source tables, the same at every call, so that a stopped run can go on."""
    source = load_tables(spark, data_dir).data_dir
    return f"{checkpoint_root(spark)}/restock/model_store-{md5(source.encode()).hexdigest()[:12]}"


def train_models(spark: SparkSession, data_dir: str, store: str | None = None, calendar: bool = False) -> DataFrame:
    """Fit one automatically selected ARIMA per branch and product of the 2022-2023 history.

    Appends one new run to the model store (after every run already in the given
    store table) and returns that run's rows. Called again after it was stopped, it goes on
    with the same run. ``calendar=True`` trains on zero-filled calendar days instead of
    selling days.
    """
    store = store or own_store(spark, data_dir)
    earlier = load_tables(spark, data_dir).model_store
    run_id = train(training_series(spark, data_dir, calendar=calendar), store, earlier,
                   kind="calendar" if calendar else "training")
    return store_io.read_store(spark, store).where(F.col("run_id") == run_id).select(*MODEL_COLUMNS)


def calendar_train_models(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Models fitted on zero-filled calendar days, so a forecast step is a calendar day.

    Same history, search and store as ``train_models``; only the series differ.
    """
    return train_models(spark, data_dir, store, calendar=True)


def upload_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan request and uploaded product: training values in date order, ties by row.

    Rows belong to the request's branch, whatever the file says.
    """
    t = load_tables(spark, data_dir)
    rows = (t.sales_uploads.drop("branch_id").where(F.col("product_code").isNotNull())
            .join(t.plan_requests.select("upload_id", "branch_id"), "upload_id", "inner")
            .withColumn("sale_date", parse_iso_date(F.col("sale_date"))))
    kept = rows.where(training_filter())
    items = F.sort_array(F.collect_list(F.struct("sale_date", "row_seq", "units_sold")))
    all_keys = rows.select("upload_id", "branch_id", "product_code").distinct()
    series = (kept.groupBy("upload_id", "branch_id", "product_code").agg(items.alias("_i"))
              .select("upload_id", "branch_id", "product_code", F.col("_i")["units_sold"].alias("units"),
                      F.col("_i")["sale_date"].alias("sale_dates")))
    empty_d = F.array().cast("array<date>")
    return (all_keys.join(series, ["upload_id", "branch_id", "product_code"], "left")
            .select("upload_id", "branch_id", "product_code",
                    F.coalesce("units", F.array().cast("array<double>")).alias("units"),
                    F.coalesce("sale_dates", empty_d).alias("sale_dates")))


def request_places(plan_requests: DataFrame) -> DataFrame:
    """Each request's place in order of submission, from 0.

    Requests are numbered within their day and moved up by the requests of earlier
    days, so no task sorts more than one day's requests or one row per day.
    """
    requests = plan_requests.select("upload_id", "submitted_at", F.col("submitted_at").cast("date").alias("day"))
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = requests.groupBy("day").count().select("day", F.coalesce(F.sum("count").over(until), F.lit(0)).alias("before"))
    in_day = F.row_number().over(Window.partitionBy("day").orderBy("submitted_at", "upload_id"))
    return (requests.withColumn("in_day", in_day).join(days, "day")
            .select("upload_id", (F.col("before") + F.col("in_day") - 1).alias("place")))


def train_from_upload(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fit per-product models from each planning request's uploaded file, one new run for each.

    Later requests get larger run ids. Products whose rows are all unusable still get a row ('too_short').
    """
    store = store or own_store(spark, data_dir)
    earlier = load_tables(spark, data_dir).model_store
    key = ["upload_id", "branch_id", "product_code"]
    run_id = train(upload_series(spark, data_dir), store, earlier, key=key, kind="upload",
                   places=request_places(load_tables(spark, data_dir).plan_requests))
    cols = ["upload_id"] + [c for c in MODEL_COLUMNS if c != "run_id"]
    return store_io.read_store(spark, store).where(F.col("job") == run_id).select(*cols)


def differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences (0-2) that KPSS tests at 5% call for, per training series."""
    return fitting.differencing_orders(training_series(spark, data_dir), SERIES_KEY)


def order_selection_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ARIMA order the stepwise search tried per series, its AIC, and the winner."""
    return fitting.search_log(training_series(spark, data_dir), SERIES_KEY)


def rolling_backtest(spark: SparkSession, data_dir: str, origins: int = 3, horizon: int = 7) -> DataFrame:
    """Refit at past origins and set each forecast step against the quantity later sold."""
    out = fitting.backtests(training_series(spark, data_dir), SERIES_KEY, origins, horizon)
    return out.withColumn("abs_pct_error", F.abs((F.col("actual") - F.col("forecast")) / F.col("actual")) * 100.0)


def baseline_forecasts(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Mean, naive and drift forecasts per training series (closed form, JVM-side)."""
    s = training_series(spark, data_dir).where(F.col("n_obs") >= 2)
    last, first = F.element_at("units", -1), F.element_at("units", 1)
    return (s.select(*SERIES_KEY, (array_sum(F.col("units")) / F.col("n_obs")).alias("m"),
                     last.alias("last"), ((last - first) / (F.col("n_obs") - 1)).alias("slope"),
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
            .select(*SERIES_KEY, "step", F.col("m").alias("mean_forecast"), F.col("last").alias("naive_forecast"),
                    (F.col("last") + F.col("step") * F.col("slope")).alias("drift_forecast")))


def forecast_evaluation(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """MAPE of each current model's forecast against its series' January 2024 sales.

    Actuals are paired with forecast steps by position (steps are selling days).
    """
    t = load_tables(spark, data_dir)
    fc = forecast_arrays(current_models(t.model_store), horizon).select(*SERIES_KEY, "run_id", "forecast")
    actual = (sales_series(daily_sales(t, HOLDOUT_START, HOLDOUT_END, None))
              .select(*SERIES_KEY, "units"))
    j = fc.join(actual, SERIES_KEY, "left").withColumn("units", F.coalesce("units", F.array().cast("array<double>")))
    n = F.least(F.size("units"), F.lit(horizon))
    ratios = F.zip_with(F.slice("units", 1, n), F.slice("forecast", 1, n), lambda a, f: F.abs((a - f) / a))
    return j.select(*SERIES_KEY, "run_id", n.cast("int").alias("n_pairs"),
                    F.when(n > 0, F.lit(100.0) * array_sum(ratios) / n).alias("mape"))


def series_to_refit(series: DataFrame, models: DataFrame) -> DataFrame:
    """Series of at least 2 values with sales after their model's last day, or with no model at all."""
    series = series.where(F.col("n_obs") >= 2).select(*SERIES_KEY, "n_obs", F.col("last_date").alias("last_sale_date"))
    reason = (F.when(F.col("model_last_date").isNull(), "no_model")
              .when(F.col("last_sale_date") > F.col("model_last_date"), "new_sales"))
    return (series.join(models.select(*SERIES_KEY, F.col("last_date").alias("model_last_date")), SERIES_KEY, "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*SERIES_KEY, "n_obs", "last_sale_date", "model_last_date", "reason"))


def models_needing_refit(spark: SparkSession, data_dir: str, cutoff: str = "2024-02-29") -> DataFrame:
    """Series with sales after their current model's last day, or with no model at all."""
    t = load_tables(spark, data_dir)
    return series_to_refit(sales_series(daily_sales(t, HISTORY_START, cutoff, EXPORT_BRANCHES)), current_models(t.model_store))


def _models_with_series(spark, data_dir):
    """Current models with their series' values and its last day."""
    t = load_tables(spark, data_dir)
    series = training_series(spark, data_dir).select(*SERIES_KEY, "units", "last_date")
    return current_models(t.model_store).drop("last_date").join(series, SERIES_KEY, "inner")


def model_state_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Bring each current model's state up to the latest history without refitting.

    The refreshed rows (coefficients copied) are written to the store as a new run.
    """
    joined = _models_with_series(spark, data_dir)
    refreshed = fitting.refresh_states(joined, SERIES_KEY).checkpoint()
    store = store or scratch_path(spark, "model_store")
    t = load_tables(spark, data_dir)
    run_id, _ = store_io.open_run(spark, store, t.model_store, "refresh")
    models = current_models(t.model_store).drop("last_values", "last_residuals", "n_obs", "run_id", "trained_at", "last_date")
    rows = (refreshed.join(models, SERIES_KEY, "inner")
            .select(*SERIES_KEY, F.localtimestamp().alias("trained_at"), F.lit("ok").alias("status"),
                    F.lit(None).cast("string").alias("error"), "p", "d", "q", "mean", "ar", "ma", "sigma2", "aic",
                    "n_obs", "last_date", "last_values", "last_residuals"))
    store_io.append_run(rows, store, run_id, "refresh")
    store_io.finish_run(spark, store, run_id)
    return refreshed.drop("last_date")


def model_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Gaussian log-likelihood of each current model on its actual history."""
    return fitting.likelihoods(_models_with_series(spark, data_dir), SERIES_KEY)


# ---- Reference SQL (DuckDB) ------------------------------------------------------------

BASELINE_FORECASTS_SQL = f"""
WITH s AS ({_SERIES_SQL})
SELECT branch_id, product_code, CAST(h AS INTEGER) AS step, list_avg(units) AS mean_forecast,
       units[-1] AS naive_forecast, units[-1] + h * (units[-1] - units[1]) / (n_obs - 1) AS drift_forecast
FROM s, range(1, 46) r(h) WHERE n_obs >= 2"""

MODELS_NEEDING_REFIT_SQL = ("WITH s AS (" + _SERIES_SQL.replace("DATE '2023-12-31'", "DATE '2024-02-29'") + """),
cm AS (SELECT branch_id, product_code, last_date FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY branch_id, product_code ORDER BY run_id DESC) AS rn
         FROM model_store WHERE status = 'ok') WHERE rn = 1)
SELECT s.branch_id, s.product_code, s.n_obs, s.last_date AS last_sale_date, cm.last_date AS model_last_date,
       CASE WHEN cm.last_date IS NULL THEN 'no_model' ELSE 'new_sales' END AS reason
FROM s LEFT JOIN cm ON s.branch_id = cm.branch_id AND s.product_code = cm.product_code
WHERE s.n_obs >= 2 AND (cm.last_date IS NULL OR s.last_date > cm.last_date)""")

FORECAST_EVALUATION_SQL = f"""
WITH fs AS ({FORECAST_STEPS_SQL}),
jan AS ({_history_sql("TRUE", HOLDOUT_START, HOLDOUT_END)}),
a AS (SELECT branch_id, product_code, sale_date, units_sold,
             ROW_NUMBER() OVER (PARTITION BY branch_id, product_code ORDER BY sale_date) AS i
      FROM jan WHERE units_sold > 0 AND NOT isnan(units_sold)),
pairs AS (SELECT fs.branch_id, fs.product_code, a.i, abs((a.units_sold - fs.forecast) / a.units_sold) AS r
          FROM fs JOIN a ON fs.branch_id = a.branch_id AND fs.product_code = a.product_code AND fs.step = a.i),
agg AS (SELECT branch_id, product_code, COUNT(*) AS n, list_reduce(list(r ORDER BY i), lambda x, y: x + y) AS s
        FROM pairs GROUP BY 1, 2),
mods AS (SELECT DISTINCT branch_id, product_code, run_id FROM fs)
SELECT mods.branch_id, mods.product_code, mods.run_id, CAST(COALESCE(agg.n, 0) AS INTEGER) AS n_pairs,
       100.0 * agg.s / agg.n AS mape
FROM mods LEFT JOIN agg ON mods.branch_id = agg.branch_id AND mods.product_code = agg.product_code"""


def _kpss_sql(x: str) -> str:
    """DuckDB expression: the KPSS level statistic of the list ``x`` (same formula as the job)."""
    n = f"len({x})"
    e = f"list_transform({x}, lambda v: v - list_avg({x}))"
    lags = f"floor(3 * sqrt({n}) / 13)"
    cum = f"list_transform(range(1, {n} + 1), lambda i: list_sum({e}[1:i]))"
    auto = (f"COALESCE(list_sum(list_transform(range(1, CAST({lags} AS BIGINT) + 1), lambda s: "
            f"(1 - s / ({lags} + 1)) * list_sum(list_transform(range(s + 1, {n} + 1), "
            f"lambda t: {e}[t] * {e}[t - s])))), 0)")
    s2 = f"((list_sum(list_transform({e}, lambda v: v * v)) + 2 * {auto}) / {n})"
    return f"(list_sum(list_transform({cum}, lambda v: v * v)) / ({n} * {n} * {s2}))"


def _diff_sql(x: str) -> str:
    return f"list_transform(range(2, len({x}) + 1), lambda i: {x}[i] - {x}[i - 1])"


def _settled_sql(x: str) -> str:
    """DuckDB predicate: constant or under 4 values (no further test)."""
    return f"(len({x}) < 4 OR list_min({x}) = list_max({x}))"


DIFFERENCING_ORDER_SQL = f"""
WITH s AS ({_SERIES_SQL}),
x AS (SELECT branch_id, product_code, n_obs, units AS x0, {_diff_sql('units')} AS x1 FROM s WHERE n_obs >= 2),
y AS (SELECT *, {_diff_sql('x1')} AS x2 FROM x)
SELECT branch_id, product_code, n_obs,
       CAST(CASE WHEN {_settled_sql('x0')} THEN 0
                 WHEN {_kpss_sql('x0')} <= 0.463 THEN 0
                 WHEN {_settled_sql('x1')} THEN 1
                 WHEN {_kpss_sql('x1')} <= 0.463 THEN 1
                 ELSE 2 END AS INTEGER) AS d
FROM y"""

MODEL_STATE_REFRESH_SQL = f"""
WITH RECURSIVE s AS ({_SERIES_SQL}),
cm AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY branch_id, product_code ORDER BY run_id DESC) AS rn
                      FROM model_store WHERE status = 'ok') WHERE rn = 1),
j AS (
  SELECT cm.branch_id, cm.product_code, cm.run_id, cm.p, cm.d, cm.q, COALESCE(cm.mean, 0.0) AS mu,
         COALESCE(cm.ar, []) AS ar, COALESCE(cm.ma, []) AS ma, s.units AS x,
         CASE WHEN cm.d = 0 THEN s.units WHEN cm.d = 1 THEN {_diff_sql('s.units')}
              ELSE {_diff_sql(_diff_sql('s.units'))} END AS w
  FROM cm JOIN s ON cm.branch_id = s.branch_id AND cm.product_code = s.product_code
  WHERE cm.p IS NOT NULL AND cm.d IS NOT NULL AND cm.q IS NOT NULL AND s.n_obs > cm.p + cm.d
),
rec(branch_id, product_code, t, e, css) AS (
  SELECT branch_id, product_code, 0, CAST([] AS DOUBLE[]), CAST(0.0 AS DOUBLE) FROM j
  UNION ALL
  SELECT r.branch_id, r.product_code, r.t + 1, list_append(r.e, v.et),
         r.css + CASE WHEN r.t + 1 > j.p THEN v.et * v.et ELSE 0.0 END
  FROM rec r JOIN j ON r.branch_id = j.branch_id AND r.product_code = j.product_code,
  LATERAL (SELECT list_reduce(
      [j.w[r.t + 1] - j.mu]
      || list_transform(range(1, least(j.p, r.t) + 1), lambda i: -(j.ar[i] * (j.w[r.t + 1 - i] - j.mu)))
      || list_transform(range(1, least(j.q, r.t) + 1), lambda k: -(j.ma[k] * r.e[len(r.e) - k + 1])),
      lambda a, b: a + b) AS et) v
  WHERE r.t < len(j.w)
)
SELECT j.branch_id, j.product_code, j.run_id, CAST(len(j.x) AS INTEGER) AS n_obs,
       j.x[len(j.x) - (j.p + j.d) + 1:] AS last_values,
       CASE WHEN j.q = 0 THEN CAST([] AS DOUBLE[]) ELSE rec.e[greatest(len(rec.e) - j.q + 1, 1):] END AS last_residuals,
       rec.css
FROM j JOIN rec ON j.branch_id = rec.branch_id AND j.product_code = rec.product_code AND rec.t = len(j.w)"""
