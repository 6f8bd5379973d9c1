"""The model store: which model is current, its history, and 45-step forecasts from it.

Forecasting needs nothing but the stored model row (order, coefficients, mean and
the last observations and innovations), so it runs as JVM-side array expressions:
no Python worker, no shuffle, one pass over the model table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.schemas import SERIES_KEY

MODEL_COLUMNS = ["branch_id", "product_code", "run_id", "trained_at", "p", "d", "q", "mean", "ar", "ma",
                 "sigma2", "aic", "n_obs", "last_date", "last_values", "last_residuals"]


def current_models(model_store: DataFrame) -> DataFrame:
    """Per (branch_id, product_code), the 'ok' row with the largest run_id.

    A later failed or too-short run never replaces a working model; series that
    never trained successfully have no row. ``max_by`` is a plain hash aggregate with
    map-side partial aggregation, so it needs no sort of the store.
    """
    ok = model_store.where(F.col("status") == "ok")
    rest = [c for c in MODEL_COLUMNS if c not in SERIES_KEY]
    best = F.max_by(F.struct(*rest), F.col("run_id"))
    return ok.groupBy(*SERIES_KEY).agg(best.alias("m")).select(*SERIES_KEY, *[F.col(f"m.{c}") for c in rest])


def model_registry(model_store: DataFrame) -> DataFrame:
    """Per series: runs, latest run and outcome, run in use, and whether a newer failure hides it."""
    ok_run = F.when(F.col("status") == "ok", F.col("run_id"))
    reg = model_store.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("runs"), F.max("run_id").alias("latest_run_id"),
        F.max_by("status", "run_id").alias("latest_status"), F.max(ok_run).alias("current_run_id"))
    return reg.withColumn("stale", F.coalesce(F.col("current_run_id") != F.col("latest_run_id"), F.lit(False)))


def _diff(arr: str) -> str:
    """SQL for the first difference of an array expression."""
    return f"transform(slice({arr}, 2, greatest(size({arr}) - 1, 0)), (x, i) -> x - ({arr})[i])"


def differenced(values: str = "coalesce(last_values, array())", d: str = "d") -> Column:
    """``values`` differenced ``d`` (0, 1 or 2) times."""
    return F.expr(f"CASE WHEN {d} = 0 THEN {values} WHEN {d} = 1 THEN {_diff(values)} "
                  f"ELSE {_diff(_diff(values))} END")


def _running_sums(arr: str, start: str = "0D") -> str:
    """SQL for the running sums of a double array, counted from ``start``."""
    return (f"aggregate({arr}, named_struct('last', {start}, 'out', cast(array() as array<double>)), "
            f"(acc, x) -> named_struct('last', acc.last + x, 'out', concat(acc.out, array(acc.last + x))), "
            f"acc -> acc.out)")


def forecast_path(horizon: int | str = 45) -> Column:
    """Array of ``horizon`` (a number, or SQL over the row) point forecasts from the stored state of an ARIMA(p, d, q) row.

    With w the last values differenced d times, e the last innovations and mu the
    mean (0 when NULL):  w(n+h) = mu + sum_i ar[i] (w(n+h-i) - mu) + sum_j ma[j] e(n+h-j),
    where future innovations are 0. The result is integrated d times, step by step,
    from the last difference and the last value. Steps are selling days.
    """
    mu = "coalesce(mean, 0D)"
    # Lookups are clamped and tolerant: rows without enough state are filtered out by
    # ``forecastable``, but common-subexpression elimination may evaluate this before
    # the filter, so it must not raise on them.
    ar_term = (f"aggregate(transform(slice(coalesce(ar, array()), 1, p), "
               f"(a, i) -> a * (try_element_at(acc.w, greatest(size(acc.w) - i, 1)) - {mu})), 0D, (s, x) -> s + x)")
    ma_term = (f"aggregate(transform(slice(coalesce(ma, array()), 1, q), "
               f"(b, j) -> b * try_element_at(acc.e, greatest(size(acc.e) - j, 1))), 0D, (s, x) -> s + x)")
    step = f"{mu} + {ar_term} + {ma_term}"
    w0 = "_w"
    recursion = (f"aggregate(sequence(1, {horizon}), named_struct('w', {w0}, 'e', coalesce(last_residuals, array())), "
                 f"(acc, h) -> named_struct('w', concat(acc.w, array({step})), 'e', concat(acc.e, array(0D))), "
                 f"acc -> slice(acc.w, size({w0}) + 1, {horizon}))")

    y_n = "try_element_at(last_values, -1)"
    dy_n = "(try_element_at(last_values, -1) - try_element_at(last_values, -2))"
    return F.expr(f"CASE WHEN d = 0 THEN _wf WHEN d = 1 THEN {_running_sums('_wf', y_n)} "
                  f"ELSE {_running_sums(_running_sums('_wf', dy_n), y_n)} END").alias("forecast"), F.expr(recursion)


def forecastable(models: DataFrame) -> Column:
    """Rows whose stored order, coefficients and state suffice to forecast.

    The order must be known, and (NULL arrays counting as empty) ``ar`` must hold p
    coefficients, ``ma`` q, ``last_values`` at least p + d values and
    ``last_residuals`` at least q innovations.
    """
    def size(c):
        return F.size(F.coalesce(F.col(c), F.array()))
    return (F.col("p").isNotNull() & F.col("d").isNotNull() & F.col("q").isNotNull()
            & (size("last_values") >= F.col("p") + F.col("d")) & (size("last_residuals") >= F.col("q"))
            & (size("ar") >= F.col("p")) & (size("ma") >= F.col("q")))


def with_total_error(models: DataFrame, horizon: int = 45) -> DataFrame:
    """Adds ``total_sd``: the standard deviation of the error of the forecasts' sum.

    A future innovation of 1 raises the differenced series by the model's impulse
    response. Summing that once per difference gives its effect on each later step,
    and once more its effect on the total from its own step to the horizon.
    Innovations are independent with variance ``sigma2``; coefficients count as known.
    """
    ma = "coalesce(try_element_at(slice(coalesce(ma, array()), 1, q), j), 0D)"
    ar = ("aggregate(transform(slice(coalesce(ar, array()), 1, p), (a, i) -> IF(i < j, a * acc[j - 1 - i], 0D)), "
          "0D, (s, x) -> s + x)")
    response = f"aggregate(sequence(1, {horizon - 1}), array(1D), (acc, j) -> concat(acc, array({ma} + {ar})))"
    return (models.withColumn("_r", F.expr(response))
            .withColumn("_r", F.expr(_running_sums("_r")))
            .withColumn("_r", F.expr(f"IF(d >= 1, {_running_sums('_r')}, _r)"))
            .withColumn("_r", F.expr(f"IF(d >= 2, {_running_sums('_r')}, _r)"))
            .withColumn("total_sd", F.expr("sqrt(sigma2 * aggregate(_r, 0D, (s, x) -> s + x * x))"))
            .drop("_r"))


def forecast_arrays(models: DataFrame, horizon: int | str = 45) -> DataFrame:
    """Models that can forecast, with a ``forecast`` array of ``horizon`` steps."""
    integrate_expr, recursion = forecast_path(horizon)
    return (models.where(forecastable(models))
            .withColumn("_w", differenced())
            .withColumn("_wf", recursion)
            .withColumn("forecast", integrate_expr)
            .drop("_w", "_wf"))


def arima_forecast(models: DataFrame, horizon: int = 45) -> DataFrame:
    """One row per model and step: branch_id, product_code, run_id, step, forecast."""
    return (forecast_arrays(models, horizon)
            .select(*SERIES_KEY, "run_id", F.posexplode("forecast").alias("pos", "forecast"))
            .select(*SERIES_KEY, "run_id", (F.col("pos") + 1).cast("int").alias("step"), "forecast"))
