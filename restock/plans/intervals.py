"""Ranges around forecasts that hold most of the coming sales, learned from the errors of past forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators.fitting import forecasts_with_past_errors
from restock.plans.training import HORIZON, training_series
from restock.schemas import SERIES_KEY

SHARE = 0.9
#: Where a new class of series lengths, and of steps ahead, begins. Errors are pooled within a class.
LENGTH_CLASSES, STEP_CLASSES = (5, 20, 100), (6, 21)


def _class_of(value: Column, starts: tuple[int, ...]) -> Column:
    return sum(((value >= start).cast("int") for start in starts), F.lit(0))


def past_error_ranges(past: DataFrame, share: float = SHARE) -> DataFrame:
    """The range that held ``share`` of the past errors: per class of length and steps, per length, and overall.

    A null class stands for all. At most 20 rows, whatever the number of series.
    """
    tail = (1 - share) / 2
    bounds = F.percentile_approx("error", F.array(F.lit(tail), F.lit(1 - tail)), 10_000)
    errors = past.select(_class_of(F.col("n_obs"), LENGTH_CLASSES).alias("length"), F.posexplode("errors").alias("place", "error"))
    return errors.withColumn("steps", _class_of(F.col("place") + 1, STEP_CLASSES)).rollup("length", "steps").agg(bounds.alias("bounds"))


def with_ranges(forecasts: DataFrame, share: float = SHARE) -> DataFrame:
    """One row per series and step with ``lower`` and ``upper``.

    Split conformal prediction: past errors, measured in each series' own spread, say how wide the
    range has to be, without any assumption about their distribution. The two sides are set apart,
    because sales reach further up than down. Series too short to have errors so far ahead borrow
    those of fewer steps. Sales are never negative, so no range begins below 0.
    """
    stored = forecasts.checkpoint()
    ranges = {(r.length, r.steps): r.bounds for r in past_error_ranges(stored, share).collect()}

    def bound(side: int) -> Column:
        length, steps = _class_of(F.col("n_obs"), LENGTH_CLASSES), _class_of(F.col("step"), STEP_CLASSES)
        own = [F.when((length == n) & (steps == s), F.lit(b[side])) for (n, s), b in ranges.items() if s is not None]
        of_length = [F.when(length == n, F.lit(b[side])) for (n, s), b in ranges.items() if s is None and n is not None]
        overall = [F.lit(b[side]) for (n, _), b in ranges.items() if n is None and b]
        return F.coalesce(*own, *of_length, *overall, F.lit(0.0))

    rows = stored.select(*SERIES_KEY, "n_obs", "spread", F.posexplode("forecast").alias("place", "forecast")).withColumn(
        "step", F.col("place") + 1)
    lower = F.greatest(F.lit(0.0), F.col("forecast") + F.col("spread") * bound(0))
    return (rows.withColumn("lower", lower)
            .select(*SERIES_KEY, "step", "forecast", "lower",
                    F.greatest("lower", F.col("forecast") + F.col("spread") * bound(1)).alias("upper")))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each series and coming selling day, a range that nine in ten sales fall into."""
    return with_ranges(forecasts_with_past_errors(training_series(spark, data_dir), SERIES_KEY, HORIZON))
