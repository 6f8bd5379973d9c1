"""Forecast metrics and the reorder rule, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_LABEL = "No disponible"  # shown when no error figure can be computed


def array_sum(arr: Column) -> Column:
    """Sum of a double array in element order (negative and NaN elements included)."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def reorder_quantity(total: Column, on_hand: Column) -> Column:
    """max(0, total - on_hand), unrounded.

    A NaN total orders nothing; unknown (NULL) stock gives NULL for that product only;
    negative stock increases the order.
    """
    gap = total - on_hand
    return (F.when(on_hand.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(total), F.lit(0.0))
            .otherwise(F.greatest(F.lit(0.0), F.nanvl(gap, F.lit(0.0)))))


def mape(actuals: Column, forecast: Column) -> Column:
    """100 * mean(|(actual - forecast) / actual|) over positions paired by index.

    NULL when there are no pairs, when the arrays differ in length, or when an actual
    is zero or NULL (the error would be infinite or undefined).
    """
    ratios = F.zip_with(actuals, forecast, lambda a, f: F.abs(F.try_divide(a - f, a)))
    total = F.aggregate(ratios, F.lit(0.0), lambda acc, x: acc + x)
    valid = F.forall(actuals, lambda a: a.isNotNull() & (a != 0))
    return (F.when((F.size(actuals) > 0) & (F.size(actuals) == F.size(forecast)) & valid,
                   F.lit(100.0) * total / F.size(actuals)))


def mape_label(value: Column) -> Column:
    """The value followed by '%', or the missing label when there is none."""
    return F.coalesce(F.concat(value.cast("string"), F.lit("%")), F.lit(MISSING_LABEL))
