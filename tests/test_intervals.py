import numpy as np
import pytest
from restock.plans.intervals import forecast_intervals, with_ranges


@pytest.mark.parametrize("share", [0.5, 0.9])
def test_width_follows_the_past_errors(spark, share):
    errors = np.random.default_rng(2).exponential(size=(400, 5)) - 0.5
    rows = [(1, str(i), 200, [10.0] * 30, 2.0, [float(x) for x in e]) for i, e in enumerate(errors)]
    frame = spark.createDataFrame(rows, "branch_id long, product_code string, n_obs int, forecast array<double>, spread double, errors array<double>")
    low, high = np.quantile(errors, [(1 - share) / 2, (1 + share) / 2])
    got = with_ranges(frame, share).toPandas()
    assert len(got) == 400 * 30
    assert np.allclose(got.lower, 10 + 2 * low, atol=0.02) and np.allclose(got.upper, 10 + 2 * high, atol=0.02)
    assert with_ranges(frame.limit(0)).count() == 0
