"""The per-series ARIMA arithmetic, checked against seeded processes and direct formulas."""

import math

import numpy as np
import pytest

from restock.operators.arima.fit import auto_arima, fit_arma
from restock.operators.arima.kpss import differencing_order, kpss_statistic


def simulate(ar, ma, n, mu=0.0, seed=0, burn=300):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + burn)
    x = np.zeros(n + burn)
    for t in range(n + burn):
        x[t] = e[t] + sum(ar[i] * x[t - 1 - i] for i in range(len(ar)) if t - 1 - i >= 0) \
            + sum(ma[j] * e[t - 1 - j] for j in range(len(ma)) if t - 1 - j >= 0)
    return x[burn:] + mu


@pytest.mark.parametrize("ar,ma", [([0.7], []), ([], [0.6]), ([0.5, -0.3], [0.4])])
def test_recovers_coefficients(ar, ma):
    y = simulate(ar, ma, 800, mu=10.0, seed=3)
    fit = fit_arma(y, len(ar), len(ma), True)
    assert fit is not None
    assert np.allclose(fit.ar, ar, atol=0.1) and np.allclose(fit.ma, ma, atol=0.1)
    assert abs(fit.mean - 10.0) < 0.5
    assert abs(fit.sigma2 - 1.0) < 0.15


def test_random_walk_is_differenced():
    rng = np.random.default_rng(5)
    y = np.cumsum(rng.normal(size=400)) + 100
    assert differencing_order(y) >= 1
    assert auto_arima(y).d >= 1


def test_kpss_statistic_by_definition():
    x = np.array([3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0, 8.0, 9.0, 7.0])
    n = len(x)
    e = x - x.mean()
    S = np.cumsum(e)
    lags = math.floor(3 * math.sqrt(n) / 13)
    s2 = (sum(e * e) + 2 * sum((1 - s / (lags + 1)) * sum(e[t] * e[t - s] for t in range(s, n))
                               for s in range(1, lags + 1))) / n
    assert math.isclose(kpss_statistic(x), sum(S * S) / (n * n * s2), rel_tol=1e-12)


def test_short_and_constant_series():
    assert auto_arima([5.0]).status == "too_short"
    res = auto_arima([4.0, 4.0, 4.0])
    assert res.status == "ok" and (res.fit.p, res.d, res.fit.q) == (0, 0, 0) and res.fit.mean == 4.0
    assert differencing_order([1.0, 2.0, 3.0]) == 0
    assert auto_arima([1.0, 3.0]).status == "ok"
