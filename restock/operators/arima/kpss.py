"""KPSS level-stationarity statistic and the number of differences it calls for."""

from __future__ import annotations

import math

import numpy as np

KPSS_CRITICAL_5PCT = 0.463  # 5% critical value of the KPSS level test
MAX_D = 2
MIN_KPSS_VALUES = 4


def is_constant(x: np.ndarray) -> bool:
    return len(x) == 0 or bool(np.all(x == x[0]))


def kpss_statistic(x: np.ndarray) -> float:
    """eta = sum(S_t^2) / (n^2 s2), with a Bartlett-weighted long-run variance s2.

    The lag truncation is floor(3 sqrt(n) / 13).
    """
    x = np.asarray(x, dtype=float)
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(math.floor(3.0 * math.sqrt(n) / 13.0))
    s2 = float(e @ e)
    for lag in range(1, lags + 1):
        s2 += 2.0 * (1.0 - lag / (lags + 1.0)) * float(e[lag:] @ e[:-lag])
    s2 /= n
    return float(s @ s) / (n * n * s2)


def differencing_order(x: np.ndarray, critical: float = KPSS_CRITICAL_5PCT, max_d: int = MAX_D) -> int:
    """Difference while the KPSS test rejects level stationarity, up to ``max_d`` times.

    A constant series, or one under 4 values, is not differenced; differencing stops
    early when the result is constant or has under 4 values.
    """
    x = np.asarray(x, dtype=float)
    if is_constant(x) or len(x) < MIN_KPSS_VALUES:
        return 0
    d = 0
    while d < max_d and kpss_statistic(x) > critical:
        x = np.diff(x)
        d += 1
        if is_constant(x) or len(x) < MIN_KPSS_VALUES:
            break
    return d
