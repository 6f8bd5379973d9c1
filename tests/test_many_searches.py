"""Searching the models of many series at once."""

import numpy as np
import pytest
from restock.operators.arima.fit import auto_arima
from restock.operators.arima import many
from restock.operators.arima.many import auto_arimas


def _series(count: int, shortest: int, longest: int) -> list[np.ndarray]:
    """Made-up daily sales with a weekly pattern; some drift."""
    rng = np.random.default_rng(5)
    out = []
    for n in rng.integers(shortest, longest, count):
        level = 2 + np.sin(np.arange(n) * 2 * np.pi / 7) + (np.cumsum(rng.normal(0, 0.1, n)) ** 2 if rng.random() < 0.4 else 0)
        out.append(rng.poisson(level).astype(float))
    return out


@pytest.mark.parametrize("count, shortest, longest", [(60, 0, 40), (12, 150, 300)])
def test_each_series_gets_the_model_it_gets_alone(count, shortest, longest):
    series = [*_series(count, shortest, longest), np.full(9, 3.0)]
    for values, together in zip(series, auto_arimas(series)):
        alone = auto_arima(values)
        assert (together.status, together.d) == (alone.status, alone.d)
        assert [t[:4] for t in together.trials] == [t[:4] for t in alone.trials]
        if alone.fit:
            assert (together.fit.p, together.fit.q, together.fit.constant) == (alone.fit.p, alone.fit.q, alone.fit.constant)
            assert together.fit.aic == pytest.approx(alone.fit.aic, rel=1e-6, nan_ok=True)
            assert together.fit.residuals == pytest.approx(alone.fit.residuals, abs=1e-3)
