"""Training and model-quality jobs at the 0.01 scale."""

import math

import numpy as np
import pytest

from restock.plans import analytics, training
from tests.compare import assert_matches_sql, duck


def _series(sf001):
    rows, cols = duck(sf001, analytics.SALES_SERIES_SQL)
    return {(r[0], r[1]): r for r in rows}


def test_train_models_rows_and_fixed_fields(spark, sf001, tmp_path):
    series = _series(sf001)
    got = training.train_models(spark, sf001, str(tmp_path)).collect()
    assert len(got) == len(series)
    run_ids = {r.run_id for r in got}
    assert run_ids == {9}
    for r in got:
        s = series[(r.branch_id, r.product_code)]
        assert r.n_obs == s[2] and r.last_date == s[4]
        if r.n_obs < 2:
            assert r.status == "too_short" and r.p is None
            continue
        assert r.status in ("ok", "fit_failed")
        if r.status == "ok":
            assert r.d <= 2 and r.p <= 5 and r.q <= 5
            assert len(r.ar) == r.p and len(r.ma) == r.q
            assert len(r.last_values) >= r.p + r.d and len(r.last_residuals) >= r.q
            if r.d == 2:
                assert r.mean is None
            if len(set(s[6])) == 1:
                assert (r.p, r.d, r.q) == (0, 0, 0) and r.mean == s[6][0]


def test_differencing_order_follows_kpss_rule(spark, sf001):
    def eta(x):
        n = len(x)
        e = x - x.mean()
        S = np.cumsum(e)
        lags = math.floor(3 * math.sqrt(n) / 13)
        s2 = (e @ e + 2 * sum((1 - s / (lags + 1)) * (e[s:] @ e[:-s]) for s in range(1, lags + 1))) / n
        return (S @ S) / (n * n * s2)

    def rule(x):
        x = np.asarray(x, float)
        if len(set(x)) == 1 or len(x) < 4:
            return 0
        d = 0
        while d < 2 and eta(x) > 0.463:
            x = np.diff(x)
            d += 1
            if len(set(x)) == 1 or len(x) < 4:
                break
        return d

    expected = {k: (len(s[6]), rule(s[6])) for k, s in _series(sf001).items() if len(s[6]) >= 2}
    got = {(r.branch_id, r.product_code): (r.n_obs, r.d) for r in training.differencing_order(spark, sf001).collect()}
    assert got == expected


def test_baseline_forecasts(spark, sf001):
    assert_matches_sql(training.baseline_forecasts(spark, sf001), sf001, training.BASELINE_FORECASTS_SQL)


def test_models_needing_refit(spark, sf001):
    assert_matches_sql(training.models_needing_refit(spark, sf001), sf001, training.MODELS_NEEDING_REFIT_SQL)


def test_forecast_evaluation_matches_sql(spark, sf001):
    assert_matches_sql(training.forecast_evaluation(spark, sf001), sf001, training.FORECAST_EVALUATION_SQL)


def test_calendar_training_spans_every_day(spark, sf0001):
    rows, _ = duck(sf0001, analytics.SALES_SERIES_SQL)
    spans = {(r[0], r[1]): ((r[4] - r[3]).days + 1, r[4]) for r in rows}
    got = training.calendar_train_models(spark, sf0001).collect()
    assert len(got) == len(spans)
    for r in got:
        n, last = spans[(r.branch_id, r.product_code)]
        assert r.n_obs == n and r.last_date == last
        assert (r.status == "too_short") == (n < 2)


def test_differencing_order_matches_sql(spark, sf001):
    assert_matches_sql(training.differencing_order(spark, sf001), sf001, training.DIFFERENCING_ORDER_SQL)


def test_model_state_refresh_matches_sql(spark, sf001):
    assert_matches_sql(training.model_state_refresh(spark, sf001), sf001, training.MODEL_STATE_REFRESH_SQL)
