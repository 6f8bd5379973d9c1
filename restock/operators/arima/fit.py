"""Estimation of one ARMA(p, q) on a differenced series, and the stepwise order search.

Estimation minimises the conditional sum of squares (values before the start set to
the mean, shocks to zero) with damped Gauss-Newton (Levenberg-Marquardt) steps from
Hannan-Rissanen starting values. The search compares models by the AIC of these
residuals; the winner is then fitted by exact maximum likelihood.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from restock.operators.arima.kalman import exact_innovations
from restock.operators.arima.kpss import differencing_order, is_constant
from restock.operators.arima.recursions import ar_is_stationary, difference, ma_is_invertible, through_inverse_ma

MAX_P = 5
MAX_Q = 5
ROOT_MARGIN = 1e-3  # reject fits with a root this close to the unit circle
LN_2PI = math.log(2.0 * math.pi)


@dataclass
class Fit:
    p: int
    q: int
    constant: bool
    mean: float | None
    ar: list
    ma: list
    sigma2: float
    aic: float
    residuals: np.ndarray
    converged: bool = True


@dataclass
class SearchResult:
    status: str
    d: int = 0
    fit: Fit | None = None
    trials: list = field(default_factory=list)  # (p, d, q, constant, aic or None)
    error: str | None = None


def _split(theta: np.ndarray, p: int, q: int, constant: bool):
    off = 1 if constant else 0
    mu = float(theta[0]) if constant else 0.0
    return mu, theta[off:off + p], theta[off + p:off + p + q]


def _residuals(w: np.ndarray, theta: np.ndarray, p: int, q: int, constant: bool):
    """Conditional residuals e, and the deviations from the mean, needed for derivatives."""
    n = len(w)
    mu, ar, ma = _split(theta, p, q, constant)
    dev = w - mu
    u = dev.copy()
    for i in range(p):
        u[i + 1:] -= ar[i] * dev[: n - i - 1]
    return through_inverse_ma(u, ma), dev


def _jacobian(w, theta, p, q, constant, e, dev) -> np.ndarray:
    """Rows d e / d theta_k. Those of one kind are the same filtered series, moved by their lag."""
    n = len(w)
    off = 1 if constant else 0
    level = np.full(n, -1.0)
    for i in range(p):
        level[i + 1:] += theta[off + i]
    level, by_ar, by_ma = through_inverse_ma(np.array([level, -dev, -e]), theta[off + p:])
    jac = np.zeros((off + p + q, n))
    if constant:
        jac[0] = level
    for i in range(p):
        jac[off + i, i + 1:] = by_ar[: n - i - 1]
    for j in range(q):
        jac[off + p + j, j + 1:] = by_ma[: n - j - 1]
    return jac


def _admissible(theta: np.ndarray, p: int, q: int, off: int) -> bool:
    vals = theta.tolist()
    if not all(math.isfinite(v) for v in vals):
        return False
    return (ar_is_stationary(vals[off:off + p], ROOT_MARGIN)
            and ma_is_invertible(vals[off + p:off + p + q], ROOT_MARGIN))


def _shocks(x: np.ndarray, order: int) -> np.ndarray:
    """Estimates of the shocks: the errors of a long autoregression."""
    n = len(x)
    lags = np.column_stack([x[order - i - 1: n - i - 1] for i in range(order)])
    phi, *_ = np.linalg.lstsq(lags, x[order:], rcond=None)
    return np.r_[np.zeros(order), x[order:] - lags @ phi]


def long_order(n: int, p: int, q: int) -> int:
    """The order of the autoregression that estimates the shocks of ``n`` values."""
    return min(max(p + q, int(round(math.log(max(n, 2)) ** 2))), max(n // 3, 1))


def hannan_rissanen(w: np.ndarray, p: int, q: int, constant: bool, shocks: dict) -> np.ndarray:
    """Starting values: long AR for shock estimates, then one least-squares regression.

    ``shocks`` keeps the estimates for other orders of the same series.
    """
    n = len(w)
    mu = float(w.mean()) if constant else 0.0
    x = w - mu
    start = np.zeros((1 if constant else 0) + p + q)
    if constant:
        start[0] = mu
    if p + q == 0:
        return start
    try:
        resid = x
        if q > 0:
            order = long_order(n, p, q)
            if n - order > order + 1:
                if (constant, order) not in shocks:
                    shocks[constant, order] = _shocks(x, order)
                resid = shocks[constant, order]
        lag = max(p, q)
        if n - lag <= p + q + 1:
            return start
        cols = [x[lag - i - 1: n - i - 1] for i in range(p)] + [resid[lag - j - 1: n - j - 1] for j in range(q)]
        coef, *_ = np.linalg.lstsq(np.column_stack(cols), x[lag:], rcond=None)
        cand = start.copy()
        cand[len(start) - p - q:] = coef
        if _admissible(cand, p, q, 1 if constant else 0):
            return cand
    except np.linalg.LinAlgError:
        pass
    return start


def _least_squares(theta: np.ndarray, residuals, jacobian, admissible, max_iter: int = 25, enough: float = 1e-8):
    """Damped Gauss-Newton steps from ``theta``: (theta, what ``residuals`` gives there, converged).

    ``residuals`` gives a tuple that starts with the residuals. Steps stop when the next one
    promises, or the last one brought, next to nothing; running out of steps, or of ways to
    improve without leaving the admissible region, does not count as converged.
    """
    state = residuals(theta)
    css, lam = float(state[0] @ state[0]), 1e-3
    if not len(theta):
        return theta, state, True
    for _ in range(max_iter):
        jac = jacobian(theta, state)
        jtj, grad = jac @ jac.T, jac @ state[0]
        diag = np.diag(np.diag(jtj) + 1e-12)
        gain = None
        for _attempt in range(6):
            try:
                step = -np.linalg.solve(jtj + lam * diag, grad)
            except np.linalg.LinAlgError:
                lam *= 10.0
                continue
            # Reduction the linearised model promises; too small means converged.
            promised = -(2.0 * float(step @ grad) + float(step @ jtj @ step))
            if promised <= enough * max(css, 1e-300):
                return theta, state, True
            cand = theta + step
            if admissible(cand):
                moved = residuals(cand)
                css2 = float(moved[0] @ moved[0])
                if math.isfinite(css2) and css2 < css:
                    gain, theta, state, css = css - css2, cand, moved, css2
                    lam = max(lam * 0.2, 1e-10)
                    break
            lam *= 10.0
        if gain is None:
            return theta, state, False
        if gain <= 1e-6 * max(css, 1e-300):
            return theta, state, True
    return theta, state, False


def fit_of(w, theta, p, q, constant, squares: float, log_variances: float, residuals, converged) -> Fit:
    """The fit with its variance and AIC, given the sum of squares over the errors' relative variances."""
    n, off = len(w), int(constant)
    sigma2 = max(squares / n, 1e-10 * (1.0 + float(np.mean(w * w))))
    loglik = -0.5 * (n * (LN_2PI + math.log(sigma2) + 1.0) + log_variances)
    return Fit(p, q, constant, float(theta[0]) if constant else None, [float(v) for v in theta[off:off + p]],
               [float(v) for v in theta[off + p:off + p + q]], sigma2, -2.0 * loglik + 2.0 * (off + p + q + 1), residuals, converged)


def fit_arma(w: np.ndarray, p: int, q: int, constant: bool, max_iter: int = 25, shocks: dict | None = None) -> Fit | None:
    """Fit ARMA(p, q) (with or without mean) to ``w`` by conditional least squares.

    Returns None when there are no residual degrees of freedom or no admissible
    (stationary and invertible) fit is found. Fits of several orders to the same ``w`` can share ``shocks``.
    """
    w = np.asarray(w, dtype=float)
    off = int(constant)
    if len(w) - off - p - q < 1:
        return None
    with np.errstate(over="ignore", invalid="ignore"):
        theta, (e, *_), converged = _least_squares(
            hannan_rissanen(w, p, q, constant, {} if shocks is None else shocks), lambda t: _residuals(w, t, p, q, constant),
            lambda t, state: _jacobian(w, t, p, q, constant, *state), lambda t: _admissible(t, p, q, off), max_iter)
        css = float(e @ e)
    if not math.isfinite(css) or not _admissible(theta, p, q, off):
        return None
    return fit_of(w, theta, p, q, constant, css, 0.0, e, converged)


def fit_exactly(w: np.ndarray, start: Fit, max_iter: int = 6) -> Fit:
    """The maximum-likelihood fit of the same order, from ``start``; that itself where it can't be improved.

    With the shocks' variance at its best value, the likelihood depends on one sum of squares:
    that of the exact errors, each over its standard deviation, times the geometric mean of these.
    """
    p, q, constant, off = start.p, start.q, start.constant, int(start.constant)
    if p + q == 0:
        return start
    w = np.asarray(w, dtype=float)

    def residuals(theta):
        mu, ar, ma = _split(theta, p, q, constant)
        e, v = exact_innovations(w - mu, ar, ma, settled=1e-9)
        logs = float(np.log(v).sum())
        return e / np.sqrt(v) * math.exp(logs / (2 * len(w))), e, v, logs

    def jacobian(theta, state):
        steps = 1e-6 * (1.0 + np.abs(theta))
        return np.array([(residuals(theta + step)[0] - state[0]) / step.max() for step in np.diag(steps)])

    theta = np.array([*([start.mean] if constant else []), *start.ar, *start.ma])
    try:
        with np.errstate(all="ignore"):
            theta, (_, e, v, logs), converged = _least_squares(theta, residuals, jacobian, lambda t: _admissible(t, p, q, off),
                                                               max_iter, enough=1e-6)
            squares = float((e * e / v).sum())
    except (np.linalg.LinAlgError, ValueError):
        return start
    if not (math.isfinite(squares) and math.isfinite(logs)):
        return start
    return fit_of(w, theta, p, q, constant, squares, logs, e, converged)


def _stepwise(result: SearchResult, allow_const: bool, max_p: int, max_q: int):
    """The stepwise search: yields the (p, q, constant) to try next, takes their fits, and keeps the best in ``result``."""
    tried = set()

    def attempt(orders):
        new = [o for o in dict.fromkeys(orders) if o not in tried and 0 <= o[0] <= max_p and 0 <= o[1] <= max_q]
        tried.update(new)
        for (p, q, c), fit in zip(new, (yield new)):
            result.trials.append((p, result.d, q, c, fit.aic if fit else None))
            if fit is not None and (result.fit is None or fit.aic < result.fit.aic - 1e-9):
                result.fit, result.status = fit, "ok"

    starts = [(2, 2, allow_const), (0, 0, allow_const), (1, 0, allow_const), (0, 1, allow_const)]
    if allow_const:
        starts.append((0, 0, False))
    yield from attempt(starts)
    while result.fit is not None:
        best = result.fit
        cp, cq, cc = best.p, best.q, best.constant
        moves = [(cp - 1, cq, cc), (cp + 1, cq, cc), (cp, cq - 1, cc), (cp, cq + 1, cc),
                 (cp - 1, cq - 1, cc), (cp + 1, cq + 1, cc), (cp - 1, cq + 1, cc), (cp + 1, cq - 1, cc)]
        if allow_const:
            moves.append((cp, cq, not cc))
        yield from attempt(moves)
        if result.fit is best:
            break


def begin_search(y: np.ndarray, max_p: int = MAX_P, max_q: int = MAX_Q):
    """A search's result so far, the differenced series and the steps to come (None if there is nothing to search)."""
    if len(y) < 2:
        return SearchResult("too_short"), y, None
    if is_constant(y):
        fit = Fit(0, 0, True, float(y[0]), [], [], 0.0, float("nan"), np.zeros(len(y)))
        return SearchResult("ok", 0, fit, [(0, 0, 0, True, None)]), y, None
    result = SearchResult("fit_failed", differencing_order(y))
    return result, difference(y, result.d), _stepwise(result, result.d <= 1, max_p, max_q)


def auto_arima(y, max_p: int = MAX_P, max_q: int = MAX_Q,
               order: tuple[int, int, int] | None = None) -> SearchResult:
    """Choose d by KPSS tests, then (p, q, constant) by stepwise AIC search.

    Start from (2,d,2), (0,d,0), (1,d,0), (0,d,1) -- with a constant when d <= 1 --
    and (0,d,0) without; then move p, q or both by one, or toggle the constant,
    while AIC improves. Ties keep the earlier (smaller) model. A constant series is
    (0,0,0) with mean equal to the constant. ``order`` fixes (p, d, q) instead. The chosen
    model's coefficients, variance and AIC are those of its exact likelihood.
    """
    y = np.asarray(y, dtype=float)
    if order is not None and len(y) >= 2:
        p, d, q = order
        result, w = SearchResult("fit_failed", d), difference(y, d)
        fit = fit_arma(w, p, q, d <= 1) if len(w) else None
        result.trials.append((p, d, q, d <= 1, fit.aic if fit else None))
        if fit is not None:
            result.status, result.fit = "ok", fit_exactly(w, fit)
        return result
    result, w, steps = begin_search(y, max_p, max_q)
    if steps:
        shocks: dict = {}
        orders = next(steps)
        while orders is not None:
            try:
                orders = steps.send([fit_arma(w, *o, shocks=shocks) for o in orders])
            except StopIteration:
                orders = None
        if result.fit is not None:
            result.fit = fit_exactly(w, result.fit)
    return result
