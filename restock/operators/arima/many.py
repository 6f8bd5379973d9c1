"""ARIMA searches of many series at once: every step is one array operation over all of them.

A search compares many small models, and on a series of a few hundred values most of its time would go
into calls rather than arithmetic. Here the searches advance together. What they try next is fitted in
common arrays, whatever the order: a model without some coefficient has it fixed at zero.
The models are those of ``auto_arima``, up to rounding.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np

from restock.operators.arima.fit import Fit, SearchResult, begin_search, fit_exactly, fit_of, long_order
from restock.operators.arima.fit import ROOT_MARGIN
from restock.operators.arima.kalman import exact_innovations_of_each
from restock.operators.arima.recursions import each_is_stationary, each_through_inverse_ma

VALUES_AT_ONCE = 500_000  # values in one array, so that a task needs little memory


def _length_class(values: np.ndarray) -> int:
    return len(values).bit_length()


def _shares(items: list, length: Callable) -> list[list[int]]:
    """The items' positions in their order, cut so that their padded values fit into one array and little is padding."""
    shares, longest = [], 0
    for i, item in enumerate(items):
        longest = max(longest, length(item))
        if not shares or (len(shares[-1]) + 1) * longest > VALUES_AT_ONCE or length(item) > 2 * length(items[shares[-1][0]]) + 8:
            shares.append([])
            longest = length(item)
        shares[-1].append(i)
    return shares


def _solved(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The solution of each system; NaN where there is none."""
    try:
        return np.linalg.solve(a, b[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:
        if len(a) == 1:
            return np.full_like(b, np.nan)
        return np.concatenate([_solved(a[i:i + 1], b[i:i + 1]) for i in range(len(a))])


def _least_squares(theta: np.ndarray, free: np.ndarray, residuals, slopes, admissible, max_iter: int,
                   enough: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``fit.least_squares`` for every row of ``theta``: (theta, residuals, converged).

    ``residuals(rows, theta)`` gives those of some rows, ``slopes(rows, theta, residuals)`` their derivatives.
    Rows leave as they settle; a row whose step was no gain tries a shorter one while others go on.
    Coefficients that are not ``free`` stay as they are.
    """
    (count, size), every = theta.shape, np.arange(len(theta))
    e = residuals(every, theta)
    css, lam, converged = np.einsum("ij,ij->i", e, e), np.full(count, 1e-3), ~free.any(axis=1)
    jtj, grad = np.zeros((count, size, size)), np.zeros((count, size))
    steps, failures = np.zeros(count, int), np.zeros(count, int)
    live = moved = every[~converged]
    while len(live):
        if len(moved):
            jac, mask = slopes(moved, theta[moved], e[moved]), free[moved]
            jtj[moved] = (jac @ jac.transpose(0, 2, 1)) * (mask[:, :, None] & mask[:, None, :])
            grad[moved] = (jac @ e[moved][:, :, None])[:, :, 0] * mask
        square, slope = jtj[live], grad[live]
        damping = np.eye(size) * (lam[live, None] * (np.einsum("ijj->ij", square) + 1e-12))[:, None, :]
        step = -_solved(square + damping, slope)
        promised = -(2.0 * np.einsum("ij,ij->i", step, slope) + np.einsum("ij,ijk,ik->i", step, square, step))
        settled = promised <= enough * np.maximum(css[live], 1e-300)
        converged[live[settled]] = True
        live, step = live[~settled], step[~settled]
        cand = theta[live] + step
        allowed, better, going = admissible(cand), np.zeros(len(live), bool), np.zeros(len(live), bool)
        if allowed.any():
            tried = residuals(live[allowed], cand[allowed])
            css2 = np.einsum("ij,ij->i", tried, tried)
            less = np.isfinite(css2) & (css2 < css[live[allowed]])
            better[np.flatnonzero(allowed)[less]] = True
            won, css2 = live[better], css2[less]
            converged[won] = css[won] - css2 <= 1e-6 * np.maximum(css2, 1e-300)
            theta[won], e[won], css[won] = cand[better], tried[less], css2
            lam[won], failures[won] = np.maximum(lam[won] * 0.2, 1e-10), 0
            steps[won] += 1
            going[better] = ~converged[won] & (steps[won] < max_iter)
        worse = live[~better]
        lam[worse] *= 10.0
        failures[worse] += 1
        going[~better] = failures[worse] < 6
        live, moved = live[going], live[going & better]
    return theta, e, converged


def _parameters(orders: Sequence[tuple[int, int, bool]]) -> tuple[int, int, np.ndarray]:
    """The largest p and q, and which of the mean, p and q coefficients each order has."""
    p, q = max(o[0] for o in orders), max(o[1] for o in orders)
    free = np.zeros((len(orders), 1 + p + q), bool)
    for row, (ar, ma, constant) in zip(free, orders):
        row[0], row[1:1 + ar], row[1 + p:1 + p + ma] = constant, True, True
    return p, q, free


def _admissible(theta: np.ndarray, p: int) -> np.ndarray:
    return np.isfinite(theta).all(axis=1) & each_is_stationary(theta[:, 1:1 + p], ROOT_MARGIN) & each_is_stationary(-theta[:, 1 + p:], ROOT_MARGIN)


def _fit_together(series: list[np.ndarray], orders: list[tuple[int, int, bool]], starts: list[np.ndarray]) -> list[Fit | None]:
    """``fit.fit_arma`` of each series by its own order. Series end together; before their start all is zero."""
    n = max(map(len, series))
    p, q, free = _parameters(orders)
    values, known, theta = np.zeros((len(series), n)), np.zeros((len(series), n)), np.zeros(free.shape)
    for i, (w, start) in enumerate(zip(series, starts)):
        values[i, n - len(w):], known[i, n - len(w):], theta[i, free[i]] = w, 1.0, start
    theta[~_admissible(theta, p), 1:] = 0.0

    def less_ar(x, theta):
        out = x.copy()
        for i in range(p):
            out[:, i + 1:] -= theta[:, 1 + i, None] * x[:, :n - i - 1]
        return out

    def residuals(rows, theta):
        return each_through_inverse_ma(less_ar(values[rows] - theta[:, :1] * known[rows], theta)[:, None], theta[:, 1 + p:])[:, 0]

    def slopes(rows, theta, e):
        dev = values[rows] - theta[:, :1] * known[rows]
        by = each_through_inverse_ma(np.stack([-less_ar(known[rows], theta), -dev, -e], axis=1), theta[:, 1 + p:])
        jac = np.zeros((len(rows), theta.shape[1], n))
        jac[:, 0] = by[:, 0]
        for i in range(p):
            jac[:, 1 + i, i + 1:] = by[:, 1, :n - i - 1]
        for j in range(q):
            jac[:, 1 + p + j, j + 1:] = by[:, 2, :n - j - 1]
        return jac

    theta, e, converged = _least_squares(theta, free, residuals, slopes, lambda t: _admissible(t, p), 25, 1e-8)
    good = _admissible(theta, p) & np.isfinite(np.einsum("ij,ij->i", e, e))
    return [fit_of(w, theta[i, free[i]], *orders[i], float(e[i] @ e[i]), 0.0, e[i, n - len(w):].copy(), bool(converged[i])) if good[i] else None
            for i, w in enumerate(series)]


def _left_by(x: np.ndarray, regressors: list[np.ndarray]) -> np.ndarray:
    """What the best sum of its regressors leaves of each row of ``x``."""
    by = np.stack(regressors, axis=1)
    squares = by @ by.transpose(0, 2, 1)
    squares += np.eye(len(regressors)) * (1e-12 * np.einsum("ijj->i", squares) + 1e-300)[:, None, None]
    return x - (_solved(squares, (by @ x[:, :, None])[:, :, 0])[:, None] @ by)[:, 0]


def _coefficients(x: np.ndarray, regressors: list[np.ndarray]) -> np.ndarray:
    """The least-squares coefficients of each row of ``x``, exact for regressors that are nearly alike."""
    by = np.stack(regressors, axis=2)
    basis, triangle = np.linalg.qr(by)
    sizes = np.abs(np.einsum("ijj->ij", triangle))
    plain = sizes.min(axis=1) > 1e-10 * sizes.max(axis=1)
    coef = np.zeros((len(x), len(regressors)))
    coef[plain] = _solved(triangle[plain], (basis[plain].transpose(0, 2, 1) @ x[plain, :, None])[:, :, 0])
    for i in np.flatnonzero(~plain & np.isfinite(by).all(axis=(1, 2))):
        coef[i] = np.linalg.lstsq(by[i], x[i], rcond=None)[0]
    return coef


def _starts(series: list[np.ndarray], orders: list[tuple[int, int, bool]], shocks: list[dict]) -> list[np.ndarray]:
    """``fit.hannan_rissanen`` of each series by its own order, admissible or not.

    Series of one length and order share the regressions.
    """
    alike: dict[tuple, list[int]] = {}
    for i, (w, order) in enumerate(zip(series, orders)):
        alike.setdefault((len(w), *order), []).append(i)
    starts: list = [None] * len(series)
    for (n, p, q, constant), at in alike.items():
        x = np.array([series[i] for i in at])
        theta = np.zeros((len(at), int(constant) + p + q))
        if constant:
            theta[:, 0] = x.mean(axis=1)
            x -= theta[:, :1]
        lag, resid, order = max(p, q), x, long_order(n, p, q)
        if n - lag > p + q + 1 and p + q:
            if q and n - order > order + 1:
                new = [k for k, i in enumerate(at) if (constant, order) not in shocks[i]]
                for some in _shares(new, lambda k: n * order):
                    rows = [new[k] for k in some]
                    left = _left_by(x[rows, order:], [x[rows, order - i - 1:n - i - 1] for i in range(order)])
                    for k, e in zip(rows, left):
                        shocks[at[k]][constant, order] = np.r_[np.zeros(order), e]
                resid = np.array([shocks[i][constant, order] for i in at])
            theta[:, int(constant):] = _coefficients(x[:, lag:], [x[:, lag - i - 1:n - i - 1] for i in range(p)]
                                                        + [resid[:, lag - j - 1:n - j - 1] for j in range(q)])
        for i, start in zip(at, theta):
            starts[i] = start
    return starts


def fit_armas(series: list[np.ndarray], orders: list[tuple[int, int, bool]], shocks: list[dict]) -> list[Fit | None]:
    """``fit.fit_arma`` of each series by its own (p, q, constant)."""
    fits: list[Fit | None] = [None] * len(series)
    some = [i for i, (p, q, constant) in enumerate(orders) if len(series[i]) - constant - p - q >= 1]
    starts = _starts([series[i] for i in some], [orders[i] for i in some], [shocks[i] for i in some])
    start_of = dict(zip(some, starts))
    some.sort(key=lambda i: (_length_class(series[i]), max(orders[i][:2]), orders[i], len(series[i])))
    for share in _shares(some, lambda i: len(series[i])):
        at = [some[k] for k in share]
        for i, fit in zip(at, _fit_together([series[i] for i in at], [orders[i] for i in at], [start_of[i] for i in at])):
            fits[i] = fit
    return fits


def _fit_exactly_together(series: list[np.ndarray], fits: list[Fit]) -> list[Fit]:
    """``fit.fit_exactly`` of each series. Series start together."""
    orders = [(f.p, f.q, f.constant) for f in fits]
    p, q, free = _parameters(orders)
    lengths = np.array([len(w) for w in series])
    inside = np.arange(lengths.max()) < lengths[:, None]
    values, theta = np.zeros(inside.shape), np.zeros(free.shape)
    for i, (w, f) in enumerate(zip(series, fits)):
        values[i, :len(w)], theta[i, free[i]] = w, [*([f.mean] if f.constant else []), *f.ar, *f.ma]

    def errors(rows, theta):
        e, v = exact_innovations_of_each(values[rows] - theta[:, :1], theta[:, 1:1 + p], theta[:, 1 + p:], settled=1e-9)
        return np.where(inside[rows], e, 0.0), np.where(inside[rows], v, 1.0)

    def residuals(rows, theta):
        e, v = errors(rows, theta)
        return e / np.sqrt(v) * np.exp(np.log(v).sum(axis=1) / (2 * lengths[rows]))[:, None]

    def slopes(rows, theta, e):
        row, k = np.nonzero(free[rows])
        moved, steps = theta[row], 1e-6 * (1.0 + np.abs(theta[row, k]))
        moved[np.arange(len(row)), k] += steps
        jac = np.zeros((*theta.shape, e.shape[1]))
        jac[row, k] = (residuals(rows[row], moved) - e[row]) / steps[:, None]
        return jac

    theta, _, converged = _least_squares(theta, free, residuals, slopes, lambda t: _admissible(t, p), 6, 1e-6)
    e, v = errors(np.arange(len(series)), theta)
    squares, logs = (e * e / v).sum(axis=1), np.log(v).sum(axis=1)
    return [fit_of(w, theta[i, free[i]], *orders[i], float(squares[i]), float(logs[i]), e[i, :len(w)].copy(), bool(converged[i]))
            if math.isfinite(squares[i]) and math.isfinite(logs[i]) else fits[i] for i, w in enumerate(series)]


def auto_arimas(series: Sequence[np.ndarray]) -> list[SearchResult]:
    """``auto_arima`` of each series. Series of similar length share arrays."""
    found = [begin_search(np.asarray(y, dtype=float)) for y in series]
    waiting = [(result, w, steps, {}, next(steps)) for result, w, steps in found if steps]
    with np.errstate(all="ignore"):
        while waiting:
            tries = [(w, order, shocks) for _, w, _, shocks, orders in waiting for order in orders]
            fits = iter(fit_armas(*map(list, zip(*tries))) if tries else [])
            going = []
            for result, w, steps, shocks, orders in waiting:
                try:
                    going.append((result, w, steps, shocks, steps.send([next(fits) for _ in orders])))
                except StopIteration:
                    pass
            waiting = going
        chosen = [(result, w) for result, w, steps in found if steps and result.fit and result.fit.p + result.fit.q]
        chosen.sort(key=lambda c: (_length_class(c[1]), max(c[0].fit.p, c[0].fit.q), len(c[1])))
        for share in _shares(chosen, lambda c: len(c[1])):
            some = [chosen[k] for k in share]
            try:
                exact = _fit_exactly_together([w for _, w in some], [r.fit for r, _ in some])
            except np.linalg.LinAlgError:
                exact = [fit_exactly(w, r.fit) for r, w in some]
            for (result, _), fit in zip(some, exact):
                result.fit = fit
    return [result for result, _, _ in found]
