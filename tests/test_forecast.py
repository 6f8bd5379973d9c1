"""Forecasts from stored models against a direct step-by-step evaluation of the recursion."""

import math

from pyspark.sql import functions as F

from restock.functions.metrics import mape, reorder_quantity
from restock.operators import models as M
from restock.plans import modeling


def brute_force(row, horizon=45):
    p, d, q = row["p"], row["d"], row["q"]
    if p is None or d is None or q is None:
        return None
    y, e = list(row["last_values"] or []), list(row["last_residuals"] or [])
    if len(y) < p + d or len(e) < q or len(row["ar"] or []) < p or len(row["ma"] or []) < q:
        return None
    mu = row["mean"] if row["mean"] is not None else 0.0
    w = y[:]
    for _ in range(d):
        w = [w[i] - w[i - 1] for i in range(1, len(w))]
    ar, ma = row["ar"] or [], row["ma"] or []
    out = []
    for _ in range(horizon):
        s = mu
        s += sum(ar[i] * (w[-1 - i] - mu) for i in range(p))
        s += sum(ma[j] * e[-1 - j] for j in range(q))
        w.append(s)
        e.append(0.0)
        out.append(s)
    if d >= 1:
        starts = [y[-1]] if d == 1 else [y[-1] - y[-2], y[-1]]
        for start in starts:
            acc, integrated = start, []
            for x in out:
                acc = acc + x
                integrated.append(acc)
            out = integrated
    return out


def same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def test_forecast_matches_direct_evaluation(spark, sf001):
    models = M.current_models(modeling.load_tables(spark, sf001).model_store).collect()
    got = {}
    for r in modeling.arima_forecast(spark, sf001).collect():
        got.setdefault((r.branch_id, r.product_code), {})[r.step] = r.forecast
    expected_keys = 0
    for m in models:
        exp = brute_force(m.asDict())
        key = (m.branch_id, m.product_code)
        if exp is None:
            assert key not in got
            continue
        expected_keys += 1
        assert sorted(got[key]) == list(range(1, 46))
        for h, v in enumerate(exp, start=1):
            assert same(got[key][h], v), (key, h, got[key][h], v)
    assert expected_keys == len(got)


def test_closed_form_orders(spark):
    rows = [
        # (0,0,0) with a constant forecasts the mean
        (1, "a", 1, 0, 0, 0, 7.5, [], [], [3.0], []),
        # (0,1,0) without drift repeats the last value
        (1, "b", 1, 0, 1, 0, None, [], [], [4.0, 9.0], []),
        # (0,1,0) with drift: series 10, 12, 14 -> 16, 18, ..., 104
        (1, "c", 1, 0, 1, 0, 2.0, [], [], [12.0, 14.0], []),
        # too little state to forecast
        (1, "d", 1, 2, 0, 0, 0.0, [0.5, 0.1], [], [1.0], []),
    ]
    df = spark.createDataFrame(rows, "branch_id long, product_code string, run_id long, p int, d int, q int, "
                                     "mean double, ar array<double>, ma array<double>, last_values array<double>, "
                                     "last_residuals array<double>")
    out = {r.product_code: r.forecast for r in M.forecast_arrays(df).collect()}
    assert out["a"] == [7.5] * 45
    assert out["b"] == [9.0] * 45
    assert out["c"] == [14.0 + 2.0 * h for h in range(1, 46)]
    assert sum(out["c"]) == 2700.0
    assert "d" not in out


def test_reorder_rule_and_mape(spark):
    df = spark.createDataFrame([(100.5, 30.0), (100.5, 200.0), (100.5, -5.0), (100.5, None), (float("nan"), 5.0)],
                               "t double, s double")
    got = [r[0] for r in df.select(reorder_quantity(F.col("t"), F.col("s"))).collect()]
    assert got == [70.5, 0.0, 105.5, None, 0.0]
    m = spark.createDataFrame([([100.0, 200.0], [110.0, 180.0]), ([], []), ([0.0], [1.0]), ([None], [1.0]),
                               ([1.0], [1.0, 2.0])], "a array<double>, f array<double>")
    vals = [r[0] for r in m.select(mape(F.col("a"), F.col("f"))).collect()]
    assert abs(vals[0] - 10.0) < 1e-12
    assert vals[1:] == [None, None, None, None]


def test_forecast_matches_recursive_sql(spark, sf001):
    from tests.compare import assert_matches_sql
    assert_matches_sql(modeling.arima_forecast(spark, sf001), sf001, modeling.ARIMA_FORECAST_SQL)
