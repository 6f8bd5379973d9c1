import numpy as np
import pytest

from restock.operators.sales import HISTORY_END
from restock.plans.reconciliation import base_forecasts, reconcile, reconciled_forecasts, reconciliation_errors


def test_base_forecast_is_the_weighted_mean_of_the_same_days(spark):
    random = np.random.default_rng(7)
    ages = [a for a in range(300) if random.random() < 0.4] + [300]
    units = random.integers(1, 9, len(ages)).astype(float)
    rows = spark.createDataFrame([(1, "a", int(a), float(u)) for a, u in zip(ages, units)], "branch_id long, product_code string, age int, units_sold double")
    daily = rows.selectExpr("branch_id", "product_code", "units_sold", f"date_sub(DATE '{HISTORY_END}', age) AS sale_date")
    got = {r.level: r.base for r in base_forecasts(daily, HISTORY_END).collect()}
    sold = np.zeros(301)
    sold[ages] = units
    weekday = (6 - np.arange(301)) % 7  # the history ends on a Sunday
    for day in range(7):
        mine, weight = weekday == day, 0.5 ** (np.arange(301) / 45)
        assert got["chain"][day] == pytest.approx((sold * weight)[mine].sum() / weight[mine].sum())
    weight = 0.5 ** (np.arange(301) / 120)
    assert got["series"] == pytest.approx([(sold * weight).sum() / weight.sum()] * 7)


def test_each_level_counts_a_quarter(spark):
    rows = [("series", 1, "a", 1.0), ("series", 1, "b", 3.0), ("series", 2, "a", 4.0), ("branch", 1, None, 8.0), ("branch", 2, None, 4.0),
            ("product", None, "a", 10.0), ("product", None, "b", 3.0), ("chain", None, None, 16.0)]
    base = spark.createDataFrame([(*r[:3], [r[3]] * 7) for r in rows], "level string, branch_id long, product_code string, base array<double>")
    got = {(r.level, r.branch_id, r.product_code): r.forecast[3] for r in reconcile(base).collect()}
    want = {(1, "a"): 1 * (1 + 2 + 2 + 2) / 4, (1, "b"): 3 * (1 + 2 + 1 + 2) / 4, (2, "a"): 4 * (1 + 1 + 2 + 2) / 4}
    assert {k[1:]: v for k, v in got.items() if k[0] == "series"} == want
    assert got["chain", None, None] == sum(want.values()) and got["branch", 1, None] == want[1, "a"] + want[1, "b"]
    assert reconcile(base.limit(0)).count() == 0


def test_error_of_each_level(spark, sf0001):
    got = reconciliation_errors(spark, sf0001).collect()
    assert {r.level for r in got} == {"series", "branch", "product", "chain"} and all(r.error_before > 0 < r.error_after for r in got)
