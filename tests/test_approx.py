"""Approximate reports against exact answers within their stated error bounds."""

import math

from restock.plans import analytics as A
from tests.compare import duck

H = f"WITH h AS ({A.ALL_BRANCH_SALES_HISTORY_SQL})"


def test_distinct_products_within_5_percent(spark, sf001):
    exact, _ = duck(sf001, A.ACTIVE_ASSORTMENT_SQL)
    exact = {(r[0], r[1]): r[2] for r in exact}
    got = {(r.branch_id, r.month): r.products_estimate for r in A.approx_distinct_products(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantile_ranks(spark, sf001):
    rows, _ = duck(sf001, H + " SELECT branch_id, units_sold FROM h WHERE units_sold IS NOT NULL")
    values = {}
    for b, u in rows:
        values.setdefault(b, []).append(u)
    got = {r.branch_id: r for r in A.approx_sales_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for b, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[b].n == n
        for q, v in ((0.5, got[b].p50), (0.9, got[b].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_top_share_bounds(spark, sf001):
    rows, _ = duck(sf001, H + """ , p AS (SELECT branch_id, product_code, SUM(units_sold) AS u FROM h
         GROUP BY 1, 2 HAVING SUM(units_sold) IS NOT NULL)
         SELECT branch_id, product_code, u * 100.0 / SUM(u) OVER (PARTITION BY branch_id) FROM p""")
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = {(r.branch_id, r.product_code): r.share_estimate for r in A.approx_top_products(spark, sf001).collect()}
    for k, share in exact.items():
        if share >= 2.2:
            assert k in got
        if share < 1.8:
            assert k not in got
    assert all(abs(got[k] - exact[k]) <= 0.2 for k in got)
