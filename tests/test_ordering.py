"""Orders, reserves, transfers and demand per calendar day."""

import math
from collections import defaultdict
from statistics import median

import pytest

from restock.operators.models import current_models, forecast_arrays, with_total_error
from restock.plans import analytics, daily_demand, ordering, planning, training
from restock.session import scratch_path
from restock.sources.tables import load_tables
from tests.compare import assert_matches_sql, assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transfers_and_sparse_demand_match_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_matches_sql(ordering.branch_transfers(spark, data), data, ordering.BRANCH_TRANSFERS_SQL)
    assert_matches_sql(daily_demand.sparse_demand_forecast(spark, data), data, daily_demand.SPARSE_DEMAND_FORECAST_SQL)


def _total_with_shock(m, k, horizon=45):
    """The sum of the forecasts of a model without history when innovation ``k`` (from 0) is 1."""
    w, e = [], [1.0 if h == k else 0.0 for h in range(horizon)]
    for h in range(horizon):
        w.append(e[h] + sum(m.ar[i] * w[h - 1 - i] for i in range(min(m.p, h)))
                 + sum(m.ma[j] * e[h - 1 - j] for j in range(min(m.q, h))))
    for _ in range(m.d):
        w = [sum(w[:h + 1]) for h in range(horizon)]
    return sum(w)


def test_safety_stock_covers_every_future_shock(spark, sf001):
    models = {(m.branch_id, m.product_code): m for m in current_models(load_tables(spark, sf001).model_store).collect()}
    rows = ordering.safety_stock_report(spark, sf001).collect()
    assert rows
    for r in rows:
        m = models[r.branch_id, r.product_code]
        if m.sigma2 is None:
            assert r.total_sd is None and r.target is None and r.reorder_qty is None
            continue
        expected = math.sqrt(m.sigma2 * sum(_total_with_shock(m, k) ** 2 for k in range(45)))
        assert (math.isnan(expected) and math.isnan(r.total_sd)) or math.isclose(expected, r.total_sd, rel_tol=1e-9)


def test_error_of_simple_models(spark):
    models = spark.sql("""SELECT d, 0 AS p, 0 AS q, CAST(NULL AS array<double>) AS ar, array() AS ma, 4D AS sigma2
                          FROM VALUES (0), (1) AS t(d)""")
    got = {r.d: r.total_sd for r in with_total_error(models).collect()}
    assert got == pytest.approx({0: math.sqrt(45 * 4), 1: math.sqrt(31395 * 4)})


def test_calendar_forecasts_and_orders_until_the_next_delivery(spark, sf0001):
    rows, _ = duck(sf0001, analytics.CALENDAR_DAILY_SERIES_SQL)
    days = defaultdict(list)
    for branch, product, day, units, _ in sorted(rows, key=lambda r: r[2]):
        days[branch, product].append((day, units))
    forecasts = defaultdict(list)
    for r in sorted(daily_demand.calendar_forecast(spark, sf0001).collect(), key=lambda r: r.step):
        assert math.isfinite(r.forecast) and (r.day - days[r.branch_id, r.product_code][-1][0]).days == r.step
        forecasts[r.branch_id, r.product_code].append(r.forecast)
    assert forecasts.keys() == days.keys() and {len(f) for f in forecasts.values()} == {45}
    ratios = [sum(forecasts[k]) / (45 * sum(u for _, u in v) / len(v)) for k, v in days.items() if len(v) >= 100]
    assert median(ratios) <= 2

    orders = daily_demand.reorder_by_lead_time(spark, sf0001).collect()
    assert {(r.branch_id, r.product_code) for r in orders} == days.keys() and len(orders) == len(days)
    for r in orders:
        if r.lead_days is None:
            assert r.demand is None and r.reorder_qty is None
        elif r.lead_days <= 45:
            assert r.demand == pytest.approx(sum(forecasts[r.branch_id, r.product_code][:max(r.lead_days, 0)]), abs=1e-9)
        if r.demand is not None and r.on_hand is not None:
            assert r.reorder_qty == pytest.approx(max(0, r.demand - r.on_hand))


def test_report_uses_the_models_just_trained(spark, sf0001):
    store = scratch_path(spark, "test-store")
    report = ordering.retrain_and_report(spark, sf0001, store).collect()
    series = {(r[0], r[1]): r for r in duck(sf0001, analytics.SALES_SERIES_SQL)[0]}
    before = {(r.upload_id, r.product_code): r for r in planning.replenishment_report(spark, sf0001).collect()}
    assert {(r.upload_id, r.product_code) for r in report} >= before.keys()
    for r in report:
        s = series.get((r.branch_id, r.product_code))
        assert r.new_model == (s is not None and s[2] >= 2)
        if not r.new_model:
            assert r.forecast_total == pytest.approx(before[r.upload_id, r.product_code].forecast_total, nan_ok=True)
        elif len(set(s[6])) == 1:
            assert r.forecast_total == pytest.approx(45 * s[6][0])
    again = planning.replenishment_report(spark, sf0001, store=store)
    assert_same_rows(again, [tuple(r)[:-1] for r in report])


def test_plan_from_one_uploaded_file(spark, sf0001, tmp_path):
    models = forecast_arrays(current_models(load_tables(spark, sf0001).model_store))
    branch, code = models.select("branch_id", "product_code").first()
    # Made up for the test: other column order, no branch column, a name with quotes and a line break.
    file = tmp_path / "sales.csv"
    file.write_bytes(f'DescripcionArticulo,TotalVendido,CodigoArticulo\r\n" A ""B"",\r\nñ ",2,{code}\r\n,x,{code}\r\nC,1,\r\n'.encode())
    row, = planning.plan_uploaded_file(spark, sf0001, str(file), branch, "2024-2-1").collect()
    assert (row.branch_id, row.product_code, row.product_name) == (branch, code, ' A "B",\r\nñ ')
    assert (row.period_start, row.period_end) == ("2024-02-01", "2024-03-17")
    assert planning.plan_uploaded_file(spark, sf0001, str(file), branch, "1/2/2024").count() == 0


def test_every_upload_is_a_run_of_its_own(spark, sf0001):
    store = scratch_path(spark, "test-store")
    trained = training.train_from_upload(spark, sf0001, store).count()
    runs = dict(spark.read.parquet(store).select("upload_id", "run_id").distinct().collect())
    requests = load_tables(spark, sf0001).plan_requests.orderBy("submitted_at", "upload_id").collect()
    ordered = [runs[r.upload_id] for r in requests if r.upload_id in runs]
    assert trained and ordered == sorted(set(ordered)) and min(ordered) > 8
