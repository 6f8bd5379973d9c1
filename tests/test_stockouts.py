from datetime import date, timedelta
from decimal import Decimal

from restock.plans.modeling import FORECAST_STEPS_SQL
from restock.plans.stockouts import restock_replay
from tests.compare import duck

SOLD = """
SELECT l.branch_id, l.product_code, CAST(try_strptime(t.sold_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, SUM(l.qty)
FROM ticket_lines l JOIN tickets t ON t.doc_type = l.doc_type AND t.branch_id = l.branch_id AND t.station_id = l.station_id AND t.folio = l.folio
WHERE regexp_full_match(t.sold_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') GROUP BY ALL"""


def test_replay_matches_a_loop_over_the_days(spark, sf001, data_root):
    totals = f"SELECT branch_id, product_code, list_reduce(list(forecast ORDER BY step), lambda a, b: a + b) FROM ({FORECAST_STEPS_SQL}) GROUP BY ALL"
    forecasts = {r[:2]: r[2] for r in duck(sf001, totals)[0]}
    stock = {r[:2]: r[2] for r in duck(sf001, "SELECT branch_id, product_code, MIN(on_hand) FROM stock_levels GROUP BY ALL")[0]}
    lead = {r[:2]: r[2] for r in duck(sf001, f"SELECT branch_id, product_code, MAX(lead_days) FROM '{sf001}/lead_times.parquet' GROUP BY ALL")[0]}
    sold = {r[:3]: r[3] or Decimal(0) for r in duck(sf001, SOLD)[0]}
    want = {}
    for key, total in forecasts.items():
        on_hand = stock.get(key, Decimal(0))
        if on_hand is None or lead.get(key) is None or total != total:
            continue
        order = Decimal(str(round(max(total - float(on_hand), 0.0), 4)))
        level, lost, short, demand = on_hand, Decimal(0), None, Decimal(0)
        for i in range(45):
            day = date(2024, 1, 1) + timedelta(i)
            level += order if i == max(lead[key], 0) else 0
            asked = sold.get((*key, day), Decimal(0))
            served = min(asked, max(level, Decimal(0)))
            level, lost, demand = level - served, lost + asked - served, demand + asked
            short = short or (day if asked > served else None)
        want[key] = (float(on_hand), float(order), date(2024, 1, 1) + timedelta(max(lead[key], 0)), float(demand), float(lost), short, float(level))
    got = {(r.branch_id, r.product_code): tuple(r)[2:] for r in restock_replay(spark, sf001).collect()}
    assert got.keys() == want.keys() and any(w[5] for w in want.values())
    wrong = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    # An order that lies within a rounding error of half a step may be rounded either way.
    assert all(abs(g[1] - w[1]) < 2e-4 for g, w in wrong.values()) and len(wrong) <= len(want) / 100, list(wrong.items())[:3]
