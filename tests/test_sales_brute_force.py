"""Daily sales against a direct evaluation of the rules on random small tables."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from restock.operators.sales import daily_sales
from restock.schemas import SOURCE_SCHEMAS
from restock.sources.tables import Tables

TIMES = ["2022-03-01 10:00:00", "2023-12-31 23:59:59", "2024-01-01 00:00:00", "2022-02-30 10:00:00",
         None, "", "01/03/2022 10:00", "2021-12-31 23:59:59", "2022-03-02 08:30:00"]
CODES = ["1", "01", "A", "a"]
LOADED = datetime(2023, 1, 1)

key = st.tuples(st.sampled_from([1, 2]), st.sampled_from([1, 2]), st.sampled_from([1, 2]), st.integers(1, 3))
qty = st.one_of(st.none(), st.integers(-2, 5).map(lambda v: Decimal(v) / 2))


@st.composite
def tables_data(draw):
    tickets = {k: draw(st.sampled_from(TIMES)) for k in draw(st.lists(key, max_size=8, unique=True))}
    lines = draw(st.lists(st.tuples(key, st.sampled_from(CODES), qty), max_size=12))
    moves = draw(st.lists(st.tuples(st.sampled_from([1, 2]), st.sampled_from([1, 2]), st.integers(1, 3),
                                    st.sampled_from(CODES), st.sampled_from([None, 1, 2]), qty), max_size=12))
    denied = draw(st.lists(st.tuples(st.sampled_from(CODES), st.sampled_from([1, 2]), st.sampled_from([1, 2])),
                           max_size=2))
    products = draw(st.lists(st.sampled_from(CODES), unique=True, max_size=4))
    return tickets, lines, moves, denied, products


def expected(tickets, lines, moves, denied, products):
    def valid(s):
        try:
            t = datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
        except (TypeError, ValueError):
            return None
        return t.date() if len(s) == 19 and "2022-01-01" <= str(t.date()) <= "2023-12-31" else None

    groups = defaultdict(list)
    for (doc, br, st_, fo), code, q in lines:
        if (doc, br, st_, fo) in tickets and valid(tickets[(doc, br, st_, fo)]) is not None:
            groups[(doc, br, st_, fo, code)].append(q)
    out = defaultdict(lambda: [None, None])
    for (doc, br, st_, fo, code), qs in groups.items():
        typed = [m for (b, s, f, c, t, m) in moves if (b, s, f, c) == (br, st_, fo, code) and t is not None]
        if not typed or (code, br, st_) in denied or code not in products:
            continue
        vals = [v for v in qs if v is not None]
        q = sum(vals) if vals else None
        mq = [v for v in typed if v is not None]
        m = sum(mq) if mq else None
        k = len(typed)
        row = out[(br, code, valid(tickets[(doc, br, st_, fo)]))]
        if q is not None:
            row[0] = (row[0] or 0) + q * k * k
        if m is not None:
            row[1] = (row[1] or 0) + m
    return sorted((b, c, str(d), None if u is None else float(u), None if m is None else float(m))
                  for (b, c, d), (u, m) in out.items())


@settings(max_examples=12, deadline=None)
@given(tables_data())
def test_daily_sales_rules(spark, data):
    tickets, lines, moves, denied, products = data
    cache = {
        "tickets": spark.createDataFrame([(*k, v, LOADED) for k, v in tickets.items()], SOURCE_SCHEMAS["tickets"]),
        "ticket_lines": spark.createDataFrame([(*k, c, q) for k, c, q in lines], SOURCE_SCHEMAS["ticket_lines"]),
        "movements": spark.createDataFrame(moves, SOURCE_SCHEMAS["movements"]),
        "denied_sales": spark.createDataFrame([(c, b, s, LOADED, 1) for c, b, s in denied],
                                              SOURCE_SCHEMAS["denied_sales"]),
        "products": spark.createDataFrame([(c, f"NAME {c}") for c in products], SOURCE_SCHEMAS["products"]),
    }
    got = daily_sales(Tables(spark, "", cache)).collect()
    got = sorted((r.branch_id, r.product_code, str(r.sale_date), r.units_sold, r.units_moved) for r in got)
    assert got == expected(tickets, lines, moves, denied, products)
