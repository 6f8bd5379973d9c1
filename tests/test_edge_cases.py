"""Edge cases of the sales rules, uploads, stock and model selection, on rows built here."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from restock.operators import models as M
from restock.operators import uploads as U
from restock.operators.sales import daily_sales
from restock.operators.stock import current_stock, stock_lookup
from restock.plans.planning import search_products
from restock.schemas import SOURCE_SCHEMAS
from restock.sources.tables import Tables

D = Decimal


def tables(spark, **rows):
    cache = {name: spark.createDataFrame(data, SOURCE_SCHEMAS[name]) for name, data in rows.items()}
    for name in ("denied_sales", "tickets", "ticket_lines", "movements", "products"):
        cache.setdefault(name, spark.createDataFrame([], SOURCE_SCHEMAS[name]))
    return Tables(spark, "", cache)


LOADED = datetime(2023, 1, 1)


def ticket(doc, branch, station, folio, sold_at):
    return (doc, branch, station, folio, sold_at, LOADED)


def line(doc, branch, station, folio, code, qty):
    return (doc, branch, station, folio, code, None if qty is None else D(qty))


def move(branch, station, folio, code, move_type, qty):
    return (branch, station, folio, code, move_type, None if qty is None else D(qty))


PRODUCTS = [("P", "PRODUCT P"), ("Q", "PRODUCT Q")]


def sales(spark, count_once=False, **rows):
    t = tables(spark, products=PRODUCTS, **rows)
    out = daily_sales(t, "2022-01-01", "2023-12-31", range(1, 40), count_once).collect()
    return sorted((r.branch_id, r.product_code, str(r.sale_date), r.units_sold, r.units_moved) for r in out)


def test_square_rule_and_count_once(spark):
    rows = dict(tickets=[ticket(1, 2, 1, 10, "2023-05-01 10:00:00")],
                ticket_lines=[line(1, 2, 1, 10, "P", "10")],
                movements=[move(2, 1, 10, "P", 1, "10"), move(2, 1, 10, "P", 1, "10")])
    assert sales(spark, **rows) == [(2, "P", "2023-05-01", 40.0, 20.0)]
    assert sales(spark, count_once=True, **rows) == [(2, "P", "2023-05-01", 10.0, 20.0)]


def test_lines_summed_per_ticket_before_movements(spark):
    rows = dict(tickets=[ticket(1, 2, 1, 10, "2023-05-01 10:00:00")],
                ticket_lines=[line(1, 2, 1, 10, "P", "3"), line(1, 2, 1, 10, "P", "4")],
                movements=[move(2, 1, 10, "P", 1, "7")])
    assert sales(spark, **rows) == [(2, "P", "2023-05-01", 7.0, 7.0)]


def test_untyped_or_missing_movements_drop_the_line(spark):
    rows = dict(tickets=[ticket(1, 2, 1, 10, "2023-05-01 10:00:00"), ticket(1, 2, 1, 11, "2023-05-01 11:00:00")],
                ticket_lines=[line(1, 2, 1, 10, "P", "3"), line(1, 2, 1, 11, "P", "4")],
                movements=[move(2, 1, 10, "P", None, "3")])
    assert sales(spark, **rows) == []


def test_null_moved_quantity_stays_null(spark):
    rows = dict(tickets=[ticket(1, 2, 1, 10, "2023-05-01 10:00:00")],
                ticket_lines=[line(1, 2, 1, 10, "P", "5")],
                movements=[move(2, 1, 10, "P", 1, None)])
    assert sales(spark, **rows) == [(2, "P", "2023-05-01", 5.0, None)]


def test_documents_sharing_a_folio_share_movements(spark):
    rows = dict(tickets=[ticket(1, 2, 1, 10, "2023-05-01 10:00:00"), ticket(2, 2, 1, 10, "2023-05-01 12:00:00")],
                ticket_lines=[line(1, 2, 1, 10, "P", "2"), line(2, 2, 1, 10, "P", "3")],
                movements=[move(2, 1, 10, "P", 1, "5")])
    assert sales(spark, **rows) == [(2, "P", "2023-05-01", 5.0, 10.0)]


def test_refusal_removes_the_product_at_that_till_only(spark):
    rows = dict(tickets=[ticket(1, 2, 1, 10, "2023-05-01 10:00:00"), ticket(1, 2, 2, 10, "2023-05-01 10:00:00")],
                ticket_lines=[line(1, 2, 1, 10, "P", "1"), line(1, 2, 2, 10, "P", "2")],
                movements=[move(2, 1, 10, "P", 1, "1"), move(2, 2, 10, "P", 1, "2")],
                denied_sales=[("P", 2, 1, LOADED, 1), ("P", 2, 1, LOADED, 1)])
    assert sales(spark, **rows) == [(2, "P", "2023-05-01", 2.0, 2.0)]


def test_window_edges_and_bad_times(spark):
    times = ["2023-12-31 23:59:59", "2024-01-01 00:00:00", "2022-02-30 10:00:00", "31/12/2023 10:00",
             None, "", "0000-00-00 00:00:00", "2022-01-01 00:00:00"]
    rows = dict(tickets=[ticket(1, 2, 1, i, s) for i, s in enumerate(times)],
                ticket_lines=[line(1, 2, 1, i, "P", "1") for i in range(len(times))],
                movements=[move(2, 1, i, "P", 1, "1") for i in range(len(times))])
    assert sales(spark, **rows) == [(2, "P", "2022-01-01", 1.0, 1.0), (2, "P", "2023-12-31", 1.0, 1.0)]


def test_codes_are_exact_text(spark):
    products = [("007", "A"), ("7", "B"), ("a1", "C"), ("A1", "D")]
    t = tables(spark, products=products,
               tickets=[ticket(1, 2, 1, 1, "2023-01-01 10:00:00")],
               ticket_lines=[line(1, 2, 1, 1, c, "1") for c, _ in products] + [line(1, 2, 1, 1, "7 ", "1")],
               movements=[move(2, 1, 1, c, 1, "1") for c, _ in products] + [move(2, 1, 1, "7 ", 1, "1")])
    got = sorted(r.product_code for r in daily_sales(t).collect())
    assert got == ["007", "7", "A1", "a1"]


def test_recent_rows_follow_file_order_and_first_name(spark):
    rows = [(1, i, "P", "NAME 1" if i == 1 else "NAME 2", float(i), f"2023-01-{31 - i:02d}", 2, None)
            for i in range(1, 31)]
    up = spark.createDataFrame(rows, SOURCE_SCHEMAS["sales_uploads"])
    recent = U.recent_rows(up, 24).collect()
    assert sorted(r.row_seq for r in recent) == list(range(7, 31))
    first = U.products_in_upload(up).collect()[0]
    assert first.first_name == "NAME 1" and first.rows == 30


def test_upload_date_order(spark):
    def profile(dates):
        rows = [(1, i + 1, "P", None, 1.0, d, None, None) for i, d in enumerate(dates)]
        return U.upload_profile(spark.createDataFrame(rows, SOURCE_SCHEMAS["sales_uploads"])).first()
    assert profile(["2023-01-01", "2023-01-01", "bad", "2023-01-02"]).date_ordered is True
    assert profile(["2023-01-01", "2023-01-02", "2023-01-01"]).date_ordered is False
    p = profile(["2023-13-01", None, "", "01/02/2023"])
    assert p.date_ordered is True and p.bad_dates == 4 and p.first_date is None


def test_request_dates(spark):
    rows = [(1, 22, "2024-01-01", LOADED), (2, 22, "2024-1-5", LOADED), (3, 22, " ", datetime(2023, 6, 1, 9)),
            (4, 22, None, datetime(2023, 6, 2)), (5, 22, "05/01/2024", LOADED), (6, 22, "2024-02-30", LOADED)]
    out = {r.upload_id: r for r in U.validate_requests(
        spark.createDataFrame(rows, SOURCE_SCHEMAS["plan_requests"])).collect()}
    assert out[1].period_end == date(2024, 2, 15) and out[1].verdict == "ok"
    assert out[2].period_start == date(2024, 1, 5)
    assert out[3].verdict == "defaulted" and out[3].period_start == date(2023, 6, 1)
    assert out[4].verdict == "defaulted"
    assert out[5].verdict == "invalid" and out[5].period_start is None and out[6].verdict == "invalid"


def test_search_ignores_case_not_accents(spark):
    products = spark.createDataFrame([("A1", "ALGODÓN 2%"), ("B", None)], SOURCE_SCHEMAS["products"])
    def hits(text):
        return sorted(r.product_code for r in search_products(products, text).collect())
    assert hits("algodón") == ["A1"] and hits("%") == ["A1"] and hits("") == ["A1", "B"]
    assert hits("algodon") == [] and hits("A1") == []


def test_stock_rules(spark):
    stock = spark.createDataFrame(
        [(1, "a", D("30"), LOADED), (1, "b", D("8"), LOADED), (1, "b", D("3"), LOADED), (1, "c", D("-5"), LOADED),
         (1, "e", None, LOADED)], SOURCE_SCHEMAS["stock_levels"])
    keys = spark.createDataFrame([(1, k) for k in "abcde"], "branch_id bigint, product_code string")
    got = {r.product_code: r.on_hand for r in stock_lookup(keys, stock).collect()}
    assert got == {"a": 30.0, "b": 3.0, "c": -5.0, "d": 0.0, "e": None}
    flags = {r.product_code: r.conflicting for r in current_stock(stock).collect()}
    assert flags["b"] is True and flags["a"] is False


def test_failed_refit_keeps_older_model(spark):
    store = spark.createDataFrame(
        [(1, "P", 1, LOADED, "ok", None, 0, 0, 0, 3.0, [], [], 1.0, 1.0, 5, date(2023, 1, 1), [3.0], []),
         (1, "P", 2, LOADED, "fit_failed", "boom", None, None, None, None, None, None, None, None, 6,
          date(2023, 2, 1), None, None)], SOURCE_SCHEMAS["model_store"])
    cur = M.current_models(store).collect()
    assert [(r.run_id, r.mean) for r in cur] == [(1, 3.0)]
    reg = M.model_registry(store).first()
    assert (reg.latest_run_id, reg.latest_status, reg.current_run_id, reg.stale) == (2, "fit_failed", 1, True)
    fc = M.arima_forecast(M.current_models(store)).agg(F.sum("forecast"), F.count("*")).first()
    assert tuple(fc) == (135.0, 45)


def test_calendar_series_fills_days(spark):
    from restock.operators.series import calendar_series
    s = spark.createDataFrame([(1, "P", 2, date(2023, 1, 1), date(2023, 1, 4), [date(2023, 1, 1), date(2023, 1, 4)],
                                [1.0, 2.0])],
                              "branch_id bigint, product_code string, n_obs int, first_date date, last_date date, "
                              "sale_dates array<date>, units array<double>")
    r = calendar_series(s).first()
    assert r.units == [1.0, 0.0, 0.0, 2.0] and r.n_obs == 4 and len(r.sale_dates) == 4


def test_times_and_dates_are_matched_to_their_end(spark):
    from restock.functions.dates import parse_form_date, parse_iso_date, parse_sale_time

    rows = spark.createDataFrame([("2023-01-05 10:00:60", "2023-01-05\n", "2023-1-5\n"), ("2023-01-05 10:00:59\n", "2023-01-05", "2023-1-5")],
                                 "t string, d string, f string")
    got = rows.select(parse_sale_time(rows.t).isNull(), parse_iso_date(rows.d).isNull(), parse_form_date(rows.f).isNull()).collect()
    assert [tuple(r) for r in got] == [(True, True, True), (True, False, False)]
