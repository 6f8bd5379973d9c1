import pytest

from restock.plans import analytics as A
from tests.compare import assert_matches_sql

CASES = [
    (A.branch_daily_totals, A.BRANCH_DAILY_TOTALS_SQL),
    (A.monthly_sales_rollup, A.MONTHLY_SALES_ROLLUP_SQL),
    (A.top_products_per_branch, A.TOP_PRODUCTS_PER_BRANCH_SQL),
    (A.weekday_profile, A.WEEKDAY_PROFILE_SQL),
    (A.active_assortment, A.ACTIVE_ASSORTMENT_SQL),
    (A.days_since_last_sale, A.DAYS_SINCE_LAST_SALE_SQL),
    (A.series_lengths, A.SERIES_LENGTHS_SQL),
    (A.training_row_audit, A.TRAINING_ROW_AUDIT_SQL),
    (A.sales_series_query, A.SALES_SERIES_SQL),
    (A.calendar_daily_series, A.CALENDAR_DAILY_SERIES_SQL),
    (A.cold_start_products, A.COLD_START_PRODUCTS_SQL),
    (A.current_stock, A.CURRENT_STOCK_SQL),
    (A.stock_coverage, A.STOCK_COVERAGE_SQL),
    (A.stock_gaps, A.STOCK_GAPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)
