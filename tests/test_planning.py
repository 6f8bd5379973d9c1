import pytest

from restock.plans import modeling as Mo
from restock.plans import planning as P
from tests.compare import assert_matches_sql

CASES = [
    (P.plan_request_validation, P.PLAN_REQUEST_VALIDATION_SQL),
    (P.sales_upload_ingest, P.SALES_UPLOAD_INGEST_SQL),
    (P.upload_profile, P.UPLOAD_PROFILE_SQL),
    (P.upload_unknown_codes, P.UPLOAD_UNKNOWN_CODES_SQL),
    (P.recent_observations, P.RECENT_OBSERVATIONS_SQL),
    (P.products_in_upload, P.PRODUCTS_IN_UPLOAD_SQL),
    (P.product_search, P.PRODUCT_SEARCH_SQL),
    (Mo.current_models, Mo.CURRENT_MODELS_SQL),
    (Mo.model_registry, Mo.MODEL_REGISTRY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


REPORT_CASES = [
    (P.replenishment_report, P.REPLENISHMENT_REPORT_SQL),
    (P.reorder_totals, P.REORDER_TOTALS_SQL),
    (P.report_summary, P.REPORT_SUMMARY_SQL),
    (P.series_status, P.SERIES_STATUS_SQL),
]


@pytest.mark.parametrize("query,sql", REPORT_CASES, ids=[c[0].__name__ for c in REPORT_CASES])
def test_report_matches_reference_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)
