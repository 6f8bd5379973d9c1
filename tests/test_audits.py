import pytest

from restock.plans import audits as U
from tests.compare import assert_matches_sql

CASES = [
    (U.repeated_row_audit, U.REPEATED_ROW_AUDIT_SQL),
    (U.orphan_lines, U.ORPHAN_LINES_SQL),
    (U.lines_without_movements, U.LINES_WITHOUT_MOVEMENTS_SQL),
    (U.denied_sales_impact, U.DENIED_SALES_IMPACT_SQL),
    (U.movement_multiplicity, U.MOVEMENT_MULTIPLICITY_SQL),
    (U.shared_folios, U.SHARED_FOLIOS_SQL),
    (U.uncatalogued_sales, U.UNCATALOGUED_SALES_SQL),
    (U.ticket_time_validation, U.TICKET_TIME_VALIDATION_SQL),
    (U.arrival_delay_profile, U.ARRIVAL_DELAY_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


def test_rows_are_dealt_out_before_repeats_are_counted(spark, sf0001):
    plan = U.repeated_row_audit(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == len(U.AUDITED_TABLES)
