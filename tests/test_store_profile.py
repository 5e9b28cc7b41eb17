import pytest

from ledgerline.plans import store_profile as p
from tests.compare import assert_same_rows, duck

CASES = [
    (p.period_statement_presence, p.PERIOD_STATEMENT_PRESENCE_SQL, ["company_id", "fiscal_date_ending"]),
    (p.fiscal_calendar_profile, p.FISCAL_CALENDAR_PROFILE_SQL, ["company_id"]),
    (p.period_gaps, p.PERIOD_GAPS_SQL, ["company_id", "fiscal_date_ending"]),
    (p.company_coverage, p.COMPANY_COVERAGE_SQL, ["id"]),
    (p.missing_kpi_inputs, p.MISSING_KPI_INPUTS_SQL, ["company_id", "fiscal_date_ending"]),
    (p.netincome_mismatch, p.NETINCOME_MISMATCH_SQL, ["company_id", "fiscal_date_ending"]),
    (p.store_integrity, p.STORE_INTEGRITY_SQL, ["check_name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, store_dir, job, sql, key):
    assert_same_rows(job(spark, store_dir), duck(store_dir, sql), key=key)
