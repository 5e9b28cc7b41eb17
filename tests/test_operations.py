import math

import pytest

from ledgerline.plans import dashboard as D
from ledgerline.plans import operations as O
from tests.compare import assert_same_rows, duck

CASES = [
    (O.run_summary, O.RUN_SUMMARY_SQL, ["run_id"]),
    (O.retry_effectiveness, O.RETRY_EFFECTIVENESS_SQL, ["function"]),
    (O.payload_outcomes_daily, O.PAYLOAD_OUTCOMES_DAILY_SQL, ["day", "function", "outcome"]),
    (O.api_call_budget, O.API_CALL_BUDGET_SQL, ["day"]),
    (O.late_arrivals, O.LATE_ARRIVALS_SQL, ["payload_id"]),
    (O.request_manifest, O.REQUEST_MANIFEST_SQL, ["ticker", "function"]),
    (O.resolve_watchlist_ids, O.RESOLVE_WATCHLIST_IDS_SQL, ["position"]),
    (O.watchlist_status, O.WATCHLIST_STATUS_SQL, ["ticker"]),
    (O.stalest_companies, O.STALEST_COMPANIES_SQL, ["id"]),
    (O.refresh_cycle_plan, O.REFRESH_CYCLE_PLAN_SQL, ["id"]),
    (O.ensure_store_tables, O.ENSURE_STORE_TABLES_SQL, ["table_name"]),
]

WRITING = [
    (O.dedupe_landed_payloads, O.DEDUPE_LANDED_PAYLOADS_SQL, ["payload_id"]),
    (O.mark_synced, O.MARK_SYNCED_SQL, ["id"]),
    (O.daily_sync_cycle, O.DAILY_SYNC_CYCLE_SQL, ["ticker"]),
    (O.export_long_csv, O.EXPORT_LONG_CSV_SQL, None),
    (O.export_kpis_csv, D.SNAPSHOT_KPIS_SQL, ["ticker", "company_name", "fiscal_date_ending"]),
    (O.kpis_from_csv, D.SNAPSHOT_KPIS_SQL, ["ticker", "company_name", "fiscal_date_ending"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, store_dir, job, sql, key):
    assert_same_rows(job(spark, store_dir), duck(store_dir, sql), key=key)


@pytest.mark.parametrize("job,sql,key", WRITING, ids=[c[0].__name__ for c in WRITING])
def test_writing_jobs_match_reference_sql(spark, store_dir, job, sql, key, tmp_path):
    assert_same_rows(job(spark, store_dir, out_dir=str(tmp_path)), duck(store_dir, sql), key=key)


def test_kpis_from_missing_export_is_empty_and_typed(spark, store_dir, tmp_path):
    got = O.kpis_from_csv(spark, store_dir, export_path=str(tmp_path / "absent"))
    assert got.count() == 0
    assert got.schema == O.kpis_from_long(spark.createDataFrame([], O.schemas.LONG_EXPORT)).schema


def test_approx_monthly_active_tickers_within_five_percent(spark, store_dir):
    exact = duck(store_dir, """
        SELECT date_trunc('month', requested_at)::DATE AS month, count(DISTINCT ticker) AS n FROM payloads
        WHERE function <> 'OVERVIEW' AND json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_type(body, '$.annualReports') = 'ARRAY' AND json_array_length(body, '$.annualReports') > 0
        GROUP BY 1""")
    want = dict(zip(exact["month"], exact["n"]))
    got = {r["month"]: r["active_tickers"] for r in O.approx_monthly_active_tickers(spark, store_dir).collect()}
    assert got.keys() == want.keys()
    for m, n in want.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_approx_kpi_quantiles_rank_bound(spark, store_dir):
    kpis = D.kpis_snapshot(spark, store_dir).toPandas()
    got = O.approx_kpi_quantiles_by_year(spark, store_dir).toPandas()
    for row in got.itertuples():
        col = kpis[kpis["fiscal_date_ending"].map(lambda d: d.year) == row.fiscal_year][row.kpi]
        values = sorted(v for v in col if v is not None and not math.isnan(v))
        assert row.n == len(values)
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(values) + 1e-9
