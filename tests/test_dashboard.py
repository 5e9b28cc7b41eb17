import datetime as dt

import pytest

from ledgerline.plans import dashboard as d
from tests.brute import warehouse_tables
from tests.compare import assert_same_rows, duck
from tests.store_builder import wide_facts, write_store

KEY3 = ["ticker", "company_name", "fiscal_date_ending"]

CASES = [
    (d.kpis_snapshot, d.SNAPSHOT_KPIS_SQL, KEY3),
    (d.wide_metrics_mean, d.WIDE_METRICS_MEAN_SQL, KEY3),
    (d.metric_means_long, d.METRIC_MEANS_LONG_SQL, KEY3 + ["metric_name"]),
    (d.kpi_chart_series, d.KPI_CHART_SERIES_SQL, ["ticker", "fiscal_date_ending", "series"]),
    (d.company_labels, d.COMPANY_LABELS_SQL, ["ticker"]),
    (d.company_wide_view, d.COMPANY_WIDE_VIEW_SQL, ["ticker", "fiscal_date_ending"]),
    (d.sanity_checks, d.SANITY_CHECKS_SQL, KEY3),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, store_dir, job, sql, key):
    assert_same_rows(job(spark, store_dir), duck(store_dir, sql), key=key)


def test_warehouse_profile(spark, store_dir):
    wide, kpis = warehouse_tables(store_dir)
    assert_same_rows(d.wide_metrics_max(spark, store_dir), wide)
    assert_same_rows(d.kpis_warehouse(spark, store_dir), kpis)


def test_warehouse_profile_by_hand(spark, tmp_path):
    day, later = dt.date(2022, 12, 31), dt.date(2023, 12, 31)
    facts = wide_facts(1, day, {("INCOME_STATEMENT", "totalRevenue"): 200, ("INCOME_STATEMENT", "netIncome"): -50,
                                ("CASH_FLOW", "netIncome"): 20, ("BALANCE_SHEET", "totalCurrentAssets"): 30})
    facts += wide_facts(1, later, {("INCOME_STATEMENT", "totalRevenue"): 300, ("INCOME_STATEMENT", "netIncome"): -9}, 10)
    facts += wide_facts(1, dt.date(2021, 12, 31), {("INCOME_STATEMENT", "netIncome"): 7}, 20)
    root = write_store(spark, tmp_path, companies=[(1, "AAA", "Alpha", None)], facts=facts)
    got = [tuple(r)[2:] for r in d.kpis_warehouse(spark, root).orderBy("fiscal_date_ending").collect()]
    assert [r[0] for r in got] == [day, later]
    assert got[0][3] == pytest.approx(10) and got[0][4] == pytest.approx(30e9) and got[0][5] is None
    assert got[1][3] == 0 and got[1][5] == pytest.approx(50)


def test_sanity_checks_where_rules_fire(spark, data_root):
    sf = data_root + "/sf0.1"
    want = duck(sf, d.SANITY_CHECKS_SQL)
    assert len(want) > 0
    assert_same_rows(d.sanity_checks(spark, sf), want, key=KEY3)
