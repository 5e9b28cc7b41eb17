"""Dashboard text, profile comparison and post-load KPIs against independent statements."""

import math

import duckdb
import pandas as pd

from ledgerline.plans import dashboard as D
from ledgerline.plans import ingest as I
from tests import brute as B
from tests.brute import warehouse_tables
from tests.compare import assert_same_rows, duck

KPI_ORDER = ["gross_margin_pct", "operating_margin_pct", "net_margin_pct", "current_ratio", "revenue_yoy_growth_pct"]


def python_text(kpi, value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return "N/A"
    return f"{value:.2f}" + ("%" if "pct" in kpi else "")


def test_kpi_report_formats_like_python(spark, store_dir):
    kpis = duck(store_dir, D.SNAPSHOT_KPIS_SQL)
    want = {}
    for row in kpis.itertuples(index=False):
        for i, k in enumerate(KPI_ORDER):
            v = getattr(row, k)
            v = None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
            want[(row.ticker, k, str(row.fiscal_date_ending))] = (i + 1, python_text(k, v), v)
    got = D.kpi_report(spark, store_dir).collect()
    assert len(got) == len(want)
    for r in got:
        order, text, value = want[(r["ticker"], r["kpi"], r["period"])]
        assert r["kpi_order"] == order
        if value is not None and abs(value) >= 1e15:
            assert float(r["text"].rstrip("%")) == float(text.rstrip("%")) or \
                abs(float(r["text"].rstrip("%")) - value) <= 1e-9 * abs(value)
        else:
            assert r["text"] == text, (r, text)


PROFILE_DISAGREEMENT_SQL = f"""
WITH s AS ({D.SNAPSHOT_KPIS_SQL}), w AS (SELECT * FROM 'WAREHOUSE'),
j AS (SELECT coalesce(s.ticker, w.ticker) AS ticker, coalesce(s.fiscal_date_ending, w.fiscal_date_ending) AS d,
             s.ticker IS NOT NULL AS in_s, w.ticker IS NOT NULL AS in_w,
             s.gross_margin_pct AS s1, w.gross_margin_pct AS w1, s.operating_margin_pct AS s2, w.operating_margin_pct AS w2,
             s.net_margin_pct AS s3, w.net_margin_pct AS w3, s.current_ratio AS s4, w.current_ratio AS w4,
             s.revenue_yoy_growth_pct AS s5, w.revenue_yoy_growth_pct AS w5
      FROM (SELECT * FROM s WHERE fiscal_date_ending IS NOT NULL) s
      FULL OUTER JOIN (SELECT * FROM w WHERE fiscal_date_ending IS NOT NULL) w
        ON s.ticker = w.ticker AND s.fiscal_date_ending = w.fiscal_date_ending)
SELECT ticker, d AS fiscal_date_ending, in_s AS in_snapshot, in_w AS in_warehouse,
  CASE WHEN in_s AND in_w THEN list_sort(list_filter([
    CASE WHEN NOT ((s1 IS NULL AND w1 IS NULL) OR abs(s1 - w1) <= 1e-9 * greatest(abs(s1), abs(w1), 1)) THEN 'gross_margin_pct' END,
    CASE WHEN NOT ((s2 IS NULL AND w2 IS NULL) OR abs(s2 - w2) <= 1e-9 * greatest(abs(s2), abs(w2), 1)) THEN 'operating_margin_pct' END,
    CASE WHEN NOT ((s3 IS NULL AND w3 IS NULL) OR abs(s3 - w3) <= 1e-9 * greatest(abs(s3), abs(w3), 1)) THEN 'net_margin_pct' END,
    CASE WHEN NOT ((s4 IS NULL AND w4 IS NULL) OR abs(s4 - w4) <= 1e-9 * greatest(abs(s4), abs(w4), 1)) THEN 'current_ratio' END,
    CASE WHEN NOT ((s5 IS NULL AND w5 IS NULL) OR coalesce(abs(s5 - w5) <= 1e-9 * greatest(abs(s5), abs(w5), 1), false))
         THEN 'revenue_yoy_growth_pct' END], lambda x: x IS NOT NULL)) ELSE [] END AS differing
FROM j
"""


def test_profile_disagreement(spark, store_dir, tmp_path):
    warehouse_tables(store_dir)[1].to_parquet(tmp_path / "w.parquet")
    want = duck(store_dir, PROFILE_DISAGREEMENT_SQL.replace("WAREHOUSE", str(tmp_path / "w.parquet")))
    want = want[(~(want["in_snapshot"] & want["in_warehouse"])) | (want["differing"].map(len) > 0)]
    assert_same_rows(D.profile_disagreement(spark, store_dir), want.reset_index(drop=True),
                     key=["ticker", "fiscal_date_ending"])


def test_kpis_after_ingest(spark, store_dir, tmp_path):
    new = B.new_facts(store_dir)
    companies = B.table(store_dir, "companies")
    ids = {c["ticker"]: c["id"] for c in companies}
    for cid, t, name in B.new_companies(store_dir):
        ids[t] = cid
        companies.append({"id": cid, "ticker": t, "name": name, "last_synced_at": None})
    facts = B.table(store_dir, "financial_statements")
    for (t, st, d, m), (v, _) in new.items():
        facts.append({"id": None, "company_id": ids[t], "statement_type": st, "fiscal_date_ending": d,
                      "metric_name": m, "metric_value": v})
    con = duckdb.connect()
    con.register("financial_statements", pd.DataFrame(facts))
    con.register("companies", pd.DataFrame(companies))
    touched = {k[0] for k in new}
    want = con.execute(D.SNAPSHOT_KPIS_SQL).to_arrow_table().to_pandas(date_as_object=True)
    want = want[want["ticker"].isin(touched)].reset_index(drop=True)
    assert_same_rows(I.kpis_after_ingest(spark, store_dir, str(tmp_path)), want,
                     key=["ticker", "company_name", "fiscal_date_ending"])


def test_unloaded_periods(spark, store_dir):
    stored = {(k[0], k[1], k[2]) for k in B.stored_keys(store_dir)}
    offered = {}
    for r in B.loadable_responses(store_dir):
        obj = B.decode(r["body"])
        dated = sorted(((B.date_of(rep.get("fiscalDateEnding")), pos) for pos, rep in enumerate(obj["annualReports"])
                        if isinstance(rep, dict) and B.date_of(rep.get("fiscalDateEnding")) is not None),
                       key=lambda x: (-x[0].toordinal(), x[1]))
        for rank, (d, _) in enumerate(dated):
            key = (r["ticker"], r["function"], d)
            latest, payloads = offered.get(key, (False, set()))
            offered[key] = (latest or rank < 3, payloads | {r["payload_id"]})
    rows = [(*k, latest, len(p)) for k, (latest, p) in offered.items() if k not in stored]
    got = I.unloaded_periods(spark, store_dir)
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns),
                     key=["ticker", "statement_type", "fiscal_date_ending"])


def test_scan_company_overviews(spark, store_dir):
    rows = []
    for r in B.distinct(B.table(store_dir, "payloads")):
        if r["function"] != "OVERVIEW":
            continue
        obj = B.decode(r["body"])
        has = obj is not None and "Name" in obj
        rows.append((r["payload_id"], r["ticker"], obj is not None, has, obj["Name"] if has else r["ticker"],
                     B.text_of(obj.get("Sector")) if obj is not None else None))
    got = I.scan_company_overviews(spark, store_dir)
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns), key=["payload_id"])
