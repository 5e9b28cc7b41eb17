"""Row-by-row Python statements of the loading rules, used to check the Spark jobs.

Bodies are decoded with the json module; a repeated key keeps its last value
as a Python dict does.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd
import pyarrow.parquet as pq

STATEMENTS = ("INCOME_STATEMENT", "BALANCE_SHEET", "CASH_FLOW")
MARK = "API call frequency"
WS = "[ \t\n\x0b\f\r]*"
INT_RE = re.compile(f"{WS}[+-]?[0-9]+{WS}")
DATE_RE = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}")


def table(store_dir, name):
    return pq.read_table(os.path.join(store_dir, f"{name}.parquet")).to_pylist()


def decode(body):
    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def whole(v):
    if not isinstance(v, str) or not INT_RE.fullmatch(v):
        return None
    n = int(v)
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def date_of(v):
    if not isinstance(v, str) or not DATE_RE.fullmatch(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["payload_id"], r)
    return list(seen.values())


def effective(rows):
    best = {}
    for r in distinct(rows):
        k = (r["run_id"], r["ticker"], r["function"])
        if k not in best or (r["attempt"], -r["payload_id"]) > (best[k]["attempt"], -best[k]["payload_id"]):
            best[k] = r
    return list(best.values())


def text_of(v):
    return v if isinstance(v, str) or v is None else json.dumps(v)


def classify(r):
    obj = decode(r["body"])
    loadable = obj is not None and isinstance(obj.get("annualReports"), list)
    if loadable:
        reason = None
    elif obj is not None and obj.get("Information") is not None:
        reason = text_of(obj["Information"])
    elif obj is not None and obj.get("Error Message") is not None:
        reason = text_of(obj["Error Message"])
    else:
        reason = "No data"
    if loadable:
        outcome = "loaded" if obj["annualReports"] else "empty"
    elif reason and MARK in reason:
        outcome = "throttled"
    elif obj is not None and obj.get("Information") is not None:
        outcome = "notice"
    elif obj is not None and obj.get("Error Message") is not None:
        outcome = "error"
    else:
        outcome = "no_data"
    return obj, loadable, reason, outcome


def statement_responses(store_dir):
    return [r for r in effective(table(store_dir, "payloads")) if r["function"] in STATEMENTS]


def kept_reports(obj, n=3):
    dated = [(date_of(rep.get("fiscalDateEnding")), pos, rep)
             for pos, rep in enumerate(obj["annualReports"]) if isinstance(rep, dict)]
    dated = [d for d in dated if d[0] is not None]
    dated.sort(key=lambda d: (-d[0].toordinal(), d[1]))
    return dated[:n]


def staged(r, n=3):
    """Facts of one effective loadable response: {(date, metric): (value, report_pos)}."""
    obj = decode(r["body"])
    out = {}
    for d, pos, rep in kept_reports(obj, n):
        for k, v in rep.items():
            if k == "fiscalDateEnding":
                continue
            val = whole(v)
            if val is not None and (d, k) not in out:
                out[(d, k)] = (val, pos)
    return out


def loadable_responses(store_dir):
    return [r for r in statement_responses(store_dir) if classify(r)[1]]


def stored_keys(store_dir):
    tick = {c["id"]: c["ticker"] for c in table(store_dir, "companies")}
    return {(tick[f["company_id"]], f["statement_type"], f["fiscal_date_ending"], f["metric_name"]): f["metric_value"]
            for f in table(store_dir, "financial_statements") if f["company_id"] in tick}


def new_facts(store_dir):
    stored = stored_keys(store_dir)
    taken = {}
    for r in sorted(loadable_responses(store_dir), key=lambda r: (r["requested_at"], r["payload_id"])):
        for (d, k), (val, pos) in staged(r).items():
            key = (r["ticker"], r["function"], d, k)
            if key not in stored and key not in taken:
                taken[key] = (val, r["payload_id"])
    return taken


def new_companies(store_dir):
    companies = table(store_dir, "companies")
    known = {c["ticker"] for c in companies}
    payloads = distinct(table(store_dir, "payloads"))
    first = {}
    for r in payloads:
        if r["ticker"] not in known:
            first[r["ticker"]] = min(first.get(r["ticker"], r["requested_at"]), r["requested_at"])
    overviews = sorted((r for r in effective(payloads) if r["function"] == "OVERVIEW"),
                       key=lambda r: (r["requested_at"], r["payload_id"]))
    name = {}
    for r in overviews:
        if r["ticker"] in name:
            continue
        obj = decode(r["body"])
        name[r["ticker"]] = obj["Name"] if obj is not None and "Name" in obj else r["ticker"]
    base = max((c["id"] for c in companies), default=0)
    order = sorted(first, key=lambda t: (first[t], t))
    return [(base + i + 1, t, name.get(t, t)) for i, t in enumerate(order)]


def expected(store_dir):
    out = {}
    for e in table(store_dir, "expected_metrics"):
        out.setdefault(e["statement_type"], {})[e["metric_name"]] = e
    return out


def own_values(rep):
    out = {}
    for k, v in rep.items():
        if k != "fiscalDateEnding" and whole(v) is not None:
            out[k] = whole(v)
    return out


def reasons_of(own, fields):
    """Why a report with these values fails, given its statement's expected fields."""
    reasons = {f"missing:{m}" for m, e in fields.items() if e["required"] and m not in own}
    rev, gp = own.get("totalRevenue"), own.get("grossProfit")
    if rev is not None and rev < 0:
        reasons.add("negative_revenue")
    if rev is not None and gp is not None and gp > rev:
        reasons.add("gross_above_revenue")
    return sorted(reasons)


def judged(store_dir):
    """[(response, report_pos, date, reasons, staged facts {metric: value}, own values)] for kept reports."""
    exp = expected(store_dir)
    out = []
    for r in loadable_responses(store_dir):
        facts = staged(r)
        for d, pos, rep in kept_reports(decode(r["body"])):
            own = own_values(rep)
            reasons = reasons_of(own, exp.get(r["function"], {}))
            mine = {k: v for (dd, k), (v, p) in facts.items() if dd == d and p == pos}
            out.append((r, pos, d, reasons, mine, own))
    return out


KPI_INPUTS = {"totalRevenue": "total_revenue", "grossProfit": "gross_profit", "operatingIncome": "operating_income",
              "netIncome": "net_income", "totalCurrentAssets": "total_current_assets",
              "totalCurrentLiabilities": "total_current_liabilities"}


def warehouse_tables(store_dir):
    """Wide maxima and KPIs of the warehouse profile, period by period in plain Python."""
    companies = pq.read_table(f"{store_dir}/companies.parquet").to_pylist()
    names = {c["id"]: (c["ticker"], c["name"]) for c in companies}
    facts = pq.read_table(f"{store_dir}/financial_statements.parquet").to_pylist()
    rows = [(f["company_id"], f["fiscal_date_ending"], f["metric_name"], f["metric_value"]) for f in facts]
    periods = {}
    for company, date, metric, value in rows:
        if company in names and metric in KPI_INPUTS:
            periods.setdefault((*names[company], date), []).append((metric, value))
    wide = []
    for key, found in periods.items():
        # Every other input's row counts as a zero for this one.
        best = [max(v if m == name else 0 for m, v in found) for name in KPI_INPUTS]
        if best[0] > 0:
            wide.append((*key, *best))
    wide.sort(key=lambda r: (r[0], r[2] is None, r[2] or dt.date.min, r[1] is None, r[1] or ""))
    kpis = []
    for before, (ticker, name, date, revenue, gross, operating, net, assets, debts) in zip([None, *wide], wide):
        growth = (revenue / before[3] - 1) * 100 if before and before[0] == ticker else None
        kpis.append((ticker, name, date, gross / revenue * 100, operating / revenue * 100, net / revenue * 100,
                     assets / (debts or 1e-9), growth))
    key = ["ticker", "company_name", "fiscal_date_ending"]
    return (pd.DataFrame(wide, columns=[*key, *KPI_INPUTS.values()]),
            pd.DataFrame(kpis, columns=[*key, "gross_margin_pct", "operating_margin_pct", "net_margin_pct", "current_ratio",
                                        "revenue_yoy_growth_pct"]))



def judged_records(store_dir):
    """[(record, date or None, reasons, values)] of the quarantined reports."""
    exp = expected(store_dir)
    out = []
    for r in table(store_dir, "quarantined_records"):
        rep = decode(r["report"])
        d = date_of(rep.get("fiscalDateEnding")) if rep is not None else None
        own = own_values(rep) if d else {}
        out.append((r, d, reasons_of(own, exp.get(r["statement_type"], {})) if d else ["unreadable"], own))
    return out
