import json

import pandas as pd

from ledgerline.plans import quality as Qy
from tests import brute as B
from tests.compare import assert_same_rows


def frame(rows, columns):
    return pd.DataFrame(rows, columns=columns)


def test_quarantine_records(spark, store_dir, tmp_path):
    rows = []
    for r, pos, d, reasons, facts, _ in B.judged(store_dir):
        for k, v in facts.items():
            rows.append((r["payload_id"], pos, d, k, v, bool(reasons), reasons))
    got = Qy.quarantine_records(spark, store_dir, str(tmp_path))
    assert_same_rows(got, frame(rows, got.columns), key=["payload_id", "fiscal_date_ending", "metric_name"])
    kept = spark.read.parquet(f"{tmp_path}/quarantined_facts.parquet").count()
    assert kept == sum(1 for row in rows if row[5])


def test_validated_ingest(spark, store_dir, tmp_path):
    stored = B.stored_keys(store_dir)
    judged = B.judged(store_dir)
    taken, per_report = set(), {}
    for r, pos, d, reasons, _, own in sorted(judged, key=lambda j: (j[0]["requested_at"], j[0]["payload_id"], j[1])):
        if reasons:
            continue
        for k in own:
            key = (r["ticker"], r["function"], d, k)
            if key not in stored and key not in taken:
                taken.add(key)
                per_report[(r["payload_id"], pos)] = per_report.get((r["payload_id"], pos), 0) + 1
    rows = [(r["payload_id"], r["ticker"], r["function"], d, pos, bool(reasons), reasons,
             0 if reasons else per_report.get((r["payload_id"], pos), 0)) for r, pos, d, reasons, *_ in judged]
    got = Qy.validated_ingest(spark, store_dir, str(tmp_path))
    assert_same_rows(got, frame(rows, got.columns), key=["payload_id", "report_pos"])
    kept = spark.read.parquet(f"{tmp_path}/store/quarantined_records.parquet").collect()
    assert len(kept) == sum(1 for j in judged if j[3])
    texts = {(r["payload_id"], pos): B.decode(r["body"])["annualReports"][pos] for r, pos, *_ in judged}
    assert all(json.loads(k["report"]) == texts[k["payload_id"], k["report_pos"]] for k in kept)


def test_validate_schema(spark, store_dir_with_restatements):
    store_dir = store_dir_with_restatements
    exp = B.expected(store_dir)
    rows = []
    for r in B.loadable_responses(store_dir):
        fields = exp.get(r["function"], {})
        for d, pos, rep in B.kept_reports(B.decode(r["body"])):
            for m, e in fields.items():
                if m not in rep:
                    rows.append((r["payload_id"], pos, r["ticker"], r["function"], m, "missing"))
                elif (e["value_kind"] in ("amount", "count") and rep[m] is not None and rep[m] != "None"
                      and B.whole(rep[m]) is None):
                    rows.append((r["payload_id"], pos, r["ticker"], r["function"], m, "non_numeric"))
            for k in rep:
                if k != "fiscalDateEnding" and k not in fields:
                    rows.append((r["payload_id"], pos, r["ticker"], r["function"], k, "unexpected"))
    got = Qy.validate_schema(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["payload_id", "report_pos", "metric_name"])


def test_metric_name_drift(spark, store_dir_with_restatements):
    store_dir = store_dir_with_restatements
    exp = B.expected(store_dir)
    agg = {}
    for r in B.loadable_responses(store_dir):
        for rep in B.decode(r["body"])["annualReports"]:
            for k in rep:
                if k != "fiscalDateEnding" and k not in exp.get(r["function"], {}):
                    a = agg.setdefault((r["function"], k), [0, set(), r["requested_at"]])
                    a[0] += 1
                    a[1].add(r["ticker"])
                    a[2] = min(a[2], r["requested_at"])
    rows = [(st, m, n, len(t), first) for (st, m), (n, t, first) in agg.items()]
    got = Qy.metric_name_drift(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["statement_type", "metric_name"])


def test_bad_data_alerts(spark, store_dir):
    agg = {}
    for r, pos, d, reasons, *_ in B.judged(store_dir):
        for reason in reasons:
            a = agg.setdefault((r["run_id"], reason), [0, set()])
            a[0] += 1
            a[1].add(r["ticker"])
    rows = [(run, reason, n, len(t)) for (run, reason), (n, t) in agg.items()]
    got = Qy.bad_data_alerts(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["run_id", "reason"])
