
import pandas as pd

from ledgerline.plans import ingest as I
from tests import brute as B
from tests.compare import assert_same_rows


def frame(rows, columns):
    return pd.DataFrame(rows, columns=columns)


def test_classify_payloads(spark, store_dir):
    rows = []
    for r in B.statement_responses(store_dir):
        _, loadable, reason, outcome = B.classify(r)
        rows.append((r["run_id"], r["ticker"], r["function"], r["payload_id"], loadable, reason, outcome))
    got = I.classify_payloads(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["run_id", "ticker", "function"])


def test_scan_statement_payloads(spark, store_dir):
    rows = []
    for r in B.distinct(B.table(store_dir, "payloads")):
        if r["function"] not in B.STATEMENTS:
            continue
        obj = B.decode(r["body"])
        ar = obj.get("annualReports") if obj is not None else None
        rows.append((r["payload_id"], r["run_id"], r["ticker"], r["function"], r["attempt"], obj is not None,
                     len(ar) if isinstance(ar, list) else None,
                     B.text_of(obj.get("Information")) if obj else None,
                     B.text_of(obj.get("Error Message")) if obj else None))
    got = I.scan_statement_payloads(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["payload_id"])


def test_resolve_throttled(spark, store_dir):
    groups = {}
    for r in B.distinct(B.table(store_dir, "payloads")):
        groups.setdefault((r["run_id"], r["ticker"], r["function"]), []).append(r)
    rows = []
    for k, rs in groups.items():
        a1 = [r for r in rs if r["attempt"] == 1]
        a2 = [r for r in rs if r["attempt"] == 2]
        obj = B.decode(a1[0]["body"]) if a1 else None
        thr = bool(obj is not None and isinstance(obj.get("Information"), str) and B.MARK in obj["Information"])
        eff = min(a2, key=lambda r: r["payload_id"]) if a2 else min(a1, key=lambda r: r["payload_id"])
        rows.append((*k, thr, eff["payload_id"], thr and not a2, len({r["attempt"] for r in rs})))
    got = I.resolve_throttled(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["run_id", "ticker", "function"])


def test_latest_reports(spark, store_dir):
    rows = []
    for r in B.loadable_responses(store_dir):
        for rank, (d, pos, _) in enumerate(B.kept_reports(B.decode(r["body"])), start=1):
            rows.append((r["payload_id"], r["ticker"], r["function"], pos, d, rank))
    got = I.latest_reports(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["payload_id", "report_pos"])


def test_explode_reports(spark, store_dir):
    rows = []
    for r in B.loadable_responses(store_dir):
        for pos, rep in enumerate(B.decode(r["body"])["annualReports"]):
            rows.append((r["payload_id"], r["ticker"], r["function"], pos,
                         B.text_of(rep.get("fiscalDateEnding")), len(rep)))
    got = I.explode_reports(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["payload_id", "report_pos"])


def test_report_metric_values(spark, store_dir):
    rows = []
    for r in B.loadable_responses(store_dir):
        for pos, rep in enumerate(B.decode(r["body"])["annualReports"]):
            d = B.date_of(rep.get("fiscalDateEnding"))
            if d is None:
                continue
            for k, v in rep.items():
                if k != "fiscalDateEnding" and B.whole(v) is not None:
                    rows.append((r["payload_id"], pos, d, k, B.whole(v)))
    got = I.report_metric_values(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["payload_id", "report_pos", "metric_name"])


def test_report_rejects(spark, store_dir, tmp_path):
    rows = []
    for r in B.statement_responses(store_dir):
        obj, loadable, _, _ = B.classify(r)
        if r["body"] is not None and obj is None:
            rows.append((r["payload_id"], r["ticker"], None, "not_json", None))
        if loadable:
            for pos, rep in enumerate(obj["annualReports"]):
                if "fiscalDateEnding" not in rep:
                    rows.append((r["payload_id"], r["ticker"], pos, "missing_date", None))
                elif rep["fiscalDateEnding"] is None:
                    rows.append((r["payload_id"], r["ticker"], pos, "null_date", None))
                elif B.date_of(rep["fiscalDateEnding"]) is None:
                    rows.append((r["payload_id"], r["ticker"], pos, "invalid_date", rep["fiscalDateEnding"]))
    got = I.report_rejects(spark, store_dir, str(tmp_path))
    assert_same_rows(got, frame(rows, got.columns))


def test_stage_fact_batch(spark, store_dir, tmp_path):
    rows = []
    for r in B.loadable_responses(store_dir):
        for (d, k), (val, pos) in B.staged(r).items():
            rows.append((r["payload_id"], r["ticker"], r["function"], d, k, val, pos))
    got = I.stage_fact_batch(spark, store_dir, str(tmp_path))
    assert_same_rows(got, frame(rows, got.columns), key=["payload_id", "fiscal_date_ending", "metric_name"])


def test_load_new_facts_and_rerun(spark, store_dir, tmp_path):
    rows = [(*k, v, pid) for k, (v, pid) in B.new_facts(store_dir).items()]
    got = I.load_new_facts(spark, store_dir, str(tmp_path))
    assert_same_rows(got, frame(rows, got.columns),
                     key=["ticker", "statement_type", "fiscal_date_ending", "metric_name"])
    # The same folder now holds a store with those facts: a second load adds nothing.
    again = I.load_new_facts(spark, store_dir, str(tmp_path))
    assert again.count() == 0


def test_register_companies(spark, store_dir, tmp_path):
    got = I.register_companies(spark, store_dir, str(tmp_path))
    assert_same_rows(got, frame(B.new_companies(store_dir), got.columns), key=["ticker"])


def test_ingest_run(spark, store_dir, tmp_path):
    new = B.new_facts(store_dir)
    per_payload = {}
    for _, pid in new.values():
        per_payload[pid] = per_payload.get(pid, 0) + 1
    rows = []
    for r in B.statement_responses(store_dir):
        _, loadable, reason, _ = B.classify(r)
        rows.append((r["run_id"], r["ticker"], r["function"], loadable, reason,
                     per_payload.get(r["payload_id"], 0) if loadable else 0))
    got = I.ingest_run(spark, store_dir, str(tmp_path))
    assert_same_rows(got, frame(rows, got.columns), key=["run_id", "ticker", "statement_type"])
    store = I.S.Store(spark, f"{tmp_path}/store", base=store_dir)
    before = spark.read.parquet(f"{store_dir}/financial_statements.parquet").count()
    assert store.facts().count() == before + len(new)
    assert store.facts().select("id").distinct().count() == before + len(new)


def test_restated_values(spark, store_dir_with_restatements):
    store_dir = store_dir_with_restatements
    stored = B.stored_keys(store_dir)
    rows = []
    for r in B.loadable_responses(store_dir):
        for (d, k), (val, _) in B.staged(r).items():
            key = (r["ticker"], r["function"], d, k)
            if key in stored and stored[key] != val:
                rows.append((r["payload_id"], *key, stored[key], val, val - stored[key]))
    got = I.restated_values(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["payload_id", "fiscal_date_ending", "metric_name"])


def test_load_counts(spark, store_dir, tmp_path):
    new = B.new_facts(store_dir)
    per_payload = {}
    for _, pid in new.values():
        per_payload[pid] = per_payload.get(pid, 0) + 1
    cells, tickers = {}, {}
    for r in B.loadable_responses(store_dir):
        k = (r["ticker"], r["function"])
        cells[k] = cells.get(k, 0) + per_payload.get(r["payload_id"], 0)
        tickers[r["ticker"]] = tickers.get(r["ticker"], 0) + per_payload.get(r["payload_id"], 0)
    rows = ([(t, s, 0, n) for (t, s), n in cells.items()] + [(t, None, 1, n) for t, n in tickers.items()]
            + [(None, None, 3, len(new))])
    got = I.load_counts(spark, store_dir, str(tmp_path))
    assert_same_rows(got, frame(rows, got.columns))


def test_restatement_history(spark, store_dir_with_restatements):
    store_dir = store_dir_with_restatements
    stored = B.stored_keys(store_dir)
    seen = {}
    for r in sorted(B.loadable_responses(store_dir), key=lambda r: (r["requested_at"], r["payload_id"])):
        for (d, k), (val, _) in B.staged(r).items():
            seen.setdefault((r["ticker"], r["function"], d, k), []).append((val, r["payload_id"], r["requested_at"]))
    rows = []
    for key, hits in seen.items():
        values = {v for v, _, _ in hits}
        s = stored.get(key)
        if len(values) > 1 or (s is not None and values != {s}):
            rows.append((*key, s, hits[0][0], hits[-1][0], len(values), len({p for _, p, _ in hits}),
                         min(t for _, _, t in hits), max(t for _, _, t in hits)))
    got = I.restatement_history(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns),
                     key=["ticker", "statement_type", "fiscal_date_ending", "metric_name"])
