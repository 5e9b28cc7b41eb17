"""Jobs that look over many runs: refresh, versions, lags, alerts and the quarantine, against plain Python."""

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import report
from ledgerline.plans import dashboard, history, operations, quality, refresh
from ledgerline.sources.store import Store
from tests import brute as B
from tests.compare import assert_same_rows
from tests.store_builder import payload, write_store

IS, BS, CF = "INCOME_STATEMENT", "BALANCE_SHEET", "CASH_FLOW"


def frame(rows, columns):
    return pd.DataFrame(rows, columns=columns)


def run_starts(store_dir):
    starts = {}
    for r in B.table(store_dir, "payloads"):
        starts[r["run_id"]] = min(starts.get(r["run_id"], r["requested_at"]), r["requested_at"])
    return starts


def test_rolling_refresh(spark, store_dir, tmp_path):
    starts, stored, n = run_starts(store_dir), set(B.stored_keys(store_dir)), 8
    synced_at = {}
    for c in B.table(store_dir, "companies"):
        old = synced_at.get(c["ticker"])
        synced_at[c["ticker"]] = max(filter(None, [old, c["last_synced_at"]]), default=None)
    by_run = {}
    for r in B.statement_responses(store_dir):
        by_run.setdefault(r["run_id"], []).append(r)
    rows = []
    for run in sorted(starts, key=lambda r: (starts[r], r)):
        added, loaded = set(), {}
        for r in by_run.get(run, []):
            synced_at.setdefault(r["ticker"], None)
            if B.classify(r)[1]:
                loaded.setdefault(r["ticker"], set()).add(r["function"])
                added |= {(r["ticker"], r["function"], *k) for k in B.staged(r)} - stored
        stored |= added
        done = [t for t, types in loaded.items() if len(types) == 3]
        synced_at.update(dict.fromkeys(done, starts[run]))
        order = sorted(synced_at, key=lambda t: (synced_at[t] is not None, synced_at[t], t.encode()))
        rows.append((run, starts[run], len(added), len(done), order[:n]))
    got = refresh.rolling_refresh(spark, store_dir, str(tmp_path))
    assert_same_rows(got, frame(rows, got.columns), key=["run_id"])


def test_refresh_goes_on_from_the_named_store(spark, tmp_path):
    def landed(run, tickers):
        body = {"annualReports": [{"fiscalDateEnding": f"202{run}-12-31", "netIncome": "1"}]}
        return [payload(100 * run + i, t, st, body, run=run, minutes=1000 * run + i)
                for i, (t, st) in enumerate((t, st) for t in tickers for st in (IS, BS, CF))]

    companies = [(i, t, t, None) for i, t in enumerate("ABCD", 1)]
    first, second = landed(1, "AB"), landed(2, "CE")
    both = write_store(spark, tmp_path / "both", companies, payloads=first + second)
    want = [tuple(r) for r in refresh.rolling_refresh(spark, both, str(tmp_path / "o"), n=3).orderBy("run_id").collect()]
    assert [r[2:] for r in want] == [(6, 2, ["C", "D", "A"]), (6, 2, ["D", "A", "B"])]

    named = write_store(spark, tmp_path / "named", companies)
    got = []
    for name, rows in (("one", first), ("two", second)):
        source = write_store(spark, tmp_path / name, payloads=rows)
        got += [tuple(r) for r in refresh.rolling_refresh(spark, source, str(tmp_path / "x"), into=named, n=3).collect()]
    assert got == want
    again = refresh.rolling_refresh(spark, source, str(tmp_path / "x"), into=named, n=3).collect()
    assert [(r["new_facts"], r["next_batch"]) for r in again] == [(0, ["D", "A", "B"])]
    assert Store(spark, named).companies().filter("ticker = 'E' AND last_synced_at IS NOT NULL").count() == 1
    assert Store(spark, named).facts().count() == 12


def all_values(store_dir):
    """{fact key: [(requested_at, payload_id, value)]} over all dated reports of effective responses."""
    found = {}
    for r in B.loadable_responses(store_dir):
        for (d, k), (v, _) in B.staged(r, n=10 ** 6).items():
            found.setdefault((r["ticker"], r["function"], d, k), []).append((r["requested_at"], r["payload_id"], v))
    return found


def first_stored(store_dir):
    tick = {c["id"]: c["ticker"] for c in B.table(store_dir, "companies")}
    found = {}
    for f in sorted(B.table(store_dir, "financial_statements"), key=lambda f: f["id"]):
        if f["company_id"] in tick and f["fiscal_date_ending"]:
            found.setdefault((tick[f["company_id"]], f["statement_type"], f["fiscal_date_ending"], f["metric_name"]),
                             f["metric_value"])
    return found


def test_fact_versions(spark, store_dir, tmp_path):
    landed, stored = all_values(store_dir), first_stored(store_dir)
    rows = []
    for key in landed.keys() | stored.keys():
        values = [(None, stored[key])] if key in stored else []
        values += [(at, v) for at, _, v in sorted(landed.get(key, []))]
        opened = [x for i, x in enumerate(values) if i == 0 or values[i - 1][1] != x[1]]
        for i, (at, v) in enumerate(opened):
            rows.append((*key, i + 1, v, at, opened[i + 1][0] if i + 1 < len(opened) else None))
    got = history.fact_versions(spark, store_dir, str(tmp_path))
    assert_same_rows(got, frame(rows, got.columns), key=["ticker", "statement_type", "fiscal_date_ending", "metric_name",
                                                         "version"])


def test_return_to_an_older_value_opens_a_version(spark):
    at = [None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)]
    rows = [("A", IS, dt.date(2023, 12, 31), "x", v, t, i) for i, (v, t) in enumerate(zip([5, 5, 6, 5], at))]
    df = spark.createDataFrame(rows, "ticker string, statement_type string, fiscal_date_ending date, metric_name string, "
                                     "metric_value bigint, requested_at timestamp_ntz, payload_id bigint")
    got = history.versions(df).orderBy("version").collect()
    assert [(r["version"], r["metric_value"], r["valid_from"], r["valid_to"]) for r in got] == [
        (1, 5, None, at[2]), (2, 6, at[2], at[3]), (3, 5, at[3], None)]


def test_renamed_metric_matches(spark, store_dir_with_restatements):
    store_dir, expected = store_dir_with_restatements, B.expected(store_dir_with_restatements)
    known = {(*k, v) for k, found in all_reports(store_dir).items() for v in found}
    tick = {c["id"]: c["ticker"] for c in B.table(store_dir, "companies")}
    known |= {(tick[f["company_id"]], f["statement_type"], f["fiscal_date_ending"], f["metric_name"], f["metric_value"])
              for f in B.table(store_dir, "financial_statements") if f["company_id"] in tick}
    totals, votes = {}, {}
    for r in B.loadable_responses(store_dir):
        fields = expected.get(r["function"], {})
        for d, _, rep in B.kept_reports(B.decode(r["body"]), 10 ** 6):
            for name, value in B.own_values(rep).items():
                if name not in fields:
                    totals[r["function"], name] = totals.get((r["function"], name), 0) + 1
                    for m in fields:
                        if m not in rep and (r["ticker"], r["function"], d, m, value) in known:
                            v = votes.setdefault((r["function"], name), {})
                            v[m] = v.get(m, 0) + 1
    rows = []
    for key, n in totals.items():
        best = min(votes.get(key, {None: 0}).items(), key=lambda x: (-x[1], x[0] or ""))
        rows.append((*key, n, *best))
    got = history.renamed_metric_matches(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["statement_type", "metric_name"])


def test_few_renamed_fields_do_not_shuffle_the_values_of_all_reports(spark, tmp_path, capsys):
    names = [f"metric{i}" for i in range(30)]

    def response(i, renamed):
        report = {"fiscalDateEnding": "2023-12-31", **{("renamed" if renamed and n == "metric7" else n): str(
            hash((j, i // 2)) % 10 ** 12) for j, n in enumerate(names)}}
        return payload(i, f"T{i // 2}", IS, {"annualReports": [report]}, run=i)

    root = write_store(spark, tmp_path, payloads=[response(i, i == 1) for i in range(400)],
                       expected=[(n, IS, True, "amount") for n in names])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        got = history.renamed_metric_matches(spark, root)
        got.explain()
        assert [tuple(r) for r in got.collect()] == [(IS, "renamed", 1, "metric7", 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    merged = [line for line in capsys.readouterr().out.splitlines() if "SortMergeJoin" in line and "fiscal_date_ending" in line]
    assert not merged, merged


def all_reports(store_dir):
    found = {}
    for r in B.loadable_responses(store_dir):
        for d, _, rep in B.kept_reports(B.decode(r["body"]), 10 ** 6):
            for k, v in B.own_values(rep).items():
                found.setdefault((r["ticker"], r["function"], d, k), set()).add(v)
    return found


def test_sync_lag_by_company(spark, store_dir):
    starts = run_starts(store_dir)
    held = {(k[0], k[2]) for k in B.stored_keys(store_dir)}
    first = {}
    for r in sorted(B.loadable_responses(store_dir), key=lambda r: (r["requested_at"], r["payload_id"])):
        for d, _ in B.staged(r):
            if (r["ticker"], d) not in held:
                first.setdefault((r["ticker"], d), r["run_id"])
    rows = [(t, d, run, starts[run], (starts[run].date() - d).days) for (t, d), run in first.items()]
    got = refresh.sync_lag_by_company(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["ticker", "fiscal_date_ending"])


def test_missed_heartbeats(spark, store_dir, tmp_path):
    good_runs = {r["run_id"] for r in B.loadable_responses(store_dir)}
    days = {}
    for run, at in run_starts(store_dir).items():
        days.setdefault(at.date(), []).append(run in good_runs)
    rows, day, open_since, failed = [], min(days), None, 0
    while day <= max(days) + dt.timedelta(1):
        if day > max(days) or any(days.get(day, [])):
            if open_since:
                rows.append((open_since, day - dt.timedelta(1), (day - open_since).days, failed))
            open_since, failed = None, 0
        else:
            open_since, failed = open_since or day, failed + len(days.get(day, []))
        day += dt.timedelta(1)
    got = operations.missed_heartbeats(spark, store_dir, str(tmp_path))
    assert_same_rows(got, frame(rows, got.columns), key=["first_day"])
    operations.missed_heartbeats(spark, store_dir, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/heartbeat_alerts.parquet").count() == len(rows)


def test_failing_statements(spark, store_dir):
    series = {}
    for r in sorted(B.statement_responses(store_dir), key=lambda r: (r["requested_at"], r["payload_id"])):
        series.setdefault((r["ticker"], r["function"]), []).append((r["requested_at"], *B.classify(r)[1:]))
    rows = []
    for key, calls in series.items():
        worked = [i for i, c in enumerate(calls) if c[1]]
        failed = calls[worked[-1] + 1:] if worked else calls
        if failed:
            rows.append((*key, len(failed), failed[0][0], failed[-1][3], failed[-1][2],
                         calls[worked[-1]][0] if worked else None))
    got = operations.failing_statements(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["ticker", "function"])


def test_quarantine_release(spark, store_dir, tmp_path):
    taken, rows = set(B.stored_keys(store_dir)), []
    for r, d, reasons, own in sorted(B.judged_records(store_dir), key=lambda j: (j[0]["quarantined_at"], j[0]["record_id"])):
        keys = set() if reasons else {(r["ticker"], r["statement_type"], d, k) for k in own} - taken
        taken |= keys
        rows.append((r["record_id"], d, not reasons, reasons, len(keys)))
    got = quality.quarantine_release(spark, store_dir, str(tmp_path))
    assert_same_rows(got, frame(rows, got.columns), key=["record_id"])
    again = quality.quarantine_release(spark, store_dir, str(tmp_path))
    assert {r["record_id"] for r in again.collect()} == {r[0] for r in rows if not r[2]}
    assert again.agg(F.sum("new_rows")).first()[0] in (0, None)
    store = Store(spark, f"{tmp_path}/store", base=store_dir)
    assert store.facts().count() == len(B.table(store_dir, "financial_statements")) + sum(r[4] for r in rows)


def quarantine_store(spark, root):
    """A made-up store with a sound report, a cut-off one and one that lacks a required figure."""
    store = write_store(spark, root, companies=[(1, "AAA", "A", None)], expected=[("totalRevenue", IS, True, "amount")])
    day = dt.datetime(2020, 1, 1)
    sound = '{"fiscalDateEnding": "2019-12-31", "totalRevenue": "5", "netIncome": 7, "ebit": "1", "ebit": "2"}'
    rows = [(1, "NEW", IS, day, sound, None, None, None), (2, "AAA", IS, day, '{"fiscalDateEnding": "2019', None, None, None),
            (3, "AAA", IS, day, '{"fiscalDateEnding": "2019-12-31", "ebit": "3"}', None, None, None)]
    spark.createDataFrame(rows, schemas.QUARANTINED).write.parquet(f"{store}/quarantined_records.parquet")
    return store


def test_release_stopped_between_its_writes_can_be_repeated(spark, tmp_path, monkeypatch):
    root, out = quarantine_store(spark, tmp_path / "s"), str(tmp_path / "o")
    append = quality.S.append_rows

    def stop(*args):
        raise OSError("stopped")

    monkeypatch.setattr(quality.S, "append_rows", stop)
    with pytest.raises(OSError):
        quality.quarantine_release(spark, root, out)
    monkeypatch.setattr(quality.S, "append_rows", append)
    store = Store(spark, f"{out}/store", base=root)
    assert (store.facts().count(), store.quarantined().count()) == (2, 3)
    again = {r["record_id"]: (r["released"], r["new_rows"]) for r in quality.quarantine_release(spark, root, out).collect()}
    assert again == {1: (True, 0), 2: (False, 0), 3: (False, 0)}
    facts = sorted((r["metric_name"], r["metric_value"]) for r in store.facts().collect())
    assert facts == [("ebit", 2), ("totalRevenue", 5)]
    assert [r["record_id"] for r in store.quarantined().orderBy("record_id").collect()] == [2, 3]
    assert store.companies().filter("ticker = 'NEW'").count() == 1


def test_quarantine_review(spark, store_dir):
    cases = {}
    for j in sorted(B.judged_records(store_dir), key=lambda j: (j[0]["quarantined_at"], j[0]["record_id"])):
        cases.setdefault((j[0]["ticker"], j[0]["statement_type"], j[1]), []).append(j)
    stored = {k[:3] for k in B.stored_keys(store_dir)}
    clean = {(j[0]["ticker"], j[0]["function"], j[2]) for j in B.judged(store_dir) if not j[3]}
    rows = []
    for key, found in cases.items():
        last, _, reasons, _ = found[-1]
        if reasons:
            rows.append((*key, last["record_id"], reasons, last["report"], len(found), found[0][0]["quarantined_at"],
                         key[2] is not None and key in stored, key in clean))
    got = quality.quarantine_review(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["record_id"])


def test_clean_report_after_a_bad_one_of_its_date_loads(spark, tmp_path):
    body = ('{"annualReports": [{"fiscalDateEnding": "2024-12-31", "totalRevenue": "-1",  "ebit": "4"},'
            ' {"fiscalDateEnding": "2024-12-31", "totalRevenue": "9", "ebit": "5"}]}')
    root = write_store(spark, tmp_path / "s", payloads=[payload(1, "AAA", IS, body)],
                       expected=[("totalRevenue", IS, True, "amount")])
    got = {r["report_pos"]: (r["reasons"], r["new_rows"]) for r in quality.validated_ingest(spark, root, str(tmp_path)).collect()}
    assert got == {0: (["negative_revenue"], 0), 1: ([], 2)}
    quality.validated_ingest(spark, root, str(tmp_path))
    kept = Store(spark, f"{tmp_path}/store").quarantined().collect()
    assert [(r["record_id"], r["report"]) for r in kept] == [
        (1, '{"fiscalDateEnding": "2024-12-31", "totalRevenue": "-1",  "ebit": "4"}')]


def test_json_numbers_are_judged_as_what_they_are(spark, tmp_path):
    body = '{"annualReports": [{"fiscalDateEnding": 2024}, {"fiscalDateEnding": "2023-12-31", "totalRevenue": 5}]}'
    root = write_store(spark, tmp_path, payloads=[payload(1, "AAA", IS, body)], expected=[("totalRevenue", IS, True, "amount")])
    from ledgerline.plans import ingest
    assert [r["date_text"] for r in ingest.explode_reports(spark, root).orderBy("report_pos").collect()] == ["2024", "2023-12-31"]
    assert [(r["reason"], r["date_text"]) for r in ingest.report_rejects(spark, root).collect()] == [("invalid_date", "2024")]
    assert [(r["metric_name"], r["kind"]) for r in quality.validate_schema(spark, root).collect()] == [
        ("totalRevenue", "non_numeric")]


def test_kpi_matrix_wide(spark, store_dir):
    texts = {}
    for r in sorted((r.asDict() for r in dashboard.kpi_report(spark, store_dir).collect()), key=lambda r: r["period"]):
        texts.setdefault((r["ticker"], r["kpi"], r["kpi_order"]), []).append((r["period"], r["text"]))
    order = {t: i for i, t in enumerate(sorted({k[0] for k in texts}, key=str.encode), 1)}
    rows = [(t, kpi, order[t], pos, [p for p, _ in cells], [x for _, x in cells]) for (t, kpi, pos), cells in texts.items()]
    got = dashboard.kpi_matrix_wide(spark, store_dir)
    assert_same_rows(got, frame(rows, got.columns), key=["ticker", "kpi"])
    ticker = min(order)
    one = report.matrix_of_company(got, ticker)
    assert one.columns == ["kpi", *[p for p, _ in texts[ticker, "current_ratio", 4]]]
    assert [tuple(r) for r in one.collect()] == [(k[1], *[x for _, x in texts[k]]) for k in sorted(texts, key=lambda k: k[2])
                                                 if k[0] == ticker]
