"""Streaming jobs over landing folders built inside the test."""

import datetime as dt
import time

import pytest

from ledgerline import schemas
from ledgerline.sources import store as S
from ledgerline.streaming import ingest as stream_ingest
from ledgerline.streaming import monitors
from tests.store_builder import payload

IS, BS = "INCOME_STATEMENT", "BALANCE_SHEET"
THROTTLE = {"Information": "Thank you. Our standard API call frequency is 5 calls per minute."}


def report(date, **values):
    return {"fiscalDateEnding": date, **{k: str(v) for k, v in values.items()}}


def land(spark, folder, files):
    """Write each list of payload rows as one landing file, oldest first."""
    for rows in files:
        spark.createDataFrame(rows, schemas.PAYLOADS).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def facts(df):
    return sorted((r["ticker"], r["statement_type"], str(r["fiscal_date_ending"]), r["metric_name"], r["metric_value"])
                  for r in df.collect())


# Made-up responses in arrival order: a restated value arriving later, an exact
# repeat delivery, a throttled call, an HTML body, a new ticker and a value
# already in the store.
FILES = [
    [payload(1, "AAA", IS, {"annualReports": [report("2024-12-31", totalRevenue=100, netIncome=5)]}, minutes=0),
     payload(2, "AAA", BS, THROTTLE, minutes=1)],
    [payload(3, "AAA", IS, {"annualReports": [report("2024-12-31", totalRevenue=999, grossProfit=40)]},
             minutes=2, run=2),
     payload(3, "AAA", IS, {"annualReports": [report("2024-12-31", totalRevenue=999, grossProfit=40)]},
             minutes=2, run=2)],
    [payload(4, "NEW", IS, {"annualReports": [report("2023-06-30", totalRevenue=7)]}, minutes=3, run=2),
     payload(5, "AAA", BS, "<html>502</html>", minutes=4, run=2)],
    [payload(6, "AAA", IS, {"annualReports": [report("2022-12-31", totalRevenue=80)]}, minutes=5, run=3)],
]

EXPECTED = [("AAA", IS, "2024-12-31", "grossProfit", 40), ("AAA", IS, "2024-12-31", "netIncome", 5),
            ("AAA", IS, "2024-12-31", "totalRevenue", 100), ("NEW", IS, "2023-06-30", "totalRevenue", 7)]


def stored_store(spark, root):
    companies = spark.createDataFrame([(1, "AAA", "Acme", None)], schemas.COMPANIES)
    stored = spark.createDataFrame([(1, 1, IS, dt.date(2022, 12, 31), "totalRevenue", 80)], schemas.FACTS)
    return S.ensure_tables(spark, root, companies, stored)


@pytest.mark.parametrize("per_trigger", [1, 4])
def test_stream_load_is_first_arrival_whatever_the_batches(spark, tmp_path, per_trigger):
    landing = str(tmp_path / "landing")
    land(spark, landing, FILES)
    store = stored_store(spark, str(tmp_path / "store"))
    stream_ingest.start_ingest_stream(spark, landing, store, str(tmp_path / "ck"), str(tmp_path),
                                      max_files_per_trigger=per_trigger).awaitTermination()
    assert facts(stream_ingest.appended_facts(store, 1)) == EXPECTED
    assert store.companies().filter("ticker = 'NEW'").count() == 1


def test_unloadable_response_delivered_again_counts_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, [[payload(1, "AAA", IS, THROTTLE)], [payload(1, "AAA", IS, THROTTLE)]])
    stream_ingest.start_ingest_stream(spark, landing, S.ensure_tables(spark, str(tmp_path / "store")), str(tmp_path / "ck"), str(tmp_path),
                                      max_files_per_trigger=1).awaitTermination()
    assert [r["responses"] for r in stream_ingest.unloadable_counts(spark, str(tmp_path)).collect()] == [1]


def test_stream_load_restarts_without_loss_or_duplicates(spark, tmp_path):
    landing, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    store = stored_store(spark, str(tmp_path / "store"))
    land(spark, landing, FILES[:2])
    stream_ingest.start_ingest_stream(spark, landing, store, ck, str(tmp_path),
                                      max_files_per_trigger=1).awaitTermination()
    land(spark, landing, FILES[2:])
    stream_ingest.start_ingest_stream(spark, landing, store, ck, str(tmp_path),
                                      max_files_per_trigger=1).awaitTermination()
    # A third start with nothing new changes nothing.
    stream_ingest.start_ingest_stream(spark, landing, store, ck, str(tmp_path)).awaitTermination()
    assert facts(stream_ingest.appended_facts(store, 1)) == EXPECTED
    reasons = {r["reason"]: r["responses"] for r in
               stream_ingest.unloadable_counts(spark, str(tmp_path)).collect()}
    assert reasons == {THROTTLE["Information"]: 1, "No data": 1}


def hourly(spark, rows_by_file, tmp_path, per_trigger):
    landing = str(tmp_path / f"landing{per_trigger}")
    land(spark, landing, rows_by_file)
    out = str(tmp_path / f"out{per_trigger}")
    monitors.start_outcome_monitor(spark, landing, out, str(tmp_path / f"ck{per_trigger}"),
                                   max_files_per_trigger=per_trigger).awaitTermination()
    return sorted((str(r["window_start"]), r["function"], r["outcome"], r["responses"])
                  for r in spark.read.parquet(out).collect())


def test_outcome_monitor_counts_final_hours_only_once(spark, tmp_path):
    body = {"annualReports": [report("2024-12-31", totalRevenue=1)]}
    files = [
        [payload(1, "AAA", IS, body, minutes=0), payload(2, "AAA", BS, THROTTLE, minutes=5)],
        [payload(2, "AAA", BS, THROTTLE, minutes=5),  # exact repeat
         payload(3, "BBB", IS, {"annualReports": []}, minutes=70)],
        # Lands 25 hours after its request: too late to count.
        [payload(4, "CCC", IS, body, minutes=10, landed_minutes=25 * 60)],
        # Made-up row far later, so every earlier hour is final.
        [payload(5, "DDD", "OVERVIEW", {}, minutes=3 * 24 * 60)],
    ]
    want = [("2024-06-03 09:00:00", BS, "throttled", 1), ("2024-06-03 09:00:00", IS, "loaded", 1),
            ("2024-06-03 10:00:00", IS, "empty", 1)]
    assert hourly(spark, files, tmp_path, 1) == want
    assert hourly(spark, files, tmp_path, 4) == want


def test_throttle_alert_threshold(spark, tmp_path):
    calls = [payload(i, "AAA", IS, THROTTLE if i % 4 else {"annualReports": []}, minutes=i % 50) for i in range(1, 13)]
    calls += [payload(100, "ZZZ", "OVERVIEW", {}, minutes=3 * 24 * 60)]
    landing = str(tmp_path / "landing")
    land(spark, landing, [calls])
    monitors.start_throttle_alerts(spark, landing, str(tmp_path), str(tmp_path / "ck")).awaitTermination()
    rows = spark.read.parquet(str(tmp_path / "alerts")).collect()
    assert [(str(r["window_start"]), r["calls"], r["throttled"]) for r in rows] == [("2024-06-03 09:00:00", 12, 9)]
