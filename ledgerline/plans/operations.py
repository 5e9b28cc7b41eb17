"""Operational jobs: monitors, watchlist, refresh cycle, store setup and exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline import constants as C
from ledgerline import schemas
from ledgerline.operators import kpis as kpi_ops
from ledgerline.operators import monitoring as M
from ledgerline.operators import pivot, refresh, watchlist
from ledgerline.plans.dashboard import snapshot_kpis
from ledgerline.plans.ingest import ingest, open_working_store
from ledgerline.session import checkpoint_root, job_folder
from ledgerline.sources import csv as CSV
from ledgerline.sources import store as S

log = logging.getLogger(__name__)


# --- monitors --------------------------------------------------------------------------

def run_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per fetch run: calls, throttling, requests that loaded, tickers and late rows."""
    return M.run_summary(S.Store(spark, store_dir).payloads())


def retry_effectiveness(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per statement type: how often the single retry after a throttle recovers."""
    return M.retry_effectiveness(S.Store(spark, store_dir).payloads())


def payload_outcomes_daily(spark: SparkSession, store_dir: str) -> DataFrame:
    """Effective statement responses per request day, function and outcome."""
    return M.outcomes_daily(S.Store(spark, store_dir).payloads())


def failing_statements(spark: SparkSession, store_dir: str) -> DataFrame:
    """Company statements that currently fail to load, since when and why."""
    return M.failing_statements(S.Store(spark, store_dir).payloads())


def missed_heartbeats(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stretches of days on which no run succeeded; each raises one alert.

    Alerts are rows of ``heartbeat_alerts`` under ``out_dir``, named by the
    stretch's first day. A stretch that has lasted longer at the next call is
    not announced again.
    """
    stretches = M.missed_heartbeats(S.Store(spark, store_dir).payloads())
    checkpoint_root(spark)
    found = stretches.checkpoint(eager=True)
    path = f"{out_dir or job_folder(spark, 'missed_heartbeats')}/heartbeat_alerts.parquet"
    found.limit(0).write.mode("append").parquet(path)
    sent = spark.read.schema(found.schema).parquet(path).select("first_day")
    alerts = found.join(sent, "first_day", "left_anti").checkpoint(eager=True)
    alerts.write.mode("append").parquet(path)
    log.warning("missed heartbeats: %d new stretches without a successful run", alerts.count())
    return found


def api_call_budget(spark: SparkSession, store_dir: str, quota: int = C.DAILY_CALL_QUOTA) -> DataFrame:
    """Calls spent per day against the key's daily quota."""
    return M.call_budget(S.Store(spark, store_dir).payloads(), quota)


def late_arrivals(spark: SparkSession, store_dir: str, limit_seconds: int = C.LATE_AFTER_SECONDS) -> DataFrame:
    """Responses that landed long after they were requested."""
    return M.late_arrivals(S.Store(spark, store_dir).payloads(), limit_seconds)


def dedupe_landed_payloads(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact the landing area: each distinct response once, with its delivery count."""
    compacted = M.compact_landing(S.Store(spark, store_dir).payloads())
    path = f"{out_dir or job_folder(spark, 'dedupe_landed_payloads')}/payloads.parquet"
    compacted.write.mode("overwrite").parquet(path)
    return spark.read.schema(compacted.schema).parquet(path)


def approx_monthly_active_tickers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Approximate distinct tickers per month with a successfully loaded statement."""
    return M.monthly_active_tickers(S.Store(spark, store_dir).payloads())


# --- watchlist -------------------------------------------------------------------------

def request_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    """The documents a run must fetch for the watchlist."""
    store = S.Store(spark, store_dir)
    return watchlist.request_manifest(store.watchlist(), store.companies())


def resolve_watchlist_ids(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored company id of every watchlist entry (exact ticker match)."""
    store = S.Store(spark, store_dir)
    return watchlist.resolve_ids(store.watchlist(), store.companies())


def watchlist_status(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per watchlist ticker: registered or not, last sync, stored history, fetch count."""
    store = S.Store(spark, store_dir)
    return watchlist.status(store.watchlist(), store.companies(), store.facts(), store.payloads())


# --- refresh cycle ---------------------------------------------------------------------

def stalest_companies(spark: SparkSession, store_dir: str, n: int = C.DEFAULT_BATCH_SIZE) -> DataFrame:
    """The next refresh batch: the n companies synced least recently."""
    return refresh.stalest(S.Store(spark, store_dir).companies(), n)


def refresh_cycle_plan(spark: SparkSession, store_dir: str, n: int = C.DEFAULT_BATCH_SIZE) -> DataFrame:
    """The day of the rolling cycle on which each company is refreshed."""
    return refresh.cycle_plan(S.Store(spark, store_dir).companies(), n)


def mark_synced(spark: SparkSession, store_dir: str, run_id: int | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Stamp companies whose three statements all loaded in a run; written as a new snapshot."""
    store = S.Store(spark, store_dir)
    updated = refresh.mark_synced(store.companies(), store.payloads(), run_id)
    path = f"{out_dir or job_folder(spark, 'mark_synced')}/companies.parquet"
    S.write_companies_snapshot(updated, path)
    return spark.read.schema(schemas.COMPANIES).parquet(path).select("id", "ticker", "name", "last_synced_at")


def daily_sync_cycle(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                     n: int = C.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Load every run, stamp companies whose three statements loaded, pick the next batch.

    Returns the sync state per company and per new statement ticker; the new
    companies snapshot is written beside the loaded store.
    """
    folder = out_dir or job_folder(spark, "daily_sync_cycle")
    source = S.Store(spark, store_dir)
    store = open_working_store(spark, store_dir, f"{folder}/store")
    payloads = source.payloads()
    loaded = ingest(spark, store, payloads, folder)
    state = refresh.sync_cycle(source.companies(), payloads, loaded.responses)
    stamped = store.companies().drop("last_synced_at").join(
        state.select("ticker", "last_synced_at"), "ticker", "left")
    S.write_companies_snapshot(stamped, f"{folder}/companies_synced.parquet")
    snapshot = spark.read.schema(schemas.COMPANIES).parquet(f"{folder}/companies_synced.parquet")
    next_batch = refresh.stalest(snapshot, n)
    next_batch.write.mode("overwrite").parquet(f"{folder}/next_batch.parquet")
    return state


# --- store setup -----------------------------------------------------------------------

def ensure_store_tables(spark: SparkSession, store_dir: str) -> DataFrame:
    """Create the company and fact tables if absent (twice, to show it changes nothing); row counts."""
    S.ensure_tables(spark, store_dir)
    store = S.ensure_tables(spark, store_dir)
    return S.table_row_counts(store)


# --- exports ---------------------------------------------------------------------------

def export_long(long: DataFrame, path: str) -> int:
    """Write the long fact export as CSV and return the exported row count (observed during the write)."""
    seen = Observation("export")
    CSV.write_csv(long.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    rows = int(seen.get["rows"])
    log.info("exported %d rows to %s", rows, path)
    return rows


def export_long_csv(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored facts with company ticker and name as one CSV folder; returns the export read back."""
    store = S.Store(spark, store_dir)
    path = f"{out_dir or job_folder(spark, 'export_long_csv')}/financial_data_csv"
    export_long(pivot.join_companies(store.facts(), store.companies()), path)
    return CSV.read_csv(spark, path, schemas.LONG_EXPORT)


def kpis_from_long(long: DataFrame) -> DataFrame:
    """Snapshot KPIs computed from the long export rather than the store."""
    return kpi_ops.kpis_from_wide(pivot.mean_inputs_from_long(long), guard_growth=True)


def kpis_from_csv(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                  export_path: str | None = None) -> DataFrame:
    """The deployed dashboard's path: export the long CSV, read it with a declared schema, compute KPIs.

    With ``export_path`` an existing export is read instead; a missing one
    gives an empty, fully typed result.
    """
    if export_path is None:
        export_path = f"{out_dir or job_folder(spark, 'kpis_from_csv')}/financial_data_csv"
        store = S.Store(spark, store_dir)
        export_long(pivot.join_companies(store.facts(), store.companies()), export_path)
    return kpis_from_long(CSV.read_csv(spark, export_path, schemas.LONG_EXPORT, missing_ok=True))


def export_kpis_csv(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver the snapshot KPI table as CSV for spreadsheet sync; returns it read back."""
    store = S.Store(spark, store_dir)
    path = f"{out_dir or job_folder(spark, 'export_kpis_csv')}/kpis_csv"
    CSV.write_csv(snapshot_kpis(store.facts(), store.companies()), path)
    return CSV.read_csv(spark, path, schemas.KPIS)


# --- peer distribution -------------------------------------------------------------------

def approx_kpi_quantiles_by_year(spark: SparkSession, store_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per fiscal year and KPI: exact count and approximate 10th, 50th and 90th percentiles."""
    store = S.Store(spark, store_dir)
    values = kpi_ops.kpis_long(snapshot_kpis(store.facts(), store.companies())).filter(
        F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    per = values.groupBy(F.year("fiscal_date_ending").alias("fiscal_year"), "kpi").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("fiscal_year", "kpi", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


# Reference SQL (DuckDB dialect) over views named like the store tables.

_DECODED_SQL = """
    WITH p AS (SELECT DISTINCT * FROM payloads),
    d AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_json
          FROM p)
    SELECT *,
      coalesce(CASE WHEN is_json THEN json_type(body, '$.annualReports') = 'ARRAY' END, false) AS loadable,
      CASE WHEN is_json AND json_type(body, '$.annualReports') = 'ARRAY'
           THEN json_array_length(body, '$.annualReports') END AS report_count,
      CASE WHEN is_json THEN json_extract_string(body, '$.Information') END AS info,
      CASE WHEN is_json THEN json_extract_string(body, '$."Error Message"') END AS err
    FROM d"""

_EFFECTIVE_SQL = f"""
    SELECT *, CASE WHEN loadable AND report_count > 0 THEN 'loaded' WHEN loadable THEN 'empty'
                   WHEN info IS NOT NULL AND contains(info, 'API call frequency') THEN 'throttled'
                   WHEN info IS NOT NULL THEN 'notice'
                   WHEN err IS NOT NULL AND contains(err, 'API call frequency') THEN 'throttled'
                   WHEN err IS NOT NULL THEN 'error' ELSE 'no_data' END AS outcome
    FROM ({_DECODED_SQL}) x WHERE function <> 'OVERVIEW'
    QUALIFY row_number() OVER (PARTITION BY run_id, ticker, function ORDER BY attempt DESC, payload_id) = 1"""

RUN_SUMMARY_SQL = f"""
WITH d AS ({_DECODED_SQL}),
r AS (SELECT run_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
             count(DISTINCT payload_id) AS calls,
             count(DISTINCT payload_id) FILTER (WHERE coalesce(contains(info, 'API call frequency'), false)) AS throttled_calls,
             count(DISTINCT ticker) AS tickers,
             count(DISTINCT (ticker, function)) FILTER (WHERE function <> 'OVERVIEW') AS requests,
             count(DISTINCT payload_id) FILTER (WHERE landed_at > requested_at + INTERVAL 3600 SECOND) AS late_rows
      FROM d GROUP BY run_id),
l AS (SELECT run_id, count(*) FILTER (WHERE loadable) AS loaded_requests FROM ({_EFFECTIVE_SQL}) e GROUP BY run_id)
SELECT r.run_id, started_at, ended_at, calls, throttled_calls, tickers, requests,
       coalesce(loaded_requests, 0) AS loaded_requests, late_rows
FROM r LEFT JOIN l USING (run_id)
"""

RETRY_EFFECTIVENESS_SQL = f"""
WITH d AS (SELECT *, coalesce(contains(info, 'API call frequency'), false) AS throttled
           FROM ({_DECODED_SQL}) x WHERE function <> 'OVERVIEW'),
q AS (SELECT run_id, ticker, function,
             coalesce(bool_or(throttled) FILTER (WHERE attempt = 1), false) AS t1,
             bool_or(attempt = 2) AS retried,
             coalesce(bool_or(loadable) FILTER (WHERE attempt = 2), false) AS ok2,
             coalesce(bool_or(throttled) FILTER (WHERE attempt = 2), false) AS t2
      FROM d GROUP BY run_id, ticker, function)
SELECT function, count(*) FILTER (WHERE t1) AS throttled_first,
       count(*) FILTER (WHERE t1 AND retried) AS retried,
       count(*) FILTER (WHERE t1 AND retried AND ok2) AS recovered,
       count(*) FILTER (WHERE t1 AND retried AND t2) AS throttled_again
FROM q GROUP BY function
"""

PAYLOAD_OUTCOMES_DAILY_SQL = f"""
SELECT CAST(requested_at AS DATE) AS day, function, outcome, count(*) AS responses
FROM ({_EFFECTIVE_SQL}) e GROUP BY ALL
"""

API_CALL_BUDGET_SQL = """
WITH d AS (SELECT CAST(requested_at AS DATE) AS day, count(DISTINCT payload_id) AS calls,
                  count(DISTINCT payload_id) FILTER (WHERE function <> 'OVERVIEW') AS statement_calls
           FROM payloads GROUP BY 1)
SELECT day, calls, statement_calls, calls > 25 AS over_quota, greatest(calls - 25, 0) AS excess FROM d
"""

LATE_ARRIVALS_SQL = """
SELECT DISTINCT payload_id, run_id, ticker, function, requested_at, landed_at,
       CAST(floor(date_diff('microsecond', requested_at, landed_at) / 1000000) AS BIGINT) AS lag_seconds
FROM payloads WHERE date_diff('microsecond', requested_at, landed_at) > CAST(3600 AS BIGINT) * 1000000
"""

DEDUPE_LANDED_PAYLOADS_SQL = """
SELECT payload_id, any_value(run_id) AS run_id, any_value(ticker) AS ticker, any_value(function) AS function,
       any_value(attempt) AS attempt, any_value(requested_at) AS requested_at, any_value(landed_at) AS landed_at,
       any_value(http_status) AS http_status, any_value(body) AS body, CAST(count(*) AS INTEGER) AS repeats
FROM payloads GROUP BY payload_id
"""

REQUEST_MANIFEST_SQL = """
WITH t AS (SELECT ticker, min(position) AS first_position FROM watchlist GROUP BY ticker),
c AS (SELECT ticker, min(id) AS company_id FROM companies GROUP BY ticker),
f AS (SELECT * FROM (VALUES ('INCOME_STATEMENT'), ('BALANCE_SHEET'), ('CASH_FLOW'), ('OVERVIEW')) v(function))
SELECT t.ticker, f.function, c.company_id, t.first_position
FROM t LEFT JOIN c USING (ticker), f
WHERE f.function <> 'OVERVIEW' OR c.company_id IS NULL
"""

RESOLVE_WATCHLIST_IDS_SQL = """
SELECT w.position, w.ticker, c.company_id, c.company_id IS NOT NULL AS known
FROM watchlist w LEFT JOIN (SELECT ticker, min(id) AS company_id FROM companies GROUP BY ticker) c USING (ticker)
"""

WATCHLIST_STATUS_SQL = """
WITH t AS (SELECT ticker, min(position) AS first_position, count(*) AS listed FROM watchlist GROUP BY ticker),
h AS (SELECT company_id, count(DISTINCT fiscal_date_ending) AS stored_periods, max(fiscal_date_ending) AS last_stored_date
      FROM financial_statements WHERE fiscal_date_ending IS NOT NULL GROUP BY company_id),
r AS (SELECT ticker, count(DISTINCT run_id) AS fetched_runs FROM payloads GROUP BY ticker)
SELECT t.ticker, first_position, listed, c.id AS company_id, c.last_synced_at,
       coalesce(stored_periods, 0) AS stored_periods, last_stored_date, coalesce(fetched_runs, 0) AS fetched_runs
FROM t LEFT JOIN companies c ON c.ticker = t.ticker
LEFT JOIN h ON h.company_id = c.id LEFT JOIN r ON r.ticker = t.ticker
"""

STALEST_COMPANIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY last_synced_at ASC NULLS FIRST, ticker COLLATE C) AS INTEGER) AS rank,
       id, ticker, last_synced_at
FROM companies ORDER BY last_synced_at ASC NULLS FIRST, ticker COLLATE C LIMIT 8
"""

REFRESH_CYCLE_PLAN_SQL = """
WITH r AS (SELECT id, ticker, row_number() OVER (ORDER BY last_synced_at ASC NULLS FIRST, ticker COLLATE C, id) AS rank
           FROM companies)
SELECT id, ticker, rank, (rank - 1) // 8 + 1 AS cycle_day,
       CAST(ceil((SELECT count(*) FROM companies) / 8.0) AS BIGINT) AS cycle_days FROM r
"""

MARK_SYNCED_SQL = f"""
WITH first_run AS (SELECT run_id FROM payloads ORDER BY requested_at, run_id LIMIT 1),
run_time AS (SELECT min(requested_at) AS t FROM payloads WHERE run_id = (SELECT run_id FROM first_run)),
ok AS (SELECT ticker FROM ({_EFFECTIVE_SQL}) e WHERE run_id = (SELECT run_id FROM first_run) AND loadable
       GROUP BY ticker HAVING count(DISTINCT function) = 3)
SELECT c.id, c.ticker, c.name,
       CASE WHEN c.ticker IN (SELECT ticker FROM ok) THEN (SELECT t FROM run_time) ELSE c.last_synced_at END
         AS last_synced_at
FROM companies c
"""

DAILY_SYNC_CYCLE_SQL = f"""
WITH e AS ({_EFFECTIVE_SQL}),
run_time AS (SELECT run_id, min(requested_at) AS t FROM payloads GROUP BY run_id),
s AS (SELECT run_id, ticker, count(DISTINCT function) FILTER (WHERE loadable) = 3 AS ok FROM e GROUP BY run_id, ticker),
per AS (SELECT ticker, max(t) FILTER (WHERE ok) AS synced_at, bool_or(ok) AS any_ok
        FROM s JOIN run_time USING (run_id) GROUP BY ticker),
everyone AS (SELECT ticker FROM companies UNION SELECT ticker FROM payloads WHERE function <> 'OVERVIEW')
SELECT x.ticker, coalesce(per.synced_at, c.last_synced_at) AS last_synced_at, coalesce(per.any_ok, false) AS was_synced
FROM everyone x LEFT JOIN companies c ON c.ticker = x.ticker LEFT JOIN per ON per.ticker = x.ticker
"""

ENSURE_STORE_TABLES_SQL = """
SELECT 'companies' AS table_name, count(*) AS row_count FROM companies
UNION ALL SELECT 'financial_statements', count(*) FROM financial_statements
"""

EXPORT_LONG_CSV_SQL = """
SELECT c.ticker, c.name AS company_name, f.fiscal_date_ending, f.metric_name, f.metric_value
FROM financial_statements f JOIN companies c ON f.company_id = c.id
"""
