"""Ingestion jobs: landed responses -> staged facts -> insert-if-absent load.

The load never updates a stored value. Companies are registered before any
fact that refers to them, the new rows are materialised (checkpointed in the
shared folder) before they are appended, and a rerun over the same
responses appends nothing because every key it yields is then stored.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import constants as C
from ledgerline.functions import parsing as P
from ledgerline.operators import loading as L
from ledgerline.operators import reports as R
from ledgerline.operators import responses as Q
from ledgerline.plans.dashboard import snapshot_kpis
from ledgerline.session import checkpoint_root, job_folder
from ledgerline.sources import store as S

log = logging.getLogger(__name__)


def _payloads(spark: SparkSession, store_dir: str) -> DataFrame:
    return S.Store(spark, store_dir).payloads()


# --- decoding and per-response steps -------------------------------------------------

def scan_statement_payloads(spark: SparkSession, store_dir: str) -> DataFrame:
    """Typed fields of each distinct statement response: JSON or not, report count, notice, error."""
    return Q.scan_statements(_payloads(spark, store_dir))


def scan_company_overviews(spark: SparkSession, store_dir: str) -> DataFrame:
    """Decoded overviews and the name a new company would get (absent Name vs null Name)."""
    return Q.scan_overviews(_payloads(spark, store_dir))


def resolve_throttled(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per request: throttled first attempt, effective response, missing retry, attempts."""
    return Q.resolve_retries(_payloads(spark, store_dir))


def classify_payloads(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per statement request: loadable, the failure reason and an outcome class."""
    return Q.classify(_payloads(spark, store_dir))


def _effective_compact(payloads: DataFrame, for_values: bool = False, **derived) -> DataFrame:
    """Decode statement responses, derive compact per-row columns, keep the effective loadable ones."""
    decoded = R.with_numbered(Q.decode(Q.statement_rows(payloads), for_values))
    compact = decoded.select("payload_id", "run_id", "ticker", "function", "attempt", "requested_at", "loadable",
                             *[col.alias(name) for name, col in derived.items()])
    return Q.effective(compact).filter(F.col("loadable")).withColumnRenamed("function", "statement_type")


def explode_reports(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per annual report of each effective loadable response, with position and raw date."""
    per_report = F.transform(F.col("numbered"), lambda x: F.struct(
        x["report_pos"].cast("int").alias("report_pos"), P.unmarked(x["report"][C.DATE_KEY]).alias("date_text"),
        F.size(F.map_keys(x["report"])).cast("int").alias("key_count")))
    eff = _effective_compact(_payloads(spark, store_dir), reports=per_report)
    return eff.select("payload_id", "ticker", "statement_type", F.explode("reports").alias("r")).select(
        "payload_id", "ticker", "statement_type", "r.report_pos", "r.date_text", "r.key_count")


def latest_reports(spark: SparkSession, store_dir: str, n: int = C.REPORTS_KEPT) -> DataFrame:
    """The n latest validly dated reports of each effective loadable response, ranked from 1."""
    top = F.transform(R.latest_dates(F.col("numbered"), n), lambda x: F.struct(
        x["report_pos"].cast("int").alias("report_pos"), x["fiscal_date_ending"].alias("fiscal_date_ending"),
        x["rank"].cast("int").alias("rank")))
    eff = _effective_compact(_payloads(spark, store_dir), top=top)
    return eff.select("payload_id", "ticker", "statement_type", F.explode("top").alias("r")).select(
        "payload_id", "ticker", "statement_type", "r.report_pos", "r.fiscal_date_ending", "r.rank")


def report_metric_values(spark: SparkSession, store_dir: str) -> DataFrame:
    """Whole-number metric values of every dated report (no top-n cut), as the loader parses them."""
    dated = F.transform(R.dated_reports(F.col("numbered")), lambda x: F.struct(
        x["report_pos"].cast("int").alias("report_pos"), x["fiscal_date_ending"].alias("fiscal_date_ending"),
        R.metric_values(x["report"]).alias("values")))
    eff = _effective_compact(_payloads(spark, store_dir), for_values=True, dated=dated)
    per_report = eff.select("payload_id", F.explode("dated").alias("r"))
    return per_report.select("payload_id", "r.report_pos", "r.fiscal_date_ending",
                             F.explode("r.values").alias("metric_name", "metric_value"))


def report_rejects(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """What the loader sets aside instead of aborting: non-JSON bodies and undated reports.

    The rejects are written beside the load (under ``out_dir``) and read back.
    """
    decoded = Q.decode(Q.statement_rows(_payloads(spark, store_dir)))
    compact = decoded.select("payload_id", "run_id", "ticker", "function", "attempt",
                             R.reject_list(F.col("body"), F.col("is_json"), F.col("loadable"),
                                           F.col("annual")).alias("rejects"))
    rejects = Q.effective(compact).select("payload_id", "ticker", F.explode("rejects").alias("r")).select(
        "payload_id", "ticker", "r.report_pos", "r.reason", "r.date_text")
    path = f"{out_dir or job_folder(spark, 'report_rejects')}/report_rejects.parquet"
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def stage_fact_batch(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                     n: int = C.REPORTS_KEPT) -> DataFrame:
    """The staged batch: facts of each effective response's latest n reports, one per key.

    The batch replaces the staging table under ``out_dir``; an empty batch is
    not written and reads as empty.
    """
    staged = L.staged_facts(_payloads(spark, store_dir), n)
    folder = out_dir or job_folder(spark, "stage_fact_batch")
    batch = stage(spark, staged, folder)
    return batch.select("payload_id", "ticker", "statement_type", "fiscal_date_ending", "metric_name",
                        "metric_value", F.col("report_pos").cast("int").alias("report_pos"))


def stage(spark: SparkSession, staged: DataFrame, folder: str) -> DataFrame:
    """Materialise the batch once; replace the staging table unless the batch is empty."""
    checkpoint_root(spark)
    batch = staged.checkpoint(eager=True)
    if not batch.isEmpty():
        batch.write.mode("overwrite").parquet(f"{folder}/staging.parquet")
    return batch


# --- the load --------------------------------------------------------------------------

@dataclass
class IngestResult:
    report: DataFrame        # per statement request
    new_facts: DataFrame     # appended facts by ticker (materialised)
    new_companies: DataFrame  # registered companies (materialised)
    store: S.Store
    responses: DataFrame     # effective statement responses (materialised)


def open_working_store(spark: SparkSession, source_dir: str, target_dir: str, into: str | None = None) -> S.Store:
    """The store a load writes to.

    With ``into`` that store itself, created if absent. Otherwise new rows go
    to ``target_dir`` and the source store is read in place beside them; its
    files are neither copied nor changed.
    """
    if into:
        return S.ensure_tables(spark, into)
    S.ensure_tables(spark, target_dir)
    return S.Store(spark, target_dir, base=source_dir)


def store_new_facts(store: S.Store, new: DataFrame) -> int:
    """Append new facts; fails before writing if any of them has no company to belong to."""
    total = new.count()
    if total:
        rows = L.fact_rows_for_store(new, store.companies(), store.facts()).checkpoint(eager=True)
        ready = rows.count()
        if ready != total:
            raise RuntimeError(f"{total} new facts but {ready} rows to store: company registration is incomplete")
        S.append_facts(store, rows)
    return total


def register(spark: SparkSession, store: S.Store, payloads: DataFrame) -> DataFrame:
    """Append companies for unseen tickers; returns the registered rows."""
    checkpoint_root(spark)
    return store_new_companies(store, L.new_companies(payloads, store.companies()))


def store_new_companies(store: S.Store, rows: DataFrame) -> DataFrame:
    created = rows.checkpoint(eager=True)
    if not created.isEmpty():
        S.append_companies(store, created)
    return created


def ingest(spark: SparkSession, store: S.Store, payloads: DataFrame, folder: str,
           n: int = C.REPORTS_KEPT) -> IngestResult:
    """Insert-if-absent load of landed statement responses into ``store``."""
    created = register(spark, store, payloads)
    responses = L.effective_statements(payloads, n).checkpoint(eager=True)
    batch = stage(spark, L.facts_of(responses), folder)
    new = L.new_facts(batch, store.facts(), store.companies()).checkpoint(eager=True)
    total = store_new_facts(store, new)
    log.info("ingest appended %d new facts", total)
    return IngestResult(L.request_report(responses, new), new, created, store, responses)


def ingest_run(spark: SparkSession, store_dir: str, out_dir: str | None = None, into: str | None = None) -> DataFrame:
    """Load every landed statement response; report per request whether it loaded and what it added.

    ``store_dir`` holds the landed responses. ``into`` names the store to load
    into, which may be ``store_dir`` itself; without it the new rows are
    written under ``out_dir`` and the current store stays as it is.
    """
    folder = out_dir or job_folder(spark, "ingest_run")
    store = open_working_store(spark, store_dir, f"{folder}/store", into)
    return ingest(spark, store, _payloads(spark, store_dir), folder).report


def load_new_facts(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """The facts a batch load appends: unstored keys, first arrival by request time winning."""
    folder = out_dir or job_folder(spark, "load_new_facts")
    store = open_working_store(spark, store_dir, f"{folder}/store")
    new = ingest(spark, store, _payloads(spark, store_dir), folder).new_facts
    return new.select(*L.FACT_KEY[:3], "metric_name", "metric_value", "payload_id")


def load_counts(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """New facts of a load per ticker and statement type, with per-ticker subtotals and the run total.

    ``level`` is 0 for a (ticker, statement type) row, 1 for a ticker
    subtotal and 3 for the run total, which is present even when nothing loads.
    """
    folder = out_dir or job_folder(spark, "load_counts")
    store = open_working_store(spark, store_dir, f"{folder}/store")
    result = ingest(spark, store, _payloads(spark, store_dir), folder)
    return L.load_counts(result.responses, result.new_facts)


def register_companies(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Companies created for tickers seen in landed responses; stored names never change."""
    folder = out_dir or job_folder(spark, "register_companies")
    store = open_working_store(spark, store_dir, f"{folder}/store")
    return register(spark, store, _payloads(spark, store_dir)).select("id", "ticker", "name")


def kpis_after_ingest(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot KPIs, after a load, for the tickers that gained facts (all their periods).

    Only the touched companies' facts are read into the pivot (a semi-join on
    their ids), so the refresh costs in proportion to what the load changed,
    not to the whole store.
    """
    folder = out_dir or job_folder(spark, "kpis_after_ingest")
    store = open_working_store(spark, store_dir, f"{folder}/store")
    result = ingest(spark, store, _payloads(spark, store_dir), folder)
    touched = result.new_facts.select("ticker").distinct()
    companies = store.companies().join(touched, "ticker", "left_semi")
    facts = store.facts().join(companies.select(F.col("id").alias("company_id")), "company_id", "left_semi")
    return snapshot_kpis(facts, companies)


# --- comparisons of landed data with the store ------------------------------------------

def restated_values(spark: SparkSession, store_dir: str) -> DataFrame:
    """Landed values that differ from the stored value of the same fact (ignored by the load)."""
    store = S.Store(spark, store_dir)
    staged = L.staged_facts(store.payloads())
    dim = store.companies().select(F.col("id").alias("company_id"), "ticker")
    stored = (store.facts().join(dim, "company_id", "inner")
              .select(*L.FACT_KEY, F.col("metric_value").alias("stored_value")))
    both = staged.join(stored, list(L.FACT_KEY), "inner").filter(F.col("metric_value") != F.col("stored_value"))
    return both.select("payload_id", *L.FACT_KEY, "stored_value", F.col("metric_value").alias("landed_value"),
                       (F.col("metric_value") - F.col("stored_value")).alias("difference"))


def unloaded_periods(spark: SparkSession, store_dir: str, n: int = C.REPORTS_KEPT) -> DataFrame:
    """Statement periods the API offers that the store lacks; whether the latest-n rule can load them."""
    store = S.Store(spark, store_dir)
    keys = F.transform(R.dated_reports(F.col("numbered")), lambda x: F.struct(
        (-F.unix_date(x["fiscal_date_ending"])).alias("k"), x["report_pos"].alias("pos"),
        x["fiscal_date_ending"].alias("d")))
    ranked = F.transform(F.sort_array(keys), lambda x, i: F.struct(
        x["d"].alias("fiscal_date_ending"), (i < n).alias("in_latest")))
    eff = _effective_compact(store.payloads(), offered=ranked)
    offered = (eff.select("payload_id", "ticker", "statement_type", F.explode("offered").alias("o"))
               .groupBy("ticker", "statement_type", F.col("o.fiscal_date_ending").alias("fiscal_date_ending"))
               .agg(F.max("o.in_latest").alias("in_latest_three"),
                    F.count_distinct("payload_id").alias("response_count")))
    dim = store.companies().select(F.col("id").alias("company_id"), "ticker")
    stored = (store.facts().filter(F.col("fiscal_date_ending").isNotNull())
              .select("company_id", "statement_type", "fiscal_date_ending").distinct()
              .join(dim, "company_id", "inner").select("ticker", "statement_type", "fiscal_date_ending"))
    return offered.join(stored, ["ticker", "statement_type", "fiscal_date_ending"], "left_anti")



def restatement_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Fact keys whose landed values vary across responses or differ from the stored value.

    One row per such key with the stored value, the first and last landed
    values (by request time, then payload id), how many distinct values and
    responses carried it, and when it was first and last requested. The load
    keeps only the first value; this shows how often and how far the source
    restates.
    """
    store = S.Store(spark, store_dir)
    staged = L.staged_facts(store.payloads())
    order = F.struct("requested_at", "payload_id")
    landed = staged.groupBy(*L.FACT_KEY).agg(
        F.min_by("metric_value", order).alias("first_value"),
        F.max_by("metric_value", order).alias("last_value"),
        F.count_distinct("metric_value").alias("distinct_values"),
        F.count_distinct("payload_id").alias("responses"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.min("metric_value").alias("_low"), F.max("metric_value").alias("_high"))
    dim = store.companies().select(F.col("id").alias("company_id"), "ticker")
    stored = (store.facts().join(dim, "company_id", "inner")
              .select(*L.FACT_KEY, F.col("metric_value").alias("stored_value")))
    both = landed.join(stored, list(L.FACT_KEY), "left")
    varies = (F.col("distinct_values") > 1) | (F.col("stored_value").isNotNull() & (
        (F.col("_low") != F.col("stored_value")) | (F.col("_high") != F.col("stored_value"))))
    return both.filter(varies).select(*L.FACT_KEY, "stored_value", "first_value", "last_value", "distinct_values",
                                      "responses", "first_requested_at", "last_requested_at")
