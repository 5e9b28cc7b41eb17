"""Validation-layer jobs: judge kept reports, quarantine failures, load the rest, review the quarantine."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import constants as C
from ledgerline.operators import loading as L
from ledgerline.operators import quality as V
from ledgerline.operators.sequence import with_sequence
from ledgerline.plans.ingest import open_working_store, register, store_new_companies, store_new_facts
from ledgerline.session import checkpoint_root, job_folder
from ledgerline.sources import store as S

log = logging.getLogger(__name__)

def _inputs(spark: SparkSession, store_dir: str) -> tuple[DataFrame, DataFrame]:
    store = S.Store(spark, store_dir)
    return store.payloads(), store.expected_metrics()


def set_aside(store: S.Store, judged: DataFrame) -> int:
    """Put quarantined reports into the store's quarantine with their reasons and text as received.

    A report already set aside from the same response is left as it is, so a
    repeated load adds none. Records are numbered in order of request.
    """
    bad = judged.filter(F.col("quarantined")).select(
        "ticker", "statement_type", "report", "reasons", "payload_id", "report_pos", "requested_at")
    known = S.read_table(store.spark, store.root, "quarantined_records", missing_ok=True)
    fresh = bad.join(known.select("payload_id", "report_pos"), ["payload_id", "report_pos"], "left_anti")
    records = with_sequence(fresh, ["requested_at", "payload_id", "report_pos"], "record_id", store.last_record_id())
    rows = records.withColumn("quarantined_at", F.localtimestamp()).checkpoint(eager=True)
    S.append_rows(store, "quarantined_records", rows)
    return rows.count()


def validated_ingest(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                     n: int = C.REPORTS_KEPT) -> DataFrame:
    """Ingest with validation: quarantine failing reports, load clean facts insert-if-absent.

    One row per kept report: its verdict, reasons and the new facts it added.
    Reports are judged first; of several clean ones the earliest supplies a
    fact, and a quarantined one never stands in its way. Any quarantined
    report raises an alert in the log; :func:`bad_data_alerts` has its body.
    """
    folder = out_dir or job_folder(spark, "validated_ingest")
    store = open_working_store(spark, store_dir, f"{folder}/store")
    payloads, expected = _inputs(spark, store_dir)
    register(spark, store, payloads)
    judged = V.judged_reports(payloads, expected, n, whole=True).checkpoint(eager=True)
    total = set_aside(store, judged)
    if total:
        log.warning("bad-data alert: %d reports newly quarantined", total)
    clean = V.judged_facts(judged.filter(~F.col("quarantined"))).select(*L.STAGED)
    new = L.new_facts(clean, store.facts(), store.companies()).checkpoint(eager=True)
    store_new_facts(store, new)
    added = new.groupBy("payload_id", "report_pos").agg(F.count(F.lit(1)).alias("new_rows"))
    return judged.join(added, ["payload_id", "report_pos"], "left").select(
        "payload_id", "ticker", "statement_type", "fiscal_date_ending", "report_pos", "quarantined", "reasons",
        F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"))


def quarantine_records(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every staged fact marked clean or quarantined; quarantined ones are also appended to ``quarantined_facts``."""
    payloads, expected = _inputs(spark, store_dir)
    checkpoint_root(spark)
    facts = V.judged_facts(V.judged_reports(payloads, expected)).checkpoint(eager=True)
    (facts.filter(F.col("quarantined")).drop("quarantined", "requested_at")
     .write.mode("append").parquet(f"{out_dir or job_folder(spark, 'quarantine_records')}/quarantined_facts.parquet"))
    return facts.select("payload_id", "report_pos", "fiscal_date_ending", "metric_name", "metric_value",
                        "quarantined", "reasons")


# --- the quarantine reviewed ------------------------------------------------------------

def release(store: S.Store, expected: DataFrame) -> DataFrame:
    """Judge the store's quarantined reports again and load the facts of those that now pass.

    Facts are stored before their records leave the quarantine. Stopped in
    between, the job finds the records again, adds only what is missing and
    then releases them: nothing is lost or stored twice.
    """
    checkpoint_root(store.spark)
    judged = V.judged_records(store.quarantined(), expected).withColumn("released", F.size("reasons") == 0).select(
        "record_id", "ticker", "statement_type", "quarantined_at", "fiscal_date_ending", "released", "reasons",
        F.when(F.col("released"), F.col("values")).alias("values")).checkpoint(eager=True)
    facts = judged.select("record_id", "ticker", "statement_type", "quarantined_at", "fiscal_date_ending",
                          F.explode("values").alias("metric_name", "metric_value"))
    first = facts.groupBy(*L.FACT_KEY).agg(F.min_by(
        F.struct("metric_value", "record_id", "quarantined_at"), F.struct("quarantined_at", "record_id")).alias("w"))
    new = L.unstored(first.select(*L.FACT_KEY, "w.*"), store.facts(), store.companies()).checkpoint(eager=True)
    unseen = new.join(store.companies(), "ticker", "left_anti").groupBy("ticker").agg(
        F.min("quarantined_at").alias("first_seen_at")).withColumn("name", F.col("ticker"))
    store_new_companies(store, L.company_rows(unseen, store.companies()))
    store_new_facts(store, new)
    S.append_rows(store, "released_records", judged.filter("released").select(
        "record_id", F.localtimestamp().alias("released_at")))
    added = new.groupBy("record_id").agg(F.count(F.lit(1)).alias("new_rows"))
    return judged.join(added, "record_id", "left").select(
        "record_id", "fiscal_date_ending", "released", "reasons",
        F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"))


def quarantine_release(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantined reports judged by today's expected fields: released or not, why, and the facts each added.

    What changes is written under ``out_dir``, beside the store, which is read
    in place. Called again with the same ``out_dir``, the job goes on from
    there and sees only what is still in quarantine.
    """
    folder = out_dir or job_folder(spark, "quarantine_release")
    store = open_working_store(spark, store_dir, f"{folder}/store")
    return release(store, S.Store(spark, store_dir).expected_metrics())


def quarantine_review(spark: SparkSession, store_dir: str) -> DataFrame:
    """The manual review queue: statement periods whose latest quarantined report still fails.

    One row per (ticker, statement type, period end), with the latest report's
    text and reasons, and whether sound figures exist in the store or among
    the landed responses. Undated reports form one case per ticker and type.
    """
    store = S.Store(spark, store_dir)
    case = ["ticker", "statement_type", "fiscal_date_ending"]
    records = store.quarantined()
    judged = V.judged_records(records, store.expected_metrics())
    open_cases = judged.groupBy(*case).agg(
        F.max_by(F.struct("record_id", "reasons"), F.struct("quarantined_at", "record_id")).alias("last"),
        F.count(F.lit(1)).alias("records"), F.min("quarantined_at").alias("first_quarantined_at")).select(
        *case, "last.*", "records", "first_quarantined_at").filter(F.size("reasons") > 0)
    # The texts join only now, for the cases that are left.
    queue = open_cases.join(records.select("record_id", "report"), "record_id")
    stored = L.stored_fact_keys(store.facts(), store.companies()).select(*case).distinct()
    clean = V.judged_reports(store.payloads(), store.expected_metrics()).filter(~F.col("quarantined")).select(
        *case).distinct()
    return (queue.join(stored.withColumn("in_store", F.lit(True)), case, "left")
            .join(clean.withColumn("clean_landed", F.lit(True)), case, "left")
            .select(*case, "record_id", "reasons", "report", "records", "first_quarantined_at",
                    F.coalesce("in_store", F.lit(False)).alias("in_store"),
                    F.coalesce("clean_landed", F.lit(False)).alias("clean_landed")))


# --- names and alerts ---------------------------------------------------------------------

def validate_schema(spark: SparkSession, store_dir: str) -> DataFrame:
    """Missing, unexpected and non-numeric fields of each kept report."""
    payloads, expected = _inputs(spark, store_dir)
    return V.schema_violations(payloads, expected)


def metric_name_drift(spark: SparkSession, store_dir: str) -> DataFrame:
    """Field names the API sends that the expected schema does not know."""
    payloads, expected = _inputs(spark, store_dir)
    return V.name_drift(payloads, expected)


def bad_data_alerts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per fetch run and reason, the reports the validation layer quarantines."""
    payloads, expected = _inputs(spark, store_dir)
    return V.alert_counts(V.judged_reports(payloads, expected))
