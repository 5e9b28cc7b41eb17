"""The rolling refresh as a whole: load run after run, stamp syncs, pick the next batch; and how long periods took to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import constants as C
from ledgerline.operators import loading as L
from ledgerline.operators import refresh as R
from ledgerline.operators import responses as Q
from ledgerline.plans.ingest import open_working_store, store_new_companies, store_new_facts
from ledgerline.session import checkpoint_root, job_folder
from ledgerline.sources import store as S


def refresh_runs(store: S.Store, payloads: DataFrame, n: int = C.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Load the runs found in ``payloads`` into ``store``, in order; one row per run.

    Each run adds the facts that neither the store nor an earlier run gave,
    stamps the companies whose three statements all loaded, and leaves behind
    the n stalest companies as the batch to fetch next. All runs are worked
    out together, but the result is that of one run after another. The store
    keeps facts, companies and syncs, so the next call starts where this one
    ended; a run loaded again adds no facts.
    """
    checkpoint_root(store.spark)
    runs = R.runs_in_order(payloads).checkpoint(eager=True)
    before = store.companies().select("ticker", "last_synced_at").checkpoint(eager=True)
    responses = L.effective_statements(payloads).checkpoint(eager=True)

    asked = responses.select("ticker").distinct()
    requested = payloads.join(asked, "ticker", "left_semi")
    store_new_companies(store, L.new_companies(requested, store.companies()))
    staged = L.facts_of(responses).join(runs.select("run_id", "run"), "run_id")
    new = L.unstored(L.first_arrivals(staged, "run"), store.facts(), store.companies()).checkpoint(eager=True)
    store_new_facts(store, new)

    synced = R.run_successes(payloads, responses).filter("succeeded").join(
        runs.select("run_id", "run"), "run_id").select("ticker", "run_id", "run", "run_time").checkpoint(eager=True)
    known = S.read_table(store.spark, store.root, "company_syncs", missing_ok=True)
    S.append_rows(store, "company_syncs", synced.withColumnRenamed("run_time", "synced_at").join(
        known.select("ticker", "run_id"), ["ticker", "run_id"], "left_anti"))

    seen = responses.join(runs.select("run_id", "run"), "run_id").groupBy("ticker").agg(F.min("run").alias("run")).join(
        before, "ticker", "left_anti")
    states = R.sync_states(before, seen, synced.select("ticker", "run", "run_time"))
    added = new.groupBy("run_id").agg(F.count(F.lit(1)).alias("new_facts"))
    stamped = synced.groupBy("run_id").agg(F.count(F.lit(1)).alias("synced"))
    return (runs.join(added, "run_id", "left").join(stamped, "run_id", "left")
            .join(R.stalest_after_each_run(states, runs, n), "run", "left")
            .select("run_id", "run_time", F.coalesce("new_facts", F.lit(0)).alias("new_facts"),
                    F.coalesce("synced", F.lit(0)).alias("synced"),
                    F.coalesce("next_batch", F.array().cast("array<string>")).alias("next_batch")))


def rolling_refresh(spark: SparkSession, store_dir: str, out_dir: str | None = None, into: str | None = None,
                    n: int = C.DEFAULT_BATCH_SIZE) -> DataFrame:
    """The daily refresh over its whole history, run by run.

    ``into`` names the store that the runs load into and that later calls go
    on from. Without it new rows go under ``out_dir``, beside the given store,
    and a later call with the same ``out_dir`` goes on from there.
    """
    folder = out_dir or job_folder(spark, "rolling_refresh")
    store = open_working_store(spark, store_dir, f"{folder}/store", into)
    return refresh_runs(store, S.Store(spark, store_dir).payloads(), n)


def sync_lag_by_company(spark: SparkSession, store_dir: str) -> DataFrame:
    """Days from a period's end to the run that first loaded it, for periods the store did not hold before.

    Only the first response that supplies a fact of the period counts, in
    whichever statement. The run's start, not the response's time, is the end
    of the lag.
    """
    store = S.Store(spark, store_dir)
    payloads = store.payloads()
    period = ["ticker", "fiscal_date_ending"]
    first = L.staged_facts(payloads).groupBy(*period).agg(
        F.min_by("run_id", F.struct("requested_at", "payload_id")).alias("run_id"))
    stored = L.stored_fact_keys(store.facts(), store.companies()).select(*period).distinct()
    starts = payloads.groupBy("run_id").agg(F.min("requested_at").alias("run_time"))
    return first.join(stored, period, "left_anti").join(starts, "run_id").select(
        *period, "run_id", "run_time", F.date_diff(F.to_date("run_time"), "fiscal_date_ending").alias("lag_days"))
