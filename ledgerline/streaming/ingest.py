"""Continuous insert-if-absent loading of landed responses.

Each micro-batch is loaded with the batch operators: register unseen
tickers, reduce responses to the facts of their latest reports, keep the
first arrival per fact key, anti-join the store and append. The store itself
is the state: a replayed batch finds its facts already stored and appends
nothing, so a stop and restart from the checkpoint neither loses nor
duplicates facts. Files are taken oldest first, so batches follow arrival
order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import constants as C
from ledgerline.operators import loading as L
from ledgerline.operators import reports as R
from ledgerline.operators import responses as Q
from ledgerline.plans.ingest import store_new_companies, store_new_facts
from ledgerline.sources import store as S
from ledgerline.sources.landing import read_landing_stream

log = logging.getLogger(__name__)


def decoded_batch(responses: DataFrame, n: int = C.REPORTS_KEPT) -> DataFrame:
    """Statement responses of a batch, decoded once: load verdict, reason and kept reports."""
    decoded = Q.decode(Q.statement_rows(responses), for_values=True)
    with_kept = R.with_kept_reports(decoded, "annual", "kept", n, when=F.col("loadable"))
    return with_kept.select("payload_id", "run_id", "ticker", F.col("function").alias("statement_type"),
                            "landed_at", "loadable", "reason", "kept")


def arrival_facts(decoded: DataFrame) -> DataFrame:
    """Facts of every loadable statement response (any attempt), first arrival per fact key."""
    facts = R.explode_kept(decoded.filter(F.col("loadable")), "kept",
                           ["payload_id", "run_id", "ticker", "statement_type", "landed_at"])
    order = F.struct("landed_at", "payload_id", "report_pos")
    won = facts.groupBy(*L.FACT_KEY).agg(
        F.min_by(F.struct("metric_value", "payload_id", "report_pos", "run_id"), order).alias("w"))
    return won.select(*L.FACT_KEY, "w.metric_value", "w.payload_id", "w.report_pos", "w.run_id")


def unloadable_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Statement responses that could not be loaded, by reason; one delivered again in a later batch counts once."""
    found = spark.read.schema("payload_id bigint, reason string").parquet(f"{out_dir}/unloadable_responses")
    return found.dropDuplicates(["payload_id"]).groupBy("reason").agg(F.count(F.lit(1)).alias("responses"))


def load_batch(spark: SparkSession, store: S.Store, batch: DataFrame, batch_id: int, out_dir: str,
               n: int = C.REPORTS_KEPT) -> None:
    """Load one micro-batch into the store; safe to run again for the same batch.

    Bodies are decoded once per batch and kept in memory for the facts and
    the list of unloadable responses; an executor lost mid-batch recomputes its part
    from the batch's landing files.
    """
    decoded = decoded_batch(batch, n).persist()
    try:
        store_new_companies(store, L.new_companies(batch, store.companies()))
        first = arrival_facts(decoded)
        store_new_facts(store, L.unstored(first, store.facts(), store.companies()).checkpoint(eager=True))
        (decoded.filter(~F.col("loadable")).select("payload_id", "reason").dropDuplicates(["payload_id"])
         .write.mode("overwrite").parquet(f"{out_dir}/unloadable_responses/batch={batch_id}"))
    finally:
        decoded.unpersist()


def start_ingest_stream(spark: SparkSession, landing_dir: str, store: S.Store, checkpoint_dir: str,
                        out_dir: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True, n: int = C.REPORTS_KEPT) -> StreamingQuery:
    """Start loading landed response files into ``store`` as they arrive.

    ``checkpoint_dir`` records progress; starting again with the same folder
    resumes after the last completed batch. Whatever the store reads, its base
    included, counts as stored.
    """
    S.ensure_tables(spark, store.root)
    stream = read_landing_stream(spark, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: load_batch(spark, store, df, batch_id, out_dir, n))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def appended_facts(store: S.Store, since_id: int | None) -> DataFrame:
    """Facts appended after the fact id ``since_id``, by ticker."""
    dim = store.companies().select(F.col("id").alias("company_id"), "ticker")
    facts = store.facts() if since_id is None else store.facts().filter(F.col("id") > F.lit(since_id))
    return facts.join(dim, "company_id", "inner").select(
        "ticker", "statement_type", "fiscal_date_ending", "metric_name", "metric_value")
