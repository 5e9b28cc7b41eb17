"""The rolling refresh: pick the stalest companies and stamp successful syncs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import constants as C
from ledgerline.operators import responses as Q
from ledgerline.operators.sequence import with_sequence

def stalest_order() -> list:
    """Least recently synced first, never-synced before all, ties by ticker (byte order)."""
    return [F.col("last_synced_at").asc_nulls_first(), F.col("ticker").asc()]


def stalest(companies: DataFrame, n: int = C.DEFAULT_BATCH_SIZE) -> DataFrame:
    """The n least recently synced companies, never-synced first, ties by ticker.

    A top-n sort keeps n rows per partition before merging, so the final
    numbering sees at most n rows.
    """
    top = companies.orderBy(*stalest_order()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*stalest_order())).cast("int").alias("rank"),
                      "id", "ticker", "last_synced_at")


def cycle_plan(companies: DataFrame, n: int = C.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Day of the refresh cycle on which each company is refreshed at n per day."""
    ranked = with_sequence(companies.select("id", "ticker", "last_synced_at"),
                           [F.col("last_synced_at").asc_nulls_first(), F.col("ticker").asc(), F.col("id").asc()],
                           "rank")
    total = companies.select(F.count(F.lit(1))).scalar()
    return ranked.select("id", "ticker", "rank",
                         (F.floor((F.col("rank") - 1) / n) + 1).cast("bigint").alias("cycle_day"),
                         F.ceil(total / F.lit(n)).cast("bigint").alias("cycle_days"))


def run_successes(payloads: DataFrame, effective: DataFrame | None = None) -> DataFrame:
    """Per (run_id, ticker): whether all three statements loaded, and the run's start time.

    ``effective`` may supply already resolved statement responses (request
    keys and ``loadable``), so a caller that has decoded the bodies once
    does not decode them again.
    """
    eff = effective if effective is not None else Q.effective(Q.decode(Q.statement_rows(payloads)).select(
        *Q.REQUEST_KEYS, "payload_id", "attempt", "loadable"))
    per = eff.groupBy("run_id", "ticker").agg(
        F.count_distinct(F.when(F.col("loadable"), F.col("function"))).alias("loaded_types"))
    starts = payloads.groupBy("run_id").agg(F.min("requested_at").alias("run_time"))
    return per.join(starts, "run_id", "inner").select(
        "run_id", "ticker", (F.col("loaded_types") == len(C.STATEMENT_TYPES)).alias("succeeded"), "run_time")


def first_run(payloads: DataFrame) -> DataFrame:
    """The run with the smallest request time, as a one-row frame (no value reaches the Spark driver)."""
    return payloads.orderBy("requested_at", "run_id").limit(1).select("run_id")


def mark_synced(companies: DataFrame, payloads: DataFrame, run_id: int | None = None) -> DataFrame:
    """Companies with last_synced_at advanced to the run time where all three statements loaded."""
    runs = first_run(payloads) if run_id is None else payloads.select("run_id").filter(
        F.col("run_id") == F.lit(run_id)).limit(1)
    in_run = payloads.join(runs, "run_id", "left_semi")
    ok = run_successes(in_run).filter(F.col("succeeded")).select("ticker", "run_time")
    return companies.join(ok, "ticker", "left").select(
        "id", "ticker", "name", F.coalesce(F.col("run_time"), F.col("last_synced_at")).alias("last_synced_at"))


def sync_cycle(companies: DataFrame, payloads: DataFrame, effective: DataFrame | None = None) -> DataFrame:
    """After every run: per company (and new statement ticker) the latest successful run time."""
    per_ticker = run_successes(payloads, effective).groupBy("ticker").agg(
        F.max(F.when(F.col("succeeded"), F.col("run_time"))).alias("synced_at"),
        F.max("succeeded").alias("any_success"))
    stored = companies.select("ticker", F.col("last_synced_at").alias("stored_at"), F.lit(True).alias("stored"))
    seen = Q.statement_rows(payloads).select("ticker").distinct()
    everyone = stored.join(seen, "ticker", "full_outer")
    out = everyone.join(per_ticker, "ticker", "left")
    return out.select("ticker", F.coalesce("synced_at", "stored_at").alias("last_synced_at"),
                      F.coalesce("any_success", F.lit(False)).alias("was_synced"))


def runs_in_order(payloads: DataFrame) -> DataFrame:
    """Runs by the time of their first call, then id, numbered from 1 as ``run``."""
    starts = payloads.groupBy("run_id").agg(F.min("requested_at").alias("run_time"))
    return with_sequence(starts, ["run_time", "run_id"], "run")


def sync_states(companies: DataFrame, seen: DataFrame, synced: DataFrame) -> DataFrame:
    """From which run to which each company had which last sync.

    ``companies`` (ticker, last_synced_at) are there before the first run,
    ``seen`` (ticker, run) join at a run if still unknown, ``synced`` (ticker,
    run, run_time) are stamped by one. Returns (ticker, since, until,
    last_synced_at); ``until`` is the first run that ends the state, null if
    none does. A sync never moves back.
    """
    before = companies.groupBy("ticker").agg(F.max("last_synced_at").alias("at")).withColumn("run", F.lit(0))
    events = (before.unionByName(seen.withColumn("at", F.lit(None).cast("timestamp_ntz")))
              .unionByName(synced.withColumnRenamed("run_time", "at"))
              .groupBy("ticker", "run").agg(F.max("at").alias("at")))
    history = Window.partitionBy("ticker").orderBy("run")
    return events.select("ticker", F.col("run").alias("since"), F.lead("run").over(history).alias("until"),
                         F.max("at").over(history).alias("last_synced_at"))


def _blocks(first: Column, end: Column, levels: int) -> Column:
    """The fewest aligned blocks of 1, 2, 4, ... runs that make up runs ``first`` to ``end`` - 1."""
    def at(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), level)
        lo, hi = F.ceil(first / size), F.floor(end / size)
        return F.filter(F.array(
            F.when((lo < hi) & (lo % 2 == 1), F.struct(level.alias("level"), lo.alias("block"))),
            F.when((lo < hi) & (hi % 2 == 1) & ((lo % 2 == 0) | (hi - 1 > lo)),
                   F.struct(level.alias("level"), (hi - 1).alias("block")))), lambda b: b.isNotNull())

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at))


def stalest_after_each_run(states: DataFrame, runs: DataFrame, n: int = C.DEFAULT_BATCH_SIZE,
                           levels: int = 40) -> DataFrame:
    """For every run the n stalest companies as they stand after it: (run, next_batch).

    Pairing each run with every company would grow with both. Instead each
    state is filed under the few aligned blocks of runs that it spans, a block
    keeps its n stalest states, and a run looks only into the blocks that
    contain it: one per level, n states each.
    """
    runs_end = runs.select(F.max("run") + 1).scalar()
    blocks = states.withColumn("until", F.coalesce("until", runs_end)).select(
        F.struct("last_synced_at", "ticker").alias("state"),
        F.inline(_blocks(F.greatest("since", F.lit(1)), F.col("until"), levels)))
    order = Window.partitionBy("level", "block").orderBy("state")
    stalest_of_block = blocks.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= n).drop("_rank")
    levels_of_run = F.transform(F.sequence(F.lit(0), F.lit(levels)), lambda level: F.struct(
        level.alias("level"), F.call_function("shiftright", F.col("run"), level).alias("block")))
    found = runs.select("run", F.inline(levels_of_run)).join(stalest_of_block, ["level", "block"])
    return found.groupBy("run").agg(F.transform(
        F.slice(F.sort_array(F.collect_list("state")), 1, n), lambda s: s["ticker"]).alias("next_batch"))
