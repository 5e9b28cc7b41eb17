"""Operational monitors over the landing area: runs, retries, outcomes, quota, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import constants as C
from ledgerline.operators import responses as Q


def lateness_micros() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("landed_at"))


def run_summary(payloads: DataFrame) -> DataFrame:
    """Per run: time span, calls, throttled calls, tickers, requests, loaded requests, late rows.

    Combining aggregates at falling grain (response, request, run) replace
    distinct counts over every landed row, which would expand each row once
    per distinct measure before the shuffle.
    """
    decoded = Q.decode(payloads)
    calls = decoded.select(
        "run_id", "payload_id", "ticker", "function", "requested_at",
        Q.throttled_flag().cast("int").alias("throttled"),
        (lateness_micros() > F.lit(C.LATE_AFTER_SECONDS * 1_000_000)).cast("int").alias("late"))
    responses = calls.groupBy("run_id", "ticker", "function", "payload_id").agg(
        F.max("throttled").alias("throttled"), F.max("late").alias("late"), F.min("requested_at").alias("at"))
    requests = responses.groupBy("run_id", "ticker", "function").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("throttled").alias("throttled"), F.sum("late").alias("late"),
        F.min("at").alias("first"), F.max("at").alias("last"))
    per_run = requests.groupBy("run_id").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        F.sum("calls").alias("calls"), F.sum("throttled").alias("throttled_calls"),
        F.count_distinct("ticker").alias("tickers"),
        F.count(F.when(F.col("function") != C.OVERVIEW, F.lit(1))).alias("requests"),
        F.sum("late").alias("late_rows"))
    loaded = (Q.effective(decoded.filter(F.col("function") != C.OVERVIEW)
                          .select(*Q.REQUEST_KEYS, "payload_id", "attempt", "loadable"))
              .groupBy("run_id").agg(F.count(F.when(F.col("loadable"), F.lit(1))).alias("loaded_requests")))
    return per_run.join(loaded, "run_id", "left").select(
        "run_id", "started_at", "ended_at", F.col("calls").cast("bigint").alias("calls"),
        F.col("throttled_calls").cast("bigint").alias("throttled_calls"), "tickers", "requests",
        F.coalesce("loaded_requests", F.lit(0)).cast("bigint").alias("loaded_requests"),
        F.col("late_rows").cast("bigint").alias("late_rows"))


def missed_heartbeats(payloads: DataFrame) -> DataFrame:
    """Unbroken stretches of days on which no successful run started, over the whole calendar.

    Reduced to days with a run first. Between two days with a success lies at
    most one stretch, and so does one before the first and after the last, so
    days without any row need not be made up. From there on the rows are
    calendar days, few at any volume.
    """
    starts = payloads.groupBy("run_id").agg(F.to_date(F.min("requested_at")).alias("day"))
    loaded = Q.effective(Q.decode(Q.statement_rows(payloads)).select(*Q.REQUEST_KEYS, "payload_id", "attempt", "loadable"))
    successes = loaded.groupBy("run_id").agg(F.max("loadable").alias("succeeded"))
    days = starts.join(successes, "run_id", "left").groupBy("day").agg(
        F.coalesce(F.max("succeeded"), F.lit(False)).alias("good"), F.count(F.lit(1)).alias("runs"))
    calendar = Window.orderBy("day")
    # A stretch begins after a good day, and all days up to the next good one belong to it.
    marked = days.withColumn("stretch", F.sum(F.col("good").cast("int")).over(calendar))
    stretches = marked.groupBy("stretch").agg(
        F.max(F.when(F.col("good"), F.col("day"))).alias("good_day"), F.min("day").alias("start"), F.max("day").alias("end"),
        F.coalesce(F.sum(F.when(~F.col("good"), F.col("runs"))), F.lit(0)).alias("failed_runs"))
    next_good = F.lead("good_day").over(Window.orderBy("stretch"))
    spans = stretches.select(
        F.coalesce(F.date_add("good_day", 1), F.col("start")).alias("first_day"),
        F.coalesce(F.date_sub(next_good, 1), F.col("end")).alias("last_day"), "failed_runs")
    return spans.select("first_day", "last_day", (F.date_diff("last_day", "first_day") + 1).alias("days"),
                        "failed_runs").filter(F.col("days") > 0)


def failing_statements(payloads: DataFrame) -> DataFrame:
    """Company statements whose last request failed: for how long, with which error, and when they last worked."""
    eff = Q.effective(Q.decode(Q.statement_rows(payloads)).select(
        *Q.REQUEST_KEYS, "payload_id", "attempt", "requested_at", "loadable", "outcome", "reason"))
    at = F.struct("requested_at", "payload_id")
    statement = Window.partitionBy("ticker", "function")
    since = eff.withColumn("loaded", F.max(F.when(F.col("loadable"), at)).over(statement)).filter(
        F.col("loaded").isNull() | (at > F.col("loaded")))
    return since.groupBy("ticker", "function").agg(
        F.count(F.lit(1)).alias("failures"), F.min("requested_at").alias("failing_since"),
        F.max_by(F.struct("outcome", "reason"), at).alias("last"),
        F.max("loaded.requested_at").alias("last_loaded_at")).select(
        "ticker", "function", "failures", "failing_since", F.col("last.outcome").alias("last_outcome"),
        F.col("last.reason").alias("last_reason"), "last_loaded_at")


def retry_effectiveness(payloads: DataFrame) -> DataFrame:
    """Per statement function: throttled first attempts, retries, recoveries, repeated throttles."""
    decoded = Q.decode(Q.statement_rows(payloads)).select(
        *Q.REQUEST_KEYS, "attempt", Q.throttled_flag().alias("throttled"), "loadable")
    per_request = decoded.groupBy(*Q.REQUEST_KEYS).agg(
        F.max(F.when(F.col("attempt") == 1, F.col("throttled"))).alias("t1"),
        F.max(F.col("attempt") == 2).alias("retried"),
        F.max(F.when(F.col("attempt") == 2, F.col("loadable"))).alias("a2_loadable"),
        F.max(F.when(F.col("attempt") == 2, F.col("throttled"))).alias("a2_throttled"))
    t1 = F.coalesce(F.col("t1"), F.lit(False))
    retried = t1 & F.col("retried")
    return per_request.groupBy("function").agg(
        F.count(F.when(t1, F.lit(1))).alias("throttled_first"),
        F.count(F.when(retried, F.lit(1))).alias("retried"),
        F.count(F.when(retried & F.coalesce(F.col("a2_loadable"), F.lit(False)), F.lit(1))).alias("recovered"),
        F.count(F.when(retried & F.coalesce(F.col("a2_throttled"), F.lit(False)), F.lit(1))).alias("throttled_again"))


def outcomes_daily(payloads: DataFrame) -> DataFrame:
    """Effective statement responses per day of request, function and outcome."""
    eff = Q.effective(Q.decode(Q.statement_rows(payloads)).select(
        *Q.REQUEST_KEYS, "payload_id", "attempt", "requested_at", "outcome"))
    return eff.groupBy(F.to_date("requested_at").alias("day"), "function", "outcome").agg(
        F.count(F.lit(1)).alias("responses"))


def call_budget(payloads: DataFrame, quota: int = C.DAILY_CALL_QUOTA) -> DataFrame:
    """Calls per calendar day against the daily quota."""
    per_day = payloads.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count_distinct("payload_id").alias("calls"),
        F.count_distinct(F.when(F.col("function") != C.OVERVIEW, F.col("payload_id"))).alias("statement_calls"))
    return per_day.select("day", "calls", "statement_calls", (F.col("calls") > quota).alias("over_quota"),
                          F.greatest(F.col("calls") - quota, F.lit(0)).cast("bigint").alias("excess"))


def late_arrivals(payloads: DataFrame, limit_seconds: int = C.LATE_AFTER_SECONDS) -> DataFrame:
    """Responses that landed more than ``limit_seconds`` after they were requested."""
    lag = lateness_micros()
    late = payloads.filter(lag > F.lit(limit_seconds * 1_000_000)).select(
        "payload_id", "run_id", "ticker", "function", "requested_at", "landed_at",
        F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))
    return late.dropDuplicates(["payload_id"])


def compact_landing(payloads: DataFrame) -> DataFrame:
    """One row per distinct response with the number of times it was delivered."""
    cols = [c for c in payloads.columns if c != "payload_id"]
    grouped = payloads.groupBy("payload_id").agg(
        F.any_value(F.struct(*cols)).alias("r"), F.count(F.lit(1)).cast("int").alias("repeats"))
    return grouped.select("payload_id", *[F.col(f"r.{c}").alias(c) for c in cols], "repeats")


def monthly_active_tickers(payloads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tickers per month with a non-empty loaded statement (HyperLogLog++).

    The success test is a condition inside the aggregate rather than a filter:
    a filter on decoded fields would be pushed below the decode projection,
    evaluating the JSON parse in the scan, once per reference.
    """
    decoded = Q.decode(Q.statement_rows(payloads))
    ok = F.col("loadable") & (F.col("report_count") > 0)
    per_month = decoded.groupBy(F.trunc(F.to_date("requested_at"), "month").alias("month")).agg(
        F.approx_count_distinct(F.when(ok, F.col("ticker")), rsd).alias("active_tickers"))
    return per_month.filter(F.col("active_tickers") > 0)
