"""Event-time monitors over the landing stream: hourly outcomes and throttle alerts.

Responses count by request time (event time) when they land at most 24
hours after the request. Arrivals come in landing order, so a response that
passes the lateness rule is never behind the watermark (the latest request
time seen minus 24 hours): the counts do not depend on how the stream is cut
into micro-batches. Exact repeats are dropped with state that expires with
the watermark. Each hourly window is emitted once, when it is final. Bodies
are judged where they are read; only the verdicts are shuffled.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import constants as C
from ledgerline.functions.timeconv import instant_to_wall_clock, wall_clock_to_instant
from ledgerline.operators import responses as Q
from ledgerline.sources.landing import read_landing_stream

log = logging.getLogger(__name__)

CALL_COLUMNS = ("payload_id", "requested_at", "landed_at")


def counted_calls(stream: DataFrame, lateness: str = C.STREAM_LATENESS) -> DataFrame:
    """Calls within the lateness bound, watermarked on request time, exact repeats once."""
    timed = stream.withColumn("event_time", wall_clock_to_instant(F.col("requested_at")))
    on_time = timed.filter(F.col("landed_at") <= F.col("requested_at") + F.expr(f"INTERVAL {lateness}"))
    return (on_time.withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["payload_id"]))


def hourly_outcomes(stream: DataFrame) -> DataFrame:
    """Statement responses per hour of request, function and outcome of their own body.

    Other calls move the watermark too, so they leave only after it, unread.
    """
    statement = F.col("function").isin(*C.STATEMENT_TYPES)
    decoded = Q.decode(stream.withColumn("body", F.when(statement, F.col("body"))))
    judged = decoded.select(*CALL_COLUMNS, "function", Q.body_outcome(decoded).alias("outcome"))
    calls = counted_calls(judged).filter(statement)
    per = calls.groupBy(F.window("event_time", "1 hour").alias("w"), "function", "outcome").agg(
        F.count(F.lit(1)).alias("responses"))
    return per.select(instant_to_wall_clock(F.col("w.start")).alias("window_start"), "function", "outcome",
                      "responses")


def hourly_throttling(stream: DataFrame) -> DataFrame:
    """Calls and throttled calls per hour of request (all functions and attempts)."""
    calls = counted_calls(Q.decode(stream).select(*CALL_COLUMNS, Q.throttled_flag().alias("throttled")))
    per = calls.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("throttled"), F.lit(1))).alias("throttled"))
    return per.select(instant_to_wall_clock(F.col("w.start")).alias("window_start"), "calls", "throttled")


def throttle_alerts(hourly: DataFrame, min_calls: int = 10, threshold: float = 0.5) -> DataFrame:
    """Hours in which throttled calls dominate."""
    share = F.col("throttled") / F.col("calls")
    return (hourly.filter((F.col("calls") >= min_calls) & (share > threshold))
            .select("window_start", "calls", "throttled", share.alias("share")))


def start_outcome_monitor(spark: SparkSession, landing_dir: str, out_path: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append final hourly outcome counts to a Parquet table (exactly once through the file sink log)."""
    counts = hourly_outcomes(read_landing_stream(spark, landing_dir, max_files_per_trigger))
    writer = (counts.writeStream.outputMode("append").format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_throttle_alerts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          min_calls: int = 10, threshold: float = 0.5, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Send one alert per qualifying hour: written per batch (a replay rewrites the same batch) and logged."""
    alerts = throttle_alerts(hourly_throttling(read_landing_stream(spark, landing_dir, max_files_per_trigger)),
                             min_calls, threshold)

    def send(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/alerts/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        sent = spark.read.parquet(path).count()
        if sent:
            log.warning("throttle alert: %d hours with dominating throttles in batch %d (%s)", sent, batch_id, path)

    writer = (alerts.writeStream.outputMode("append").foreachBatch(send)
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
