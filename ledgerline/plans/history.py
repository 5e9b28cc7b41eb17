"""What the source said when: the versions of every fact, and fields that go by a new name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import written
from ledgerline.operators import loading as L
from ledgerline.operators import quality as V
from ledgerline.operators import reports as R
from ledgerline.operators import responses as Q
from ledgerline.session import job_folder
from ledgerline.sources import store as S


def stored_values(store: S.Store) -> DataFrame:
    """The stored value of each dated fact by ticker; of several, that with the smallest id."""
    dim = store.companies().select(F.col("id").alias("company_id"), "ticker")
    return store.facts().filter(F.col("fiscal_date_ending").isNotNull()).join(dim, "company_id").groupBy(
        *L.FACT_KEY).agg(F.min_by("metric_value", "id").alias("metric_value"))


def versions(values: DataFrame) -> DataFrame:
    """Values of fact keys in order of time, each with the span over which it held.

    ``values`` holds the fact key, metric_value, requested_at (null for a
    value older than all responses) and payload_id. A value equal to the one
    before it opens no version; a return to an older value does.
    """
    in_time = Window.partitionBy(*L.FACT_KEY).orderBy(F.col("requested_at").asc_nulls_first(), "payload_id")
    earlier = F.lag("metric_value").over(in_time)
    opened = values.withColumn("_before", earlier).filter(
        F.col("_before").isNull() | (F.col("_before") != F.col("metric_value")))
    return opened.select(*L.FACT_KEY, F.row_number().over(in_time).cast("bigint").alias("version"), "metric_value",
                         F.col("requested_at").alias("valid_from"), F.lead("requested_at").over(in_time).alias("valid_to"))


def fact_versions(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every value that the source has given for every fact, and from when until when it held.

    The stored value comes first, then those of all dated reports, not only
    the latest three. The history is written as a table, by statement type.
    """
    store = S.Store(spark, store_dir)
    landed = L.staged_facts(store.payloads(), R.EVERY_REPORT).select(
        *L.FACT_KEY, "metric_value", "requested_at", "payload_id")
    stored = stored_values(store).select("*", F.lit(None).cast("timestamp_ntz").alias("requested_at"),
                                         F.lit(None).cast("bigint").alias("payload_id"))
    history = versions(stored.unionByName(landed))
    path = f"{out_dir or job_folder(spark, 'fact_versions')}/fact_versions.parquet"
    history.write.mode("overwrite").partitionBy("statement_type").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


def renamed_metric_matches(spark: SparkSession, store_dir: str) -> DataFrame:
    """For each field name that the expected fields lack, the expected metric it most likely replaces.

    A report speaks for a metric whose key it lacks if its unknown field holds
    the very value that another report or the store gives for that metric,
    company, statement and period. The metric with most such reports is named.
    Reports and claims are written as tables, so that few claims are known to
    be few and go to the values of all reports, not those to the claims.
    """
    store = S.Store(spark, store_dir)
    decoded = R.with_numbered(V.with_expected(Q.decode(Q.statement_rows(store.payloads()), for_values=True),
                                              store.expected_metrics()))
    dated = F.transform(R.dated_reports(F.col("numbered")), lambda x: F.struct(
        x["report_pos"].alias("report_pos"), x["fiscal_date_ending"].alias("fiscal_date_ending"),
        R.metric_values(x["report"]).alias("values"), V.unexpected_keys(x["report"]).alias("unknown"),
        F.array_except(V.names("expected_names"), F.map_keys(x["report"])).alias("lacking")))
    reports = written(Q.effective(decoded.select(*Q.REQUEST_KEYS, "payload_id", "attempt", dated.alias("dated"))).select(
        "payload_id", "ticker", F.col("function").alias("statement_type"), F.inline("dated")))

    named = reports.filter(F.size("unknown") > 0).select("*", F.explode("unknown").alias("name")).select(
        "*", F.col("values")[F.col("name")].alias("value")).filter(F.col("value").isNotNull())
    period = ["ticker", "statement_type", "fiscal_date_ending"]
    claim = [*period, "metric_name", "metric_value"]
    claims = written(named.select("payload_id", "report_pos", "name", *period, F.explode("lacking").alias("metric_name"),
                                  F.col("value").alias("metric_value")))
    # Each report is searched for the values claimed in its period; it stays one row until some are found.
    claimed = claims.groupBy(*period).agg(F.collect_set(F.struct("metric_name", "metric_value")).alias("claimed"))
    landed = reports.select(*period, "values").join(claimed, period).select(*period, F.inline(F.filter(
        "claimed", lambda c: F.col("values")[c["metric_name"]] == c["metric_value"])))
    dim = store.companies().select(F.col("id").alias("company_id"), "ticker")
    stored = store.facts().join(dim, "company_id").select(*claim).join(claims.select(*claim).distinct(), claim)
    known = landed.unionByName(stored).distinct()
    # A report counts once, however many values agree.
    backed = claims.join(known, claim).select("statement_type", "name", "metric_name", "payload_id", "report_pos").distinct()
    votes = backed.groupBy("statement_type", "name", "metric_name").agg(F.count(F.lit(1)).alias("matches"))
    best = votes.groupBy("statement_type", "name").agg(
        F.min_by(F.struct("metric_name", "matches"), F.struct(-F.col("matches"), "metric_name")).alias("b"))
    totals = named.groupBy("statement_type", "name").agg(F.count(F.lit(1)).alias("reports"))
    return totals.join(best, ["statement_type", "name"], "left").select(
        "statement_type", F.col("name").alias("metric_name"), "reports", F.col("b.metric_name").alias("replaces"),
        F.coalesce("b.matches", F.lit(0)).alias("matches"))
