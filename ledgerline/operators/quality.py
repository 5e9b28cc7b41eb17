"""The validation layer: report checks, quarantine, schema drift and store audits.

Expected fields come from a small, fixed table (one row per statement field).
It is grouped to one row per statement type, which the adaptive planner
broadcasts by its measured size, so every report is judged inside its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import constants as C
from ledgerline import schemas
from ledgerline.functions import parsing as P
from ledgerline.operators import reports as R
from ledgerline.operators import responses as Q


def expected_by_statement(expected: DataFrame) -> DataFrame:
    """One row per statement type: names of its expected fields, of the required ones and of those holding numbers."""
    fields = expected.dropDuplicates(["metric_name", "statement_type"])
    name = F.col("metric_name")
    return fields.groupBy("statement_type").agg(
        F.collect_list(name).alias("expected_names"),
        F.collect_list(F.when(F.col("required"), name)).alias("required_names"),
        F.collect_list(F.when(F.col("value_kind").isin("amount", "count"), name)).alias("number_names"))


def report_reasons(own: Column, required_names: Column) -> Column:
    """Sorted unique reasons a kept report is quarantined (empty when clean)."""
    missing = F.transform(F.filter(F.coalesce(required_names, F.array().cast("array<string>")),
                                   lambda m: ~F.map_contains_key(own, m)),
                          lambda m: F.concat(F.lit("missing:"), m))
    rev, gp = own["totalRevenue"], own["grossProfit"]
    rules = F.filter(F.array(
        F.when(rev < 0, F.lit("negative_revenue")),
        F.when(rev.isNotNull() & gp.isNotNull() & (gp > rev), F.lit("gross_above_revenue"))),
        lambda x: x.isNotNull())
    return F.array_sort(F.array_distinct(F.concat(missing, rules)))


def judged_reports(payloads: DataFrame, expected: DataFrame, n: int = C.REPORTS_KEPT, whole: bool = False) -> DataFrame:
    """Each kept report of each effective loadable response with its quarantine reasons.

    Columns: payload_id, run_id, ticker, statement_type, requested_at,
    report_pos, fiscal_date_ending, values, reasons, report, quarantined.
    ``values`` leaves out what an earlier report of the same date supplies.
    With ``whole`` it holds all of the report's own values, so that the caller
    can let the earlier *clean* report win, and a quarantined report keeps its
    text as received in ``report`` (null otherwise).

    Reports are judged before the request exchange, so only quarantined ones
    carry their text through it.
    """
    decoded = with_expected(Q.decode(Q.statement_rows(payloads), for_values=True), expected)
    kept = R.with_kept_reports(decoded, "annual", "kept", n, with_own=True, when=F.col("loadable"))
    judged = kept.withColumn("judged", F.transform("kept", lambda r: F.struct(
        r["report_pos"].cast("int").alias("report_pos"), r["fiscal_date_ending"].alias("fiscal_date_ending"),
        r["own" if whole else "values"].alias("values"),
        report_reasons(r["own"], F.col("required_names")).alias("reasons"))))
    any_bad = F.exists("judged", lambda r: F.size(r["reasons"]) > 0) if whole else F.lit(False)
    parsed = F.get(P.read_object(F.col("body"), schemas.STATEMENT_BODY_TEXT), F.lit(0))["annualReports"]
    with_texts = judged.withColumn("parsed", F.when(any_bad, parsed)).withColumn(
        "received", F.when(any_bad, P.reports_as_received(F.col("body"))))
    compact = with_texts.select(
        "payload_id", "run_id", "ticker", "function", "attempt", "requested_at", "loadable",
        F.transform("judged", lambda r: r.withField("report", F.when(F.size(r["reasons"]) > 0, P.same_json(
            F.get(F.col("received"), r["report_pos"]), F.get(F.col("parsed"), r["report_pos"]))))).alias("judged"))
    eff = Q.effective(compact).filter(F.col("loadable")).withColumnRenamed("function", "statement_type")
    return eff.select("payload_id", "run_id", "ticker", "statement_type", "requested_at", F.inline("judged")).withColumn(
        "quarantined", F.size("reasons") > 0)


def judged_facts(judged: DataFrame) -> DataFrame:
    """One row per fact with its supplying report's verdict."""
    return judged.select("payload_id", "run_id", "ticker", "statement_type", "requested_at", "report_pos",
                         "fiscal_date_ending", F.explode("values").alias("metric_name", "metric_value"),
                         "quarantined", "reasons")


def judged_records(records: DataFrame, expected: DataFrame) -> DataFrame:
    """Quarantined reports judged anew, one row per record.

    Adds ``fiscal_date_ending`` (null for a report that is not a JSON object
    or has no valid date), ``values`` and ``reasons``: 'unreadable' alone for
    such a report, else as for a landed one. Earlier reasons are replaced.
    """
    read = records.drop("reasons").withColumn(
        "_doc", P.only_element(P.read_object(P.with_numbers_marked(F.col("report")), schemas.FLAT_OBJECT)))
    parsed = read.withColumn("_fields", P.dedupe_report_keys(F.col("_doc"))).withColumn(
        "fiscal_date_ending", P.parse_fiscal_date(F.col("_fields")[C.DATE_KEY])).withColumn(
        "values", R.metric_values(F.col("_fields")))
    known = parsed.join(expected_by_statement(expected), "statement_type", "left")
    reasons = F.when(F.col("fiscal_date_ending").isNull(), F.array(F.lit("unreadable"))).otherwise(
        report_reasons(F.col("values"), F.col("required_names")))
    return known.select(*records.drop("reasons").columns, "fiscal_date_ending", "values", reasons.alias("reasons"))


def with_expected(decoded: DataFrame, expected: DataFrame) -> DataFrame:
    """Attach each response's expected field names (one row per statement type)."""
    return decoded.join(expected_by_statement(expected), decoded["function"] == F.col("statement_type"),
                        "left").drop("statement_type")


def names(column: str) -> Column:
    """A list of expected names, empty for a statement type without any."""
    return F.coalesce(F.col(column), F.array().cast("array<string>"))


def unexpected_keys(report: Column) -> Column:
    """Keys of a report that its statement's expected fields don't include."""
    return F.array_except(F.map_keys(report), F.concat(names("expected_names"), F.array(F.lit(C.DATE_KEY))))


def schema_violations(payloads: DataFrame, expected: DataFrame, n: int = C.REPORTS_KEPT) -> DataFrame:
    """Missing, unexpected and non-numeric fields of each kept report.

    Reports are judged against their statement's expected fields before the
    request exchange, so only the violations found (not the reports) are
    shuffled.
    """
    decoded = R.with_numbered(with_expected(Q.decode(Q.statement_rows(payloads), for_values=True), expected))

    def tag(names: Column, kind: str) -> Column:
        return F.transform(names, lambda m: F.struct(m.alias("metric_name"), F.lit(kind).alias("kind")))

    def found(report: Column) -> Column:
        non_numeric = F.filter(names("number_names"), lambda m: report[m].isNotNull() & (
            report[m] != F.lit("None")) & P.parse_whole_number(report[m]).isNull())
        return F.concat(tag(F.array_except(names("expected_names"), F.map_keys(report)), "missing"),
                        tag(unexpected_keys(report), "unexpected"), tag(non_numeric, "non_numeric"))

    judged = F.transform(R.latest_of_numbered(F.col("numbered"), n), lambda x: F.struct(
        x["report_pos"].cast("int").alias("report_pos"), found(x["report"]).alias("found")))
    compact = decoded.select("payload_id", "run_id", "ticker", "function", "attempt", "loadable", judged.alias("judged"))
    eff = Q.effective(compact).filter(F.col("loadable")).withColumnRenamed("function", "statement_type")
    per_report = eff.select("payload_id", "ticker", "statement_type", F.explode("judged").alias("r"))
    return per_report.select("payload_id", F.col("r.report_pos").alias("report_pos"), "ticker", "statement_type",
                             F.explode("r.found").alias("v")).select(
        "payload_id", "report_pos", "ticker", "statement_type", "v.metric_name", "v.kind")


def name_drift(payloads: DataFrame, expected: DataFrame) -> DataFrame:
    """Report keys the expected schema does not know, per statement type.

    Unknown keys are picked out of each report against the broadcast expected
    fields before the request exchange; only they are shuffled.
    """
    decoded = with_expected(Q.decode(Q.statement_rows(payloads)), expected)
    compact = decoded.select("payload_id", "run_id", "ticker", "function", "attempt", "requested_at", "loadable",
                             F.transform("annual", unexpected_keys).alias("unknown"))
    eff = Q.effective(compact).filter(F.col("loadable")).withColumnRenamed("function", "statement_type")
    per_key = (eff.select("ticker", "statement_type", "requested_at", F.explode("unknown").alias("k"))
               .select("ticker", "statement_type", "requested_at", F.explode("k").alias("metric_name")))
    return per_key.groupBy("statement_type", "metric_name").agg(
        F.count(F.lit(1)).alias("report_count"), F.count_distinct("ticker").alias("ticker_count"),
        F.min("requested_at").alias("first_seen"))


def alert_counts(judged: DataFrame) -> DataFrame:
    """Per run and reason: quarantined reports and distinct tickers among them."""
    return (judged.filter(F.col("quarantined"))
            .select("run_id", "ticker", "payload_id", "report_pos", F.explode("reasons").alias("reason"))
            .groupBy("run_id", "reason")
            .agg(F.count(F.lit(1)).alias("report_count"), F.count_distinct("ticker").alias("ticker_count")))
