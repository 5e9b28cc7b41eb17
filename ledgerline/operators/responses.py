"""Landed responses: exact-repeat removal, retry resolution and classification.

A request is (run_id, ticker, function). Its effective response is attempt 2
when the throttled first attempt was retried, else attempt 1. Exact repeat
deliveries share a payload_id and are identical, so ranking by
(attempt desc, payload_id) and keeping the first row also drops repeats.

Bodies are decoded before any shuffle: callers derive the compact columns
they need (flags, kept reports) per row, and only those cross the exchange
that picks effective responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import constants as C
from ledgerline import schemas
from ledgerline.functions import parsing as P

REQUEST_KEYS = ("run_id", "ticker", "function")
META = ("payload_id", "run_id", "ticker", "function", "attempt", "requested_at", "landed_at")


def statement_rows(payloads: DataFrame) -> DataFrame:
    """Responses of the three statement functions (the filter reaches the scan)."""
    return payloads.filter(F.col("function").isin(*C.STATEMENT_TYPES))


def overview_rows(payloads: DataFrame) -> DataFrame:
    return payloads.filter(F.col("function") == C.OVERVIEW)


def decode(payloads: DataFrame, for_values: bool = False) -> DataFrame:
    """Add the decoded statement document and the flags every later step uses.

    Steps that use the reports' values need ``for_values``, which keeps JSON
    numbers apart from text; searching the bodies for numbers costs more than
    parsing them, so other steps leave it out.

    Columns added: is_json, information, error_message, annual (the
    annualReports list, null unless the body is a JSON object holding one),
    loadable, reason, outcome, report_count.
    """
    body = F.col("body")
    if for_values:
        body = F.when(body.contains("annualReports"), P.with_numbers_marked(body)).otherwise(body)
    listed = payloads.withColumn("_list", P.read_object(body, schemas.STATEMENT_BODY))
    with_doc = listed.withColumn("_doc", P.only_element(F.col("_list")))
    doc = F.col("_doc")
    # A report list that the typed parse rejects holds something else than
    # objects: read again as text, each element becomes a report or null.
    texts = F.get(P.read_object(body, schemas.STATEMENT_BODY_TEXT), F.lit(0))["annualReports"]
    reports = F.transform(texts, lambda e: F.from_json(e, schemas.FLAT_OBJECT))
    annual = F.when(doc.isNotNull(), F.coalesce(doc["annualReports"], reports))
    out = with_doc.select(*payloads.columns, doc.isNotNull().alias("is_json"),
                          P.unmarked(doc["Information"]).alias("information"),
                          P.unmarked(doc.getField("Error Message")).alias("error_message"), annual.alias("annual"))
    loadable = F.col("annual").isNotNull()
    reason = (F.when(loadable, F.lit(None).cast("string"))
              .when(F.col("information").isNotNull(), F.col("information"))
              .when(F.col("error_message").isNotNull(), F.col("error_message"))
              .otherwise(F.lit(C.NO_DATA_REASON)))
    return out.select("*", loadable.alias("loadable"), reason.alias("reason"),
                      F.when(loadable, F.size("annual")).alias("report_count")).withColumn(
        "outcome", classify_outcome(F.col("loadable"), F.col("report_count"), F.col("reason"),
                                    F.col("information"), F.col("error_message")))


def classify_outcome(loadable: Column, report_count: Column, reason: Column,
                     information: Column, error_message: Column) -> Column:
    """loaded / empty / throttled / notice / error / no_data."""
    return (F.when(loadable & (report_count > 0), F.lit("loaded"))
            .when(loadable, F.lit("empty"))
            .when(P.is_throttle_notice(reason), F.lit("throttled"))
            .when(information.isNotNull(), F.lit("notice"))
            .when(error_message.isNotNull(), F.lit("error"))
            .otherwise(F.lit("no_data")))


def body_outcome(decoded: DataFrame) -> Column:
    """Outcome of a response's own body: a throttle is an Information text with the marker."""
    return (F.when(F.col("loadable") & (F.col("report_count") > 0), F.lit("loaded"))
            .when(F.col("loadable"), F.lit("empty"))
            .when(P.is_throttle_notice(F.col("information")), F.lit("throttled"))
            .when(F.col("information").isNotNull(), F.lit("notice"))
            .when(F.col("error_message").isNotNull(), F.lit("error"))
            .otherwise(F.lit("no_data")))


def effective(responses: DataFrame, keys: tuple[str, ...] = REQUEST_KEYS) -> DataFrame:
    """One row per request: the latest attempt, exact repeats removed.

    Partitioned by the full request key, so a hot ticker spreads over its runs
    and functions; the top-1 filter is applied before the shuffle as well.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("attempt").desc(), F.col("payload_id"))
    return (responses.withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") == 1).drop("_rank"))


def distinct_responses(payloads: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact repeats once. With ``columns`` only those travel through the shuffle."""
    cols = columns or payloads.columns
    if "payload_id" not in cols:
        cols = ["payload_id", *cols]
    return payloads.select(*cols).dropDuplicates(["payload_id"])


def throttled_flag() -> Column:
    return F.col("is_json") & P.is_throttle_notice(F.col("information"))


def resolve_retries(payloads: DataFrame) -> DataFrame:
    """Per request: was attempt 1 throttled, which response is effective, is a retry missing."""
    decoded = decode(payloads).select(*REQUEST_KEYS, "payload_id", "attempt", throttled_flag().alias("throttled"))
    per = decoded.groupBy(*REQUEST_KEYS).agg(
        F.max(F.when(F.col("attempt") == 1, F.col("throttled"))).alias("throttled"),
        F.max_by("payload_id", F.struct(F.col("attempt"), -F.col("payload_id"))).alias("effective_payload_id"),
        F.max((F.col("attempt") == 2)).alias("has_retry"),
        F.count_distinct("attempt").cast("int").alias("attempts"))
    throttled = F.coalesce(F.col("throttled"), F.lit(False))
    return per.select(*REQUEST_KEYS, throttled.alias("throttled"), "effective_payload_id",
                      (throttled & ~F.col("has_retry")).alias("retry_missing"), "attempts")


def classify(payloads: DataFrame) -> DataFrame:
    """Gate each effective statement response: loadable or the reason a load fails."""
    eff = effective(decode(statement_rows(payloads)).select(
        *REQUEST_KEYS, "payload_id", "attempt", "loadable", "reason", "outcome"))
    return eff.select(*REQUEST_KEYS, "payload_id", "loadable", "reason", "outcome")


def scan_statements(payloads: DataFrame) -> DataFrame:
    """Typed fields of every distinct statement response."""
    d = decode(statement_rows(payloads))
    return distinct_responses(d.select(
        "payload_id", "run_id", "ticker", "function", "attempt", "is_json",
        F.when(F.col("loadable"), F.col("report_count")).cast("int").alias("report_count"),
        "information", "error_message"))


def scan_overviews(payloads: DataFrame) -> DataFrame:
    """Decoded overview responses and the name a new company would get."""
    o = overview_rows(payloads)
    o = o.withColumn("_doc", P.only_element(P.read_object(F.col("body"), schemas.FLAT_OBJECT)))
    doc = F.col("_doc")
    is_json = doc.isNotNull()
    has_name = is_json & F.coalesce(F.map_contains_key(doc, "Name"), F.lit(False))
    out = o.select("payload_id", "ticker", is_json.alias("is_json"), has_name.alias("has_name"),
                   F.when(has_name, doc["Name"]).otherwise(F.col("ticker")).alias("name"),
                   F.when(is_json, doc["Sector"]).alias("sector"))
    return out.dropDuplicates(["payload_id"])
