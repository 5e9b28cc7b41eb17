"""From landed responses to the rows an insert-if-absent load appends.

Fact key: (ticker, statement_type, fiscal_date_ending, metric_name). Stored
facts are matched through the company dimension by exact ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import constants as C
from ledgerline import schemas
from ledgerline.functions import parsing as P
from ledgerline.operators import reports as R
from ledgerline.operators import responses as Q
from ledgerline.operators.sequence import number_rows, with_sequence

FACT_KEY = ("ticker", "statement_type", "fiscal_date_ending", "metric_name")
STAGED = ("payload_id", "run_id", "ticker", "statement_type", "fiscal_date_ending",
          "metric_name", "metric_value", "report_pos", "requested_at")


def effective_statements(payloads: DataFrame, n: int = C.REPORTS_KEPT) -> DataFrame:
    """Every effective statement response with its load verdict and latest n reports, values parsed.

    Parsing and the top-n cut happen per row before the request exchange, so
    only the kept reports (not the whole body) are shuffled. One decode
    serves both the facts to load and the per-request report.
    """
    decoded = Q.decode(Q.statement_rows(payloads), for_values=True)
    with_kept = R.with_kept_reports(decoded, "annual", "kept", n, when=F.col("loadable"))
    compact = with_kept.select("payload_id", "run_id", "ticker", "function", "attempt", "requested_at",
                               "loadable", "reason", "outcome", "kept")
    return Q.effective(compact)


def effective_kept_reports(payloads: DataFrame, n: int = C.REPORTS_KEPT) -> DataFrame:
    """Effective loadable statement responses with their latest n reports."""
    return effective_statements(payloads, n).filter(F.col("loadable"))


def facts_of(effective_responses: DataFrame) -> DataFrame:
    """One row per (payload_id, fiscal_date_ending, metric_name) of the kept reports."""
    eff = effective_responses.filter(F.col("loadable")).withColumnRenamed("function", "statement_type")
    return R.explode_kept(eff, "kept", ["payload_id", "run_id", "ticker", "statement_type", "requested_at"]).select(
        *STAGED)


def staged_facts(payloads: DataFrame, n: int = C.REPORTS_KEPT) -> DataFrame:
    """One row per (payload_id, fiscal_date_ending, metric_name) of the kept reports."""
    return facts_of(effective_statements(payloads, n))


def stored_fact_keys(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Keys of stored facts with the company's ticker in place of its id."""
    dim = companies.select(F.col("id").alias("company_id"), "ticker")
    return (facts.select("company_id", "statement_type", "fiscal_date_ending", "metric_name")
            .join(dim, "company_id", "inner").select(*FACT_KEY))


def first_arrivals(staged: DataFrame, *before: str) -> DataFrame:
    """Per fact key the value of the first response by requested_at, then payload_id.

    Columns named in ``before`` rank ahead of the request time.

    A min_by aggregate: partial results combine map-side, so a key repeated
    by many responses of a hot ticker shrinks before the shuffle.
    """
    order = F.struct(*before, "requested_at", "payload_id", "report_pos")
    won = staged.groupBy(*FACT_KEY).agg(
        F.min_by(F.struct("metric_value", "payload_id", "report_pos", "run_id"), order).alias("w"))
    return won.select(*FACT_KEY, "w.metric_value", "w.payload_id", "w.report_pos", "w.run_id")


def new_facts(staged: DataFrame, facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Facts whose key is neither stored nor taken by an earlier response."""
    return unstored(first_arrivals(staged), facts, companies)


def unstored(arrived: DataFrame, facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Facts whose key the store lacks.

    Only stored facts dated within the batch's date range can match, so the
    stored side is cut to that range (a scalar from the batch) before it is
    shuffled; the kept reports are the latest few, so most history drops out
    at the scan.
    """
    earliest = arrived.select(F.min("fiscal_date_ending")).scalar()
    candidates = facts.filter(F.col("fiscal_date_ending") >= earliest)
    return arrived.join(stored_fact_keys(candidates, companies), list(FACT_KEY), "left_anti")


def overview_names(payloads: DataFrame) -> DataFrame:
    """Per ticker the name from its earliest effective overview (Name even when null, else ticker)."""
    o = Q.overview_rows(payloads).withColumn(
        "_doc", P.only_element(P.read_object(F.col("body"), schemas.FLAT_OBJECT)))
    doc = F.col("_doc")
    has_name = F.coalesce(F.map_contains_key(doc, "Name"), F.lit(False))
    named = o.select("payload_id", "run_id", "ticker", "function", "attempt", "requested_at",
                     F.when(has_name, doc["Name"]).otherwise(F.col("ticker")).alias("name"))
    eff = Q.effective(named)
    return eff.groupBy("ticker").agg(
        F.min_by(F.struct("name"), F.struct("requested_at", "payload_id")).alias("o")).select(
        "ticker", F.col("o.name").alias("name"), F.lit(True).alias("has_overview"))


def new_companies(payloads: DataFrame, companies: DataFrame) -> DataFrame:
    """Rows to append for tickers seen in responses but not registered, named from their overviews."""
    seen = payloads.groupBy("ticker").agg(F.min("requested_at").alias("first_seen_at"))
    unseen = seen.join(companies.select("ticker"), "ticker", "left_anti")
    named = unseen.join(overview_names(payloads), "ticker", "left").select(
        "ticker", "first_seen_at",
        F.when(F.col("has_overview"), F.col("name")).otherwise(F.col("ticker")).alias("name"))
    return company_rows(named, companies)


def company_rows(unseen: DataFrame, companies: DataFrame) -> DataFrame:
    """Company rows for unregistered tickers (ticker, first_seen_at, name).

    Ids continue after the largest stored id, in order of first sight, then
    ticker. Stored companies are never renamed.
    """
    base = F.coalesce(companies.select(F.max("id")).scalar(), F.lit(0))
    numbered = with_sequence(unseen, ["first_seen_at", "ticker"], "id", base)
    return numbered.select("id", "ticker", "name", F.lit(None).cast("timestamp_ntz").alias("last_synced_at"))


def fact_rows_for_store(new: DataFrame, companies: DataFrame, facts: DataFrame) -> DataFrame:
    """New facts shaped as store rows: fact ids after the largest stored id, company id by ticker.

    ``new`` must be materialised: ids are numbered in its own partition order
    (no sort), before the company join, so a retried task numbers the same
    rows the same way.
    """
    base = F.coalesce(facts.select(F.max("id")).scalar(), F.lit(0))
    numbered = number_rows(new, "id", base)
    dim = companies.groupBy("ticker").agg(F.min("id").alias("company_id"))
    keyed = numbered.join(dim, "ticker", "inner")
    return keyed.select("id", "company_id", "statement_type", "fiscal_date_ending", "metric_name", "metric_value")


def request_report(effective_responses: DataFrame, new: DataFrame) -> DataFrame:
    """Per statement request: loadable, reason, and how many new facts it added."""
    requests = effective_responses.select(*Q.REQUEST_KEYS, "payload_id", "loadable", "reason")
    added = new.groupBy("payload_id").agg(F.count(F.lit(1)).alias("new_rows"))
    return requests.join(added, "payload_id", "left").select(
        "run_id", "ticker", F.col("function").alias("statement_type"), "loadable", "reason",
        F.when(F.col("loadable"), F.coalesce("new_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("new_rows"))


def load_counts(effective_responses: DataFrame, new: DataFrame) -> DataFrame:
    """New facts per ticker and statement type, zero included, with per-ticker subtotals and the run total.

    A rollup over the loadable requests left-joined to the new facts; the
    grand-total row (both keys null) is always present, 0 for an empty load.
    """
    loadable = (effective_responses.filter(F.col("loadable"))
                .select("payload_id", "ticker", F.col("function").alias("statement_type")))
    added = new.select("payload_id", "metric_name")
    rolled = (loadable.join(added, "payload_id", "left")
              .rollup("ticker", "statement_type")
              .agg(F.count("metric_name").alias("new_rows"), F.grouping_id().alias("level")))
    total = new.agg(F.count(F.lit(1)).alias("new_rows")).select(
        F.lit(None).cast("string").alias("ticker"), F.lit(None).cast("string").alias("statement_type"),
        F.col("new_rows"), F.lit(3).alias("level"))
    return (rolled.filter(F.col("level") < 3).unionByName(total)
            .select("ticker", "statement_type", F.col("level").cast("int").alias("level"), "new_rows"))
