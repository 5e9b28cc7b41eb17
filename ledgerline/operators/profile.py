"""Profiles and audits of the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import constants as C


def _dated(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("fiscal_date_ending").isNotNull())


def statement_presence(facts: DataFrame) -> DataFrame:
    """Which of the three statements each stored company period holds (exact dates)."""
    flags = [F.max(F.col("statement_type") == F.lit(t)).alias(a) for t, a in
             zip(C.STATEMENT_TYPES, ("has_income", "has_balance", "has_cashflow"))]
    per = _dated(facts).groupBy("company_id", "fiscal_date_ending").agg(*flags)
    return per.withColumn("complete", F.col("has_income") & F.col("has_balance") & F.col("has_cashflow"))


def distinct_periods(facts: DataFrame) -> DataFrame:
    """Distinct (company_id, fiscal_date_ending) pairs with a date."""
    return _dated(facts).select("company_id", "fiscal_date_ending").distinct()


def fiscal_calendar(facts: DataFrame) -> DataFrame:
    """Per company: periods, latest date, its month, month changes and distinct month-days."""
    periods = distinct_periods(facts)
    order = Window.partitionBy("company_id").orderBy("fiscal_date_ending")
    steps = periods.select(
        "company_id", "fiscal_date_ending",
        (F.month("fiscal_date_ending") != F.month(F.lag("fiscal_date_ending").over(order))).alias("changed"))
    return steps.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("periods"),
        F.max("fiscal_date_ending").alias("latest_date"),
        F.count(F.when(F.col("changed"), F.lit(1))).alias("month_changes"),
        F.count_distinct(F.month("fiscal_date_ending"), F.dayofmonth("fiscal_date_ending")).alias("distinct_month_days"),
    ).select("company_id", "periods", "latest_date", F.month("latest_date").alias("year_end_month"),
             "month_changes", "distinct_month_days")


def period_gaps(facts: DataFrame) -> DataFrame:
    """Days between each company's consecutive stored periods, numbered from the second."""
    order = Window.partitionBy("company_id").orderBy("fiscal_date_ending")
    seq = distinct_periods(facts).select(
        "company_id", "fiscal_date_ending",
        F.lag("fiscal_date_ending").over(order).alias("previous_date"),
        F.row_number().over(order).cast("int").alias("seq"))
    return (seq.filter(F.col("previous_date").isNotNull())
            .select("company_id", "fiscal_date_ending", "previous_date",
                    F.datediff("fiscal_date_ending", "previous_date").cast("int").alias("gap_days"), "seq"))


def company_coverage(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company: facts, periods, statements and date range held by the store.

    Facts are first counted per (company, statement, period), a combining
    aggregate that shrinks the table by its metrics per period; the distinct
    counts then run over those few rows instead of expanding every fact.
    """
    cells = facts.groupBy("company_id", "statement_type", "fiscal_date_ending").agg(
        F.count(F.lit(1)).alias("facts"))
    per = cells.groupBy("company_id").agg(
        F.sum("facts").alias("fact_count"),
        F.count_distinct("fiscal_date_ending").alias("period_count"),
        F.count_distinct("statement_type").alias("statement_count"),
        F.min("fiscal_date_ending").alias("first_date"),
        F.max("fiscal_date_ending").alias("last_date"))
    joined = companies.select("id", "ticker").join(per, companies["id"] == per["company_id"], "left")
    return joined.select(
        "id", "ticker",
        F.coalesce("fact_count", F.lit(0)).cast("bigint").alias("fact_count"),
        F.coalesce("period_count", F.lit(0)).cast("bigint").alias("period_count"),
        F.coalesce("statement_count", F.lit(0)).cast("int").alias("statement_count"),
        "first_date", "last_date")


def missing_inputs(facts: DataFrame) -> DataFrame:
    """Company periods lacking any of the six KPI inputs, and whether revenue is a stored zero."""
    per = _dated(facts).groupBy("company_id", "fiscal_date_ending").agg(
        *[F.max(F.col("metric_name") == F.lit(n)).alias(f"has_{n}") for n in C.KPI_INPUT_NAMES],
        F.max((F.col("metric_name") == F.lit("totalRevenue")) & (F.col("metric_value") == 0)).alias("zero_revenue"))
    missing = F.array_sort(F.filter(F.array(*[F.when(~F.col(f"has_{n}"), F.lit(n)) for n in C.KPI_INPUT_NAMES]),
                                    lambda x: x.isNotNull()))
    return (per.select("company_id", "fiscal_date_ending", missing.alias("missing"), "zero_revenue")
            .filter(F.size("missing") > 0))


def net_income_mismatch(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Periods whose income-statement and cash-flow net income differ."""
    income, cash = C.STATEMENT_TYPES[0], C.STATEMENT_TYPES[2]
    per = (_dated(facts).filter((F.col("metric_name") == "netIncome") & F.col("statement_type").isin(income, cash))
           .groupBy("company_id", "fiscal_date_ending")
           .agg(F.max(F.when(F.col("statement_type") == income, F.col("metric_value"))).alias("income_value"),
                F.max(F.when(F.col("statement_type") == cash, F.col("metric_value"))).alias("cashflow_value")))
    differing = per.filter(F.col("income_value").isNotNull() & F.col("cashflow_value").isNotNull()
                           & (F.col("income_value") != F.col("cashflow_value")))
    dim = companies.select(F.col("id").alias("company_id"), "ticker")
    return differing.join(dim, "company_id", "left").select(
        "company_id", "ticker", "fiscal_date_ending", "income_value", "cashflow_value",
        (F.col("income_value") - F.col("cashflow_value")).alias("difference"))


def integrity_checks(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Counts of the faults the store's missing constraints would have caught.

    Two passes over the facts: one aggregate per company id (partial counts
    combine map-side, so the company join sees one row per company), and the
    fact-key count, which needs the key shuffle by nature.
    """
    per_company = facts.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count(F.when(F.col("fiscal_date_ending").isNull(), F.lit(1))).alias("null_date"),
        F.count(F.when((F.col("metric_name") == "totalRevenue") & (F.col("metric_value") < 0), F.lit(1)))
        .alias("negative_revenue"),
        F.count(F.when((F.col("metric_name") == "totalRevenue") & (F.col("metric_value") == 0), F.lit(1)))
        .alias("zero_revenue"))
    ids = companies.groupBy(F.col("id").alias("company_id")).agg(F.lit(True).alias("known"))
    both = per_company.join(ids, "company_id", "full_outer")
    fact_checks = both.agg(
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("facts")).otherwise(F.lit(0))), F.lit(0)).alias("orphan_fact"),
        F.coalesce(F.sum(F.coalesce("null_date", F.lit(0))), F.lit(0)).alias("null_date"),
        F.coalesce(F.sum(F.coalesce("negative_revenue", F.lit(0))), F.lit(0)).alias("negative_revenue"),
        F.coalesce(F.sum(F.coalesce("zero_revenue", F.lit(0))), F.lit(0)).alias("zero_revenue"))
    dup_keys = (facts.filter(F.col("fiscal_date_ending").isNotNull())
                .groupBy("company_id", "statement_type", "fiscal_date_ending", "metric_name")
                .agg(F.count(F.lit(1)).alias("n")).agg(F.count(F.when(F.col("n") > 1, F.lit(1))).alias("duplicate_fact_key")))
    dup_tickers = (companies.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.count(F.when(F.col("n") > 1, F.lit(1))).alias("duplicate_ticker")))
    named = companies.join(per_company.select("company_id"), companies["id"] == per_company["company_id"], "left")
    company_checks = named.agg(
        F.count(F.when(F.col("name").isNull(), F.lit(1))).alias("null_company_name"),
        F.count(F.when(F.col("company_id").isNull(), F.lit(1))).alias("company_without_facts"))

    def rows(df: DataFrame, names: list[str]) -> DataFrame:
        stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations"))
                                      for n in names]))
        return df.select(stacked.alias("c")).select("c.check_name", "c.violations")

    parts = [rows(fact_checks, ["orphan_fact", "null_date", "negative_revenue", "zero_revenue"]),
             rows(dup_keys, ["duplicate_fact_key"]), rows(dup_tickers, ["duplicate_ticker"]),
             rows(company_checks, ["null_company_name", "company_without_facts"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
