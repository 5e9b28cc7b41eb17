"""Presentation tables: the KPI matrix as text, chart series and company labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import constants as C
from ledgerline.functions.formatting import kpi_text, period_label
from ledgerline.operators.kpis import kpis_long
from ledgerline.operators.sequence import with_sequence


def kpi_matrix_long(kpis: DataFrame) -> DataFrame:
    """Each KPI of each company period as display text, long and ready to pivot by period."""
    return kpis_long(kpis).select(
        "ticker", "kpi", F.col("kpi_order").cast("int").alias("kpi_order"),
        period_label(F.col("fiscal_date_ending")).alias("period"),
        kpi_text(F.col("kpi"), F.col("value")).alias("text"))


def kpi_matrix_wide(matrix_long: DataFrame, periods: list[str]) -> DataFrame:
    """The long matrix pivoted to one column per period, for a bounded list of periods."""
    return (matrix_long.groupBy("ticker", "kpi", "kpi_order").pivot("period", periods)
            .agg(F.first("text")))


def company_matrices(kpis: DataFrame) -> DataFrame:
    """The KPI matrix of every company: KPIs as rows, that company's own periods across.

    (ticker, kpi, company_order, kpi_order, periods, texts), where ``periods``
    and ``texts`` are lists of one length in order of time. Each company is
    gathered once, with one entry per period, and then laid out per KPI.
    """
    cells = F.struct("fiscal_date_ending", "company_name", *[
        kpi_text(F.lit(k), F.col(k)).alias(k) for k in C.KPI_COLUMNS])
    per_company = kpis.groupBy("ticker").agg(F.sort_array(F.collect_list(cells)).alias("cells"))
    placed = with_sequence(per_company, ["ticker"], "company_order")
    rows = F.array(*[F.struct(F.lit(k).alias("kpi"), F.lit(i).alias("kpi_order"),
                              F.col(f"cells.{k}").alias("texts")) for i, k in enumerate(C.KPI_COLUMNS, 1)])
    periods = F.transform("cells.fiscal_date_ending", period_label)
    laid_out = placed.select("ticker", F.col("company_order").cast("int"), periods.alias("periods"), F.inline(rows))
    return laid_out.select("ticker", "kpi", "company_order", "kpi_order", "periods", "texts")


def matrix_of_company(matrices: DataFrame, ticker: str) -> DataFrame:
    """One company's matrix with a column per fiscal period, ascending; no column for an unknown ticker.

    Only the list of periods reaches the Spark driver, as column names. Periods
    that occur under two company names are told apart by their place.
    """
    rows = matrices.filter(F.col("ticker") == F.lit(ticker))
    first = rows.select("periods").first()
    periods = first["periods"] if first else []
    labels = [p if periods.count(p) == 1 else f"{p} ({i + 1})" for i, p in enumerate(periods)]
    return rows.orderBy("kpi_order").select("kpi", *[F.col("texts")[i].alias(p) for i, p in enumerate(labels)])


def chart_series(kpis: DataFrame) -> DataFrame:
    """Chart-ready series: one value per company, date and KPI, nulls kept."""
    chart_of = F.create_map(*[F.lit(x) for pair in C.KPI_CHARTS for x in pair])
    return kpis_long(kpis).select(
        "ticker", "fiscal_date_ending", chart_of[F.col("kpi")].alias("chart"),
        F.col("kpi").alias("series"), "value")


def company_labels(wide: DataFrame) -> DataFrame:
    """Heading label per ticker: the name on its earliest period, then the ticker in parentheses."""
    per_ticker = wide.groupBy("ticker").agg(
        F.min_by("company_name", F.struct("fiscal_date_ending", "company_name")).alias("company_name"))
    return per_ticker.select("ticker", "company_name",
                             F.concat(F.col("company_name"), F.lit(" ("), F.col("ticker"), F.lit(")")).alias("label"))


def facts_of_company(companies: DataFrame, facts: DataFrame, ticker: str | None = None) -> tuple[DataFrame, DataFrame]:
    """One company's dimension rows and facts, cut out before anything is aggregated.

    Without a ticker it is the alphabetically smallest one with a name and a
    dated fact.
    """
    if ticker is None:
        dated = facts.filter(F.col("fiscal_date_ending").isNotNull()).select("company_id")
        shown = companies.filter(F.col("name").isNotNull()).join(dated, F.col("id") == F.col("company_id"), "left_semi")
        chosen = companies.join(shown.agg(F.min("ticker").alias("ticker")), "ticker").select(*companies.columns)
    else:
        chosen = companies.filter(F.col("ticker") == F.lit(ticker))
    return chosen, facts.join(chosen.select(F.col("id").alias("company_id")), "company_id", "left_semi")


def company_view(wide: DataFrame) -> DataFrame:
    """Wide rows in date order, numbered from 1 per company."""
    order = Window.partitionBy("ticker").orderBy("fiscal_date_ending", "company_name")
    return wide.select("ticker", "company_name", "fiscal_date_ending",
                       F.row_number().over(order).cast("int").alias("seq"), *C.WIDE_MEASURES)


def profile_differences(both: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Company periods where the two KPI profiles disagree, and on which KPIs.

    ``both`` is :func:`kpis.both_profile_kpis` output: one row per company
    period with each profile's KPIs and whether the profile keeps the row.
    """
    def disagree(k: str):
        a, b = F.col(f"s_{k}"), F.col(f"w_{k}")
        scale = F.greatest(F.abs(a), F.abs(b), F.lit(1.0))
        agree = (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & (F.abs(a - b) <= F.lit(rel_tol) * scale))
        return ~agree

    kept = both.filter(F.col("fiscal_date_ending").isNotNull() & (F.col("in_snapshot") | F.col("in_warehouse")))
    differing = F.array_sort(F.filter(F.array(*[F.when(disagree(k), F.lit(k)) for k in C.KPI_COLUMNS]),
                                      lambda x: x.isNotNull()))
    paired = F.col("in_snapshot") & F.col("in_warehouse")
    return (kept.select("ticker", "fiscal_date_ending", "in_snapshot", "in_warehouse",
                        F.when(paired, differing).otherwise(F.array().cast("array<string>")).alias("differing"))
            .filter(~paired | (F.size("differing") > 0)))


def sanity_violations(means: DataFrame) -> DataFrame:
    """Company periods whose averaged revenue is negative or below gross profit."""
    rev, gp = F.col("total_revenue"), F.col("gross_profit")
    reasons = F.array_sort(F.filter(F.array(
        F.when(rev.isNotNull() & gp.isNotNull() & (gp > rev), F.lit("gross_above_revenue")),
        F.when(rev.isNotNull() & (rev < 0), F.lit("negative_revenue"))), lambda x: x.isNotNull()))
    return (means.select("ticker", "company_name", "fiscal_date_ending", reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def ticker_choices(wide: DataFrame) -> DataFrame:
    """The companies a dashboard offers, one row per ticker, ascending."""
    return wide.select("ticker").distinct().orderBy("ticker")


def in_display_order(wide: DataFrame) -> DataFrame:
    """Rows by ticker, then period; for final output only (a global sort)."""
    return wide.orderBy("ticker", "fiscal_date_ending")
