"""The five dashboard KPIs from a wide table of six measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import constants as C
from ledgerline.functions.kpi import growth_pct, pct_of, ratio, zero_guard


def kpis_from_wide(wide: DataFrame, guard_growth: bool = True) -> DataFrame:
    """Margins, current ratio and revenue growth per company period.

    Growth compares each row with the ticker's preceding row by date, whatever
    the gap, and is null on a ticker's first row. The window is partitioned by
    ticker, so each company's series is ordered independently and in parallel;
    a null date sorts last.
    """
    revenue = F.col("total_revenue").cast("double")
    guarded = zero_guard(revenue) if guard_growth else revenue
    by_ticker = Window.partitionBy("ticker").orderBy(F.col("fiscal_date_ending").asc_nulls_last(),
                                                    F.col("company_name").asc_nulls_last())
    return wide.select(
        "ticker", "company_name", "fiscal_date_ending",
        pct_of(F.col("gross_profit"), revenue).alias("gross_margin_pct"),
        pct_of(F.col("operating_income"), revenue).alias("operating_margin_pct"),
        pct_of(F.col("net_income"), revenue).alias("net_margin_pct"),
        ratio(F.col("total_current_assets"), F.col("total_current_liabilities")).alias("current_ratio"),
        growth_pct(guarded, F.lag(guarded).over(by_ticker)).alias("revenue_yoy_growth_pct"),
    )


def kpis_long(kpis: DataFrame) -> DataFrame:
    """One row per KPI row and KPI column, nulls kept: (ticker, date, kpi, kpi_order, value)."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("kpi"), F.lit(i + 1).alias("kpi_order"), F.col(name).alias("value"))
        for i, name in enumerate(C.KPI_COLUMNS)]))
    return kpis.select("ticker", "company_name", "fiscal_date_ending", stacked.alias("k")).select(
        "ticker", "company_name", "fiscal_date_ending", "k.kpi", "k.kpi_order", "k.value")


def _ratios(prefix: str, revenue) -> list:
    col = lambda name: F.col(f"{prefix}{name}")
    return [pct_of(col("gross_profit"), revenue), pct_of(col("operating_income"), revenue),
            pct_of(col("net_income"), revenue), ratio(col("total_current_assets"), col("total_current_liabilities"))]


def both_profile_kpis(wide: DataFrame) -> DataFrame:
    """KPIs of both profiles over a :func:`pivot.both_profiles` row set, with one window.

    Each profile's growth compares with the preceding row that the profile
    keeps: the last non-null revenue among earlier rows where only kept rows
    carry one.
    """
    order = Window.partitionBy("ticker").orderBy(F.col("fiscal_date_ending").asc_nulls_last(),
                                                 F.col("company_name").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    s_rev = zero_guard(F.col("s_total_revenue").cast("double"))
    w_rev = F.col("w_total_revenue").cast("double")
    s_prev = F.last(F.when(F.col("in_snapshot"), s_rev), ignorenulls=True).over(earlier)
    w_prev = F.last(F.when(F.col("in_warehouse"), w_rev), ignorenulls=True).over(earlier)
    names = list(C.KPI_COLUMNS)
    s_vals = _ratios("s_", F.col("s_total_revenue")) + [growth_pct(s_rev, s_prev)]
    w_vals = _ratios("w_", F.col("w_total_revenue")) + [growth_pct(w_rev, w_prev)]
    return wide.select("ticker", "company_name", "fiscal_date_ending", "in_snapshot", "in_warehouse",
                       *[v.alias(f"s_{n}") for n, v in zip(names, s_vals)],
                       *[v.alias(f"w_{n}") for n, v in zip(names, w_vals)])
