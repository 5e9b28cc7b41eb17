"""Dashboard jobs: wide tables, KPIs in both profiles, report and chart tables.

Two pivot profiles exist. ``snapshot`` (the deployed dashboard) averages each
input over all statement types and keeps every period; ``warehouse`` (the first
dashboard) takes a conditional maximum with a zero default and keeps only
periods with positive revenue. They disagree wherever net income differs
between statements or a measure is negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import kpis as kpi_ops
from ledgerline.operators import pivot, report
from ledgerline.sources.store import Store

PROFILES = ("snapshot", "warehouse")


def snapshot_kpis(facts: DataFrame, companies: DataFrame) -> DataFrame:
    return kpi_ops.kpis_from_wide(pivot.mean_inputs(facts, companies), guard_growth=True)


def warehouse_kpis(facts: DataFrame, companies: DataFrame) -> DataFrame:
    return kpi_ops.kpis_from_wide(pivot.max_inputs(facts, companies), guard_growth=False)


def profile_kpis(facts: DataFrame, companies: DataFrame, profile: str = "snapshot") -> DataFrame:
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    return (snapshot_kpis if profile == "snapshot" else warehouse_kpis)(facts, companies)


def kpis_snapshot(spark: SparkSession, store_dir: str) -> DataFrame:
    """Five KPIs per company period from the mean pivot (deployed dashboard)."""
    store = Store(spark, store_dir)
    return snapshot_kpis(store.facts(), store.companies())


def kpis_warehouse(spark: SparkSession, store_dir: str) -> DataFrame:
    """Five KPIs per company period from the conditional-maximum pivot, positive revenue only."""
    store = Store(spark, store_dir)
    return warehouse_kpis(store.facts(), store.companies())


def wide_metrics_mean(spark: SparkSession, store_dir: str) -> DataFrame:
    """The six KPI inputs per company period, averaged across statements, missing as 0."""
    store = Store(spark, store_dir)
    return pivot.mean_inputs(store.facts(), store.companies())


def wide_metrics_max(spark: SparkSession, store_dir: str) -> DataFrame:
    """The six KPI inputs per company period by conditional maximum, positive revenue only."""
    store = Store(spark, store_dir)
    return pivot.max_inputs(store.facts(), store.companies())


def metric_means_long(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every metric's mean per company period, long, with the column name a pivot would give."""
    store = Store(spark, store_dir)
    return pivot.metric_means(store.facts(), store.companies())


def kpi_report(spark: SparkSession, store_dir: str, profile: str = "snapshot") -> DataFrame:
    """The KPI matrix of every company as display text, long form."""
    store = Store(spark, store_dir)
    return report.kpi_matrix_long(profile_kpis(store.facts(), store.companies(), profile))


def kpi_matrix_wide(spark: SparkSession, store_dir: str) -> DataFrame:
    """The KPI matrix of every company in wide form; :func:`report.matrix_of_company` delivers one of them."""
    store = Store(spark, store_dir)
    return report.company_matrices(snapshot_kpis(store.facts(), store.companies()))


def kpi_chart_series(spark: SparkSession, store_dir: str) -> DataFrame:
    """Margins, current ratio and growth as chart series for all companies."""
    store = Store(spark, store_dir)
    return report.chart_series(snapshot_kpis(store.facts(), store.companies()))


def company_labels(spark: SparkSession, store_dir: str) -> DataFrame:
    """Dashboard heading per ticker: earliest-period name and the ticker in parentheses."""
    store = Store(spark, store_dir)
    return report.company_labels(pivot.mean_inputs(store.facts(), store.companies()))


def company_wide_view(spark: SparkSession, store_dir: str, ticker: str | None = None) -> DataFrame:
    """One company's wide rows in date order (default: the smallest ticker)."""
    store = Store(spark, store_dir)
    companies, facts = report.facts_of_company(store.companies(), store.facts(), ticker)
    return report.company_view(pivot.mean_inputs(facts, companies))


def profile_disagreement(spark: SparkSession, store_dir: str) -> DataFrame:
    """Company periods where the snapshot and warehouse KPIs differ, with the KPIs concerned."""
    store = Store(spark, store_dir)
    both = kpi_ops.both_profile_kpis(pivot.both_profiles(store.facts(), store.companies()))
    return report.profile_differences(both)


def sanity_checks(spark: SparkSession, store_dir: str) -> DataFrame:
    """Company periods whose averaged revenue is negative or below gross profit."""
    store = Store(spark, store_dir)
    return report.sanity_violations(pivot.input_means(store.facts(), store.companies()))


# Reference SQL (DuckDB dialect) over views named like the store tables.

_JOINED_SQL = """
    SELECT c.ticker, c.name AS company_name, f.fiscal_date_ending, f.metric_name, f.metric_value
    FROM financial_statements f JOIN companies c ON f.company_id = c.id
    WHERE c.name IS NOT NULL AND f.fiscal_date_ending IS NOT NULL"""

_MEAN_WIDE_SQL = f"""
    SELECT ticker, company_name, fiscal_date_ending,
      coalesce(avg(metric_value) FILTER (WHERE metric_name = 'totalRevenue'), 0)::DOUBLE AS total_revenue,
      coalesce(avg(metric_value) FILTER (WHERE metric_name = 'grossProfit'), 0)::DOUBLE AS gross_profit,
      coalesce(avg(metric_value) FILTER (WHERE metric_name = 'operatingIncome'), 0)::DOUBLE AS operating_income,
      coalesce(avg(metric_value) FILTER (WHERE metric_name = 'netIncome'), 0)::DOUBLE AS net_income,
      coalesce(avg(metric_value) FILTER (WHERE metric_name = 'totalCurrentAssets'), 0)::DOUBLE AS total_current_assets,
      coalesce(avg(metric_value) FILTER (WHERE metric_name = 'totalCurrentLiabilities'), 0)::DOUBLE AS total_current_liabilities
    FROM ({_JOINED_SQL}) j GROUP BY ticker, company_name, fiscal_date_ending"""

WIDE_METRICS_MEAN_SQL = _MEAN_WIDE_SQL

SNAPSHOT_KPIS_SQL = f"""
WITH w AS ({_MEAN_WIDE_SQL}),
g AS (SELECT *, CASE WHEN total_revenue = 0 THEN 1e-9 ELSE total_revenue END AS rev,
             CASE WHEN total_current_liabilities = 0 THEN 1e-9 ELSE total_current_liabilities END AS liab FROM w)
SELECT ticker, company_name, fiscal_date_ending,
  gross_profit / rev * 100 AS gross_margin_pct,
  operating_income / rev * 100 AS operating_margin_pct,
  net_income / rev * 100 AS net_margin_pct,
  total_current_assets / liab AS current_ratio,
  (rev / lag(rev) OVER (PARTITION BY ticker ORDER BY fiscal_date_ending, company_name) - 1) * 100 AS revenue_yoy_growth_pct
FROM g
"""

METRIC_MEANS_LONG_SQL = f"""
SELECT ticker, company_name, fiscal_date_ending, metric_name,
       replace(replace(metric_name, ' ', '_'), '-', '_') AS column_name,
       avg(metric_value)::DOUBLE AS mean_value
FROM ({_JOINED_SQL}) j
GROUP BY ticker, company_name, fiscal_date_ending, metric_name
"""

KPI_CHART_SERIES_SQL = f"""
WITH k AS ({SNAPSHOT_KPIS_SQL})
SELECT ticker, fiscal_date_ending, 'margins' AS chart, 'gross_margin_pct' AS series, gross_margin_pct AS value FROM k
UNION ALL SELECT ticker, fiscal_date_ending, 'margins', 'operating_margin_pct', operating_margin_pct FROM k
UNION ALL SELECT ticker, fiscal_date_ending, 'margins', 'net_margin_pct', net_margin_pct FROM k
UNION ALL SELECT ticker, fiscal_date_ending, 'current_ratio', 'current_ratio', current_ratio FROM k
UNION ALL SELECT ticker, fiscal_date_ending, 'revenue_growth', 'revenue_yoy_growth_pct', revenue_yoy_growth_pct FROM k
"""

COMPANY_LABELS_SQL = f"""
SELECT ticker, arg_min(company_name, fiscal_date_ending) AS company_name,
       arg_min(company_name, fiscal_date_ending) || ' (' || ticker || ')' AS label
FROM ({_MEAN_WIDE_SQL}) w GROUP BY ticker
"""

COMPANY_WIDE_VIEW_SQL = f"""
WITH w AS ({_MEAN_WIDE_SQL})
SELECT ticker, company_name, fiscal_date_ending,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY fiscal_date_ending) AS INTEGER) AS seq,
       total_revenue, gross_profit, operating_income, net_income, total_current_assets, total_current_liabilities
FROM w WHERE ticker = (SELECT min(ticker) FROM w)
"""

SANITY_CHECKS_SQL = f"""
WITH m AS (
  SELECT ticker, company_name, fiscal_date_ending,
         avg(metric_value) FILTER (WHERE metric_name = 'totalRevenue') AS rev,
         avg(metric_value) FILTER (WHERE metric_name = 'grossProfit') AS gp
  FROM ({_JOINED_SQL}) j GROUP BY ticker, company_name, fiscal_date_ending),
r AS (
  SELECT ticker, company_name, fiscal_date_ending,
         list_filter([CASE WHEN rev IS NOT NULL AND gp IS NOT NULL AND gp > rev THEN 'gross_above_revenue' END,
                      CASE WHEN rev < 0 THEN 'negative_revenue' END], lambda x: x IS NOT NULL) AS reasons
  FROM m)
SELECT * FROM r WHERE len(reasons) > 0
"""
