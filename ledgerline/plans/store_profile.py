"""Jobs that profile and audit the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import profile
from ledgerline.sources.store import Store


def period_statement_presence(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per stored company period, which of the three statements are present."""
    return profile.statement_presence(Store(spark, store_dir).facts())


def fiscal_calendar_profile(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per company: year-end month, month changes and distinct period-end days."""
    return profile.fiscal_calendar(Store(spark, store_dir).facts())


def period_gaps(spark: SparkSession, store_dir: str) -> DataFrame:
    """Spacing in days between each company's consecutive stored periods."""
    return profile.period_gaps(Store(spark, store_dir).facts())


def company_coverage(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per company: stored facts, periods, statements and date range."""
    store = Store(spark, store_dir)
    return profile.company_coverage(store.facts(), store.companies())


def missing_kpi_inputs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Company periods lacking any of the six KPI inputs."""
    return profile.missing_inputs(Store(spark, store_dir).facts())


def netincome_mismatch(spark: SparkSession, store_dir: str) -> DataFrame:
    """Company periods whose income-statement and cash-flow net income differ."""
    store = Store(spark, store_dir)
    return profile.net_income_mismatch(store.facts(), store.companies())


def store_integrity(spark: SparkSession, store_dir: str) -> DataFrame:
    """Violation counts for the constraints the store does not enforce."""
    store = Store(spark, store_dir)
    return profile.integrity_checks(store.facts(), store.companies())


# Reference SQL (DuckDB dialect) over views named like the store tables.

PERIOD_STATEMENT_PRESENCE_SQL = """
SELECT company_id, fiscal_date_ending,
       bool_or(statement_type = 'INCOME_STATEMENT') AS has_income,
       bool_or(statement_type = 'BALANCE_SHEET') AS has_balance,
       bool_or(statement_type = 'CASH_FLOW') AS has_cashflow,
       bool_or(statement_type = 'INCOME_STATEMENT') AND bool_or(statement_type = 'BALANCE_SHEET')
         AND bool_or(statement_type = 'CASH_FLOW') AS complete
FROM financial_statements WHERE fiscal_date_ending IS NOT NULL
GROUP BY company_id, fiscal_date_ending
"""

FISCAL_CALENDAR_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT company_id, fiscal_date_ending FROM financial_statements
           WHERE fiscal_date_ending IS NOT NULL),
s AS (SELECT *, month(fiscal_date_ending) <> month(lag(fiscal_date_ending) OVER
             (PARTITION BY company_id ORDER BY fiscal_date_ending)) AS changed FROM d)
SELECT company_id, count(*) AS periods, max(fiscal_date_ending) AS latest_date,
       CAST(month(max(fiscal_date_ending)) AS INTEGER) AS year_end_month,
       count(*) FILTER (WHERE changed) AS month_changes,
       count(DISTINCT (month(fiscal_date_ending), day(fiscal_date_ending))) AS distinct_month_days
FROM s GROUP BY company_id
"""

PERIOD_GAPS_SQL = """
WITH d AS (SELECT DISTINCT company_id, fiscal_date_ending FROM financial_statements
           WHERE fiscal_date_ending IS NOT NULL),
s AS (SELECT company_id, fiscal_date_ending,
             lag(fiscal_date_ending) OVER (PARTITION BY company_id ORDER BY fiscal_date_ending) AS previous_date,
             CAST(row_number() OVER (PARTITION BY company_id ORDER BY fiscal_date_ending) AS INTEGER) AS seq
      FROM d)
SELECT company_id, fiscal_date_ending, previous_date,
       CAST(fiscal_date_ending - previous_date AS INTEGER) AS gap_days, seq
FROM s WHERE previous_date IS NOT NULL
"""

COMPANY_COVERAGE_SQL = """
SELECT c.id, c.ticker, count(f.company_id) AS fact_count,
       count(DISTINCT f.fiscal_date_ending) AS period_count,
       CAST(count(DISTINCT f.statement_type) AS INTEGER) AS statement_count,
       min(f.fiscal_date_ending) AS first_date, max(f.fiscal_date_ending) AS last_date
FROM companies c LEFT JOIN financial_statements f ON f.company_id = c.id
GROUP BY c.id, c.ticker
"""

MISSING_KPI_INPUTS_SQL = """
WITH p AS (
  SELECT company_id, fiscal_date_ending,
    list_filter(['grossProfit', 'netIncome', 'operatingIncome', 'totalCurrentAssets',
                 'totalCurrentLiabilities', 'totalRevenue'], lambda n: NOT list_contains(list(metric_name), n)) AS missing,
    bool_or(metric_name = 'totalRevenue' AND metric_value = 0) AS zero_revenue
  FROM financial_statements WHERE fiscal_date_ending IS NOT NULL
  GROUP BY company_id, fiscal_date_ending)
SELECT * FROM p WHERE len(missing) > 0
"""

NETINCOME_MISMATCH_SQL = """
WITH i AS (SELECT company_id, fiscal_date_ending, metric_value AS income_value FROM financial_statements
           WHERE metric_name = 'netIncome' AND statement_type = 'INCOME_STATEMENT' AND fiscal_date_ending IS NOT NULL),
cf AS (SELECT company_id, fiscal_date_ending, metric_value AS cashflow_value FROM financial_statements
       WHERE metric_name = 'netIncome' AND statement_type = 'CASH_FLOW' AND fiscal_date_ending IS NOT NULL)
SELECT i.company_id, c.ticker, i.fiscal_date_ending, income_value, cashflow_value,
       income_value - cashflow_value AS difference
FROM i JOIN cf USING (company_id, fiscal_date_ending)
LEFT JOIN companies c ON c.id = i.company_id
WHERE income_value <> cashflow_value
"""

STORE_INTEGRITY_SQL = """
SELECT 'orphan_fact' AS check_name, (SELECT count(*) FROM financial_statements f
        WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE c.id = f.company_id)) AS violations
UNION ALL SELECT 'null_date', (SELECT count(*) FROM financial_statements WHERE fiscal_date_ending IS NULL)
UNION ALL SELECT 'duplicate_fact_key', (SELECT count(*) FROM (SELECT 1 FROM financial_statements
        WHERE fiscal_date_ending IS NOT NULL
        GROUP BY company_id, statement_type, fiscal_date_ending, metric_name HAVING count(*) > 1))
UNION ALL SELECT 'duplicate_ticker', (SELECT count(*) FROM (SELECT 1 FROM companies GROUP BY ticker HAVING count(*) > 1))
UNION ALL SELECT 'null_company_name', (SELECT count(*) FROM companies WHERE name IS NULL)
UNION ALL SELECT 'company_without_facts', (SELECT count(*) FROM companies c
        WHERE NOT EXISTS (SELECT 1 FROM financial_statements f WHERE f.company_id = c.id))
UNION ALL SELECT 'negative_revenue', (SELECT count(*) FROM financial_statements
        WHERE metric_name = 'totalRevenue' AND metric_value < 0)
UNION ALL SELECT 'zero_revenue', (SELECT count(*) FROM financial_statements
        WHERE metric_name = 'totalRevenue' AND metric_value = 0)
"""
