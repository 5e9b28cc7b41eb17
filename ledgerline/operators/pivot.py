"""Long facts to one row per company period.

Both dashboard pivots aggregate the facts per (company_id, period) first, so
the partial aggregate runs map-side over the large fact table and only one
small row per company period crosses the shuffle; the company dimension is
joined to that reduced result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import constants as C
from ledgerline.functions.formatting import pivot_column_name
from ledgerline.functions.kpi import fill_zero

PERIOD_KEYS = ("ticker", "company_name", "fiscal_date_ending")


def join_companies(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Facts with their company's ticker and name (inner join on the company id).

    Returns the long export shape: ticker, company_name, fiscal_date_ending,
    metric_name, metric_value.
    """
    dim = companies.select(F.col("id").alias("company_id"), "ticker", F.col("name").alias("company_name"))
    return (facts.join(dim, "company_id", "inner")
            .select("ticker", "company_name", "fiscal_date_ending", "metric_name", "metric_value"))


def by_ticker(periods: DataFrame) -> DataFrame:
    """Hash-partition reduced period rows by ticker.

    The final per-period aggregate (clustered by ticker, name and date) and the
    growth window (clustered by ticker) are both satisfied by this one
    exchange, so the KPI plan shuffles the small period rows once instead of
    twice. A company's periods are few, so a busy ticker stays small here.
    """
    return periods.repartition("ticker")


def _period_dimension(companies: DataFrame, drop_null_names: bool) -> DataFrame:
    dim = companies.select(F.col("id").alias("company_id"), "ticker", F.col("name").alias("company_name"))
    return dim.filter(F.col("company_name").isNotNull()) if drop_null_names else dim


def _mean_partials() -> list:
    return [agg for name, col in C.KPI_INPUTS for agg in (
        F.sum(F.when(F.col("metric_name") == name, F.col("metric_value").cast("double"))).alias(f"{col}__sum"),
        F.count(F.when(F.col("metric_name") == name, F.lit(1))).alias(f"{col}__n"))]


def _max_partials(only_inputs: bool) -> list:
    is_input = F.col("metric_name").isin(*C.KPI_INPUT_NAMES)
    out = []
    for name, col in C.KPI_INPUTS:
        value = F.when(F.col("metric_name") == name, F.col("metric_value")).otherwise(F.lit(0).cast("bigint"))
        out.append(F.max(value if only_inputs else F.when(is_input, value)).alias(f"{col}__max"))
    return out


def _means_from_partials(partial: DataFrame, companies: DataFrame) -> DataFrame:
    joined = by_ticker(partial.join(_period_dimension(companies, True), "company_id", "inner"))
    totals = joined.groupBy(*PERIOD_KEYS).agg(
        *[F.sum(f"{col}__sum").alias(f"{col}__sum") for col in C.WIDE_MEASURES],
        *[F.sum(f"{col}__n").alias(f"{col}__n") for col in C.WIDE_MEASURES])
    return totals.select(*PERIOD_KEYS, *[
        (F.col(f"{col}__sum") / F.when(F.col(f"{col}__n") > 0, F.col(f"{col}__n"))).alias(col)
        for col in C.WIDE_MEASURES])


def _maxima_from_partials(partial: DataFrame, companies: DataFrame) -> DataFrame:
    joined = by_ticker(partial.join(_period_dimension(companies, False), "company_id", "inner"))
    wide = joined.groupBy(*PERIOD_KEYS).agg(*[F.max(f"{col}__max").alias(col) for col in C.WIDE_MEASURES])
    return wide.filter(F.col("total_revenue") > 0)


def input_means(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Six KPI inputs averaged over all statement types per company period, null when absent.

    Every (ticker, company_name, fiscal_date_ending) holding any fact gives a
    row; rows with a null name or date are dropped.
    """
    partial = (facts.filter(F.col("fiscal_date_ending").isNotNull())
               .groupBy("company_id", "fiscal_date_ending").agg(*_mean_partials()))
    return _means_from_partials(partial, companies)


def mean_inputs(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """The snapshot wide table: :func:`input_means` with a missing input as 0.0."""
    means = input_means(facts, companies)
    return means.select(*PERIOD_KEYS, *[fill_zero(F.col(col)).alias(col) for col in C.WIDE_MEASURES])


def max_inputs(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Six KPI inputs as conditional maxima with a zero default, positive revenue only.

    Only facts named like a KPI input take part. Within a (ticker, name,
    period) group each measure is max(value if the row is that metric else 0):
    the larger duplicate wins and a negative value becomes 0 whenever the
    group has another row. Null names and dates form their own groups.
    """
    partial = (facts.filter(F.col("metric_name").isin(*C.KPI_INPUT_NAMES))
               .groupBy("company_id", "fiscal_date_ending").agg(*_max_partials(only_inputs=True)))
    return _maxima_from_partials(partial, companies).select(*PERIOD_KEYS, *C.WIDE_MEASURES)


def both_profiles(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Both wide tables in one row set: per (ticker, company_name, period) the
    snapshot measures (``s_*``), the warehouse measures (``w_*``) and whether
    each profile keeps the row (``in_snapshot``, ``in_warehouse``).

    One aggregate per (company_id, period) carries the mean and the
    conditional-maximum partials, so the fact table is scanned and shuffled
    once for both profiles.
    """
    partial = facts.groupBy("company_id", "fiscal_date_ending").agg(
        *_mean_partials(), *_max_partials(only_inputs=False),
        F.count(F.when(F.col("metric_name").isin(*C.KPI_INPUT_NAMES), F.lit(1))).alias("inputs"))
    joined = by_ticker(partial.join(_period_dimension(companies, False), "company_id", "inner"))
    totals = joined.groupBy(*PERIOD_KEYS).agg(
        *[F.sum(f"{col}__sum").alias(f"{col}__sum") for col in C.WIDE_MEASURES],
        *[F.sum(f"{col}__n").alias(f"{col}__n") for col in C.WIDE_MEASURES],
        *[F.max(f"{col}__max").alias(f"w_{col}") for col in C.WIDE_MEASURES],
        F.sum("inputs").alias("inputs"))
    in_snapshot = F.col("company_name").isNotNull() & F.col("fiscal_date_ending").isNotNull()
    in_warehouse = (F.col("inputs") > 0) & (F.col("w_total_revenue") > 0)
    return totals.select(
        *PERIOD_KEYS, in_snapshot.alias("in_snapshot"), in_warehouse.alias("in_warehouse"),
        *[fill_zero(F.col(f"{col}__sum") / F.when(F.col(f"{col}__n") > 0, F.col(f"{col}__n"))).alias(f"s_{col}")
          for col in C.WIDE_MEASURES],
        *[F.col(f"w_{col}") for col in C.WIDE_MEASURES])


def metric_means(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Mean of every metric per company period, kept long, with its pivot column name."""
    partial = (facts.filter(F.col("fiscal_date_ending").isNotNull())
               .groupBy("company_id", "fiscal_date_ending", "metric_name")
               .agg(F.sum(F.col("metric_value").cast("double")).alias("s"), F.count(F.lit(1)).alias("n")))
    joined = partial.join(_period_dimension(companies, True), "company_id", "inner")
    return (joined.groupBy(*PERIOD_KEYS, "metric_name")
            .agg((F.sum("s") / F.sum("n")).alias("mean_value"))
            .select(*PERIOD_KEYS, "metric_name", pivot_column_name(F.col("metric_name")).alias("column_name"),
                    "mean_value"))


def mean_inputs_from_long(long: DataFrame) -> DataFrame:
    """The snapshot wide table from long rows (ticker, company_name, date, metric, value)."""
    rows = long.filter(F.col("company_name").isNotNull() & F.col("fiscal_date_ending").isNotNull())
    means = rows.groupBy(*PERIOD_KEYS).agg(*[
        F.avg(F.when(F.col("metric_name") == name, F.col("metric_value").cast("double"))).alias(col)
        for name, col in C.KPI_INPUTS])
    return means.select(*PERIOD_KEYS, *[fill_zero(F.col(col)).alias(col) for col in C.WIDE_MEASURES])
