"""Display text for the KPI report and pivot column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_label(date: Column) -> Column:
    """A period end as ISO text."""
    return F.date_format(date, "yyyy-MM-dd")


def two_decimals(value: Column) -> Column:
    """Round half-even from the exact binary value to two decimals, no grouping.

    ``format_number`` rounds the exact decimal expansion of the double, which
    matches how Python prints ``f"{x:.2f}"`` (0.125 -> 0.12, 2.675 -> 2.67).
    A result that rounds to zero keeps its minus sign (-0.001 -> -0.00).
    """
    text = F.regexp_replace(F.format_number(value, 2), ",", "")
    negative_zero = (value < 0) & ~text.startswith("-")
    return F.when(negative_zero, F.concat(F.lit("-"), text)).otherwise(text)


def kpi_text(kpi_name: Column, value: Column) -> Column:
    """``N/A`` for a missing value, else two decimals plus ``%`` for percentages."""
    suffix = F.when(kpi_name.contains("pct"), F.lit("%")).otherwise(F.lit(""))
    return F.when(value.isNull() | F.isnan(value), F.lit("N/A")).otherwise(
        F.concat(two_decimals(value), suffix))


def pivot_column_name(metric_name: Column) -> Column:
    """The column a pivot gives a metric: spaces and hyphens become underscores."""
    return F.translate(metric_name, " -", "__")
