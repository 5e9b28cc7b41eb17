"""KPI arithmetic on the six wide measures, in double precision, unrounded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline import constants as C


def fill_zero(value: Column) -> Column:
    """Missing or non-numeric measure as 0.0."""
    return F.coalesce(value.try_cast("double"), F.lit(0.0))


def zero_guard(value: Column) -> Column:
    """An exact 0 becomes 1e-9, so ratios stay finite instead of failing."""
    return F.when(value == 0, F.lit(C.ZERO_SUBSTITUTE)).otherwise(value)


def pct_of(numerator: Column, revenue: Column) -> Column:
    """``numerator / guarded revenue × 100`` with that operation order."""
    return (numerator.cast("double") / zero_guard(revenue.cast("double"))) * F.lit(100.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    return numerator.cast("double") / zero_guard(denominator.cast("double"))


def growth_pct(current: Column, previous: Column) -> Column:
    """Relative change in percent; null where there is no previous value."""
    return (current / previous - F.lit(1.0)) * F.lit(100.0)
