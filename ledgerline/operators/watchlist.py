"""The analysts' watchlist against the store and the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import constants as C


def distinct_tickers(watchlist: DataFrame) -> DataFrame:
    """Each ticker exactly as typed once, at its smallest position, with its entry count."""
    return watchlist.groupBy("ticker").agg(F.min("position").alias("first_position"),
                                           F.count(F.lit(1)).alias("listed"))


def resolve_ids(watchlist: DataFrame, companies: DataFrame) -> DataFrame:
    """Stored company id per watchlist row (exact ticker), null when not registered."""
    dim = companies.groupBy("ticker").agg(F.min("id").alias("company_id"))
    return watchlist.join(dim, "ticker", "left").select(
        "position", "ticker", "company_id", F.col("company_id").isNotNull().alias("known"))


def request_manifest(watchlist: DataFrame, companies: DataFrame) -> DataFrame:
    """Documents to fetch: three statements per ticker, plus an overview when unregistered.

    The statement fan-out is an explode of a three-element array inside each
    row, so it needs neither a join nor a shuffle.
    """
    dim = companies.groupBy("ticker").agg(F.min("id").alias("company_id"))
    tickers = distinct_tickers(watchlist).join(dim, "ticker", "left")
    functions = F.when(F.col("company_id").isNull(), F.array(*[F.lit(f) for f in (*C.STATEMENT_TYPES, C.OVERVIEW)])
                       ).otherwise(F.array(*[F.lit(f) for f in C.STATEMENT_TYPES]))
    return tickers.select("ticker", F.explode(functions).alias("function"), "company_id", "first_position")


def status(watchlist: DataFrame, companies: DataFrame, facts: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per watchlist ticker: registration, last sync, stored history and fetch count."""
    dim = companies.groupBy("ticker").agg(F.min_by(F.struct(F.col("id").alias("company_id"), "last_synced_at"),
                                                   F.col("id")).alias("c")).select("ticker", "c.company_id",
                                                                                   "c.last_synced_at")
    # History and fetches are cut to the listed companies before they are aggregated.
    listed = distinct_tickers(watchlist).select("ticker")
    facts = facts.join(dim.join(listed, "ticker", "left_semi").select("company_id"), "company_id", "left_semi")
    payloads = payloads.join(listed, "ticker", "left_semi")
    periods = facts.filter(F.col("fiscal_date_ending").isNotNull()).select("company_id", "fiscal_date_ending").distinct()
    history = periods.groupBy("company_id").agg(F.count(F.lit(1)).alias("stored_periods"),
                                                F.max("fiscal_date_ending").alias("last_stored_date"))
    fetched = payloads.groupBy("ticker").agg(F.count_distinct("run_id").alias("fetched_runs"))
    out = (distinct_tickers(watchlist).join(dim, "ticker", "left")
           .join(history, "company_id", "left").join(fetched, "ticker", "left"))
    return out.select("ticker", "first_position", "listed", "company_id", "last_synced_at",
                      F.coalesce("stored_periods", F.lit(0)).cast("bigint").alias("stored_periods"),
                      "last_stored_date", F.coalesce("fetched_runs", F.lit(0)).cast("bigint").alias("fetched_runs"))
