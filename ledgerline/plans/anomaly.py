"""Anomaly scoring job: landed metric values against each company's stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import anomaly as A
from ledgerline.operators import loading as L
from ledgerline.sources.store import Store


def stored_history(store: Store) -> DataFrame:
    dim = store.companies().select(F.col("id").alias("company_id"), "ticker")
    return store.facts().join(dim, "company_id", "inner").select(*A.MODEL_KEYS, "metric_value")


def metric_anomaly_model(spark: SparkSession, store_dir: str, threshold: float = 3.5,
                         min_history: int = 4) -> DataFrame:
    """Every staged landed fact with its company-history model, robust score and anomaly flag."""
    store = Store(spark, store_dir)
    landed = L.staged_facts(store.payloads()).select(
        "payload_id", "ticker", "statement_type", "fiscal_date_ending", "metric_name", "metric_value")
    return A.score(landed, A.fit(stored_history(store)), threshold, min_history)
