"""Small stores built inside tests, written with the store's declared schemas."""

from __future__ import annotations

import datetime as dt
import json

from ledgerline import schemas

T0 = dt.datetime(2024, 6, 3, 9, 0, 0)


def write_store(spark, root, companies=(), facts=(), payloads=(), watchlist=(), expected=()):
    tables = {"companies": companies, "financial_statements": facts, "payloads": payloads,
              "watchlist": watchlist, "expected_metrics": expected}
    for name, rows in tables.items():
        spark.createDataFrame(list(rows), schemas.TABLES[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet")
    return str(root)


def payload(pid, ticker, function, body, attempt=1, run=1, minutes=0, landed_minutes=None):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    requested = T0 + dt.timedelta(minutes=minutes)
    landed = requested + dt.timedelta(minutes=1 if landed_minutes is None else landed_minutes)
    return (pid, run, ticker, function, attempt, requested, landed, 200, text)


def wide_facts(company_id, date, values, start_id=1):
    """Facts of one period from {(statement_type, metric): value}."""
    return [(start_id + i, company_id, st, date, m, v) for i, ((st, m), v) in enumerate(values.items())]
