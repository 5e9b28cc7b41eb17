"""Only text values load, only single JSON objects count, and a load stores what it reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import parsing as P
from ledgerline.plans import ingest as I
from ledgerline.plans import store_profile
from ledgerline.sources import store as S
from tests.store_builder import payload, write_store

IS = "INCOME_STATEMENT"

BODIES = [
    ('{"annualReports": []}', True),
    (' {"Information": "x"} ', True),
    ("{}", True),
    ("{'annualReports': []}", False),
    ('{"annualReports": []}}', False),
    ('{"Information": "x"} {"a": 1}', False),
    ('{"a": 1}, {"b": 2}', False),
    ("[{}]", False),
    ('{"annualReports": [', False),
    ("5", False),
    ("", False),
    (None, False),
]


def test_only_one_json_object_counts(spark):
    rows = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "i int, body string")
    got = {r["i"]: r["ok"] for r in rows.select(
        "i", P.only_element(P.read_object(F.col("body"), "map<string,string>")).isNotNull().alias("ok")).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(BODIES)}


def test_json_numbers_are_not_values(spark, tmp_path):
    body = '{"annualReports": [{"fiscalDateEnding": "2024-12-31", "totalRevenue": 5, "netIncome" : -7.5e3, "grossProfit": "9"}]}'
    root = write_store(spark, tmp_path, payloads=[payload(1, "AAA", IS, body)])
    assert [(r["metric_name"], r["metric_value"]) for r in I.load_new_facts(spark, root).collect()] == [("grossProfit", 9)]


@pytest.fixture
def many_tickers(spark, tmp_path):
    """Made-up responses for 20,000 unseen tickers, one fact each."""
    root = write_store(spark, tmp_path / "s", companies=[(7, "OLD", "Old", None)],
                       facts=[(3, 7, IS, dt.date(2020, 12, 31), "netIncome", 1)])
    one = spark.createDataFrame([payload(0, "T", IS, {"annualReports": [{"fiscalDateEnding": "2024-12-31", "netIncome": "4"}]})],
                                spark.read.parquet(f"{root}/payloads.parquet").schema)
    rows = spark.range(20_000).crossJoin(one.drop("payload_id", "ticker")).select(
        F.col("id").alias("payload_id"), "run_id", F.format_string("T%d", "id").alias("ticker"), *one.columns[3:])
    rows.write.mode("overwrite").parquet(f"{root}/payloads.parquet")
    return root


def test_every_new_ticker_is_registered_and_every_fact_stored(spark, many_tickers, tmp_path):
    out = str(tmp_path / "o")
    report = I.ingest_run(spark, many_tickers, out_dir=out)
    assert report.agg(F.sum("new_rows")).first()[0] == 20_000
    added = S.Store(spark, f"{out}/store")
    assert added.facts().count() == 20_000  # new rows only
    ids = added.companies().agg(F.count("*"), F.count_distinct("id"), F.min("id")).first()
    assert tuple(ids) == (20_000, 20_000, 8)
    again = I.ingest_run(spark, many_tickers, out_dir=out)
    assert again.agg(F.sum("new_rows")).first()[0] == 0


def test_load_into_a_named_store(spark, many_tickers):
    assert I.ingest_run(spark, many_tickers, into=many_tickers).agg(F.sum("new_rows")).first()[0] == 20_000
    assert S.Store(spark, many_tickers).facts().count() == 20_001
    assert I.ingest_run(spark, many_tickers, into=many_tickers).agg(F.sum("new_rows")).first()[0] == 0


def test_integrity_of_an_empty_store_and_of_planted_faults(spark, tmp_path):
    empty = write_store(spark, tmp_path / "e")
    assert {r["violations"] for r in store_profile.store_integrity(spark, empty).collect()} == {0}
    day = dt.date(2023, 12, 31)
    faulty = write_store(
        spark, tmp_path / "f", companies=[(1, "AAA", None, None), (2, "AAA", "A", None)],
        facts=[(1, 1, IS, day, "totalRevenue", -5), (2, 1, IS, day, "totalRevenue", 0), (3, 9, IS, day, "netIncome", 1),
               (4, 1, IS, None, "netIncome", 1)])
    assert {r["check_name"]: r["violations"] for r in store_profile.store_integrity(spark, faulty).collect()} == {
        "orphan_fact": 1, "null_date": 1, "negative_revenue": 1, "zero_revenue": 1, "duplicate_fact_key": 1,
        "duplicate_ticker": 1, "null_company_name": 1, "company_without_facts": 1}


def test_fact_files_are_sorted(spark, tmp_path):
    rows = [(i, i * 7919 % 101, IS, dt.date(2020, 1, 1 + i % 28), "netIncome", i) for i in range(2000)]
    root = write_store(spark, tmp_path / "s", facts=rows)
    store = S.ensure_tables(spark, str(tmp_path / "new"), facts=S.Store(spark, root).facts().coalesce(1))
    found = [(r["company_id"], r["fiscal_date_ending"]) for r in spark.read.parquet(
        f"{store.root}/financial_statements.parquet").coalesce(1).collect()]
    assert found == sorted(found)
