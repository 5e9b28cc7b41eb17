"""Hot keys: one response delivered thousands of times, one company with a third of the facts."""

import os

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import dashboard as D
from ledgerline.plans import ingest as I
from ledgerline.plans import operations as O
from tests.brute import warehouse_tables
from tests.compare import assert_same_rows, duck


def skewed_store(spark, data_root, root):
    """The sf0.01 tables plus made-up hot rows: repeat deliveries of one response and
    600 extra periods of one company's metrics, each about a third of its table."""
    src = os.path.join(data_root, "sf0.01")
    payloads = spark.read.schema(schemas.PAYLOADS).parquet(f"{src}/payloads.parquet")
    repeats = payloads.count() // 2
    hot = payloads.filter("function = 'INCOME_STATEMENT'").orderBy("payload_id").limit(1)
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("_copy")).drop("_copy")
    payloads.unionByName(copies).write.mode("overwrite").parquet(f"{root}/payloads.parquet")

    facts = spark.read.schema(schemas.FACTS).parquet(f"{src}/financial_statements.parquet")
    top = facts.agg(F.max("id")).first()[0]
    metrics = (facts.filter("company_id = 1").select("statement_type", "metric_name", "metric_value")
               .dropDuplicates(["statement_type", "metric_name"]))
    per_metric = max(1, facts.count() // 2 // max(1, metrics.count()))
    hot_facts = metrics.select("*", F.explode(F.sequence(F.lit(0), F.lit(per_metric - 1))).alias("i")).select(
        (F.lit(top) + 1 + F.monotonically_increasing_id()).alias("id"), F.lit(1).cast("bigint").alias("company_id"),
        "statement_type", F.date_add(F.lit("1700-01-01").cast("date"), (F.col("i") * 7).cast("int"))
        .alias("fiscal_date_ending"), "metric_name", "metric_value")
    facts.unionByName(hot_facts).write.mode("overwrite").parquet(f"{root}/financial_statements.parquet")
    for t in ("companies", "watchlist", "expected_metrics"):
        spark.read.parquet(f"{src}/{t}.parquet").write.mode("overwrite").parquet(f"{root}/{t}.parquet")
    return str(root), repeats


def test_hot_response_counts_once(spark, data_root, tmp_path):
    root, repeats = skewed_store(spark, data_root, tmp_path / "s")
    src = os.path.join(data_root, "sf0.01")
    for job in (I.classify_payloads, O.run_summary, O.api_call_budget):
        assert_same_rows(job(spark, root), job(spark, src).toPandas())
    compact = O.dedupe_landed_payloads(spark, root, out_dir=str(tmp_path / "o"))
    assert compact.agg(F.max("repeats")).first()[0] >= repeats + 1
    assert compact.count() == spark.read.parquet(f"{src}/payloads.parquet").select("payload_id").distinct().count()


def test_hot_company_kpis_match_reference_sql(spark, data_root, tmp_path):
    root, _ = skewed_store(spark, data_root, tmp_path / "s")
    key = ["ticker", "company_name", "fiscal_date_ending"]
    assert_same_rows(D.kpis_snapshot(spark, root), duck(root, D.SNAPSHOT_KPIS_SQL), key=key)
    assert_same_rows(D.kpis_warehouse(spark, root), warehouse_tables(root)[1])
