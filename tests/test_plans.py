"""Properties of the physical plans and of results under different partitioning."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import anomaly, dashboard, ingest, operations, quality, store_profile
from tests.compare import assert_same_rows

READ_ONLY_JOBS = [
    dashboard.kpis_snapshot, dashboard.kpis_warehouse, dashboard.kpi_report, dashboard.profile_disagreement,
    dashboard.metric_means_long, store_profile.store_integrity, store_profile.period_gaps,
    ingest.classify_payloads, ingest.latest_reports, ingest.report_metric_values, ingest.restated_values,
    ingest.unloaded_periods, quality.validate_schema, quality.metric_name_drift, quality.bad_data_alerts,
    operations.run_summary, operations.retry_effectiveness, operations.watchlist_status,
    operations.refresh_cycle_plan, operations.approx_kpi_quantiles_by_year, anomaly.metric_anomaly_model,
]


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_evaluation(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_ticker_filter_reaches_the_company_scan(spark, data_root):
    kpis = dashboard.kpis_snapshot(spark, os.path.join(data_root, "sf0.01")).filter(F.col("ticker") == "ZVK")
    executed = plan_text(kpis)
    assert "EqualTo(ticker,ZVK)" in executed, executed
    assert "Window" in executed


def test_growth_window_is_partitioned_by_ticker(spark, data_root):
    text = plan_text(dashboard.kpis_snapshot(spark, os.path.join(data_root, "sf0.01")), mode="simple")
    window_lines = [line for line in text.splitlines() if "Window [" in line]
    assert window_lines and all("[ticker#" in line for line in window_lines), window_lines


def test_results_ignore_shuffle_partitioning(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = dashboard.kpis_snapshot(spark, sf).toPandas()
        few_stage = ingest.latest_reports(spark, sf).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(dashboard.kpis_snapshot(spark, sf), few, key=["ticker", "company_name", "fiscal_date_ending"])
    assert_same_rows(ingest.latest_reports(spark, sf), few_stage, key=["payload_id", "report_pos"])


def test_fact_key_stays_unique_after_loads(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.01")
    ingest.ingest_run(spark, sf, str(tmp_path)).count()
    ingest.ingest_run(spark, sf, str(tmp_path)).count()
    facts = ingest.S.Store(spark, f"{tmp_path}/store").facts().filter(F.col("fiscal_date_ending").isNotNull())
    keys = ["company_id", "statement_type", "fiscal_date_ending", "metric_name"]
    assert facts.groupBy(*keys).count().filter("count > 1").count() == 0
    assert facts.select("id").distinct().count() == facts.count()


@pytest.mark.parametrize("job", [operations.run_summary, operations.late_arrivals, operations.payload_outcomes_daily,
                                 operations.watchlist_status, dashboard.kpis_snapshot],
                         ids=lambda j: j.__name__)
def test_results_ignore_session_time_zone(spark, data_root, job):
    sf = os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = job(spark, sf).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(job(spark, sf), elsewhere)
