"""Hand-built cases for the loading and dashboard rules, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.formatting import kpi_text, pivot_column_name
from ledgerline.plans import dashboard as D
from ledgerline.plans import ingest as I
from ledgerline.plans import operations as O
from ledgerline.plans import quality as Qy
from tests.store_builder import payload, wide_facts, write_store

IS, BS, CF = "INCOME_STATEMENT", "BALANCE_SHEET", "CASH_FLOW"

# Made-up statement body mixing usable values with junk: a shuffled report
# order, 'None', a decimal, a JSON null, a padded number and '--'.
EDGE_BODY = {"annualReports": [
    {"fiscalDateEnding": "2021-12-31", "totalRevenue": "70"},
    {"fiscalDateEnding": "2024-12-31", "currency": "USD", "totalRevenue": "120",
     "grossProfit": "None", "ebit": "1.5", "netIncome": "-6"},
    {"fiscalDateEnding": "2022-12-31", "totalRevenue": " 80 ", "ebit": None},
    {"fiscalDateEnding": "2023-12-31", "totalRevenue": "--"},
]}


def facts_of(df):
    return sorted((str(r["fiscal_date_ending"]), r["metric_name"], r["metric_value"]) for r in df.collect())


def test_edge_body_yields_exactly_three_facts(spark, tmp_path):
    root = write_store(spark, tmp_path / "s", companies=[(1, "AAA", "AAA", None)],
                       payloads=[payload(1, "AAA", IS, EDGE_BODY)])
    got = I.stage_fact_batch(spark, root, str(tmp_path / "out"))
    assert facts_of(got) == [("2022-12-31", "totalRevenue", 80), ("2024-12-31", "netIncome", -6),
                             ("2024-12-31", "totalRevenue", 120)]


def test_retry_and_failure_reasons(spark, tmp_path):
    rows = [
        payload(1, "AAA", IS, {"Information": "Thank you. Our standard API call frequency is 5 calls per minute."}),
        payload(2, "AAA", IS, {"annualReports": [{"fiscalDateEnding": "2024-12-31", "totalRevenue": "5"}]},
                attempt=2, minutes=1),
        payload(3, "AAA", BS, {"Information": "Please visit our premium page."}, minutes=2),
        payload(4, "AAA", CF, {"Error Message": "Invalid API call."}, minutes=3),
        payload(5, "BBB", IS, {}, minutes=4),
        payload(6, "BBB", BS, {"annualReports": []}, minutes=5),
        payload(7, "BBB", CF, "<html>502 Bad Gateway</html>", minutes=6),
        payload(8, "CCC", IS, None, minutes=7),
        payload(8, "CCC", IS, None, minutes=7),  # an exact repeat delivery
    ]
    root = write_store(spark, tmp_path / "s", companies=[(1, "AAA", "AAA", None), (2, "BBB", "BBB", None)],
                       payloads=rows)
    got = {(r["ticker"], r["function"]): (r["loadable"], r["reason"], r["outcome"])
           for r in I.classify_payloads(spark, root).collect()}
    assert got[("AAA", IS)] == (True, None, "loaded")
    assert got[("AAA", BS)] == (False, "Please visit our premium page.", "notice")
    assert got[("AAA", CF)] == (False, "Invalid API call.", "error")
    assert got[("BBB", IS)] == (False, "No data", "no_data")
    assert got[("BBB", BS)] == (True, None, "empty")
    assert got[("BBB", CF)] == (False, "No data", "no_data")
    assert got[("CCC", IS)] == (False, "No data", "no_data")
    retries = {r["function"]: r for r in I.resolve_throttled(spark, root).filter("ticker = 'AAA'").collect()}
    assert retries[IS]["throttled"] and retries[IS]["effective_payload_id"] == 2 and not retries[IS]["retry_missing"]
    assert not retries[BS]["throttled"]


def test_overview_names_and_known_tickers(spark, tmp_path):
    rows = [
        payload(1, "NEW1", "OVERVIEW", {"Name": "Alpha, \"Quoted\" Ltd"}),
        payload(2, "NEW2", "OVERVIEW", {}, minutes=1),
        payload(3, "NEW3", "OVERVIEW", {"Name": None}, minutes=2),
        payload(4, "NEW4", IS, {"annualReports": []}, minutes=3),
        payload(5, "OLD", "OVERVIEW", {"Name": "Renamed Corp"}, minutes=4),
    ]
    root = write_store(spark, tmp_path / "s", companies=[(7, "OLD", "Old Corp", None)], payloads=rows)
    got = {r["ticker"]: (r["id"], r["name"]) for r in I.register_companies(spark, root, str(tmp_path / "o")).collect()}
    assert got == {"NEW1": (8, "Alpha, \"Quoted\" Ltd"), "NEW2": (9, "NEW2"), "NEW3": (10, None), "NEW4": (11, "NEW4")}


def test_same_date_reports_both_take_slots_and_first_usable_value_wins(spark, tmp_path):
    body = {"annualReports": [
        {"fiscalDateEnding": "2024-12-31", "totalRevenue": "None", "grossProfit": "7"},
        {"fiscalDateEnding": "2024-12-31", "totalRevenue": "11", "grossProfit": "8"},
        {"fiscalDateEnding": "2023-12-31", "totalRevenue": "9"},
        {"fiscalDateEnding": "2022-12-31", "totalRevenue": "8"},
    ]}
    root = write_store(spark, tmp_path / "s", companies=[(1, "AAA", "AAA", None)],
                       payloads=[payload(1, "AAA", IS, body)])
    ranks = sorted((r["report_pos"], r["rank"]) for r in I.latest_reports(spark, root).collect())
    assert ranks == [(0, 1), (1, 2), (2, 3)]
    assert facts_of(I.stage_fact_batch(spark, root, str(tmp_path / "o"))) == [
        ("2023-12-31", "totalRevenue", 9), ("2024-12-31", "grossProfit", 7), ("2024-12-31", "totalRevenue", 11)]


def test_repeated_key_keeps_last_value(spark, tmp_path):
    text = '{"annualReports": [{"fiscalDateEnding": "2024-12-31", "netIncome": "1", "netIncome": "2"}]}'
    root = write_store(spark, tmp_path / "s", companies=[(1, "AAA", "AAA", None)],
                       payloads=[payload(1, "AAA", IS, text)])
    assert facts_of(I.report_metric_values(spark, root)) == [("2024-12-31", "netIncome", 2)]


def test_insert_if_absent_never_updates(spark, tmp_path):
    stored = [(1, 1, IS, dt.date(2023, 12, 31), "totalRevenue", 100)]
    first = {"annualReports": [{"fiscalDateEnding": "2023-12-31", "totalRevenue": "999"},
                               {"fiscalDateEnding": "2024-12-31", "totalRevenue": "130"}]}
    root = write_store(spark, tmp_path / "s", companies=[(1, "AAA", "AAA", None)], facts=stored,
                       payloads=[payload(1, "AAA", IS, first)])
    out = str(tmp_path / "o")
    new = I.load_new_facts(spark, root, out)
    assert facts_of(new) == [("2024-12-31", "totalRevenue", 130)]
    assert I.load_new_facts(spark, root, out).count() == 0
    store = I.S.Store(spark, f"{out}/store", base=root)
    assert facts_of(store.facts()) == [("2023-12-31", "totalRevenue", 100), ("2024-12-31", "totalRevenue", 130)]
    restated = I.restated_values(spark, root).collect()
    assert [(r["stored_value"], r["landed_value"], r["difference"]) for r in restated] == [(100, 999, 899)]


def kpi_store(spark, root, periods, name="Acme"):
    facts, fid = [], 1
    for date, values in periods:
        rows = wide_facts(1, date, values, fid)
        facts += rows
        fid += len(rows)
    return write_store(spark, root, companies=[(1, "AAA", name, None)], facts=facts)


def kpis(df):
    return {str(r["fiscal_date_ending"]): r for r in df.collect()}


def test_zero_revenue_and_missing_liabilities(spark, tmp_path):
    root = kpi_store(spark, tmp_path / "s", [
        (dt.date(2022, 12, 31), {(IS, "totalRevenue"): 0, (IS, "grossProfit"): 5}),
        (dt.date(2023, 12, 31), {(IS, "totalRevenue"): 50, (BS, "totalCurrentAssets"): 10}),
    ])
    snap = kpis(D.kpis_snapshot(spark, root))
    assert snap["2022-12-31"]["gross_margin_pct"] == pytest.approx(5e11)
    assert snap["2023-12-31"]["current_ratio"] == pytest.approx(1e10)
    ware = kpis(D.kpis_warehouse(spark, root))
    assert "2022-12-31" not in ware
    assert ware["2023-12-31"]["current_ratio"] == pytest.approx(1e10)


def test_growth_spans_gaps_and_zero_revenue(spark, tmp_path):
    root = kpi_store(spark, tmp_path / "s", [
        (dt.date(2020, 12, 31), {(IS, "totalRevenue"): 100}),
        (dt.date(2021, 12, 31), {(IS, "totalRevenue"): 0}),
        (dt.date(2023, 12, 31), {(IS, "totalRevenue"): 150}),
        (dt.date(2024, 12, 31), {(IS, "ebit"): 3}),
    ])
    snap = kpis(D.kpis_snapshot(spark, root))
    assert snap["2020-12-31"]["revenue_yoy_growth_pct"] is None
    assert snap["2021-12-31"]["revenue_yoy_growth_pct"] == pytest.approx(-100.0)
    assert snap["2023-12-31"]["revenue_yoy_growth_pct"] == pytest.approx(1.5e13)
    assert snap["2024-12-31"]["gross_margin_pct"] == 0.0
    ware = kpis(D.kpis_warehouse(spark, root))
    assert sorted(ware) == ["2020-12-31", "2023-12-31"]
    assert ware["2023-12-31"]["revenue_yoy_growth_pct"] == pytest.approx(50.0)


def test_negative_measure_and_duplicate_net_income(spark, tmp_path):
    root = kpi_store(spark, tmp_path / "s", [(dt.date(2023, 12, 31), {
        (IS, "totalRevenue"): 1000, (IS, "netIncome"): -4, (CF, "netIncome"): -6, (IS, "grossProfit"): 1100})])
    snap = kpis(D.kpis_snapshot(spark, root))["2023-12-31"]
    ware = kpis(D.kpis_warehouse(spark, root))["2023-12-31"]
    assert snap["net_margin_pct"] == pytest.approx(-0.5)
    assert ware["net_margin_pct"] == 0.0
    diff = D.profile_disagreement(spark, root).collect()
    assert [r["differing"] for r in diff] == [["net_margin_pct"]]
    assert [r["reasons"] for r in D.sanity_checks(spark, root).collect()] == [["gross_above_revenue"]]


def test_kpi_text_and_pivot_names(spark):
    rows = [("gross_margin_pct", 0.125), ("gross_margin_pct", 2.675), ("net_margin_pct", -0.001),
            ("net_margin_pct", None), ("current_ratio", 1234.5), ("current_ratio", 1234567.891)]
    df = spark.createDataFrame(rows, "kpi string, value double")
    got = [r[0] for r in df.select(kpi_text(F.col("kpi"), F.col("value"))).collect()]
    assert got == ["0.12%", "2.67%", "-0.00%", "N/A", "1234.50", "1234567.89"]
    name = spark.createDataFrame([("a b-c",)], "m string").select(pivot_column_name(F.col("m"))).first()[0]
    assert name == "a_b_c"


def test_csv_round_trip_of_awkward_names(spark, tmp_path):
    # Made-up company names with a comma, quotes, non-ASCII letters, a trailing space and 'NA'.
    names = ["Alpha, \"Quoted\" Ltd", "Ünïcødé Holdings ", "NA", None, ""]
    companies = [(i + 1, f"T{i}", n, None) for i, n in enumerate(names)]
    facts = [(i + 1, i + 1, IS, dt.date(2024, 12, 31), "totalRevenue", 10 * (i + 1)) for i in range(len(names))]
    facts.append((9, 1, IS, None, "grossProfit", 3))
    root = write_store(spark, tmp_path / "s", companies=companies, facts=facts)
    back = O.export_long_csv(spark, root, str(tmp_path / "o"))
    got = sorted(((r["company_name"], str(r["fiscal_date_ending"]), r["metric_value"]) for r in back.collect()),
                 key=repr)
    want = sorted(((n, "2024-12-31", 10 * (i + 1)) for i, n in enumerate(names)), key=repr)
    assert got == sorted(want + [("Alpha, \"Quoted\" Ltd", "None", 3)], key=repr)


GOLDEN_INPUTS = [
    # ticker, period, revenue, gross, operating, net (income), net (cash flow), assets, liabilities (thousands)
    ("DD", "2022-12-31", 13017000, 4025000, 2022000, 5868000, 5847000, 11270000, 3733000),
    ("DD", "2023-12-31", 12068000, 3633000, 1717000, 423000, 494000, 7514000, 3098000),
    ("DD", "2024-12-31", 12386000, 3912000, 1829000, 703000, 743000, 6364000, 4801000),
    ("ST", "2022-12-31", 4075445, 1203067, 643079, 310685, 310685, 2775043, 1178972),
    ("ST", "2023-12-31", 4054083, 1261258, 181676, -3909, -3909, 2102404, 823718),
    ("ST", "2024-12-31", 3935060, 989005, 427533, 128477, 128477, 2027239, 711358),
    ("TEL", "2023-09-30", 16034000, 4979000, 2716000, 1910000, 1904000, 7892000, 4463000),
    ("TEL", "2024-09-30", 15845000, 5317000, 2964000, 3193000, 3194000, 7631000, 4746000),
    ("TEL", "2025-09-30", 17089000, 5906000, 3211000, 1842000, 1842000, 7966000, 5120000),
]

GOLDEN_OUTPUTS = {
    # (ticker, period): gross, operating, net snapshot, net warehouse, current ratio, growth
    ("DD", "2022-12-31"): (30.9211, 15.5335, 44.9988, 45.0795, 3.0190, None),
    ("DD", "2023-12-31"): (30.1044, 14.2277, 3.7993, 4.0935, 2.4254, -7.2905),
    ("DD", "2024-12-31"): (31.5840, 14.7667, 5.8372, 5.9987, 1.3256, 2.6351),
    ("ST", "2022-12-31"): (29.5199, 15.7794, 7.6233, 7.6233, 2.3538, None),
    ("ST", "2023-12-31"): (31.1108, 4.4813, -0.0964, 0.0000, 2.5523, -0.5242),
    ("ST", "2024-12-31"): (25.1332, 10.8647, 3.2649, 3.2649, 2.8498, -2.9359),
    ("TEL", "2023-09-30"): (31.0528, 16.9390, 11.8935, 11.9122, 1.7683, None),
    ("TEL", "2024-09-30"): (33.5563, 18.7062, 20.1546, 20.1578, 1.6079, -1.1787),
    ("TEL", "2025-09-30"): (34.5602, 18.7899, 10.7789, 10.7789, 1.5559, 7.8511),
}


def golden_store(spark, root):
    ids = {"DD": 1, "ST": 2, "TEL": 3}
    facts, fid = [], 1
    for t, p, rev, gp, op, ni, ni_cf, ca, cl in GOLDEN_INPUTS:
        values = {(IS, "totalRevenue"): rev, (IS, "grossProfit"): gp, (IS, "operatingIncome"): op,
                  (IS, "netIncome"): ni, (CF, "netIncome"): ni_cf, (BS, "totalCurrentAssets"): ca,
                  (BS, "totalCurrentLiabilities"): cl}
        rows = wide_facts(ids[t], dt.date.fromisoformat(p), {k: v * 1000 for k, v in values.items()}, fid)
        facts += rows
        fid += len(rows)
    return write_store(spark, root, companies=[(i, t, t, None) for t, i in ids.items()], facts=facts)


@pytest.mark.parametrize("profile", ["snapshot", "warehouse"])
def test_sample_goldens(spark, tmp_path, profile):
    root = golden_store(spark, tmp_path / "s")
    job = D.kpis_snapshot if profile == "snapshot" else D.kpis_warehouse
    got = {(r["ticker"], str(r["fiscal_date_ending"])): r for r in job(spark, root).collect()}
    assert got.keys() == GOLDEN_OUTPUTS.keys()
    for key, (gross, op, net_s, net_w, ratio, growth) in GOLDEN_OUTPUTS.items():
        r = got[key]
        assert r["gross_margin_pct"] == pytest.approx(gross, abs=1e-4)
        assert r["operating_margin_pct"] == pytest.approx(op, abs=1e-4)
        assert r["net_margin_pct"] == pytest.approx(net_s if profile == "snapshot" else net_w, abs=1e-4)
        assert r["current_ratio"] == pytest.approx(ratio, abs=1e-4)
        if growth is None:
            assert r["revenue_yoy_growth_pct"] is None
        else:
            assert r["revenue_yoy_growth_pct"] == pytest.approx(growth, abs=1e-4)


def test_validation_flags_negative_revenue_and_gross_above_revenue(spark, tmp_path):
    body = {"annualReports": [
        {"fiscalDateEnding": "2024-12-31", "totalRevenue": "-1", "grossProfit": "-5"},
        {"fiscalDateEnding": "2023-12-31", "totalRevenue": "10", "grossProfit": "11"},
        {"fiscalDateEnding": "2022-12-31", "totalRevenue": "10", "grossProfit": "4"},
    ]}
    expected = [("totalRevenue", IS, True, "amount"), ("grossProfit", IS, True, "amount"),
                ("costOfRevenue", IS, False, "amount")]
    root = write_store(spark, tmp_path / "s", companies=[(1, "AAA", "AAA", None)],
                       payloads=[payload(1, "AAA", IS, body)], expected=expected)
    got = {str(r["fiscal_date_ending"]): (r["reasons"], r["new_rows"])
           for r in Qy.validated_ingest(spark, root, str(tmp_path / "o")).collect()}
    assert got == {"2024-12-31": (["negative_revenue"], 0), "2023-12-31": (["gross_above_revenue"], 0),
                   "2022-12-31": ([], 2)}
    kinds = {(r["metric_name"], r["kind"]) for r in Qy.validate_schema(spark, root).collect()}
    assert kinds == {("costOfRevenue", "missing")}


def test_ticker_choices_and_display_order(spark, tmp_path):
    from ledgerline.operators import report

    root = golden_store(spark, tmp_path / "s")
    wide = D.wide_metrics_mean(spark, root)
    assert [r[0] for r in report.ticker_choices(wide).collect()] == ["DD", "ST", "TEL"]
    keys = [(r["ticker"], r["fiscal_date_ending"]) for r in report.in_display_order(wide).collect()]
    assert keys == sorted(keys)


def test_body_shape_whitespace_and_trailing_text(spark, tmp_path):
    # Made-up bodies: surrounding whitespace is fine, text after the object is not JSON.
    ok = '\n  {"annualReports": [{"fiscalDateEnding": "2024-12-31", "totalRevenue": "5"}]}\r\n'
    trailing = '{"annualReports": []} trailing'
    root = write_store(spark, tmp_path / "s", companies=[(1, "AAA", "AAA", None)],
                       payloads=[payload(1, "AAA", IS, ok), payload(2, "AAA", BS, trailing, minutes=1)])
    got = {r["function"]: (r["is_json"], r["report_count"]) for r in I.scan_statement_payloads(spark, root).collect()}
    assert got == {IS: (True, 1), BS: (False, None)}


def test_store_setup_twice_keeps_partitioned_facts(spark, tmp_path):
    from ledgerline.sources import store as S

    root = str(tmp_path / "store")
    companies = spark.createDataFrame([(1, "AAA", "Acme", None)], S.schemas.COMPANIES)
    facts = spark.createDataFrame([(i, 1, st, dt.date(2024, 12, 31), f"m{i}", i) for i, st in
                                   enumerate([IS, BS, CF, IS], start=1)], S.schemas.FACTS)
    S.ensure_tables(spark, root, companies, facts)
    again = S.ensure_tables(spark, root)
    counts = {r["table_name"]: r["row_count"] for r in S.table_row_counts(again).collect()}
    assert counts == {"companies": 1, "financial_statements": 4}
    assert again.facts().filter(F.col("statement_type") == BS).count() == 1
    fresh = S.ensure_tables(spark, str(tmp_path / "empty"))
    assert {r["table_name"]: r["row_count"] for r in S.table_row_counts(fresh).collect()} == {
        "companies": 0, "financial_statements": 0}


def test_command_line_runs_a_job(spark, tmp_path):
    from ledgerline import cli

    root = golden_store(spark, tmp_path / "s")
    cli.main(["kpis_warehouse", root, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 9
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")


def test_report_list_with_non_object_elements_still_loads(spark, tmp_path):
    # Made-up body: the list holds a number, a text and one real report.
    body = '{"annualReports": [5, "x", {"fiscalDateEnding": "2024-12-31", "totalRevenue": "9"}], "Information": 7}'
    root = write_store(spark, tmp_path / "s", companies=[(1, "AAA", "AAA", None)],
                       payloads=[payload(1, "AAA", IS, body)])
    row = I.scan_statement_payloads(spark, root).first()
    assert (row["is_json"], row["report_count"], row["information"]) == (True, 3, "7")
    assert facts_of(I.stage_fact_batch(spark, root, str(tmp_path / "o"))) == [("2024-12-31", "totalRevenue", 9)]
    assert [r["reason"] for r in I.report_rejects(spark, root, str(tmp_path / "r")).collect()] == [
        "missing_date", "missing_date"]


def test_kpi_report_in_the_warehouse_profile(spark, tmp_path):
    root = golden_store(spark, tmp_path / "s")
    rows = {(r["ticker"], r["kpi"], r["period"]): r["text"]
            for r in D.kpi_report(spark, root, profile="warehouse").collect()}
    assert rows[("DD", "net_margin_pct", "2023-12-31")] == "4.09%"
    assert rows[("ST", "net_margin_pct", "2023-12-31")] == "0.00%"
    assert rows[("DD", "revenue_yoy_growth_pct", "2022-12-31")] == "N/A"
    assert rows[("TEL", "current_ratio", "2025-09-30")] == "1.56"
    with pytest.raises(ValueError):
        D.kpi_report(spark, root, profile="other")


def test_mark_synced_for_a_chosen_run(spark, tmp_path):
    ok = {"annualReports": []}
    rows = [payload(1, "AAA", st, ok, run=1, minutes=i) for i, st in enumerate([IS, BS, CF])]
    rows += [payload(4, "BBB", IS, ok, run=1, minutes=3), payload(5, "BBB", BS, THROTTLE_BODY, run=1, minutes=4)]
    rows += [payload(6 + i, "BBB", st, ok, run=2, minutes=60 + i) for i, st in enumerate([IS, BS, CF])]
    old = dt.datetime(2023, 1, 1)
    root = write_store(spark, tmp_path / "s", payloads=rows,
                       companies=[(1, "AAA", "A", old), (2, "BBB", "B", old), (3, "CCC", "C", None)])
    first = {r["ticker"]: r["last_synced_at"] for r in O.mark_synced(spark, root, out_dir=str(tmp_path / "a")).collect()}
    assert first == {"AAA": dt.datetime(2024, 6, 3, 9, 0), "BBB": old, "CCC": None}
    second = {r["ticker"]: r["last_synced_at"]
              for r in O.mark_synced(spark, root, run_id=2, out_dir=str(tmp_path / "b")).collect()}
    assert second == {"AAA": old, "BBB": dt.datetime(2024, 6, 3, 10, 0), "CCC": None}


# Made-up rate-limit notice used by the sync tests.
THROTTLE_BODY = {"Information": "Thank you. Our standard API call frequency is 5 calls per minute."}


def test_kpi_matrix_pivots_to_period_columns(spark, tmp_path):
    from ledgerline.operators import report

    root = golden_store(spark, tmp_path / "s")
    long = D.kpi_report(spark, root).filter(F.col("ticker") == "DD")
    periods = ["2022-12-31", "2023-12-31", "2024-12-31"]
    wide = report.kpi_matrix_wide(long, periods).orderBy("kpi_order").collect()
    assert [r["kpi"] for r in wide] == ["gross_margin_pct", "operating_margin_pct", "net_margin_pct",
                                       "current_ratio", "revenue_yoy_growth_pct"]
    assert wide[2]["2023-12-31"] == "3.80%" and wide[3]["2022-12-31"] == "3.02" and wide[4]["2022-12-31"] == "N/A"
