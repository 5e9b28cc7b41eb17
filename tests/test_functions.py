"""Property tests of the text parsers against plain-Python statements of their rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.parsing import parse_fiscal_date, parse_whole_number

WS = "[ \t\n\x0b\f\r]*"
WHOLE = re.compile(f"{WS}[+-]?[0-9]+{WS}")
ISO = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}")


def python_whole(text):
    if text is None or not WHOLE.fullmatch(text):
        return None
    n = int(text)
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def python_date(text):
    if text is None or not ISO.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


number_text = st.one_of(
    st.text(alphabet=" \t\n+-0123456789.eE,_x", max_size=12),
    st.integers(min_value=-(2 ** 70), max_value=2 ** 70).map(str),
    st.builds(lambda pad, n, pad2: pad + str(n) + pad2, st.sampled_from(["", " ", "\t", "  "]),
              st.integers(min_value=-(2 ** 64), max_value=2 ** 64), st.sampled_from(["", " ", "\n"])),
    st.sampled_from(["None", "--", "1.5", "1e3", "1,000", "+5", "-0", "007", "", " ", "+", "-", "9223372036854775807",
                     "9223372036854775808", "-9223372036854775808", "-9223372036854775809"]),
)

date_text = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.text(alphabet="0123456789-/ T", max_size=12),
    st.sampled_from(["2023-6-30", "2023", "2024-02-29", "2023-02-29", "2024-12-31T00:00", " 2024-01-01", "20240101"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(number_text, min_size=300, max_size=300))
def test_whole_number_parsing(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_whole_number(F.col("t")).alias("v")).collect()}
    assert all(got[i] == python_whole(t) for i, t in enumerate(texts)), [
        (t, got[i], python_whole(t)) for i, t in enumerate(texts) if got[i] != python_whole(t)][:5]


@settings(max_examples=5, deadline=None)
@given(st.lists(date_text, min_size=300, max_size=300))
def test_fiscal_date_parsing(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", parse_fiscal_date(F.col("t")).alias("d")).collect()}
    assert all(got[i] == python_date(t) for i, t in enumerate(texts)), [
        (t, got[i], python_date(t)) for i, t in enumerate(texts) if got[i] != python_date(t)][:5]


kpi_values = st.one_of(
    st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False),
    st.integers(min_value=-10 ** 6, max_value=10 ** 6).map(lambda n: n / 1000 + 0.0005),
    st.integers(min_value=-10 ** 6, max_value=10 ** 6).map(lambda n: n / 8),
    st.sampled_from([0.125, 2.675, -0.001, -0.0, 0.0, 1234.5, 0.005, 0.015, -0.005, 1e-9]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(kpi_values, min_size=300, max_size=300))
def test_kpi_text_matches_python_formatting(spark, values):
    from ledgerline.functions.formatting import kpi_text

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r["i"]: (r["p"], r["r"]) for r in df.select(
        "i", kpi_text(F.lit("net_margin_pct"), F.col("v")).alias("p"),
        kpi_text(F.lit("current_ratio"), F.col("v")).alias("r")).collect()}
    bad = [(v, got[i]) for i, v in enumerate(values) if got[i] != (f"{v:.2f}%", f"{v:.2f}")]
    assert not bad, bad[:5]


def report_text(pairs):
    """A JSON object written by hand, so a key may repeat."""
    import json

    return "{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in pairs) + "}"


date_values = st.sampled_from(["2021-12-31", "2022-12-31", "2023-12-31", "2024-12-31", "2024-6-30", "2023",
                               "2022-02-30", "null"])
metric_values = st.sampled_from(["1", " 20 ", "-3", "None", "--", "1.5", "4e2", None, "+7", "99999999999999999999"])
report = st.tuples(
    st.one_of(st.none(), date_values),
    st.lists(st.tuples(st.sampled_from(["totalRevenue", "netIncome", "grossProfit", "ebit"]), metric_values),
             max_size=6))


def body_of(reports):
    parts = []
    for date, pairs in reports:
        items = ([] if date is None else [("fiscalDateEnding", None if date == "null" else date)]) + list(pairs)
        parts.append(report_text(items))
    return '{"annualReports": [' + ", ".join(parts) + "]}"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(report, max_size=6), min_size=40, max_size=40))
def test_kept_report_facts_match_the_row_rules(spark, bodies):
    from ledgerline.operators import reports as R
    from ledgerline.operators import responses as Q
    from tests import brute as B

    texts = [body_of(b) for b in bodies]
    df = spark.createDataFrame([(i, "INCOME_STATEMENT", t) for i, t in enumerate(texts)],
                               "payload_id long, function string, body string")
    kept = R.with_kept_reports(Q.decode(df), "annual", "kept", when=F.col("loadable"))
    facts = R.explode_kept(kept, "kept", ["payload_id"]).collect()
    got = {}
    for r in facts:
        got.setdefault(r["payload_id"], {})[(r["fiscal_date_ending"], r["metric_name"])] = (
            r["metric_value"], r["report_pos"])
    for i, t in enumerate(texts):
        want = B.staged({"body": t})
        assert got.get(i, {}) == want, (t, got.get(i), want)
