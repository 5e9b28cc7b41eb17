import datetime as dt
import math

import pandas as pd

from ledgerline.operators import anomaly as A
from tests.compare import assert_same_rows


def lower_median(values):
    s = sorted(values)
    return s[math.ceil(0.5 * len(s)) - 1]


def mag(v):
    return math.log10(1 + abs(v))


def sign(v):
    return (v > 0) - (v < 0)


def expected(history, landed, threshold=3.5, min_history=4, min_scale=0.1):
    groups = {}
    for t, st, m, v in history:
        groups.setdefault((t, st, m), []).append(v)
    rows = []
    for pid, t, st, d, m, v in landed:
        vals = groups.get((t, st, m))
        if vals:
            mags = [mag(x) for x in vals]
            c = lower_median(mags)
            devs = [abs(x - c) for x in mags]
            mad, mean_ad = lower_median(devs), sum(devs) / len(devs)
            spread = mad * 1.4826 if mad > 0 else (mean_ad * 1.2533 if mean_ad > 0 else 0.0)
            scale = max(spread, min_scale)
            signs = {sign(x) for x in vals if x != 0}
            steady = signs.pop() if len(signs) == 1 else None
            n, z = len(vals), abs(mag(v) - c) / scale
        else:
            c = scale = z = steady = None
            n = 0
        broken = steady is not None and sign(v) != 0 and sign(v) != steady
        flag = n >= min_history and ((z is not None and z > threshold) or broken)
        rows.append((pid, t, st, d, m, v, n, c, scale, z, flag))
    return pd.DataFrame(rows, columns=["payload_id", "ticker", "statement_type", "fiscal_date_ending",
                                       "metric_name", "metric_value", "history_count", "center", "scale",
                                       "score", "is_anomaly"])


def test_scores_against_brute_force(spark):
    # Made-up history: a growing revenue, a flow that swings sign, a constant
    # series, a short series and a series with zeros.
    history = ([("AAA", "INCOME_STATEMENT", "totalRevenue", v) for v in (100, 110, 121, 133, 146, 161)]
               + [("AAA", "CASH_FLOW", "cashflowFromFinancing", v) for v in (-50, 40, -70, 65, -45)]
               + [("AAA", "BALANCE_SHEET", "totalCurrentAssets", 50)] * 5
               + [("BBB", "INCOME_STATEMENT", "netIncome", v) for v in (-5, 7, 0)]
               + [("CCC", "CASH_FLOW", "netIncome", v) for v in (0, 10, 0, 12)])
    d = dt.date(2024, 12, 31)
    landed = [(1, "AAA", "INCOME_STATEMENT", d, "totalRevenue", 177),
              (2, "AAA", "INCOME_STATEMENT", d, "totalRevenue", 177000),
              (3, "AAA", "INCOME_STATEMENT", d, "totalRevenue", -150),
              (4, "AAA", "CASH_FLOW", d, "cashflowFromFinancing", 55),
              (5, "AAA", "CASH_FLOW", d, "cashflowFromFinancing", -55000),
              (6, "AAA", "BALANCE_SHEET", d, "totalCurrentAssets", 52),
              (7, "AAA", "BALANCE_SHEET", d, "totalCurrentAssets", 5000),
              (8, "BBB", "INCOME_STATEMENT", d, "netIncome", 1000000),
              (9, "CCC", "CASH_FLOW", d, "netIncome", -11),
              (10, "ZZZ", "CASH_FLOW", d, "netIncome", 1)]
    h = spark.createDataFrame(history, "ticker string, statement_type string, metric_name string, metric_value bigint")
    l = spark.createDataFrame(landed, "payload_id bigint, ticker string, statement_type string, "
                                      "fiscal_date_ending date, metric_name string, metric_value bigint")
    got = A.score(l, A.fit(h))
    want = expected(history, landed)
    assert_same_rows(got, want, key=["payload_id"])
    flags = {r["payload_id"]: r["is_anomaly"] for r in got.collect()}
    assert flags == {1: False, 2: True, 3: True, 4: False, 5: True, 6: False, 7: True, 8: False, 9: True, 10: False}
