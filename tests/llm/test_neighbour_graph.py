import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import neighbour_graph

SCHEMA = "vec_id long, embedding array<float>, score string"


def nearest(rows, queries, k):
    good = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in queries:
        if q in good:
            scores = [(-(good[q] * v).sum(), i) for i, v in good.items() if i != q and len(v) == len(good[q])]
            out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def found_by(df, k=20):
    got = {}
    for r in neighbour_graph.nearest_neighbours(df, df.where("vec_id % 20 = 0"), k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    return got


def test_recall_and_exact_scores(spark):
    rnd = np.random.default_rng(2)
    centres = rnd.normal(size=(6, 24))
    x = centres[np.arange(3000) % 6] + rnd.normal(size=(3000, 24))
    x[1000:1400] = x[1000]  # one vector many times over
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    want, got = nearest(rows, range(0, 3000, 20), 20), found_by(spark.createDataFrame(rows, SCHEMA))
    assert got.keys() == want.keys() and all(len(got[q]) == 20 for q in got)
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in got]
    assert np.mean(hits) >= 0.95
    assert got[1000] == want[1000]
    assert all(abs(s - float((x[q].astype(np.float32).astype(float) * x[i].astype(np.float32)).sum())) < 1e-9 for q in got for i, s in got[q])


def test_few_and_odd_rows(spark):
    rows = [(i, [float(i % 7 - 3), 1.0], None) for i in range(0, 60, 5)]
    rows += [(0, rows[0][1], None), (None, [1.0, 1.0], None), (100, None, None), (120, [], None), (140, [0.0, 0.0], None),
             (160, [float("nan"), 1.0], None), (180, [None, 1.0], None), (200, [1.0], None), (220, [2.0], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert found_by(df) == nearest(rows, range(0, 240, 20), 20)
    assert neighbour_graph.nearest_neighbours(df.limit(0), df).count() == 0


def test_queries_travel_and_vectors_stay(spark, monkeypatch):
    x = np.random.default_rng(3).normal(size=(2500, 16))
    vectors = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(x)], "node long, vector binary")
    graph = neighbour_graph.build_graph(vectors, 16)
    sent, in_blocks = [], neighbour_graph.in_blocks

    def counted(left, right, run, schema):
        sent.append(right.count())
        return in_blocks(left, right, run, schema)

    monkeypatch.setattr(neighbour_graph, "in_blocks", counted)
    monkeypatch.setattr(neighbour_graph, "QUERY_BLOCKS", 1)
    asked = vectors.where("node % 50 = 0").select("node", F.col("node").alias("name"))
    assert neighbour_graph.search_graph(graph, asked, 16).count() == 50
    # One message for each query and part of the graph, however many vectors the walk looks at.
    assert max(sent) <= 50
