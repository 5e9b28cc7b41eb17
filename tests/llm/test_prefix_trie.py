import random
from hashlib import sha256

import pytest

from ledgerline.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, ids=()):
    convs = {i: [] for i in ids}
    for r in rows:
        if r[0] is not None:
            convs.setdefault(r[0], []).append((r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    members = {}
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    out = []
    for node, convs_here in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        ends = ",".join(str(c) for c in sorted(c for c in convs_here if paths[c] == node))
        out.append((min(convs_here), len(node), min(members[node[:-1]]) if node else None, len(convs_here), len(children),
                    len(leaves), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("bits", [15, 3])
def test_trie_matches_brute_force(spark, monkeypatch, bits):
    # With 8 cells nearly every tail is taken for shared and must be found out by the exact grouping.
    monkeypatch.setattr(prefix_trie, "LEAST_BITS", bits)
    monkeypatch.setattr(prefix_trie, "MOST_BITS", bits)
    rnd = random.Random(3)
    rows = []
    for c in range(60):
        rows += [(c, t, rnd.choice("ua"), rnd.choice(["", "hi", "ünï", "why so"]), "clash") for t in range(rnd.choice([1, 2, 3, 6]))]
    rows += [(c, t, "u", f"copied {t}", None) for c in range(100, 130) for t in range(4)]
    rows += [(200, None, None, None, None), (200, 1, "u", "x", None), (200, 1, "u", "x", None), (None, 1, "u", "hi", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(5,), (300,), (None,)], "conv_id long")
    got = prefix_trie.build_trie(df, ids).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows, [300])


def test_one_conversation_and_none(spark):
    df = spark.createDataFrame([(7, 1, "u", "a", None), (7, 2, "a", "b", None)], SCHEMA)
    got = prefix_trie.build_trie(df).collect()
    assert sorted(map(tuple, got), key=repr) == expected([tuple(r) for r in df.collect()])
    assert prefix_trie.build_trie(df.limit(0)).count() == 0
