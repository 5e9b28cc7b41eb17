from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import merkle_manifest as M

SCHEMA = "doc_id long, lang string, text string, leaf string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def framed(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    """The top of a tree, and for each leaf the siblings on its way there with the leaf's place among them."""
    paths, nodes, owners = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        above, over = [], []
        for s in range(0, len(nodes), 8):
            run = nodes[s:s + 8]
            for j, own in enumerate(owners[s:s + 8]):
                for i in own:
                    paths[i].append((run[:j], run[j + 1:]))
            above.append(digest(*run))
            over.append([i for own in owners[s:s + 8] for i in own])
        nodes, owners = above, over
    return nodes[0], paths


def expected(rows, suspect):
    groups = {}
    for r in rows:
        leaf = digest(*map(framed, r[:3]))
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, leaf, digest(*map(framed, suspect(r)))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: tree([leaf for _, _, leaf, _ in sorted(groups[g])]) for g in order}
    root, upper = tree([tops[g][0] for g in order])
    out = []
    for g, over in zip(order, upper):
        for (known, key, leaf, other), path in zip(sorted(groups[g]), tops[g][1]):
            folded = other
            for before, after in path + over:
                folded = digest(*before, folded, *after)
            proof = digest(*[h for before, after in path + over for h in before + after])
            out.append((key if known else None, leaf, tops[g][0], root, proof, folded, folded == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_match_a_plain_tree(spark, levels):
    # With one level a block holds 8 leaves, so that small trees need several rounds of the exchange.
    sizes = {None: 3, "a": 1, "é": 9, "z": 585 + 4, **{f"g{i}": 1 + i for i in range(7)}}
    rows = [(1000 * g + i, lang, f"Text {i}", "clash") for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, "z", None, None), (1, "z", "", None), (1, "z", "", None), (2, "z", "ünï", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = M.prove_rows(df, "doc_id", "lang", ["doc_id", "lang", "text"], {"text": F.lower("text")}, levels).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows, lambda r: (*r[:2], r[2] and r[2].lower()))


def test_empty_table_and_single_row(spark):
    df = spark.createDataFrame([(5, None, "x", None)], SCHEMA)
    assert M.prove_rows(df.limit(0), "doc_id", "lang", ["text"]).count() == 0
    row = M.prove_rows(df, "doc_id", "lang", ["text"]).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("1:x") and row.verified
    assert row.proof_sha256 == digest("")
