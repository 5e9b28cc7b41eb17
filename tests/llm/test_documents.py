"""Document operators against brute force on small made-up texts with nulls, repeats and odd rows."""

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.accumulators import AccumulatorParam
from pyspark.sql import functions as F

from ledgerline.llm import (
    context_mixing,
    jaccard_join,
    piece_sampling,
    quality_model,
    sharding,
    source_mix,
    substring_dedup,
    weighted_fingerprint,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size int, component_id string"


def made_up_rows():
    """Invented texts: copies, near copies, a shared passage, repeats within a text and empty ones."""
    rnd = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    text = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    passage = text(12)
    texts = [text(rnd.randint(1, 120)) for _ in range(60)]
    base = text(100).split(" ")
    texts += [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 60, 4)]
    texts += [f"{text(9)}\n{passage}\t {text(7)}" for _ in range(6)] + [texts[0]] * 3
    texts += [None, "", "  \n ", "one", "one", "der " * 40, "x" * 5000, "a b c", "A B C", "日本語 😀 text"]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", 1, "clash") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, text(30), None, None, None), (None, "one", "s1", None, None)]


ROWS = made_up_rows()


class Largest(AccumulatorParam):
    """The largest value that any task has added."""

    def zero(self, value):
        return 0

    def addInPlace(self, a, b):
        return max(a, b)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same(got, want):
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, map(tuple, want)))


def test_passages_match_a_count_of_all_windows(docs, empty):
    length, words = 10, [WORD.findall(r[1] or "") for r in ROWS]
    count = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    want = []
    for row, w in zip(ROWS, words):
        gone = {j for i in range(len(w) - length + 1) if count[tuple(w[i:i + length])] > 1 for j in range(i, i + length)}
        want.append((row[0], " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    same(substring_dedup.remove_repeated_passages(docs, length=length).collect(), want)
    assert any(w[3] for w in want) and substring_dedup.remove_repeated_passages(empty).count() == 0


def test_removed_passages_leave_other_white_space_alone(spark):
    shared = " ".join(f"p{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"a\tb\n{shared} c  d"), (2, f"{shared} e\n\nf")], "doc_id long, text string")
    got = substring_dedup.remove_repeated_passages(docs, length=12, spacing=True)
    assert {r.doc_id: r.kept_text for r in got.collect()} == {1: "a\tb\nc  d", 2: "e\n\nf"}


@pytest.mark.parametrize("k,percent", [(4, 85), (5, 80), (2, 60)])
def test_components_match_all_pairs(docs, empty, k, percent):
    sets = []
    for r in ROWS:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set())
    label = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    smallest = {x: min((r[0] for r, y in zip(ROWS, label) if y == x and r[0] is not None), default=None) for x in label}
    want = [(r[0], len(s), smallest[x] if s else r[0]) for r, s, x in zip(ROWS, sets, label)]
    same(jaccard_join.similar_components(docs, k=k, percent=percent).collect(), want)
    assert jaccard_join.similar_components(empty).count() == 0


def test_no_task_compares_a_whole_family_of_near_copies(spark, monkeypatch):
    # Small limits, so that the groups of a small made-up family count as large.
    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", 8)
    monkeypatch.setattr(jaccard_join, "SIGNATURE_BYTES", 2000)
    most = spark.sparkContext.accumulator(0, Largest())
    groups = jaccard_join._groups

    def watched(table):
        for group in groups(table):
            most.add(len(group[0]))
            yield group

    monkeypatch.setattr(jaccard_join, "_groups", watched)
    rnd = random.Random(4)
    base = [f"v{i}" for i in range(120)]
    family = []
    for i in range(150):
        # From near copies to texts that share much with the family but are linked to few of it or none.
        words = list(base)
        for _ in range(rnd.choice([1, 1, 1, 2, 4, 6])):
            words[rnd.randrange(len(words))] = f"new{rnd.randrange(10**6)}"
        family.append((i, " ".join(words)))
    texts = spark.createDataFrame(family, "doc_id long, text string").repartition(5)
    sets = {i: {tuple(w[j:j + 5]) for j in range(len(w) - 4)} for i, t in family for w in [t.split(" ")]}
    label = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    got = jaccard_join.similar_components(texts).collect()
    assert {r.doc_id: r.component_id for r in got} == label and 1 < len(set(label.values())) < 100
    assert 8 < most.value < 50


def test_signatures_are_not_stored(spark):
    from ledgerline.session import checkpoint_root
    # Made-up texts without common words: what is stored to compare them stays small beside them.
    texts = [(i, " ".join(f"v{i}x{j}" for j in range(1000))) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    folder = checkpoint_root(spark).removeprefix("file:")
    stored = lambda: sum(os.path.getsize(os.path.join(at, f)) for at, _, names in os.walk(folder) for f in names)
    before = stored()
    assert jaccard_join.similar_components(docs).count() == len(texts)
    assert stored() - before < 0.25 * sum(len(t) for _, t in texts)


def test_signatures_lose_no_pair():
    import numpy as np
    rnd = np.random.default_rng(3)
    for percent in (60, 80, 85, 95):
        for _ in range(300):
            n = int(rnd.integers(2, 200))
            a = np.unique(rnd.integers(0, 1 << 63, n, dtype=np.uint64))
            swap = int(rnd.integers(0, max(1, n * (100 - percent) // 100) + 1))
            b = np.unique(np.concatenate([a[swap:], rnd.integers(0, 1 << 63, int(rnd.integers(0, swap + 1)), dtype=np.uint64)]))
            common = len(np.intersect1d(a, b))
            if len(b) and common < len(np.union1d(a, b)) and 100 * common >= percent * len(np.union1d(a, b)):
                found, owner = jaccard_join.signatures([a, b], percent)
                assert set(found[owner == 0].tolist()) & set(found[owner == 1].tolist())


def test_sketches_never_overstate_a_difference():
    import numpy as np
    rnd = np.random.default_rng(6)
    for n in (3, 300, 3000):
        a = np.unique(rnd.integers(0, 1 << 63, n, dtype=np.uint64))
        b = np.concatenate([a[n // 5:], rnd.integers(0, 1 << 63, n // 3, dtype=np.uint64)])
        x, y = (np.frombuffer(jaccard_join.parity_sketch(s), np.uint64) for s in (a, b))
        size = min(len(x), len(y))
        differ = int(np.bitwise_count(jaccard_join.folded(x, size) ^ jaccard_join.folded(y, size)).sum())
        assert 0.6 * len(np.setxor1d(a, b)) <= differ <= len(np.setxor1d(a, b))


def test_pieces_decode_to_the_text_and_do_not_depend_on_partitions(docs, empty):
    got = piece_sampling.sample_pieces(docs).collect()
    assert len(got) == len(ROWS) and all(r.lossless for r in got)
    again = piece_sampling.sample_pieces(docs.repartition(7)).collect()
    same([(r.doc_id, r.pieces) for r in got], [(r.doc_id, r.pieces) for r in again])
    assert piece_sampling.sample_pieces(empty).count() == 0


def test_pieces_follow_their_probabilities():
    import numpy as np
    import pyarrow as pa
    folder = os.environ["TOKENIZER_DIR"]
    model = os.path.join(folder, next(f for f in sorted(os.listdir(folder)) if f.endswith(".model")))
    v = piece_sampling.load_vocabulary(model, smoothing=0.5)
    n = 20_000
    ids, first = piece_sampling.segment(pa.array(["the"] * n), np.arange(n, dtype=np.uint64), v)
    found = Counter(tuple(ids[a:b].tolist()) for a, b in zip(first[:-1], first[1:]))
    weight = {p: np.exp(sum(v.log_p[i] for i in p)) for p in found}
    for pieces, count in found.items():
        share = weight[pieces] / sum(weight.values())
        assert abs(count / n - share) < 5 * (share / n) ** 0.5 + 1e-3


def test_sequences_decode_together_as_one_by_one():
    import numpy as np
    import pyarrow as pa
    folder = os.environ["TOKENIZER_DIR"]
    v = piece_sampling.load_vocabulary(os.path.join(folder, next(f for f in sorted(os.listdir(folder)) if f.endswith(".model"))))
    for texts in (["", "ab c", None, "  \u00e9\u2581x\n", ""], [None], []):
        ids, first = piece_sampling.segment(pa.array(texts, pa.string()), np.zeros(len(texts), np.uint64), v)
        got = v.decode_all(ids, first).to_pylist()
        assert got == [v.decode(ids[a:b]) for a, b in zip(first, first[1:])] == [(t or "").encode() for t in texts]


def test_segmentation_needs_little_memory_beside_its_text():
    import tracemalloc

    import numpy as np
    import pyarrow as pa
    folder = os.environ["TOKENIZER_DIR"]
    v = piece_sampling.load_vocabulary(os.path.join(folder, next(f for f in sorted(os.listdir(folder)) if f.endswith(".model"))))
    rnd = random.Random(4)
    # Made-up words, so that nearly every one is new to the lattice.
    text = " ".join("".join(rnd.choices("etaoinshrdlu", k=rnd.randint(3, 9))) for _ in range(70_000))
    tracemalloc.start()
    try:
        piece_sampling.segment(pa.array([text]), np.zeros(1, np.uint64), v)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 200 * len(text)


def test_mixture_reaches_its_targets(spark, docs, empty):
    got = source_mix.mix_sources(docs).collect()
    assert len(got) == len(ROWS) and all(0 <= r.copies <= 3 for r in got)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(sum(r["size"] for r in got))
    assert source_mix.mix_sources(empty).count() == 0
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 30 == 0, "small").alias("source"))
    per = source_mix.mix_sources(many).groupBy("source", "source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
    rows = {r.source: r for r in per.collect()}
    assert rows["small"].target <= 3 * rows["small"].source_size
    assert all(abs(r.taken - r.target) <= 50 for r in rows.values())


def test_mixture_without_ids_and_with_empty_texts(spark):
    rows = [(None, f"{i} b c", "big" if i % 4 else "small") for i in range(800)] + [(i, "", "small") for i in range(20)]
    got = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = Counter()
    for r in got:
        taken[r.source, r.target] += r.size * r.copies
    assert all(abs(n - target) <= 3 for (_, target), n in taken.items())
    assert max(r.copies for r in got) <= 3


@pytest.mark.parametrize("n", [0, 1, 2, 5, 33, 1000])
def test_shards_are_even_gapless_and_repeatable(spark, n):
    df = spark.range(n).withColumnRenamed("id", "doc_id")
    got = sorted(map(tuple, sharding.assign_shards(df, ["doc_id"], 7).select("shard", "slot", "doc_id").collect()))
    counts = Counter(s for s, _, _ in got)
    assert [(s, k) for s, k, _ in got] == [(s, k) for s in sorted(counts) for k in range(counts[s])]
    assert not n or max(counts.values()) - min(counts.get(s, 0) for s in range(7)) <= 1
    assert got == sorted(map(tuple, sharding.assign_shards(df.repartition(5), ["doc_id"], 7).select("shard", "slot", "doc_id").collect()))


def test_scores_rest_on_exact_counts(docs, empty):
    import math
    training = F.col("doc_id") % 3 != 0
    words = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), None] for r in ROWS]
    count = Counter(w for r, ws in zip(ROWS, words) if r[0] is not None and r[0] % 3 for w in ws)
    total, below = sum(count.values()), sum(count.values()) + 0.5 * (len(count) + 1)
    want = [(r[0], len(ws), sum(count[w] > 0 for w in ws), total, round(sum(math.log10((count[w] + 0.5) / below) for w in ws), 6))
            for r, ws in zip(ROWS, words)]
    got = context_mixing.score_texts(docs, training).collect()
    same([(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got], want)
    assert all(r.score < 0 for r in got) and context_mixing.score_texts(empty, training).count() == 0


def test_phrases_of_the_training_texts_raise_the_score(spark):
    # Made-up words with one ending, so that only the words themselves tell phrases apart.
    rnd = random.Random(8)
    names = [f"w{i:04}ing" for i in range(3000)]
    training = [rnd.sample(names, 60) for _ in range(200)]
    known = training[7][10:40]
    rows = [*enumerate(" ".join(t) for t in training), (1000, " ".join(known)), (1001, " ".join(known[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in context_mixing.score_texts(docs, F.col("doc_id") < 1000).where("doc_id >= 1000").collect()}
    assert got[1000] > got[1001] + 30


@pytest.mark.parametrize("n", [0, 1, 1000])
def test_packed_counts_and_hashes_come_back(n):
    import numpy as np
    values = np.sort(np.random.default_rng(n).integers(0, 1 << 48, n, np.uint64))
    packed = [context_mixing.pack(values, rising=True), context_mixing.pack(values[:0], rising=True)]
    assert [x.tolist() for x in context_mixing.unpack(packed, rising=True)] == [values.tolist(), []]
    assert context_mixing.unpack([context_mixing.pack(values[::-1].copy())])[0].tolist() == values[::-1].tolist()


@pytest.mark.parametrize("n", [1, 2, 5000])
def test_hashes_are_found_at_their_places(n):
    import numpy as np
    rng = np.random.default_rng(n)
    for width in (48, 64):
        held = np.unique(rng.integers(0, (1 << width) - 1, n, np.uint64))
        wanted = rng.choice(held, 3 * n)
        assert np.array_equal(context_mixing.places(held, wanted, width), np.searchsorted(held, wanted))


def test_scores_do_not_depend_on_how_many_tokens_are_looked_up_at_once(monkeypatch):
    import numpy as np
    rng = np.random.default_rng(3)
    odds = [rng.normal(size=s * context_mixing.LEAVES).astype(np.float32) for s in context_mixing.SIZES]
    text = np.repeat(np.arange(6), [40, 1, 7, 7, 300, 2])
    leaf = rng.integers(0, context_mixing.LEAVES, len(text))
    want = context_mixing.mix_scores(leaf, text, 6, odds)
    for most in (1, 9):
        monkeypatch.setattr(context_mixing, "STEP_TOKENS", most)
        assert np.array_equal(context_mixing.mix_scores(leaf, text, 6, odds), want)


def test_starting_weights_trust_the_table_that_tells_leaves_apart():
    import numpy as np
    # The leaf follows from the one before it; the one before that says nothing more.
    seen = np.zeros((context_mixing.LEAVES,) * 3, np.int64)
    for one in range(context_mixing.LEAVES):
        seen[:, one, (one * 7 + 3) % context_mixing.LEAVES] = 2
    odds, weights = context_mixing.fit_mix(seen)
    assert (weights[:, 1] > weights[:, 0]).all() and np.isfinite(weights).all()
    assert (context_mixing.fit_mix(seen * 0)[1] == context_mixing.FIRST_WEIGHT).all()


def test_the_mix_adapts_within_the_first_words():
    import numpy as np
    odds = [np.zeros(s * context_mixing.LEAVES, np.float32) for s in context_mixing.SIZES]
    leaf = np.full(12, 9)
    score = lambda n: context_mixing.mix_scores(leaf[:n], np.zeros(n, np.int64), 1, odds)[0]
    # The twelfth repeat of a leaf is expected more than the first.
    assert score(12) - score(11) > score(1) + 0.5


def test_word_chances_add_up_to_one():
    import numpy as np
    # Three known words after contexts seen 10 and 4 times; the leaf of each is certain.
    share = np.array([0.5, 0.3, 0.2]), np.array([0.25, 0, 0.75])
    follow = [(np.full(3, seen), s) for seen, s in zip((10.0, 4.0), share)]
    odds = [np.zeros(s * context_mixing.LEAVES, np.float32) for s in context_mixing.SIZES]
    leaf = np.zeros(3, np.int64)
    one = context_mixing.mix_scores(leaf[:1], leaf[:1], 1, odds)[0]
    got = context_mixing.mix_scores(leaf, np.arange(3), 3, odds, np.log([0.6, 0.3, 0.1]) - one, follow)
    assert np.exp(got).sum() == pytest.approx(1, abs=1e-6)


def test_leaf_probabilities_add_up_to_one():
    import numpy as np
    odds = [np.random.default_rng(1).normal(size=s * context_mixing.LEAVES).astype(np.float32) for s in context_mixing.SIZES]
    # The same beginning followed by each leaf in turn.
    leaf = np.array([[5, 9, 9, 40, last] for last in range(context_mixing.LEAVES)])
    text = np.repeat(np.arange(len(leaf)), leaf.shape[1])
    whole = context_mixing.mix_scores(leaf.ravel(), text, len(leaf), odds)
    start = context_mixing.mix_scores(leaf[:1, :-1].ravel(), text[:4], 1, odds)
    assert np.exp(whole - start).sum() == pytest.approx(1, abs=1e-4)


def test_fingerprints_estimate_weighted_similarity(spark, docs, empty):
    got = weighted_fingerprint.edited_copies(docs).collect()
    order = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want = []
    for r, after in zip(order, [*order[1:], order[0]]):
        t, q = r[1] or "", len(r[1] or "") // 4
        want.append((r[0], len(t), hashlib.sha256((t[:len(t) - q] + (after[1] or "")[:q]).encode()).hexdigest()))
    same([(r.doc_id, r.n_chars, hashlib.sha256(r.edited_text.encode()).hexdigest()) for r in got], want)
    assert weighted_fingerprint.edited_copies(empty).count() == 0
    import pyarrow as pa
    a, b = [f"word{i:03}" for i in range(300)], [f"word{i:03}" for i in range(100, 400)]
    x, y = weighted_fingerprint.fingerprints(pa.array([" ".join(a), " ".join(b)]), samples=2000)
    assert (x == y).mean() == pytest.approx(0.5, abs=0.05)


def test_quality_is_learned_and_holds_on_unseen_texts(spark, empty):
    rnd = random.Random(2)
    # Made-up texts: good ones are plain words, bad ones shout.
    plain = lambda: " ".join(rnd.choice(["tree", "river", "stone", "cloud"]) + rnd.choice("abc") for _ in range(30))
    rows = [(i, plain() if i % 4 else plain().upper() + "!!") for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, ""), (None, "x")], "doc_id long, text string").withColumn("kind", F.lit("k"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(5000, 1), (3, None), (None, 0)], "doc_id long, quality int")
    for metadata in ([], ["kind"]):
        model = quality_model.fit_quality(docs, labels, metadata=metadata)
        got = docs.select("doc_id", model.score("text").alias("p")).collect()
        assert len(got) == 403 and all(0 <= r.p <= 1 for r in got)
        assert sum((r.p >= 0.3) == (r.doc_id % 4 > 0) for r in got if r.doc_id is not None and 200 <= r.doc_id < 400) >= 195
    assert empty.withColumn("kind", F.lit("k")).select(model.score("text")).collect() == []


def test_sketch_of_few_texts_is_small_on_its_way():
    texts = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{i}" for i in range(60))] * 2})
    counted = list(substring_dedup.partition_sketch("text", 35)(iter([texts])))[0].to_pylist()
    cells = next(r for r in counted if r["row"] == 0 and r["more"])
    part = pa.RecordBatch.from_pylist([cells], schema=pa.schema([("row", pa.int32()), ("segment", pa.int32()), ("once", pa.binary()), ("more", pa.binary())]))
    merged = list(substring_dedup._merge_segment(iter([part])))[0]
    assert merged.nbytes < 4096
