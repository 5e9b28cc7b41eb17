"""Language-model score of texts by online logistic context mixing.

A text is a sequence of lower-case words and one end mark. Every token is
coded as six binary decisions that lead to one of 64 leaves: the end mark, the
39 commonest words, or one of 24 classes of all other words by their ending;
within a class, words share the probability by their counts in the training
texts. Four predictors estimate each decision: three from tables of the
training texts, hashed by no, one and two preceding leaves, and one from the
text so far. Their log odds are mixed with weights gated by the depth of the
decision. A text starts with the weights that fit the training texts best;
every token then moves them by the errors made, so the mix adapts to the text.

Two more predictors know every word: how often the training texts go on with
it after the preceding word, and after the preceding two. A gate shares the
probability among them and the decisions. It opens for a predictor with the
occurrences of the preceding words, and moves after every token towards those
that did better. The score is the log probability of the whole text.

Counts of words and of runs of two and three cover all training texts. They
are summed in hash buckets, which blocks of documents ask for the counts of
what they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.shared import block_count, text_size, written

DEPTH = 6
LEAVES = 1 << DEPTH
COMMON = 39
CLASSES = LEAVES - 1 - COMMON
RATE = 0.02
GATE_RATE = 0.05
#: Weight of every predictor before anything is learned.
FIRST_WEIGHT = 0.3
BUCKET_BYTES = 4 << 20
#: Bytes of text mixed at once, every text by one token a step.
MIX_BYTES = 16 << 20
#: Tokens for which the mix looks up tables at once.
STEP_TOKENS = 1 << 14
#: Occurrences of the preceding word, and of the preceding two, at which the gate of what followed them starts half open.
HALF = (200, 8)
_END = np.uint64(0x5851F42D4C957F2D)
#: Bytes that hold the hash of a run, or a count.
_RUN = 6
_NODES = (1 << np.arange(DEPTH)).astype(np.int64)
_SHIFT = DEPTH - np.arange(DEPTH)


class Model(NamedTuple):
    """What scoring needs besides the counts of a block's words; its size does not depend on the corpus."""

    common: np.ndarray
    leaf_count: np.ndarray
    leaf_words: np.ndarray
    total: int
    distinct: int
    ends: int
    odds: list[np.ndarray]
    weights: np.ndarray


def word_class(words: W.Words) -> np.ndarray:
    """Class of each word by its last two bytes, capital letters folded."""
    last = words.data[words.end - 1]
    other = np.where(words.end - words.start > 1, words.data[words.end - 2], 0)
    fold = lambda b: b + ((b >= 65) & (b <= 90)) * 32
    return (W.mix(fold(last).astype(np.uint64) * np.uint64(512) + fold(other).astype(np.uint64)) % np.uint64(CLASSES)).astype(np.int64)


def word_runs(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the two and the three tokens that end at every token; a text begins after two end marks."""
    n = len(words.first) - 1
    own = np.full(len(words.hash) + n, _END, np.uint64)
    own[np.arange(len(words.hash)) + words.text] = words.hash
    two = np.roll(own, 2)
    two[words.first[:-1] + np.arange(n)] = _END
    pair = W.mix(own + np.roll(own, 1) * np.uint64(0x9E3779B97F4A7C15))
    return tuple(run >> np.uint64(64 - 8 * _RUN) for run in (pair, W.mix(pair + two * np.uint64(0xD6E8FEB86659FD93))))


class Held(NamedTuple):
    """Distinct words and runs of a block in order, with their counts in its training texts, and the words' classes."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    runs: np.ndarray
    run_counts: np.ndarray


def _held(table: pa.Table, text: str) -> Held:
    hashes, counts, classes, runs = [], [], [], []
    for part in W.slices(table, text):
        words = W.split_words(part.column(text), lower=True)
        training = part.column("training").to_numpy()
        distinct, at, where = np.unique(words.hash, return_index=True, return_inverse=True)
        hashes.append(distinct)
        counts.append(np.bincount(where, weights=training[words.text], minlength=len(distinct)))
        classes.append(word_class(words)[at] if len(at) else np.zeros(0, np.int64))
        of_token = np.repeat(training, np.diff(words.first) + 1).astype(np.uint64)
        runs += [run << np.uint64(1) | of_token for run in word_runs(words)]
    distinct, at, where = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    total = np.bincount(where, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.uint64)
    runs = np.sort(np.concatenate(runs))
    first = np.flatnonzero(np.diff(runs >> np.uint64(1), prepend=np.uint64(1 << 63)))
    return Held(distinct, total, np.concatenate(classes)[at], runs[first] >> np.uint64(1), np.add.reduceat(runs & np.uint64(1), first))


def pack(values: np.ndarray, width: int = _RUN, rising: bool = False) -> bytes:
    """Compress the low bytes of 64-bit values, all first bytes before all second ones; rising values by their differences."""
    if rising:
        values = np.diff(values, prepend=np.uint64(0))
    return zstandard.compress(np.concatenate([(values.view(np.uint64) >> np.uint64(8 * i)).astype(np.uint8) for i in range(width)]), 1)


def unpack(packed: list[bytes], width: int = _RUN, rising: bool = False) -> list[np.ndarray]:
    """What :func:`pack` was given, for each of its results."""
    out = []
    for one in packed:
        planes = np.frombuffer(zstandard.decompress(one), np.uint8).reshape(width, -1)
        wide = np.zeros((planes.shape[1], 8), np.uint8)
        wide[:, :width] = planes.T
        values = wide.view(np.uint64).ravel()
        out.append(np.cumsum(values, dtype=np.uint64) if rising else values)
    return out


def places(held: np.ndarray, wanted: np.ndarray, width: int = 8 * _RUN) -> np.ndarray:
    """Where each wanted hash stands among the held ones, which rise, differ and include it.

    Hashes of ``width`` bits spread evenly, so their first bits lead to within a few places; a search by halves reads
    far more of the memory.
    """
    bits = len(held).bit_length()
    shift = np.uint64(width - bits)
    first = np.concatenate([[0], np.cumsum(np.bincount((held >> shift).astype(np.int64), minlength=1 << bits))])
    at = first[(wanted >> shift).astype(np.int64)]
    off = np.flatnonzero(held[at] != wanted)
    while len(off):
        at[off] += 1
        off = off[held[at[off]] != wanted[off]]
    return at


def _distinct(table: pa.Table, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Words and runs as :func:`_held` orders them, without counts."""
    hashes, runs = [], []
    for part in W.slices(table, text):
        words = W.split_words(part.column(text), lower=True)
        hashes.append(words.hash)
        runs += word_runs(words)
    for found in (hashes, runs):
        found[:] = [np.sort(np.concatenate(found))]
    return tuple(found[0][np.diff(found[0], prepend=~found[0][:1]) != 0] for found in (hashes, runs))


def _ask(text: str, buckets: int):
    edges = np.arange(buckets + 1, dtype=np.uint64) * np.uint64(-(-(1 << 8 * _RUN) // buckets))

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        held = _held(table, text)
        of_words = np.searchsorted(held.words >> np.uint64(64 - 8 * _RUN), edges)
        of_runs = np.searchsorted(held.runs, edges)
        asked = np.flatnonzero(np.diff(of_words) + np.diff(of_runs)).tolist()
        cut = lambda values, at, *form: pa.array([pack(values[at[i] : at[i + 1]], *form) for i in asked], pa.binary())
        return pa.table({
            "bucket": pa.array(asked, pa.int64()), "block": pa.array([key[0].as_py()] * len(asked), pa.int64()),
            "words": cut(held.words, of_words, 8, True), "counts": cut(held.counts, of_words), "classes": cut(held.classes, of_words, 1),
            "runs": cut(held.runs, of_runs, _RUN, True), "run_counts": cut(held.run_counts, of_runs)})
    return ask


def _add_up(asked: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Total count of everything each block asked for; also where each distinct item occurs first, and its total."""
    items = np.concatenate(asked)
    order = np.argsort(items, kind="stable")
    new = np.ones(len(items), bool)
    np.not_equal(items[order][1:], items[order][:-1], out=new[1:])
    first = np.flatnonzero(new)
    of_distinct = np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else np.zeros(0, np.uint64)
    total = np.empty(len(items), np.uint64)
    total[order] = np.repeat(of_distinct, np.diff(first, append=len(items)))
    return [pack(x) for x in np.split(total, np.cumsum([len(x) for x in asked])[:-1])], order[first], of_distinct


ASK = "bucket long, block long, words binary, counts binary, classes binary, runs binary, run_counts binary"
ANSWER = "block long, bucket long, counts binary, run_counts binary, word long, class int, count long, distinct long"


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """Total counts for each block that asked; also this bucket's sums by class and its commonest words."""
    column = lambda name, *form: unpack(table.column(name).to_pylist(), *form)
    words = column("words", 8, True)
    counts, at, total = _add_up(words, column("counts"))
    run_counts, _, _ = _add_up(column("runs", _RUN, True), column("run_counts"))
    distinct, classes, total = np.concatenate(words)[at], np.concatenate(column("classes", 1))[at].astype(np.int64), total.astype(np.int64)
    top = np.lexsort((distinct, -total))[:COMMON]
    top = top[total[top] > 0]
    n, k = len(words), CLASSES
    blank = lambda m: [None] * m
    return pa.table({
        "block": pa.array(table.column("block").to_pylist() + blank(k + len(top)), pa.int64()),
        "bucket": pa.array([key[0].as_py()] * (n + k + len(top)), pa.int64()),
        "counts": pa.array(counts + blank(k + len(top)), pa.binary()),
        "run_counts": pa.array(run_counts + blank(k + len(top)), pa.binary()),
        "word": pa.array(blank(n + k) + distinct[top].view(np.int64).tolist(), pa.int64()),
        "class": pa.array(blank(n) + list(range(k)) + classes[top].tolist(), pa.int32()),
        "count": pa.array(blank(n) + np.bincount(classes, weights=total, minlength=k).astype(int).tolist() + total[top].tolist(), pa.int64()),
        "distinct": pa.array(blank(n) + np.bincount(classes[total > 0], minlength=k).tolist() + [1] * len(top), pa.int64())})


def leaves(words: W.Words, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaf of every token, the text it belongs to, and which tokens are words (the rest are end marks)."""
    order = np.argsort(common)
    place = np.minimum(np.searchsorted(common, words.hash, sorter=order), max(0, len(common) - 1))
    known = common[order][place] == words.hash if len(common) else np.zeros(len(words.hash), bool)
    leaf = 1 + COMMON + word_class(words) if len(words.hash) else np.zeros(0, np.int64)
    leaf[known] = 1 + order[place[known]]
    n = len(words.first) - 1
    at = np.arange(len(leaf)) + words.text
    out, is_word, text = np.zeros(len(leaf) + n, np.int64), np.zeros(len(leaf) + n, bool), np.repeat(np.arange(n), np.diff(words.first) + 1)
    out[at], is_word[at] = leaf, True
    return out, text, is_word


def contexts(leaf: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Numbers of the contexts of zero, one and two preceding leaves; a text begins after two end marks."""
    one, two = np.zeros_like(leaf), np.zeros_like(leaf)
    one[1:] = np.where(text[1:] == text[:-1], leaf[:-1], 0)
    two[2:] = np.where(text[2:] == text[:-2], leaf[:-2], 0)
    return [np.zeros_like(leaf), one, two * LEAVES + one]


SIZES = (1, LEAVES, LEAVES * LEAVES)


def _train(text: str, common: np.ndarray):
    """Count the leaves after every two preceding leaves over one partition of training texts."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LEAVES**3, np.int64)
        for batch in batches:
            for part in W.slices(batch, text):
                leaf, owner, _ = leaves(W.split_words(part.column(text), lower=True), common)
                seen += np.bincount(contexts(leaf, owner)[2] * LEAVES + leaf, minlength=seen.size)
        cell = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(seen[cell])], names=["cell", "count"])
    return train


def decisions(seen: np.ndarray) -> np.ndarray:
    """How often each decision was no and yes, by context and node, from the counts of leaves by context."""
    out = np.zeros((len(seen), LEAVES, 2))
    for depth in range(DEPTH):
        out[:, 1 << depth : 2 << depth] = seen.reshape(len(seen), 1 << depth, 2, -1).sum(3)
    return out


def fit_mix(seen: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Log odds of every decision by context, and the weights with which texts start.

    ``seen`` counts leaves by the two before them. The weights of the tables
    are those of a logistic regression over all decisions of the training
    texts, each left out of the counts that predict it.
    """
    by_context = [decisions(t) for t in (seen.sum((0, 1))[None], seen.sum(0), seen.reshape(-1, LEAVES))]
    odds = [np.log((t[..., 1] + 0.4) / (t[..., 0] + 0.4)).astype(np.float32).ravel() for t in by_context]
    weights = np.full((DEPTH, len(odds) + 1), FIRST_WEIGHT)
    both = np.arange(LEAVES * LEAVES)
    for depth in range(DEPTH):
        nodes = slice(1 << depth, 2 << depth)
        times, hit, inputs = [], [], []
        for bit in (0, 1):
            context, node = np.nonzero(by_context[2][:, nodes, bit])
            rows = [t[c[context], node + (1 << depth)] - np.eye(2)[bit] + 0.4 for t, c in zip(by_context, (both * 0, both % LEAVES, both))]
            inputs.append(np.stack([np.log(r[:, 1] / r[:, 0]) for r in rows], 1))
            times.append(by_context[2][context, node + (1 << depth), bit])
            hit.append(np.full(len(node), bit))
        times, hit, inputs = map(np.concatenate, (times, hit, inputs))
        own = weights[depth, :-1]
        for _ in range(8):
            p = 1 / (1 + np.exp(-np.clip(inputs @ own, -12, 12)))
            slope = inputs.T @ (times * (hit - p)) - (own - FIRST_WEIGHT)
            own += np.linalg.solve((inputs.T * (times * p * (1 - p))) @ inputs + np.eye(len(own)), slope)
    return odds, weights


def followers(count: np.ndarray, pair: np.ndarray, triple: np.ndarray, start: np.ndarray, texts: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """How often each token's context occurs in the training texts, and the share of it that the token follows.

    What a token follows is itself counted: a word by its own count, two words
    by that of their pair. ``texts`` training texts have a beginning.
    """
    out = []
    for before, run in ((count, pair), (pair, triple)):
        seen = np.roll(before, 1).astype(np.float64)
        seen[start] = texts
        out.append((seen, np.minimum(run / np.maximum(seen, 1), 1)))
    return out


def mix_scores(leaf: np.ndarray, text: np.ndarray, n: int, odds: list[np.ndarray], within: np.ndarray | float = 0,
               follow: list[tuple[np.ndarray, np.ndarray]] = (), start: np.ndarray | float = FIRST_WEIGHT) -> np.ndarray:
    """Log probability (natural) of each text under the adaptive mix.

    ``within`` is the log probability of each word within its leaf, ``follow``
    what :func:`followers` returns; without them texts are sequences of leaves.
    ``start`` holds the weights that every text begins with.
    """
    size = np.bincount(text, minlength=n)
    # Step by step, longest text first: the texts that still run are always the first ones.
    longest = np.argsort(-size, kind="stable")
    place = np.empty(n, np.int64)
    place[longest] = np.arange(n)
    running = n - np.cumsum(np.bincount(size))[:-1] if n else np.zeros(0, np.int64)
    cuts = np.concatenate([[0], np.cumsum(running)])
    slot = cuts[np.arange(len(leaf)) - np.repeat(np.cumsum(size) - size, size)] + place[text]
    order = np.empty(len(leaf), np.int64)
    order[slot] = np.arange(len(leaf))

    # What a table says for the decisions taken depends on a leaf and the two before it only.
    every = np.arange(LEAVES)[:, None]
    node, bit = _NODES + (every >> _SHIFT), (every >> (_SHIFT - 1)) & 1
    both, taken_cell = np.arange(LEAVES * LEAVES), node * 2 + bit
    tables = [(table.reshape(-1, LEAVES)[context][:, node] * (2 * bit - 1).astype(np.float32)).reshape(-1, DEPTH)
              for table, context in zip(odds, (both * 0, both % LEAVES, both))]
    own = leaf[order]
    context = contexts(leaf, text)[2][order] * LEAVES + own
    weights = np.empty((len(odds) + 1, n, DEPTH), np.float32)
    weights[:] = np.broadcast_to(start, (DEPTH, len(odds) + 1)).T[:, None]
    counts = np.full(n * LEAVES * 2, 0.4, np.float32)
    # Rows: the decisions, then each follower; a follower is open by what is left of the later ones.
    expected, opening = np.ones((len(follow) + 1, len(leaf))), np.ones((len(follow) + 1, len(leaf)))
    expected[0] = np.exp(np.broadcast_to(within, len(leaf))[order])
    for i, ((seen, share), half) in enumerate(zip(follow, HALF), 1):
        gate = (seen / (seen + half))[order]
        opening[:i] *= 1 - gate
        opening[i], expected[i] = gate, share[order]
    shift, chance = np.zeros((len(opening), n)), np.empty(len(leaf))
    ready = 0
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b > ready:
            # What does not depend on earlier tokens is looked up for many steps at once.
            begin, ready = a, int(cuts[np.searchsorted(cuts, max(b, a + STEP_TOKENS), "right") - 1])
            inputs = np.empty((len(odds) + 1, ready - begin, DEPTH), np.float32)
            for table, one in zip(tables, inputs):
                table.take(context[begin:ready], 0, one, "clip")
            cells = taken_cell.take(own[begin:ready], 0)
            cells += (place[text[order[begin:ready]]] * (LEAVES * 2))[:, None]
            others = cells ^ 1
        k, now = b - a, slice(a - begin, b - begin)
        x, w, cell = inputs[:, now], weights[:, :k], cells[now]
        count = counts.take(cell)
        np.log(count / counts.take(others[now]), out=x[-1])
        z = np.add.reduce(x * w, 0)
        p = 1 / (1 + np.exp(np.minimum(np.maximum(-z, -12), 12)))
        x *= np.float32(RATE) * (1 - p)
        w += x
        counts[cell] = count + 1
        each = expected[:, a:b]
        each[0] *= np.multiply.reduce(p, 1)
        if not follow:
            chance[a:b] = each[0]
            continue
        gate = opening[:, a:b] * np.exp(shift[:, :k])
        gate /= np.add.reduce(gate, 0)
        each *= gate
        chance[a:b] = np.add.reduce(each, 0)
        shift[:, :k] += GATE_RATE * (each / chance[a:b] - gate)
    return np.bincount(text[order], weights=np.log(chance), minlength=n)


def _score(key: str, text: str, model):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        m: Model = model.value
        (held_words, held_runs), answers = _distinct(docs, text), answers.sort_by("bucket")
        total, run_total = (np.concatenate(unpack(answers.column(c).to_pylist())).astype(np.int64) for c in ("counts", "run_counts"))
        out = []
        for part in W.slices(docs, text, MIX_BYTES):
            words = W.split_words(part.column(text), lower=True)
            n = len(words.first) - 1
            leaf, owner, is_word = leaves(words, m.common)
            count = np.full(len(leaf), m.ends)
            count[is_word] = total[places(held_words, words.hash, 64)]
            base = np.log10((count + 0.5) / (m.total + 0.5 * (m.distinct + 1)))
            within = np.where(leaf > COMMON, np.log((count + 0.5) / (m.leaf_count[leaf] + 0.5 * (m.leaf_words[leaf] + 1))), 0)
            size = np.diff(words.first) + 1
            pair, triple = (run_total[places(held_runs, run)] for run in word_runs(words))
            follow = followers(count, pair, triple, words.first[:-1] + np.arange(n), m.ends)
            add = lambda v: np.bincount(owner, weights=v, minlength=n)
            out.append(pa.table({
                key: part.column(key), "training": part.column("training"), "n_tokens": size, "n_known": add(count > 0).astype(np.int64),
                "base_score": add(base), "score": mix_scores(leaf, owner, n, m.odds, within, follow, m.weights) / np.log(10),
                "n_bytes": pc.fill_null(pc.binary_length(part.column(text)), 0).cast(pa.int64())}))
        return pa.concat_tables(out)
    return score


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model learned from those for which ``training`` holds.

    Returns one row per row of ``docs``: the key, ``training``, ``n_tokens``
    (words and the end mark), ``n_known`` (tokens that occur in training
    texts), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    counts alone), ``score`` (log10 probability under the mix) and
    ``bits_per_byte`` (null for an empty text). Null texts are empty; a null
    ``training`` means no; repeated rows count as often as they occur. Without
    training texts every word is unknown. A training text is known to the model
    and scores far higher than a new one. Other columns are ignored.
    """
    spark = docs.sparkSession
    size = text_size(docs, text)
    blocks, buckets = block_count(size), max(32, block_count(size, BUCKET_BYTES))
    dealt = docs.select(F.pmod(F.xxhash64(F.col(key).cast("string"), F.octet_length(text)), F.lit(blocks)).alias("block"),
                        key, text, F.coalesce(training, F.lit(False)).alias("training"))
    answers = written(dealt.groupBy("block").applyInArrow(_ask(text, buckets), ASK).groupBy("bucket").applyInArrow(_answer, ANSWER))
    common = answers.where("word is not null").orderBy(F.desc("count"), "word").limit(COMMON).toPandas()
    sums = answers.where("word is null and class is not null").groupBy("class").agg(F.sum("count"), F.sum("distinct")).toPandas().to_numpy(np.int64)
    ends = dealt.where("training").count()
    leaf_count, leaf_words = np.zeros(LEAVES, np.int64), np.zeros(LEAVES, np.int64)
    leaf_count[1 + COMMON + sums[:, 0]], leaf_words[1 + COMMON + sums[:, 0]] = sums[:, 1], sums[:, 2]
    total, distinct = int(leaf_count.sum()) + ends, int(leaf_words.sum()) + (ends > 0)
    np.subtract.at(leaf_count, 1 + COMMON + common["class"].to_numpy(np.int64), common["count"].to_numpy(np.int64))
    np.subtract.at(leaf_words, 1 + COMMON + common["class"].to_numpy(np.int64), 1)
    words = common["word"].to_numpy(np.int64).view(np.uint64)

    found = dealt.where("training").select(text).mapInArrow(_train(text, words), "cell long, count long").groupBy("cell").agg(
        F.sum("count")).toPandas().to_numpy(np.int64)
    seen = np.zeros(LEAVES**3, np.int64)
    seen[found[:, 0]] = found[:, 1]
    odds, weights = fit_mix(seen.reshape(LEAVES, LEAVES, LEAVES))
    model = spark.sparkContext.broadcast(Model(words, leaf_count, leaf_words, total, distinct, ends, odds, weights))
    kind = dict(docs.dtypes)[key]
    answers = answers.where("block is not null").select("block", "bucket", "counts", "run_counts")
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(key, text, model),
        f"`{key}` {kind}, training boolean, n_tokens long, n_known long, base_score double, score double, n_bytes long")
    return scored.select(key, "training", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
                         (-F.col("score") / np.log10(2) / F.when(F.col("n_bytes") > 0, F.col("n_bytes"))).alias("bits_per_byte"))
