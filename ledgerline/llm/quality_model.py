"""Document quality classifier: a factorisation machine over words and structure.

Features of a text are its hashed words, binned structure statistics (case,
symbols, digits, repetition, word and line length, size) and the values of any
metadata columns. Beside a weight, each feature has a short vector; the
product of two vectors is the weight of the two features occurring together.
The sum over all pairs equals half of (sum of vectors) squared minus the sum of
squared vectors, so scoring takes time linear in the features.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W

WORD_BITS = 14
BINS = 12
STATISTICS = ("upper case", "symbols", "digits", "bars", "bytes beyond ASCII", "line breaks",
              "distinct words", "words equal to the one before", "word length", "size")
META_BITS = 10
WORDS_END = 1 << WORD_BITS
META_START = WORDS_END + BINS * len(STATISTICS)
FEATURES = META_START + (1 << META_BITS)

_CLASSES = np.zeros((6, 256), np.int64)
_CLASSES[0, 65:91] = 1
_CLASSES[1, [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()-|"]] = 1
_CLASSES[2, 48:58] = 1
_CLASSES[3, ord("|")] = 1
_CLASSES[4, 128:] = 1
_CLASSES[5, 10] = 1


def features(texts: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature ids and values of all texts in order, and where each text's begin."""
    words = W.split_words(texts, lower=True)
    _, offsets = W.text_bytes(texts)
    n, sizes = len(texts), np.diff(offsets)
    count = np.diff(words.first)
    bucket = (words.hash & np.uint64(WORDS_END - 1)).astype(np.int64)
    pairs = np.unique(words.text * WORDS_END + bucket)
    text, ids = pairs >> WORD_BITS, pairs & (WORDS_END - 1)
    distinct = np.bincount(text, minlength=n)
    share = []
    for table in _CLASSES:
        total = np.zeros(len(words.data) + 1, np.int64)
        np.cumsum(table[words.data], out=total[1:])
        share.append((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(sizes, 1))
    share[5] *= 20
    same = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1]))
    again = np.bincount(words.text[same], minlength=n) / np.maximum(count, 1)
    share += [distinct / np.maximum(count, 1), again, sizes / np.maximum(count, 1) / 24, np.log2(sizes + 1) / 24]
    bins = np.minimum((np.sqrt(np.array(share)) * BINS).astype(np.int64), BINS - 1)
    stat_ids = WORDS_END + BINS * np.arange(len(STATISTICS))[:, None] + bins
    meta_ids = [META_START + np.array([hash_text(f"{i}:{v}") % (1 << META_BITS) for v in column.to_pylist()], np.int64) for i, column in enumerate(metadata)]
    fixed = np.vstack([stat_ids, *meta_ids]) if meta_ids else stat_ids
    owner = np.concatenate([text, np.tile(np.arange(n), len(fixed))])
    ids = np.concatenate([ids, fixed.ravel()])
    values = np.concatenate([1 / np.sqrt(distinct[text]), np.full(fixed.size, 0.5)]).astype(np.float32)
    order = np.argsort(owner, kind="stable")
    return ids[order], values[order], np.concatenate([[0], np.cumsum(distinct + len(fixed))])


def hash_text(value: str) -> int:
    """A 64-bit value that depends on the characters alone."""
    return int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), "little")


@dataclass
class QualityModel:
    """A fitted machine: bias, a weight and a vector per feature, and the metadata columns it reads."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    metadata: list[str] = field(default_factory=list)

    def scores(self, ids: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 per text."""
        if len(first) < 2:
            return np.zeros(0)
        x = self.vectors[ids] * values[:, None]
        sums = np.add.reduceat(x, first[:-1], axis=0)
        pairs = (sums**2 - np.add.reduceat(x**2, first[:-1], axis=0)).sum(1) / 2
        z = self.bias + np.add.reduceat(self.weights[ids] * values, first[:-1]) + pairs
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def score(self, text: str = "text") -> Column:
        """Probability of label 1 as a column; null and empty texts get the score of an empty text."""
        model = self

        def batch(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
            table = pa.table([texts, *metadata], names=[str(i) for i in range(1 + len(metadata))])
            out = [model.scores(*features(part.column("0"), [part.column(str(i + 1)) for i in range(len(metadata))]))
                   for part in W.slices(table, "0")]
            return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

        # The types are given by annotation, which must hold the classes themselves.
        batch.__annotations__ = {"texts": pa.Array, "metadata": pa.Array, "return": pa.Array}
        return F.arrow_udf(batch, "double")(F.col(text), *[F.col(c).cast("string") for c in self.metadata])


def train(ids: np.ndarray, values: np.ndarray, first: np.ndarray, labels: np.ndarray, rank: int = 8,
          visits: int = 40_000, rate: float = 0.1, decay: float = 1e-5, seed: int = 7) -> QualityModel:
    """Fit by stochastic gradient steps on the logistic loss, step sizes adapting per feature.

    Rows are visited about ``visits`` times in all, so small samples are gone through more often.
    """
    random = np.random.default_rng(seed)
    weights, vectors = np.zeros(FEATURES), random.normal(0, 0.05, (FEATURES, rank))
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    model = QualityModel(float(np.log(share / (1 - share))), weights, vectors)
    seen_w, seen_v = np.full(FEATURES, 1e-2), np.full((FEATURES, rank), 1e-2)
    for _ in range(-(-visits // max(1, len(labels)))):
        order = random.permutation(len(labels))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            size = first[rows + 1] - first[rows]
            start = np.concatenate([[0], np.cumsum(size)])
            place = np.repeat(first[rows] - start[:-1], size) + np.arange(start[-1])
            i, v = ids[place], values[place]
            wrong = np.repeat(model.scores(i, v, start) - labels[rows], size) * v / len(rows)
            x = vectors[i] * v[:, None]
            others = np.repeat(np.add.reduceat(x, start[:-1], axis=0), size, axis=0) - x
            used, where = np.unique(i, return_inverse=True)
            by = np.argsort(where, kind="stable")
            cuts = np.searchsorted(where[by], np.arange(len(used)))
            step_w = np.add.reduceat(wrong[by], cuts) + decay * weights[used]
            step_v = np.add.reduceat((wrong[:, None] * others)[by], cuts, axis=0) + decay * vectors[used]
            seen_w[used] += step_w**2
            seen_v[used] += step_v**2
            weights[used] -= rate * step_w / np.sqrt(seen_w[used])
            vectors[used] -= rate * step_v / np.sqrt(seen_v[used])
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                metadata: list[str] | None = None, sample_rows: int = 8000) -> QualityModel:
    """Learn which texts are labelled 1 from at most ``sample_rows`` labelled rows.

    The sample is the rows whose keys hash lowest, so it does not depend on
    partitioning; it is the only thing that reaches the driver. Null labels
    and labels without a document are ignored; without any label the score is
    0.5 throughout.
    """
    metadata = metadata or []
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(F.col(key)), key).limit(sample_rows))
    rows = docs.select(key, text, *[F.col(c).cast("string").alias(f"_meta{i}") for i, c in enumerate(metadata)])

    def extract(batches):
        for batch in batches:
            for part in W.slices(batch, text):
                ids, values, first = features(part.column(text), [part.column(f"_meta{i}") for i in range(len(metadata))])
                cut = list(zip(first[:-1].tolist(), first[1:].tolist()))
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[a:b].astype(np.int32).tobytes() for a, b in cut], pa.binary()),
                    pa.array([values[a:b].tobytes() for a, b in cut], pa.binary()),
                    part.column("_label").cast(pa.int32())], names=["ids", "value", "label"])

    found = rows.join(F.broadcast(chosen), key).mapInArrow(extract, "ids binary, value binary, label int").toArrow()
    ids = [np.frombuffer(x, np.int32) for x in found.column("ids").to_pylist()]
    order = sorted(range(len(ids)), key=lambda i: ids[i].tobytes())  # rows arrive in any order
    if not order:
        return QualityModel(0.0, np.zeros(FEATURES), np.zeros((FEATURES, 1)), metadata)
    values = [np.frombuffer(x, np.float32) for x in found.column("value").to_pylist()]
    model = train(np.concatenate([ids[i] for i in order]).astype(np.int64), np.concatenate([values[i] for i in order]),
                  np.concatenate([[0], np.cumsum([len(ids[i]) for i in order])]),
                  found.column("label").to_numpy()[order].astype(float))
    model.metadata = metadata
    model.weights, model.vectors = model.weights.astype(np.float32), model.vectors.astype(np.float32)
    return model
