"""Document fingerprints by consistent weighted sampling.

A term is a word and weighs the bytes it covers in the text. For each of
``samples`` draws, gamma and uniform numbers derived from the term alone pick
one term and a level of its weight; two texts pick the same with a chance equal
to their generalised Jaccard similarity (sum of smaller over sum of larger
weights). The share of equal samples therefore estimates that similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.shared import block_count, keep, small_side, text_size

SAMPLES = 64
_STEPS = 1 << 16


def _gamma_quantiles() -> np.ndarray:
    """Values of the Gamma(2, 1) distribution at evenly spaced probabilities."""
    x = np.linspace(0, 40, 400_000)
    return np.interp((np.arange(_STEPS) + 0.5) / _STEPS, 1 - (1 + x) * np.exp(-x), x)


_GAMMA = _gamma_quantiles()
_LOG_GAMMA = np.log(_GAMMA)


def fingerprints(texts: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """One row of ``samples`` 16-bit values per text; all zero for a text without words."""
    parts = []
    table = pa.table({"text": texts})
    for part in W.slices(table, "text", 4 * W.SLICE_BYTES):
        words = W.split_words(part.column("text"))
        n = len(words.first) - 1
        distinct, term = np.unique(words.hash, return_inverse=True)
        pairs, count = np.unique(words.text * np.int64(len(distinct) + 1) + term, return_counts=True)
        text, term = np.divmod(pairs, len(distinct) + 1)
        length = np.zeros(len(distinct), np.int64)
        length[np.searchsorted(distinct, words.hash)] = words.end - words.start
        # Each distinct (term, weight) is drawn once for all texts that hold it.
        weight = length[term] * count
        cases, case = np.unique(term * np.int64(1 << 31) + np.minimum(weight, (1 << 31) - 1), return_inverse=True)
        hashes, log_w = distinct[cases >> 31], np.log(cases & ((1 << 31) - 1))
        first = np.searchsorted(text, np.arange(n))
        filled = np.flatnonzero(np.diff(np.append(first, len(text))))
        out = np.zeros((n, samples), np.uint16)
        for k in range(samples if len(cases) else 0):
            bits = W.mix(hashes + np.uint64((k + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
            r, c = (bits & np.uint64(0xFFFF)).astype(np.int64), ((bits >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int64)
            beta = (bits >> np.uint64(32)) * 2.0**-32
            level = np.floor(log_w / _GAMMA[r] + beta)
            value = _LOG_GAMMA[c] - _GAMMA[r] * (level - beta + 1)
            chosen = W.mix(bits + level.astype(np.int64).astype(np.uint64)) & np.uint64(0xFFFF)
            # Order-preserving integers with the sample in the low bits: the minimum brings its sample along.
            sortable = ((value.clip(-1e6, 1e6) + 1e6) * 2**27).astype(np.uint64) << np.uint64(16) | chosen
            out[filled, k] = np.minimum.reduceat(sortable[case], first[filled]) & np.uint64(0xFFFF)
        parts.append(out)
    return np.concatenate(parts) if parts else np.zeros((0, samples), np.uint16)


def _hex(prints: np.ndarray) -> list[str]:
    width = 4 * prints.shape[1]
    digits = prints.astype(">u2").tobytes().hex()
    return [digits[i : i + width] for i in range(0, len(digits), width)]


def with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Deal texts into ``part``s by key order; each part also gets, marked ``borrowed``, the text that follows it.

    The last part is followed by the first text of all. Only the keys that
    separate the parts reach the driver.
    """
    parts = block_count(text_size(docs, text))
    edges = docs.stat.approxQuantile(key, [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    edges = np.unique(np.array(edges, np.float64))

    def place(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, keys.to_numpy(zero_copy_only=False), "right"), pa.int64())

    place.__annotations__ = {"keys": pa.Array, "return": pa.Array}
    # Nulls come first.
    dealt = docs.select(key, text).withColumn("part", F.coalesce(
        F.arrow_udf(place, "long")(F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))), F.lit(0)))
    # One row per part; each part's first key also goes to the part before it.
    order = Window.orderBy("part")
    heads = keep(
        dealt.groupBy("part").agg(F.min(F.struct(F.col(key).isNotNull().alias("some"), F.col(key).alias("id"))).alias("head"))
        .withColumn("before", F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy()))))
    first = dealt.join(small_side(heads)(heads), "part").where(F.col(key).eqNullSafe(F.col("head.id"))).select(
        key, text, F.col("before").alias("part"), F.lit(True).alias("borrowed"))
    return dealt.withColumn("borrowed", F.lit(False)).unionByName(first)


def edited_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", share: int = 4, samples: int = SAMPLES) -> DataFrame:
    """Fingerprint every text and an edited copy whose end comes from the next text.

    The last ``1 / share`` of the code points (rounded down) gives way to as
    many first code points of the text with the next larger key, or all of it.
    Returns one row per row of ``docs``: the key, ``n_chars``, ``edited_text``,
    ``fingerprint`` and ``edited_fingerprint`` (hex), ``near_edited`` and
    ``near_next``, the similarity estimated from the fingerprints. Null texts
    count as empty; texts without words share the all-zero fingerprint. Rows
    with equal keys follow each other by text, null keys come first.
    """
    def run(table: pa.Table) -> pa.Table:
        keys, texts = table.column(key), [t or "" for t in table.column(text).to_pylist()]
        ids, borrowed = keys.to_pylist(), table.column("borrowed").to_pylist()
        rank = sorted(range(len(ids)), key=lambda i: (borrowed[i], ids[i] is not None, ids[i] or 0, texts[i]))
        own = [i for i in rank if not borrowed[i]]
        after = rank[1 : len(own) + 1]
        edited = [texts[i][: len(texts[i]) - len(texts[i]) // share] + texts[j][: len(texts[i]) // share] for i, j in zip(own, after)]
        prints = fingerprints(pa.array(texts, pa.large_string()), samples)
        changed = fingerprints(pa.array(edited, pa.large_string()), samples)
        return pa.table({
            key: keys.take(pa.array(own, pa.int64())), "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
            "edited_text": pa.array(edited, pa.string()), "fingerprint": _hex(prints[own]), "edited_fingerprint": _hex(changed),
            "near_edited": (prints[own] == changed).mean(1), "near_next": (prints[own] == prints[after]).mean(1)})

    kind = dict(docs.dtypes)[key]
    return with_next(docs, key, text).groupBy("part").applyInArrow(
        run, f"`{key}` {kind}, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
