"""Removal of word passages that occur more than once in a corpus.

A window is ``length`` consecutive words of one text. Each window is stood for
by its smallest ``GRAM``-word hash: equal windows have equal smallest grams at
equal places, so a window can only repeat if its gram does. Every partition
counts its chosen grams in a count-min sketch; the merged sketch overestimates
and never underestimates a count. A second pass groups exactly those windows
whose gram is estimated to occur twice, so no repeat is lost.

Windows travel as packed hashes from blocks of documents to hash buckets, each
distinct window once per block however often the block repeats it; one bit per
window comes back.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.shared import block_count

GRAM = 8
#: Cells in one row of the sketch (a power of two) and rows. A broadcast bit per cell: 16 MiB a row.
SKETCH_BITS = 27
SKETCH_ROWS = 2
#: Cells are merged in segments of this many (a power of two).
SEGMENT_BITS = 20
#: Words of text per hash bucket of the exact pass.
BUCKET_WORDS = 200_000
_SALTS = (0xA24BAED4963EE407, 0x9FB21C651E98DF25)


def _smallest_gram(words: W.Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, hash of the smallest gram in each, and where that gram starts."""
    gram = min(GRAM, length)
    grams, _ = W.runs(words, gram)
    span = length - gram + 1
    n = len(words.hash) - length + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none
    bits = np.uint64(max(1, int(len(grams)).bit_length()))
    # The place in the low bits makes the leftmost of equal grams the smallest.
    low = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach * 2 <= span:
        low = np.minimum(low[: len(low) - reach], low[reach:])
        reach *= 2
    if reach < span:
        low = np.minimum(low[: len(low) - (span - reach)], low[span - reach :])
    starts = np.flatnonzero(words.text[:n] == words.text[length - 1 :])
    place = (low[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return starts, grams[place], place


def _cells(grams: np.ndarray, row: int) -> np.ndarray:
    return (W.mix(grams ^ np.uint64(_SALTS[row])) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def partition_sketch(text: str, length: int):
    """Count chosen grams of one partition; yields its nonzero cells by row and segment."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, n_words, n_bytes = [], 0, 0
        for batch in batches:
            for part in W.slices(batch, text):
                words = W.split_words(part.column(text))
                n_words, n_bytes = n_words + len(words.hash), n_bytes + len(words.data)
                _, gram, place = _smallest_gram(words, length)
                new = np.ones(len(place), bool)
                new[1:] = place[1:] != place[:-1]
                grams.append(gram[new])
        total = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        out = {"row": [-1], "segment": [0], "once": [np.array([n_words, n_bytes], np.int64).tobytes()], "more": [b""]}
        for row in range(SKETCH_ROWS):
            cells, counts = np.unique(_cells(total, row), return_counts=True)
            cuts = np.searchsorted(cells >> SEGMENT_BITS, np.arange((1 << (SKETCH_BITS - SEGMENT_BITS)) + 1))
            for segment, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if b > a:
                    at = (cells[a:b] & ((1 << SEGMENT_BITS) - 1)).astype(np.int32)
                    out["row"].append(row)
                    out["segment"].append(segment)
                    out["once"].append(at[counts[a:b] == 1].tobytes())
                    out["more"].append(at[counts[a:b] > 1].tobytes())
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
            [("row", pa.int32()), ("segment", pa.int32()), ("once", pa.binary()), ("more", pa.binary())]))
    return count


def _merge_segment(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up one segment's cells over all partitions; keep one bit per cell: counted twice or more."""
    seen, twice = np.zeros(1 << SEGMENT_BITS, bool), np.zeros(1 << SEGMENT_BITS, bool)
    key, totals = None, np.zeros(2, np.int64)
    for batch in table:
        for row, segment, once, more in zip(*(batch.column(c).to_pylist() for c in ("row", "segment", "once", "more"))):
            key = (row, segment)
            if row < 0:
                totals += np.frombuffer(once, np.int64)
                continue
            once, more = np.frombuffer(once, np.int32), np.frombuffer(more, np.int32)
            twice[once[seen[once]]] = True
            seen[once] = True
            twice[more] = seen[more] = True
    if key:
        bits = totals.tobytes() if key[0] < 0 else zlib.compress(np.packbits(twice), 1)
        yield pa.RecordBatch.from_pydict({"row": [key[0]], "segment": [key[1]], "bits": [bits]}, schema=pa.schema(
            [("row", pa.int32()), ("segment", pa.int32()), ("bits", pa.binary())]))


def merged_sketch(docs: DataFrame, text: str, length: int) -> tuple[list[np.ndarray], int, int]:
    """Which cells of each sketch row hold a count of two or more (packed), and the corpus's words and bytes.

    Segments come to the Spark driver compressed: most of a small corpus's cells are empty.
    """
    parts = docs.select(text).mapInArrow(partition_sketch(text, length), "row int, segment int, once binary, more binary")
    merged = parts.groupBy("row", "segment").applyInArrow(_merge_segment, "row int, segment int, bits binary")
    size = 1 << (SEGMENT_BITS - 3)
    rows = [np.zeros(1 << (SKETCH_BITS - 3), np.uint8) for _ in range(SKETCH_ROWS)]
    totals = np.zeros(2, np.int64)
    for r in merged.toLocalIterator():
        if r.row < 0:
            totals += np.frombuffer(r.bits, np.int64)
        else:
            rows[r.row][r.segment * size : (r.segment + 1) * size] = np.frombuffer(zlib.decompress(r.bits), np.uint8)
    return rows, int(totals[0]), int(totals[1])


def _suspects(words: W.Words, length: int, sketch: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows whose gram the sketch counts at least twice."""
    starts, grams, _ = _smallest_gram(words, length)
    maybe = np.ones(len(starts), bool)
    for row, bits in enumerate(sketch):
        cells = _cells(grams, row)
        maybe &= (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
    starts = starts[maybe]
    hashes, _ = W.runs(words, length)
    return starts, hashes[starts] if len(starts) else np.zeros(0, np.uint64)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (W.mix(hashes) % np.uint64(buckets)).astype(np.int64)


def _block_windows(batches: Iterator[pa.RecordBatch] | pa.Table, text: str, length: int, sketch: list[np.ndarray]):
    """Suspected windows of a whole block: distinct hashes in order, and whether the block itself repeats them."""
    found = []
    for batch in batches:
        for part in W.slices(batch, text):
            found.append(_suspects(W.split_words(part.column(text)), length, sketch)[1])
    return np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0, int))


def _ask(text: str, length: int, sketch, buckets: int):
    """One row per bucket with the block's distinct suspected windows that fall into it."""
    def ask(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = _block_windows(batches, text, length, sketch.value)
        bucket = _bucket(hashes, buckets)
        order = np.argsort(bucket, kind="stable")
        hashes, counts, bucket = hashes[order], counts[order], bucket[order]
        at = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(at[1:], len(bucket))
        yield pa.RecordBatch.from_pydict({
            "bucket": bucket[at], "block": [key[0].as_py()] * len(at),
            "windows": [hashes[a:b].tobytes() for a, b in zip(at, ends)],
            "repeated": [np.packbits(counts[a:b] > 1).tobytes() for a, b in zip(at, ends)],
        }, schema=pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("windows", pa.binary()), ("repeated", pa.binary())]))
    return ask


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """Per block one bit for each window it asked about: does it start anywhere else?"""
    windows = [np.frombuffer(x, np.uint64) for x in table.column("windows").to_pylist()]
    local = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(w)) for x, w in zip(table.column("repeated").to_pylist(), windows)]
    distinct, where = np.unique(np.concatenate(windows), return_inverse=True)
    total = np.bincount(where, weights=np.concatenate(local) + 1.0, minlength=len(distinct))
    bits = np.split(total[where] > 1, np.cumsum([len(w) for w in windows])[:-1])
    return pa.table({"bucket": table.column("bucket"), "block": table.column("block"),
                     "repeated": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())})


def covered_words(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of n words lie in a window of the given starts."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    return np.cumsum(edge[:-1]) > 0


def _remove(text: str, length: int, sketch, buckets: int, names: list[str], spacing: bool):
    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, _ = _block_windows([docs], text, length, sketch.value)
        bucket = _bucket(hashes, buckets)
        hashes = hashes[np.argsort(bucket, kind="stable")]
        sizes = np.bincount(bucket, minlength=buckets)
        at = np.concatenate(([0], np.cumsum(sizes)))
        repeated = np.zeros(len(hashes), bool)
        for b, bits in zip(answers.column("bucket").to_pylist(), answers.column("repeated").to_pylist()):
            repeated[at[b] : at[b + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=sizes[b]).astype(bool)
        again = np.sort(hashes[repeated])
        kept, n_words, n_removed = [], [], []
        for part in W.slices(docs, text):
            words = W.split_words(part.column(text))
            starts, found = _suspects(words, length, sketch.value)
            place = np.searchsorted(again, found)
            hit = (place < len(again)) & (again[np.minimum(place, len(again) - 1)] == found) if len(again) else np.zeros(len(found), bool)
            gone = covered_words(len(words.hash), starts[hit], length)
            raw = words.data.tobytes()
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                left = np.flatnonzero(~gone[a:b]) + a
                n_words.append(b - a)
                n_removed.append(b - a - len(left))
                if spacing:
                    # Runs of words between removed passages, with the white space inside them.
                    run = np.flatnonzero(np.diff(left, prepend=-2) > 1)
                    first, last = left[run], left[np.append(run[1:], len(left)) - 1] if len(left) else left
                    kept.append(b"\n".join([raw[i:j] for i, j in zip(words.start[first].tolist(), words.end[last].tolist())]))
                else:
                    kept.append(b" ".join([raw[i:j] for i, j in zip(words.start[left].tolist(), words.end[left].tolist())]))
        out = docs.select(names)
        for name, column in (("kept_text", pa.array(kept, pa.binary()).cast(pa.string())),
                             ("n_words", pa.array(n_words, pa.int64())), ("n_removed", pa.array(n_removed, pa.int64()))):
            out = out.append_column(name, column)
        return out
    return remove


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 35,
                             columns: list[str] | None = None, spacing: bool = False) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts anywhere else.

    Returns one row per row of ``docs``: the key and any further ``columns``
    asked for, ``kept_text`` (the words left, joined by one space; with
    ``spacing`` their own white space, and a line break where a passage was),
    ``n_words`` and ``n_removed``. Windows are judged on the texts given, all
    copies of a repeat go, and texts shorter than a window are kept. A null
    text counts as empty. Repeated rows repeat their windows. Columns not
    asked for are ignored, so their names cannot clash.
    """
    spark = docs.sparkSession
    names = list(dict.fromkeys([key, *(columns or [])]))
    rows, n_words, n_bytes = merged_sketch(docs, text, length)
    sketch = spark.sparkContext.broadcast(rows)
    blocks, buckets = block_count(n_bytes), max(16, n_words // BUCKET_WORDS)
    block = F.pmod(F.xxhash64(F.col(key).cast("string"), F.octet_length(text)), F.lit(blocks)).alias("block")
    dealt = docs.select(block, *dict.fromkeys([*names, text]))
    asked = dealt.select("block", text).groupBy("block").applyInArrow(
        _ask(text, length, sketch, buckets), "bucket long, block long, windows binary, repeated binary")
    answers = asked.groupBy("bucket").applyInArrow(_answer, "bucket long, block long, repeated binary")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.select(*names).schema)
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _remove(text, length, sketch, buckets, names, spacing), f"{fields}, kept_text string, n_words long, n_removed long")

