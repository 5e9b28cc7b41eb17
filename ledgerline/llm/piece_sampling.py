"""Sampled subword segmentation over a SentencePiece vocabulary, and decoding.

A text has many segmentations into pieces. Forward filtering sums the
probability of all ways to reach each position of the piece lattice; backward
sampling then draws a segmentation from its end, each step by the share of the
paths that arrive there. Draws are hashes of the row key and the position, so
the same row is segmented alike in every run and every partition.

No piece crosses the start of a run of spaces or a line break, so the lattice
falls apart into units between them. Each distinct unit of a slice of text is
filtered once; sampling runs over all occurrences at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerline.llm import words as W

MARK = 0x2581
#: Stands for a space mark that is part of the text itself; matches no piece.
LITERAL_MARK = 0x110001
_BASE = 0xC2B2AE3D27D4EB4F
SLOT_BITS = 20


@dataclass
class Vocabulary:
    """Pieces as UTF-8 bytes with log probabilities, and hash tables to find them.

    ``slots`` are two tables of piece ids, addressed by different bits of a
    piece's hash; a piece whose place in the first is taken sits in the second.
    """

    pieces: list[bytes]
    first_byte: int
    log_p: np.ndarray
    hashes: np.ndarray
    slots: tuple[np.ndarray, np.ndarray]
    longest: int
    unknown: float

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a sequence of piece ids, without the space put before the text."""
        return b"".join([self.pieces[i] for i in ids.tolist()])[1:]

    def decode_all(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """Like :meth:`decode`, for many sequences in a row; ``first`` tells where each begins, and the end of the last."""
        spelled = pa.array(self.pieces, pa.large_binary()).take(pa.array(ids))
        _, ends, data = spelled.buffers()
        ends, data = np.frombuffer(ends, np.int64)[first], np.frombuffer(data or b"", np.uint8)
        filled = ends[1:] > ends[:-1]
        data = np.delete(data, ends[:-1][filled])
        ends[1:] -= np.cumsum(filled)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _code_hashes(codes: np.ndarray) -> np.ndarray:
    up, _ = W.powers(len(codes), _BASE)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(W.mix(codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=total[1:])
    return total


def _slot_numbers(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes >> np.uint64(64 - SLOT_BITS), (hashes >> np.uint64(20)) & np.uint64((1 << SLOT_BITS) - 1)


def load_vocabulary(model_file: str, smoothing: float = 1.0) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    Merge-ordered vocabularies hold ranks instead of probabilities; a piece of
    rank r then has probability proportional to 1 / (r + 1). ``smoothing``
    below 1 flattens the distribution, so that rarer segmentations are drawn.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.vocab_size()
    names = [model.id_to_piece(i) for i in range(n)]
    normal = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in normal])
    if np.array_equal(scores, np.round(scores)):
        scores = -np.log1p(-scores) - np.log(np.log(len(normal)) + 0.58)
    log_p = np.zeros(n)
    log_p[normal] = scores * smoothing
    first_byte = next(i for i in range(n) if model.is_byte(i))
    hashes = np.zeros(n + 1, np.uint64)
    slots = np.full(1 << SLOT_BITS, n, np.int32), np.full(1 << SLOT_BITS, n, np.int32)
    for i in normal:
        hashes[i] = _code_hashes(np.array([ord(c) for c in names[i]], np.int64))[-1]
        a, b = _slot_numbers(hashes[i])
        table, slot = (slots[0], a) if slots[0][a] == n else (slots[1], b)
        if table[slot] != n:
            raise ValueError("the vocabulary is too large for its hash tables")
        table[slot] = i
    byte = {i: bytes([i - first_byte]) for i in range(first_byte, first_byte + 256)}
    pieces = [byte.get(i) or name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return Vocabulary(pieces, first_byte, log_p, hashes, slots, max(len(names[i]) for i in normal),
                      float(log_p[normal].min()) - 10)


def _edges(codes: np.ndarray, unit_end: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces within the units: start, length and id (-1: a character spelled by its bytes)."""
    total = _code_hashes(codes)
    _, down = W.powers(len(codes), _BASE)
    here = np.arange(len(codes), dtype=np.int32)
    room = (unit_end - here).astype(np.int32)
    spelled = np.ones(len(codes), bool)
    starts, lengths, ids = [], [], []
    for length in range(1, vocabulary.longest + 1):
        here = here[room[here] >= length]
        value = (total[length:][here] - total[here]) * down[here]
        piece = vocabulary.slots[0][_slot_numbers(value)[0]]
        taken = np.flatnonzero(piece < len(vocabulary.pieces))
        piece, value = piece[taken], value[taken]
        other = np.flatnonzero(vocabulary.hashes[piece] != value)
        piece[other] = vocabulary.slots[1][_slot_numbers(value[other])[1]]
        hit = vocabulary.hashes[piece] == value
        starts.append(here[taken[hit]])
        ids.append(piece[hit])
        lengths.append(np.full(len(starts[-1]), length, np.int32))
        if length == 1:
            spelled[starts[-1]] = False
    rest = np.flatnonzero(spelled).astype(np.int32)
    return np.concatenate([*starts, rest]), np.concatenate([*lengths, np.full(len(rest), 1, np.int32)]), \
        np.concatenate([*ids, np.full(len(rest), -1, np.int32)])


def segment(texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and where each text's begin."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(
        pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type)))
    data, offsets = W.text_bytes(texts)
    n = len(data)
    if not n:
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    space, line = data == 32, data == 10
    begins = line.copy()
    begins[1:] |= line[:-1] | (space[1:] & ~space[:-1])
    begins = np.append(begins, False)
    begins[offsets[:-1]] = True
    start = np.flatnonzero(begins[:n])
    end = np.append(start[1:], n)
    # Code points, and the code point at which each byte's character begins.
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    code_at = np.zeros(n + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=code_at[1:])
    start_code, size = code_at[start], code_at[end] - code_at[start]

    _, chosen, unit = np.unique(W.hash_ranges(data, start, end), return_index=True, return_inverse=True)
    sizes = size[chosen]
    base = np.concatenate([[0], np.cumsum(sizes)])
    own = (np.arange(base[-1]) - np.repeat(base[:-1], sizes)).astype(np.int32)
    distinct = codes[np.repeat(start_code[chosen], sizes) + own]
    lattice = np.where(distinct == MARK, LITERAL_MARK, np.where(distinct == 32, MARK, distinct))
    a, length, ids = _edges(lattice, np.repeat(base[1:], sizes), vocabulary)

    # A unit of m characters has m + 1 nodes. Nodes are numbered by their place in the unit first and
    # longer units come first, so that all nodes reached after the same number of characters adjoin.
    # There are several edges to a character: they are kept in 32 bits and let go of early, as they fill the memory.
    rank = np.empty(len(sizes), np.int32)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
    deep = np.bincount(sizes, minlength=1)[::-1].cumsum()[::-1]
    column = np.concatenate([[0], np.cumsum(deep)]).astype(np.int32)
    unit_rank = np.repeat(rank, sizes)[a]
    tail, head = column[own[a]] + unit_rank, column[own[a] + length] + unit_rank
    first = np.concatenate([[0], np.cumsum(np.bincount(head, minlength=column[-1]))])
    # Within one length every node is reached once, so each length fills the next free place of its nodes.
    del a, unit_rank
    place, free = np.empty(len(head), np.int32), first[:-1].copy()
    bounds = np.flatnonzero(np.diff(length, prepend=-1, append=-1))
    for x, y in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        place[x:y] = at = free[head[x:y]]
        free[head[x:y]] = at + 1
    order = np.empty(len(head), np.int32)
    order[place] = np.arange(len(head), dtype=np.int32)
    del place, length
    tail, ids, head = tail[order], ids[order], np.repeat(np.arange(column[-1], dtype=np.int32), np.diff(first))
    del order
    log_p = vocabulary.log_p[ids]
    log_p[ids < 0] = vocabulary.unknown
    alpha = np.zeros(column[-1])
    for x, y in zip(column[1:-1].tolist(), column[2:].tolist()):
        e = slice(first[x], first[y])
        alpha[x:y] = np.logaddexp.reduceat(alpha[tail[e]] + log_p[e], first[x:y] - first[x])
    log_p += alpha[tail]
    log_p -= alpha[head]
    running = np.zeros(len(head) + 1)
    np.cumsum(np.exp(log_p, out=log_p), out=running[1:])
    upto = np.subtract(running[1:], running[first[head]], out=log_p)
    del running, head

    text = np.searchsorted(offsets, start, "right") - 1
    seed = W.mix(keys)[text]
    from_text = start_code - code_at[offsets[text]]
    result, used = np.zeros(len(codes), np.int32), np.zeros(len(codes), bool)
    depth = np.repeat(np.arange(len(deep)), deep)
    left, node = size.copy(), column[size] + rank[unit]
    while len(left):
        draw = (W.mix(seed + (from_text + left).astype(np.uint64) * np.uint64(_BASE)) >> np.uint64(11)) * 2.0**-53
        edge, last = first[node], first[node + 1] - 1
        later = np.flatnonzero((edge < last) & (upto[edge] <= draw))
        while len(later):
            edge[later] += 1
            later = later[(edge[later] < last[later]) & (upto[edge[later]] <= draw[later])]
        node = tail[edge]
        left = depth[node]
        result[start_code + left], used[start_code + left] = ids[edge], True
        on = left > 0
        left, node, seed, from_text, start_code = left[on], node[on], seed[on], from_text[on], start_code[on]

    at = np.flatnonzero(used)
    result = result[at]
    count = np.ones(len(at), np.int64)
    spelled = result < 0
    if spelled.any():
        code = codes[at[spelled]]
        count[spelled] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        byte_at = np.flatnonzero((data & 0xC0) != 0x80)[at[spelled]]
        where = np.repeat(np.cumsum(count) - count, count)[np.repeat(spelled, count)]
        result = np.repeat(result, count)
        place = np.flatnonzero(result < 0)
        result[place] = data[np.repeat(byte_at, count[spelled]) + place - where] + np.int32(vocabulary.first_byte)
    before = np.concatenate([[0], np.cumsum(count)])
    return result, before[np.searchsorted(at, code_at[offsets])]


def sample_pieces(docs: DataFrame, model_file: str | None = None, key: str = "doc_id", text: str = "text",
                  smoothing: float = 1.0, columns: list[str] | None = None) -> DataFrame:
    """Draw one segmentation of every text.

    Returns one row per row of ``docs``: the key, further ``columns`` asked
    for, ``pieces`` (ids) and ``lossless``: do the pieces decode to the text,
    byte for byte? A null or empty text has no pieces. Rows that repeat a key
    and text are segmented alike; null keys share one seed. The vocabulary
    travels with the job, so only the machine that starts it needs the file;
    by default that is the ``.model`` file in the folder TOKENIZER_DIR.
    """
    if model_file is None:
        folder = os.environ["TOKENIZER_DIR"]
        model_file = os.path.join(folder, next(f for f in sorted(os.listdir(folder)) if f.endswith(".model")))
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file, smoothing))
    names = list(dict.fromkeys([key, *(columns or [])]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value
        for batch in batches:
            for part in W.slices(batch, text):
                data, offsets = W.text_bytes(pc.fill_null(part.column(key).cast(pa.string()), ""))
                ids, first = segment(part.column(text), W.hash_ranges(data, offsets[:-1], offsets[1:]), v)
                same = pc.equal(v.decode_all(ids, first), pc.fill_null(part.column(text), "").cast(pa.large_binary()))
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in names], pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32())), same], names=[*names, "pieces", "lossless"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema)
    return docs.select(*dict.fromkeys([*names, text])).mapInArrow(run, f"{fields}, pieces array<int>, lossless boolean")
