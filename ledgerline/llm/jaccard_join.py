"""Similarity join of texts on their sets of word shingles, by PartEnum signatures.

Two sets are linked when their Jaccard similarity reaches a threshold. Sizes
are cut into bands so wide that linked sets lie in the same or in neighbouring
bands; within such a pair of bands a linked pair differs in at most k shingles.
The shingle domain is hashed into groups of three parts each. With more than
k / 2 groups, one group of a linked pair holds at most one difference, so two
of its three parts agree: every choice of two parts is a signature, and linked
sets share one. Signatures only propose pairs; sets are compared exactly.

Equal sets form one class and are handled once. Classes that share a signature
are first compared by compact parity sketches, which never overstate how much
two sets differ and so rule out pairs without losing links. What passes is
joined into trees, and only the pairs of the trees are compared exactly. Where
that refutes a pair, the remaining pairs between different components follow.

No task holds a large group. Its members are dealt into blocks, which two
members shared by all blocks tie together; then blocks are compared with each
other as far as their members still lie in different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.components import component_labels
from ledgerline.llm.shared import block_count, keep, text_size, written

PARTS = 3
#: Groups beyond the k // 2 + 1 needed, so that a pair agrees in a group that is not empty.
SPARE = 1
BUCKET_BYTES = 16 << 20
#: Bytes of packed signatures that one task takes; what shares a bucket beyond that is grouped row by row.
SIGNATURE_BYTES = 64 << 20
#: Members of a signature group that are compared in one task; a larger group is dealt into blocks of about this size.
GROUP_MEMBERS = 4096
#: Fewest cells of a parity sketch.
SKETCH_BITS = 512


@lru_cache
def bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest set size of each band, and the most shingles in which a linked pair up to it can differ."""
    tops = [1]
    while tops[-1] < largest:
        # A linked set is at most 100 / percent times as large as its partner.
        tops.append(max(tops[-1] + 1, (tops[-1] + 1) * 100 // percent))
    tops.append(max(tops[-1] + 1, (tops[-1] + 1) * 100 // percent))
    tops = np.array(tops)
    return tops, (100 - percent) * 2 * tops // (100 + percent)


def signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of all sets, and the index of the set each belongs to."""
    sizes = np.array([len(s) for s in sets])
    if not len(sizes) or not sizes.max():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    tops, most = bands(percent, int(sizes.max()))
    band = np.searchsorted(tops, sizes)
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    found, owners = [], []
    for scope in (band, band + 1):
        k = np.where(sizes > 0, most[scope], 0)
        groups = np.where(k > 0, k // 2 + 1 + SPARE, 0)
        base = np.concatenate([[0], np.cumsum(groups)])
        used = groups[owner] > 0
        own, item = owner[used], items[used]
        seed = W.mix(item ^ (scope[own].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        cell = (base[own] + (seed % groups[own].astype(np.uint64)).astype(np.int64)) * PARTS + ((seed >> np.uint64(40)) % np.uint64(PARTS)).astype(np.int64)
        total = np.zeros(base[-1] * PARTS, np.uint64)
        np.add.at(total, cell, W.mix(item))
        filled = np.bincount(cell, minlength=len(total)).reshape(-1, PARTS) > 0
        total = total.reshape(-1, PARTS)
        of = np.repeat(np.arange(len(sets)), groups)
        number = np.arange(base[-1]) - base[of]
        empty = np.stack([~(filled[:, (j + 1) % PARTS] | filled[:, (j + 2) % PARTS]) for j in range(PARTS)], 1)
        # Two sets can only agree in nothing but empty parts if both have more than SPARE such groups.
        thin = np.bincount(of, weights=empty.any(1), minlength=len(sets)) > SPARE
        for j in range(PARTS):
            a, b = total[:, (j + 1) % PARTS], total[:, (j + 2) % PARTS]
            place = ((scope[of].astype(np.uint64) << np.uint64(40)) | (number.astype(np.uint64) << np.uint64(2)) | np.uint64(j))
            keep_it = ~empty[:, j] | thin[of]
            found.append(W.mix(W.mix(a + np.uint64(1)) + b + W.mix(place))[keep_it])
            owners.append(of[keep_it])
    return np.concatenate(found), np.concatenate(owners)


def class_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit value per distinct set; equal sets agree."""
    return int(W.mix(np.array([W.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per cell: is the number of shingles in it odd? Sketches differ in no more bits than the sets.

    The number of cells is a power of two of at least twice the set's size, so
    that large sets are told apart as well as small ones.
    """
    cells = max(SKETCH_BITS, 1 << (2 * len(shingles)).bit_length())
    odd = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch of the same set with fewer cells: halves laid over each other."""
    while len(sketch) > size:
        sketch = sketch[: len(sketch) // 2] ^ sketch[len(sketch) // 2 :]
    return sketch


def _describe(key: str, text: str, k: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, text):
                sets = list(W.shingle_sets(W.split_words(part.column(text), lower=True), k))
                yield pa.RecordBatch.from_arrays([
                    part.column(key), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([class_hash(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([parity_sketch(s) for s in sets], pa.binary())],
                    names=[key, "n_shingles", "class", "sketch"])
    return describe


def _sign(text: str, k: int, percent: int, buckets: int):
    """Signatures of each slice's distinct sets, packed by bucket: six bytes each, run by run of one class."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, text):
                distinct = {class_hash(s): s for s in W.shingle_sets(W.split_words(part.column(text), lower=True), k) if len(s)}
                classes = np.array(list(distinct), np.int64)
                found, owner = signatures(list(distinct.values()), percent)
                bucket = (found % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((owner, bucket))
                found, owner, bucket = W.mix(found[order]), owner[order], bucket[order]
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
                out = {"bucket": bucket[cuts[:-1]], "signatures": [], "classes": [], "counts": []}
                for a, b in zip(cuts[:-1], cuts[1:]):
                    runs = np.flatnonzero(np.diff(owner[a:b], prepend=-1, append=-1))
                    out["signatures"].append(found[a:b, None].view(np.uint8)[:, :6].tobytes())
                    out["classes"].append(classes[owner[a:b][runs[:-1]]].tobytes())
                    out["counts"].append(np.diff(runs).astype(np.int32).tobytes())
                yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                    [("bucket", pa.int64()), ("signatures", pa.binary()), ("classes", pa.binary()), ("counts", pa.binary())]))
    return sign


def _unpacked(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Signatures and their classes."""
    hashes, classes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for s, c, n in zip(*(table.column(x).to_pylist() for x in ("signatures", "classes", "counts"))):
        wide = np.zeros((len(s) // 6, 8), np.uint8)
        wide[:, :6] = np.frombuffer(s, np.uint8).reshape(-1, 6)
        hashes.append(wide.view(np.uint64).ravel())
        classes.append(np.repeat(np.frombuffer(c, np.int64), np.frombuffer(n, np.int32)))
    return np.concatenate(hashes), np.concatenate(classes)


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            hashes, classes = _unpacked(batch.slice(i, 1))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(classes)], names=["signature", "class"])


def _shared_signatures(table: pa.Table) -> pa.Table:
    """Groups of at least two classes that share a signature, each set of members once."""
    hashes, classes = _unpacked(table)
    order = np.argsort(hashes, kind="stable")
    again = hashes[order][1:] == hashes[order][:-1]
    order = order[np.append(again, False) | np.insert(again, 0, False)]
    hashes, classes = hashes[order], classes[order]
    order = np.lexsort((classes, hashes))
    hashes, classes = hashes[order], classes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (classes[1:] != classes[:-1])
    hashes, classes = hashes[new], classes[new]
    cuts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])) if len(hashes) else np.zeros(1, int)
    groups = {classes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1}
    return pa.table({"members": pa.array([np.frombuffer(g, np.int64) for g in groups], pa.list_(pa.int64()))})


def _groups(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Members of each group in a table: class, set size, sketch words and component so far."""
    group = table.column("group").to_numpy()
    order = np.lexsort((table.column("class").to_numpy(), group))
    columns = [table.column(c).to_numpy()[order] for c in ("class", "n", "component")]
    packed = table.column("sketch").to_pylist()
    sketch = [np.frombuffer(packed[i], np.uint64) for i in order]
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(order)]):
        size = min(map(len, sketch[a:b]))
        yield columns[0][a:b], columns[1][a:b], np.stack([folded(s, size) for s in sketch[a:b]]), columns[2][a:b]


def _possible(i: int, others: np.ndarray, n: np.ndarray, sketch: np.ndarray, percent: int) -> np.ndarray:
    """Which of the others might be linked with member i: sizes and sketches do not rule it out."""
    differ = np.bitwise_count(sketch[others] ^ sketch[i]).sum(1, dtype=np.int64)
    return others[(differ * (100 + percent) <= (100 - percent) * (n[others] + n[i]))
                  & (np.minimum(n[others], n[i]) * 100 >= np.maximum(n[others], n[i]) * percent)]


def _ordered(a: np.int64, b: np.int64) -> tuple[int, int]:
    return (int(a), int(b)) if a < b else (int(b), int(a))


def _propose(percent: int, trees: bool):
    """Pairs to compare: trees that join what may be linked, or all that may link two components."""
    def propose(table: pa.Table) -> pa.Table:
        found = set()
        for classes, n, sketch, component in _groups(table):
            if trees:
                waiting, queue = np.arange(1, len(classes)), [0]
                while len(waiting):
                    i = queue.pop() if queue else None
                    if i is None:
                        i, waiting = int(waiting[0]), waiting[1:]
                    near = _possible(i, waiting, n, sketch, percent)
                    waiting = np.setdiff1d(waiting, near, assume_unique=True)
                    queue += near.tolist()
                    found.update(_ordered(classes[i], classes[j]) for j in near)
            else:
                for i in range(len(classes)):
                    later = np.flatnonzero(component[i + 1 :] != component[i]) + i + 1
                    found.update(_ordered(classes[i], classes[j]) for j in _possible(i, later, n, sketch, percent))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return propose


def _members(signed: DataFrame) -> DataFrame:
    """Classes that share a signature: ``group, class``, each set of members once.

    Packed signatures take more room than the texts. They are computed anew for each use, so that only the shuffle holds them.
    """
    sizes = signed.groupBy("bucket").agg(F.sum(F.octet_length("signatures")).alias("bytes"))
    large = [r.bucket for r in sizes.where(F.col("bytes") > SIGNATURE_BYTES).select("bucket").collect()]
    packed = (
        signed.where(~F.col("bucket").isin(large)).groupBy("bucket").applyInArrow(_shared_signatures, "members array<long>")
        .withColumn("group", F.xxhash64("members")).dropDuplicates(["group"]).select("group", F.explode("members").alias("class"))
    )
    if not large:
        return packed
    rows = written(signed.where(F.col("bucket").isin(large)).mapInArrow(_signature_rows, "signature long, class long").distinct())
    # Equal sets of members agree in number and in both sums.
    sums = rows.groupBy("signature").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("class")).alias("x"), F.bit_xor(F.xxhash64("class", F.lit(1))).alias("y"))
    once = sums.where("n > 1").groupBy("n", "x", "y").agg(F.min("signature").alias("signature")).select("signature")
    return packed.unionByName(rows.join(once, "signature").select(F.xxhash64("signature", F.lit("row")).alias("group"), "class"))


def _blocks(members: DataFrame, large: DataFrame) -> DataFrame:
    """Members with large groups dealt into blocks, each a group of its own that also holds two members common to all."""
    own = F.xxhash64("group", "block").alias("group")
    dealt = members.join(large, "group").select("group", "class", F.pmod(F.xxhash64("class"), "blocks").alias("block"))
    common = large.select("group", "low", "high", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")).select(
        "group", F.explode(F.array("low", "high")).alias("class"), "block")
    return members.join(large, "group", "left_anti").select("group", "class").unionByName(
        dealt.unionByName(common).select(own, "class").distinct())


def _block_pairs(labelled: DataFrame) -> DataFrame:
    """Groups of two blocks each that cover all pairs of members in different components of a large group.

    A large component fills blocks of its own, which need no comparison with each other; small ones share blocks.
    """
    sizes = labelled.groupBy("group", "component").agg(F.count("*").alias("n"))
    is_small = F.col("n") < GROUP_MEMBERS
    shared = sizes.groupBy("group").agg(F.ceil(F.sum(F.when(is_small, F.col("n")).otherwise(0)) / GROUP_MEMBERS).alias("shared"))
    # A block is told by the component that fills it, or by none, and by a number.
    block = F.struct(F.when(~is_small, F.col("component")).alias("only"),
                     F.when(is_small, F.pmod(F.xxhash64("component"), "shared")).otherwise(
                         F.pmod(F.xxhash64("class"), F.ceil(F.col("n") / GROUP_MEMBERS))).alias("number"))
    dealt = keep(labelled.join(sizes, ["group", "component"]).join(shared, "group").select(
        "group", "class", "component", block.alias("x")).withColumn("block", F.xxhash64("group", "x")))
    blocks = dealt.select("group", "block", "x.only").distinct()
    pairs = blocks.join(blocks.select("group", F.col("block").alias("other"), F.col("only").alias("other_only")), "group").where(
        "block <= other and (only is null or other_only is null or only != other_only)")
    sides = pairs.select(F.xxhash64("block", "other").alias("pair"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return dealt.join(sides, "block").select(F.col("pair").alias("group"), "class", "component")


def _needed_sets(text: str, k: int, wanted):
    """Shingle sets of texts whose class may be wanted."""
    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(wanted.value, np.uint8)
        for batch in batches:
            for part in W.slices(batch, text):
                sets = {class_hash(s): s for s in W.shingle_sets(W.split_words(part.column(text), lower=True), k) if len(s)}
                out = [(c, s) for c, s in sets.items() if marks[c % len(marks)]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([c for c, _ in out], pa.int64()),
                    pa.array([s.view(np.int64) for _, s in out], pa.list_(pa.int64()))], names=["class", "shingles"])
    return needed


def similar_components(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked, directly or in steps, by a Jaccard similarity of ``percent`` or more.

    A text's set holds its distinct ``k``-word shingles with A to Z in lower
    case; a text of fewer words is one shingle. Returns one row per row of
    ``docs``: the key, ``n_shingles`` and ``component_id``, the smallest key of
    its component. Texts that are null or without words link with nothing and
    keep their own key. Null keys take part but never name a component that
    has another key. Repeated rows are copies of each other. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(key, text)
    total = text_size(docs, text)
    buckets = max(64, block_count(total, BUCKET_BYTES))
    types = dict(docs.dtypes)
    rows = keep(docs.mapInArrow(_describe(key, text, k), f"`{key}` {types[key]}, n_shingles long, class long, sketch binary"))
    classes = rows.where("class is not null").groupBy("class").agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    members = keep(_members(docs.select(text).mapInArrow(
        _sign(text, k, percent, buckets), "bucket long, signatures binary, classes binary, counts binary")))
    large = keep(members.groupBy("group").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
                 .where(F.col("n") > GROUP_MEMBERS).withColumn("blocks", F.ceil(F.col("n") / GROUP_MEMBERS)))
    any_large = not large.isEmpty()

    def proposed(of: DataFrame, trees: bool) -> DataFrame:
        # Sketches, the heavy part, join last and only for the groups in question.
        dealt = of.join(classes, "class").withColumn("part", F.pmod("group", F.lit(4 * buckets)))
        return dealt.groupBy("part").applyInArrow(_propose(percent, trees), "a long, b long").distinct()

    trees = keep(proposed((_blocks(members, large) if any_large else members).withColumn("component", F.lit(0).cast("long")), True))
    marks = np.zeros(1 << 20, np.uint8)
    # At most one value per mark reaches the driver, whatever the number of pairs.
    ends = trees.select(F.explode(F.array("a", "b")).alias("class")).select(F.pmod("class", F.lit(len(marks))).cast("int").alias("m"))
    marks[ends.distinct().toPandas()["m"].to_numpy(np.int64)] = 1
    # Held partitioned by class, so that comparisons move pairs to the sets and not the sets again.
    sets = docs.select(text).mapInArrow(_needed_sets(text, k, spark.sparkContext.broadcast(marks.tobytes())),
                                        "class long, shingles array<long>").dropDuplicates(["class"]).persist(StorageLevel.DISK_ONLY)

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("x")), "a").join(
            sets.select(F.col("class").alias("b"), F.col("shingles").alias("y")), "b")
        common = F.size(F.array_intersect("x", "y"))
        return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")

    def across(pairs: DataFrame, labels: DataFrame) -> DataFrame:
        """Pairs whose ends still lie in different components."""
        for end in ("a", "b"):
            pairs = pairs.join(labels.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in")), end, "left")
        return pairs.where(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")).select("a", "b")

    # Trees of many groups overlap: one pair per class comes first, and only what that leaves apart follows.
    ends = trees.unionByName(trees.select(F.col("b").alias("a"), F.col("a").alias("b")))
    one_each = keep(ends.groupBy("a").agg(F.min("b").alias("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = keep(linked(one_each))
    labels = component_labels(links)
    links = keep(links.unionByName(linked(across(trees, labels).join(one_each, ["a", "b"], "left_anti"))))
    labels = component_labels(links)
    refuted = not across(trees, labels).isEmpty()
    if refuted or any_large:
        unsettled = members if refuted else members.join(large, "group", "left_semi")
        labelled = unsettled.join(labels.withColumnRenamed("node", "class"), "class", "left").withColumn(
            "component", F.coalesce("component", "class"))
        split = labelled.groupBy("group").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("group")
        apart = labelled.join(split, "group", "left_semi")
        if any_large:
            apart = keep(apart)
            apart = apart.join(large, "group", "left_anti").unionByName(_block_pairs(apart.join(large, "group", "left_semi")))
        more = proposed(apart, False).join(trees, ["a", "b"], "left_anti")
        labels = component_labels(links.unionByName(linked(more)))
    sets.unpersist()
    placed = rows.select(key, "n_shingles", "class").join(labels.withColumnRenamed("node", "class"), "class", "left")
    placed = keep(placed.withColumn("component", F.coalesce("component", "class")))
    names = placed.where("component is not null").groupBy("component").agg(F.min(key).alias("component_id"))
    return placed.join(names, "component", "left").select(
        key, "n_shingles", F.coalesce("component_id", F.col(key)).alias("component_id"))
