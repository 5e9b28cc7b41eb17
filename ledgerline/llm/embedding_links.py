"""Near-duplicate vectors by random-hyperplane hashing, with exact verification.

A vector's bucket in one table is given by the sides of random hyperplanes it
lies on; close vectors agree often. Several tables together find a pair at the
threshold with a chosen chance. Buckets of a table are compared exactly, large
ones in blocks spread over tasks. A pair met in several tables counts in the
first only, which both vectors' hashes tell without any exchange.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import component_labels
from ledgerline.llm.shared import keep

#: Vectors per bucket aimed at, and vectors per block of a larger bucket.
BUCKET_VECTORS = 64
BLOCK_VECTORS = 512


def table_sizes(most_in_group: int, threshold: float, recall: float) -> tuple[int, int]:
    """Hyperplanes per table and number of tables, so that a pair at the threshold is found with chance ``recall``."""
    planes = min(48, max(4, ceil(log2(max(2, most_in_group) / BUCKET_VECTORS))))
    agree = (1 - acos(threshold) / pi) ** planes
    return planes, ceil(log(1 - recall) / log(1 - agree))


def _hash_vectors(size: int, planes: int, tables: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals = np.random.default_rng(seed).normal(size=(size, tables * planes))
        bits = 1 << np.arange(planes, dtype=np.int64)
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.float64).reshape(-1, size)
            codes = ((x @ normals) > 0).reshape(len(x), tables, planes) @ bits
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel(), pa.int64()), tables).cast(pa.list_(pa.int64()))],
                names=[*batch.schema.names, "codes"])
    return run


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale vectors to length 1 in double precision; those that cannot be compared become null."""
    for batch in batches:
        out = []
        for v in batch.column("vector").to_pylist():
            x = np.array([np.nan if c is None else c for c in v], np.float64) if v else np.zeros(1)
            top = np.abs(x).max()
            x = x / top if np.isfinite(top) and top > 0 else np.full(1, np.nan)
            out.append((x / np.sqrt((x * x).sum())).tobytes() if np.isfinite(x).all() else None)
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("group"), pa.array(out, pa.binary())],
                                         names=["row", "group", "vector"])


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each member's component, for links between n local members."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _compare(size: int, threshold: float):
    """Links within each pair of blocks: how many each vector gets, and which component it joins."""
    def run(table: pa.Table) -> pa.Table:
        bucket, first, second = (table.column(c).to_numpy() for c in ("bucket", "first", "second"))
        order = np.lexsort((second, first, bucket))
        row, block, number = (table.column(c).to_numpy()[order] for c in ("row", "block", "table"))
        x = np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float64).reshape(-1, size)[order]
        codes = table.column("codes").combine_chunks().flatten().to_numpy().reshape(len(order), -1)[order]
        bucket, first, second = bucket[order], first[order], second[order]
        cuts = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(first) != 0) | (np.diff(second) != 0)) + 1
        out = []
        for s, e in zip([0, *cuts.tolist()], [*cuts.tolist(), len(order)]):
            left, right = s + np.flatnonzero(block[s:e] == first[s]), s + np.flatnonzero(block[s:e] == second[s])
            i, j = np.nonzero(x[left] @ x[right].T >= threshold)
            i, j = left[i], right[j]
            if first[s] == second[s]:
                i, j = i[i < j], j[i < j]
            if not len(i):
                continue
            earlier = (codes[i, : number[s]] == codes[j, : number[s]]).any(1)
            links = np.bincount(np.concatenate([i[~earlier], j[~earlier]]) - s, minlength=e - s)
            root = _roots(e - s, i - s, j - s)
            some = np.unique(np.concatenate([i, j])) - s
            out.append((row[s + some], row[s + root[some]], links[some]))
        a, b, n = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 3
        return pa.table({"a": a.astype(np.int64), "b": b.astype(np.int64), "links": n.astype(np.int64)})
    return run


def link_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label",
                 threshold: float = 0.93, recall: float = 0.9999, seed: int = 11) -> DataFrame:
    """Link vectors of one group whose cosine is ``threshold`` or more.

    Returns one row per row of ``df``: the key, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest key reachable by links) and ``kept``
    (the row names its component). Rows with a null group, and vectors that
    are null, empty, zero or hold null or non-finite components, link with
    nothing. Vectors of unequal length never link. Repeated rows link with
    each other; a null key never names a component that has another key.
    Other columns are ignored.
    """
    rows = keep(df.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                          F.col(group).alias("group"), F.col(vector).alias("vector")))
    unit = keep(
        rows.where("group is not null and vector is not null")
        .select("row", F.xxhash64("group", F.size("vector")).alias("group"), F.col("vector").cast("array<double>"))
        .mapInArrow(_unit_vectors, "row long, group long, vector binary").where("vector is not null")
        .withColumn("size", F.octet_length("vector") / 8))
    found = []
    for size, most in sorted((int(r["size"]), r["most"]) for r in unit.groupBy("size", "group").count()
                             .groupBy("size").agg(F.max("count").alias("most")).toLocalIterator()):
        planes, tables = table_sizes(most, threshold, recall)
        coded = unit.where(F.col("size") == size).select("row", "group", "vector").mapInArrow(
            _hash_vectors(size, planes, tables, seed), "row long, group long, vector binary, codes array<long>")
        dealt = keep(coded.select("row", "vector", "codes", "group", F.posexplode("codes").alias("table", "code"))
                     .select("row", "table", F.xxhash64("group", "table", "code").alias("bucket")))
        blocks = dealt.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"), F.count("*").alias("n"))
        mine = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
        placed = (
            dealt.join(blocks.where("n > 1"), "bucket").withColumn("block", mine)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("row", "table", "bucket", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
            .join(coded.select("row", "vector", "codes"), "row")
        )
        parts = max(64, unit.count() * tables // 20_000)
        found.append(placed.withColumn("part", F.pmod(F.xxhash64("bucket", "first", "second"), F.lit(parts)))
                     .groupBy("part").applyInArrow(_compare(size, threshold), "a long, b long, links long"))
    spark = df.sparkSession
    links = spark.createDataFrame([], "a long, b long, links long")
    for part in found:
        links = links.unionByName(part)
    links = keep(links.groupBy("a", "b").agg(F.sum("links").alias("links")))
    labels = component_labels(links.select("a", "b"))
    placed = keep(rows.select("row", "key").join(links.groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("n_links")), "row", "left")
                  .join(labels.withColumnRenamed("node", "row"), "row", "left")
                  .withColumn("component", F.coalesce("component", "row")))
    names = placed.groupBy("component").agg(F.min("key").alias("component_id"))
    return placed.join(names, "component").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
