"""A Merkle manifest of a dataset: one root for all rows, and for every row a proof that it belongs to it.

Rows of a group are leaves in order of their key; every ``FANOUT`` neighbours
become one node until one is left, the group's subroot. The subroots form a
tree of the same kind, whose top is the root.

Leaves are cut into aligned blocks, each hashed in one task. Above the blocks
the hashes travel as in a butterfly network: in every round the blocks of
``FANOUT`` neighbouring subtrees swap the roots of these subtrees, and every
block hashes the common ancestor for itself. After a logarithmic number of
rounds each block knows all siblings on its way to the root, so no pass leads
back down the tree. A block exchanges a few hashes a round, however many rows
its group has.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import keep, small_side
from ledgerline.operators.sequence import with_sequence

FANOUT = 8
#: Levels of the tree inside a block; a full one has FANOUT to this power leaves.
BLOCK_LEVELS = 4

RESULT = "key long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_hash(fields: list[Column]) -> Column:
    """SHA-256 over the fields, each as its length in bytes, a colon and its text, or a hyphen for null."""
    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[framed(f) for f in fields]).cast("binary"), 256)


def _join(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["hash"]), "")


def butterfly(blocks: DataFrame, most_blocks: int) -> DataFrame:
    """Give every block the top of its tree and all siblings on the way there.

    ``blocks`` holds ``tree``, ``block`` (from 0), ``blocks`` (of the tree) and
    ``hash``. Returns ``tree``, ``block``, ``top`` and ``path``, a list with
    the hashes to the left and to the right of the way on each level.

    A subtree at the end of a tree may have fewer blocks than its neighbours;
    its blocks then serve several partners each.
    """
    state = blocks.withColumn("path", F.array().cast("array<struct<before:string,after:string>>"))
    width = 1
    while width < most_blocks:
        own, place = F.floor(F.col("block") / width), F.col("block") % width
        last = F.floor((F.col("blocks") - 1) / width)
        first = own - own % FANOUT

        def size(subtree: Column) -> Column:
            return F.least(F.lit(width).cast("long"), F.col("blocks") - subtree * width)

        def partners(subtree: Column) -> Column:
            reached = F.when(place < size(subtree), F.sequence(place, size(subtree) - 1, size(own)))
            return F.when(subtree == own, F.array(F.col("block"))).otherwise(
                F.transform(F.coalesce(reached, F.array().cast("array<long>")), lambda p: subtree * width + p))

        to = F.flatten(F.transform(F.sequence(first, F.least(first + FANOUT - 1, last)), partners))
        sent = state.select("tree", "blocks", F.explode(to).alias("to"), F.struct(own.alias("subtree"), "hash").alias("node"),
                            F.when(F.col("to") == F.col("block"), F.col("path")).alias("path"))
        swapped = sent.groupBy("tree", F.col("to").alias("block")).agg(
            F.first("blocks").alias("blocks"), F.sort_array(F.collect_list("node")).alias("nodes"),
            F.first("path", ignorenulls=True).alias("path"))
        alone = F.col("blocks") <= width
        mine = F.floor(F.col("block") / width)
        step = F.struct(_join(F.filter("nodes", lambda n: n["subtree"] < mine)).alias("before"),
                        _join(F.filter("nodes", lambda n: n["subtree"] > mine)).alias("after"))
        state = keep(swapped.select(
            "tree", "block", "blocks",
            F.when(alone, F.col("nodes")[0]["hash"]).otherwise(F.sha2(_join(F.col("nodes")).cast("binary"), 256)).alias("hash"),
            F.when(alone, F.col("path")).otherwise(F.concat("path", F.array(step))).alias("path")))
        width *= FANOUT
    return state.select("tree", "block", F.col("hash").alias("top"), "path")


def _digest(parts: list[bytes]) -> bytes:
    return sha256(b"".join(parts)).hexdigest().encode()


def _levels(leaves: list[bytes], least: int) -> list[list[bytes]]:
    """Nodes of a block level by level, up to one node and at least ``least`` levels up."""
    levels = [leaves]
    while len(levels[-1]) > 1 or len(levels) <= least:
        below = levels[-1]
        levels.append([_digest(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def _sorted_leaves(rows: pa.Table, block_levels: int) -> tuple[pa.Table, list[list[bytes]]]:
    """A block's rows in order and its nodes; in a tree of several blocks each has all its levels."""
    rows = rows.sort_by("place")
    alone = rows.column("blocks")[0].as_py() == 1
    return rows, _levels([h.encode() for h in rows.column("leaf").to_pylist()], 0 if alone else block_levels)


def _block_root(rows: pa.Table, block_levels: int) -> pa.Table:
    rows, levels = _sorted_leaves(rows, block_levels)
    return pa.table({"tree": rows.column("tree")[:1], "block": rows.column("block")[:1], "blocks": rows.column("blocks")[:1],
                     "hash": [levels[-1][0].decode()]})


def _prove(rows: pa.Table, above: pa.Table, block_levels: int) -> pa.Table:
    """Proof of each leaf of a block, and the root that its suspect version leads to."""
    rows, levels = _sorted_leaves(rows, block_levels)
    upper = [(s["before"].encode(), s["after"].encode()) for s in above.column("path")[0].as_py()]
    subroot, root = above.column("subroot")[0].as_py(), above.column("root")[0].as_py()
    proofs, folded = [], []
    for i, (leaf, suspect) in enumerate(zip(levels[0], rows.column("suspect").to_pylist())):
        node, proof = suspect.encode() if suspect else leaf, sha256()
        for level in levels[:-1]:
            start = i - i % FANOUT
            before, after = b"".join(level[start:i]), b"".join(level[i + 1:start + FANOUT])
            proof.update(before + after)
            node = _digest([before, node, after])
            i //= FANOUT
        for before, after in upper:
            proof.update(before + after)
            node = _digest([before, node, after])
        proofs.append(proof.hexdigest())
        folded.append(node.decode())
    n = len(proofs)
    return pa.table({"key": rows.column("key"), "leaf": rows.column("leaf"), "subroot": [subroot] * n, "root": [root] * n,
                     "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})


def prove_rows(rows: DataFrame, key: str, group: str, fields: list[str], suspect: dict[str, Column] | None = None,
               block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Hash all rows into one tree and check each row, or a suspect version of it, against the root.

    ``fields`` are the columns that a leaf covers; ``suspect`` replaces some of
    them by what a copy of the data holds. Groups come in order, null first.
    Returns per row the key, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (over all siblings from the leaf's level up, left to right),
    ``folded_root`` (the root that the suspect version gives with these
    siblings) and ``verified`` (that it is the root).

    A null key comes first in its group; rows of one key are ordered by their
    hashes. A table without rows has no proofs. Other columns are ignored.
    """
    block_leaves = FANOUT ** block_levels
    held = leaf_hash([F.col(f) for f in fields])
    found = leaf_hash([(suspect or {}).get(f, F.col(f)) for f in fields]) if suspect else F.lit(None).cast("string")
    hashed = keep(rows.select(F.col(key).cast("long").alias("key"), F.col(group).alias("group"), held.alias("leaf"),
                              found.alias("suspect")))
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf").asc()]
    placed = keep(with_sequence(hashed, order, "at", -1))
    groups = placed.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("leaves"))
    trees = keep(with_sequence(groups, [F.col("first").asc()], "tree", -1).withColumn(
        "blocks", F.ceil(F.col("leaves") / block_leaves)))
    near = small_side(trees)
    located = placed.join(near(trees.select(F.col("group").alias("_group"), "first", "tree", "blocks")),
                          F.col("group").eqNullSafe(F.col("_group"))).withColumn("place", F.col("at") - F.col("first"))
    leaves = located.select("tree", "blocks", F.floor(F.col("place") / block_leaves).alias("block"), "place", "key", "leaf", "suspect")

    most, n_trees = trees.agg(F.max("blocks"), F.count("*")).first()
    lower = butterfly(leaves.groupBy("tree", "block").applyInArrow(
        lambda rows: _block_root(rows, block_levels), "tree long, block long, blocks long, hash string"), most or 0)
    lower = keep(lower)
    subroots = lower.where("block = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("block"),
                                               F.lit(n_trees).cast("long").alias("blocks"), F.col("top").alias("hash"))
    upper = butterfly(subroots, n_trees).select(F.col("block").alias("tree"), F.col("top").alias("root"), F.col("path").alias("_on"))
    above = lower.join(near(upper), "tree").select("tree", "block", F.col("top").alias("subroot"), "root",
                                                   F.concat("path", "_on").alias("path"))
    proven = leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        lambda rows, top: _prove(rows, top, block_levels), RESULT)
    return proven.withColumnRenamed("key", key)
