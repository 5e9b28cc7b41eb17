"""The trie of conversation prefixes: which openings conversations share, and what sharing saves.

Every prefix of a conversation has a digest. Spark's partial aggregates count
the digests' cells in a count-min sketch, of which one bit a cell is kept:
counted more than once. A sketch never underestimates, so a prefix with a
clear bit belongs to one conversation alone, and so do all longer ones. These
tails are most of a trie's nodes; they are written where they are found. Only
prefixes that may be shared are shuffled and grouped exactly.

Sums over subtrees need no walk through the levels: each node is accounted for
by its smallest conversation, so what lies below a node is what its members
account for from that depth on.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import keep

#: Bits of the sketch: 8 a prefix, between 32 Ki and 128 Mi (16 MiB in memory). Beyond some 10^8 prefixes
#: more of them are grouped exactly than needed; results don't depend on it.
LEAST_BITS, MOST_BITS = 15, 27
#: Bits in one row of the sketch's table.
_BITMAP = 1 << 15
KEY = ["p1", "p2"]


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per prefix, the empty one included: conversation ``c``, depth ``d``, length ``n`` of the conversation,
    digest ``p1, p2``, parent's digest ``q1, q2`` and ``chars`` of the last text.

    A digest is the exclusive or of one hash per place and turn, twice 64 bits
    wide, so it runs along a conversation without any text leaving its task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    spoken = turns.where("c is not null").select(
        "c", F.lit(1).alias("spoken"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(7)).alias("b"),
        F.char_length(text).cast("long").alias("chars"))
    opening = conversations.where("c is not null").select("c").union(turns.where("c is not null").select("c")).distinct().select(
        "c", F.lit(0).alias("spoken"), F.lit(None).cast("long").alias("turn"), F.lit(0).cast("long").alias("a"),
        F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("chars"))
    said = Window.partitionBy("c").orderBy("spoken", F.col("turn").asc_nulls_first(), "a", "b")
    placed = spoken.union(opening).withColumn("d", (F.row_number().over(said) - 1).cast("long"))
    along = Window.partitionBy("c").orderBy("d")
    zero = F.lit(0).cast("long")
    hashed = placed.select("c", "d", "chars", F.when(F.col("d") == 0, zero).otherwise(F.xxhash64("d", "a", "b")).alias("z1"),
                           F.when(F.col("d") == 0, zero).otherwise(F.xxhash64("b", "d", "a")).alias("z2"))
    running = hashed.select("c", "d", "chars", F.bit_xor("z1").over(along).alias("p1"), F.bit_xor("z2").over(along).alias("p2"),
                            "z1", "z2", F.max("d").over(Window.partitionBy("c")).alias("n"))
    return running.select("c", "d", "n", "p1", "p2", F.col("p1").bitwiseXOR(F.col("z1")).alias("q1"),
                          F.col("p2").bitwiseXOR(F.col("z2")).alias("q2"), "chars")


def _repeated_cells(prefixes: DataFrame, digest: str, bits: int) -> DataFrame:
    """One row of the sketch: which cells count more than one prefix, as bitmaps."""
    cells = prefixes.groupBy(F.col(digest).bitwiseAND(F.lit((1 << bits) - 1)).alias("cell")).count().where("count > 1")
    return cells.groupBy(F.floor(F.col("cell") / _BITMAP).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("cell") % _BITMAP).alias("bitmap"))


def _screened(rows: DataFrame, sketch: list[DataFrame], digests: tuple[str, str], bits: int, name: str) -> DataFrame:
    """Add ``name``: the sketch counts this digest more than once, so it may be shared."""
    maybe = F.lit(True)
    for i, (row, digest) in enumerate(zip(sketch, digests)):
        cell = F.col(digest).bitwiseAND(F.lit((1 << bits) - 1))
        bitmap = f"_{name}{i}"
        rows = rows.join(F.broadcast(row.withColumnsRenamed({"bucket": f"_b{name}{i}", "bitmap": bitmap})),
                         F.floor(cell / _BITMAP) == F.col(f"_b{name}{i}"), "left").drop(f"_b{name}{i}")
        at = cell % _BITMAP
        byte = F.conv(F.hex(F.substr(F.col(bitmap), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        maybe = maybe & F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn(name, maybe).drop(*[f"_{name}{i}" for i in range(len(sketch))])


def _with_nodes(members: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """Join members to their node. The few nodes with very many members are broadcast, at most 100,000 of them."""
    many = max(1000, total // 100_000)
    large = nodes.where(F.col("n_convs") > many)
    met = members.join(F.broadcast(large), KEY, "left")
    rest = met.where("n_convs is null").select(*members.columns).join(nodes.where(F.col("n_convs") <= many), KEY)
    return met.where("n_convs is not null").select(*rest.columns).unionByName(rest)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over each node's conversation ids, which arrive in order; nothing but the hash's state is held."""
    key, state = None, None
    for batch in batches:
        out = []
        for p1, p2, c in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (p1, p2) == key:
                state.update(b",%d" % c)
            else:
                if key:
                    out.append((*key, state.hexdigest()))
                key, state = (p1, p2), sha256(b"%d" % c)
        yield _ends_batch(out)
    if key:
        yield _ends_batch([(*key, state.hexdigest())])


def _ends_batch(rows: list[tuple]) -> pa.RecordBatch:
    p1, p2, ends = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(p1, pa.int64()), pa.array(p2, pa.int64()), pa.array(ends, pa.string())],
                                      names=[*KEY, "ends_sha256"])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the prefix trie over all conversations.

    A node is a distinct sequence of first turns (role and text); its members
    are the conversations that start with it. ``conversations`` may name more
    ids, without turns: they belong to the root alone. Returns ``conv_id``
    (smallest member), ``depth``, ``parent_conv_id`` (the parent's smallest
    member, null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in the subtree), ``saved_tokens`` (characters of last
    texts that sharing saves in the subtree) and ``ends_sha256`` (over the ids
    of the conversations that end here, ascending).

    Turns come in order, null first, those of one number by content; a null
    role or text is empty; turns without a conversation are left out. Equal
    turns that repeat count as often as they occur. No rows give no nodes.
    """
    said = turns.select(F.col(conv).cast("long").alias("c"), F.col(turn).cast("long").alias("turn"),
                        F.col(role).alias("role"), F.col(text).alias("text"))
    ids = said.select("c") if conversations is None else conversations.select(F.col(conv).cast("long").alias("c"))
    prefixes = keep(conversation_prefixes(said, ids))
    total = prefixes.count()
    bits = min(MOST_BITS, max(LEAST_BITS, (8 * total).bit_length()))
    sketch = [keep(_repeated_cells(prefixes, digest, bits)) for digest in KEY]
    screened = _screened(_screened(prefixes, sketch, ("p1", "p2"), bits, "shared"), sketch, ("q1", "q2"), bits, "parent_shared")
    ends = F.when(F.col("d") == F.col("n"), F.sha2(F.col("c").cast("string").cast("binary"), 256)).otherwise(
        F.lit(sha256(b"").hexdigest()))

    def alone(depth: Column, parent: Column) -> list[Column]:
        """A node with one member: nothing is saved, and one leaf lies below."""
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        return [F.col("c").alias("conv_id"), depth.alias("depth"), parent.alias("parent_conv_id"), one.alias("n_convs"),
                (F.col("n") > depth).cast("long").alias("n_children"), one.alias("n_leaves"), none.alias("saved_tokens")]

    tails = screened.where("not shared and (d = 0 or not parent_shared)").select(
        *alone(F.col("d"), F.when(F.col("d") > 0, F.col("c"))), ends.alias("ends_sha256"))

    members = keep(screened.where("shared").select("c", "d", "n", *KEY, "chars"))
    nodes = members.groupBy(*KEY).agg(F.count("*").alias("n_convs"), F.min("c").alias("first"), F.max("n").alias("deepest"))
    down = Window.partitionBy("c").orderBy(F.col("d").desc())
    mine = F.col("first") == F.col("c")
    deeper, above = F.lag("d").over(down) == F.col("d") + 1, F.lead("d").over(down) == F.col("d") - 1
    counted = _with_nodes(members, nodes, total).select(
        "*", F.coalesce(deeper, F.lit(False)).alias("next_is_shared"),
        F.lag(mine).over(down).alias("next_is_mine"),
        F.when(F.col("d") > 0, F.when(above, F.lead("first").over(down)).otherwise(F.col("c"))).alias("parent"),
        F.sum(F.when(mine, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)).over(down).alias("saved"),
        F.first(F.when(F.col("d") == F.col("n"), mine & (F.col("deepest") == F.col("n"))).otherwise(True)).over(down).alias("leaf"))
    counted = keep(counted)
    has_child = F.when(F.col("next_is_shared"), F.col("next_is_mine")).otherwise(F.col("d") < F.col("n"))
    grouped = counted.groupBy(*KEY).agg(
        F.min("c").alias("conv_id"), F.max("d").alias("depth"), F.min("parent").alias("parent_conv_id"),
        F.count("*").alias("n_convs"), F.sum(has_child.cast("long")).alias("n_children"),
        F.sum(F.col("leaf").cast("long")).alias("n_leaves"), F.sum("saved").cast("long").alias("saved_tokens"))
    ended = members.where("d = n").select(*KEY, "c").repartition(*KEY).sortWithinPartitions(*KEY, "c").mapInArrow(
        _hash_ends, "p1 long, p2 long, ends_sha256 string")
    shared = grouped.join(ended, KEY, "left").drop(*KEY).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())))

    # A tail's first node hangs on a shared one, whose smallest member is known only now.
    first_of_tail = counted.where("not next_is_shared and d < n").withColumn("d", F.col("d") + 1).select(
        *alone(F.col("d"), F.col("first")), ends.alias("ends_sha256"))
    return shared.unionByName(first_of_tail).unionByName(tails)
