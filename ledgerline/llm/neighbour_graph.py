"""Nearest neighbours by inner product: a neighbour graph built by NN-descent, searched greedily.

The neighbours of a vector's neighbours are likely its neighbours too. From a
rough first graph each round introduces the vectors around every node to each
other and keeps whom they prefer. A search walks the finished graph: it looks
at the neighbours of the best vectors found so far until they lead to none
better.

Nodes are numbered so that vectors which lie near each other have near numbers.
The graph is built in blocks of such vectors: a block asks once for each vector
that any of its members needs, in eight-bit form, so that a Spark join moves a
vector to a block and not to every pair. In a search the graph stays in parts
and the queries travel: a query sends each part one message with the nodes that
it wants to see there, so the work of a query does not grow with the table once
its walk is full. Equal vectors are one node, whose rows join again at the end;
final scores come from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import written
from ledgerline.operators.sequence import with_sequence

#: Neighbours kept per node, and as many that keep it.
NEIGHBOURS = 32
#: Rough orders that the first graph is drawn from, vectors compared at once in each, and rounds of NN-descent.
ORDERS, BLOCK, ROUNDS = 2, 512, 1
#: Best vectors that a search keeps, and those whose neighbours it looks at in one step.
POOL, STEP = 400, 200
#: Vectors that directions are drawn from; the index itself holds every vector.
SAMPLE = 4096
#: Blocks whose queries are kept together.
QUERY_BLOCKS = 8
#: Nodes in one part of the graph, at most 2 ** 16: messages hold places in a part as two bytes.
PART = 8192
LISTS = "node long, others array<long>, scores array<float>"
EXACT = "node long, ids array<long>, scores array<double>"


def _doubles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes in double precision; null for those that cannot be compared."""
    for batch in batches:
        out = []
        for v in batch.column("vector").to_pylist():
            x = np.array([np.nan if c is None else c for c in v or [np.nan]], np.float64) + 0.0
            out.append(x.tobytes() if np.isfinite(x).all() and x.any() else None)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, pa.binary())], names=["id", "vector"])


def _matrix(column: pa.ChunkedArray | pa.Array, size: int, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, size)


def _short(x: np.ndarray) -> list[bytes]:
    """Eight bits a component, after the scale that they share."""
    scale = (np.abs(x).max(1, keepdims=True) / 127).astype(np.float32)
    return [s.tobytes() + c.tobytes() for s, c in zip(scale, np.round(x / scale).astype(np.int8))]


def _long(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    raw = _matrix(column, size + 4, np.uint8)
    return raw[:, 4:].view(np.int8).astype(np.float32) * raw[:, :4].copy().view(np.float32)


def _coded(size: int, pairs: np.ndarray):
    """Short forms, and a place in each rough order: on which sides of some hyperplanes a vector lies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals = pairs[:, :, 0] - pairs[:, :, 1]
        middle = ((pairs[:, :, 0] + pairs[:, :, 1]) * normals).sum(-1) / 2
        bits = 1 << np.arange(normals.shape[1], dtype=np.int64)[::-1]
        for batch in batches:
            x = _matrix(batch.column("vector"), size)
            places = (np.einsum("nd,tpd->ntp", x, normals) > middle) @ bits
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(_short(x), pa.binary()),
                                              pa.array(list(places), pa.list_(pa.int64()))], names=["node", "code", "places"])
    return run


def _lists(node: np.ndarray, other: np.ndarray, score: np.ndarray, most: int) -> pa.Table:
    """The best ``most`` others of each node, best first, each once."""
    order = np.lexsort((other, node))
    node, other, score = node[order], other[order], score[order]
    new = np.ones(len(node), bool)
    new[1:] = (node[1:] != node[:-1]) | (other[1:] != other[:-1])
    node, other, score = node[new], other[new], score[new]
    order = np.lexsort((other, -score, node))
    node, other, score = node[order], other[order], score[order]
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]]) if len(node) else np.zeros(0, np.int64)
    rank = np.arange(len(node)) - np.repeat(first, np.diff(np.r_[first, len(node)]))
    kept = rank < most
    ends = np.r_[0, np.cumsum(np.add.reduceat(kept, first))] if len(node) else np.zeros(1, np.int64)
    ends = pa.array(ends, pa.int32())
    return pa.table({"node": node[first], "others": pa.ListArray.from_arrays(ends, pa.array(other[kept], pa.int64())),
                     "scores": pa.ListArray.from_arrays(ends, pa.array(score[kept], pa.float32()))})


def _flat(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column, and the row of each."""
    lists = table.column(column).combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lists)), sizes)


def _first_lists(size: int, most: int):
    def run(table: pa.Table) -> pa.Table:
        node, x = table.column("node").to_numpy(), _long(table.column("code"), size)
        scores = x @ x.T
        np.fill_diagonal(scores, -np.inf)
        near = np.argsort(-scores, axis=1)[:, :min(most, len(node) - 1)]
        found = _lists(np.repeat(node, near.shape[1]), node[near].ravel(), np.take_along_axis(scores, near, 1).ravel(), most)
        return found
    return run


def _merged(most: int):
    def run(table: pa.Table) -> pa.Table:
        other, row = _flat(table, "others")
        return _lists(table.column("node").to_numpy()[row], other, _flat(table, "scores")[0], most)
    return run


def _introduced(size: int, most: int):
    """The vectors around each node meet; each keeps the best that it likes more than its present last choice."""
    def run(lists: pa.Table, vectors: pa.Table) -> pa.Table:
        known = vectors.column("node").to_numpy()
        order = np.argsort(known)
        known, worst = known[order], vectors.column("worst").to_numpy()[order]
        x = _long(vectors.column("code"), size)[order]
        member, row = _flat(lists, "around")
        place = np.searchsorted(known, member)
        found = []
        for r in range(lists.num_rows):
            own = place[np.searchsorted(row, r):np.searchsorted(row, r, "right")]
            scores = x[own] @ x[own].T
            a, b = np.nonzero((scores > worst[own][:, None]) & (own[:, None] != own))
            found.append((own[a], own[b], scores[a, b]))
        a, b, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return _lists(known[a], known[b], score.astype(np.float32), most)
    return run


def large(side: DataFrame) -> DataFrame:
    """A join side as large as the index: sorted and merged, so that the Spark driver never gathers it."""
    return side.hint("merge")


def in_blocks(left: DataFrame, right: DataFrame, run, schema: str) -> DataFrame:
    """Bring the rows of each block together; both sides may stem from one table."""
    renamed = right.select(*[F.col(c).alias(c) for c in right.columns])
    return left.groupBy("block").cogroup(renamed.groupBy("block")).applyInArrow(run, schema)


def merge_lists(lists: DataFrame, parts: int, most: int) -> DataFrame:
    return lists.withColumn("part", F.pmod("node", F.lit(parts))).groupBy("part").applyInArrow(_merged(most), LISTS)


def surroundings(lists: DataFrame, blocks: DataFrame, most: int) -> DataFrame:
    """Per node itself, its neighbours and up to ``most`` nodes that have it as one, chosen by hash."""
    back = lists.select(F.explode("others").alias("to"), F.col("node").alias("from"))
    chance = Window.partitionBy("to").orderBy(F.xxhash64("from", "to"))
    chosen = back.withColumn("rank", F.row_number().over(chance)).where(F.col("rank") <= most)
    heard = chosen.groupBy(F.col("to").alias("node")).agg(F.collect_list("from").alias("back"))
    none = F.array().cast("array<long>")
    return blocks.join(large(lists), "node", "left").join(large(heard), "node", "left").select(
        "node", "block", F.array_distinct(F.concat(F.array("node"), F.coalesce("others", none), F.coalesce("back", none))).alias("around"),
        F.when(F.size("scores") == most, F.element_at("scores", -1)).otherwise(F.lit(float("-inf"))).cast("float").alias("worst"))


def build_graph(vectors: DataFrame, size: int, neighbours: int = NEIGHBOURS, rounds: int = ROUNDS, seed: int = 5) -> DataFrame:
    """The neighbour graph over distinct ``vectors`` (node, vector): node, block, around, code, name.

    Its nodes are numbered from 0 along the first rough order; ``name`` is the node as given.
    """
    total = vectors.count()
    sample = _matrix(pa.array([r.vector for r in vectors.orderBy(F.xxhash64("node", F.lit(seed))).limit(SAMPLE).select("vector").collect()]), size)
    planes = max(1, int(np.ceil(np.log2(max(2, total / BLOCK)))) + 1)
    pairs = sample[np.random.default_rng(seed).integers(0, len(sample), (ORDERS, planes, 2))]
    coded = written(vectors.mapInArrow(_coded(size, pairs), "node long, code binary, places array<long>"))
    placed = with_sequence(coded.withColumn("place", F.col("places")[0]), ["place", "node"], "at", -1)
    coded = written(placed.select(F.col("at").alias("node"), F.floor(F.col("at") / BLOCK).alias("block"), F.col("node").alias("name"), "code", "places"))
    blocks = coded.select("node", "block")
    lists = coded.groupBy("block").applyInArrow(_first_lists(size, neighbours), LISTS)
    for i in range(1, ORDERS):
        placed = with_sequence(coded.select("node", "code", F.col("places")[i].alias("place")), ["place", "node"], "at", -1)
        near = placed.withColumn("block", F.floor(F.col("at") / BLOCK)).groupBy("block").applyInArrow(_first_lists(size, neighbours), LISTS)
        lists = lists.unionByName(near)
    parts = max(8, total // 20_000)
    lists = written(merge_lists(lists, parts, neighbours))
    codes = coded.select("node", "code")
    for _ in range(rounds):
        near = written(surroundings(lists, blocks, neighbours))
        asked = near.select("block", F.explode("around").alias("node")).distinct()
        sent = asked.join(large(codes.join(large(near.select("node", "worst")), "node")), "node")
        met = in_blocks(near.select("block", "around"), sent, _introduced(size, neighbours), LISTS)
        lists = written(merge_lists(lists.unionByName(met), parts, neighbours))
    return written(surroundings(lists, blocks, neighbours).join(large(coded.select("node", "code", "name")), "node").select(
        "node", "block", "around", "code", "name"))


PLACES = "array<struct<part: long, at: binary>>"
QUERY = "block long, node long, code binary, worst float"
STATE = f"{QUERY}, name long, pool array<long>, scores array<float>, done array<boolean>, next {PLACES}"


def _places(nodes: np.ndarray) -> list[dict]:
    """Sorted nodes by part of the graph, as places in it."""
    part = nodes // PART
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(nodes) else []
    return [{"part": int(part[a]), "at": (nodes[a:b] % PART).astype(np.uint16).tobytes()} for a, b in zip(cuts[:-1], cuts[1:])]


def _nodes(places: list[dict]) -> np.ndarray:
    return np.concatenate([np.frombuffer(p["at"], np.uint16) + p["part"] * PART for p in places])


def _rows_at(records: pa.Table) -> np.ndarray:
    """Which row of a part's table is at each place."""
    rows = np.zeros(PART, np.int64)
    rows[records.column("node").to_numpy() % PART] = np.arange(records.num_rows)
    return rows


def _table(columns: dict, schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "float": pa.float32(), "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()),
             "array<float>": pa.list_(pa.float32()), "array<boolean>": pa.list_(pa.bool_()),
             PLACES: pa.list_(pa.struct([("part", pa.int64()), ("at", pa.binary())]))}
    fields = [f.split(" ", 1) for f in schema.replace(PLACES, "PLACES").split(", ")]
    return pa.table({n: pa.array(columns[n], kinds[k.replace("PLACES", PLACES)]) if isinstance(columns[n], list) else columns[n] for n, k in fields})


def _around(asked: pa.Table, records: pa.Table) -> pa.Table:
    """The neighbours of the nodes that each query chose in this part."""
    own, rows = records.column("node").to_numpy(), _rows_at(records)
    others, row = _flat(records, "around")
    first = np.searchsorted(row, np.arange(len(own)))
    column = np.arange(len(row)) - first[row]
    around = np.repeat(own[:, None], column.max(initial=0) + 1, axis=1)
    around[row, column] = others
    seen = [_places(np.unique(around[rows[np.frombuffer(at, np.uint16)]])) for at in asked.column("at").to_pylist()]
    return _table({c: asked.column(c) for c in ("block", "node", "code", "worst")} | {"seen": seen}, f"{QUERY}, seen {PLACES}")


def _united(table: pa.Table) -> pa.Table:
    """One list for each query of what its chosen nodes in all parts led to."""
    node = table.column("node").to_numpy()
    order = np.argsort(node, kind="stable")
    first = np.flatnonzero(np.diff(node[order], prepend=-1))
    seen = table.column("seen").to_pylist()
    lists = [_places(np.unique(np.concatenate([_nodes(seen[i]) for i in own]))) for own in np.split(order, first[1:])]
    some = table.take(pa.array(order[first]))
    return _table({c: some.column(c) for c in ("block", "node", "code", "worst")} | {"seen": lists}, f"{QUERY}, seen {PLACES}")


def _scored(size: int, pool: int):
    """The best nodes of this part among those that each query wants to see, if good enough for its pool."""
    def run(asked: pa.Table, records: pa.Table) -> pa.Table:
        own, rows, x = records.column("node").to_numpy(), _rows_at(records), _long(records.column("code"), size)
        found, scores = [], []
        for q, worst, at in zip(_long(asked.column("code"), size), asked.column("worst").to_pylist(), asked.column("at").to_pylist()):
            row = rows[np.frombuffer(at, np.uint16)]
            score = x[row] @ q
            good = np.flatnonzero(score >= worst)
            good = good[np.lexsort((own[row[good]], -score[good]))[:pool]]
            found.append(own[row[good]])
            scores.append(score[good])
        return _table({"block": asked.column("block"), "node": asked.column("node"), "found": found, "scores": scores}, FOUND)
    return run


FOUND = "block long, node long, found array<long>, scores array<float>"


def _stepped(pool: int, step: int):
    """Take the nodes found into each query's pool, keep the best and choose whose neighbours to look at next."""
    def run(states: pa.Table, found: pa.Table) -> pa.Table:
        answers: dict[int, list] = {}
        ids, scores = found.column("found").combine_chunks(), found.column("scores").combine_chunks()
        for i, n in enumerate(found.column("node").to_pylist()):
            answers.setdefault(n, []).append((ids[i].values.to_numpy(), scores[i].values.to_numpy()))
        out = []
        for s in states.to_pylist():
            seen, near = (np.concatenate(c) for c in zip(*answers[s["node"]]))
            old, chosen = np.array(s["pool"], np.int64), _nodes(s["next"])
            fresh = ~np.isin(seen, old)
            node = np.r_[old, seen[fresh]]
            score = np.r_[np.array(s["scores"], np.float32), near[fresh]]
            done = np.r_[np.array(s["done"], bool), np.zeros(fresh.sum(), bool)] | np.isin(node, chosen)
            best = np.lexsort((node, -score))[:pool]
            node, score, done = node[best], score[best], done[best]
            out.append((float(score[-1]) if len(node) == pool else -np.inf, node, score, done, _places(np.sort(node[~done][:step]))))
        lists = [list(c) for c in zip(*out)] or [[]] * 5
        return _table({c: states.column(c) for c in ("block", "node", "code", "name")}
                      | dict(zip(("worst", "pool", "scores", "done", "next"), lists)), STATE)
    return run


def search_graph(graph: DataFrame, queries: DataFrame, size: int, pool: int = POOL, step: int = STEP) -> DataFrame:
    """For each of ``queries`` (name) the best nodes that a greedy walk from it finds: block, node, name, pool."""
    part = F.floor(F.col("node") / PART).alias("part")
    around, codes = graph.select(part, "node", "around"), graph.select(part, "node", "code")
    query = ["block", "node", "code", "worst"]

    def in_parts(asked: DataFrame, places: str, records: DataFrame, run, schema: str) -> DataFrame:
        sent = asked.select(*query, F.explode(places).alias("to")).select(*query, "to.part", "to.at")
        return sent.groupBy("part").cogroup(records.groupBy("part")).applyInArrow(run, schema)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            none = [[]] * b.num_rows
            first = [_places(np.array([n])) for n in b.column("node").to_pylist()]
            yield from _table({c: b.column(c) for c in ("block", "node", "code", "name")} | {
                "worst": [-np.inf] * b.num_rows, "pool": none, "scores": none, "done": none, "next": first}, STATE).to_batches()

    asked = graph.join(queries.select("name"), "name", "left_semi")
    states = written(asked.select(F.floor(F.col("block") / QUERY_BLOCKS).alias("block"), "node", "code", "name").mapInArrow(start, STATE))
    finished = None
    while not states.isEmpty():
        led = in_parts(states, "next", around, _around, f"{QUERY}, seen {PLACES}")
        seen = led.groupBy("block").applyInArrow(_united, f"{QUERY}, seen {PLACES}")
        found = in_parts(seen, "seen", codes, _scored(size, pool), FOUND)
        moved = written(in_blocks(states, found, _stepped(pool, step), STATE))
        ended = moved.where(F.size("next") == 0).select("block", "node", "name", "pool")
        finished = ended if finished is None else finished.unionByName(ended)
        states = moved.where(F.size("next") > 0)
    return finished


def _exact(size: int, k: int):
    """Rows nearest to each query among its candidates, by original vectors; ties go to the smaller id."""
    def run(states: pa.Table, records: pa.Table) -> pa.Table:
        at = {n: i for i, n in enumerate(records.column("node").to_pylist())}
        x, rows = _matrix(records.column("vector"), size), records.column("ids").to_pylist()
        node, ids, scores = [], [], []
        for s in states.to_pylist():
            own = [at[n] for n in s["pool"]]
            score = (x[own] * x[at[s["node"]]]).sum(1)
            best = sorted((-v, i) for v, o in zip(score.tolist(), own) for i in rows[o])[:k + 1]
            node.append(s["name"])
            ids.append([i for _, i in best])
            scores.append([-v for v, _ in best])
        return pa.table({"node": pa.array(node, pa.int64()), "ids": pa.array(ids, pa.list_(pa.int64())),
                         "scores": pa.array(scores, pa.list_(pa.float64()))})
    return run


def nearest_neighbours(df: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``df`` with the largest inner product with each query row, nearest first.

    ``queries`` holds keys of ``df``. Returns ``query_id``, ``rank`` from 1,
    the neighbour's key and ``score`` in double precision. A query never finds
    itself; of equal scores the smaller key comes first. Rows without a key,
    and vectors that are null, empty, zero or hold null or non-finite
    components, take no part; vectors of unequal length never meet. Repeated
    rows count once. The search is approximate: see the tests for its recall.
    """
    spark = df.sparkSession
    held = written(df.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        .mapInArrow(_doubles, "id long, vector binary").where("vector is not null")
        .select("id", "vector", F.octet_length("vector").alias("bytes"), F.xxhash64("vector").alias("node")))
    # No more than k + 1 rows of one vector can be among a query's nearest.
    by_id = Window.partitionBy("node").orderBy("id")
    rows = held.select("node", "id").distinct()
    ids = rows.withColumn("rank", F.row_number().over(by_id)).where(F.col("rank") <= k + 1).groupBy("node").agg(
        F.sort_array(F.collect_list("id")).alias("ids"))
    asked = written(rows.join(queries.select(F.col(key).cast("long").alias("id")).distinct(), "id", "left_semi"))
    found = spark.createDataFrame([], EXACT)
    for (bytes_,) in held.select("bytes").distinct().collect():
        size = bytes_ // 8
        distinct = written(held.where(F.col("bytes") == bytes_).groupBy("node").agg(F.first("vector").alias("vector")))
        graph = build_graph(distinct, size)
        pools = written(search_graph(graph, asked.select(F.col("node").alias("name")).distinct(), size).select(
            "block", "node", "name", F.array_distinct(F.concat(F.slice("pool", 1, 3 * k), F.array("node"))).alias("pool")))
        wanted = pools.select("block", F.explode("pool").alias("node")).distinct().join(large(graph.select("node", "name")), "node")
        originals = distinct.join(large(ids), "node").withColumnRenamed("node", "name")
        wanted = wanted.join(large(originals), "name").select("block", "node", "vector", "ids")
        found = found.unionByName(in_blocks(pools, wanted, _exact(size, k), EXACT))
    lists = asked.join(large(found), "node").select(F.col("id").alias("query_id"), F.slice(F.filter(
        F.arrays_zip("ids", "scores"), lambda n: n["ids"] != F.col("id")), 1, k).alias("near"))
    return lists.select("query_id", F.posexplode("near").alias("rank", "near")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("near.ids").alias(key), F.col("near.scores").alias("score"))
