"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import keep


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``node, component``.

    ``links`` has columns ``a`` and ``b``; direction and repeats do not matter,
    nodes without a link to another node do not appear. Every round hangs each
    node's larger neighbours, then its smaller ones, on the smallest node near
    it, until only stars are left. That takes a number of rounds logarithmic in
    the component size, and no node's neighbours are ever gathered in one place:
    minima combine before the shuffle and the join splits a node with many links.
    """
    edges = keep(links.where(F.col("a") != F.col("b"))
                 .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.join(lowest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("m"))
        down = hung.join(lowest, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = keep(down.select("e.u", "e.v").where("u != v").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
