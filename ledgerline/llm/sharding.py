"""Reproducible shuffle of a table into shards by permuting its row numbers.

Rows are numbered 0 to n - 1. A keyed Feistel network permutes the numbers:
it maps a square range of at least n values onto itself, and a value that
lands at n or above is sent through again until it falls below (cycle
walking). Shard and slot follow from the permuted number by division, so
either can be computed for any row number without touching the data. All of
it runs on built-in functions.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import keep

ROUNDS = 4
#: Rows in one numbering bucket, the most that one task sorts at a time.
BUCKET_ROWS = 50_000


def number_rows(df: DataFrame, by: list[str], bucket_rows: int = BUCKET_ROWS) -> tuple[DataFrame, int]:
    """Add ``row_number`` from 0 without gaps; returns the table and its number of rows.

    The number depends on the values of the ``by`` columns alone, not on how
    the table is partitioned. Rows are spread over buckets by hash and
    numbered by bucket; rows equal in every ``by`` column are interchangeable.
    """
    n = df.count()
    buckets = max(1, -(-n // bucket_rows))
    hashed = df.withColumn("_bucket", F.pmod(F.xxhash64(*by), F.lit(buckets)).cast("int"))
    sizes = hashed.groupBy("_bucket").agg(F.count("*").alias("_size"))
    starts = keep(sizes)
    # One row per bucket, added up in two steps so that no task sees all buckets' rows in detail.
    width = max(1, int(buckets ** 0.5))
    group = F.floor(F.col("_bucket") / width)
    groups = starts.groupBy(group.alias("_group")).agg(F.sum("_size").alias("_group_size"))
    groups = groups.withColumn("_before", F.sum("_group_size").over(Window.orderBy("_group")) - F.col("_group_size"))
    within = Window.partitionBy("_group").orderBy("_bucket")
    offsets = (
        starts.withColumn("_group", group).join(groups, "_group")
        .select("_bucket", (F.col("_before") + F.sum("_size").over(within) - F.col("_size")).alias("_offset"))
    )
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*by)) - 1
    numbered = hashed.withColumn("_rank", rank).join(offsets, "_bucket")
    return numbered.withColumn("row_number", F.col("_offset") + F.col("_rank")).drop("_bucket", "_rank", "_offset"), n


def permuted(number: F.Column, n: int, seed: int, rounds: int = ROUNDS) -> F.Column:
    """Where a row number from 0 to n - 1 goes in the shuffle; a bijection of that range."""
    side = isqrt(max(1, n) - 1) + 1

    def once(x: F.Column) -> F.Column:
        pair = F.struct(((x - x % side) / side).cast("long").alias("l"), (x % side).cast("long").alias("r"))
        turn = lambda p, i: F.struct(
            p["r"].alias("l"),
            F.pmod(p["l"] + F.pmod(F.xxhash64(p["r"], i, F.lit(seed)), F.lit(side)), F.lit(side)).cast("long").alias("r"))
        return F.aggregate(F.array(*[F.lit(i) for i in range(rounds)]), pair, turn,
                           lambda p: p["l"] * side + p["r"])

    # A step leaves the range with a chance of 2 / side at most, and never visits a value twice:
    # 64 steps always suffice for n up to 1,000, and for larger n but for a chance below 1e-70.
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), once(number.cast("long")),
                       lambda x, _: F.when(x < n, x).otherwise(once(x)))


def assign_shards(df: DataFrame, by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Shuffle rows into ``shards`` shards whose row counts differ by one at most.

    Adds ``row_number``, ``position`` (its place in the shuffle), ``shard`` and
    ``slot`` (gapless from 0 within the shard). Nulls in the ``by`` columns are
    values like any other; an empty table stays empty.
    """
    numbered, n = number_rows(df, by)
    return (
        numbered.withColumn("position", permuted(F.col("row_number"), max(1, n), seed))
        .withColumn("shard", F.pmod("position", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("position") / shards).cast("long"))
    )
