"""Mixing sources to target weights with hash-threshold histograms.

Every document gets a fixed hash. A source takes each document whole as often
as its target allows, and once more where the hash lies below the source's
threshold. The threshold comes from sums of words per hash bucket; only the
bucket in which the budget ends is summed again by finer buckets, so nothing
is sorted and the choice agrees between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import small_side, written

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def word_count(text: str) -> F.Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """Per source its size and target: ``source, source_size, target``.

    The total of all sizes is shared by weight; weights repeat over the
    sources in code-point order, null last. No target exceeds ``most`` times
    its source's size; what that leaves over goes to the others by weight. In
    order of size per weight the capped sources come first, so running sums
    give the final share at once.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    per = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(weight, (F.row_number().over(order) - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("left", F.sum("source_size").over(everywhere)
                    - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everywhere)
                    - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("share", F.col("left") / F.col("open"))
        .withColumn("capped", F.col("cap") <= F.col("share") * F.col("weight"))
        .withColumn("share", F.max(F.when(~F.col("capped"), F.col("share"))).over(everywhere))
    )
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.col("share") * F.col("weight"))
    return per.select("source", "source_size", F.least(target, F.col("cap")).alias("target"))


def budget_end(parts: DataFrame, bucket: F.Column, buckets: int) -> DataFrame:
    """Per source the hash bucket in which its budget ends and what is left when that bucket begins.

    ``parts`` has source, size and budget. When the budget covers everything
    the bucket is ``buckets``.
    """
    sums = parts.groupBy("source", "budget", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    ends = F.when(F.col("upto") > F.col("budget"), F.struct("bucket", (F.col("upto") - F.col("size")).alias("before")))
    return (
        sums.withColumn("upto", upto).groupBy("source")
        .agg(F.min(ends).alias("end"), F.first("budget").alias("budget"), F.max("upto").alias("all"))
        .select("source", F.coalesce("end.bucket", F.lit(buckets)).alias("bucket"),
                (F.col("budget") - F.coalesce("end.before", "all")).alias("budget"))
    )


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), most: float = 3, buckets: int = BUCKETS,
                passes: int = 3, columns: list[str] | None = None) -> DataFrame:
    """How many times the mix takes each document.

    A source takes all its documents as often as its target allows in full;
    documents whose hash lies below a threshold are taken once more. A long
    document at the threshold can leave a gap, which the next pass fills with
    documents that fit into it.

    Returns one row per row of ``docs``: the key, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` and, in a struct ``document``, the
    ``columns`` asked for. Null texts have size 0; null is a source of its own;
    rows without a key are told apart by their texts, and rows that repeat key
    and text are taken or left together. Other columns are ignored.
    """
    measured = [word_count(text).alias("size"), F.xxhash64(F.col(key).cast("string"), F.col(text)).alias("hash")]
    rows = written(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), *measured))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    # One row per source holds all that decides its documents: targets, and budget and threshold of every pass.
    rules = written(source_targets(rows, list(weights), most).withColumn("whole", whole)
                 .withColumn("budget0", F.col("target") - F.col("whole") * F.col("source_size")))
    side = small_side(rules)

    def beside(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("source", "_source")
        return left.join(side(right), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    def extended(more: DataFrame) -> DataFrame:
        """The rules with further columns; a source that ``more`` leaves out gets nulls. Both are small, so nothing is broadcast."""
        columns = [c for c in dict.fromkeys([*rules.columns, *more.columns]) if c != "source"]
        return rules.unionByName(more, allowMissingColumns=True).groupBy("source").agg(
            *[F.first(c, ignorenulls=True).alias(c) for c in columns])

    def hashes(turn: int) -> list[F.Column]:
        return [F.pmod(F.xxhash64("hash", F.lit(2 * turn + i)), F.lit(buckets)) for i in (0, 1)]

    def taken(turns: int) -> F.Column:
        """Does one of the first passes take the document once more?"""
        found = F.lit(False)
        for turn in range(turns):
            coarse, fine = hashes(turn)
            end = F.col(f"coarse{turn}")
            below = (coarse < end) | ((coarse == end) & (fine < F.col(f"fine{turn}")))
            found = found | F.coalesce((F.col("size") <= F.col(f"budget{turn}")) & below, F.lit(False))
        return found

    for turn in range(passes):
        coarse, fine = hashes(turn)
        fits = (F.col("size") <= F.col(f"budget{turn}")) & ~taken(turn)
        first = budget_end(beside(rows, rules).where(fits).withColumn("budget", F.col(f"budget{turn}")), coarse, buckets)
        rules = written(extended(first.select("source", F.col("bucket").alias(f"coarse{turn}"), F.col("budget").alias("rest"))))
        inside = beside(rows, rules).where(fits & (coarse == F.col(f"coarse{turn}"))).withColumn("budget", F.col("rest"))
        second = budget_end(inside, fine, buckets)
        rules = written(extended(second.select("source", F.col("bucket").alias(f"fine{turn}"), "budget"))
                     .withColumn(f"budget{turn + 1}", F.coalesce("budget", "rest")).drop("budget", "rest"))
    out, document = rows, []
    if columns is not None:
        # The rules decide each document where it is read; texts are never shuffled.
        out, document = docs.select(F.struct(*columns).alias("document"), F.col(key).alias("key"), F.col(source).alias("source"), *measured), ["document"]
    return beside(out, rules).select(
        F.col("key").alias(key), "source", "size", "source_size", "target",
        (F.col("whole") + (taken(passes) & (F.col("size") > 0)).cast("int")).cast("int").alias("copies"), *document)
