"""Dense 1-based positions in a global order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

_PART_SHIFT = 33


def with_sequence(df: DataFrame, order_cols: list, name: str, start: Column | int = 0) -> DataFrame:
    """Add ``name`` = start + the row's 1-based position when ordered by ``order_cols``.

    Rows are range-partitioned and sorted within partitions, so partition k
    holds the k-th slice of the order. That frame is materialised before its
    partitions are counted: planned twice, the rows and the counts could be
    partitioned differently and the offsets would belong to other rows.
    ``order_cols`` should be unique so the result is deterministic.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return number_rows(ordered.checkpoint(eager=True), name, start)


def number_rows(df: DataFrame, name: str, start: Column | int = 0) -> DataFrame:
    """Add ``name`` = start + a dense 1-based number, in the frame's own partition order.

    No sort and no shuffle of the rows: each row's partition index and
    position come from monotonically_increasing_id, and per-partition counts
    (one row per partition) give the offsets. The numbering is stable only
    when the input's partitions are, so call it on a materialised
    (checkpointed or written) frame.
    """
    located = df.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*", F.shiftright("_mid", _PART_SHIFT).alias("_part"),
        (F.col("_mid").bitwiseAND(F.lit((1 << _PART_SHIFT) - 1)) + 1).alias("_local"))
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (located.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(name, (start_col + F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_mid", "_part", "_local", "_offset"))
