"""Intermediate results that outlive the executors which computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root, job_folder

#: Bytes of text in one block of documents, the unit that one task holds in memory.
BLOCK_BYTES = 8 << 20


def keep(df: DataFrame) -> DataFrame:
    """Compute df once and read it from the shared checkpoint folder from then on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like :func:`keep`, as a Parquet table: computed by one job, where a checkpoint takes two. Row order is lost."""
    folder = job_folder(df.sparkSession, "written")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_size(docs: DataFrame, text: str) -> int:
    """Bytes of all texts, to size blocks and buckets."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def block_count(total_bytes: int, block_bytes: int = BLOCK_BYTES) -> int:
    return max(1, -(-total_bytes // block_bytes))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def small_side(df: DataFrame, most: int = 100_000):
    """How to join tables with one row per row of df: broadcast up to ``most`` rows, else left to the planner."""
    return F.broadcast if df.limit(most + 1).count() <= most else lambda side: side
