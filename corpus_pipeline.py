"""Prepare a document table for language-model training, stage by stage.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last one adds token ids. Run it with :func:`run`, or from
the command line::

    python corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import jaccard_join, piece_sampling, quality_model, source_mix, substring_dedup
from ledgerline.llm.queries import held_out
from ledgerline.llm.shared import read_table
from ledgerline.session import build_session, job_folder


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it new to the table."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects; without labels all stay."""
    model = quality_model.fit_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out(0)))
    return docs.where(model.score("text") >= 0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 over five-word shingles."""
    # The text tells rows without an id, or with a repeated one, apart.
    row = unused_name(docs, "row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = jaccard_join.similar_components(keyed.select(row, "text"), key=row, k=5, percent=80)
    chosen = groups.where(F.col(row) == F.col("component_id")).select(row).distinct()
    return keyed.join(chosen, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that occur elsewhere; documents of which nothing is left go."""
    # All other columns travel as one, so that their names cannot clash with those of the result.
    packed = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    cut = substring_dedup.remove_repeated_passages(packed, length=50, columns=["document", "text"], spacing=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    left = cut.where("n_removed = 0 or n_removed < n_words").select("document.*", text.alias("text"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(dict(docs.dtypes)["n_chars"]))
    return left.select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its share by weight; a document taken n times appears in n rows."""
    mixed = source_mix.mix_sources(docs, columns=docs.columns)
    taken = mixed.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentation of every document into vocabulary pieces."""
    return piece_sampling.sample_pieces(docs, columns=[c for c in docs.columns if c != "text"])


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("mixture", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each result before the next stage reads it."""
    folder = job_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
