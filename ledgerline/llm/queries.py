"""The operators applied, with production parameters, to whole tables of a folder.

Every function takes a session and a folder of Parquet tables and returns a
DataFrame; the operators themselves take any DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    context_mixing,
    embedding_links,
    jaccard_join,
    neighbour_graph,
    page_text,
    piece_sampling,
    quality_model,
    sharding,
    source_mix,
    substring_dedup,
    weighted_fingerprint,
)
from ledgerline.llm.shared import read_table


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many words repeated passages of 35 words cover, and a hash of what stays."""
    docs = read_table(spark, folder, "documents")
    out = substring_dedup.remove_repeated_passages(docs, length=35)
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix weighted 1 : 2 : 3 over the sources takes from each document."""
    mixed = source_mix.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle documents into 16 shards whose numbers of rows differ by one at most."""
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(rows, ["doc_id", "size", "text_crc32"], shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number")


def held_out(remainder: int) -> F.Column:
    """A fixed fifth of the documents, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == remainder, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels of documents outside the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality_model.fit_quality(docs, labels.where(~held_out(0)))
    return docs.select("doc_id", held_out(0).alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of 4-word shingles reach a Jaccard similarity of 0.85."""
    return jaccard_join.similar_components(read_table(spark, folder, "documents"), k=4, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(read_table(spark, folder, "pages"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of one label at a cosine of 0.93, with their components."""
    return embedding_links.link_vectors(read_table(spark, folder, "embeddings"), threshold=0.93)


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """One sampled segmentation of every document into vocabulary pieces."""
    out = piece_sampling.sample_pieces(read_table(spark, folder, "documents"))
    return out.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "lossless")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted fingerprints of every document and of a copy whose last quarter was replaced."""
    out = weighted_fingerprint.edited_copies(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
                      "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned outside the held-out fifth."""
    out = context_mixing.score_texts(read_table(spark, folder, "documents"), ~held_out(1))
    return out.withColumnRenamed("training", "held_out").withColumn("held_out", ~F.col("held_out"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbour_graph.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)
