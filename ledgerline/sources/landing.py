"""The landing area: raw API responses, one row per received response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas


def read_landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed responses as a stream of new Parquet files, declared schema, never inferred."""
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
