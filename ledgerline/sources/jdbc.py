"""Reading an existing relational store over JDBC, in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of ``partition_column``.

    Each range is one query and one task, so a large table is not pulled
    through a single connection.
    """
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound,
        upperBound=upper_bound, numPartitions=num_partitions,
        properties=dict(properties or {}),
    )
