"""The fact store: a company dimension and a long fact table as Parquet.

A store is a folder holding ``companies.parquet`` and
``financial_statements.parquet`` (plus, as inputs, ``payloads``,
``watchlist`` and ``expected_metrics``). Each table is read with its declared
schema. Facts are written partitioned by statement type, so statement
filters prune whole folders; companies are small beside them and written
unpartitioned.

Rows are only ever added. A later sync of a company is a row of
``company_syncs``, and a quarantined report that passed a later validation is
a row of ``released_records``; :class:`Store` shows the outcome. So a job that
stops between two writes can simply run again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read one table of a store with its declared schema.

    With ``missing_ok`` an absent table reads as an empty frame of the same
    schema instead of failing.
    """
    schema = schemas.TABLES[name]
    if missing_ok and not table_exists(spark, root, name):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path(root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    try:
        spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True


class Store:
    """Typed access to the tables of one store folder.

    With ``base``, another store's companies and facts are read in place as
    well; whatever is appended goes to this folder only.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def table(self, name: str, missing_ok: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, missing_ok)

    def companies(self) -> DataFrame:
        """The company dimension, each company with its latest sync."""
        companies = self._with_base("companies")
        if not self._holds("company_syncs"):
            return companies
        latest = self._with_base("company_syncs", missing_ok=True).groupBy("ticker").agg(
            F.max("synced_at").alias("_synced"))
        return companies.join(latest, "ticker", "left").select("id", "ticker", "name", F.greatest(
            "last_synced_at", "_synced").alias("last_synced_at"))

    def facts(self) -> DataFrame:
        return self._with_base("financial_statements")

    def quarantined(self) -> DataFrame:
        """Reports in quarantine, without those released since."""
        released = self._with_base("released_records", missing_ok=True)
        return self._with_base("quarantined_records", missing_ok=True).join(released, "record_id", "left_anti")

    def last_record_id(self) -> Column:
        """The largest record id ever used in the quarantine, 0 if none."""
        records = self._with_base("quarantined_records", missing_ok=True)
        return F.coalesce(records.select(F.max("record_id")).scalar(), F.lit(0))

    def _with_base(self, name: str, missing_ok: bool = False) -> DataFrame:
        own = self.table(name, missing_ok)
        return read_table(self.spark, self.base, name, missing_ok).unionByName(own) if self.base else own

    def _holds(self, name: str) -> bool:
        return any(root and table_exists(self.spark, root, name) for root in (self.root, self.base))

    def payloads(self, partitions: int | None = None) -> DataFrame:
        """Landed responses; ``partitions`` spreads a landing area of few row groups over more tasks."""
        landed = self.table("payloads")
        return landed.repartition(partitions) if partitions else landed

    def watchlist(self) -> DataFrame:
        return self.table("watchlist")

    def expected_metrics(self) -> DataFrame:
        return self.table("expected_metrics")


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = schemas.TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ensure_tables(spark: SparkSession, root: str,
                  companies: DataFrame | None = None,
                  facts: DataFrame | None = None) -> Store:
    """Create the company and fact tables if absent; leave existing ones untouched.

    ``mode("ignore")`` writes only when the folder does not exist, so a
    second call changes nothing. ``companies`` and ``facts`` give the rows a
    new table starts with (for example an existing store being migrated);
    they are ignored for a table that already exists. Companies are written
    before facts, as facts refer to them.
    """
    if companies is None:
        companies = spark.createDataFrame([], schemas.COMPANIES)
    if facts is None:
        facts = spark.createDataFrame([], schemas.FACTS)
    _conform(companies, "companies").write.mode("ignore").parquet(table_path(root, "companies"))
    (_sorted_facts(_conform(facts, "financial_statements")).write.mode("ignore")
        .partitionBy("statement_type").parquet(table_path(root, "financial_statements")))
    return Store(spark, root)


def _sorted_facts(facts: DataFrame) -> DataFrame:
    """Sort each written file by company and date so Parquet statistics can skip row groups.

    The statement type comes first because the partitioned write needs that
    order and would otherwise sort again by it alone.
    """
    return facts.sortWithinPartitions("statement_type", "company_id", "fiscal_date_ending")


def append_companies(store: Store, rows: DataFrame) -> None:
    _conform(rows, "companies").write.mode("append").parquet(table_path(store.root, "companies"))


def append_rows(store: Store, name: str, rows: DataFrame) -> None:
    """Append to one of the store's logs: quarantined_records, released_records or company_syncs."""
    _conform(rows, name).write.mode("append").parquet(table_path(store.root, name))


def append_facts(store: Store, rows: DataFrame) -> None:
    """Append facts in the table's own layout: files beside statement-type folders would not be read."""
    path = table_path(store.root, "financial_statements")
    writer = _sorted_facts(_conform(rows, "financial_statements")).write.mode("append")
    try:
        partitioned = store.spark.read.parquet(path).columns[-1] == "statement_type"
    except AnalysisException:  # no file yet
        partitioned = True
    (writer.partitionBy("statement_type") if partitioned else writer).parquet(path)


def write_companies_snapshot(companies: DataFrame, path: str) -> None:
    """Write a full companies table to a new folder instead of editing in place."""
    _conform(companies, "companies").write.mode("overwrite").parquet(path)


def table_row_counts(store: Store) -> DataFrame:
    """One row per store table with its row count, read back from storage."""
    counts = [
        store.companies().select(F.lit("companies").alias("table_name"), F.count(F.lit(1)).alias("row_count")),
        store.facts().select(F.lit("financial_statements").alias("table_name"), F.count(F.lit(1)).alias("row_count")),
    ]
    return counts[0].unionByName(counts[1])
