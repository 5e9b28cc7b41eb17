"""Declared schemas of the store, the landing area and derived tables.

Every read declares its schema; nothing is inferred.
"""

from pyspark.sql import types as T

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("function", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

COMPANIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("last_synced_at", T.TimestampNTZType()),
])

FACTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("statement_type", T.StringType()),
    T.StructField("fiscal_date_ending", T.DateType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.LongType()),
])

WATCHLIST = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

EXPECTED_METRICS = T.StructType([
    T.StructField("metric_name", T.StringType()),
    T.StructField("statement_type", T.StringType()),
    T.StructField("required", T.BooleanType()),
    T.StructField("value_kind", T.StringType()),
])

# Annual reports set aside by validation, one JSON text each. The last three
# columns are null in records of older validations, which kept less.
QUARANTINED = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("statement_type", T.StringType()),
    T.StructField("quarantined_at", T.TimestampNTZType()),
    T.StructField("report", T.StringType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("payload_id", T.LongType()),
    T.StructField("report_pos", T.IntegerType()),
])

# Records that left the quarantine after passing a later validation.
RELEASED = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("released_at", T.TimestampNTZType()),
])

# Successful syncs, one row per company and run; the latest one counts.
SYNCS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("synced_at", T.TimestampNTZType()),
])

TABLES = {
    "payloads": PAYLOADS,
    "companies": COMPANIES,
    "financial_statements": FACTS,
    "watchlist": WATCHLIST,
    "expected_metrics": EXPECTED_METRICS,
    "quarantined_records": QUARANTINED,
    "released_records": RELEASED,
    "company_syncs": SYNCS,
}

# Long export: one row per fact with company ticker and name.
LONG_EXPORT = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("fiscal_date_ending", T.DateType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.LongType()),
])

KPIS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("fiscal_date_ending", T.DateType()),
    T.StructField("gross_margin_pct", T.DoubleType()),
    T.StructField("operating_margin_pct", T.DoubleType()),
    T.StructField("net_margin_pct", T.DoubleType()),
    T.StructField("current_ratio", T.DoubleType()),
    T.StructField("revenue_yoy_growth_pct", T.DoubleType()),
])

# Body of a statement response. Report values stay text so that the loader
# decides what counts as a number.
STATEMENT_BODY = "struct<annualReports:array<map<string,string>>,Information:string,`Error Message`:string>"

# The same body with each report kept as its own JSON text: for the rare list
# that holds other things than objects, and for reports set aside as received.
STATEMENT_BODY_TEXT = "struct<annualReports:array<string>,Information:string,`Error Message`:string>"

# A flat object (an overview, or one report) as a map, so an absent key can be
# told from a null one.
FLAT_OBJECT = "map<string,string>"
