"""Annual reports inside statement responses, and the facts they carry.

All per-report work happens inside the row with higher-order array
functions: numbering reports, dropping undated ones, ranking the latest n,
parsing values and letting the earlier report win a repeated key. A response
never needs a shuffle to be reduced to its facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import constants as C
from ledgerline.functions import parsing as P

# A number of latest reports that no response reaches.
EVERY_REPORT = 1_000_000


def numbered_reports(annual: Column) -> Column:
    """array<struct<report_pos, report>>: 0-based list position and the report map, last value per key."""
    return F.transform(annual, lambda r, i: F.struct(
        i.alias("report_pos"), P.dedupe_report_keys(r).alias("report")))


def with_numbered(decoded: DataFrame) -> DataFrame:
    """Add ``numbered``: the numbered reports of each loadable response, worked out once per row."""
    return decoded.withColumn("numbered", F.when(F.col("loadable"), numbered_reports(F.col("annual"))))


def dated_reports(numbered: Column) -> Column:
    """Numbered reports whose period end is a valid yyyy-MM-dd date, with that date."""
    with_date = F.transform(numbered, lambda x: F.struct(
        x["report_pos"].alias("report_pos"),
        P.parse_fiscal_date(x["report"][C.DATE_KEY]).alias("fiscal_date_ending"),
        x["report"].alias("report")))
    return F.filter(with_date, lambda x: x["fiscal_date_ending"].isNotNull())


def latest_dates(numbered: Column, n: int = C.REPORTS_KEPT) -> Column:
    """Where the n latest dated reports stand, ties by list position; each keeps its slot whatever its values.

    array<struct<report_pos, fiscal_date_ending, rank>>, rank from 1.
    """
    keys = F.transform(numbered, lambda x: F.struct(
        x["report_pos"].alias("pos"), P.parse_fiscal_date(x["report"][C.DATE_KEY]).alias("d")))
    order = F.sort_array(F.transform(F.filter(keys, lambda k: k["d"].isNotNull()), lambda k: F.struct(
        (-F.unix_date(k["d"])).alias("k"), k["pos"].alias("pos"), k["d"].alias("d"))))
    return F.transform(F.slice(order, 1, n), lambda x, i: F.struct(
        x["pos"].alias("report_pos"), x["d"].alias("fiscal_date_ending"), (i + 1).alias("rank")))


def latest_of_numbered(numbered: Column, n: int = C.REPORTS_KEPT) -> Column:
    """:func:`latest_dates` with the reports; ``numbered`` should be a plain column, as it is read per report."""
    return F.transform(latest_dates(numbered, n), lambda x: F.struct(
        x["report_pos"].alias("report_pos"), x["fiscal_date_ending"].alias("fiscal_date_ending"),
        x["rank"].alias("rank"), F.element_at(numbered, x["report_pos"] + 1)["report"].alias("report")))


def metric_values(report: Column) -> Column:
    """map<metric_name, bigint> of a report's whole-number values (date key excluded)."""
    parsed = F.transform_values(report, lambda k, v: P.parse_whole_number(v))
    return F.map_filter(parsed, lambda k, v: v.isNotNull() & (k != F.lit(C.DATE_KEY)))


def with_kept_reports(df: DataFrame, annual: str, out: str, n: int = C.REPORTS_KEPT,
                      with_own: bool = False, when: Column | None = None) -> DataFrame:
    """Add ``out``: the latest n reports of ``annual`` with parsed values.

    A key repeated across kept reports of one date stays only in the report
    with the lower list position.
    array<struct<report_pos, fiscal_date_ending, rank, values map<string,bigint>>>;
    with ``with_own`` each element also carries ``own``, the report's values
    before that rule, for judging the report by itself. ``when`` limits the
    work to the rows that need it.

    Intermediate arrays are separate columns, so each higher-order
    expression runs once per row instead of once per reference.
    """
    gate = when if when is not None else F.lit(True)
    staged = df.withColumn("_numbered", F.when(gate, numbered_reports(F.col(annual))))
    staged = staged.withColumn("_latest", latest_of_numbered(F.col("_numbered"), n))
    staged = staged.withColumn("_top", F.transform(F.col("_latest"), lambda x: F.struct(
        x["report_pos"].alias("report_pos"), x["fiscal_date_ending"].alias("fiscal_date_ending"),
        x["rank"].alias("rank"), metric_values(x["report"]).alias("values"))))
    top = F.col("_top")
    dates = F.transform(top, lambda x: x["fiscal_date_ending"])

    def element(x, values):
        fields = [x["report_pos"].alias("report_pos"), x["fiscal_date_ending"].alias("fiscal_date_ending"),
                  x["rank"].alias("rank"), values.alias("values")]
        if with_own:
            fields.append(x["values"].alias("own"))
        return F.struct(*fields)

    def without_earlier(x, j):
        earlier = F.slice(top, 1, j)
        kept = F.map_filter(x["values"], lambda k, v: ~F.exists(earlier, lambda y: (
            y["fiscal_date_ending"] == x["fiscal_date_ending"]) & F.map_contains_key(y["values"], k)))
        return element(x, kept)

    plain = F.transform(top, lambda x: element(x, x["values"])) if with_own else top
    kept = F.when(F.size(F.array_distinct(dates)) == F.size(dates), plain).otherwise(F.transform(top, without_earlier))
    return staged.withColumn(out, kept).drop("_numbered", "_latest", "_top")


def explode_kept(df: DataFrame, kept: str, carry: list[str]) -> DataFrame:
    """One row per fact of the kept reports: carry columns plus
    report_pos, fiscal_date_ending, metric_name, metric_value."""
    per_report = df.select(*carry, F.explode(kept).alias("r"))
    return per_report.select(*carry, F.col("r.report_pos").alias("report_pos"),
                             F.col("r.fiscal_date_ending").alias("fiscal_date_ending"),
                             F.explode("r.values").alias("metric_name", "metric_value"))


def reject_list(body: Column, is_json: Column, loadable: Column, annual: Column) -> Column:
    """Per response, what the loader cannot use: array<struct<report_pos, reason, date_text>>.

    A non-null body that is not a JSON object is one 'not_json' entry; each
    report of a loadable body without a usable period end is 'missing_date',
    'null_date' or 'invalid_date'. Null bodies are not rejects.
    """
    entry = "struct<report_pos:int,reason:string,date_text:string>"
    not_json = F.array(F.struct(F.lit(None).cast("int").alias("report_pos"), F.lit("not_json").alias("reason"),
                                F.lit(None).cast("string").alias("date_text")))

    def judged(x):
        has_key = F.coalesce(F.map_contains_key(x["report"], C.DATE_KEY), F.lit(False))
        text = x["report"][C.DATE_KEY]
        reason = (F.when(~has_key, F.lit("missing_date")).when(text.isNull(), F.lit("null_date"))
                  .when(P.parse_fiscal_date(text).isNull(), F.lit("invalid_date")))
        return F.struct(x["report_pos"].cast("int").alias("report_pos"), reason.alias("reason"),
                        P.unmarked(text).alias("date_text"))

    bad_reports = F.filter(F.transform(numbered_reports(annual), judged), lambda r: r["reason"].isNotNull())
    return (F.when(body.isNotNull() & ~is_json, not_json)
            .when(loadable, bad_reports)
            .otherwise(F.array().cast(f"array<{entry}>")))
