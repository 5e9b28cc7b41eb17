"""CSV delivery: a folder of part files with a header row.

Text fields are quoted when needed and quotes are escaped by doubling, so
names with commas, quotes and non-ASCII letters round-trip. Only an empty
field reads back as null; text such as ``NA`` stays text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Read-side stand-in for a quoted empty field, so an empty text ("") is not
# confused with a null (an unquoted empty field).
_QUOTED_EMPTY = "\u0000"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one CSV folder with a header, replacing a previous delivery."""
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, missing_ok: bool = True) -> DataFrame:
    """Read a CSV folder with a declared schema; an absent folder gives an empty typed frame."""
    try:
        raw = (spark.read.schema(schema).options(**_OPTIONS).option("emptyValue", _QUOTED_EMPTY)
               .option("mode", "FAILFAST").option("multiLine", "true").csv(path))
    except AnalysisException as err:
        if missing_ok and "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return raw.select(*[
        F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields])
