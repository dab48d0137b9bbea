"""CSV import and export with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Keep text exactly: no trimming of spaces, NULL as an empty field, empty
# text quoted so the two read back differently.
_EXACT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


# On read, an unquoted empty field (how NULL is written) maps to this marker
# and then to NULL, while a quoted empty field stays empty text.
_NULL_MARKER = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV with a header under a fixed schema (no inference)."""
    return (spark.read.schema(schema).options(**_EXACT)
            .option("nullValue", _NULL_MARKER).option("emptyValue", "").csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header row; fails if the path exists."""
    df.write.mode("errorifexists").options(**_EXACT).csv(path)
