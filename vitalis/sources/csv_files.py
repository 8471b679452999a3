"""Tables as CSV files that spreadsheets open and that load back without loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# A field may hold line breaks, so a file can only be read as a whole: no file gets more rows than one task takes.
ROWS_PER_FILE = 500_000

# Quotes inside a field are doubled, as spreadsheets expect, and a backslash is a character like any other.
FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> str:
    """Write ``df`` to the new folder ``path``, each file with a header line; ``order_by`` sorts the whole table.

    Null and empty text both become an empty field.
    """
    rows = df.orderBy(*order_by) if order_by else df
    rows.write.options(**FORMAT, quoteAll=True, emptyValue="", nullValue="", maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table written to ``path``, with its declared types; empty text is null.

    Fails on a header with other columns and on values that are not of their type,
    rather than return rows with holes.
    """
    table = spark.read.schema(schema).options(**FORMAT, multiLine=True, enforceSchema=False, mode="FAILFAST").csv(path)
    return table.select(
        *[F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in schema]
    )
