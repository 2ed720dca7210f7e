"""Round-trip-safe CSV I/O, with RFC 4180 quoting and no whitespace trimming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # With the default value, the reader drops a NUL character adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}

# Multiline CSV files are not splittable, so each must be small enough for a single task.
ROWS_PER_FILE = 2_000_000


def export_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` to the directory ``path`` as CSV files with headers.

    Nulls and empty strings are both written as empty fields. Fails if ``path`` already exists.
    """
    df.write.options(
        **CSV_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        maxRecordsPerFile=rows_per_file,
    ).csv(str(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with headers, parsing empty fields and values of the wrong type as null.

    The read fails if a header does not match the column names and order of ``schema``.
    """
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine="true", enforceSchema="false"
    )
    return reader.csv(str(path))
