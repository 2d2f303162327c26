"""Lossless CSV I/O that preserves arbitrary strings, exact decimals, and null versus empty string.

Files are UTF-8 with a header and LF line endings. Quotes inside values are escaped by doubling.
Null is written as an empty field and the empty string as `""`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from forecourt.schema import Table

CORRUPT_RECORD_COLUMN = "unreadable_line"

# Multiline CSV files are not splittable, so each must be small enough for a single task.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, table: Table, path: str) -> None:
    """Write the table's columns as CSV to a directory that must not already exist."""
    writer = df.select(*table.columns).write
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a CSV directory with the table's schema. A header mismatch raises an error.

    `unreadable_line` holds the raw text of a malformed record, and is otherwise null.
    Spark prunes unused columns when parsing, so persist the result before relying on that column.
    """
    reader = spark.read.schema(f"{table.ddl}, {CORRUPT_RECORD_COLUMN} string").options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        # By default `""` is also read as null. Use a sentinel that appears in no file, so only
        # missing values become null.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(path)
