"""The CSV dialect for manifests, reports and inventories: RFC 4180 with whitespace preserved."""

import uuid

from pyspark.sql import DataFrameReader, SparkSession

_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

# Nulls are written as empty fields, and empty strings as "".
WRITE_OPTIONS = {**_DIALECT, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# With the default nullValue, Spark also reads "" as null. A random sentinel that no file will
# contain ensures that only unquoted empty fields become null.
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "nullValue": uuid.uuid4().hex,
    "mode": "FAILFAST",
}


def csv_reader(spark: SparkSession, schema) -> DataFrameReader:
    """Return a reader for this dialect that allows multiline fields and fails on malformed rows."""
    return spark.read.format("csv").schema(schema).options(**_READ_OPTIONS)
