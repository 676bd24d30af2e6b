"""Read and write CSV exports that round-trip arbitrary text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting. An explicit line separator preserves line breaks inside values.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable (one task per file), so keep them small.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as UTF-8 CSV files with a header, overwriting any previous export."""
    (
        df.write.partitionBy(*partition_by)
        .options(**_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_ROWS_PER_FILE)
        .option("partitionOverwriteMode", "static")
        .csv(path, mode="overwrite")
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on any header or record that does not match `schema`.

    CSV does not distinguish empty strings from nulls; both are read as null.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
