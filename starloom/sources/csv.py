"""CSV exports with a header line.

Two bindings of file fields to declared columns:

* :func:`read_csv_declared` binds by position, as the source load does: the
  header is skipped, the n-th field feeds the n-th declared column, extra
  trailing fields are dropped, and a field that does not parse becomes null.
  An undeclared column in the middle of a file shifts later values into the
  wrong columns without any error.
* :func:`read_csv_by_name` binds by header name: every declared column takes
  the field under the header of the same name (exact, case-sensitive),
  undeclared columns are ignored, unparsable text becomes null, and a declared
  column missing from the header is an error.

Both are plain Spark reads, split across tasks like any file scan.  Files of
one by-name read may have different headers: each header is bound for itself.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Text form of timestamps in the exports: ``2024-05-01 13:45:00`` with
# optional microseconds.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_csv_declared(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """Read CSV with a header, binding fields to ``schema`` by position."""
    return (
        spark.read.schema(_as_schema(schema))
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .csv(path)
    )


def _files_by_header(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """The files under ``path``, grouped by their header line."""
    first_lines = (
        spark.read.text(path)
        .select("value", "_metadata.file_path", "_metadata.file_block_start")
        .where("file_block_start = 0")
        .groupBy("file_path")
        .agg(F.first("value").alias("header"))
    )
    files: dict[str, list[str]] = {}
    for r in first_lines.orderBy("file_path").collect():
        files.setdefault(r.header.removeprefix("\ufeff"), []).append(unquote(r.file_path))
    return files


def read_csv_by_name(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """Read CSV with a header, binding each declared column by header name, file by file."""
    declared = _as_schema(schema)
    parts = []
    for header, files in _files_by_header(spark, path).items():
        names = next(csv.reader([header]))
        missing = [f.name for f in declared.fields if f.name not in names]
        if missing:
            raise ValueError(f"declared columns missing from the CSV header: {', '.join(missing)}")
        by_place = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
        raw = spark.read.schema(by_place).option("header", True).option("mode", "PERMISSIVE").csv(files)
        parts.append(raw.select(*[F.col(f"c{names.index(f.name)}").try_cast(f.dataType).alias(f.name) for f in declared.fields]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], declared)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, nulls as empty fields.

    Leading and trailing spaces are kept (Spark trims them by default).
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .csv(path)
    )
