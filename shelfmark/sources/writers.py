"""Sinks: Parquet tables, CSV exports with headers, and one-row JSON records.

Every writer creates a new folder and fails if the path exists: jobs write
under a fresh folder of their own (see :func:`shelfmark.session.job_folder`)
or under one the caller names, and never delete what is already there.

CSV fields holding the delimiter or quotes are quoted with quotes doubled
(``escape='"'``), the convention spreadsheet tools read back; the default
backslash escape would split such fields. Reading a CSV back always uses an
explicit schema bound by header name, never inference.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Quotes doubled inside quoted fields; null as an empty field, the empty string as ""; timestamps keep
# microseconds; spaces at either end of a value are kept (the writer would trim them by default).
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Stands for a quoted empty field while reading; a private-use character absent from real text.
EMPTY_MARK = "\ue000"

ROWS_PER_CSV_FILE = 200_000


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new table at ``path``; an existing path is an error, so nothing is ever replaced."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_CSV_FILE) -> None:
    """Write a new CSV folder with a header line in every part file; an existing path is an error.

    A file that may hold line breaks inside values can't be split by its readers, so no file has more than ``rows_per_file`` rows.
    """
    df.write.mode("errorifexists").options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def csv_reader(spark: SparkSession, multi_line: bool = False):
    """A CSV reader for files written by :func:`write_csv` (headers, doubled quotes).

    Large files are split over many tasks. ``multi_line`` allows values that hold line breaks; each file is
    then read by one task.

    A quoted empty field (the empty string) is read as :data:`EMPTY_MARK` so it
    stays apart from an unquoted empty field (null); :func:`text_value` turns
    the mark back into the empty string.
    """
    options = dict(_CSV_OPTIONS, emptyValue=EMPTY_MARK, multiLine=str(multi_line).lower())
    return spark.read.options(**options)


def text_value(col: Column) -> Column:
    return F.when(col == F.lit(EMPTY_MARK), F.lit("")).otherwise(col)


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read a CSV folder with a header, typing columns by header name.

    A schema given to the CSV reader binds by position; reading every column
    as text under its header name and casting by name keeps the result right
    if columns move.
    """
    text = csv_reader(spark, multi_line).csv(path)
    return text.select(*[text_value(F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a small result (such as model metrics) as JSON lines in one file."""
    df.coalesce(1).write.mode("errorifexists").json(path)


def read_json_record(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The one row of a record written by :func:`write_json_record`; nulls where it is missing, unreadable or lacks a field."""
    try:
        stored = spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], schema)
    return stored.agg(*[F.max(c).alias(c) for c in schema.fieldNames()])


def write_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Write each table to ``root/<name>`` as new Parquet folders.

    The writes are independent Spark jobs submitted together, so small
    tables share the cluster with large ones instead of waiting in line.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        for done in [pool.submit(write_parquet, df, os.path.join(root, name)) for name, df in tables.items()]:
            done.result()
