"""Readers for the input tables.

Every table is one Parquet dataset named ``{name}.parquet`` inside a data
folder. Readers select columns by name so that Catalyst prunes the scan to the
columns a job needs.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from shelfmark.sources.writers import csv_reader, text_value

ORDER_LINES = "order_lines"
CUSTOMER_SIGNUPS = "customer_signups"
INVENTORY = "inventory"
WAREHOUSES = "warehouses"
CARRIERS = "carriers"
STATE_CODES = "state_codes"

# Columns of the flat order-line export, in export order.
ORDER_LINE_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "received_at",
)


# Types of the export's columns; a stream of arriving line files is read with this schema.
ORDER_LINES_SCHEMA = StructType(
    [
        StructField(
            name,
            LongType() if name == "row_id"
            else DecimalType(18, 4) if name == "sales"
            else TimestampType() if name == "received_at"
            else StringType(),
        )
        for name in ORDER_LINE_COLUMNS
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw flat export, one row per line, duplicates and defects included."""
    return read_table(spark, data_dir, ORDER_LINES).select(*ORDER_LINE_COLUMNS)


def read_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMER_SIGNUPS)


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVENTORY)


def read_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WAREHOUSES)


def read_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CARRIERS)


def read_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATE_CODES)


def _header_key(name: str) -> str:
    """'Sub-Category' and 'sub_category' both become 'sub_category'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_order_lines_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The flat export from CSV files with a header line, typed by header name.

    Fields holding commas or line breaks are quoted, with quotes inside doubled. Without ``multi_line`` large files
    are split over many tasks; that needs values without line breaks. An empty field is read in two ways:
    an unquoted empty field is null and a quoted one the empty string.
    Headers may be written as words ('Order ID', 'Sub-Category') or in snake
    case. Values that do not parse as their type become null.
    """
    text = csv_reader(spark, multi_line).option("mode", "PERMISSIVE").csv(path)
    by_key = {_header_key(c): c for c in text.columns}
    missing = [f.name for f in ORDER_LINES_SCHEMA.fields if f.name not in by_key]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns: {', '.join(missing)}")
    return text.select(
        *[text_value(F.col(f"`{by_key[f.name]}`")).try_cast(f.dataType).alias(f.name) for f in ORDER_LINES_SCHEMA.fields]
    )
