"""Declared schemas of the sales tables.

Every table is a bag: no column is a key, every column is nullable. Files
map onto the sales line columns by position, so the order below is part of
the agreement with the producers of the landing files.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 sales line columns, in file and table order, with their Spark types.
SALES_FIELDS: list[tuple[str, T.DataType]] = [
    ("invoice_and_item_number", T.StringType()),
    ("date", T.DateType()),
    ("store_number", T.StringType()),
    ("store_name", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("zip_code", T.StringType()),
    ("store_location", T.StringType()),
    ("county_number", T.StringType()),
    ("county", T.StringType()),
    ("category", T.StringType()),
    ("category_name", T.StringType()),
    ("vendor_number", T.StringType()),
    ("vendor_name", T.StringType()),
    ("item_number", T.StringType()),
    ("item_description", T.StringType()),
    ("pack", T.LongType()),
    ("bottle_volume_ml", T.LongType()),
    ("state_bottle_cost", T.DoubleType()),
    ("state_bottle_retail", T.DoubleType()),
    ("bottles_sold", T.LongType()),
    ("sale_dollars", T.DoubleType()),
    ("volume_sold_liters", T.DoubleType()),
    ("volume_sold_gallons", T.DoubleType()),
]

SALES_COLUMNS: list[str] = [name for name, _ in SALES_FIELDS]
KEY = "invoice_and_item_number"

SALES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALES_FIELDS])

# Staging adds where and when a line was loaded.
STAGING_SCHEMA = T.StructType(
    SALES_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

# The target adds audit times set by the merge.
AUDIT_COLUMNS = ["created_time", "updated_time"]
TARGET_SCHEMA = T.StructType(
    SALES_SCHEMA.fields + [T.StructField(c, T.TimestampType(), True) for c in AUDIT_COLUMNS]
)
TARGET_COLUMNS: list[str] = SALES_COLUMNS + AUDIT_COLUMNS

# Raw text of landing files: one row per physical line.
LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("line_number", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# One load outcome per file.
LOAD_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("last_load_time", T.TimestampType(), True),
        T.StructField("rows_parsed", T.LongType(), True),
        T.StructField("rows_loaded", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("first_error_message", T.StringType(), True),
    ]
)

# Rejected lines kept for inspection and replay.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("error_column", T.StringType(), True),
        T.StructField("error_value", T.StringType(), True),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("rows_inserted", T.LongType(), True),
    ]
)

# Load statuses, as the copy log spells them.
LOADED = "Loaded"
PARTIALLY_LOADED = "Partially loaded"
LOAD_FAILED = "Load failed"
