"""Column names, types and fixed vocabularies of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns every source CSV must carry, in this order and case.
SOURCE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# The eight cleaned columns that decide whether two valid lines are copies.
DUPLICATE_KEY = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]

MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(38, 4)
MONEY_ROUNDED = T.DecimalType(38, 2)

TYPED_COLUMNS = [
    "source_row_number",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "transaction_type",
    "line_amount",
]

VALID_COLUMNS = TYPED_COLUMNS + ["quantity_outlier", "price_outlier"]
INVALID_COLUMNS = TYPED_COLUMNS + ["rejection_reason"]

FACT_COLUMNS = [
    "sales_key",
    "invoice_key",
    "product_key",
    "customer_key",
    "date_key",
    "invoice_ts",
    "quantity",
    "unit_price",
    "line_amount",
    "transaction_type",
    "quantity_outlier",
    "price_outlier",
    "partition_year",
    "partition_month",
]

CHECK_COLUMNS = ["check_name", "severity", "observed_value", "threshold", "passed"]

RAW_FEED_SCHEMA = T.StructType(
    [T.StructField("source_row_number", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in SOURCE_COLUMNS]
)

CHECK_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("observed_value", T.DoubleType()),
        T.StructField("threshold", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("checked_at", T.TimestampType()),
    ]
)

RUN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("event_seq", T.IntegerType()),
        T.StructField("event_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("source_hash", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("clean_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
        T.StructField("duplicate_rows", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)

VERSION_ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("source_hash", T.StringType()),
        T.StructField("archived_path", T.StringType()),
        T.StructField("file_bytes", T.LongType()),
        T.StructField("seen_at", T.TimestampType()),
    ]
)

LINEAGE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("target_object", T.StringType()),
        T.StructField("source_object", T.StringType()),
        T.StructField("transformation", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("target_rows", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

TYPED_DDL = (
    "source_row_number bigint, invoice_no string, stock_code string, description string, "
    "quantity int, invoice_ts timestamp_ntz, unit_price decimal(18,4), customer_id bigint, "
    "country string, transaction_type string, line_amount decimal(18,4)"
)

# Stored tables written with partition folders; an empty build writes no
# folders, so these tables are always read with their declared schema.
STORED_SCHEMAS = {
    "deduplicated": TYPED_DDL + ", layer string",
    "fact_sales": (
        "sales_key string, invoice_key bigint, product_key bigint, customer_key bigint, date_key int, "
        "invoice_ts timestamp_ntz, quantity int, unit_price decimal(18,4), line_amount decimal(18,4), "
        "transaction_type string, quantity_outlier boolean, price_outlier boolean, "
        "partition_year bigint, partition_month bigint"
    ),
}
