"""Schemas for sale records and related tables."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)

# POS sentinel value for a sale without a promotion. Any other string, even '', is a promotion.
NO_PROMOTION = "None"

# Delimiter between product names in a stored basket.
PRODUCT_SEPARATOR = ", "

SALE_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("txn_ts", TimestampNTZType()),
        StructField("customer_name", StringType()),
        StructField("product", StringType()),
        StructField("total_items", LongType()),
        StructField("total_cost", MONEY),
        StructField("payment_method", StringType()),
        StructField("city", StringType()),
        StructField("store_type", StringType()),
        StructField("discount_applied", IntegerType()),
        StructField("customer_category", StringType()),
        StructField("season", StringType()),
        StructField("promotion", StringType()),
    ]
)
SALE_COLUMNS = tuple(SALE_SCHEMA.fieldNames())

# Maps each column to its header name in the POS CSV exports.
CSV_HEADERS = {
    "transaction_id": "Transaction_ID",
    "txn_ts": "Date",
    "customer_name": "Customer_Name",
    "product": "Product",
    "total_items": "Total_Items",
    "total_cost": "Total_Cost",
    "payment_method": "Payment_Method",
    "city": "City",
    "store_type": "Store_Type",
    "discount_applied": "Discount_Applied",
    "customer_category": "Customer_Category",
    "season": "Season",
    "promotion": "Promotion",
}

ARRIVAL_SCHEMA = StructType(
    [
        StructField("arrival_id", LongType()),
        StructField("arrived_at", TimestampNTZType()),
        *SALE_SCHEMA.fields,
    ]
)

STAGED_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        *(StructField(name, StringType()) for name in SALE_COLUMNS),
    ]
)

CATALOG_SCHEMA = StructType(
    [
        StructField("product_name", StringType()),
        StructField("product_category", StringType()),
    ]
)
