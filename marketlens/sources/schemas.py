"""Declared schemas of the five source tables and of the warehouse tables.

Source tables are read with these schemas, never inferred, so a CSV extract and
a Parquet landing type every column the same way.  Every source column is
nullable: the operational system enforces nothing we can rely on.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

RAW_TABLES = ("raw_customers", "raw_products", "raw_orders", "raw_order_items", "raw_order_payments")

# Short names used for the clean zone and in audits, in source order.
ZONE_NAMES = {
    "raw_customers": "customers",
    "raw_products": "products",
    "raw_orders": "orders",
    "raw_order_items": "order_items",
    "raw_order_payments": "order_payments",
}

MONEY = T.DecimalType(10, 2)


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "DECIMAL(10,2)": MONEY,
}


def _schema(spec: str) -> T.StructType:
    """Build a nullable schema from ``name TYPE, ...`` (only the types listed above)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": _schema(
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix INT, "
        "customer_city STRING, customer_state STRING"
    ),
    # 'lenght' is the source system's spelling and is kept.
    "raw_products": _schema(
        "product_id STRING, product_category_name STRING, product_name_lenght INT, "
        "product_description_lenght INT, product_photos_qty INT, product_weight_g INT, "
        "product_length_cm INT, product_height_cm INT, product_width_cm INT"
    ),
    "raw_orders": _schema(
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ, "
        "order_delivered_carrier_date TIMESTAMP_NTZ, order_delivered_customer_date TIMESTAMP_NTZ, "
        "order_estimated_delivery_date TIMESTAMP_NTZ"
    ),
    "raw_order_items": _schema(
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
        "shipping_limit_date TIMESTAMP_NTZ, price DECIMAL(10,2), freight_value DECIMAL(10,2)"
    ),
    "raw_order_payments": _schema(
        "order_id STRING, payment_sequential INT, payment_type STRING, "
        "payment_installments INT, payment_value DECIMAL(10,2)"
    ),
}

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_product": _schema(
        "product_key BIGINT, product_id STRING, product_category_name STRING, product_weight_g INT, "
        "product_length_cm INT, product_height_cm INT, product_width_cm INT, product_price DOUBLE, "
        "dw_start_date DATE, dw_end_date DATE"
    ),
    "dim_customer": _schema(
        "cust_key INT, customer_unique_id STRING, customer_city STRING, customer_state STRING, "
        "recency INT, frequency BIGINT, monetary DOUBLE, recency_score INT, frequency_score INT, "
        "monetary_score INT, RFM_SCORE STRING, Segment STRING"
    ),
    "dim_date": _schema("date_key INT, full_date DATE, year INT, quarter INT, month INT, day INT"),
    "fact_sales": _schema(
        "sales_key BIGINT, order_id STRING, cust_key INT, product_key BIGINT, "
        "order_purchase_date_key INT, order_status STRING, price DOUBLE, freight_value DOUBLE, "
        "payment_value DOUBLE, payment_type STRING, order_year INT, order_month INT"
    ),
}

FACT_PARTITION_COLUMNS = ("order_year", "order_month")
