"""The analysis frame: one row per sold line with everything reports group by.

Columns: ``order_id``, ``buyer`` (person id), ``version`` (product version id),
``product_price`` and ``product_category_name`` of that version, ``Segment``,
``customer_state``, ``purchase_date``, ``order_purchase_timestamp``,
``order_year``, ``order_month``, ``order_status``, ``price``,
``freight_value``, ``payment_value`` (money as DECIMAL(10,2), so sums are exact).

It is built either from natural keys straight from the raw tables (no global
numbering needed) or from the written warehouse tables, where year and month
filters prune the fact's partition folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.cleaning import CleanTables, clean_tables
from marketlens.plans.rfm import paying_people
from marketlens.plans.star import located_people, person_dimension, product_versions, sales_lines, with_versions
from marketlens.sources.schemas import MONEY
from marketlens.sources.tables import table_path

ANALYSIS_COLUMNS = (
    "order_id",
    "buyer",
    "version",
    "product_price",
    "product_category_name",
    "Segment",
    "customer_state",
    "purchase_date",
    "order_purchase_timestamp",
    "order_year",
    "order_month",
    "order_status",
    "price",
    "freight_value",
    "payment_value",
)


def analysis_from_clean(
    clean: CleanTables,
    columns: Sequence[str] = ANALYSIS_COLUMNS,
    sliced: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """The named columns of the frame, doing only the work that they need.

    People are ranked only for their segment, and price history is looked up
    only for the version: every sold line has one, so leaving it out keeps all
    lines.  ``sliced`` may filter the lines by year, month and the wanted person
    columns, before their versions are looked up.
    """
    wanted = set(columns)
    if "Segment" in wanted:
        people = person_dimension(clean)
    else:
        people = located_people(clean) if "customer_state" in wanted else paying_people(clean)
    person_cols = [c for c in ("Segment", "customer_state") if c in wanted]
    # Year and month are numbers beside long ids: cheap to carry.
    day_parts = {"order_year": F.year("purchase_date"), "order_month": F.month("purchase_date")}
    rows = sliced(sales_lines(clean, people, person_cols).withColumns(day_parts).withColumn("buyer", F.col("customer_unique_id")))
    if wanted & {"version", "product_price"}:
        needed = {*wanted, "product_id", "purchase_date"}
        rows = with_versions(
            rows.select(*[c for c in rows.columns if c in needed]),
            product_versions(clean),
            ["dw_start_date", "product_category_name", "product_price"],
        )
    elif "product_category_name" in wanted:
        rows = rows.join(clean.products.select("product_id", "product_category_name"), "product_id", "left")
    version = F.struct("product_id", "dw_start_date", "product_price") if "version" in wanted else None
    return rows.select(*[version.alias(c) if c == "version" else F.col(c) for c in columns])


def analysis_frame(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return analysis_from_clean(clean_tables(spark, source_dir), columns or ANALYSIS_COLUMNS)


def analysis_from_warehouse(spark: SparkSession, warehouse_root: str, orders: DataFrame | None = None) -> DataFrame:
    """The same frame over written warehouse tables (doubles cast back to exact decimals).

    ``orders`` (clean orders) supplies purchase timestamps for hour-of-day
    reports; without it that column is null.
    """
    fact = spark.read.parquet(table_path(warehouse_root, "fact_sales"))
    customers = spark.read.parquet(table_path(warehouse_root, "dim_customer")).select("cust_key", "Segment", "customer_state")
    products = spark.read.parquet(table_path(warehouse_root, "dim_product")).select(
        "product_key", "product_price", "product_category_name"
    )
    dates = F.to_date(F.col("order_purchase_date_key").cast("string"), "yyyyMMdd")
    frame = fact.join(customers, "cust_key").join(products, "product_key")
    if orders is not None:
        frame = frame.join(orders.select("order_id", "order_purchase_timestamp"), "order_id", "left")
    else:
        frame = frame.withColumn("order_purchase_timestamp", F.lit(None).cast("timestamp_ntz"))
    return frame.select(
        "order_id",
        F.col("cust_key").alias("buyer"),
        F.col("product_key").alias("version"),
        F.col("product_price").cast(MONEY).alias("product_price"),
        "product_category_name",
        "Segment",
        "customer_state",
        dates.alias("purchase_date"),
        "order_purchase_timestamp",
        "order_year",
        "order_month",
        "order_status",
        F.col("price").cast(MONEY).alias("price"),
        F.col("freight_value").cast(MONEY).alias("freight_value"),
        F.col("payment_value").cast(MONEY).alias("payment_value"),
    )
