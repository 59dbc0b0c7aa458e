"""The eight warehouse reports: customers, orders, states, quarters, categories, hours, statuses.

Top-k reports break ties by their group key so the five rows are fixed; Spark
plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by a merge
(``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import quarter_label
from marketlens.plans.analysis import analysis_frame
from marketlens.plans.cleaning import clean_tables
from marketlens.plans.star import located_people


def total_customers(people: DataFrame) -> DataFrame:
    return people.agg(F.count_distinct("customer_unique_id").alias("total_customers"))


def top_states(people: DataFrame, k: int = 5) -> DataFrame:
    return (
        people.groupBy("customer_state")
        .agg(F.count_distinct("customer_unique_id").alias("total_customers"))
        .orderBy(F.desc("total_customers"), F.col("customer_state").asc_nulls_last())
        .limit(k)
    )


def total_orders(frame: DataFrame) -> DataFrame:
    return frame.agg(F.count_distinct("order_id").alias("total_orders"))


def avg_orders_per_customer(frame: DataFrame) -> DataFrame:
    """Distinct orders over distinct buyers, rounded half up to 2 places; null on an empty fact."""
    return frame.agg(
        F.round(F.try_divide(F.count_distinct("order_id").cast("double"), F.count_distinct("buyer").cast("double")), 2).alias(
            "avg_orders_per_customer"
        )
    )


def quarterly_orders(frame: DataFrame) -> DataFrame:
    """Distinct orders per purchase quarter.

    Every purchase date lies inside the calendar (it spans the whole years of
    all purchases), so the quarter is read from the date itself rather than
    through a join to the calendar table.
    """
    return (
        frame.groupBy(F.year("purchase_date").alias("year"), F.quarter("purchase_date").alias("quarter"))
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .select(quarter_label("year", "quarter").alias("quarter_year"), "total_orders")
        .orderBy("quarter_year")
    )


def top_categories(frame: DataFrame, k: int = 5) -> DataFrame:
    return (
        frame.filter(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("total_products_sold"))
        .orderBy(F.desc("total_products_sold"), F.asc("product_category_name"))
        .limit(k)
    )


def busiest_hours(frame: DataFrame, k: int = 5) -> DataFrame:
    return (
        frame.groupBy(F.hour("order_purchase_timestamp").cast("int").alias("purchase_hour"))
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .orderBy(F.desc("total_orders"), F.asc("purchase_hour"))
        .limit(k)
    )


def status_breakdown(frame: DataFrame) -> DataFrame:
    return (
        frame.groupBy("order_status")
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .orderBy(F.desc("total_orders"), F.col("order_status").asc_nulls_last())
    )


# ---- jobs ----------------------------------------------------------------------------

def _people(spark: SparkSession, source_dir: str) -> DataFrame:
    return located_people(clean_tables(spark, source_dir))


def total_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_customers(_people(spark, source_dir))


def top_states_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_states(_people(spark, source_dir))


def total_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_orders(analysis_frame(spark, source_dir, "order_id"))


def avg_orders_per_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return avg_orders_per_customer(analysis_frame(spark, source_dir, "order_id", "buyer"))


def quarterly_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarterly_orders(analysis_frame(spark, source_dir, "order_id", "purchase_date"))


def top_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_categories(analysis_frame(spark, source_dir, "product_category_name"))


def busiest_hours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return busiest_hours(analysis_frame(spark, source_dir, "order_id", "order_purchase_timestamp"))


def status_breakdown_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_breakdown(analysis_frame(spark, source_dir, "order_id", "order_status"))
