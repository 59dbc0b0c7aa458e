"""Reports beside the dashboard: sellers, returning customers, delivery times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.cleaning import clean_tables
from marketlens.plans.delivery import late_label
from marketlens.plans.rfm import order_spend, valid_orders


def seller_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items sold, revenue, freight and share of late orders per seller; null is a group of its own.

    A large seller's lines are summed on the mappers first, and its orders are
    spread over tasks by order id before their labels are averaged.
    """
    sales = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("decimal(20,2)").alias("freight"),
    )
    shares = (
        items.select("seller_id", "order_id")
        .distinct()
        .join(late_label(orders), "order_id")
        .groupBy(F.col("seller_id").alias("__seller"))
        .agg(F.avg("is_late").alias("late_share"))
    )
    return sales.join(shares, F.col("seller_id").eqNullSafe(F.col("__seller")), "left").drop("__seller")


def customer_cohorts(spend: DataFrame) -> DataFrame:
    """People by month of their first paid order, and how many of them bought in each month since.

    Months without purchases are listed up to the latest purchase month.  People
    without an id are left out.
    """
    active = spend.filter(F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("order_month")
    ).distinct()
    first = active.groupBy("customer_unique_id").agg(F.min("order_month").alias("cohort_month"))
    counts = active.join(first, "customer_unique_id").groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("active_people"))
    latest = active.agg(F.max("order_month").alias("latest"))
    # A row per cohort, against one row.
    months = (
        first.groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_people"))
        .crossJoin(F.broadcast(latest))
        .select("cohort_month", "cohort_people", F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)")).alias("order_month"))
    )
    return months.join(counts, ["cohort_month", "order_month"], "left").select(
        "cohort_month", "order_month", "cohort_people", F.coalesce("active_people", F.lit(0)).alias("active_people")
    )


def delivery_time_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact median and 90th-percentile days from purchase to delivery per customer state.

    Days are few different numbers, so the quantiles keep a small count table
    per state, however many orders it has.
    """
    days = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp")).alias("days")
    delivered = orders.filter(F.col("order_delivered_customer_date").isNotNull()).select("customer_id", days)
    return (
        delivered.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile("days", F.lit(0.5)).alias("median_days"),
            F.percentile("days", F.lit(0.9)).alias("p90_days"),
        )
    )


def seller_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_tables(spark, source_dir)
    return seller_performance(clean.items, clean.orders)


def customer_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_tables(spark, source_dir)
    return customer_cohorts(order_spend(valid_orders(clean.customers, clean.orders), clean.payments))


def delivery_time_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_tables(spark, source_dir)
    return delivery_time_by_state(clean.orders, clean.customers)
