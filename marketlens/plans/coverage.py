"""Reports that follow money through the clean tables: orders against payments, and lines into the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.cleaning import CleanTables, clean_order_items, clean_tables
from marketlens.plans.rfm import paying_people
from marketlens.sources.tables import RawTables

TOTAL = "decimal(20,2)"
#: What can happen to a clean order line on its way into the sales fact.
OUTCOMES = ("order_missing", "customer_missing", "person_not_scored", "in_fact")


def order_payment_reconciliation(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Items with freight, payments and their difference for every order that has either.

    Both sides are summed per order before they meet, so several lines and
    several payments never multiply each other.
    """
    freight = F.coalesce("freight_value", F.lit(0).cast("decimal(10,2)"))
    sold = items.groupBy("order_id").agg(F.sum(F.col("price") + freight).cast(TOTAL).alias("items_total"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").cast(TOTAL).alias("paid_total"))
    nothing = F.lit(0).cast(TOTAL)
    return (
        sold.join(paid, "order_id", "full")
        .join(orders.select("order_id", "order_status"), "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "items_total",
            "paid_total",
            (F.coalesce("paid_total", nothing) - F.coalesce("items_total", nothing)).cast(TOTAL).alias("difference"),
        )
    )


def fact_sales_coverage(clean: CleanTables) -> DataFrame:
    """Lines, orders and revenue by the first reason that keeps them out of the fact, or ``in_fact``.

    All lines of an order share its outcome, so they are summed per order first.
    """
    per_order = clean.items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    scored = paying_people(clean).select("customer_unique_id", F.lit(True).alias("scored"))
    orders = clean.orders.select("order_id", "customer_id", F.lit(True).alias("has_order"))
    people = clean.customers.select("customer_id", "customer_unique_id", F.lit(True).alias("has_customer"))
    missing, no_customer, not_scored, in_fact = map(F.lit, OUTCOMES)
    found = (
        per_order.join(orders, "order_id", "left")
        .join(people, "customer_id", "left")
        .join(scored, "customer_unique_id", "left")
        .groupBy(
            F.when(F.col("has_order").isNull(), missing)
            .when(F.col("has_customer").isNull(), no_customer)
            .when(F.col("scored").isNull(), not_scored)
            .otherwise(in_fact)
            .alias("outcome")
        )
        .agg(F.sum("items").alias("items"), F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    )
    outcomes = clean.items.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return outcomes.join(found, "outcome", "left").select(
        "outcome",
        F.coalesce("items", F.lit(0)).alias("items"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce(F.col("revenue").cast(TOTAL), F.lit(0).cast(TOTAL)).alias("item_revenue"),
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance.

    Pairs are formed inside an order only, and counted on the mappers first.
    """
    baskets = items.select("order_id", "product_id").distinct()
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        a.join(b, "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    everything = items.agg(F.count_distinct("order_id").alias("n"))
    return (
        pairs.join(sold.toDF("product_a", "orders_a"), "product_a")
        .join(sold.toDF("product_b", "orders_b"), "product_b")
        .crossJoin(F.broadcast(everything))  # one row
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together") * F.col("n") / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


def order_payment_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_tables(spark, source_dir)
    return order_payment_reconciliation(clean.items, clean.payments, clean.orders)


def fact_sales_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_sales_coverage(clean_tables(spark, source_dir))


def products_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_bought_together(clean_order_items(RawTables(spark, source_dir).items))
