"""Orders and revenue per purchase day, kept current from order and payment streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import nulls_last_key
from marketlens.plans.cleaning import payments_required
from marketlens.sources.schemas import SOURCE_SCHEMAS
from marketlens.streaming.common import BATCH_COL, file_stream, land_batch, read_landed, run_until_caught_up

ORDERS = SOURCE_SCHEMAS["raw_orders"]
PAYMENTS = SOURCE_SCHEMAS["raw_order_payments"]
REVENUE = "decimal(20,2)"


def tagged_union(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One stream carrying both inputs: each row has its own struct and a null for the other."""
    o_type, p_type = orders.select(F.struct(*orders.columns)).schema[0].dataType, payments.select(
        F.struct(*payments.columns)
    ).schema[0].dataType
    return orders.select(F.struct(*orders.columns).alias("o"), F.lit(None).cast(p_type).alias("p")).unionByName(
        payments.select(F.lit(None).cast(o_type).alias("o"), F.struct(*payments.columns).alias("p"))
    )


def day_changes(orders: DataFrame, payments: DataFrame, batch_id: int) -> DataFrame:
    """What a batch adds to the orders and revenue of each purchase day, or takes away.

    ``orders`` and ``payments`` hold all rows landed so far with their
    ``batch_id``.  Only orders with new rows are looked at: their share of a day
    as of the batch before is taken back, and their share as of now is added.
    All steps keep an order's rows together, so landed rows are exchanged once.
    """
    landed = [rows.filter(F.col(BATCH_COL) <= batch_id) for rows in (orders, payments)]
    touched = reduce(DataFrame.unionByName, (rows.filter(F.col(BATCH_COL) == batch_id).select("order_id") for rows in landed)).distinct()
    orders, payments = (rows.join(touched.hint("merge"), "order_id", "left_semi") for rows in landed)
    earlier = F.col(BATCH_COL) < batch_id
    row = nulls_last_key(ORDERS.names)
    survivors = orders.groupBy("order_id").agg(F.min(F.when(earlier, row)).alias("was"), F.min(row).alias("is"))
    # A later copy of a payment counts from its first batch.
    paid = payments.groupBy(*PAYMENTS.names).agg(F.min(BATCH_COL).alias(BATCH_COL)).groupBy("order_id").agg(
        F.sum(F.when(earlier, F.col("payment_value"))).alias("paid_was"), F.sum("payment_value").alias("paid_is")
    )

    def share(state: str, sign: int) -> Column:
        field = {name: F.col(state)[f"v{i}"] for i, name in enumerate(ORDERS.names)}
        complete = field["customer_id"].isNotNull() & field["order_purchase_timestamp"].isNotNull()
        return F.struct(
            F.when(complete, F.to_date(field["order_purchase_timestamp"])).alias("purchase_date"),
            F.lit(sign).alias("orders"),
            (F.coalesce(F.col(f"paid_{state}"), F.lit(0)) * sign).cast(REVENUE).alias("revenue"),
        )

    shares = survivors.join(paid.hint("merge"), "order_id", "left").select(F.inline(F.array(share("was", -1), share("is", 1))))
    return summed_days(shares.filter("purchase_date is not null"))


def summed_days(shares: DataFrame) -> DataFrame:
    return shares.groupBy("purchase_date").agg(F.sum("orders").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue"))


def run_daily_revenue(
    spark: SparkSession, orders_folder: str, payments_folder: str, root: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    stream = tagged_union(
        file_stream(spark, orders_folder, ORDERS, files_per_batch),
        file_stream(spark, payments_folder, PAYMENTS, files_per_batch),
    )

    def step(batch: DataFrame, batch_id: int) -> None:
        new_orders = batch.filter(F.col("o").isNotNull()).select("o.*")
        new_payments = batch.filter(F.col("p").isNotNull()).select("p.*").filter(payments_required())
        land_batch(new_orders, root, "orders", batch_id)
        land_batch(new_payments, root, "payments", batch_id)
        orders, payments = read_landed(spark, root, "orders", ORDERS), read_landed(spark, root, "payments", PAYMENTS)
        land_batch(day_changes(orders, payments, batch_id), root, "day_changes", batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(step), checkpoint)


def read_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return summed_days(spark.read.parquet(f"{root.rstrip('/')}/day_changes")).filter(F.col("orders") > 0)
