"""Incremental maintenance: merging new sales into the product dimension, refreshing fact months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.ids import with_id_texts
from marketlens.operators.ranking import with_global_rank
from marketlens.operators.scd import scd2_versions
from marketlens.plans.cleaning import CleanTables
from marketlens.plans.star import PRODUCT_ATTRIBUTES, fact_rows, keyed_sales
from marketlens.sources.schemas import MONEY
from marketlens.sources.tables import refresh_fact_partitions


def merge_product_dimension(existing: DataFrame, known: DataFrame, fresh: DataFrame, products: DataFrame) -> DataFrame:
    """Merge new price observations into a product dimension.

    ``known`` holds the ``(product_id, price_date, product_price)`` observations
    that ``existing`` was built from, ``fresh`` the new ones, which may be dated
    at any time.  Only products in ``fresh`` get their versions anew, from both
    tables.  A version that was there before keeps its key, a new one gets a key
    above the current maximum, and all other rows pass through.  The result
    equals a rebuild but for the keys, and merging a batch twice changes nothing.
    """
    touched = fresh.select("product_id").distinct()
    seen = known.join(touched, "product_id", "left_semi").unionByName(fresh)
    versions = scd2_versions(seen, "product_id", "price_date", "product_price")
    keys = existing.select("product_id", "dw_start_date", F.col("product_price").cast(MONEY).alias("product_price"), "product_key")
    keyed = versions.join(keys, ["product_id", "dw_start_date", "product_price"], "left")
    top = existing.agg(F.coalesce(F.max("product_key"), F.lit(0)).alias("__top"))
    added = with_global_rank(
        keyed.filter(F.col("product_key").isNull()), ["product_id", "dw_start_date", "product_price"], "__rank"
    )
    # ``top`` is one row.
    added = added.crossJoin(F.broadcast(top)).withColumn("product_key", F.col("__top") + F.col("__rank"))
    updated = keyed.filter(F.col("product_key").isNotNull()).unionByName(added.drop("__top", "__rank"))
    attributes = products.select("product_id", *PRODUCT_ATTRIBUTES)
    updated = updated.join(attributes, "product_id", "left").withColumn("product_price", F.col("product_price").cast("double"))
    return existing.join(touched, "product_id", "left_anti").unionByName(updated.select(*existing.columns))


def refresh_fact_months(
    spark: SparkSession,
    clean: CleanTables,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    new_orders: DataFrame,
    fact_path: str,
) -> DataFrame:
    """Rewrite only the fact partitions (purchase year, month) that ``new_orders`` touch.

    These are the months of their purchase dates, and those where the fact
    already holds rows of the same orders, which may have moved since.

    The touched months are a short list (at most one per calendar month), so
    they are collected and pushed as a filter on the clean orders: only those
    months' lines are joined and keyed.  Rows already in the fact keep their
    ``sales_key``; new rows take keys above the current maximum.  Returns the
    rewritten partitions with their row counts.
    """
    current = spark.read.parquet(fact_path)
    held = current.join(new_orders.select("order_id"), "order_id", "left_semi").select("order_year", "order_month")
    bought = new_orders.select(F.year("order_purchase_timestamp"), F.month("order_purchase_timestamp"))
    months = [(y, m) for y, m in bought.union(held).distinct().collect() if y is not None]
    if not months:
        return spark.createDataFrame([], "order_year int, order_month int, row_count long")
    in_months = F.lit(False)
    for y, m in months:
        in_months = in_months | (
            (F.year("order_purchase_timestamp") == y) & (F.month("order_purchase_timestamp") == m)
        )
    scoped = CleanTables(clean.customers, clean.products, clean.orders.filter(in_months), clean.items, clean.payments)
    rebuilt = with_id_texts(fact_rows(keyed_sales(scoped, dim_customer, dim_product)))
    old = current.filter(
        F.struct("order_year", "order_month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in months])
    )
    return _write_refreshed(spark, rebuilt, current, old, fact_path, months)


def _write_refreshed(spark, rebuilt, current, old, fact_path, months):
    # Existing rows are matched on their content; equal lines of an order are told apart by a number.
    content = ["order_id", "product_key", "price", "freight_value", "payment_value", "payment_type"]
    match = [*content, "__copy"]
    rebuilt = rebuilt.withColumn("__copy", F.row_number().over(Window.partitionBy(*content).orderBy("cust_key")))
    old_keys = old.withColumn("__copy", F.row_number().over(Window.partitionBy(*content).orderBy("sales_key"))).select("sales_key", *match)
    keyed = rebuilt.join(old_keys, [rebuilt[c].eqNullSafe(old_keys[c]) for c in match], "left").select(
        old_keys["sales_key"], *[rebuilt[c] for c in rebuilt.columns]
    )
    top = current.agg(F.coalesce(F.max("sales_key"), F.lit(0)).alias("__top"))
    fresh = with_global_rank(
        keyed.filter(F.col("sales_key").isNull()).drop("sales_key"),
        ["order_id", "product_key", "price", "payment_value", "payment_type"],
        "__rank",
    ).crossJoin(F.broadcast(top)).withColumn("sales_key", F.col("__top") + F.col("__rank")).drop("__top", "__rank")
    columns = [f.name for f in current.schema.fields]
    out = keyed.filter(F.col("sales_key").isNotNull()).select(*columns).unionByName(fresh.select(*columns))
    # Staged to the checkpoint folder first: the rewrite below replaces files the plan reads.
    staged = out.checkpoint(eager=True)
    refresh_fact_partitions(staged, fact_path)
    return staged.groupBy("order_year", "order_month").agg(F.count(F.lit(1)).alias("row_count"))
