"""Product price versions kept current from order-line and order streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from marketlens.functions.columns import nulls_last_key
from marketlens.functions.ids import id_text, packed_id, with_id_texts, with_packed_ids
from marketlens.operators.scd import scd2_versions
from marketlens.plans.cleaning import items_required
from marketlens.sources.schemas import MONEY, SOURCE_SCHEMAS
from marketlens.streaming.common import BATCH_COL, file_stream, land_batch, latest_per_key, read_landed, run_until_caught_up
from marketlens.streaming.daily_revenue import tagged_union

ITEMS = SOURCE_SCHEMAS["raw_order_items"]
ORDERS = SOURCE_SCHEMAS["raw_orders"]
LINE_KEY = ["order_id", "order_item_id"]
# Columns that decide which row of a line or an order survives, in this order, up to the last one that prices need.
LINE_ORDER = ["product_id", "seller_id", "shipping_limit_date", "price"]
ORDER_ORDER = ["customer_id", "order_status", "order_purchase_timestamp"]
OBSERVATION = ["product_id", "price_date", "product_price"]


PACKED = ("order_id", "customer_id", "product_id", "seller_id")


def _landed_schema(source: StructType, columns: list[str]) -> StructType:
    """Fields of landed rows, whose ids are packed."""
    return StructType([StructField(c, BinaryType() if c in PACKED else source[c].dataType) for c in columns])


LANDED_ITEMS = _landed_schema(ITEMS, [*LINE_KEY, *LINE_ORDER])
LANDED_ORDERS = _landed_schema(ORDERS, ["order_id", *ORDER_ORDER])
CHANGES = StructType().add("product_id", "binary").add("price_date", "date").add("product_price", MONEY).add("n", "long")


def landed_rows(raw: DataFrame, schema: StructType) -> DataFrame:
    """The part of raw rows that is kept, as in ``schema``."""
    return raw.select(*[packed_id(F.col(c)).alias(c) if c in PACKED else c for c in schema.names])


def price_changes(items: DataFrame, orders: DataFrame, batch_id: int) -> DataFrame:
    """How many more (``n`` above 0) or fewer lines sold a product on a day at a price since the batch before.

    ``items`` and ``orders`` hold all rows landed so far with their ``batch_id``.
    Only orders with new rows are looked at: a new row may be the first of its
    line or order, or take the place of the row that survived until now.  All
    steps keep an order's rows together, so landed rows are exchanged once.
    """
    landed = [rows.filter(F.col(BATCH_COL) <= batch_id) for rows in (items, orders)]
    touched = reduce(DataFrame.unionByName, (rows.filter(F.col(BATCH_COL) == batch_id).select("order_id") for rows in landed)).distinct()
    items, orders = (rows.join(touched.hint("merge"), "order_id", "left_semi") for rows in landed)
    earlier = F.col(BATCH_COL) < batch_id

    def survivors(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
        row = nulls_last_key([id_text(rows, c) for c in order])
        return rows.groupBy(*keys).agg(F.min(F.when(earlier, row)).alias(f"{name}_was"), F.min(row).alias(f"{name}_is"))

    lines = survivors(items, LINE_KEY, LINE_ORDER, "line")
    dated = survivors(orders, ["order_id"], ORDER_ORDER, "order")

    def sold(state: str, n: int) -> Column:
        line, order = F.col(f"line_{state}"), F.col(f"order_{state}")
        # Nothing was sold by an order without a customer.
        day = F.when(order["v0"].isNotNull(), F.to_date(order["v2"]))
        return F.struct(line["v0"].alias("product_id"), day.alias("price_date"), line["v3"].alias("product_price"), F.lit(n).alias("n"))

    both = lines.join(dated.hint("merge"), "order_id").select(F.inline(F.array(sold("was", -1), sold("is", 1))))
    both = with_packed_ids(both.filter("product_id is not null and price_date is not null"))
    return both.groupBy(*OBSERVATION).agg(F.sum("n").alias("n")).filter("n != 0")


def changed_versions(changes: DataFrame, batch_id: int) -> DataFrame:
    """Full version history of every product whose sales a batch changed; a null start marks "no versions".

    ``changes`` holds the price changes of all batches so far.
    """
    landed = changes.filter(F.col(BATCH_COL) <= batch_id)
    products = landed.filter(F.col(BATCH_COL) == batch_id).select("product_id").distinct()
    seen = landed.join(products.hint("merge"), "product_id", "left_semi").groupBy(*OBSERVATION).agg(F.sum("n").alias("n"))
    versions = scd2_versions(seen.filter("n > 0"), *OBSERVATION).select("product_id", "product_price", "dw_start_date", "dw_end_date")
    emptied = seen.groupBy("product_id").agg(F.max("n").alias("n")).filter("n = 0").select(
        "product_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in versions.schema if f.name != "product_id"]
    )
    return with_id_texts(versions.unionByName(emptied))


def run_price_versions(
    spark: SparkSession, items_folder: str, orders_folder: str, root: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    stream = tagged_union(
        file_stream(spark, items_folder, ITEMS, files_per_batch),
        file_stream(spark, orders_folder, ORDERS, files_per_batch),
    )

    def step(batch: DataFrame, batch_id: int) -> None:
        new_items = batch.filter(F.col("o").isNotNull()).select("o.*").filter(items_required())
        new_orders = batch.filter(F.col("p").isNotNull()).select("p.*").filter("order_id is not null")
        land_batch(landed_rows(new_items, LANDED_ITEMS), root, "items", batch_id)
        land_batch(landed_rows(new_orders, LANDED_ORDERS), root, "orders", batch_id)
        items, orders = read_landed(spark, root, "items", LANDED_ITEMS), read_landed(spark, root, "orders", LANDED_ORDERS)
        land_batch(price_changes(items, orders, batch_id), root, "price_changes", batch_id)
        land_batch(changed_versions(read_landed(spark, root, "price_changes", CHANGES), batch_id), root, "versions", batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(step), checkpoint)


def read_price_versions(spark: SparkSession, root: str) -> DataFrame:
    versions = with_packed_ids(spark.read.parquet(f"{root.rstrip('/')}/versions"))
    return with_id_texts(latest_per_key(versions, ["product_id"]).filter(F.col("dw_start_date").isNotNull()))
