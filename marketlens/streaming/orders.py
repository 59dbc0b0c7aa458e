"""Clean orders kept current from a stream of raw order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import nulls_last_key
from marketlens.plans.cleaning import orders_required
from marketlens.sources.schemas import SOURCE_SCHEMAS
from marketlens.streaming.common import file_stream, land_batch, run_until_caught_up

ORDER_COLUMNS = [f.name for f in SOURCE_SCHEMAS["raw_orders"].fields]


def survivor_updates(raw_orders: DataFrame) -> DataFrame:
    """Streaming aggregate: the current survivor of each ``order_id`` (nulls one group).

    ``min`` over a nulls-last key of all columns is the survivor rule of the
    batch cleaner and is associative, so the state converges to the same row
    whatever the arrival order.  Rows late by any amount are merged: the state
    has no watermark because a later snapshot of an order can arrive at any time.
    """
    return raw_orders.groupBy("order_id").agg(F.min(nulls_last_key(ORDER_COLUMNS)).alias("best"))


def _unpack(best: str = "best") -> list:
    return [F.col(f"{best}.v{i}").alias(c) for i, c in enumerate(ORDER_COLUMNS)]


def run_orders_upsert(spark: SparkSession, source_folder: str, table_root: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Apply all raw order files available now to the clean-orders table, resuming from ``checkpoint``."""
    updates = survivor_updates(file_stream(spark, source_folder, SOURCE_SCHEMAS["raw_orders"], files_per_batch))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch.select(*_unpack()), table_root, "upserts", batch_id)

    run_until_caught_up(updates.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_clean_orders(spark: SparkSession, table_root: str) -> DataFrame:
    """The table's current content: the best upsert per order, complete survivors only."""
    upserts = spark.read.schema(SOURCE_SCHEMAS["raw_orders"]).parquet(f"{table_root.rstrip('/')}/upserts")
    best = upserts.groupBy("order_id").agg(F.min(nulls_last_key(ORDER_COLUMNS)).alias("best"))
    return best.select(*_unpack()).filter(orders_required())
