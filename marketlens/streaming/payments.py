"""Append-only clean payments from a stream of raw payment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.cleaning import payments_required
from marketlens.sources.schemas import SOURCE_SCHEMAS
from marketlens.streaming.common import file_stream, run_until_caught_up


def first_seen_payments(raw_payments: DataFrame) -> DataFrame:
    """Valid payment rows, each exact content once (nulls equal); later copies are dropped.

    No watermark: a copy may arrive after any delay, so every content ever seen
    stays in the de-duplication state.
    """
    return raw_payments.filter(payments_required()).dropDuplicates()


def run_payments_dedup(spark: SparkSession, source_folder: str, table_path: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Append first-seen payments to a Parquet table (exactly once through the file sink's log)."""
    rows = first_seen_payments(file_stream(spark, source_folder, SOURCE_SCHEMAS["raw_order_payments"], files_per_batch))
    run_until_caught_up(rows.writeStream.outputMode("append").format("parquet").option("path", table_path), checkpoint)


def read_clean_payments(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(SOURCE_SCHEMAS["raw_order_payments"]).parquet(table_path)
