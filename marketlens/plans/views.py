"""Named views, so that SQL users can query the clean tables and each step of the customer analysis."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.cleaning import CleanTables, payments_required
from marketlens.plans.rfm import home_location, order_spend, rfm_metrics, rfm_scores, valid_orders, with_segments
from marketlens.session import written
from marketlens.sources.tables import RawTables


def customer_views(raw: RawTables) -> dict[str, DataFrame]:
    """Results by view name."""
    clean = CleanTables.from_raw(raw)
    valid = valid_orders(clean.customers, clean.orders)
    spend = order_spend(valid, clean.payments)
    metrics = written(rfm_metrics(valid, spend), "rfm")
    scores = written(rfm_scores(metrics), "rfm_scores")
    return {
        "customers": clean.customers,
        "orders": clean.orders,
        "order_items": clean.items,
        "order_payments": raw.payments.filter(payments_required()),  # exact copies included
        "order_payments_cleaned": clean.payments,
        "valid_customer_orders": valid,
        "customer_payments": spend,
        "rfm": metrics,
        "rfm_scores": scores,
        "final_rfm": scores,
        "customer_details": home_location(clean.customers),
        "customer_segments": with_segments(scores),
    }


def customer_sql_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create or replace the session's views; one row per view with its number of rows."""
    names = []
    for name, result in customer_views(RawTables(spark, source_dir)).items():
        result.createOrReplaceTempView(name)
        names.append(name)
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("view_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, counts)
