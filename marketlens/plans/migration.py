"""How people move between RFM segments from quarter to quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import quarter_label
from marketlens.operators.ranking import ntile_of_rank, with_global_rank
from marketlens.plans.cleaning import clean_tables
from marketlens.plans.rfm import order_spend, segment_of, valid_orders
from marketlens.session import written


def quarterly_metrics(valid: DataFrame, spend: DataFrame) -> DataFrame:
    """Recency and frequency of every person at the end of each quarter since their first paid order.

    Orders are reduced to a row per person and quarter before these are carried
    forward, so the rows grow with people and quarters, not with orders.
    """
    day = F.to_date("order_purchase_timestamp")
    quarter = quarter_label(F.year(day), F.quarter(day)).alias("quarter_year")
    # One row that lists the quarters: it grows with the calendar only.
    quarters = valid.groupBy(quarter).agg(F.max(day).alias("anchor")).agg(
        F.collect_list(F.struct("quarter_year", "anchor")).alias("quarters")
    )
    active = spend.groupBy("customer_unique_id", quarter.alias("bought")).agg(
        F.max(day).alias("last"), F.count(F.lit(1)).alias("orders"), F.sum("order_total_spend").alias("spent")
    )
    return (
        active.crossJoin(F.broadcast(quarters))
        .withColumn("snapshot", F.explode(F.filter("quarters", lambda q: q["quarter_year"] >= F.col("bought"))))
        .groupBy("customer_unique_id", "snapshot")
        .agg(F.max("last").alias("last"), F.sum("orders").alias("frequency"), F.sum("spent").alias("monetary"))
        .filter("monetary > 0")
        .select("customer_unique_id", "snapshot.quarter_year", F.datediff("snapshot.anchor", "last").alias("recency"), "frequency")
    )


def quarterly_segments(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """``quarter_year``, person and ``Segment``: quintiles within each quarter, from one sort of all quarters."""
    # A row per quarter: small enough to add up in one task and to broadcast.
    sizes = metrics.groupBy("quarter_year").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("quarter_year").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    ranked = metrics
    for m in ("recency", "frequency"):
        ranked = with_global_rank(ranked, ["quarter_year", m, "customer_unique_id"], f"{m}_rank")
    recency, frequency = (
        ntile_of_rank(F.col(f"{m}_rank") - F.col("earlier"), "n", tiles) for m in ("recency", "frequency")
    )
    return ranked.join(F.broadcast(sizes), "quarter_year").select(
        "quarter_year", "customer_unique_id", segment_of(tiles + 1 - recency, frequency).alias("Segment")
    )


def segment_migration(segments: DataFrame) -> DataFrame:
    """People by their segment in a quarter and in the one before; null for people new to the scores."""
    history = Window.partitionBy("customer_unique_id").orderBy("quarter_year")
    return (
        segments.filter(F.col("customer_unique_id").isNotNull())
        .select("quarter_year", F.lag("Segment").over(history).alias("from_segment"), F.col("Segment").alias("to_segment"))
        .groupBy("quarter_year", "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("people"))
    )


def segment_migration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_tables(spark, source_dir)
    valid = valid_orders(clean.customers, clean.orders)
    metrics = written(quarterly_metrics(valid, order_spend(valid, clean.payments)), "quarterly_metrics")
    return segment_migration(quarterly_segments(metrics))
