"""Recency, frequency and monetary (RFM) segmentation of people.

A person (``customer_unique_id``) may own many ``customer_id``s.  Only paid,
non-canceled orders count; the recency anchor is the latest purchase among
all non-canceled orders, paid or not.  Scores are exact quintiles of each
metric (ties broken by person id), found by counting, so people are never
sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.ids import id_text, with_id_texts, with_packed_ids
from marketlens.operators.tiles import with_tiles
from marketlens.plans.cleaning import CleanTables, clean_tables
from marketlens.session import written

# Segment rules: (label, allowed recency scores, allowed frequency scores).
# The first rule that holds wins; a person matching none is 'Others'.
SEGMENT_RULES = (
    ("Champions", (5,), (4, 5)),
    ("Loyal Customers", (3, 4), (4, 5)),
    ("Potential Loyalists", (4, 5), (2, 3)),
    ("At Risk", (1, 2), (3, 4)),
    ("New Customers", (5,), (1,)),
    ("Hibernating", (1, 2), (1, 2)),
)
DEFAULT_SEGMENT = "Others"


def valid_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean orders not exactly 'canceled' (null status dropped), resolved to their person."""
    people = customers.select("customer_id", "customer_unique_id")
    return (
        orders.filter(F.col("order_status") != F.lit("canceled"))
        .join(people, "customer_id")
        .select("customer_unique_id", "order_id", "order_purchase_timestamp")
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Sum of clean payments per order, every payment number included (partial aggregation first)."""
    return payments.groupBy("order_id").agg(F.sum("payment_value").alias("order_total_spend"))


def order_spend(valid: DataFrame, payments: DataFrame) -> DataFrame:
    """Valid orders with at least one clean payment and their total paid amount."""
    return valid.join(payment_totals(payments), "order_id").select(
        "customer_unique_id", "order_id", "order_purchase_timestamp", "order_total_spend"
    )


def rfm_metrics(valid: DataFrame, spend: DataFrame) -> DataFrame:
    """Per person: recency (days to the anchor), frequency (paid orders), monetary (> 0)."""
    anchor = valid.agg(F.max(F.to_date("order_purchase_timestamp")).alias("__anchor"))
    per_person = spend.groupBy("customer_unique_id").agg(
        F.max(F.to_date("order_purchase_timestamp")).alias("__last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("order_total_spend").alias("monetary"),
    )
    # ``anchor`` is a single row: broadcasting it is always safe.
    return (
        per_person.filter(F.col("monetary") > 0)
        .crossJoin(F.broadcast(anchor))
        .select(
            "customer_unique_id",
            F.datediff("__anchor", "__last").cast("int").alias("recency"),
            "frequency",
            "monetary",
        )
    )


def segment_of(recency_score: Column, frequency_score: Column) -> Column:
    """Segment label from the rule list; monetary plays no part."""
    expr = None
    for label, r_allowed, f_allowed in SEGMENT_RULES:
        cond = recency_score.isin(*r_allowed) & frequency_score.isin(*f_allowed)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_SEGMENT))


def rfm_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Quintile scores per metric (ties by person id) and the three-digit ``RFM_SCORE``."""
    return with_scores(written(metrics, "rfm_metrics"), tiles)


def with_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """``metrics`` with scores; they are read a few times, so they should come from a written table."""
    names = ("recency", "frequency", "monetary")
    scored = with_tiles(metrics, {f"__{m}_tile": m for m in names}, "customer_unique_id", tiles)
    return scored.select(
        *metrics.columns,
        (F.lit(tiles + 1) - F.col("__recency_tile")).cast("int").alias("recency_score"),
        F.col("__frequency_tile").alias("frequency_score"),
        F.col("__monetary_tile").alias("monetary_score"),
    ).withColumn(
        "RFM_SCORE",
        F.concat(
            F.col("recency_score").cast("string"),
            F.col("frequency_score").cast("string"),
            F.col("monetary_score").cast("string"),
        ),
    )


def with_segments(scores: DataFrame) -> DataFrame:
    return scores.withColumn("Segment", segment_of(F.col("recency_score"), F.col("frequency_score")))


def home_location(customers: DataFrame) -> DataFrame:
    """City and state of each person's smallest ``customer_id`` (nulls kept)."""
    return customers.groupBy("customer_unique_id").agg(
        F.min_by(F.struct("customer_city", "customer_state"), "customer_id").alias("__home")
    ).select("customer_unique_id", "__home.customer_city", "__home.customer_state")


def person_totals(clean: CleanTables) -> DataFrame:
    """Home, last days and payments of every person, from one pass over customers, orders and payments.

    ``seen`` is the day of the last order that was not canceled, ``last`` that of the last paid one.
    """
    customers, orders, payments = map(with_packed_ids, (clean.customers, clean.orders, clean.payments))
    valid = orders.filter(F.col("order_status") != F.lit("canceled")).select(
        "order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("day")
    )
    spend = valid.join(payment_totals(payments), "order_id", "left").drop("order_id")
    owners = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    home = F.min_by(F.struct("customer_city", "customer_state"), id_text(owners, "customer_id"))
    totals = owners.join(spend, "customer_id", "left").groupBy("customer_unique_id").agg(
        home.alias("home"),
        F.max("day").alias("seen"),
        F.max(F.when(F.col("order_total_spend").isNotNull(), F.col("day"))).alias("last"),
        F.count("order_total_spend").alias("frequency"),
        F.sum("order_total_spend").alias("monetary"),
    )
    return with_id_texts(totals)


def located_scores(clean: CleanTables) -> DataFrame:
    """RFM metrics, scores, segment and home location of every paying person with an id."""
    people = written(person_totals(clean), "people")
    # One row: broadcasting it is always safe.
    anchor = people.agg(F.max("seen").alias("anchor"))
    metrics = people.filter(F.col("monetary") > 0).crossJoin(F.broadcast(anchor)).select(
        "customer_unique_id",
        "home.customer_city",
        "home.customer_state",
        F.datediff("anchor", "last").cast("int").alias("recency"),
        "frequency",
        "monetary",
    )
    # Orders without a person take part in the quintiles as one more person.
    return with_segments(with_scores(metrics)).filter(F.col("customer_unique_id").isNotNull())


def paying_people(clean: CleanTables) -> DataFrame:
    """RFM metrics per person, without scores."""
    valid = valid_orders(clean.customers, clean.orders)
    return rfm_metrics(valid, order_spend(valid, clean.payments))


def scored_people(clean: CleanTables) -> DataFrame:
    """RFM metrics, scores and segment per person."""
    return with_segments(rfm_scores(paying_people(clean)))


# ---- jobs ----------------------------------------------------------------------------

def valid_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean_tables(spark, source_dir)
    return valid_orders(c.customers, c.orders)


def order_spend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean_tables(spark, source_dir)
    return order_spend(valid_orders(c.customers, c.orders), c.payments)


def rfm_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean_tables(spark, source_dir)
    valid = valid_orders(c.customers, c.orders)
    return rfm_metrics(valid, order_spend(valid, c.payments))


def rfm_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return scored_people(clean_tables(spark, source_dir)).drop("Segment")


def rfm_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return scored_people(clean_tables(spark, source_dir)).select(
        "customer_unique_id", "recency_score", "frequency_score", "monetary_score", "RFM_SCORE", "Segment"
    )


def segment_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest end-to-end job: raw tables to people per segment."""
    people = scored_people(clean_tables(spark, source_dir))
    return people.groupBy("Segment").agg(F.count(F.lit(1)).alias("customers"))


def customer_home_location_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return home_location(clean_tables(spark, source_dir).customers)
