"""Dashboard measures over the analysis frame.

Revenue counts every clean payment of an order in scope exactly once: payments
are first summed per order (partial aggregation), the in-scope orders are
reduced to one row per order and group, and the two are joined.  An order
belongs to one person and one purchase date, so it falls in exactly one group
of any grouping used here.  ``fact_payment_sum`` is the plain column sum of
the fact, which repeats an order's first payment on each line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import quarter_label
from marketlens.plans.analysis import ANALYSIS_COLUMNS, analysis_from_clean
from marketlens.plans.cleaning import clean_tables
from marketlens.plans.rfm import payment_totals
from marketlens.plans.star import clean_once


def _money(c) -> Column:
    return F.sum(c).cast("double")


def revenue_by(frame: DataFrame, payments: DataFrame, groups: Sequence) -> DataFrame:
    """Sum of clean payments of the frame's orders, per group, each payment once."""
    group_cols = [F.col(g) if isinstance(g, str) else g for g in groups]
    orders = frame.select("order_id", *group_cols).distinct()
    totals = payment_totals(payments)
    names = [c for c in orders.columns if c != "order_id"]
    joined = orders.join(totals, "order_id")
    if names:
        return joined.groupBy(*names).agg(_money("order_total_spend").alias("revenue"))
    return joined.agg(_money("order_total_spend").alias("revenue"))


def total_revenue(frame: DataFrame, payments: DataFrame) -> DataFrame:
    revenue = revenue_by(frame, payments, [])
    fact_sum = frame.agg(_money("payment_value").alias("fact_payment_sum"))
    # Both sides are single-row aggregates.
    return revenue.crossJoin(fact_sum)


def buyer_count(frame: DataFrame) -> DataFrame:
    return frame.agg(F.count_distinct("buyer").alias("buyers"))


def sold_versions(frame: DataFrame) -> DataFrame:
    """Each product version referenced by the frame once, with its price and category."""
    return frame.select("version", "product_price", "product_category_name").distinct()


def avg_product_price(frame: DataFrame) -> DataFrame:
    return sold_versions(frame).agg(F.avg(F.col("product_price").cast("double")).alias("avg_product_price"))


def avg_freight(frame: DataFrame) -> DataFrame:
    return frame.agg(
        F.avg(F.col("freight_value").cast("double")).alias("avg_freight_per_item"),
        F.try_divide(F.sum("freight_value").cast("double"), F.count_distinct("order_id").cast("double")).alias(
            "avg_freight_per_order"
        ),
    )


def avg_price_by_category(frame: DataFrame) -> DataFrame:
    return (
        sold_versions(frame)
        .groupBy("product_category_name")
        .agg(
            F.avg(F.col("product_price").cast("double")).alias("avg_product_price"),
            F.count(F.lit(1)).alias("versions"),
        )
        .orderBy(F.desc("avg_product_price"), F.col("product_category_name").asc_nulls_last())
    )


def segment_share(frame: DataFrame) -> DataFrame:
    per_segment = frame.select("buyer", "Segment").distinct().groupBy("Segment").agg(F.count(F.lit(1)).alias("customers"))
    total = per_segment.agg(F.sum("customers").alias("__all"))
    # ``total`` is one row.
    return per_segment.crossJoin(F.broadcast(total)).select(
        "Segment", "customers", (F.col("customers") / F.col("__all")).alias("share")
    )


def quarterly_revenue(frame: DataFrame, payments: DataFrame) -> DataFrame:
    year, quarter = F.year("purchase_date").alias("year"), F.quarter("purchase_date").alias("quarter")
    revenue = revenue_by(frame, payments, [year, quarter])
    fact_sum = frame.groupBy(year, quarter).agg(_money("payment_value").alias("fact_payment_sum"))
    return (
        fact_sum.join(revenue, ["year", "quarter"], "left")
        .select(
            quarter_label("year", "quarter").alias("quarter_year"),
            "year",
            "quarter",
            "revenue",
            "fact_payment_sum",
        )
        .orderBy("quarter_year")
    )


def customers_by_state(frame: DataFrame) -> DataFrame:
    return (
        frame.groupBy("customer_state")
        .agg(F.count_distinct("buyer").alias("buyers"))
        .orderBy(F.desc("buyers"), F.col("customer_state").asc_nulls_last())
    )


def approx_buyers_by_state(frame: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per state: one fixed-size sketch per group."""
    return frame.groupBy("customer_state").agg(F.approx_count_distinct("buyer", rsd).alias("approx_buyers"))


def slice_frame(
    frame: DataFrame,
    years: Sequence[int] = (),
    months: Sequence[int] = (),
    segments: Sequence[str] = (),
    states: Sequence[str] = (),
) -> DataFrame:
    """Keep rows in every non-empty list; a null passes only an empty list.

    On the warehouse frame the year and month filters prune partition folders.
    """
    for c, values in (("order_year", years), ("order_month", months), ("Segment", segments), ("customer_state", states)):
        if values:
            frame = frame.filter(F.col(c).isin(list(values)))
    return frame


def headline_measures(frame: DataFrame, payments: DataFrame) -> DataFrame:
    """Revenue, fact payment sum, buyers, orders, average version price and freight per item."""
    counts = frame.agg(
        _money("payment_value").alias("fact_payment_sum"),
        F.count_distinct("buyer").alias("buyers"),
        F.count_distinct("order_id").alias("orders"),
        F.avg(F.col("freight_value").cast("double")).alias("avg_freight_per_item"),
    )
    return (
        revenue_by(frame, payments, [])
        .crossJoin(counts)
        .crossJoin(avg_product_price(frame))
        .select("revenue", "fact_payment_sum", "buyers", "orders", "avg_product_price", "avg_freight_per_item")
    )


def segment_revenue(frame: DataFrame, payments: DataFrame) -> DataFrame:
    counts = frame.groupBy("Segment").agg(
        F.count_distinct("buyer").alias("buyers"), F.count_distinct("order_id").alias("orders")
    )
    return counts.join(revenue_by(frame, payments, ["Segment"]), "Segment", "left").select(
        "Segment", "buyers", "orders", "revenue", (F.col("revenue") / F.col("buyers")).alias("revenue_per_buyer")
    )


def monthly_revenue_by_state(frame: DataFrame, payments: DataFrame) -> DataFrame:
    keys = ["order_year", "order_month", "customer_state"]
    counts = frame.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("buyer").alias("buyers")
    )
    revenue = revenue_by(frame, payments, keys).withColumnsRenamed({k: f"__{k}" for k in keys})
    # A null state is a group of its own, so the keys are matched null-safely.
    cond = [counts[k].eqNullSafe(revenue[f"__{k}"]) for k in keys]
    return counts.join(revenue, cond, "left").select(*keys, "orders", "buyers", "revenue")


def category_quarterly_sales(frame: DataFrame) -> DataFrame:
    qy = quarter_label(F.year("purchase_date"), F.quarter("purchase_date")).alias("quarter_year")
    return frame.groupBy(qy, "product_category_name").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.count_distinct("order_id").alias("orders"),
        _money("price").alias("item_revenue"),
    )


# ---- jobs ----------------------------------------------------------------------------

SLICE_YEARS = (2018,)
SLICE_MONTHS = (1, 2, 3, 4, 5, 6)
#: What the headline measures and the slicers read.
SLICED_COLUMNS = (
    "order_id", "buyer", "version", "product_price", "product_category_name",
    "Segment", "customer_state", "freight_value", "payment_value",
)
SLICE_SEGMENTS = ("Champions", "Loyal Customers", "Others")


def _frame_and_payments(spark: SparkSession, source_dir: str, *columns: str):
    clean = clean_tables(spark, source_dir)
    return analysis_from_clean(clean, columns or ANALYSIS_COLUMNS), clean.payments


def total_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_revenue(*_frame_and_payments(spark, source_dir, "order_id", "payment_value"))


def buyer_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return buyer_count(_frame_and_payments(spark, source_dir, "buyer")[0])


def avg_product_price_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return avg_product_price(_frame_and_payments(spark, source_dir, "version", "product_price", "product_category_name")[0])


def avg_freight_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return avg_freight(_frame_and_payments(spark, source_dir, "order_id", "freight_value")[0])


def avg_price_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return avg_price_by_category(_frame_and_payments(spark, source_dir, "version", "product_price", "product_category_name")[0])


def segment_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return segment_share(_frame_and_payments(spark, source_dir, "buyer", "Segment")[0])


def quarterly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarterly_revenue(*_frame_and_payments(spark, source_dir, "order_id", "purchase_date", "payment_value"))


def customers_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_by_state(_frame_and_payments(spark, source_dir, "buyer", "customer_state")[0])


def approx_buyers_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_buyers_by_state(_frame_and_payments(spark, source_dir, "buyer", "customer_state")[0])


def sliced_dashboard_job(
    spark: SparkSession,
    source_dir: str,
    years: Sequence[int] = SLICE_YEARS,
    months: Sequence[int] = SLICE_MONTHS,
    segments: Sequence[str] = SLICE_SEGMENTS,
    states: Sequence[str] = (),
) -> DataFrame:
    clean = clean_once(clean_tables(spark, source_dir))
    frame = analysis_from_clean(clean, SLICED_COLUMNS, lambda lines: slice_frame(lines, years, months, segments, states))
    return headline_measures(frame, clean.payments)


def segment_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return segment_revenue(*_frame_and_payments(spark, source_dir, "order_id", "buyer", "Segment"))


def monthly_revenue_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue_by_state(*_frame_and_payments(spark, source_dir, "order_id", "buyer", "customer_state", "order_year", "order_month"))


def category_quarterly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_quarterly_sales(_frame_and_payments(spark, source_dir, "order_id", "purchase_date", "product_category_name", "price")[0])


QUINTILES = (0.2, 0.4, 0.6, 0.8)


def approx_quintile_bounds(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 20/40/60/80% boundaries of recency, frequency and monetary.

    ``percentile_approx`` keeps a fixed-size quantile summary per metric and
    merges summaries across tasks, so the cost does not grow with the number
    of people; ``accuracy`` 10,000 bounds the rank error at 0.01%.
    """
    names = ("recency", "frequency", "monetary")
    summary = metrics.agg(
        *[F.percentile_approx(F.col(m).cast("double"), list(QUINTILES), accuracy).alias(m) for m in names]
    )
    rows = [
        F.struct(F.lit(m).alias("metric"), F.lit(q).alias("quantile"), F.col(m)[i].alias("value"))
        for m in names
        for i, q in enumerate(QUINTILES)
    ]
    return summary.select(F.explode(F.array(*rows)).alias("r")).select("r.metric", "r.quantile", "r.value")


def approx_rfm_quintile_bounds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from marketlens.plans.rfm import order_spend, rfm_metrics, valid_orders

    clean = clean_tables(spark, source_dir)
    valid = valid_orders(clean.customers, clean.orders)
    return approx_quintile_bounds(rfm_metrics(valid, order_spend(valid, clean.payments)))
