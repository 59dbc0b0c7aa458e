"""Finished dashboard figures for every way to slice by year, month, segment and state.

Orders and revenue add up, as an order has one day and one person.  Buyers do
not: a person may buy in many months.  But a person has one segment and one
state, so people are grouped by these and by the set of months in which they
bought.  This small table of patterns gives the exact number of buyers for any
slice, without reading the sales again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans.analysis import analysis_from_clean
from marketlens.plans.cleaning import clean_tables
from marketlens.plans.rfm import payment_totals
from marketlens.session import source_folder, written
from marketlens.sources.tables import table_path, write_table

DAY_PARTS = ["order_year", "order_month"]
TRAITS = ["Segment", "customer_state"]
SLICERS = [*DAY_PARTS, *TRAITS]


def order_cells(frame: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order of the sales: buyer, slicers and ``paid``, the sum of its payments."""
    orders = frame.select("order_id", "buyer", *SLICERS).distinct()
    return orders.join(payment_totals(payments), "order_id", "left").withColumnRenamed("order_total_spend", "paid")


def buyer_patterns(orders: DataFrame) -> DataFrame:
    """``buyers`` by segment, state and the months they bought in (as year * 100 + month)."""
    months = F.array_sort(F.collect_set(F.col("order_year") * 100 + F.col("order_month")))
    people = orders.groupBy("buyer", *TRAITS).agg(months.alias("months"))
    return people.groupBy(*TRAITS, "months").agg(F.count(F.lit(1)).alias("buyers"))


def sliced_buyers(
    patterns: DataFrame,
    years: Sequence[int] = (),
    months: Sequence[int] = (),
    segments: Sequence[str] = (),
    states: Sequence[str] = (),
) -> DataFrame:
    """Distinct ``buyers`` of a slice, one row; an empty list lets everything pass."""

    def bought(month: Column) -> Column:
        in_years = F.floor(month / 100).isin(list(years)) if years else F.lit(True)
        return in_years & (month % 100).isin(list(months)) if months else in_years

    kept = patterns.filter(F.exists("months", bought))
    for column, values in zip(TRAITS, (segments, states)):
        if values:
            kept = kept.filter(F.col(column).isin(list(values)))
    return kept.agg(F.coalesce(F.sum("buyers"), F.lit(0)).alias("buyers"))


def dashboard_cube(orders: DataFrame) -> DataFrame:
    """Buyers, orders and revenue for each way to slice and each combination of values that occurs.

    ``sliced_by`` names the sliced columns; the others are null.  A null state
    is a value of its own where states are sliced.
    """
    cells = orders.groupBy(*SLICERS).agg(F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("revenue"))
    flags = {slicer: f"all_{slicer}" for slicer in SLICERS}  # 1 where the column is not sliced
    added = cells.cube(*SLICERS).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"), *[F.grouping(s).alias(f) for s, f in flags.items()]
    )

    # A person counts once for each year, month, and both, however often they bought then.
    def days(month: Column) -> Column:
        values = (F.floor(month / 100).cast("int"), (month % 100).cast("int"))
        return F.array(
            *[
                F.struct(
                    *[F.when(F.lit(flag == 0), v).alias(s) for s, v, flag in zip(DAY_PARTS, values, unsliced)],
                    *[F.lit(flag).cast("tinyint").alias(flags[s]) for s, flag in zip(DAY_PARTS, unsliced)],
                )
                for unsliced in product((0, 1), repeat=2)
            ]
        )

    patterns = buyer_patterns(orders).select(*TRAITS, "buyers", F.explode(F.array_distinct(F.flatten(F.transform("months", days)))).alias("day"))
    fixed = [*DAY_PARTS, *(flags[s] for s in DAY_PARTS)]
    traits = [[*fixed, *compress(TRAITS, sliced)] for sliced in product((1, 0), repeat=2)]
    buyers = (
        patterns.select("day.*", *TRAITS, "buyers")
        .groupingSets(traits, *fixed, *TRAITS)
        .agg(F.sum("buyers").alias("buyers"), *[F.grouping(s).alias(flags[s]) for s in TRAITS])
    )
    both = added.unionByName(buyers, allowMissingColumns=True).groupBy(*SLICERS, *flags.values())
    sliced_by = F.concat_ws(",", *[F.when(F.col(f) == 0, F.lit(s)) for s, f in flags.items()])
    return both.agg(*[F.max(m).alias(m) for m in ("buyers", "orders", "revenue")]).select(
        sliced_by.alias("sliced_by"), *SLICERS, "buyers", "orders", F.col("revenue").cast("double").alias("revenue")
    )


def cube_slice(cube: DataFrame, *slicers: str) -> DataFrame:
    """Figures of one way to slice: these columns, ``buyers``, ``orders`` and ``revenue``."""
    return cube.filter(F.col("sliced_by") == ",".join(slicers)).select(*slicers, "buyers", "orders", "revenue")


def tables_from_cube(cube: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's tables of buyers, orders and revenue, read off the finished figures."""
    segments = cube_slice(cube, "Segment")
    everyone = F.sum("buyers").over(Window.partitionBy())  # over one row for each segment
    states = cube_slice(cube, "customer_state").select("customer_state", "buyers")
    months = cube_slice(cube, "order_year", "order_month", "customer_state")
    return {
        "buyer_count": cube_slice(cube).select("buyers"),
        "segment_share": segments.select("Segment", F.col("buyers").alias("customers"), (F.col("buyers") / everyone).alias("share")),
        "segment_revenue": segments.withColumn("revenue_per_buyer", F.col("revenue") / F.col("buyers")),
        "customers_by_state": states.orderBy(F.desc("buyers"), F.col("customer_state").asc_nulls_last()),
        "monthly_revenue_by_state": months.select("order_year", "order_month", "customer_state", "orders", "buyers", "revenue"),
    }


def write_cube(orders: DataFrame, dashboard_root: str) -> DataFrame:
    """Write the buyer patterns and the cube of ``order_cells``, replacing earlier ones; returns the cube."""
    write_table(buyer_patterns(orders), table_path(dashboard_root, "buyer_patterns"))
    path = write_table(dashboard_cube(orders), table_path(dashboard_root, "dashboard_cube"))
    return orders.sparkSession.read.parquet(path)


def dashboard_cube_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the cube and the buyer patterns of one source, replacing earlier ones; returns the cube."""
    root = root or source_folder(spark, source_dir, "build")
    clean = clean_tables(spark, source_dir)
    orders = written(order_cells(analysis_from_clean(clean, ["order_id", "buyer", *SLICERS]), clean.payments), "order_cells")
    return write_cube(orders, f"{root}/dashboard")
