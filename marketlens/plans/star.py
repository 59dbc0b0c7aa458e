"""The star schema: product price history, person dimension, calendar and sales fact.

Two shapes of the same facts are offered:

- ``sales_lines`` and ``with_versions`` keep natural keys (person id, product version) and
  carry the dimension attributes reports need (segment, state, category, version
  price).  They need no global numbering, so reports over it scale with the
  data and never sort it globally.
- ``fact_sales`` adds the dense surrogate keys of the warehouse tables
  (``sales_key``, ``cust_key``, ``product_key``) using the distributed rank.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import date_key
from marketlens.functions.ids import id_text, with_id_texts, with_packed_ids
from marketlens.operators.asof import version_on_day
from marketlens.operators.ranking import with_global_rank
from marketlens.operators.scd import scd2_versions
from marketlens.plans.cleaning import CleanTables, clean_tables
from marketlens.plans.rfm import home_location, located_scores, paying_people
from marketlens.session import written

PRODUCT_ATTRIBUTES = (
    "product_category_name",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
VERSION_KEY = ("product_id", "dw_start_date", "product_price")


# ---- product price history -----------------------------------------------------------

def price_observations(items: DataFrame, orders: DataFrame) -> DataFrame:
    """(product_id, purchase date, price) of every clean line of a clean order, any status."""
    dated = orders.select("order_id", F.to_date("order_purchase_timestamp").alias("price_date"))
    return items.select("order_id", "product_id", "price").join(dated, "order_id").select(
        "product_id", "price_date", F.col("price").alias("product_price")
    )


def price_history(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Price versions per product with inclusive start and end dates (decimal price)."""
    return scd2_versions(price_observations(items, orders), "product_id", "price_date", "product_price")


def product_versions(clean: CleanTables) -> DataFrame:
    """Versions with the product's current cleaned attributes (null when not in the catalogue)."""
    versions = price_history(with_packed_ids(clean.items), with_packed_ids(clean.orders))
    attrs = with_packed_ids(clean.products.select("product_id", *PRODUCT_ATTRIBUTES))
    return with_id_texts(versions.join(attrs, "product_id", "left"))


def dim_product(versions: DataFrame) -> DataFrame:
    """Warehouse product dimension: dense ``product_key`` by (product, start, price), price as double."""
    packed = with_packed_ids(versions)
    product, *rest = VERSION_KEY
    return product_rows(with_id_texts(with_global_rank(packed, [id_text(packed, product), *rest], "product_key")))


def product_rows(keyed: DataFrame) -> DataFrame:
    """Columns of the product dimension, from versions with ``product_key``."""
    return keyed.select(
        "product_key",
        "product_id",
        *PRODUCT_ATTRIBUTES,
        F.col("product_price").cast("double").alias("product_price"),
        "dw_start_date",
        "dw_end_date",
    )


# ---- people --------------------------------------------------------------------------

def person_dimension(clean: CleanTables) -> DataFrame:
    """Scored people with home location (natural key ``customer_unique_id``, no surrogate)."""
    return located_scores(clean)


def located_people(clean: CleanTables) -> DataFrame:
    """The same people with their home location, without scores and so without any ranking."""
    return paying_people(clean).join(home_location(clean.customers), "customer_unique_id")


def dim_customer(people: DataFrame) -> DataFrame:
    """Warehouse customer dimension: dense ``cust_key`` in person-id order."""
    packed = with_packed_ids(people)
    return customer_rows(with_id_texts(with_global_rank(packed, [id_text(packed, "customer_unique_id")], "cust_key")))


def customer_rows(keyed: DataFrame) -> DataFrame:
    """Columns of the customer dimension, from scored people with ``cust_key``."""
    return keyed.select(
        F.col("cust_key").cast("int").alias("cust_key"),
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "recency",
        "frequency",
        F.col("monetary").cast("double").alias("monetary"),
        "recency_score",
        "frequency_score",
        "monetary_score",
        "RFM_SCORE",
        "Segment",
    )


# ---- calendar ------------------------------------------------------------------------

def calendar(orders: DataFrame) -> DataFrame:
    """Every day of the whole years spanned by the purchases, with its key and parts.

    Built lazily from the one-row min/max aggregate; a calendar has a few
    hundred rows per year, so one generator task is enough.
    """
    bounds = orders.agg(
        F.min(F.year("order_purchase_timestamp")).alias("y0"),
        F.max(F.year("order_purchase_timestamp")).alias("y1"),
    ).filter(F.col("y0").isNotNull())
    days = bounds.select(
        F.explode(F.sequence(F.make_date("y0", F.lit(1), F.lit(1)), F.make_date("y1", F.lit(12), F.lit(31)))).alias("full_date")
    )
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
    )


# ---- sales ---------------------------------------------------------------------------

def keyed_orders(clean: CleanTables, people: DataFrame, person_cols: list[str]) -> DataFrame:
    """Clean orders of scored people (any status) with person columns and the first payment.

    Everything here is one row per order (times the rare conflicting first
    payments), so the line-level join that follows touches each line once.
    """
    # Owners first: their rows are shorter than those of orders, which then move once less.
    owners = clean.customers.select("customer_id", "customer_unique_id").join(
        people.select("customer_unique_id", *person_cols), "customer_unique_id"
    )
    first_payment = clean.payments.filter(F.col("payment_sequential") == 1).select(
        "order_id", "payment_value", "payment_type"
    )
    return (
        clean.orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
        .join(owners, "customer_id")
        .join(first_payment, "order_id", "left")
        .withColumn("purchase_date", F.to_date("order_purchase_timestamp"))
        .drop("customer_id")
    )


def sales_lines(clean: CleanTables, people: DataFrame, person_cols: list[str]) -> DataFrame:
    """One row per clean line of an order of a scored person, without a product version."""
    lines = clean.items.select("order_id", "order_item_id", "product_id", "price", "freight_value")
    return lines.join(keyed_orders(clean, people, person_cols), "order_id")


def with_versions(lines: DataFrame, versions: DataFrame, version_cols: list[str]) -> DataFrame:
    """``lines`` with columns of their product's version on the purchase day.

    ``versions`` must hold one row per product version.  Lines whose product has
    no version on that day are dropped (every sold line has one by construction).
    The lines come from the largest join and are written, as the lookup reads
    their days before their rows, so they should hold only what is needed later.
    """
    return version_on_day(written(lines, "sales_lines"), versions, "product_id", "purchase_date", version_cols)


def keyed_sales(clean: CleanTables, people: DataFrame, products: DataFrame) -> DataFrame:
    """Rows of the fact with ``cust_key`` and ``product_key``, one per clean line of an order of a scored person.

    ``people`` must hold one row per ``customer_unique_id``.  Ids in the result are packed.
    """
    clean = CleanTables(*map(with_packed_ids, clean.by_zone_name().values()))
    lines = sales_lines(clean, with_packed_ids(people), ["cust_key"]).drop("customer_unique_id", "order_purchase_timestamp")
    return with_versions(lines, with_packed_ids(products), ["product_key"])


def fact_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Columns of the warehouse fact after ``keys``, from sales rows with ``cust_key`` and ``product_key``."""
    return rows.select(
        *keys,
        "order_id",
        "cust_key",
        "product_key",
        date_key("purchase_date").alias("order_purchase_date_key"),
        "order_status",
        F.col("price").cast("double").alias("price"),
        F.col("freight_value").cast("double").alias("freight_value"),
        F.col("payment_value").cast("double").alias("payment_value"),
        "payment_type",
        F.year("purchase_date").alias("order_year"),
        F.month("purchase_date").alias("order_month"),
    )


def fact_sales(rows: DataFrame) -> DataFrame:
    """Warehouse fact with a dense ``sales_key`` in order of order id and line."""
    # Sorting moves and writes whole rows, so they are cut to the fact's columns first.
    facts = fact_rows(rows, "order_item_id")
    keyed = with_global_rank(facts, [id_text(facts, "order_id"), "order_item_id", "payment_value", "payment_type"], "sales_key")
    return with_id_texts(keyed).select("sales_key", *[c for c in facts.columns if c != "order_item_id"])


@dataclass
class Star:
    """All warehouse tables of one build, as lazy frames over materialised dimensions."""

    dim_product: DataFrame
    dim_customer: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame


def clean_once(clean: CleanTables) -> CleanTables:
    """The clean tables, written with the columns that the star schema reads.

    Dimensions, price history and sales each read most of them, and cleaning
    exchanges whole raw rows.
    """
    columns = {
        "customers": ["customer_id", "customer_unique_id", "customer_city", "customer_state"],
        "products": ["product_id", *PRODUCT_ATTRIBUTES],
        "orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
        "order_items": ["order_id", "order_item_id", "product_id", "price", "freight_value"],
        "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_value"],
    }
    return CleanTables(*(written(df.select(*columns[name]), f"clean_{name}") for name, df in clean.by_zone_name().items()))


def build_star(clean: CleanTables) -> Star:
    """Dimensions with surrogate keys and the keyed fact.

    Keys are computed once, as ranked rows are written.
    """
    products = dim_product(product_versions(clean))
    customers = dim_customer(person_dimension(clean))
    return Star(products, customers, calendar(clean.orders), fact_sales(keyed_sales(clean, customers, products)))


# ---- jobs (lazy results; the *_build jobs in ``warehouse`` write them) ------------------

def price_scd2_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean_tables(spark, source_dir)
    return price_history(c.items, c.orders).select("product_id", "product_price", "dw_start_date", "dw_end_date")


# ---- dimension audits --------------------------------------------------------------------

def version_audit(versions: DataFrame) -> DataFrame:
    """Versions, products, empty versions, overlapping pairs and gaps of a product dimension.

    Overlapping pairs are counted without pairing rows: among non-empty
    versions of a product in start order, version j overlaps
    ``(j - 1) - #{versions ending before j starts}`` earlier ones.  Both counts
    come from one key-partitioned window over open and close events.
    """
    from pyspark.sql import Window

    nonempty = versions.filter(F.col("dw_end_date") >= F.col("dw_start_date")).select(
        "product_id", "dw_start_date", "dw_end_date", "product_price"
    )
    opens = nonempty.select("product_id", F.col("dw_start_date").alias("day"), F.lit(1).alias("kind"), "product_price")
    closes = nonempty.select(
        "product_id", F.date_add("dw_end_date", 1).alias("day"), F.lit(0).alias("kind"), F.lit(None).cast(versions.schema["product_price"].dataType).alias("product_price")
    )
    w = Window.partitionBy("product_id").orderBy("day", "kind", "product_price").rowsBetween(Window.unboundedPreceding, 0)
    events = opens.unionByName(closes).select(
        "kind",
        F.sum(F.col("kind")).over(w).alias("opened"),
        F.sum(1 - F.col("kind")).over(w).alias("closed"),
    )
    overlaps = events.filter(F.col("kind") == 1).agg(
        F.coalesce(F.sum(F.col("opened") - 1 - F.col("closed")), F.lit(0)).cast("long").alias("overlap_pairs")
    )
    seq = Window.partitionBy("product_id").orderBy("dw_start_date", "product_price")
    gaps = (
        nonempty.withColumn("__prev_end", F.lag("dw_end_date").over(seq))
        .agg(F.count(F.when(F.col("dw_start_date") > F.date_add("__prev_end", 1), 1)).cast("long").alias("gap_pairs"))
    )
    totals = versions.agg(
        F.count(F.lit(1)).alias("version_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.count(F.when(F.col("dw_end_date") < F.col("dw_start_date"), 1)).cast("long").alias("empty_versions"),
    )
    # Three single-row aggregates side by side.
    return totals.crossJoin(overlaps).crossJoin(gaps)


def price_change_summary(versions: DataFrame) -> DataFrame:
    """Per category: sold products, versions, and products with more than one version."""
    per_product = versions.groupBy("product_category_name", "product_id").agg(F.count(F.lit(1)).alias("__v"))
    return per_product.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("__v").cast("long").alias("versions"),
        F.count(F.when(F.col("__v") > 1, 1)).cast("long").alias("changed_products"),
    )


def price_version_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return version_audit(product_versions(clean_tables(spark, source_dir)))


def price_change_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_change_summary(product_versions(clean_tables(spark, source_dir)))
