"""Jobs that write zones and the warehouse, and register it in the catalog.

Every write replaces its target, and every table is a deterministic function
of the raw tables (fixed survivors, dense keys by explicit order), so a job
that stops part-way can simply be run again: the rerun leaves the same tables
an uninterrupted run would, with identical surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.ids import with_packed_ids
from marketlens.plans import dashboard as D
from marketlens.plans import reports as R
from marketlens.plans.analysis import analysis_from_warehouse
from marketlens.plans.cleaning import CleanTables, clean_tables
from marketlens.plans.cube import order_cells, tables_from_cube, write_cube
from marketlens.plans.star import (
    build_star,
    calendar,
    clean_once,
    dim_customer,
    dim_product,
    person_dimension,
    product_versions,
)
from marketlens.session import source_folder, written
from marketlens.sources.schemas import FACT_PARTITION_COLUMNS, RAW_TABLES, ZONE_NAMES
from marketlens.sources.tables import RawTables, row_counts, table_path, write_fact, write_table

WAREHOUSE_TABLES = ("dim_product", "dim_customer", "dim_date", "fact_sales")
DEFAULT_DATABASE = "marketlens_dw"


def default_root(spark: SparkSession, source_dir: str) -> str:
    """Shared folder for one source's zones: stable, so reruns replace the same tables."""
    return source_folder(spark, source_dir, "build")


# ---- clean zone ------------------------------------------------------------------------

def write_clean_zone(spark: SparkSession, raw: RawTables, zone_root: str) -> DataFrame:
    clean = CleanTables.from_raw(raw)
    for name, df in clean.by_zone_name().items():
        write_table(df, table_path(zone_root, name))
    raw_counts = row_counts({ZONE_NAMES[t]: raw[t] for t in RAW_TABLES}, count_col="raw_rows")
    clean_counts = row_counts(
        {name: spark.read.parquet(table_path(zone_root, name)) for name in ZONE_NAMES.values()}, count_col="clean_rows"
    )
    return raw_counts.join(clean_counts, "table_name")


def read_clean_zone(spark: SparkSession, zone_root: str) -> CleanTables:
    t = {name: spark.read.parquet(table_path(zone_root, name)) for name in ZONE_NAMES.values()}
    return CleanTables(t["customers"], t["products"], t["orders"], t["order_items"], t["order_payments"])


def clean_zone_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or default_root(spark, source_dir)
    return write_clean_zone(spark, RawTables(spark, source_dir), f"{root}/clean")


# ---- dimensions and fact -----------------------------------------------------------------

def _written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def dim_product_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or default_root(spark, source_dir)
    path = table_path(f"{root}/warehouse", "dim_product")
    write_table(dim_product(product_versions(clean_tables(spark, source_dir))), path)
    return _written(spark, path)


def dim_customer_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or default_root(spark, source_dir)
    path = table_path(f"{root}/warehouse", "dim_customer")
    write_table(dim_customer(person_dimension(clean_tables(spark, source_dir))), path)
    return _written(spark, path)


def dim_date_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or default_root(spark, source_dir)
    path = table_path(f"{root}/warehouse", "dim_date")
    write_table(calendar(clean_tables(spark, source_dir).orders), path)
    return _written(spark, path)


def write_star(clean: CleanTables, warehouse_root: str) -> dict[str, str]:
    """Write all four warehouse tables; the fact is partitioned by purchase year and month."""
    star = build_star(clean)
    paths = {name: table_path(warehouse_root, name) for name in WAREHOUSE_TABLES}
    write_table(star.dim_product, paths["dim_product"])
    write_table(star.dim_customer, paths["dim_customer"])
    write_table(star.dim_date, paths["dim_date"])
    write_fact(star.fact_sales, paths["fact_sales"])
    return paths


def fact_sales_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or default_root(spark, source_dir)
    paths = write_star(clean_once(clean_tables(spark, source_dir)), f"{root}/warehouse")
    fact = _written(spark, paths["fact_sales"])
    return fact.select(*[f.name for f in fact.schema.fields])


# ---- catalog -----------------------------------------------------------------------------

def _ddl_columns(df: DataFrame, skip: tuple = ()) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in df.schema.fields if f.name not in skip)


def register_warehouse(spark: SparkSession, warehouse_root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Point one external table at each folder, then recover partitions.

    Tables of an earlier source are replaced; their files stay, since the
    tables are external.  Column types come from the written files, so the
    catalog never disagrees with the data.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{warehouse_root}/_catalog/{database}.db'")
    for name in WAREHOUSE_TABLES:
        path = table_path(warehouse_root, name)
        df = spark.read.parquet(path)
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        if name == "fact_sales":
            cols = _ddl_columns(df)
            parts = ", ".join(FACT_PARTITION_COLUMNS)
            spark.sql(
                f"CREATE TABLE `{database}`.`{name}` ({cols}) USING parquet "
                f"PARTITIONED BY ({parts}) LOCATION '{path}'"
            )
            # Partition folders written after the table was created stay invisible until recovered.
            spark.catalog.recoverPartitions(f"`{database}`.`{name}`")
        else:
            spark.sql(
                f"CREATE TABLE `{database}`.`{name}` ({_ddl_columns(df)}) USING parquet LOCATION '{path}'"
            )
        spark.catalog.refreshTable(f"`{database}`.`{name}`")
    return row_counts({name: spark.table(f"`{database}`.`{name}`") for name in WAREHOUSE_TABLES})


def warehouse_register(spark: SparkSession, source_dir: str, root: str | None = None, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Write the star from the current raw tables, register it and count rows via the catalog."""
    root = root or default_root(spark, source_dir)
    wh = f"{root}/warehouse"
    write_star(clean_once(clean_tables(spark, source_dir)), wh)
    return register_warehouse(spark, wh, database)


def star_schema_build(spark: SparkSession, source_dir: str, root: str | None = None, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Raw tables to clean zone to registered star schema.

    Later steps read the written clean zone, not the raw tables, so a restart
    after the clean zone was written repeats no cleaning logic; each step
    replaces its own output and depends only on earlier outputs.
    """
    root = root or default_root(spark, source_dir)
    zone = f"{root}/clean"
    write_clean_zone(spark, RawTables(spark, source_dir), zone)
    wh = f"{root}/warehouse"
    write_star(read_clean_zone(spark, zone), wh)
    register_warehouse(spark, wh, database)
    tables = {name: spark.read.parquet(table_path(zone, name)) for name in ZONE_NAMES.values()}
    tables.update({name: spark.table(f"`{database}`.`{name}`") for name in WAREHOUSE_TABLES})
    return row_counts(tables)


# ---- dashboard tables ---------------------------------------------------------------------

def dashboard_tables(frame: DataFrame, payments: DataFrame, people: DataFrame, cube: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard aggregate as a named frame; those of buyers and orders come from the finished cube."""
    return tables_from_cube(cube) | {
        "total_revenue": D.total_revenue(frame, payments),
        "avg_product_price": D.avg_product_price(frame),
        "avg_freight": D.avg_freight(frame),
        "avg_price_by_category": D.avg_price_by_category(frame),
        "quarterly_revenue": D.quarterly_revenue(frame, payments),
        "category_quarterly_sales": D.category_quarterly_sales(frame),
        "quarterly_orders": R.quarterly_orders(frame),
        "status_breakdown": R.status_breakdown(frame),
        "top_states": R.top_states(people),
    }


def dashboard_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the star, then write each dashboard aggregate from the warehouse tables.

    Returns one row per written aggregate with its row count.
    """
    root = root or default_root(spark, source_dir)
    zone, wh = f"{root}/clean", f"{root}/warehouse"
    write_clean_zone(spark, RawTables(spark, source_dir), zone)
    clean = read_clean_zone(spark, zone)
    write_star(clean, wh)
    # The warehouse frame is read by every aggregate: materialise it once.
    # No dashboard table names an order, so order ids stay packed.
    frame = with_packed_ids(analysis_from_warehouse(spark, wh, clean.orders)).checkpoint(eager=True)
    payments = with_packed_ids(clean.payments)
    people = spark.read.parquet(table_path(wh, "dim_customer"))
    cube = write_cube(written(order_cells(frame, payments), "order_cells"), f"{root}/dashboard")
    out = {"dashboard_cube": cube}
    for name, df in dashboard_tables(frame, payments, people, cube).items():
        path = table_path(f"{root}/dashboard", name)
        write_table(df, path)
        out[name] = spark.read.parquet(path)
    return row_counts(out)
