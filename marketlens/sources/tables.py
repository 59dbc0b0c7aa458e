"""Reading and writing zone tables.

All readers apply a declared schema; all writers replace the target's earlier
contents, so a rerun of any job leaves the same table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.ids import with_id_texts, with_packed_ids
from marketlens.sources.schemas import FACT_PARTITION_COLUMNS, RAW_TABLES, SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a single-table Parquet dataset under a zone folder."""
    root = root.rstrip("/")
    return f"{root}/{name}.parquet" if not name.endswith(".parquet") else f"{root}/{name}"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table from Parquet, typed by its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))


class RawTables:
    """Lazy access to the five source tables of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        from marketlens.session import ensure_checkpoint_dir

        # Jobs cut lineage with checkpoints; make sure the session has a folder for them.
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self["raw_customers"]

    @property
    def products(self) -> DataFrame:
        return self["raw_products"]

    @property
    def orders(self) -> DataFrame:
        return self["raw_orders"]

    @property
    def items(self) -> DataFrame:
        return self["raw_order_items"]

    @property
    def payments(self) -> DataFrame:
        return self["raw_order_payments"]

    def all(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in RAW_TABLES}


def read_zone(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table written by one of the jobs (raw, clean or warehouse zone)."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def write_fact(df: DataFrame, path: str, partition_columns=FACT_PARTITION_COLUMNS) -> str:
    """Replace a fact table, one folder per (year, month).

    ``rebalance`` on the partition columns gives each output partition a few
    evenly sized files instead of one file per task and partition value; on a
    large cluster that avoids millions of tiny files.
    """
    cols = list(partition_columns)
    (
        with_id_texts(with_packed_ids(df).hint("rebalance", *cols))
        .write.mode("overwrite")
        .option("compression", "zstd")
        .partitionBy(*cols)
        .parquet(path)
    )
    return path


def refresh_fact_partitions(df: DataFrame, path: str, partition_columns=FACT_PARTITION_COLUMNS, gathered: bool = True) -> str:
    """Rewrite only the partitions present in ``df`` (dynamic partition overwrite).

    Rows are ``gathered`` by partition first, as in ``write_fact``; for very few
    partitions that moves all rows and saves hardly any files.
    """
    cols = list(partition_columns)
    rows = with_id_texts(with_packed_ids(df).hint("rebalance", *cols)) if gathered else df
    (
        rows.write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )
    return path


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name", count_col: str = "row_count") -> DataFrame:
    """One row per named table with its row count, computed as one union of aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
