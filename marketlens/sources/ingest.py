"""Landing source extracts in the raw zone: delimited files and relational tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.schemas import RAW_TABLES, SOURCE_SCHEMAS
from marketlens.sources.tables import row_counts, table_path, write_table

CSV_OPTIONS = {
    "header": "true",
    # Columns are matched by position: the declared schema wins over header names.
    "enforceSchema": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    # Whole seconds, with an optional fraction when the source kept one.
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    # Leading and trailing spaces and tabs are data here, not padding.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# A quoted empty field ("") is the empty string, an unquoted one is null.  The
# reader maps both to its null text, so quoted empties are read as this marker
# and turned back into '' afterwards.
_EMPTY_MARKER = "\u0001<empty>\u0001"


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One delimited extract typed by the table's declared schema (no inference).

    Quoted fields keep their text exactly (case, spaces, tabs, accents); an
    empty unquoted field is null.  Files are split across tasks, so a large
    extract is read in parallel.
    """
    schema = SOURCE_SCHEMAS[table]
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARKER).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def land_raw_zone(spark: SparkSession, extract_dir: str, zone_root: str, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Read ``<extract_dir>/<table>.csv`` for each table and replace the raw zone with it.

    Returns one row per table with the rows landed, counted from the written zone.
    """
    for table in tables:
        write_table(read_csv(spark, f"{extract_dir.rstrip('/')}/{table}.csv", table), table_path(zone_root, table))
    return row_counts({t: spark.read.parquet(table_path(zone_root, t)) for t in tables})


def range_predicates(column: str, bounds: Sequence, include_nulls: bool = True) -> list[str]:
    """WHERE clauses cutting a table into disjoint ranges of ``column`` that together cover it.

    ``bounds`` are sorted split points; the first range is open below and the
    last open above, so no row falls outside, and a final ``IS NULL`` range
    picks up rows whose range column is null (a plain partitioned read would
    drop or misplace them).
    """
    def lit(v) -> str:
        return "'" + str(v).replace("'", "''") + "'" if isinstance(v, (str, dt.date)) else str(v)

    preds = []
    edges = list(bounds)
    if not edges:
        preds.append(f"{column} IS NOT NULL")
    else:
        preds.append(f"{column} < {lit(edges[0])}")
        for lo, hi in zip(edges, edges[1:]):
            preds.append(f"{column} >= {lit(lo)} AND {column} < {lit(hi)}")
        preds.append(f"{column} >= {lit(edges[-1])}")
    if include_nulls:
        preds.append(f"{column} IS NULL")
    return preds


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    bounds: Sequence,
    properties: dict | None = None,
    schema_table: str = "raw_orders",
) -> DataFrame:
    """Read a whole relational table as parallel range reads, one task per predicate.

    Text is kept as stored; columns are cast to the declared schema.
    """
    df = spark.read.jdbc(url, table, predicates=range_predicates(column, bounds), properties={"preferTimestampNTZ": "true", **(properties or {})})
    schema = SOURCE_SCHEMAS[schema_table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def land_jdbc_table(df: DataFrame, zone_root: str, table: str) -> DataFrame:
    path = table_path(zone_root, table)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
