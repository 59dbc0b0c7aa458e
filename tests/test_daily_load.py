"""Deliveries loaded one after the other give the tables of a build over all rows."""

import pytest
from pyspark.sql import functions as F
from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.tables import refresh_fact_partitions, write_fact


def deliveries(raw, cuts):
    """Rows dealt over deliveries by a hash, so any of them can hold rows of any day and any key."""
    shares = [0, *cuts, 100]
    for low, high in zip(shares, shares[1:]):
        draw = F.pmod(F.xxhash64(F.lit(7), "*"), F.lit(100))
        yield {name: raw[name].filter((draw >= low) & (draw < high)) for name in RAW_TABLES}


def rows_of(df, *drop):
    return sorted(map(str, df.drop(*drop).collect()))


def test_few_partitions_are_replaced_without_moving_rows(spark, scratch):
    """All rows are made up for the test."""
    path = f"{scratch}/table"
    write_fact(spark.createDataFrame([("a", 0), ("b", 1), ("c", 1)], "order_id string, load int"), path, ["load"])
    news = spark.createDataFrame([("d", 1), ("e", 2)], "order_id string, load int").repartition(2)
    refresh_fact_partitions(news, path, ["load"], gathered=False)
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {("a", 0), ("d", 1), ("e", 2)}
