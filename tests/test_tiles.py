"""Tiles by selection equal NTILE over all rows."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.tiles import with_tiles


@pytest.mark.parametrize("people", [0, 1, 3, 5, 7, 500, 1503])
def test_tiles_equal_ntile(spark, people):
    rnd = random.Random(people)
    rows = [
        (rnd.choice(("", "a", "same", "é")) + f"{i:05d}", rnd.choice((1, 1, 1, 1, 2, 900)), Decimal(rnd.randrange(-500, 90000)) / 100)
        for i in range(people)
    ]
    rows = [(None, *rows[0][1:]), *rows[1:]] if people else rows
    df = spark.createDataFrame(rows, "id string, often long, spent decimal(12,2)")
    got = with_tiles(df, {"t_often": "often", "t_spent": "spent"}, "id")
    expected = df
    for column in ("often", "spent"):
        order = Window.orderBy(column, F.col("id").asc_nulls_last())
        expected = expected.withColumn(f"t_{column}", F.ntile(5).over(order))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
