"""Generic operators against brute-force versions on small frames built here, odd rows included."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.asof import version_on_day
from marketlens.operators.dedupe import first_per_key
from marketlens.operators.ranking import ntile_of_rank, with_global_ranks
from marketlens.operators.scd import scd2_versions
from marketlens.plans.rfm import SEGMENT_RULES, segment_of
from marketlens.plans.star import version_audit


def test_global_rank_equals_row_number_and_ntile(spark):
    rnd = random.Random(3)
    rows = [(f"k{i:03d}", rnd.choice([None, 1, 2, 2, 3]), rnd.choice([None, "a", "b"])) for i in range(97)]
    df = spark.createDataFrame(rows, "id string, v int, s string").repartition(5)
    ranked = with_global_ranks(df, {"r1": ["v", "id"], "r2": ["s", "v", "id"]}, total_col="n")
    ranked = ranked.withColumn("t", ntile_of_rank("r1", "n", 5))
    w1 = Window.orderBy(F.col("v").asc_nulls_last(), "id")
    w2 = Window.orderBy(F.col("s").asc_nulls_last(), F.col("v").asc_nulls_last(), "id")
    expected = df.select(
        "id", F.row_number().over(w1).alias("r1"), F.row_number().over(w2).alias("r2"), F.ntile(5).over(w1).alias("t")
    )
    assert sorted(ranked.select("id", "r1", "r2", "t").collect()) == sorted(expected.collect())


def test_ntile_formula_matches_builtin_for_small_counts(spark):
    for n in range(1, 23):
        df = spark.range(n).withColumn("n", F.lit(n))
        got = df.select((F.col("id") + 1).alias("r"), ntile_of_rank(F.col("id") + 1, "n", 5).alias("t"))
        want = df.select((F.col("id") + 1).alias("r"), F.ntile(5).over(Window.orderBy("id")).alias("t"))
        assert sorted(got.collect()) == sorted(want.collect())


def test_first_per_key_is_order_independent(spark):
    rows = [("a", 2, None), ("a", 1, "z"), ("a", 1, None), (None, 5, "x"), (None, 4, "y"), ("b", None, "q"), ("b", 3, "q")]
    schema = "k string, x int, y string"
    a = first_per_key(spark.createDataFrame(rows, schema), ["k"]).collect()
    b = first_per_key(spark.createDataFrame(list(reversed(rows)), schema).repartition(3), ["k"]).collect()
    assert sorted(a, key=str) == sorted(b, key=str)
    assert sorted(a, key=str) == sorted([("a", 1, "z"), (None, 4, "y"), ("b", 3, "q")], key=str)


def _d(s):
    return dt.date.fromisoformat(s)


def test_scd2_versions_on_hand_built_history(spark):
    obs = [
        ("p1", _d("2017-01-01"), Decimal("10.00")),
        ("p1", _d("2017-03-01"), Decimal("12.00")),
        ("p1", _d("2017-03-01"), Decimal("15.00")),
        ("p1", _d("2017-04-10"), Decimal("15.00")),
        ("p1", _d("2017-04-10"), Decimal("15.00")),
        ("p1", _d("2017-05-01"), Decimal("10.00")),
        ("p2", _d("2017-01-01"), Decimal("20.00")),
    ]
    df = spark.createDataFrame(obs, "product_id string, d date, price decimal(10,2)")
    got = sorted(scd2_versions(df, "product_id", "d", "price").collect())
    open_end = _d("9999-12-31")
    assert [tuple(r) for r in got] == [
        ("p1", Decimal("10.00"), _d("2017-01-01"), _d("2017-02-28")),
        ("p1", Decimal("10.00"), _d("2017-05-01"), open_end),
        ("p1", Decimal("12.00"), _d("2017-03-01"), _d("2017-02-28")),
        ("p1", Decimal("15.00"), _d("2017-03-01"), _d("2017-04-30")),
        ("p2", Decimal("20.00"), _d("2017-01-01"), open_end),
    ]


def test_version_on_day_matches_range_join(spark):
    versions = spark.createDataFrame(
        [("p", 1, _d("2020-01-01"), _d("2020-01-09")), ("p", 2, _d("2020-01-10"), _d("9999-12-31")),
         ("q", 3, _d("2020-01-05"), _d("2020-01-04"))],
        "pid string, key int, s date, e date",
    )
    rows = spark.createDataFrame(
        [("p", _d("2020-01-03"), 1), ("p", _d("2020-01-10"), 2), ("p", _d("2020-01-10"), 3), ("q", _d("2020-01-05"), 4),
         ("r", _d("2020-01-01"), 5)],
        "pid string, day date, id int",
    )
    got = version_on_day(rows, versions, "pid", "day", ["key"], "s", "e").select("id", "key").collect()
    brute = rows.join(versions, (rows.pid == versions.pid) & rows.day.between(versions.s, versions.e)).select("id", "key")
    assert sorted(got) == sorted(brute.collect())


def test_version_audit_counts_overlaps_like_pairwise_check(spark):
    rows = [
        ("a", _d("2020-01-01"), _d("2020-01-10"), Decimal("1")),
        ("a", _d("2020-01-05"), _d("2020-01-06"), Decimal("2")),
        ("a", _d("2020-01-06"), _d("2020-01-20"), Decimal("3")),
        ("a", _d("2020-01-25"), _d("2020-01-30"), Decimal("4")),
        ("a", _d("2020-02-02"), _d("2020-02-01"), Decimal("5")),
        ("b", _d("2020-01-01"), _d("2020-01-31"), Decimal("1")),
        ("b", _d("2020-02-01"), _d("9999-12-31"), Decimal("2")),
    ]
    df = spark.createDataFrame(rows, "product_id string, dw_start_date date, dw_end_date date, product_price decimal(10,2)")
    got = version_audit(df).collect()[0]
    nonempty = [r for r in rows if r[2] >= r[1]]
    pairs = sum(
        1
        for i, x in enumerate(nonempty)
        for y in nonempty[i + 1:]
        if x[0] == y[0] and x[1] <= y[2] and y[1] <= x[2]
    )
    assert got.overlap_pairs == pairs == 3
    assert got.empty_versions == 1 and got.version_count == 7 and got.product_count == 2
    assert got.gap_pairs == 1


def test_segment_grid_all_25_cells(spark):
    cells = [(r, f) for r in range(1, 6) for f in range(1, 6)]
    df = spark.createDataFrame(cells, "r int, f int").select("r", "f", segment_of(F.col("r"), F.col("f")).alias("s"))
    got = {(row.r, row.f): row.s for row in df.collect()}
    for (r, f), label in got.items():
        expected = next((lab for lab, rs, fs in SEGMENT_RULES if r in rs and f in fs), "Others")
        assert label == expected
    assert got[(5, 4)] == "Champions" and got[(5, 1)] == "New Customers" and got[(2, 5)] == "Others"
