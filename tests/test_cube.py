"""Buyers of any slice, counted from purchase patterns."""

import random

from pyspark.sql import functions as F

from marketlens.plans.cube import buyer_patterns, sliced_buyers
from marketlens.plans.dashboard import slice_frame


def test_buyers_of_any_slice(spark):
    rnd = random.Random(2)
    people = [(b, rnd.choice(("Champions", "Others")), rnd.choice(("SP", "RJ", None))) for b in range(200)]
    orders = [(i, *rnd.choice(people), rnd.choice((2017, 2018)), rnd.randint(1, 12)) for i in range(600)]
    df = spark.createDataFrame(orders, "order_id int, buyer int, Segment string, customer_state string, order_year int, order_month int").cache()
    patterns = buyer_patterns(df).cache()
    for cut in (
        {},
        {"years": [2018]},
        {"months": [1, 2]},
        {"years": [2017], "months": [12], "states": ["SP"]},
        {"years": [2016]},
        {"segments": ["Others"], "months": [5]},
    ):
        expected = slice_frame(df, **cut).agg(F.count_distinct("buyer")).first()[0]
        assert sliced_buyers(patterns, **cut).first()[0] == expected
