"""The late-delivery model: state numbers, class balance, held-out scores."""

import pytest
from pyspark.errors import PySparkException

from marketlens.plans import delivery


def test_states_are_numbered_by_frequency_then_name(spark):
    states = ["b", "a", "c", "c", "c", "a", "b", None]
    features = spark.createDataFrame([(s,) for s in states], "customer_state string")
    got = delivery.state_index(features, delivery.fit_state_indexer(features)).collect()
    assert {r.customer_state: (r.state_index, r.rows) for r in got} == {"c": (0, 3), "a": (1, 2), "b": (2, 2), None: (3, 1)}


def test_one_class_is_an_error(spark):
    with pytest.raises(PySparkException, match="exactly two classes"):
        delivery.class_balance(spark.createDataFrame([(1,), (1,)], "is_late int")).collect()


def test_every_core_trains_on_an_even_share(spark):
    split = spark.range(4000).selectExpr("cast(id as string) as order_id", "id % 4 > 0 as in_train").coalesce(1)
    shares = [len(rows) for rows in delivery.training_rows(split).rdd.glom().collect()]
    assert sum(shares) == 3000 and len(shares) == spark.sparkContext.defaultParallelism
    assert max(shares) <= 1.5 * 3000 / len(shares)
