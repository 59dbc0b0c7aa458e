"""Packed ids: any text comes back, and digests take half the room in exchanges."""

from pyspark.sql import functions as F

from marketlens.functions.ids import with_id_texts, with_packed_ids

DIGEST = "0123456789abcdef" * 2


def test_every_id_comes_back_and_only_equal_ids_are_equal(spark):
    # Made-up ids, most of them just not a digest.
    ids = [DIGEST, DIGEST.upper(), DIGEST + "\n", DIGEST[:-1], DIGEST + "0", "", " ", "a" * 15, "ä" * 8, "\0" * 17, "\0" * 16 + "x", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "n int, order_id string")
    packed = with_packed_ids(df)
    assert with_packed_ids(packed).schema == packed.schema
    assert [r.order_id for r in with_id_texts(packed).orderBy("n").collect()] == ids
    assert packed.select("order_id").distinct().count() == len(ids)
    assert packed.filter("n = 0").select(F.length("order_id")).first()[0] == 16
