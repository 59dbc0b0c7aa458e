"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import written


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the two columns of ``links``; component is the smallest id reachable.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour.  Rounds grow with the logarithm of the longest
    path.  Links stay in tables on shared storage; the driver only sees a count
    and a checksum, and no join gathers a table there to send it to all tasks:
    links grow with the corpus and take far more memory than their files.  No
    links give an empty result.
    """
    a, b = links.columns
    edges = written(
        links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links"
    )
    before = None
    while (now := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()) != before and now[0]:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least.hint("merge"), "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )
