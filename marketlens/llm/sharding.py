"""Uniform shuffle into shards of exact sizes.

Rows are first dealt to virtual source blocks by a hash.  How many rows each
source block sends to each target block is drawn exactly, as one row of a
hypergeometric matrix with the blocks' sizes as margins.  A block's rows are
put in random order and cut by those counts, exchanged, and put in random order
again.  Every order of the rows is as likely as any other, and shard sizes
differ by one row at most.

The matrix is never held as a whole: a task derives its own row by halving the
range of source blocks, with a random generator seeded by the range, so all
tasks draw the same matrix and a repeated task draws the same row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.text import read_documents


def even_sizes(total: int, parts: int) -> np.ndarray:
    """``total`` cut into ``parts`` whole numbers that differ by one at most, larger ones first."""
    return np.full(parts, total // parts, dtype=np.int64) + (np.arange(parts) < total % parts)


def _draw(rng: np.random.Generator, left: np.ndarray, take: int) -> np.ndarray:
    """How many of ``take`` rows drawn without replacement fall to each target with ``left`` places.

    Each place is first taken with the same probability, which leaves the number
    taken off by about the square root of the places.  Places drawn evenly from
    those taken, or from those free, make up for that, so every set of ``take``
    places is exactly as likely as any other, at any size.
    """
    taken = rng.binomial(left, min(1.0, take / max(1, int(left.sum()))))
    missing = take - int(taken.sum())
    ends = np.cumsum(left - taken if missing > 0 else taken)
    places = rng.choice(int(ends[-1]), abs(missing), replace=False, shuffle=False) if missing else np.zeros(0, dtype=np.int64)
    moved = np.bincount(np.searchsorted(ends, places, side="right"), minlength=len(left))
    return taken + np.sign(missing) * moved


def matrix_row(sources: np.ndarray, targets: np.ndarray, block: int, seed: int) -> np.ndarray:
    """Rows that source ``block`` sends to each target, given all blocks' sizes."""
    low, high, left = 0, len(sources), targets
    ahead = np.concatenate([[0], np.cumsum(sources)])
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        first = _draw(rng, left, int(ahead[middle] - ahead[low]))
        low, high, left = (low, middle, first) if block < middle else (middle, high, left - first)
    return left


def shard(docs: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place there, gapless from 0.

    Repeated rows and rows with nulls are rows like any other.  With fewer rows
    than shards, the last shards stay empty; an empty table gives an empty
    result.  Columns named ``shard`` and ``slot`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_shard = -(-blocks // shards)

    def draw(purpose: int):
        return F.xxhash64(F.lit(seed), F.lit(purpose), *docs.columns)

    # One number for each block reaches the driver.
    counted = docs.groupBy(F.pmod(draw(0), F.lit(blocks)).cast("int").alias("block")).count().collect()
    sources = np.zeros(blocks, dtype=np.int64)
    for row in counted:
        sources[row["block"]] = row["count"]
    shard_sizes = even_sizes(int(sources.sum()), shards)
    targets = np.concatenate([even_sizes(int(n), per_shard) for n in shard_sizes])
    starts = np.concatenate([np.cumsum(even_sizes(int(n), per_shard)) - even_sizes(int(n), per_shard) for n in shard_sizes])

    @F.pandas_udf("struct<target:int,start:long>")
    def target_of(block: pd.Series, place: pd.Series) -> pd.DataFrame:
        target = np.zeros(len(block), dtype=np.int32)
        for b, rows in block.groupby(block).indices.items():
            ends = np.cumsum(matrix_row(sources, targets, int(b), seed))
            target[rows] = np.searchsorted(ends, place.to_numpy()[rows], side="right")
        return pd.DataFrame({"target": target, "start": starts[target]})

    locally = Window.partitionBy("__block").orderBy("__order")
    sent = (
        docs.withColumn("__block", F.pmod(draw(0), F.lit(blocks)).cast("int"))
        .withColumn("__order", draw(1))
        .withColumn("__place", F.row_number().over(locally) - 1)
        .withColumn("__to", target_of("__block", "__place"))
        .withColumn("__target", F.col("__to.target"))
        .withColumn("__start", F.col("__to.start"))
        .withColumn("__order", draw(2))
        .drop("__to", "__block", "__place")
    )
    arrived = Window.partitionBy("__target").orderBy("__order")
    return sent.select(
        *docs.columns,
        F.floor(F.col("__target") / per_shard).cast("int").alias("shard"),
        (F.col("__start") + F.row_number().over(arrived) - 1).alias("slot"),
    )


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of the text that was moved there."""
    text = F.coalesce("text", F.lit(""))
    return shard(read_documents(spark, folder)).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
