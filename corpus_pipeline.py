"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  ``run`` writes every stage's
result to shared storage, so a later stage never repeats an earlier one's work
and survives the loss of executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import exact_dedup, mixing, near_dedup, packing, quality
from marketlens.session import written

#: Documents count as near copies when they share this many hundredths of their shingles.
NEAR_COPY_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose labelled neighbours are good enough."""
    return quality.drop_poor(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each set of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of near copies."""
    return near_dedup.drop_near_copies(docs, link_percent=NEAR_COPY_PERCENT)


def interleave(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``mix_position``: reading by it holds every source in its share."""
    return mixing.mix(docs).drop("mix_slot", "mix_phase")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of fixed length, in the order of the mixture."""
    # Files are not read in the order in which they were written, so the rows are sorted here.
    return packing.pack(docs.orderBy("mix_position"), os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE))


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_distinct),
    ("near copies", keep_dissimilar),
    ("source mix", interleave),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
