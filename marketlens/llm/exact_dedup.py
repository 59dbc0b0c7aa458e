"""Exact de-duplication by sorting contents.

Texts equal after lower-casing A-Z are copies.  Sampled splitters cut the rows
into ranges of normalised content, each range is sorted (on disk where memory
is short), which puts equal texts side by side, and neighbours are compared in
full.  Splitters hold only the head of a text and its digest, so what the
sample brings to the driver does not grow with text length.

A text with so many copies that they would fill a range by themselves is cut
into chunks by id.  Such texts show up in a row sample; each chunk elects its
survivor by the same sort, and the chunks' survivors are then compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.text import fold_ascii, kept_by, read_documents

HEAD_CHARS = 32
ADDED = ["text_sha256", "keep_id", "group_size", "kept"]
#: Sampled rows for each range; a content with half of that share is cut into chunks.
SAMPLES_PER_RANGE = 100


def _heavy_contents(docs: DataFrame, id_col: str, text_col: str, ranges: int) -> list[str]:
    """Digests of texts that hold more than about half a range: at most two for each range."""
    rows = docs.select(F.count(F.lit(1))).first()[0]
    fraction = min(1.0, SAMPLES_PER_RANGE * ranges / max(rows, 1))
    enough = max(2, int(fraction * rows / ranges / 2))
    sampled = docs.sample(fraction=fraction, seed=11).groupBy(F.sha2(fold_ascii(F.col(text_col)), 256).alias("digest"))
    return [r["digest"] for r in sampled.count().filter(F.col("count") > enough).collect()]


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept`` for every row.

    Of equal texts the row with the largest id stays.  Null and empty texts are
    equal.  Null ids count as smallest; where rows share text and id, exactly
    one of them stays.  Columns of those four names are replaced.  An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop(*ADDED)
    heavy = _heavy_contents(docs, id_col, text_col, ranges)
    digest = F.sha2(fold_ascii(F.col(text_col)), 256)
    chunk = F.when(digest.isin(heavy), F.pmod(F.xxhash64(id_col), F.lit(ranges))).otherwise(0)
    # A constant chunk would hide from Spark that the ranges already hold equal texts together.
    range_key = ["__head", "text_sha256", "__chunk"] if heavy else ["__head", "text_sha256"]

    def chunks_sorted(rows: DataFrame) -> DataFrame:
        keyed = (
            rows.withColumn("__head", F.left(fold_ascii(F.col(text_col)), F.lit(HEAD_CHARS)))
            .withColumn("text_sha256", digest)
            .withColumn("__chunk", chunk)
            .repartitionByRange(*range_key)
            .withColumn("__content", fold_ascii(F.col(text_col)))
        )
        # The full content is part of the key: after the sort, each row is compared with the one before it.
        copies = Window.partitionBy(*range_key, "__content").orderBy(F.col(id_col).desc_nulls_last())
        whole = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return keyed.select(
            *rows.columns,
            "text_sha256",
            F.first(id_col).over(whole).alias("keep_id"),
            F.count(F.lit(1)).over(whole).alias("group_size"),
            (F.row_number().over(copies) == 1).alias("kept"),
        )

    marked = chunks_sorted(docs)
    if heavy:
        # One row per chunk of a heavy content reaches this sum, and one row per heavy content the broadcast.
        survivors = chunks_sorted(docs.select(id_col, text_col).filter(digest.isin(heavy))).filter("kept")
        final = survivors.groupBy("text_sha256").agg(
            F.max("keep_id").alias("__keep"), F.sum("group_size").alias("__size")
        )
        marked = (
            marked.join(F.broadcast(final), "text_sha256", "left")
            .withColumn("kept", F.col("kept") & (F.col("__size").isNull() | F.col("keep_id").eqNullSafe(F.col("__keep"))))
            .withColumn("keep_id", F.when(F.col("__size").isNull(), F.col("keep_id")).otherwise(F.col("__keep")))
            .withColumn("group_size", F.coalesce("__size", "group_size"))
        )
    return marked.select(*docs.columns, *ADDED)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each distinct text, with its columns unchanged."""
    return kept_by(docs, lambda d: mark_copies(d, id_col, text_col), "kept", ADDED)


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: which copy of its text stays, and how many copies there are."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
