"""Choosing documents that read like a target corpus, by importance resampling over hashed word runs.

Features are all runs of one to three words.  A document is scanned once: its
words, joined by single spaces, give a running CRC at every border of a word.
The CRC of any run then follows from two of these.  The running CRC before the
run, shifted over the run's length, cancels what came before it, as CRCs are
linear over GF(2).

A feature counts for a document by how much more common its bucket is in the
target than in the corpus.  Gumbel noise on the sums turns the highest scores
into a draw without replacement, in proportion to the documents' importance.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import column_bytes, read_documents, slices
from marketlens.operators.ranking import with_global_rank
from marketlens.session import written

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42

#: ASCII letters become lower case and all other ASCII characters but digits become spaces.
NORMALISED = bytes(
    ord(chr(b).lower()) if b >= 128 or chr(b) in string.ascii_letters + string.digits else 32 for b in range(128)
) + bytes(range(128, 256))


class CrcShift:
    """Moves CRC-32 values over any number of bytes, with one table for each digit of that number in base 256."""

    def __init__(self):
        values = np.arange(256, dtype=np.uint32)
        byte = values.copy()
        for _ in range(8):
            byte = byte >> 1 ^ (byte & 1) * np.uint32(0xEDB88320)
        # How each byte of a CRC moves, over no bytes and over one; the bytes' results are added by exclusive or.
        self.unmoved = np.stack([values << np.uint32(shift) for shift in (0, 8, 16, 24)])
        self.unit = self.unmoved >> 8 ^ byte[self.unmoved & 255]
        self.tables: list[np.ndarray] = []

    def _table(self, place: int) -> np.ndarray:
        """[digit, byte of the CRC, value of the byte] for the digit at a place."""
        while len(self.tables) <= place:
            table = [self.unmoved]
            for _ in range(255):
                table.append(self._moved(self.unit, 0, table[-1]))
            self.tables.append(np.stack(table))
            self.unit = self._moved(self.unit, 0, table[-1])
        return self.tables[place]

    @staticmethod
    def _moved(table: np.ndarray, digits: np.ndarray | int, crcs: np.ndarray) -> np.ndarray:
        at = np.int64(1024) * digits
        parts = [table.ravel().take(at + (crcs >> np.uint32(8 * byte) & 255) + 256 * byte) for byte in range(4)]
        return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]

    def over(self, crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        place = 0
        while lengths.any():
            crcs = self._moved(self._table(place), lengths & 255, crcs)
            lengths, place = lengths >> 8, place + 1
        return crcs


def run_buckets(texts: list[bytes], shift: CrcShift) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all word runs, the number of the text that each is from, and the number of words of each text."""
    before: list[int] = []  # running CRC and place where a word starts
    after: list[int] = []  # and where it ends
    lengths: list[int] = []
    counts = []
    for text in texts:
        words = text.translate(NORMALISED).split()
        counts.append(len(words))
        lengths += map(len, words)
        crc = 0
        for word in words:
            before.append(crc)
            crc = crc32(word, crc)
            after.append(crc)
            crc = crc32(b" ", crc)
    starts_crc, ends_crc = np.array(before, dtype=np.uint32), np.array(after, dtype=np.uint32)
    sizes = np.array(lengths, dtype=np.int64)
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    owner = np.repeat(np.arange(len(texts)), counts)
    buckets, owners = [], []
    for words in range(LONGEST_RUN):
        first = np.flatnonzero(owner[words:] == owner[: len(owner) - words])
        last = first + words
        crcs = ends_crc[last] ^ shift.over(starts_crc[first], ends[last] - 1 - starts[first])
        buckets.append(crcs % BUCKETS)
        owners.append(owner[first])
    return np.concatenate(buckets), np.concatenate(owners), np.array(counts, dtype=np.int64)


def bucket_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """(bucket, n): how many word runs of all texts fall into each bucket that any falls into."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift, total = CrcShift(), np.zeros(BUCKETS, dtype=np.int64)
        for batch in slices(batches):
            total += np.bincount(run_buckets(column_bytes(batch, text_col), shift)[0], minlength=BUCKETS)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), pa.array(total[met])], ["bucket", "n"])

    counts = docs.select(text_col).mapInArrow(count, "bucket int, n long")
    return counts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str, target_text_col: str) -> np.ndarray:
    """For each bucket, a thousand times the log of how much more common it is in the target, rounded down.

    Every bucket counts once more than it was met.  The driver reads at most ``BUCKETS`` counts of either table.
    """
    here, there = (dict(map(tuple, bucket_counts(*t).collect())) for t in ((docs, text_col), (target, target_text_col)))
    all_here, all_there = (float(sum(c.values()) + BUCKETS) for c in (here, there))
    return np.array(
        [
            math.floor(1000 * math.log((there.get(b, 0) + 1.0) * all_here / ((here.get(b, 0) + 1.0) * all_there)))
            for b in range(BUCKETS)
        ],
        dtype=np.int64,
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = DRAWN_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: ``n_features``, ``weight``, ``score`` and ``rank``, null for those not drawn.

    ``percent`` of the documents with ``min_words`` or more are drawn, rounded
    down: those with the highest scores, the smaller id first among equals.
    The noise depends on id and seed only, so a rerun draws the same documents.
    Null and empty texts have no features and weight 0.  Null ids share one
    draw and come last among equals; repeated rows are ranked one after the
    other.  An empty table gives an empty result, and an empty target makes
    rare features count more than common ones.
    """
    gains = bucket_gains(docs, target, text_col, target_text_col)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = CrcShift()
        for batch in slices(batches):
            buckets, owners, words = run_buckets(column_bytes(batch, text_col), shift)
            features = np.bincount(owners, minlength=len(words))
            # Sums stay below 2^53, where doubles are exact.
            weights = np.bincount(owners, gains[buckets], minlength=len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (words, features, weights))], [id_col, "n_words", "n_features", "weight"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    weighed = docs.select(id_col, text_col).mapInArrow(weigh, f"`{id_col}` {kind}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = written(
        weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "importance",
    )
    able = F.col("n_words") >= min_words
    # The row number spreads documents that are repeated very often over the sorted parts.
    ranked = with_global_rank(scored.filter(able), [F.negative("score"), id_col, "row"], "rank", "able")
    drawn = ranked.withColumn("rank", F.when(F.col("rank") * 100 <= F.col("able") * percent, F.col("rank"))).drop("able")
    others = scored.filter(~able).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(others).select(id_col, "n_features", "weight", "score", "rank")


def resample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that read like ``benchmark.parquet``, with every document's weight and score."""
    return resample(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
