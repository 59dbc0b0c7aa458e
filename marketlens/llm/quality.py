"""Quality score of documents by voting of their nearest labelled neighbours.

A text is described by how often it holds each hashed run of three bytes, plus
a few counts that such runs miss.  A truncated singular value decomposition of
labelled documents turns these counts into latent-semantic vectors.  The
labelled vectors go to every task; each document is compared with all of them,
in blocks of one matrix product, and its nearest ones vote with their cosine
similarity.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import column_bytes, kept_by, read_documents, slices, words_of

BUCKETS = 2048
EXTRA_TERMS = 3
LATENT = 96
NEIGHBOURS = 25
#: Labelled documents of each class that the model keeps: its size does not grow with the corpus.
FIT_DOCS_PER_CLASS = 2000
#: A neighbour's vote is its cosine to this power.
SHARPNESS = 8
KEEP_FROM = 0.3
FOLDS = 5


def term_weights(text: bytes) -> np.ndarray:
    """Damped term counts of a text, scaled to length 1; an empty text has none."""
    out = np.zeros(BUCKETS + EXTRA_TERMS, dtype=np.float32)
    codes = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    if len(codes) >= 3:
        runs = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
        out[:BUCKETS] = np.bincount((runs * np.uint32(2654435761)) >> 21, minlength=BUCKETS)
    words = words_of(text)
    if words:
        # Words equal to the one before, words seen earlier, and words without a small letter.
        again = sum(map(operator.eq, words, words[1:]))
        out[BUCKETS:] = again, len(words) - len(set(words)), len(words) - sum(map(bytes.islower, words))
        out[BUCKETS:] *= len(text) / len(words)
    out = np.sqrt(out / max(len(text), 1))
    length = np.linalg.norm(out)
    return out / length if length else out


@dataclass(frozen=True)
class NeighbourModel:
    """Latent directions of the terms, and the vectors and classes of labelled documents."""

    directions: np.ndarray
    vectors: np.ndarray
    classes: np.ndarray

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Share of class 1 in the weighted votes for each row of term weights."""
        if not len(self.vectors):
            return np.full(len(weights), 0.5)
        cosine = _unit(weights @ self.directions) @ self.vectors.T
        near = np.argpartition(-cosine, min(NEIGHBOURS, cosine.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
        votes = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6).astype(np.float64) ** SHARPNESS
        return (votes * self.classes[near]).sum(axis=1) / votes.sum(axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def latent_directions(weights: np.ndarray, size: int = LATENT, rounds: int = 4) -> np.ndarray:
    """Leading right singular vectors, by subspace iteration."""
    size = min(size, *weights.shape)
    basis = np.random.default_rng(1).standard_normal((weights.shape[1], size)).astype(np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(weights.T @ (weights @ basis))[0]
    return basis


def held_out(id_col: Column) -> Column:
    """Whether a document's label is kept for measuring only."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> NeighbourModel:
    """Model from a bounded random sample of labelled documents outside the held-out fold.

    As many documents of either class are taken, so votes are not swayed by the
    classes' shares.  Null labels are ignored.  Without labelled documents every
    score is 0.5.
    """
    usable = labels.filter(~held_out(F.col(id_col)) & F.col(label_col).isin(0, 1)).select(id_col, label_col)
    chosen = [
        usable.filter(F.col(label_col) == c).orderBy(F.xxhash64(id_col), id_col).limit(FIT_DOCS_PER_CLASS) for c in (0, 1)
    ]
    # The chosen rows are bounded, so they are sent to the texts and not the other way round.
    found = docs.select(id_col, text_col).join(F.broadcast(chosen[0].unionByName(chosen[1])), id_col)
    rows = found.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = sorted(rows.mapInArrow(_weigh, "id string, label int, weights binary").collect(), key=lambda r: (r["id"], r["weights"]))
    weights = np.array([np.frombuffer(r["weights"], dtype=np.float16) for r in rows], dtype=np.float32)
    weights = weights.reshape(len(rows), BUCKETS + EXTRA_TERMS)
    directions = latent_directions(weights) if rows else np.zeros((BUCKETS + EXTRA_TERMS, 1), dtype=np.float32)
    return NeighbourModel(directions, _unit(weights @ directions), np.array([r["label"] for r in rows], dtype=np.float64))


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        weights = [term_weights(t).astype(np.float16).tobytes() for t in column_bytes(batch, "text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.string()), batch.column(2), pa.array(weights, pa.binary())], ["id", "label", "weights"]
        )


def score_quality(docs: DataFrame, model: NeighbourModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, higher for better texts.

    Null and empty texts are one case: they resemble nothing and score 0.
    Repeated rows score alike; an empty table gives an empty result.  A column
    named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = np.zeros(len(texts))
            for start in range(0, len(texts), 256):
                block = [(t or "").encode("utf-8", "replace") for t in texts[start : start + 256]]
                found = shared.value.score(np.array([term_weights(t) for t in block]))
                out[start : start + 256] = np.where([bool(t.strip()) for t in block], found, 0.0)
            yield pd.Series(out)

    return docs.withColumn("score", F.pandas_udf(score, "double")(text_col))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that reach the score to keep, with their columns unchanged."""
    model = fit(docs, labels)
    return kept_by(docs, lambda d: score_quality(d, model), f"score >= {KEEP_FROM}", ["score"])


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, and whether its label was held out from the model."""
    docs = read_documents(spark, folder)
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
