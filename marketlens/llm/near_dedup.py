"""Near-duplicate documents by MinHash with tensored tables, confirmed on full shingle sets.

Two small collections of minhash groups are computed for each document.  Every
pair of a group from the first and one from the second is the key of a table,
so 2 x 8 groups of 3 minhashes serve 64 tables of 6: the minhashes needed grow
with the square root of the number of tables.  There are as many groups as it
takes for a pair of documents at the threshold to share a table with a
probability of 0.999.

Documents with the same shingle set are one node.  Nodes that meet in a table
are joined to families.  Inside a family every link is decided exactly, on full
sets: members are dealt to blocks, each pair of blocks is a group of its own,
and a group returns only a spanning forest of its links.  So neither tables nor
families ever emit their pairs, and what a task holds is bounded by the block
size.  The work for a family still grows with the square of its distinct sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.text import WordCodes, column_bytes, mixed, odd_factors, read_documents, slices, window_codes, words_of
from marketlens.session import written

SHINGLE_WORDS = 5
#: Documents are linked when their intersection holds this many hundredths of their union.
LINK_PERCENT = 85
MIN_RECALL = 0.999
GROUP_HASHES = 3
BLOCK_DOCS = 256
#: Shingles counted at once in a block pair; bounds the size of the incidence matrix.
SHINGLES_AT_ONCE = 16384


def shingles(text: bytes, codes: WordCodes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle as a whole."""
    words = words_of(text.lower())
    if not words:
        return np.zeros(0, dtype=np.uint64)
    return np.unique(window_codes(codes.array(words), min(SHINGLE_WORDS, len(words))))


def groups_for(link_percent: int) -> int:
    """Groups in each collection, so that a pair at the threshold meets with a probability of ``MIN_RECALL``."""
    differs, groups = 1 - (link_percent / 100) ** GROUP_HASHES, 1
    while (1 - differs**groups) ** 2 < MIN_RECALL:
        groups += 1
    return groups


def minhash_groups(found: np.ndarray, count: int) -> np.ndarray:
    """One number for each group of minhashes, both collections after each other."""
    least = np.array([(found * factor).min() for factor in odd_factors(2 * count * GROUP_HASHES, 4)], dtype=np.uint64)
    return window_codes(least, GROUP_HASHES)[::GROUP_HASHES]


def _signatures(batches: Iterator[pa.RecordBatch], group_count: int) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    for batch in slices(batches):
        sets = [shingles(text, codes) for text in column_bytes(batch, "text")]
        groups = [minhash_groups(s, group_count).view(np.int64) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array(groups, pa.list_(pa.int64())),
            ],
            ["id", "n_shingles", "content", "groups"],
        )


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of ``sets``."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, column = rows[count[column] > 1], column[count[column] > 1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], np.unique(column[order], return_inverse=True)[1]
    shared = np.diag([float(len(s)) for s in sets]).astype(np.float32)
    total = np.zeros_like(shared)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLES_AT_ONCE):
        low, high = np.searchsorted(column, [first, first + SHINGLES_AT_ONCE])
        holds = np.zeros((len(sets), SHINGLES_AT_ONCE), dtype=np.float32)
        holds[rows[low:high], column[low:high] - first] = 1
        total += holds @ holds.T
    np.fill_diagonal(total, np.diagonal(shared))
    return total


def forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (member, first member) for each connected group of a symmetric link matrix."""
    left = np.ones(len(linked), dtype=bool)
    for start in range(len(linked)):
        if left[start]:
            reached = linked[start] & left
            reached[start] = True
            fresh = reached.copy()
            while fresh.any():
                fresh = linked[fresh].any(axis=0) & left & ~reached
                reached |= fresh
            left &= ~reached
            yield from ((int(member), start) for member in np.flatnonzero(reached) if member != start)


def _confirm(group: pa.Table, link_percent: int) -> pa.Table:
    """Links inside two blocks of a family."""
    codes = WordCodes()
    ids = group.column("id")
    texts = group.column("text").cast(pa.binary()).to_pylist()
    sets = [shingles(text or b"", codes) for text in texts]
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    both = shared_counts(sets).astype(np.float64)
    linked = 100 * both >= link_percent * (sizes[:, None] + sizes[None, :] - both)
    pairs = np.array(list(forest(linked & (both > 0))), dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": ids.take(pairs[:, 0]), "b": ids.take(pairs[:, 1])})


def families(nodes: DataFrame, group_count: int) -> DataFrame:
    """(id, component) of nodes that meet in a table, from their ``groups``."""
    tables = F.flatten(
        F.transform(
            F.slice("groups", 1, group_count),
            lambda x, i: F.transform(F.slice("groups", group_count + 1, group_count), lambda y, j: F.xxhash64(i, j, x, y)),
        )
    )
    keys = nodes.select("id", F.explode(tables).alias("key"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("hub < last")
    return components(keys.join(hubs.drop("last").hint("merge"), "key").filter("id > hub").select("id", "hub"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", link_percent: int = LINK_PERCENT) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets share ``link_percent`` hundredths
    of their union;
    ``component_id`` is the smallest id reachable and the document that carries
    it is kept.  Null and empty texts are linked with nothing.  Rows with a null
    id are kept and linked with nothing; rows that share an id count as one
    node.  An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    group_count = groups_for(link_percent)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = written(
        texts.mapInArrow(lambda batches: _signatures(batches, group_count), f"id {kind}, n_shingles long, content binary, groups array<long>"), "signatures"
    )
    same = (
        signed.filter("id is not null and n_shingles > 0")
        .groupBy("content")
        .agg(F.min("id").alias("node"), F.first("groups").alias("groups"))
    )
    nodes = written(same, "nodes")
    family = written(families(nodes.select(F.col("node").alias("id"), "groups"), group_count), "families")
    blocks = family.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("blocks"))
    # Families, members and nodes grow with the corpus, so no join sends them to all tasks.
    members = family.join(blocks.hint("merge"), "component").withColumn("block", F.pmod(F.hash("id"), F.col("blocks")))
    block_pairs = (
        texts.join(members.hint("merge"), "id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "text", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    links = block_pairs.groupBy("component", "low", "high").applyInArrow(
        lambda group: _confirm(group, link_percent), f"a {kind}, b {kind}"
    )
    linked = components(links)
    reach = nodes.drop("groups").join(linked.withColumnRenamed("id", "node").hint("merge"), "node", "left").select(
        "content", F.coalesce("component", "node").alias("component_id")
    )
    return (
        signed.drop("groups")
        .join(reach.hint("merge"), "content", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", link_percent: int = LINK_PERCENT) -> DataFrame:
    """One document of each group of near copies, with its columns unchanged."""
    gone = near_copies(docs, id_col, text_col, link_percent).filter(~F.col("kept")).select(id_col)
    return docs.join(gone.hint("merge"), id_col, "left_anti")


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its group of near copies and whether it stays."""
    return near_copies(read_documents(spark, folder))
