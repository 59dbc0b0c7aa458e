"""Quality rules: surface rules for a text, and removal of lines that a host repeats.

A line counts as boilerplate of its host (the document's source) if it stands
in several of the host's distinct documents, however many others the host has.
Exact copies of a document count once.  Near copies share most of their lines
without these being boilerplate, so the documents must also come from several
families: two documents are of one family if the smallest hashes of their lines
agree.  Documents that lose nearly all of their words with such lines are
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.text import column_bytes, mixed, odd_factors, read_documents, slices, window_codes, words_of
from marketlens.session import written

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
#: A line is boilerplate from this many distinct documents of a host.
MIN_LINE_DOCS = 10
#: Two of these documents, drawn at random, are of one family at most once in so many times.
MIN_FAMILIES = 5
#: So many smallest line hashes name a family; documents with half of their lines in common agree on all in 1 of 80 cases.
FAMILY_FACTORS = odd_factors(4, 4)
#: A document is rejected when boilerplate lines hold more than this share of its words.
MAX_LOST_SHARE = 0.8


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found at least twice, the first occurrence included."""
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], dtype=np.uint64)
    if len(numbers) == len(words):
        return 0
    windows = window_codes(codes, REPEAT_WINDOW)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    found = np.zeros(n, dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, np.flatnonzero(found), 1)
    np.add.at(edges, np.flatnonzero(found) + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def line_key(words: list[bytes]) -> int:
    """Hash of a line's words without regard to case and spacing."""
    return xxhash.xxh3_64_intdigest(b" ".join(words).lower()) - 2**63


def surface(text: bytes) -> tuple[tuple[int, int, int, int, int], list[tuple[int, int]]]:
    """(words, their characters, symbols, repeated lines, repeated words) and (hash, words) of each distinct line."""
    words = words_of(text)
    chars = len(text.decode("utf-8", "replace")) - (len(text) - len(text.translate(None, SPACES)))
    seen: set[bytes] = set()
    lines: dict[int, int] = {}
    repeats = 0
    for line in text.split(b"\n"):
        if parts := words_of(line):
            repeats += line in seen
            seen.add(line)
            key = line_key(parts)
            lines[key] = lines.get(key, 0) + len(parts)
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (len(words), chars, symbols, repeats, repeated_words(words)), list(lines.items())


def family(lines: list[int]) -> int:
    """A hash that documents share the more often, the more of their lines they share."""
    if not lines:
        return 0
    hashes = mixed(np.array(lines, dtype=np.int64).view(np.uint64)[:, None] * FAMILY_FACTORS)
    return xxhash.xxh3_64_intdigest(hashes.min(axis=0).tobytes()) - 2**63


def _surfaces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    line = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))
    for batch in slices(batches):
        texts = column_bytes(batch, "text")
        found = [surface(t) for t in texts]
        counts = zip(*(f[0] for f in found)) if found else [[]] * 5
        content = [xxhash.xxh3_64_intdigest(t) - 2**63 for t in texts]
        lines = [[{"line": k, "words": n} for k, n in f[1]] for f in found]
        families = [family([k for k, _ in f[1]]) for f in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in (content, families)), *(pa.array(c, pa.int64()) for c in counts), pa.array(lines, line)],
            ["id", "host", "content", "family", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"],
        )


def fails(n_words, n_repeat_words):
    """The base rule, for numbers or columns: too short, or too much of it repeated."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def surfaces(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Surface counts and line hashes of every document: a few numbers for each line, written once."""
    kind = docs.schema[id_col].dataType.simpleString()
    host_kind = docs.schema[host_col].dataType.simpleString()
    counted = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text")).mapInArrow(
        _surfaces,
        f"id {kind}, host {host_kind}, content long, family long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, lines array<struct<line:long,words:long>>",
    )
    return written(counted.withColumn("row", F.monotonically_increasing_id()), "surfaces")


def boilerplate_lines(table: DataFrame) -> DataFrame:
    """(b_host, b_line): the lines that stand in enough of their host's distinct documents, of enough families."""
    # Copies fall together before a line's documents are counted, on the mappers first.
    lines = table.select("host", "content", "family", F.inline("lines")).select("host", "line", "family", "content").distinct()
    n, alike = F.sum("count"), F.sum(F.col("count") * F.col("count"))
    found = (
        lines.groupBy("host", "line", "family")
        .count()
        .groupBy("host", "line")
        .agg(n.alias("n"), alike.alias("alike"))
        .filter((F.col("n") >= MIN_LINE_DOCS) & (F.col("n") * F.col("n") >= MIN_FAMILIES * F.col("alike")))
        .select(F.col("host").alias("b_host"), F.col("line").alias("b_line"))
    )
    # Written first, so that the next plan knows its size and broadcasts it only if it is small.
    return written(found, "boilerplate")


def judge_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: its surface counts, ``base_failed``, ``lost_words`` and ``kept``.

    Null texts have no words and fail the base rules.  Rows without a host share
    one.  Repeated rows are judged alike, one by one.  An empty table gives an
    empty result.
    """
    table = surfaces(docs, id_col, text_col, host_col)
    boilerplate = boilerplate_lines(table)
    lost = (
        table.select("row", "host", F.inline("lines"))
        .join(boilerplate, (F.col("line") == F.col("b_line")) & F.col("host").eqNullSafe(F.col("b_host")))
        .groupBy("row")
        .agg(F.sum("words").alias("lost_words"))
    )
    failed = fails(F.col("n_words"), F.col("n_repeat_words"))
    depleted = F.col("lost_words") > MAX_LOST_SHARE * F.col("n_words")
    return (
        table.drop("lines")
        .join(lost, "row", "left")
        .withColumn("lost_words", F.coalesce("lost_words", F.lit(0)))
        .select(
            F.col("id").alias(id_col),
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            failed.alias("base_failed"),
            "lost_words",
            (~failed & ~depleted).alias("kept"),
        )
    )


@F.udf(T.LongType())
def _content(text):
    """The hash of a text that ``surfaces`` gives as ``content``."""
    return xxhash.xxh3_64_intdigest((text or "").encode("utf-8", "replace")) - 2**63


@F.udf(T.StringType())
def _without_lines(text, boilerplate):
    """The text without these lines; null if the document is rejected."""
    text = (text or "").encode("utf-8", "replace")
    (n_words, _, _, _, n_repeat_words), _ = surface(text)
    if fails(n_words, n_repeat_words):
        return None
    boilerplate = frozenset(boilerplate or ())
    left = [line for line in text.split(b"\n") if not (words := words_of(line)) or line_key(words) not in boilerplate]
    lost = n_words - sum(len(words_of(line)) for line in left)
    return None if lost > MAX_LOST_SHARE * n_words else b"\n".join(left).decode("utf-8")


def drop_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that ``judge_lines`` keeps, their texts without the boilerplate lines of their host.

    Other columns are unchanged.  An empty table gives an empty result.
    """
    table = surfaces(docs, id_col, text_col, host_col)
    # A large host has very many such lines, so each text gets only those that it holds.
    found = (
        table.select("host", "content", F.inline("lines"))
        .join(boilerplate_lines(table), (F.col("line") == F.col("b_line")) & F.col("host").eqNullSafe(F.col("b_host")))
        .groupBy(F.col("host").alias("__host"), F.col("content").alias("__text"))
        .agg(F.collect_set("line").alias("__lines"))
    )
    lists = written(found, "text_lines")
    return (
        docs.withColumn("__content", _content(text_col))
        .join(lists, (F.col("__content") == F.col("__text")) & F.col(host_col).eqNullSafe(F.col("__host")), "left")
        .withColumn(text_col, _without_lines(text_col, "__lines"))
        .filter(F.col(text_col).isNotNull())
        .select(*docs.columns)
    )


def line_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts of every document and whether it passes the rules of its host."""
    return judge_lines(read_documents(spark, folder))
