"""Packing tokenised documents into fixed windows with the sum-of-squares rule.

A document longer than a window first fills whole windows.  Its rest, like any
shorter document, goes to the fill level where it makes the sum of squared
counts of partly filled windows smallest.  That keeps windows of many levels
open, so that most rests find one they fill exactly.  Counts by level are all
the rule needs; windows of one level are interchangeable.

Each task packs its own rows.  Windows still open at its end are joined by
cutting their pieces, so a task leaves one padded window at most.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import column_bytes, read_documents, slices

WINDOW = 1024
RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENT_END = 0
#: White space as the split pattern means it, and runs of it so long that the pattern's lookahead would exhaust its stack.
SPACE = r"[^\S\x1c-\x1f]"
LONG_RUN = 1 << 16
LONG_SPACES = re.compile(f"(?<!{SPACE})({SPACE}{{{LONG_RUN},}}(?={SPACE}|\\Z))")


class ByteTokens:
    """Byte-level BPE from a file of token ranks; the tokens added in the JSON file beside it keep their own ids."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.splitext(rank_file)[0] + ".json", encoding="utf-8") as tokenizer:
            self.added = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.at_added = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        parts = self.at_added.split(text)
        if len(parts) == 1:
            return self._ordinary(text)
        return [i for at, part in enumerate(parts) for i in ([self.added[part]] if at % 2 else self._ordinary(part))]

    def _ordinary(self, text: str) -> list[int]:
        if len(text) < LONG_RUN:
            return self.words.encode_ordinary(text)
        # The split pattern makes all but the last space of a run one piece, so a text can be cut there.
        parts = LONG_SPACES.split(text)
        return [i for at, part in enumerate(parts) for i in (self.spaces if at % 2 else self.words).encode_ordinary(part)]


class Packer:
    """Places pieces of a stream of documents; ``flush`` closes what is open."""

    def __init__(self, window: int):
        self.window = window
        self.count = np.zeros(window + 1, dtype=np.int64)  # open windows by fill level; ends stay 0
        self.open: list[list[list]] = [[] for _ in range(window + 1)]  # their pieces, by level

    def level_for(self, size: int) -> int:
        """Fill level to put ``size`` tokens on, 0 for a new window; the fullest among equals."""
        # Leaving level h changes the sum of squares by 1 - 2 N[h], reaching level h + size by 2 N[h + size] + 1.
        levels = np.flatnonzero(self.count[: self.window - size + 1])
        reached = np.where(levels + size < self.window, 2 * self.count[levels + size] + 1, 0)
        change = 1 - 2 * self.count[levels] + reached
        if not len(levels) or change.min() > 2 * self.count[size] + 1:
            return 0
        return int(levels[len(levels) - 1 - np.argmin(change[::-1])])

    def add(self, piece: tuple, size: int) -> list[tuple] | None:
        """Place ``piece``; returns the pieces of a window that it fills."""
        level = self.level_for(size)
        pieces = self.open[level].pop() if level else []
        if level:
            self.count[level] -= 1
        pieces.append(piece)
        if level + size == self.window:
            return pieces
        self.open[level + size].append(pieces)
        self.count[level + size] += 1
        return None

    def flush(self) -> Iterator[list[tuple]]:
        """Join what is open into full windows, cutting pieces; the last window may stay partly filled."""
        pieces, room = [], self.window
        for level in range(self.window, 0, -1):
            for opened in self.open[level]:
                for row, start, ids, total in opened:
                    while len(ids):
                        pieces.append((row, start, ids[:room], total))
                        start, taken, ids = start + room, min(room, len(ids)), ids[room:]
                        room -= taken
                        if not room:
                            yield pieces
                            pieces, room = [], self.window
        if pieces:
            yield pieces


def pack(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: its token ids and its place in a sequence of ``window`` tokens.

    Columns: the id, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence).  Every document ends
    with token 0, so a null or empty text gives one piece of one token.
    Repeated rows and null ids are packed like others; an empty table gives an
    empty result.  Executors read ``rank_file`` and the JSON file of the same name,
    so both must lie on each of them.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = ByteTokens(rank_file), Packer(window)
        sequence = TaskContext.get().partitionId() << 33
        done: list[list[tuple]] = []

        def rows_out() -> pa.RecordBatch:
            nonlocal sequence, done
            columns: list[list] = [[] for _ in range(7)]
            for pieces in done:
                offset = 0
                for row, start, ids, total in pieces:
                    for column, value in zip(columns, (row, start, len(ids), ids.tobytes(), total, sequence, offset)):
                        column.append(value)
                    offset += len(ids)
                sequence += 1
            done = []
            types = [id_arrow, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        id_arrow = None
        for batch in slices(batches):
            id_arrow = batch.column(0).type
            for row, text in zip(batch.column(0).to_pylist(), column_bytes(batch, text_col)):
                ids = np.array([*tokens.ids(text.decode("utf-8", "replace")), DOCUMENT_END], dtype="<u4")
                whole = len(ids) - len(ids) % window
                done += [[(row, at, ids[at : at + window], len(ids))] for at in range(0, whole, window)]
                if whole < len(ids):
                    filled = packer.add((row, whole, ids[whole:], len(ids)), len(ids) - whole)
                    done += [filled] if filled else []
            yield rows_out()
        if id_arrow is not None:
            done += packer.flush()
            yield rows_out()

    schema = f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(id_col, text_col).mapInArrow(pack_rows, schema)


def packed_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens, one row per piece with the checksum of its ids."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return pack(read_documents(spark, folder), rank_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
