"""Word-piece token counts by a longest-match automaton, without building the pieces.

Greedy word-piece splitting takes the longest vocabulary entry at each point.
The vocabulary's trie gets failure links: where no entry continues, the link
leads to the node for what remains after the tokens that are certain by then,
and the number of these tokens is stored with it.  A word is read once from
left to right, in time linear in its length.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.text import column_bytes, read_documents, slices, words_of

RANK_FILE = "byte_bpe_50k.tiktoken"


class LongestMatch:
    """Counts the greedy longest-match tokens of a word; every single byte must be a token."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.next: dict[int, int] = {}  # node * 256 + byte -> node
        ends = {0: False}
        for token in vocabulary:
            node = 0
            for byte in token:
                node = self.next.setdefault(node << 8 | byte, len(ends))
                ends.setdefault(node, False)
            ends[node] = node != 0
        self.link = [-1] * len(ends)
        self.popped = [0] * len(ends)
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, node in self.next.items():
            children.setdefault(edge >> 8, []).append((edge & 255, node))
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in children.get(parent, ()):
                waiting.append(node)
                if ends[node]:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                back, tokens = self.link[parent], self.popped[parent]
                while back >= 0 and (back << 8 | byte) not in self.next:
                    tokens += self.popped[back]
                    back = self.link[back]
                if back >= 0:
                    self.link[node], self.popped[node] = self.next[back << 8 | byte], tokens

    def count(self, word: bytes) -> int:
        node, tokens = 0, 0
        for byte in word:
            while (following := self.next.get(node << 8 | byte)) is None:
                tokens += self.popped[node]
                node = self.link[node]
            node = following
        while node:
            tokens += self.popped[node]
            node = self.link[node]
        return tokens


class WordLengths(dict):
    """Token counts of words seen before, forgotten when there are ``limit`` of them."""

    def __init__(self, automaton: LongestMatch, limit: int = 1_000_000):
        super().__init__()
        self.automaton, self.limit = automaton, limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        tokens = self[word] = self.automaton.count(b" " + word)
        return tokens


@lru_cache(maxsize=1)
def word_lengths(rank_file: str) -> WordLengths:
    """Counts for the tokens of a rank file; kept between the tasks of a worker."""
    with open(rank_file, "rb") as lines:
        return WordLengths(LongestMatch(base64.b64decode(line.split()[0]) for line in lines))


def count_tokens(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_words``, ``n_tokens`` and ``longest_word_tokens``.

    Words are runs of characters other than ASCII white space, each matched with
    a space before it.  Null and empty texts count 0.  Repeated rows and null
    ids are counted like others; an empty table gives an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = word_lengths(rank_file)
        for batch in slices(batches):
            found = [list(map(lengths.__getitem__, words_of(text))) for text in column_bytes(batch, text_col)]
            columns = [list(map(len, found)), list(map(sum, found)), [max(f, default=0) for f in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                [id_col, "n_words", "n_tokens", "longest_word_tokens"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, n_words long, n_tokens long, longest_word_tokens long")


def token_counts_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Word-piece tokens of every document."""
    return count_tokens(read_documents(spark, folder), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
