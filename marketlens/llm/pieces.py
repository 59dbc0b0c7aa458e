"""SentencePiece ids of texts, with the bytes of the original text that each id stands for, and back.

A text is normalised by the model's compiled character map: at each place the
longest key that fits is replaced.  Every replacement is noted with its place,
so that a place in the normalised text leads back to one in the original.
Pairs of neighbouring pieces are then merged, the best-scored pair first.  No
piece reaches from a word into the space behind it, so words are merged alone
and remembered.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.text import column_bytes, read_documents, slices

MODEL_FILE = "piece_bpe_32k.model"
#: How a model writes a space.  Here a space stays a space, and this character becomes one.
SPACE_MARK = "▁".encode()
REPLACEMENT = "�".encode()
WORDS = re.compile(rb" *[^ ]+| +")
#: Where no piece joins ASCII letters to other ASCII characters, words can be cut between them.
LETTERS_ALONE = re.compile(rb" *(?:[A-Za-z]++(?![\x80-\xff])|[^ A-Za-z\x80-\xff]++(?![\x80-\xff])|[^ ]+)| +")
LETTERS_JOINED = re.compile(r"[A-Za-z][!-@\[-`{-~\0-\x1f\x7f]|[!-@\[-`{-~\0-\x1f\x7f][A-Za-z]")
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
BPE = 2
#: Up to this many characters, searching all pairs for the best is faster than a queue.
SHORT_WORD = 60
NEVER = float("inf")


class CharacterMap:
    """Replacements of a compiled character map: a double-array trie of keys, and their new texts."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.texts = compiled[4 + size :]
        root = self._children(0) if self.units else 0
        firsts = [b for b in range(1, 256) if self.units and self.units[root ^ b] & 0x800000FF == b]
        self.may_start = re.compile(b"[" + b"".join(re.escape(bytes([b])) for b in firsts) + b"]" if firsts else b"(?!)")

    def _children(self, node: int) -> int:
        """Where the children of a node lie; a child's byte is added by exclusive or."""
        unit = self.units[node]
        return node ^ (unit >> 10 << (8 if unit & 512 else 0))

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """End and new text of the longest key at a place."""
        found, below = None, self._children(0)
        for end in range(at, len(text)):
            node = below ^ text[end]
            if self.units[node] & 0x800000FF != text[end]:
                break
            below = self._children(node)
            if self.units[node] & 256:  # a key ends here; its leaf holds the place of the new text
                start = self.units[below] & 0x7FFFFFFF
                found = end + 1, self.texts[start : self.texts.index(0, start)]
        return found

    def edits(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        done = 0
        for candidate in self.may_start.finditer(text):
            at = candidate.start()
            if at >= done and (found := self.longest(text, at)):
                done = found[0]
                if text[at:done] != found[1]:
                    yield at, done, found[1]


class Edited:
    """A text after replacements, and the way back from its places to those of the text before."""

    def __init__(self, text: bytes, edits: list[tuple[int, int, bytes]]):
        parts, places, shift, done = [], [], 0, 0
        for start, end, new in edits:
            parts += [text[done:start], new]
            places.append((start + shift, start + shift + len(new), start, end))
            shift += len(new) - (end - start)
            done = end
        self.text = b"".join([*parts, text[done:]])
        self.places = places

    def before(self, at: np.ndarray) -> np.ndarray:
        """Places in the text before, from sorted ones in this; one within a replacement leads to the start of what was replaced."""
        if not self.places:
            return at
        out = at.copy()
        starts, ends, _, _ = zip(*self.places)
        firsts, afters = np.searchsorted(at, starts).tolist(), np.searchsorted(at, ends).tolist()
        for (_, end, old_start, old_end), first, after, following in zip(self.places, firsts, afters, [*firsts[1:], len(at)]):
            out[first:after] = old_start
            out[after:following] += old_end - end
        return out


def malformed(text: bytes) -> list[tuple[int, int, bytes]]:
    """Bytes that are no UTF-8, each to be replaced by U+FFFD."""
    found: list[tuple[int, int, bytes]] = []

    def note(error: UnicodeDecodeError) -> tuple[str, int]:
        found.append((error.start, error.start + 1, REPLACEMENT))
        return "", error.start + 1

    codecs.register_error("note", note)
    text.decode("utf-8", "note")
    return found


class Pieces:
    """Encoder and decoder of a SentencePiece model of the BPE kind."""

    def __init__(self, model: bytes, word_limit: int = 1_000_000):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.spec, trainer = proto.normalizer_spec, proto.trainer_spec
        kinds = [piece.type for piece in proto.pieces]
        names = [piece.piece.replace(SPACE_MARK.decode(), " ") for piece in proto.pieces]
        self.ids = {name: i for i, (name, kind) in enumerate(zip(names, kinds)) if kind == NORMAL}
        self.scores = {name: -proto.pieces[i].score for name, i in self.ids.items()}  # the best is the smallest
        if trainer.model_type != BPE or trainer.treat_whitespace_as_suffix or not {*kinds} <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only BPE models with marks before words and without user-defined or unused pieces are supported")
        if not self.spec.escape_whitespaces or any(" " in name.lstrip(" ") for name in self.ids):
            raise ValueError("only models whose pieces end at a space are supported")
        self.split = WORDS if any(map(LETTERS_JOINED.search, self.ids)) else LETTERS_ALONE
        self.unknown = kinds.index(UNKNOWN)
        self.byte_ids = [kinds.index(BYTE) + b for b in range(256)] if BYTE in kinds else None
        surface = {UNKNOWN: trainer.unk_surface, CONTROL: ""}
        self.surfaces = [bytes([int(n[3:5], 16)]) if k == BYTE else surface.get(k, n).encode() for n, k in zip(names, kinds)]
        self.opens_word = [k == NORMAL and name.startswith(" ") for name, k in zip(names, kinds)]
        self.control = frozenset(i for i, k in enumerate(kinds) if k == CONTROL)
        self.lengths = np.array([len(s) for s in self.surfaces], dtype=np.int64)
        self.characters = CharacterMap(self.spec.precompiled_charsmap)
        self.words = WordIds(self, word_limit)

    def normalised(self, text: bytes) -> list[Edited]:
        """Steps from a text to the one that is split; the last holds the result."""
        steps = [Edited(text, malformed(text))]
        steps.append(Edited(steps[-1].text, list(self.characters.edits(steps[-1].text))))
        if self.spec.remove_extra_whitespaces:
            trimmed = steps[-1].text.decode().rstrip(f" {SPACE_MARK.decode()}").encode()
            steps.append(Edited(trimmed, [(m.start(), m.end(), b"") for m in re.finditer(rb"\A +|(?<= ) +", trimmed)]))
        steps.append(Edited(steps[-1].text, [(m.start(), m.end(), b" ") for m in re.finditer(SPACE_MARK, steps[-1].text)]))
        if self.spec.add_dummy_prefix and steps[-1].text:
            steps.append(Edited(steps[-1].text, [(0, 0, b" ")]))
        return steps

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word with the spaces before it."""
        pieces = self._merge(word)
        try:
            return [self.ids[piece] for piece in pieces]
        except KeyError:
            pass  # some characters are in no piece
        ids: list[int] = []
        for piece in pieces:
            if (known := self.ids.get(piece)) is not None:
                ids.append(known)
            else:
                ids += [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]
        return ids

    def _merge(self, word: str) -> list[str]:
        """Characters joined into pieces: always the pair whose piece scores best, the leftmost of equals."""
        if len(word) > SHORT_WORD:
            return self._merge_long(word)
        pieces, score = list(word), self.scores.get
        pairs = list(map(score, map(add, pieces, pieces[1:]), repeat(NEVER)))
        while pairs and (best := min(pairs)) < NEVER:
            at = pairs.index(best)
            joined = pieces[at] = pieces[at] + pieces.pop(at + 1)
            del pairs[at]
            if at < len(pairs):
                pairs[at] = score(joined + pieces[at + 1], NEVER)
            if at:
                pairs[at - 1] = score(pieces[at - 1] + joined, NEVER)
        return pieces

    def _merge_long(self, word: str) -> list[str]:
        """The same in time that hardly grows faster than the word, with a queue of pairs."""
        pieces = list(word)
        after, before = list(range(1, len(pieces) + 1)), list(range(-1, len(pieces) - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(pieces):
                pair = pieces[left] + pieces[after[left]]
                if pair in self.scores:
                    heapq.heappush(waiting, (self.scores[pair], left, pair))

        for left in range(len(pieces) - 1):
            offer(left)
        while waiting:
            _, left, pair = heapq.heappop(waiting)
            right = after[left]
            # The pair is out of date if either side has been merged since.
            if right == len(pieces) or not pieces[left] or pieces[left] + pieces[right] != pair:
                continue
            pieces[left], pieces[right] = pair, ""
            after[left] = after[right]
            if after[left] < len(pieces):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [piece for piece in pieces if piece]

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and their borders in bytes of ``text``: id i stands for ``text[borders[i]:borders[i + 1]]``."""
        steps = self.normalised(text)
        words = self.split.findall(steps[-1].text)
        ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.int32)
        if self.byte_ids:
            borders = np.append(0, np.cumsum(self.lengths[ids]))
        else:  # an unknown character may have any length, so the pieces are counted anew
            pieces = [p for word in words for p in self._merge(word.decode())]
            borders = np.append(0, np.cumsum([len(p.encode()) for p in pieces], dtype=np.int64))
        for step in reversed(steps):
            borders = step.before(borders)
        return ids, borders

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surfaces.__getitem__, ids))
        first = next((i for i in ids if i not in self.control), None)
        if self.spec.add_dummy_prefix and first is not None and self.opens_word[first]:
            text = text[1:]
        return Edited(text, malformed(text)).text.decode()


class WordIds(dict):
    """Ids of the words met before, as bytes of 32-bit integers; forgotten when there are ``limit`` of them."""

    def __init__(self, pieces: Pieces, limit: int):
        super().__init__()
        self.pieces, self.limit = pieces, limit

    def __missing__(self, word: bytes) -> bytes:
        ids = array("i", self.pieces.word_ids(word.decode())).tobytes()
        if len(self) >= self.limit:
            self.clear()
        if len(word) <= SHORT_WORD:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def load(model_file: str) -> Pieces:
    """The model of a file; kept, with the words it has met, between the tasks of a worker."""
    with open(model_file, "rb") as model:
        return Pieces(model.read())


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``ids``, and ``borders`` with one entry more.

    Id i stands for the bytes ``borders[i]`` to ``borders[i + 1]`` of the UTF-8
    text.  Neighbouring ids meet, and an id that only part of a replaced
    character belongs to can stand for no bytes.  Null and empty texts have no
    ids.  Repeated rows and null ids are encoded like others; an empty table
    gives an empty result.  Executors read ``model_file``.
    """

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model_file)
        for batch in slices(batches):
            found = [pieces.encode(text) for text in column_bytes(batch, text_col)]
            lists = [_lists([f[part] for f in found]) for part in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], [id_col, "ids", "borders"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode_rows, f"`{id_col}` {kind}, ids array<int>, borders array<int>")


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(np.int32)))


def decode(rows: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``rows`` with the text of their ids in place of the ids; null ids give the empty text."""

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model_file)
        for batch in slices(batches):
            at = batch.schema.get_field_index(ids_col)
            # Null lists have no length of their own.
            lists = batch.column(at)
            ids, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
            texts = pa.array([pieces.decode(part.tolist()) for part in np.split(ids, ends[:-1])], pa.string())
            kept = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), texts], [*(batch.schema.names[i] for i in kept), text_col]
            )

    schema = T.StructType([f for f in rows.schema if f.name != ids_col]).add(text_col, T.StringType())
    return rows.mapInArrow(decode_rows, schema)


def round_trip_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and hash of every document's ids, and a hash of the text that they decode to."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode(read_documents(spark, folder), model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "ids",
    )
    return decode(encoded, model_file, text_col="decoded").select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
