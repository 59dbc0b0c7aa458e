"""Text helpers shared by the corpus operators: tables, ASCII case folding, words, Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null counts as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def kept_by(docs: DataFrame, mark: Callable[[DataFrame], DataFrame], condition: str, added: Sequence[str]) -> DataFrame:
    """Rows of ``docs`` that meet a condition on columns that ``mark`` adds.

    All columns keep their values, also those named like an added one.
    """
    aside = {c: f"__own_{c}" for c in docs.columns if c in added}
    marked = mark(docs.withColumnsRenamed(aside)).filter(condition).drop(*added)
    return marked.withColumnsRenamed({own: c for c, own in aside.items()}).select(*docs.columns)


def words_of(text: bytes) -> list[bytes]:
    """Runs of bytes other than space and the control characters 9 to 13.

    ``bytes.split`` splits on exactly these six; ``str.split`` would also split
    on other Unicode white space.
    """
    return text.split()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that Python copies of long texts stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A string column as UTF-8 bytes, null as empty."""
    column = batch.column(batch.schema.get_field_index(name))
    wide = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(wide).to_pylist()]


class WordCodes(dict):
    """64-bit hashes of words, remembered while there are fewer than ``limit`` of them."""

    def __init__(self, limit: int = 1_000_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def array(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))

    def column(self, batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of a string column, A-Z lower-cased, and the number of words of every text."""
        hashes, counts, data, starts, ends = hashed_words(batch, name)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        text = data.tobytes().lower()
        return self.array([text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])[which], counts


def hashed_words(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a string column, A-Z lower-cased, without a Python object for each.

    Returns a 64-bit hash of every word, the number of words of every text, and
    the texts' bytes with each word's start and end.  Null has no words.
    """
    column = batch.column(batch.schema.get_field_index(name)).fill_null("")
    column = column.cast(pa.large_string())
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    inside = ~_SPACES[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    for marks, at in ((opens, edges[edges < len(data)]), (closes, edges[edges > 0] - 1)):
        marks[at] = inside[at]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    # Sums of bytes times powers of an odd number: a stretch's sum is a difference, shifted back to the first power.
    powers = np.full(len(data) + 1, _FACTOR)
    powers[0] = 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * np.cumprod(powers, out=powers)[:-1], out=sums[1:])
    powers[1:] = _INVERSE
    hashes = (sums[ends] - sums[starts]) * np.cumprod(powers, out=powers)[starts]
    return hashes, np.diff(np.searchsorted(starts, edges)), data, starts, ends


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def odd_factors(count: int, seed: int) -> np.ndarray:
    """Odd 64-bit multipliers for hashing."""
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTE_CODES = odd_factors(256, 256)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_FACTOR = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 2**64))


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` word codes."""
    n = max(0, len(codes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    if not n:
        return out
    for i, factor in enumerate(odd_factors(size, size)):
        out += codes[i : i + n] * factor
    return mixed(out)
