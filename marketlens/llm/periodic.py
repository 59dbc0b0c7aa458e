"""Stretches of a text that repeat the same words over and over, and the text without the repeats.

Periods are searched at dyadic scales.  For periods from B to below 2B the text
is cut into blocks of 2B words, one starting at every B-th word; a stretch that
repeats four times holds such a block together with its next occurrence.  A
convolution gives the sum of squared differences between a block and every
place of the window behind it.  It is done in whole numbers by a number-theoretic
transform, so equal words sum up to zero exactly.  The distance of a zero is a
period, and the stretch is extended from there to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import column_bytes, slices, words_of

#: A run repeats its words at least so often, and has at least so many words.
MIN_REPEATS = 4
MIN_WORDS = 6
#: A prime with roots of unity for transforms of up to 2^27 numbers, and a generator of its units.
PRIME = 2013265921
GENERATOR = 31
#: Words of a block that must all come again before it is transformed.
PROBES = 64
BATCH = 1 << 20


def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order ``2 * half``."""
    step = (PRIME - 1) // (2 * half)
    root = pow(GENERATOR, PRIME - 1 - step if inverse else step, PRIME)
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers


def convolve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cyclic convolution of each row of ``a`` with the same row of ``b``, modulo ``PRIME``."""
    rows, size = a.shape
    halves = [1 << k for k in range(size.bit_length() - 1)]
    for half in reversed(halves):  # leaves the numbers in an order that the way back undoes
        roots = _roots(half, False)
        for x in (a, b):
            pair = x.reshape(rows, -1, 2, half)
            low, high = pair[:, :, 0].copy(), pair[:, :, 1].copy()
            pair[:, :, 0] = (low + high) % PRIME
            pair[:, :, 1] = (low + (PRIME - high)) * roots % PRIME
    a *= b
    a %= PRIME
    for half in halves:
        pair = a.reshape(rows, -1, 2, half)
        low, high = pair[:, :, 0].copy(), pair[:, :, 1] * _roots(half, True) % PRIME
        pair[:, :, 0] = (low + high) % PRIME
        pair[:, :, 1] = (low + (PRIME - high)) % PRIME
    return a * np.uint64(pow(size, PRIME - 2, PRIME)) % PRIME


def block_distances(codes: np.ndarray, squares: np.ndarray, blocks: np.ndarray, scale: int) -> Iterator[tuple[int, int]]:
    """(block, distance) where a block's 2 * ``scale`` words come again once within ``scale`` to below 2 * ``scale`` words.

    A block that comes again twice there lies in a stretch with a shorter
    period, which another scale finds.  ``squares`` are running sums of the
    squared codes.
    """
    size = 4 * scale
    places = np.arange(size)
    for at in range(0, len(blocks), max(1, BATCH // size)):
        b = blocks[at : at + max(1, BATCH // size), None]
        own = np.where(places < 2 * scale, codes[b + np.maximum(2 * scale - 1 - places, 0)], 0).astype(np.uint64)
        following = np.where(places < 3 * scale - 1, codes[b + scale + places], 0).astype(np.uint64)
        products = convolve(own, following)[:, 2 * scale - 1 : 3 * scale - 1]
        window = b + scale + np.arange(scale)
        sums = (squares[b + 2 * scale] - squares[b] + squares[window + 2 * scale] - squares[window]) % PRIME
        rows, lags = np.nonzero(sums == 2 * products % PRIME)
        edges = np.flatnonzero(np.diff(rows, prepend=-1, append=-1))
        for low, high in zip(edges, edges[1:]):
            start = int(b[rows[low], 0])
            block = codes[start : start + 2 * scale]
            # The sums are exact up to multiples of the prime, so the words have the last say.
            equal = (d for d in (lags[low:high] + scale).tolist() if np.array_equal(block, codes[start + d : start + d + 2 * scale]))
            distance = next(equal, None)
            if distance is not None and next(equal, None) is None:
                yield start, distance


def _reach(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading numbers of ``a`` and ``b`` are equal."""
    done, step = 0, 64
    while True:
        n = min(step, len(a) - done, len(b) - done)
        differs = a[done : done + n] != b[done : done + n]
        if not n or differs.any():
            return done + (int(differs.argmax()) if n else 0)
        done, step = done + n, 2 * step


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run of each list of words, by start and period.

    A run is as long as its period holds, and has no shorter period.
    """
    # All texts in one array; each has codes of its own, also for the border before it.
    numbers: list[int] = []
    starts = []
    for words in texts:
        base = len(numbers)
        own: dict[bytes, int] = {}
        numbers.append(base)
        starts.append(len(numbers))
        numbers += [base + own.setdefault(word, len(own) + 1) for word in words]
    total, longest = len(numbers), max(map(len, texts), default=0)
    codes = np.append(np.array(numbers, dtype=np.int64), np.full(2 * longest + 4, total))
    squares = np.append(0, np.cumsum((codes * codes % PRIME).astype(np.uint64)))
    by_word = np.argsort(codes[:total], kind="stable")
    places = codes[by_word] * total + by_word
    found: dict[tuple[int, int], int] = {}
    scale = 1
    while MIN_REPEATS * scale <= longest:
        blocks = np.arange(0, max(0, total - 3 * scale + 1), scale)
        probes = min(2 * scale, PROBES)
        for probe in range(probes):
            if not len(blocks):
                break
            at = blocks + probe * 2 * scale // probes
            low = np.minimum(at + scale, total)
            following = np.searchsorted(places, codes[at] * total + low)
            high = codes[at] * total + np.minimum(at + 2 * scale, total)
            blocks = blocks[places[np.minimum(following, total - 1)] < np.where(following < total, high, -1)]
        reached: dict[int, int] = {}
        for block, period in block_distances(codes, squares, blocks, scale):
            if block < reached.get(period, 0):
                continue
            end = block + _reach(codes[block:], codes[block + period :])
            start = block - _reach(codes[:block][::-1], codes[period : block + period][::-1])
            reached[period] = end
            if end + period - start >= max(MIN_WORDS, MIN_REPEATS * period):
                run = (start, end + period)
                found[run] = min(period, found.get(run, period))
        scale *= 2
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    firsts = np.array(starts)
    for (start, end), period in sorted(found.items(), key=lambda run: (run[0][0], run[1])):
        text = int(np.searchsorted(firsts, start, "right")) - 1
        out[text].append((start - starts[text], end - start, period))
    return out


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``runs`` (start, length and period in words) and ``collapsed``.

    A run is a stretch in which words one period apart are equal, at least four
    periods and six words long.  ``collapsed`` has the text's words joined by
    spaces, where each run keeps its first period only.  Words are separated by
    ASCII white space.  Null and empty texts have no runs and collapse to the
    empty text.  Repeated rows and null ids are read like others; an empty table
    gives an empty result.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [words_of(text) for text in column_bytes(batch, text_col)]
            found = runs_of(texts)
            collapsed = []
            for words, runs in zip(texts, found):
                if runs:
                    kept = np.ones(len(words), dtype=bool)
                    for start, length, period in runs:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                collapsed.append(b" ".join(words).decode("utf-8", "replace"))
            rows = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(run)), pa.array(collapsed, pa.string())], [id_col, "runs", "collapsed"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        find, f"`{id_col}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_summary(found: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and hashes of all runs and of the collapsed text."""
    # The longest run; among equals the first, with the shortest period.
    rank = F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    others = [c for c in found.columns if c not in ("runs", "collapsed")]
    return found.withColumn("longest", F.array_max(rank)).select(
        *others,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
