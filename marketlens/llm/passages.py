"""Passages that repeat across documents, exactly or with small changes, by chaining shared seeds.

Seeds are runs of words, thinned so that any long enough common run keeps one.
Every seed is joined to its first occurrence in the corpus, never to all others,
so a passage in many documents gives one match for each of them.  Where the first
document holds a seed again, that place is joined to the last document with it.  The matches
of two documents are chained in order: a Fenwick tree finds the best chain to
continue, with a cost for gaps.  The texts along a chain are then aligned and cut
where they differ, which gives the passages' ends and their shares of equal words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.text import WordCodes, hashed_words, read_documents, slices, window_codes
from marketlens.session import written

#: Short enough that 50 words of which any ten are changed nearly always keep a common seed.
SEED_WORDS = 6
#: The smallest of this many neighbouring seeds is kept: a common run of 6 + 3 - 1 words shares a seed.
SEED_SPACING = 3
#: Seeds further apart than this do not continue a chain.
MAX_GAP = 100
GAP_COST = 0.05
FLANK_WORDS = 64
#: So many seeds are packed, and so many words cut, before they leave a task.
PACKED_SEEDS = 1 << 20
CUT_WORDS = 1 << 20
#: Ten other words in a row, as many as the shortest passage may have, do not part a passage; more do.
MAX_DROP = 20
MIN_PASSAGE_WORDS = 50
MIN_EQUAL = 0.8


def seeds(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, texts and places of the kept seeds: each is the smallest in some run of ``SEED_SPACING``.

    ``codes`` holds the words of several texts, ``counts`` how many each has.
    """
    low = np.uint64(24)
    if len(codes) >> 24 and len(counts) > 1:
        half = len(counts) // 2
        words = int(counts[:half].sum())
        left, right = seeds(codes[:words], counts[:half]), seeds(codes[words:], counts[half:])
        return tuple(np.concatenate(both) for both in zip(left, (right[0], right[1] + half, right[2])))
    found = window_codes(codes, SEED_WORDS)
    text = np.repeat(np.arange(len(counts)), counts)[: len(found)]
    place = np.arange(len(found)) - (np.cumsum(counts) - counts)[text]
    after = (counts - SEED_WORDS + 1)[text] - place
    # The place in the low bits makes the first of equal seeds the smallest, and names it.
    least = np.full(len(found) + SEED_SPACING - 1, np.iinfo(np.uint64).max)
    least[: len(found)] = np.where(after > 0, found >> low << low | np.arange(len(found), dtype=np.uint64), least[0])
    least = np.min([least[i : i + len(found)] for i in range(SEED_SPACING)], axis=0)
    least = least[(after >= SEED_SPACING) | ((after > 0) & (place == 0))]
    at = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    at = at[_starts(at)]
    return found[at], text[at], place[at]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), values)


def _seed_rows(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The seeds of many documents in one row for each of the parts that they are dealt into.

    ``ids`` and ``counts`` tell how many of the seeds each document has there.
    """

    def packed(ids: list[pa.Array], found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        seed, doc, place = (np.concatenate(arrays) for arrays in zip(*found))
        part = (seed % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.uint32)
        order = np.argsort(part, kind="stable")
        part, doc = part[order], doc[order]
        docs, rows = _starts(part, doc), _starts(part)
        per_row = np.diff(np.searchsorted(docs, rows), append=len(docs))
        sizes = np.diff(rows, append=len(part))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(part[rows].astype(np.int32)),
                pa.ListArray.from_arrays(np.append(0, np.cumsum(per_row)).astype(np.int32), pa.concat_arrays(ids).take(pa.array(doc[docs]))),
                _lists(np.diff(docs, append=len(part)).astype(np.int32), per_row),
                _lists(seed[order].view(np.int64), sizes),
                _lists(place[order].astype(np.int32), sizes),
            ],
            ["part", "ids", "counts", "seeds", "places"],
        )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, ids, found, docs, size = WordCodes(), [], [], 0, 0
        for batch in slices(batches):
            seed, doc, place = seeds(*codes.column(batch, "text"))
            ids.append(batch.column(0))
            found.append((seed, doc + docs, place))
            docs += batch.num_rows
            size += len(seed)
            if size >= PACKED_SEEDS:
                yield packed(ids, found)
                ids, found, docs, size = [], [], 0, 0
        if size:
            yield packed(ids, found)

    return rows


def _match_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each place of a seed that two documents hold, with the place it is matched with."""
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return

    def flat(name: str) -> pa.Array:
        return pa.concat_arrays([batch.column(batch.schema.get_field_index(name)).flatten() for batch in rows])

    ids, seed, place = flat("ids"), flat("seeds").to_numpy(), flat("places").to_numpy()
    names, rank = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)
    doc = np.repeat(rank.astype(np.int32), flat("counts").to_numpy())
    order = np.argsort(seed)
    again = seed[order[1:]] == seed[order[:-1]]
    kept = order[np.append(again, False) | np.append(False, again)]
    if not len(kept):
        return
    kept = kept[np.lexsort((place[kept], doc[kept], seed[kept]))]
    seed, doc, place = seed[kept], doc[kept], place[kept]
    starts = _starts(seed)
    sizes = np.diff(starts, append=len(seed))
    first, last = np.repeat(starts, sizes), np.repeat(starts + sizes - 1, sizes)
    other = np.where(doc > doc[first], first, last)
    at = np.flatnonzero((doc[first] < doc[last]) & ((doc > doc[first]) | (place > place[first])))
    names = pa.array(names, ids.type)
    for low in range(0, len(at), PACKED_SEEDS):
        own = at[low : low + PACKED_SEEDS]
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(doc[own])), names.take(pa.array(doc[other[own]])), pa.array(place[own]), pa.array(place[other[own]])],
            ["id", "first", "place", "first_place"],
        )


class PrefixBest:
    """Fenwick tree: the best (score, match) among positions up to a given one."""

    def __init__(self, size: int):
        self.best: list[tuple[float, int]] = [(-1e18, -1)] * (size + 1)

    def add(self, at: int, value: tuple[float, int]) -> None:
        at += 1
        while at < len(self.best):
            if value > self.best[at]:
                self.best[at] = value
            at += at & -at

    def upto(self, at: int) -> tuple[float, int]:
        found = (-1e18, -1)
        while at > 0:
            found = max(found, self.best[at])
            at -= at & -at
        return found


def _runs_on(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether each match but the first lies as far behind the one before in both texts."""
    return (np.diff(x) == np.diff(y)) & (np.diff(x) <= MAX_GAP) & (np.diff(x) > 0)


def chains(x: np.ndarray, y: np.ndarray) -> list[list[int]]:
    """Matches (x[i], y[i]), sorted by x and then y, as ordered chains; best chains first, each match in one.

    Matches that follow each other at equal distances in both texts stay
    together, and only the first and last of such a run are named.
    """
    if not len(x):
        return []
    runs_on = _runs_on(x, y)
    opens, ends = np.append(True, ~runs_on), np.append(~runs_on, True)
    kept = np.flatnonzero(opens | ends)
    gained = np.where(opens[kept], 0, np.diff(kept, prepend=0)).tolist()
    xs, ys = x[kept].tolist(), y[kept].tolist()
    ranks = np.unique(ys, return_inverse=True)[1].tolist()
    tree = PrefixBest(max(ranks) + 1)
    scores, before = [], []
    waiting = 0
    for i in range(len(xs)):
        if gained[i]:
            scores.append(scores[-1] + gained[i])
            before.append(i - 1)
            continue
        while xs[waiting] < xs[i]:  # a chain moves forward in both texts
            tree.add(ranks[waiting], (scores[waiting] + GAP_COST * (xs[waiting] + ys[waiting]), waiting))
            waiting += 1
        score, j = tree.upto(ranks[i])
        score -= GAP_COST * (xs[i] + ys[i])
        goes_on = j >= 0 and score > 0 and xs[i] - xs[j] <= MAX_GAP and ys[i] - ys[j] <= MAX_GAP
        scores.append(score + 1 if goes_on else 1.0)
        before.append(j if goes_on else -1)
    used, out = [False] * len(xs), []
    for i in sorted(range(len(xs)), key=lambda i: (-scores[i], i)):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(int(kept[i]))
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def _whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Rows that arrive sorted by keys, cut only where a key changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = _starts(*(_values(batch.column(batch.schema.get_field_index(k))) for k in keys))
        ends = held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys)
        if ends or len(starts) > 1:
            last = int(starts[-1])
            whole = [*held, batch.slice(0, last)]
            yield pa.Table.from_batches(whole)
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy() if isinstance(column, pa.ChunkedArray) else column.to_numpy(zero_copy_only=False)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where rows begin that differ from the row before in any column."""
    differs = np.zeros(len(columns[0]), dtype=bool)
    differs[:1] = True
    for values in columns:
        differs[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(differs)


def _chain_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of matches that arrive sorted by document, first document and places."""
    for table in _whole_groups(batches, "id", "first"):
        x, y = _values(table.column("place")), _values(table.column("first_place"))
        pairs = _starts(_values(table.column("id")), _values(table.column("first")))
        ends = np.append(pairs[1:], len(x))
        # Most pairs share one run of words, which needs no search for the best chain.
        broken = np.append(0, np.cumsum(~_runs_on(x, y)))
        plain = broken[ends - 1] == broken[pairs]
        one = plain & (ends - pairs == 1)
        rows = [pairs[one], pairs[plain & ~one]]
        at = [pairs[one], np.stack([pairs[plain & ~one], ends[plain & ~one] - 1], axis=1).ravel()]
        counts = [np.ones(one.sum(), dtype=np.int64), np.full((plain & ~one).sum(), 2)]
        for start, end in zip(pairs[~plain].tolist(), ends[~plain].tolist()):
            found = chains(x[start:end], y[start:end])
            rows.append(np.full(len(found), start))
            at.append(np.concatenate(found) + start)
            counts.append(np.array([len(chain) for chain in found]))
        row, places, count = pa.array(np.concatenate(rows)), np.concatenate(at), np.concatenate(counts)
        ids = [table.column(c).combine_chunks().take(row) for c in ("id", "first")]
        yield pa.RecordBatch.from_arrays([*ids, _lists(x[places], count), _lists(y[places], count)], ["id", "first", "xs", "ys"])


def equal_words(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal words in two stretches: place by place if most agree so, else their longest common subsequence."""
    if len(a) == len(b):
        same = a == b
        if same.sum() >= MIN_EQUAL * len(a):
            return np.flatnonzero(same), np.flatnonzero(same)
        if len(a) > MAX_GAP + SEED_WORDS:
            # A long stretch has seeds inside, at which it is cut.
            held = np.append(np.convolve(same, np.ones(SEED_WORDS, dtype=np.int64), "valid") == SEED_WORDS, False)
            cuts = np.flatnonzero(held[1:] != held[:-1]) + 1
            if len(cuts):
                edges = [0, *cuts.tolist(), len(a)]
                found = [(low, *equal_words(a[low:high], b[low:high])) for low, high in zip(edges, edges[1:])]
                return np.concatenate([low + i for low, i, _ in found]), np.concatenate([low + j for low, _, j in found])
            return np.flatnonzero(same), np.flatnonzero(same)
    # What both begin and end with is equal in any case, and stays next to the seeds.
    n = min(len(a), len(b))
    head = int(np.append(a[:n] != b[:n], True).argmax())
    tail = int(np.append(a[::-1][: n - head] != b[::-1][: n - head], True).argmax())
    ends = np.arange(-tail, 0)
    whole = (np.append(np.arange(head), ends + len(a)), np.append(np.arange(head), ends + len(b)))
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    if not len(a) or not len(b):
        return whole
    table = np.zeros((len(a) + 1, len(b) + 1), dtype=np.int32)
    for i, word in enumerate(a):
        table[i + 1, 1:] = np.maximum(table[i, 1:], np.where(b == word, table[i, :-1] + 1, 0))
        np.maximum.accumulate(table[i + 1], out=table[i + 1])
    lengths, i, j, out = table.tolist(), len(a), len(b), []
    while i and j and lengths[i][j]:
        if lengths[i][j] == lengths[i - 1][j]:
            i -= 1
        elif lengths[i][j] == lengths[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            out.append((i, j))
    found = np.array(out[::-1], dtype=np.int64).reshape(-1, 2) + head
    return np.insert(whole[0], head, found[:, 0]), np.insert(whole[1], head, found[:, 1])


def similar_parts(sizes: list[int], gaps: list[int]) -> list[tuple[int, int]]:
    """(first, last) runs of equal words that belong together; ``gaps`` are the other words before each run.

    An equal word counts +1 and another -2.  The parts are the stretches whose
    sum no shorter or longer one exceeds (Ruzzo and Tompa), and none crosses a
    stretch that costs more than ``MAX_DROP``.
    """
    out: list[tuple[int, int]] = []
    waiting: list[tuple[int, int, int, int]] = []  # sum before, sum after, first, last
    total = peak = 0
    for i, (size, gap) in enumerate(zip(sizes, gaps)):
        total -= 2 * gap
        if peak - total > MAX_DROP:
            out += [part[2:] for part in waiting]
            waiting, total, peak = [], 0, 0
        part = (total, total + size, i, i)
        total += size
        peak = max(peak, total)
        while True:
            at = next((k for k in range(len(waiting) - 1, -1, -1) if waiting[k][0] < part[0]), -1)
            if at < 0 or waiting[at][1] >= part[1]:
                break
            part = (waiting[at][0], part[1], waiting[at][2], part[3])
            del waiting[at:]
        waiting.append(part)
    return out + [part[2:] for part in waiting]


def passages_of(i: np.ndarray, j: np.ndarray, a_words: int, b_words: int) -> list[tuple[int, int, int, int, int]]:
    """(start and end in a, start and end in b, equal words) of each similar stretch, from the places of equal words.

    Other text between two passages parts them.  Parts too short for a passage
    are joined, or widened by changed words at their ends, if that makes one.
    """
    opens = np.flatnonzero(np.append(True, (np.diff(i) > 1) | (np.diff(j) > 1)))
    ends = np.append(opens[1:], len(i))
    between = np.maximum(i[opens[1:]] - i[ends[:-1] - 1], j[opens[1:]] - j[ends[:-1] - 1]) - 1

    def words(low: int, high: int) -> int:
        return int(max(i[high - 1] - i[low], j[high - 1] - j[low])) + 1

    def similar(low: int, high: int) -> bool:
        return high - low >= MIN_EQUAL * words(low, high)

    parts: list[tuple[int, int]] = []
    for first, last in similar_parts((ends - opens).tolist(), [0, *between.tolist()]):
        waiting = [(first, last)]
        while waiting:
            first, last = waiting.pop()
            low, high = int(opens[first]), int(ends[last])
            if high - low < SEED_WORDS:
                continue
            if not similar(low, high):
                # Leave out the end that costs more, until the rest is similar enough.
                left, right = ends[first] - opens[first] - 4 * between[first], ends[last] - opens[last] - 4 * between[last - 1]
                waiting += [(first + 1, last), (first, first)] if left <= right else [(last, last), (first, last - 1)]
                continue
            parts.append((low, high))
    joined: list[tuple[int, int]] = []
    for low, high in sorted(parts):
        while joined and min(words(*joined[-1]), words(low, high)) < MIN_PASSAGE_WORDS and similar(joined[-1][0], high):
            low = joined.pop()[0]
        joined.append((low, high))
    out = []
    for low, high in joined:
        if words(low, high) < MIN_PASSAGE_WORDS:
            near = np.arange(*np.searchsorted(i, [i[high - 1] - MIN_PASSAGE_WORDS + 1, i[low] + 1]))
            reach = np.minimum(np.searchsorted(i, i[near] + MIN_PASSAGE_WORDS), np.searchsorted(j, j[near] + MIN_PASSAGE_WORDS))
            best = int(np.argmax(reach - near))
            equal = int(reach[best] - near[best])
            if equal >= MIN_EQUAL * MIN_PASSAGE_WORDS and min(a_words, b_words) >= MIN_PASSAGE_WORDS:
                start, other = (int(min(at[near[best]], n - MIN_PASSAGE_WORDS)) for at, n in ((i, a_words), (j, b_words)))
                out.append((start, start + MIN_PASSAGE_WORDS, other, other + MIN_PASSAGE_WORDS, equal))
                continue
        out.append((int(i[low]), int(i[high - 1]) + 1, int(j[low]), int(j[high - 1]) + 1, high - low))
    return out


def align(a: np.ndarray, b: np.ndarray, xs: np.ndarray, ys: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(start and end in a, start and end in b, equal words) of the passages along a chain of seeds."""
    before = int(min(xs[0], ys[0]))
    left = np.flatnonzero(a[xs[0] - before : xs[0]] == b[ys[0] - before : ys[0]])
    found = [(left + xs[0] - before, left + ys[0] - before)]
    for at, bt, x, y in zip(xs, ys, xs[1:], ys[1:]):
        i, j = equal_words(a[at:x], b[bt:y])
        found.append((i + at, j + bt))
    after = min(len(a) - xs[-1], len(b) - ys[-1])
    right = np.flatnonzero(a[xs[-1] : xs[-1] + after] == b[ys[-1] : ys[-1] + after])
    found.append((right + xs[-1], right + ys[-1]))
    return passages_of(*(np.concatenate(places) for places in zip(*found)), len(a), len(b))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word codes of the stretches that chains cover in a document, with a flank on either side."""
    for batch in slices(batches):
        hashes, counts, *_ = hashed_words(batch, "text")
        codes = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
        wanted = batch.column(2)
        chain, side, places = wanted.flatten().flatten()
        text = np.repeat(np.arange(len(counts)), np.diff(wanted.offsets.to_numpy()))
        at, edges = places.flatten().to_numpy(), places.offsets.to_numpy()
        edges = edges - edges[0]
        starts = np.maximum(0, at[edges[:-1]] - FLANK_WORDS)
        sizes = np.minimum(counts[text], at[edges[1:] - 1] + SEED_WORDS + FLANK_WORDS) - starts
        before = (np.cumsum(counts) - counts)[text] + starts
        total = np.cumsum(sizes)
        low = 0
        while low < len(text):  # a text that many others share is cut for each of them
            high = max(low + 1, int(np.searchsorted(total, total[low] + CUT_WORDS)))
            size, own = sizes[low:high], slice(low, high)
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            shown = np.diff(edges[low : high + 1])
            yield pa.RecordBatch.from_arrays(
                [
                    chain[own],
                    side[own],
                    batch.column(0).take(pa.array(text[own])),
                    _lists(at[edges[low] : edges[high]] - np.repeat(starts[own], shown).astype(np.int32), shown),
                    pa.array(starts[own].astype(np.int32)),
                    _lists(codes[np.repeat(before[own], size) + step], size),
                ],
                ["chain", "side", "id", "places", "start", "words"],
            )
            low = high


class _Cuts:
    """Columns of cut stretches as flat arrays."""

    def __init__(self, table: pa.Table):
        places, words = (table.column(c).combine_chunks() for c in ("places", "words"))
        self.ids = table.column("id").combine_chunks()
        self.start = _values(table.column("start"))
        self.words, self.places = words.values.to_numpy(), places.values.to_numpy()
        self.at, self.places_at = words.offsets.to_numpy()[:-1], places.offsets.to_numpy()
        self.sizes, self.counts = np.diff(words.offsets.to_numpy()), np.diff(self.places_at)
        self.first, self.last = self.places[self.places_at[:-1]], self.places[self.places_at[1:] - 1]

    def of(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        return self.words[self.at[i] : self.at[i] + self.sizes[i]], self.places[self.places_at[i] : self.places_at[i + 1]]


def _plain(a: _Cuts, b: _Cuts) -> tuple[np.ndarray, np.ndarray]:
    """Chains that are one run of equal words with nothing to add to it: (whether so, start in a, start in b, words).

    Beside such a run, no three words in a row are equal, so no other stretch
    can pay for the words between, and the equal words in all are too few for a
    passage with changed words, unless the run is a passage by itself.
    """
    x, y = a.first, b.first
    before = np.minimum(x, y)
    sizes = before + np.minimum(a.sizes - x, b.sizes - y)
    starts = np.cumsum(sizes) - sizes
    step = np.arange(sizes.sum()) - np.repeat(starts, sizes)
    same = a.words[np.repeat(a.at + x - before, sizes) + step] == b.words[np.repeat(b.at + y - before, sizes) + step]
    edge = np.zeros(len(same) + 1, dtype=bool)
    edge[starts] = edge[-1] = True
    edge[1:-1] |= same[1:] != same[:-1]
    lows = np.flatnonzero(edge)
    runs = np.diff(lows)
    equal = same[lows[:-1]]
    chain = np.searchsorted(starts, lows[:-1], "right") - 1
    main = np.searchsorted(lows, starts + before, "right") - 1
    long = np.bincount(chain[equal & (runs >= 3)], minlength=len(starts))
    total = np.bincount(chain[equal], runs[equal], minlength=len(starts))
    covered = equal[main] & (lows[main + 1] >= starts + before + a.last - x + SEED_WORDS)
    alone = (long == 1) & ((runs[main] >= MIN_PASSAGE_WORDS) | (total < MIN_EQUAL * MIN_PASSAGE_WORDS))
    offset = lows[main] - starts - before
    found = np.stack([x + offset, x + offset + runs[main], y + offset, y + offset + runs[main], runs[main]], axis=1)
    return (a.last - x == b.last - y) & (a.counts <= 2) & covered & alone, found


def _align_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages along chains, whose two stretches arrive one after the other."""
    for table in _whole_groups(batches, "chain"):
        # One stretch of each side, should an id occur twice.
        table = table.take(pa.array(_starts(_values(table.column("chain")), _values(table.column("side")))))
        for low in range(0, len(table), 2048):
            part = table.slice(low, 2048)
            a, b = (_Cuts(part.take(pa.array(np.arange(side, len(part), 2)))) for side in (0, 1))
            plain, runs = _plain(a, b)
            rows, found = [np.flatnonzero(plain)], [runs[plain]]
            for i in np.flatnonzero(~plain).tolist():
                (a_words, xs), (b_words, ys) = a.of(i), b.of(i)
                passages = align(a_words, b_words, xs, ys)
                rows.append(np.full(len(passages), i))
                found.append(np.array(passages, dtype=np.int64).reshape(-1, 5))
            row, columns = np.concatenate(rows), np.concatenate(found)
            columns += np.stack([a.start, a.start, b.start, b.start, np.zeros_like(a.start)], axis=1)[row]
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [a.ids.take(at), b.ids.take(at), *(pa.array(c.astype(np.int32)) for c in columns.T)],
                ["id", "first", "start", "end", "first_start", "first_end", "equal_words"],
            )


def chain_pairs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Aligned stretches between documents and the first occurrence of what they share, or the last for the first document."""
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # There are more seeds than anything else here, so they are moved once, packed, and never written.
    packed = texts.mapInArrow(
        _seed_rows(parts), f"part int, ids array<{kind}>, counts array<int>, seeds array<long>, places array<int>"
    )
    matches = packed.repartitionById(parts, "part").mapInArrow(
        _match_rows, f"id {kind}, first {kind}, place int, first_place int"
    )
    chained = (
        matches.repartition("id")
        .sortWithinPartitions("id", "first", "place", "first_place")
        .mapInArrow(_chain_rows, f"id {kind}, first {kind}, xs array<int>, ys array<int>")
        .withColumn("chain", F.monotonically_increasing_id())
    )
    # Written, so that what the seeds took on the disks can go before the texts are moved.
    chained = written(chained, "chains")

    def side(owner: str, places: str, number: int) -> Column:
        cut = F.struct("chain", F.lit(number).alias("side"), F.col(places).alias("places"))
        return F.struct(F.col(owner).alias("id"), cut.alias("cut"))

    # A text is sent once for all its chains of one part of the table, so a hot text's list stays as short as a part.
    wanted = (
        chained.select(F.explode(F.array(side("id", "xs", 0), side("first", "ys", 1))).alias("side"))
        .select("side.*")
        .groupBy("id", F.shiftright("cut.chain", 33).alias("part"))
        .agg(F.collect_list("cut").alias("cuts"))
    )
    cuts = (
        # Chains grow with the corpus, so they are never sent to all tasks.
        texts.join(wanted.hint("merge"), "id")
        .select("id", "text", "cuts")
        .mapInArrow(_cut, f"chain long, side int, id {kind}, places array<int>, start int, words array<int>")
    )
    return (
        # Neighbouring chains are cut from the same text, and take less room together.
        cuts.repartition(F.shiftright("chain", 8))
        .sortWithinPartitions("chain", "side")
        .mapInArrow(
            _align_rows, f"id {kind}, first {kind}, start int, end int, first_start int, first_end int, equal_words int"
        )
    )


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of a document that another document holds too, its first occurrence included.

    Columns: the id, ``start_word`` and ``n_words`` (counted in the text's
    words), ``other_id`` (the smallest id it was matched with), ``n_matches``
    and ``equal_share`` (equal words in its alignments).  Passages have at least
    50 words and 0.8 of them equal.  Stretches that overlap or touch form one
    passage, also where they were matched with different documents.  Null,
    empty and short texts have none, and rows with a null id are left out.  An
    empty table gives an empty result.
    """
    pairs = written(chain_pairs(docs, id_col, text_col), "aligned")
    own = pairs.select("id", F.col("first").alias("other"), "start", "end", "equal_words")
    first = pairs.select(F.col("first").alias("id"), F.col("id").alias("other"), F.col("first_start").alias("start"), F.col("first_end").alias("end"), "equal_words")
    # A common passage matches its first document once for every copy: equal stretches fall together on the mappers.
    stretches = (
        own.unionByName(first)
        .filter(F.col("equal_words") >= MIN_EQUAL * (F.col("end") - F.col("start")))
        .groupBy("id", "start", "end")
        .agg(F.min("other").alias("other"), F.count(F.lit(1)).alias("n"), F.max("equal_words").alias("equal_words"))
    )
    ordered = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    joined = stretches.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1)).withColumn(
        "passage", F.sum("opens").over(ordered)
    )
    length = F.max("end") - F.min("start")
    return (
        joined.groupBy("id", "passage")
        .agg(
            F.min("start").alias("start_word"),
            length.alias("n_words"),
            F.min("other").alias("other_id"),
            F.sum("n").alias("n_matches"),
            F.round(F.sum("equal_words") / F.sum(F.col("end") - F.col("start")), 4).alias("equal_share"),
        )
        .filter(F.col("n_words") >= MIN_PASSAGE_WORDS)
        .select(F.col("id").alias(id_col), "start_word", "n_words", "other_id", "n_matches", "equal_share")
    )


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that repeats across documents."""
    return repeated_passages(read_documents(spark, folder))
