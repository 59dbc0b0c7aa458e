"""Periodic runs against a search over all periods of every text.

All texts here are made up for the tests.
"""

import hashlib
import random

import numpy as np

from marketlens.llm import periodic


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def periodic_text(rnd, words):
    text = []
    while len(text) < words:
        part = rnd.choices("abcde", k=rnd.choice((1, 1, 2, 3, 5, 7, 8, 9, 16, 31, 40)))
        text += part * rnd.choice((1, 1, 2, 3, 4, 5, 9)) + part[: rnd.randint(0, len(part))]
        if rnd.random() < 0.3:
            text[rnd.randrange(len(text))] = "x"
    return [w.encode() for w in text]


def test_convolution_is_exact():
    rnd = np.random.default_rng(0)
    for size in (4, 8, 64):
        a, b = rnd.integers(0, periodic.PRIME, (2, 3, size), dtype=np.uint64)
        expected = [[sum(int(r[j]) * int(s[i - j]) for j in range(size)) % periodic.PRIME for i in range(size)] for r, s in zip(a, b)]
        assert periodic.convolve(a.copy(), b.copy()).tolist() == expected


def test_runs_equal_a_search_over_all_periods():
    rnd = random.Random(11)
    texts = [periodic_text(rnd, rnd.choice((0, 5, 20, 100, 400))) for _ in range(300)]
    texts += [[b"a"] * n for n in (1, 5, 6, 7, 200)] + [[b"a", b"b"] * 100, [b"a", b"a", b"b"] * 4, []]
    assert any(len(runs) > 3 for runs in map(all_runs, texts))
    for at in range(0, len(texts), 40):
        assert periodic.runs_of(texts[at : at + 40]) == [all_runs(text) for text in texts[at : at + 40]]


def test_summary(spark):
    rows = [(1, "go on on on on on on on stop"), (2, None), (3, ""), (4, "plain\ttext é"), (None, "a b " * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = periodic.periodic_runs(docs)
    got = {r.doc_id: r for r in periodic.run_summary(found).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert [*got[1]] == [1, 1, 1, 7, 1, 7000, sha("1,7,1\n"), sha("go on stop")]
    assert [*got[2]] == [2, 0, None, None, None, None, sha(""), sha("")] and [*got[3]][1:] == [*got[2]][1:]
    assert got[4].n_runs == 0 and got[4].collapsed_sha256 == sha("plain text é")
    assert [*got[None]][1:6] == [1, 0, 10, 2, 5000] and got[None].collapsed_sha256 == sha("a b")
    assert not periodic.periodic_runs(docs.limit(0)).count()
