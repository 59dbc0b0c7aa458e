"""Importance resampling against counts of every word run by name.

All texts here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from marketlens.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(feature):
    return crc32(feature.encode()) % importance.BUCKETS


def test_crc_moves_over_any_length():
    shift, rnd = importance.CrcShift(), random.Random(3)
    for length in (0, 1, 2, 255, 256, 257, 65535, 65536, 70001):
        first, second = rnd.randbytes(9), rnd.randbytes(length)
        moved = shift.over(np.array([crc32(first)], dtype=np.uint32), np.array([length]))
        assert int(moved[0]) ^ crc32(first + second) == crc32(second)


def test_resampling_equals_counts_by_name(spark):
    rnd = random.Random(5)
    pool = ["".join(rnd.choices("abcdé1", k=rnd.randint(1, 6))) for _ in range(150)]
    texts = [rnd.choice((" ", ", ", "\n")).join(rnd.choices(pool, k=rnd.randint(0, 90))).title() for _ in range(300)]
    texts += [None, "", " .,!\u007f", "x" * 70000 + " y z", "É é Ａ" * 20, texts[0], texts[0]]
    target = [" ".join(rnd.choices(pool[:30], k=40)) for _ in range(20)] + [None, ""]
    rows = list(enumerate(texts))
    here, there = (Counter(bucket(f) for t in ts for f in features(t)[1]) for ts in (texts, target))
    s, t = here.total() + importance.BUCKETS, there.total() + importance.BUCKETS
    expected = {}
    for i, text in rows:
        words, runs = features(text)
        weight = sum(math.floor(1000 * math.log((there[b] + 1) * s / ((here[b] + 1) * t))) for b in map(bucket, runs))
        draw = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected[i] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), None, len(words)]
    able = sorted((-e[2], i) for i, e in expected.items() if e[4] >= 20)
    for rank, (_, i) in enumerate(able[: 5 * len(able) // 100], 1):
        expected[i][3] = rank
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("text", "doc_id", "'own' as rank", "1 as row")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(docs.repartition(6), wanted).collect()
    assert {r.doc_id: [*r][1:] for r in got} == {i: e[:4] for i, e in expected.items()} and len(got) == len(rows)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b " * 30), (1, "a b " * 30), (1, "a b " * 30)], "doc_id long, text string")
    nothing = docs.limit(0)
    assert not importance.resample(nothing, docs).count()
    got = importance.resample(docs, nothing, percent=100).collect()
    assert sorted(r.rank for r in got) == [1, 2, 3] and len({r.weight for r in got}) == 1
