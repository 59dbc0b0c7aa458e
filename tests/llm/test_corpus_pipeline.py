"""The corpus pipeline from raw documents to packed sequences.

All texts here are made up for the test.
"""

import random

import corpus_pipeline


def test_pipeline_keeps_one_of_each_good_text(spark, scratch):
    rnd = random.Random(9)
    good = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(300)]
    poor = ["".join(rnd.choices("uvwxyz#!", k=5)) for _ in range(300)]

    def text(words):
        return " ".join(rnd.choices(words, k=120))

    texts = [text(good) for _ in range(60)] + [text(poor) for _ in range(40)]
    near = texts[1].split()
    near[60] = "changed"
    texts += [texts[0], texts[0].upper(), " ".join(near), None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in packed}
    assert kept >= set(range(2, 60)) and not kept & set(range(60, 100))
    # One of the three equal texts stays, and one of the two near copies.
    assert len(kept & {0, 100, 101}) == 1 and len(kept & {1, 102}) == 1
    for doc in kept:
        pieces = sorted((r.start, r.length, r.doc_tokens) for r in packed if r.doc_id == doc)
        assert sum(length for _, length, _ in pieces) == pieces[0][2]
        assert all(a + n == b for (a, n, _), (b, _, _) in zip(pieces, pieces[1:]))
