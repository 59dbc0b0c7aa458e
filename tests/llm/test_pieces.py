"""Piece ids, their places in the text, and decoding, against the tokenizer's own library.

All texts here are made up for the tests.
"""

import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from marketlens.llm import pieces

MODEL = str(Path(os.environ["TOKENIZER_DIR"]) / pieces.MODEL_FILE)
ODD = [
    "", " ", "   ", "a", "Hello, world!", "  two  spaces  ", "\t\n line\r\n", "café ▁ mark▁", "\U0001f984 and 世界",
    "<s> </s> <unk> <0x41>", "x" * 5000, "\u0000", "é́", "�", "ｱﾞ ㍿ ﬁ x", " nbsp　wide",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def texts() -> list[str]:
    rnd = random.Random(7)
    alphabet = "aabcdeiortn  \n.,0129éß世▁\U0001f984́"
    return [*ODD, *("".join(rnd.choices(alphabet, k=rnd.randint(1, 200))) for _ in range(400))]


def test_ids_and_texts_equal_the_library(library):
    own = pieces.load(MODEL)
    for text in texts():
        ids, borders = own.encode(text.encode())
        assert ids.tolist() == library.encode(text)
        assert own.decode(ids.tolist()) == library.decode(ids.tolist())
        assert borders[0] == 0 and borders[-1] == len(text.encode()) and (np.diff(borders) >= 0).all()


def test_any_ids_decode_as_in_the_library(library):
    rnd, own = random.Random(1), pieces.load(MODEL)
    for _ in range(500):
        ids = [rnd.choice((rnd.randrange(260), rnd.randrange(32000))) for _ in range(rnd.randint(1, 12))]
        assert own.decode(ids) == library.decode(ids)


def test_pieces_stand_for_their_bytes():
    own = pieces.load(MODEL)
    text = "so café \U0001f984".encode()
    ids, borders = own.encode(text)
    assert [text[a:b] for a, b in zip(borders, borders[1:])] == [
        own.surfaces[i].strip(b" ") if not at else own.surfaces[i] for at, i in enumerate(ids)
    ]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
@pytest.mark.parametrize("squeeze", [True, False])
def test_compiled_character_map_equals_the_library(rule, squeeze):
    from sentencepiece import sentencepiece_model_pb2 as protos

    theirs = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, remove_extra_whitespaces=squeeze)
    model = protos.ModelProto.FromString(Path(MODEL).read_bytes())
    model.normalizer_spec.CopyFrom(protos.ModelProto.FromString(theirs.serialized_model_proto()).normalizer_spec)
    model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = True, squeeze
    own = pieces.Pieces(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in texts():
        steps = own.normalised(text.encode())
        expected, places = library.normalize(text, with_offsets=True)
        result = steps[-1].text.decode()
        assert result == expected.replace("▁", " ")
        at = np.cumsum([0, *(len(c.encode()) for c in result)])
        for step in reversed(steps):
            at = step.before(at)
        assert [len(text.encode()[:place].decode()) for place in at] == places
        assert own.encode(text.encode())[0].tolist() == library.encode(text)


def test_documents(spark, library):
    rows = [(i, text) for i, text in enumerate(ODD)] + [(None, "no id"), (3, None), (3, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    encoded = pieces.encode(docs, MODEL)
    assert sorted((r.doc_id or -1, r.ids) for r in encoded.collect()) == sorted((i or -1, library.encode(t or "")) for i, t in rows)
    back = pieces.decode(encoded.drop("borders"), MODEL).collect()
    assert sorted((r.doc_id or -1, r.text) for r in back) == sorted((i or -1, library.decode(library.encode(t or ""))) for i, t in rows)
    no_ids = spark.createDataFrame([(1, [5, 6]), (2, None), (3, [])], "doc_id long, ids array<int>").coalesce(1)
    assert [r.text for r in pieces.decode(no_ids, MODEL).collect()] == [library.decode([5, 6]), "", ""]
    assert not pieces.encode(docs.limit(0), MODEL).count()
