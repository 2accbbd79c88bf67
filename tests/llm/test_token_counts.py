"""Token counts against the library that the tokenizer belongs to."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from flightdeck.llm.token_counts import TokenCounter, read_pieces, token_counts
from tests.llm.helpers import ODD_TEXTS, documents, sentences

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_counts_equal_the_library(library):
    counter, r = TokenCounter(read_pieces(MODEL)), random.Random(1)
    pieces = list(counter.pieces)
    alphabets = ["ab ", "etaoins", "éèà aou.,", "中国人大 的", "0123456789abcdef", " \n\t▁\x00½²<s>", "👍🏽 नमस्ते"]
    for _ in range(4000):
        letters = r.choice(alphabets)
        for text in (
            "".join(r.choice(letters) for _ in range(r.randint(1, 60))),
            "".join(r.choice(pieces) for _ in range(r.randint(1, 10))).replace("▁", r.choice([" ", "▁", "  "])),
            r.choice("aeins -=_.") * r.randint(1, 70) + r.choice(pieces),
        ):
            assert counter.count(text) == len(library.encode(text)), repr(text)


def test_every_document_is_counted(spark, library):
    texts = [*ODD_TEXTS, *sentences(1, 40), "</s> <s> <unk>", "x" * 30_000, "=- " * 9_000, "no" + " " * 5_000 + "end"]
    docs = documents(spark, texts)
    docs = docs.union(docs.limit(3)).union(docs.where("doc_id = 9").selectExpr("null", "text", "lang", "source", "shard", "text_hash"))
    expected = [(x.doc_id, len((x.text or "").encode()), len(library.encode(x.text or ""))) for x in docs.collect()]
    found = [tuple(x) for x in token_counts(docs, MODEL).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert token_counts(docs.where("false"), MODEL).count() == 0


def test_other_kinds_of_models_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = 1
    path = tmp_path / "other.model"
    path.write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="other.model"):
        read_pieces(str(path))
