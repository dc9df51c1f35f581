"""Ids joined word by word equal those of the vocabulary's own library, and decode to the text."""

import os
import random

import pytest
import sentencepiece

from martlet.llm import sentence_pieces
from martlet.llm.sentence_pieces import decoded, encoded

ODD = ["", None, " ", "   ", "a", " a", "a ", "  a   b  ", "a\tb\r\n c;\r d", "▁", "▁ ▁a ▁▁ b▁", "x▁ y", "<s> </s> <unk> <0x41>", "ñandú 日本語 😀 a",
       "\x00 \x7f", "x" * 20000, "word " * 5000, "  　 a"]


def test_ids_equal_those_of_the_library(spark):
    pick = random.Random(3)
    texts = ODD + ODD[-4:] + ["".join(pick.choices([" ", "  ", "a", "the", "Wort", "é", "▁", "\n", "42", ";\r", "})"], k=pick.randint(1, 300))) for _ in range(200)]
    rows = [(None if i % 50 == 7 else i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(5)
    own = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.VOCABULARY))
    got = [(r.doc_id, r.ids, r.text) for r in decoded(encoded(docs)).collect()]
    want = [(i, own.encode(t or ""), own.decode(own.encode(t or ""))) for i, t, _ in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    # A marker in the text itself comes back as a space.
    assert all(text == (t or "").replace("▁", " ") for (_, _, text), (_, t, _) in zip(want, rows))


def test_empty_table(spark):
    assert decoded(encoded(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_vocabulary_with_pieces_across_words_is_refused(monkeypatch):
    class Crossing:
        def __init__(self, model_file): pass
        def get_piece_size(self): return 1
        def id_to_piece(self, i): return "of▁the"
    monkeypatch.setattr(sentence_pieces.sentencepiece, "SentencePieceProcessor", Crossing)
    with pytest.raises(ValueError, match="crosses"):
        sentence_pieces.load("own.model")
