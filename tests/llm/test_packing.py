"""Packed sequences hold every token once, and tokens are those of the vocabulary's own file."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from martlet.llm.packing import packed

ODD = ["", "  \n x", "a \n\n b", "  two  spaces ", "tab\tand\r\nreturn \n", "<|endoftext|> x", "é" * 3000, "it's 12 a1b2!!", "　 　a", "x\u0085 \ty"]


def test_round_trip(spark):
    pick = random.Random(1)
    texts = ODD + [None] + [" ".join(pick.choices(["the", "Word", "ñandú", "42", "--", "line\n"], k=pick.randint(0, 2500))) for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    pieces = packed(spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)).collect()
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own.encode_special_tokens = True
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append((p.start, np.frombuffer(p.tokens, "<u4").tolist(), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text, _ in rows:
        got = sorted(docs[i])
        assert [t for _, tokens, _ in got for t in tokens] == own.encode(text or "", add_special_tokens=False).ids + [0], text
        assert [s for s, _, _ in got] == np.cumsum([0] + [len(t) for _, t, _ in got])[:-1].tolist()
        assert {n for *_, n in got} == {sum(len(t) for _, t, _ in got)}
    for parts in sequences.values():
        size = 0
        for offset, length in sorted(parts):
            assert offset == size and length > 0
            size += length
        assert size <= 1024 and size & (size - 1) == 0


def test_empty_table(spark):
    assert packed(spark.createDataFrame([], "doc_id long, text string")).count() == 0
