"""Cuts equal those of a plain scan, and every text can be restored."""

import random
import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from martlet.llm.fill_in_middle import RankIndex, fill_in_middle, original_text

ODD = ["", None, "a", "ab", " ", "é", "a<P>b", "x<S>", "<M>", "<P", "<<P> >", "日本 語x", "word " * 3000, "x" * 50000 + " 1", "<" * 300, "\n\n"]


def by_scan(doc_id, text, epoch):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"{epoch}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, epoch, len(units), "plain", None, None, text, text
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, epoch, len(units), "spm" if spm else "psm", len(prefix), len(middle), output, text


def test_cuts_equal_a_plain_scan(spark):
    pick = random.Random(5)
    texts = ODD * 3 + ["".join(pick.choices(["the", " ", "é", "1", "<", "S>", "\n", "longword"], k=pick.randint(1, 4000))) for _ in range(100)]
    rows = [(None if i == 40 else i // 2, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    cut = fill_in_middle(docs, epochs=(1, 2)).withColumn("restored", original_text(F.col("form"), F.col("output")))
    want = [by_scan(i, t, epoch) for i, t, _ in rows for epoch in (1, 2)]
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(want, key=str)
    assert {"plain", "psm", "spm"} == {w[3] for w in want}


def test_index_is_exact_on_any_offsets():
    pick = np.random.default_rng(1)
    for steps in (pick.integers(0, 4, 50000), pick.pareto(0.7, 50000).astype(np.int64) % 10**6, np.zeros(3000, np.int64), np.array([5])):
        offsets = np.cumsum(steps)
        index = RankIndex(offsets)
        assert (index.offset(np.arange(len(offsets))) == offsets).all()


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
