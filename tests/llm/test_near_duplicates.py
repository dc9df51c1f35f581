"""Fingerprints and groups match a plain comparison of all pairs."""

import random

import numpy as np
import xxhash

from martlet.llm.near_duplicates import components, link_close, near_duplicates


def slow_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    if not words:
        return 0
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reach(n: int, near) -> list[int]:
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(i):
                if label[i] != label[j] and near(i, j):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_tree_finds_every_close_pair():
    draw = np.random.default_rng(3)
    points = draw.integers(0, 1 << 63, 900, dtype=np.uint64)
    for i in range(300, 900):  # chains of close points
        points[i] = points[i - 300] ^ np.uint64(1 << int(draw.integers(64))) ^ np.uint64(1 << int(draw.integers(64)))
    want = reach(900, lambda i, j: bin(int(points[i] ^ points[j])).count("1") <= 3)
    assert link_close(points, 3).tolist() == want


def test_documents(spark):
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefgÉé", k=5)) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 300))) for _ in range(80)]
    texts += [t + " tail" for t in texts[:40]] + [t.upper() for t in texts[:5]] + ["", None, " \n", "One", "one two"]
    rows = [(7 * i, t, 0) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component int").repartition(4)).collect()
    prints = [slow_fingerprint(t or "") for t in texts]
    want = reach(len(texts), lambda i, j: bin(prints[i] ^ prints[j]).count("1") <= 3)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        7 * i: (f"{p:016x}", 7 * w) for i, (p, w) in enumerate(zip(prints, want))}


def test_long_chain_and_empty_table(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.component for r in components(chain).collect()} == {**{i: 0 for i in range(1, 41)}, 101: 100}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
