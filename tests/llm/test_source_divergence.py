"""Distances and leading words equal those counted word by word, with and without digests in common."""

import random
import re
from collections import Counter, defaultdict

import pytest

from martlet.llm.source_divergence import source_divergence


def by_count(rows, min_docs, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = {s: c for (l, s), c in groups.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}
        q, p = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s in sources:
            parts = {"pair": [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in sources if o != s],
                     "term": [(t, p[s][t] - q[t]) for t in kept if sources[s][t] and p[s][t] > q[t]]}
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items) if part == "pair" or i < top]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(2)
    words = ["a", "The", "the", "ÉA", "éa", "Éa", "日本", "x1y", "don't"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]
    rows = []
    for i in range(300):
        source = pick.choice(["web", "web", "web", "books", "", None, "news"])
        some = words[:60] if source == "news" else words
        rows.append((" ".join(pick.choices(some, k=pick.randint(0, 60))), pick.choice(["en", "en", "fr", None]), source))
    return rows + rows[:5] * 4 + [(None, "en", "silent"), ("", "xx", "one"), ("rare", "xx", "two"), ("a " * 20000, "fr", "long")]


@pytest.mark.parametrize("bits", [64, 4])
def test_equal_to_a_count_of_every_word(spark, rows, bits):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, digest int").repartition(4)
    got = source_divergence(docs, min_docs=12, top=7, digest_bits=bits)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == by_count(rows, 12, 7)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
