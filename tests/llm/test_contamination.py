"""Benchmark phrases are found wherever a plain search finds them."""

import random
import re

from martlet.llm.contamination import contamination, hit_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def test_matches_plain_search(spark):
    pick = random.Random(4)
    vocabulary = ["".join(pick.choices("abcé1", k=pick.randint(1, 3))) for _ in range(60)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    items = [(i, prose(pick.choice([1, 4, 13, 14, 40])) if i else None) for i in range(30)] + [(99, "!!"), (5, "aa aa aa aa")]
    docs = [(i, (prose(40) + ", " + (pick.choice(items)[1] or "").upper() + "\n" + prose(pick.randint(0, 90))) * pick.randint(1, 2), "x")
            for i in range(80)] + [(900, None, "x"), (901, "", "x"), (902, "zz zz", "x"), (902, "aa " * 50, "x")]
    found = contamination(spark.createDataFrame(docs, "doc_id long, text string, items string").repartition(3),
                          spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id, r.text or "", r.c.n_words, r.hit, r.c["items"]) for r in
                 found.select("doc_id", "text", found.contamination.alias("c"), hit_words().alias("hit")).collect())
    want = []
    for key, text, _ in docs:
        w, hit, names = words(text), set(), set()
        for item, phrase in items:
            p = words(phrase)
            for q in [p[k:k + 13] for k in range(max(1, len(p) - 12))] if p else []:
                for at in range(len(w) - len(q) + 1):
                    if w[at:at + len(q)] == q:
                        hit.update(range(at, at + len(q)))
                        names.add(str(item))
        want.append((key, text or "", len(w), len(hit), sorted(names)))
    assert got == sorted(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, none).first().contamination.n_words == 2
    assert contamination(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
