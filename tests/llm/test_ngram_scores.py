"""Scores follow from the counts of all words and pairs, in whatever parts they are kept."""

import random
from collections import Counter
from math import ceil, floor, log, log10

from pyspark.sql import functions as F

from martlet.llm.ngram_scores import WEIGHTS, ngram_scores


def rounded(n):
    """A count as the model remembers it: the middle of its level."""
    if not n:
        return 0
    level = floor(log(n) / log(1.5) + 1e-9)
    return (ceil(1.5 ** level - 1e-9) * (ceil(1.5 ** (level + 1) - 1e-9) - 1)) ** 0.5


def less(counts, gram, own):
    return max(rounded(counts[gram]) - own[gram], 0)


def grams(seen):
    """Words, and pairs by their second word; the first word follows an end."""
    return seen, list(zip([".", *seen], seen))


def test_every_ngram_counts_at_any_size(spark):
    pick = random.Random(4)
    rows = [(i, " ".join(f"w{int(pick.paretovariate(0.6)) % 900}" for _ in range(pick.randint(0, 60)))) for i in range(600)]
    rows += [(None, None), (600, rows[7][1]), (600, rows[7][1]), (605, rows[8][1])]
    tokens = [[*(text or "").split(), "."] for _, text in rows]
    counts = [Counter(), Counter()]
    for (i, _), seen in zip(rows, tokens):
        if i is not None and i % 5:
            for count, found in zip(counts, grams(seen)):
                count.update(found)
    words = counts[0]
    total, scale = sum(words.values()), sum(words.values()) + 0.5 * (len(words) + 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_scores(docs, F.coalesce(F.col("doc_id") % 5 != 0, F.lit(False)), share_bytes=9000, chunk_tokens=1000, block_bytes=5000).collect()
    assert len(got) == len(rows) and sum(r.n_tokens for r in got) == sum(map(len, tokens))
    got = {r.doc_id: r for r in got}
    near = 0
    for (i, _), seen in zip(rows, tokens):
        assert got[i].train_tokens == total and got[i].n_known == sum(words[w] > 0 for w in seen)
        assert abs(got[i].base_score - sum(log10((words[w] + 0.5) / scale) for w in seen)) < 1e-6
        own = [Counter(found if i is not None and i % 5 else []) for found in grams(seen)]
        by_weight = []
        for weight in WEIGHTS:
            score = 0.0
            for word, pair in zip(*grams(seen)):
                alone = (less(words, word, own[0]) + 0.5) / scale
                before = less(words, pair[0], own[0])
                follows = min(less(counts[1], pair, own[1]) / before, 1) if before else alone
                score += log10(weight * follows + (1 - weight) * alone)
            by_weight.append(score)
        best = max(by_weight)
        near += abs(got[i].score - best - log10(sum(10 ** (s - best) for s in by_weight) / len(WEIGHTS))) < 0.02 * len(seen)
    assert near > 0.9 * len(rows)


def test_text_that_others_share_scores_high(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(f"w{pick.randint(0, 300)}" for _ in range(50))) for i in range(400)]
    rows += [(1000 + i, rows[i][1]) for i in range(40)]
    got = ngram_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 1).collect()
    shared = [r.score for r in got if r.doc_id % 1000 < 40 and r.doc_id % 5 != 1]
    single = [r.score for r in got if 40 <= r.doc_id < 1000]
    assert min(shared) > max(single)


def test_empty_table(spark):
    assert ngram_scores(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
