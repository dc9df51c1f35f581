"""Counts match a plain reading of the text; URL rules match a plain scan of the list."""

import math
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from martlet.llm import quality_rules
from martlet.llm.quality_rules import counts, quality
from martlet.llm.tokens import byte_bpe
from martlet.llm.url_rules import PAGE_RULES, judge_urls

SPACE = " \t\n\v\f\r"


def split(text):
    return "".join(" " if c in SPACE else c for c in text).split(" ")


def by_hand(text):
    words = [w for w in split(text) if w]
    lines = [l for l in text.split("\n") if l.strip(SPACE)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times, hit = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            hit.update(range(i, i + 8))
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit)]


def test_counts():
    pick = random.Random(8)
    texts = ["", "\n", "a\n a\na\n", "x " * 30] + [
        "".join(pick.choice(["ab", "é#", " ", "\n", "\t", "of the ", "one two three four five six seven eight "]) for _ in range(pick.randint(1, 90)))
        for _ in range(200)]
    raw = [t.encode() for t in texts]
    got = counts(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0] + [len(r) for r in raw]))
    assert np.stack(list(got.values()), axis=1).tolist() == [by_hand(t) for t in texts]


def test_odd_documents_stand_out(spark):
    pick = random.Random(9)
    words = ["the", "river", "turns", "north", "before", "a", "small", "town", "where", "people", "trade", "wool", "and", "bread", "in", "spring"]
    prose = lambda: " ".join(pick.choices(words, k=100))
    rows = [(i, prose(), None if i % 2 else "en", 1) for i in range(200)]
    noise = [(900, " ".join(f"#%{pick.randint(0, 99999)}$&" for _ in range(100)), "en", 1), (901, None, "en", 1), (902, "few words", "en", 1)]
    got = {r.doc_id: r for r in quality(spark.createDataFrame(rows + noise, "doc_id long, text string, lang string, kept int")).select("doc_id", "quality.*").collect()}
    assert len(got) == 203 and sum(not got[i].kept for i in range(200)) <= 2
    assert not any(got[i].kept for i in (900, 901, 902)) and not got[900].base_failed and got[901].base_failed


def test_common_junk_and_rare_classes(spark):
    pick = random.Random(10)
    words = ["the", "river", "turns", "north", "before", "a", "small", "town", "where", "people", "trade", "wool", "and", "bread", "in", "spring"]
    # Noise made up for this test: a third of all rows, and the only text of its language and length.
    noise = lambda n: " ".join(f"#%{pick.randint(0, 99999)}$&" for _ in range(n))
    rows = [(i, " ".join(pick.choices(words, k=100)), "en") for i in range(120)]
    rows += [(i, noise(100), "en") for i in range(200, 260)] + [(300, noise(100), "fi"), (301, noise(3000), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for few in (60, 20):
        got = quality(docs, good=spark.range(few).withColumnRenamed("id", "doc_id")).select("doc_id", "quality.*").collect()
        assert len(got) == len(rows) and not any(r.base_failed for r in got)
        assert not any(r.kept for r in got if r.doc_id >= 200) and sum(not r.kept for r in got if r.doc_id < 200) <= 2


def test_measures_are_those_of_whole_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    own, other = byte_bpe(folder), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    pick = random.Random(11)
    texts = ["", " ", "  two  spaces \n\n  x", "a\r\n;\r b", "a\u3000 b", "日本語 text 😀", "word " * 40000] + [
        "".join(pick.choices(["the", " ", " ", "\n", "  ", "Wörter", "1", "}\r", "\t", "😀"], k=200)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    for r in quality(docs, returned=["text"]).select("text", "quality.*").collect():
        tokens, pieces = own.encode_ordinary(r.text), other.encode(r.text.removeprefix(" ")) or [0]
        assert math.isclose(r.chars_per_token, r.word_chars / max(1, len(tokens))), r.text
        assert math.isclose(r.chars_per_piece, r.word_chars / len(pieces)), r.text
        assert math.isclose(r.byte_share, sum(map(other.is_byte, pieces)) / len(pieces)), r.text
        share = [n / len(tokens) for n in Counter(tokens).values()]
        assert math.isclose(r.token_entropy, -sum(p * math.log2(p) for p in share), abs_tol=1e-9)


def test_no_good_document_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "word " * 10), (2, " ".join(map(str, range(50))))], "doc_id long, text string").withColumn("lang", F.lit(None))
    none = spark.createDataFrame([], "doc_id long")
    assert {r.doc_id: r.quality.kept for r in quality(docs, good=none).collect()} == {1: False, 2: True}
    assert quality(docs.limit(0), good=none).count() == 0


def test_url_rules(spark):
    urls = ["http://a.com/", "https://EXAMPLE.com/en/1?x", "http://www.example.com/en/#a", "http://b.net/es/x", "http://b.net/es", "http://net/fr/",
            "http://notexample.com/en/", "no scheme.com/en/", None, "", "x://", "http://example.com/EN/", "http://a.org/en/://b.com/", "http://example.com/en/1?x"]
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    got = judge_urls(spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id int, url string, rule string"), rules).collect()
    assert len(got) == len(urls)
    for r in got:
        rest = (r.url or "").partition("://")[2].split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for v, h, p in PAGE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r.judged.host, r.judged.path, r.judged.rule, r.judged.verdict) == (host, path, rule, verdict), r


def test_long_hosts_and_no_rules(spark):
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame([(1, "http://" + "a." * 200_000 + "example.com/en/1"), (2, "http://com/"), (2, "http://com/")], "page_id int, url string")
    assert sorted((r.page_id, r.judged.rule) for r in judge_urls(pages, rules).collect()) == [(1, "example.com/en/"), (2, "com/"), (2, "com/")]
    assert {r.judged.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_good_documents_are_found_without_moving_texts(spark, tmp_path, capsys, monkeypatch):
    rows = [(i, f"some words of text {i} " * 9, "en") for i in range(30)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "docs"))
    docs, seen = spark.read.parquet(str(tmp_path / "docs")), []
    monkeypatch.setattr(quality_rules, "_with_quartiles", lambda rows, good, f=quality_rules._with_quartiles: seen.append(good) or f(rows, good))
    for returned in (["doc_id"], ["text"], docs.columns):
        got = quality(docs, good=docs.where("doc_id < 20").select("doc_id"), returned=returned)
        assert got.columns == [*returned, "quality"] and got.count() == 30
        seen[-1].explain()
        above, join, below = capsys.readouterr().out.partition("Join")
        assert join and "MapInArrow" not in above and ("text" in returned) == ("MapInArrow" in below)
