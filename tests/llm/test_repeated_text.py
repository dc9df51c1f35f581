"""Repeated text is removed to the byte, as a plain scan of all strings finds it."""

import random

from martlet.llm.repeated_text import without_repeats


def by_hand(docs: dict[int, bytes], length: int) -> dict[int, tuple[bytes, int]]:
    seen, out = set(), {}
    for key in sorted(docs):
        text = docs[key]
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(text[i:i + length])
        out[key] = (bytes(b for b, g in zip(text, gone) if not g), sum(gone))
    return out


def test_matches_plain_scan(spark):
    pick = random.Random(5)
    words = lambda n: " ".join("".join(pick.choices("abcdeé", k=pick.randint(1, 9))) for _ in range(n))
    shared, line = words(60), words(17)
    texts = [words(pick.randint(0, 120)) for _ in range(60)]
    texts += [t[:200] + shared[pick.randint(0, 80):] + t[200:] for t in texts[:25]] + texts[:10]
    texts += [words(20) + line + words(20) for _ in range(20)]
    texts += ["", "a" * 700, "ab" * 400, "x" * 99, "x" * 100, "x" * 101, shared * 3, None]
    pick.shuffle(texts)
    rows = [(i * 3, t, "extra") for i, t in enumerate(texts)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)).collect()
    want = by_hand({i: (t or "").encode() for i, t, _ in rows}, 100)
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in got} == want
    assert all((r.n_spans > 0) == (r.n_removed > 0) for r in got)


def test_rows_that_share_an_id(spark):
    pick = random.Random(6)
    words = lambda n: " ".join("".join(pick.choices("abcdef", k=pick.randint(1, 9))) for _ in range(n))
    passage = words(40)
    texts = [words(60), words(60), passage + words(9), words(9) + passage, words(60), None, words(9) + passage + words(30)]
    rows = [(1, texts[0]), (1, texts[1]), (5, texts[2]), (5, texts[3]), (None, texts[4]), (None, texts[5]), (None, texts[6])]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    order = [4, 5, 6, 0, 1, 2, 3]  # nulls first
    want = by_hand({i: (texts[at] or "").encode() for i, at in enumerate(order)}, 100)
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in got) == sorted((rows[at][0] or 0, want[i][0]) for i, at in enumerate(order))
    assert sum(n for _, n in want.values()) > 200


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert without_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "word " * 50), (1, "word " * 50), (None, None)]
    got = without_repeats(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 3 and sorted(r.n_removed for r in got) == [0, 245, 250]


def test_texts_move_once(spark, tmp_path, capsys):
    pick = random.Random(7)
    words = lambda n: " ".join("".join(pick.choices("abcdef", k=pick.randint(1, 9))) for _ in range(n))
    passage = words(40)
    rows = [(i, words(20) + passage + words(20)) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    off = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in off:
        spark.conf.set(name, "-1")  # as for a table too large to broadcast
    try:
        left = without_repeats(spark.read.parquet(str(tmp_path / "docs")))
        assert sum(r.n_removed > 0 for r in left.collect()) == 39
        left.explain()
    finally:
        for name in off:
            spark.conf.unset(name)
    assert "ReusedExchange" in capsys.readouterr().out
