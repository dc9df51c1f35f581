"""Conversations read back unchanged; shards have near equal bytes whatever is frequent."""

import hashlib
import random

from martlet.llm.chat_format import CONTROL, digest_chats, format_chats, format_turn, parse
from martlet.llm.shards import kd_shards


def test_turns_read_back():
    pick = random.Random(6)
    bits = [*CONTROL, "\\", "\n", "<", "|im_end|>", "<\\s>", "<\\\\|im_end|>", "[", "INST]", "text", ""]
    for _ in range(3000):  # made-up texts that imitate control strings
        role, text = ("".join(pick.choices(bits, k=pick.randint(0, 5))) for _ in range(2))
        formatted, start, end = format_turn(role, text)
        assert parse(formatted) == [(role, text)]
        assert not any(c in formatted[start:end] for c in CONTROL)
    assert format_turn("user", "a < b \\ c")[0] == "<|im_start|>user\na < b \\ c<|im_end|>\n"


def test_conversations(spark):
    rows = [(c, t, ("user", "assistant")[t % 2], f"text {c} {t} </s>", 0) for c in range(30) for t in range(c % 5 + 1)]
    rows += [(90, None, None, None, 0), (90, 0, "assistant", None, 0), (None, 1, "assistant", "x", 0)]
    got = {r.conv_id: r for r in digest_chats(format_chats(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, number int").repartition(5))).collect()}
    assert len(got) == 32
    for c in range(30):
        turns = [r for r in rows if r[0] == c]
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r[2]}\n{r[3]}\n" for r in turns).encode()).hexdigest()
        learnt = "".join(r[3] for r in turns if r[2] == "assistant")
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert got[90].n_turns == 2 and got[None].loss_chars == 1


def test_shards(spark):
    pick = random.Random(7)
    rows = [(i, "é" * pick.randint(0, 60), pick.choice(["a", "a", "b", None]), pick.choice([None, 1, 5, 900]), "x") for i in range(3000)]
    got = kd_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, n int, size string"), ["lang", "n"], shards=7).collect()
    assert len(got) == 3000
    sizes, slots = [0] * 7, [[] for _ in range(7)]
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(sizes) < 1.02 * min(sizes)


def test_repeated_rows_fill_all_shards(spark):
    rows = [(1, "the same text " * 7, "a")] * 600 + [(None, None, None)] * 100 + [(i, "other text " * 9, "b") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = kd_shards(docs, ["lang"], target_bytes=12_000).collect()
    sizes, slots = {}, {}
    for r in got:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == 1000 and sorted(sizes) == list(range(-(-sum(sizes.values()) // 12_000)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert kd_shards(docs.limit(0), ["lang"], shards=4).count() == 0
