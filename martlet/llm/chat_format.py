"""Format conversations for training, and prove that they read back unchanged.

A turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.  A parser for just this grammar reads each
rendered turn back.  Where what it finds differs from the source, because a text
holds a control string or something that looks like an escape, that text is
escaped by one more backslash inside each such string and rendered again, until
both agree.  Texts without such strings stay as they are.

Turns of a conversation are streamed in order and never gathered, so one
conversation may hold any number of them.  Turns without a number come first;
repeated turns are kept.  A null role or text is empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Strings that chat models read as control tokens.
CONTROL = [OPEN, CLOSE, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>", "<pad>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
#: A control string with any number of backslashes after its first character.
_CONTROL = re.compile("|".join(rf"{re.escape(c[0])}(\\*){re.escape(c[1:])}" for c in sorted(CONTROL, key=len, reverse=True)))
_TURN = re.compile(re.escape(OPEN) + "([^\n]*)\n(.*?)" + re.escape(CLOSE) + "\n", re.S)
_LEARNT = "assistant"


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def _role(role: str) -> str:
    """A role on one line: a backslash marks a line feed or itself."""
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _role_back(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn's formatted text, and where its own text starts and ends there."""
    head = f"{OPEN}{role}\n"
    return f"{head}{text}{CLOSE}\n", len(head), len(head) + len(text)


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """Turns as (role, text), or None if anything stands outside the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if turn is None or any(m[0][1] != "\\" for m in _CONTROL.finditer(turn[1] + "\n" + turn[2])):
            return None
        turns.append((unescape(_role_back(turn[1])), unescape(turn[2])))
        at = turn.end()
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """Render, read back, and escape what conflicts until the turn is identical."""
    shown_role, shown = _role(role), text
    while True:
        formatted = render(shown_role, shown)
        found = parse(formatted[0])
        if found == [(role, text)]:
            return formatted
        if found is None or len(found) != 1 or found[0][1] != text:
            shown = escape(text)
        if found is None or len(found) != 1 or found[0][0] != role:
            shown_role = _role(escape(role))


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, at, number = object(), 0, 0
    for batch in batches:
        rows = []
        for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "text"))):
            if key != conversation:
                conversation, at, number = key, 0, 0
            formatted, start, end = format_turn(role or "", text or "")
            learnt = role == _LEARNT
            rows.append((number, formatted, at, at + start if learnt else None, at + end if learnt else None))
            at, number = at + len(formatted), number + 1
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([batch.column("conv"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                         ["conv", "number", "formatted", "start", "loss_start", "loss_end"])


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per turn, those of a conversation together and in order.

    ``formatted`` texts joined in order are the conversation; ``start`` is a
    turn's place in it, and characters from ``loss_start`` to ``loss_end`` are
    trained on.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    kind = rows.schema["conv"].dataType.simpleString()
    return (rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
            .mapInArrow(_format, f"conv {kind}, number long, formatted string, start long, loss_start long, loss_end long")
            .withColumnRenamed("conv", conv_col))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read formatted conversations back and sum them up."""
    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    state: list = []

    def summed(states: list[list], conv: pa.DataType) -> pa.RecordBatch:
        rows = [[key, n, turns.hexdigest(), learnt, loss.hexdigest(), chars] for key, n, turns, learnt, loss, chars in states]
        columns = list(zip(*rows)) or [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [conv, *kinds])], names)

    kind = pa.int64()
    for batch in batches:
        kind, done = batch.schema.field("conv").type, []
        for row in batch.to_pylist():
            if not state or row["conv"] != state[0]:
                if state:
                    done.append(state)
                state = [row["conv"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in parse(row["formatted"]):
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
            if row["loss_start"] is not None:
                learnt = unescape(row["formatted"][row["loss_start"] - row["start"]:row["loss_end"] - row["start"]])
                state[3] += len(learnt)
                state[4].update(learnt.encode())
            state[5] += len(row["formatted"])
        yield summed(done, kind)
    if state:
        yield summed([state], kind)


def digest_chats(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation, what its formatted text reads back as."""
    rows = formatted.withColumnRenamed(conv_col, "conv")  # still grouped and in order
    kind = rows.schema["conv"].dataType.simpleString()
    return rows.mapInArrow(_digest, f"conv {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                    "formatted_chars long").withColumnRenamed("conv", conv_col)
