"""Cut texts into prefix, middle and suffix, and reorder them to train infilling.

A text is a run of units: whole ASCII words, and single characters otherwise.
Cuts fall between units, at ranks drawn from a hash of the text's id and the
epoch, so every epoch cuts anew and a rerun cuts alike.

Where the unit of a given rank begins is answered by a learned index over all
unit boundaries of a batch.  Straight lines map ranks to offsets; a line that
errs by more than a byte can hold is split.  The stored residual then corrects
each prediction exactly.  The index takes a byte per boundary instead of eight
and serves the cuts of all epochs.

A null or empty text, and one that holds a sentinel itself, stays plain, as do
a tenth of all texts.  A null id draws like an empty one; rows with the same id
draw the same numbers.  A task needs about 30 bytes of memory per byte of its
longest text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.bytes_core import remembered, slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percent of texts that are cut at all, and of those the percent that begin with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
#: Boundaries under one line at first, and the largest error that a residual can correct.
_LINE, _BOUND = 1024, 127
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True


class RankIndex:
    """Offsets by rank: straight lines with an error bound, and what each offset is off its line."""

    def __init__(self, offsets: np.ndarray, line: int = _LINE):
        self.residuals = np.zeros(len(offsets), dtype=np.int8)
        first = np.arange(0, len(offsets), line)
        size = np.diff(np.append(first, len(offsets)))
        fitted = []
        while len(first):
            slope = (offsets[first + size - 1] - offsets[first]) / np.maximum(size - 1, 1)
            begin = np.cumsum(size) - size
            within = np.arange(size.sum()) - np.repeat(begin, size)
            rank = np.repeat(first, size) + within
            error = offsets[rank] - self._on_line(np.repeat(offsets[first], size), np.repeat(slope, size), within)
            good = np.maximum.reduceat(np.abs(error), begin) <= _BOUND
            inside = np.repeat(good, size)
            self.residuals[rank[inside]] = error[inside]
            fitted.append((first[good], offsets[first[good]], slope[good]))
            # A line through two offsets has no error, so halving comes to an end.
            first, size = first[~good], size[~good]
            half = size // 2
            first, size = np.append(first, first + half), np.append(half, size - half)
        starts, bases, slopes = (np.concatenate(x) for x in zip(*fitted))
        order = np.argsort(starts)
        self.starts, self.bases, self.slopes = starts[order], bases[order], slopes[order]

    @staticmethod
    def _on_line(base: np.ndarray, slope: np.ndarray, within: np.ndarray) -> np.ndarray:
        return base + np.rint(slope * within).astype(np.int64)

    def offset(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offset at each rank."""
        line = np.searchsorted(self.starts, ranks, "right") - 1
        return self._on_line(self.bases[line], self.slopes[line], ranks - self.starts[line]) + self.residuals[ranks]


def _unit_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    letter = _LETTER[data]
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[ends[:-1][ends[:-1] < len(data)]] = True
    return np.flatnonzero(starts)


def _draws(epoch: int, names: list[str]) -> np.ndarray:
    """Four whole numbers below 2**32 per name."""
    return np.frombuffer(b"".join(sha256(f"{epoch}:{name}".encode()).digest()[:16] for name in names), ">u4").reshape(-1, 4).astype(np.int64)


def _cut(epochs: Sequence[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered("fill in middle")
        for batch, data, ends in slices(batches, "text"):
            starts = _unit_starts(data, ends)
            index = RankIndex(np.append(starts, len(data)))
            first = np.searchsorted(starts, ends)
            n = np.diff(first)
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            raw = data.tobytes()
            texts = [raw[a:b] for a, b in zip(ends[:-1], ends[1:])]
            whole = np.array([not t or PREFIX in t or SUFFIX in t or MIDDLE in t for t in texts], dtype=bool)
            names = batch.column("name").to_pylist()
            for epoch in epochs:
                h = _draws(epoch, names).reshape(-1, 4)
                ranks = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
                one, two = index.offset(first[:-1] + ranks[:, 0]), index.offset(first[:-1] + ranks[:, 1])
                plain = whole | (h[:, 2] % 100 >= CUT_PERCENT)
                form = np.where(plain, "plain", np.where(h[:, 3] % 100 < SUFFIX_FIRST_PERCENT, "spm", "psm"))
                output = []
                for text, how, a, b in zip(texts, form, one - ends[:-1], two - ends[:-1]):
                    if how == "psm":
                        text = PREFIX + text[:a] + SUFFIX + text[b:] + MIDDLE + text[a:b]
                    elif how == "spm":
                        text = SUFFIX + text[b:] + PREFIX + text[:a] + MIDDLE + text[a:b]
                    output.append(text)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id"), "epoch": np.full(len(batch), epoch, np.int32), "n": n, "form": pa.array(form, pa.string()),
                    "prefix_chars": pa.array(chars[one] - chars[ends[:-1]], mask=plain),
                    "middle_chars": pa.array(chars[two] - chars[one], mask=plain),
                    "output": pa.array(output, pa.binary()).cast(pa.string())})
    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", epochs: Sequence[int] = (1,)) -> DataFrame:
    """Per row and epoch: its id, ``epoch``, number of units ``n``, ``form``, lengths of prefix and middle, and the ``output`` text.

    ``form`` is ``plain``, ``psm`` (prefix, suffix, middle) or ``spm`` (suffix first).
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"),
                        F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_cut(tuple(epochs)), f"id {id_type}, epoch int, n long, form string, prefix_chars long, middle_chars long, "
                                                 "output string").withColumnRenamed("id", id_col)


def original_text(form: Column, output: Column) -> Column:
    """The text that an output was made of.  No part holds a sentinel, so each stands where it was put."""
    prefix, suffix, middle = (F.instr(output, mark.decode()) for mark in (PREFIX, SUFFIX, MIDDLE))
    between = lambda start, end: F.substring(output, start + 3, end - start - 3)
    return (F.when(form == "psm", F.concat(between(prefix, suffix), F.substring(output, middle + 3, F.length(output)), between(suffix, middle)))
            .when(form == "spm", F.concat(between(prefix, middle), F.substring(output, middle + 3, F.length(output)), between(suffix, prefix)))
            .otherwise(output))


def infilling_documents(spark, sf_dir: str) -> DataFrame:
    """Digests of all documents prepared for infilling, and of the texts restored from them."""
    cut = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(original_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
