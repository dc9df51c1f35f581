"""Remove text that already occurs earlier in the corpus, to the byte.

A byte goes if any string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller id, or before it in the same document.

Strings are compared by hash, from a sample of positions.  No suffix array is
built: its suffixes would take many times the corpus on disk.

1. *Anchors.*  Of the substrings inside each ``length``-byte string, the one
   with the smallest hash is the string's anchor.  It depends on the string
   alone, so equal strings have their anchors at one common offset, yet only
   about 3 % of all positions are anchors.
2. *Runs.*  Neighbouring strings with one anchor make a run.  Runs are dealt by
   anchor and compared by a hash of all bytes they span: every equal run but the
   first is a repeat.
3. *Edges.*  Runs that share an anchor but differ lie where a repeated passage
   begins or ends.  Only their strings are compared one by one.

Each task first settles the repeats that it can see itself, so a passage in a
third of all documents still sends a row or two per task.  Two strings count as
equal only if two 64-bit hashes agree: those of run and anchor, or those of the
whole string and of its first half.

Every row is a text of its own, whatever its id.  Of rows with the same id, or
with none, the one that is stored first comes first; null ids come before all
others.  A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.bytes_core import PrefixHash, groups, mix, pieces, ranges, remembered, slices
from martlet.llm.scratch import keyed, stored

LENGTH = 100
#: Rows that a task gathers before it settles and sends them.
_HELD = 1 << 20
_LOW = np.uint64((1 << 24) - 1)
#: What a row says: an open run, one that another run's rank leaves unclear, or bytes to remove.
_OPEN, _UNCLEAR, _REPEAT = 0, 1, 2
_ROW = "anchor long, rank long, doc long, start long, size int, kind int"


def _runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive strings with one anchor: text, start, number of strings, anchor, rank."""
    part = max(1, length * 3 // 8)
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = PrefixHash(data)
    raw = sums.windows(part)
    # The position in the low bits makes the leftmost of equal hashes win.
    least = ((raw * np.uint64(0xD6E8FEB86659FD93)) & ~_LOW) | np.arange(len(raw), dtype=np.uint64)
    width, done = length - part + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    at = (least & _LOW).astype(np.int64)
    inner = ends[1:-1]
    new = np.ones(n, dtype=bool)
    new[1:] = at[1:] != at[:-1]
    new[inner[inner < n]] = True
    crossing = ranges(np.maximum(inner - length + 1, 0), np.minimum(inner, length - 1))
    valid = np.ones(n, dtype=bool)
    valid[crossing[crossing < n]] = False
    starts = np.flatnonzero(new & valid)
    stops = np.flatnonzero(np.append(new | ~valid, True))
    count = stops[np.searchsorted(stops, starts, "right")] - starts
    return (np.searchsorted(ends, starts, "right") - 1, starts, count, mix(raw[at[starts]]).view(np.int64),
            sums.of(starts, starts + count - 1 + length).view(np.int64))


def _repeats(value: np.ndarray, check: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows come first of those with their value and check, and which come later than the first."""
    order = np.lexsort((start, doc, check, value))
    v, c, d, s = value[order], check[order], doc[order], start[order]
    new = np.ones(len(v), dtype=bool)
    new[1:] = (v[1:] != v[:-1]) | (c[1:] != c[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(v)), 0))
    return order[new], order[(d != d[first]) | (s != s[first])]


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    names = ["anchor", "rank", "doc", "start", "size", "kind"]
    kinds = [np.int64] * 4 + [np.int32] * 2
    return pa.RecordBatch.from_pydict({n: c.astype(k) for n, c, k in zip(names, columns, kinds)})


def _removal(doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    """Bytes to remove, adjoining pieces joined, under a key that spreads them evenly."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + size)[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    doc, start = doc[first], start[first]
    end = np.maximum.reduceat(end, first) if len(first) else end
    key = mix((doc * 1_000_003 + start).view(np.uint64)).view(np.int64)
    return _batch(key, key, doc, start, end - start, np.full(len(doc), _REPEAT))


def _scan(length: int):
    """Runs of all texts, less those that repeat another of the same task."""
    def settle(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        doc, start, count, anchor, rank = (np.concatenate(c) for c in zip(*held))
        first, later = _repeats(rank, anchor, doc, start)
        yield _removal(doc[later], start[later], count[later] + length - 1)
        doc, start, count, anchor, rank = (c[first] for c in (doc, start, count, anchor, rank))
        # Two runs of an anchor are enough to tell the other tasks that it is unclear.
        order = np.argsort(anchor, kind="stable")
        new = np.ones(len(order), dtype=bool)
        new[1:] = anchor[order][1:] != anchor[order][:-1]
        position = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        more = order[position >= 2]
        anchor[more] = rank[more]
        kind = np.zeros(len(order), dtype=np.int32)
        kind[more] = _UNCLEAR
        yield _batch(anchor, rank, doc, start, count, kind)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered("repeated text")
        held: list[tuple[np.ndarray, ...]] = []
        n = 0
        for batch, data, ends in slices(batches, "text"):
            docs = batch.column("doc").to_numpy()
            for offset, part, bounds in pieces(data, ends, length - 1):
                text, start, *rest = _runs(part, bounds, length)
                held.append((docs[text], start - bounds[text] + offset, *rest))
                n += len(start)
                if n >= _HELD:
                    yield from settle(held)
                    held, n = [], 0
        if n:
            yield from settle(held)
    return scan


def _settle(length: int):
    """Per anchor: repeats of an equal rank, and runs whose ranks differ."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, "anchor"):
            known = rows[5] != _OPEN
            yield _batch(*(c[known] for c in rows))
            anchor, rank, doc, start, count, _ = (c[~known] for c in rows)
            first, later = _repeats(rank, anchor, doc, start)
            yield _removal(doc[later], start[later], count[later] + length - 1)
            _, where, runs = np.unique(anchor[first], return_inverse=True, return_counts=True)
            unclear = first[runs[where] > 1]
            yield _batch(*(c[unclear] for c in (anchor, rank, doc, start, count)), np.full(len(unclear), _UNCLEAR))
    return settle


def _strings(length: int):
    """Every string of the unclear runs, by hash, less those that repeat another of the same task."""
    def settle(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        value, half, doc, start = (np.concatenate(c) for c in zip(*held))
        first, later = _repeats(value, half, doc, start)
        yield _removal(doc[later], start[later], np.full(len(later), length))
        yield _batch(value[first], half[first], doc[first], start[first], np.full(len(first), 1), np.full(len(first), _OPEN))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        n = 0
        for batch, data, ends in slices(batches, "text"):
            lists = batch.column("runs")
            runs = lists.flatten()
            per_text = lists.value_lengths().to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(len(batch)), per_text)
            start, count = (runs.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("start", "size"))
            docs = batch.column("doc").to_numpy()
            for offset, part, bounds in pieces(data, ends, length - 1):
                # Of a long text's pieces, each has the strings that begin in it.
                at = ranges(ends[text] + start, count) - offset
                of = np.repeat(text, count)
                inside = (at >= 0) & (at + length <= len(part))
                at, of = at[inside], of[inside]
                sums = PrefixHash(part)
                held.append((sums.of(at, at + length).view(np.int64), sums.of(at, at + length // 2).view(np.int64), docs[of], at + offset - ends[of]))
                n += len(at)
            if n >= _HELD:
                yield from settle(held)
                held, n = [], 0
        if n:
            yield from settle(held)
    return strings


def _compare(length: int):
    """Strings that do not come first of their kind."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for value, half, doc, start, size, kind in groups(batches, "anchor"):
            known = kind == _REPEAT
            _, later = _repeats(value[~known], half[~known], doc[~known], start[~known])
            yield _removal(np.append(doc[known], doc[~known][later]), np.append(start[known], start[~known][later]),
                           np.append(size[known].astype(np.int64), np.full(len(later), length)))
    return compare


def _cut(whole_characters: bool):
    """Each text's bytes without those to remove."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, ends in slices(batches, "text"):
            lists = batch.column("cuts")
            cuts = lists.flatten()
            text = np.repeat(np.arange(len(batch)), lists.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))
            start, size = (cuts.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("start", "size"))
            begin = np.minimum(ends[text] + start, ends[text + 1])
            depth = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(depth, begin, 1)
            np.add.at(depth, np.minimum(begin + size, ends[text + 1]), -1)
            gone = np.cumsum(depth[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            opens[ends[:-1][ends[:-1] < len(data)]] = gone[ends[:-1][ends[:-1] < len(data)]]
            removed, spans = (np.diff(np.append(0, np.cumsum(x))[ends]) for x in (gone, opens))
            offsets = np.append(0, np.cumsum(np.diff(ends) - removed))
            kept = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gone])])
            if whole_characters:
                kept = pa.array([left.decode("utf-8", "ignore") for left in kept.to_pylist()], pa.string())
            else:
                kept = kept.cast(pa.binary())
            yield pa.RecordBatch.from_pydict({"others": batch.column("others"), "kept": kept,
                                              "n_bytes": np.diff(ends), "n_removed": removed, "n_spans": spans})
    return cut


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """``docs`` with the ``kept`` bytes in place of the text, and counts of bytes, removed bytes and removed runs.

    With ``whole_characters`` what is kept is text, without the halves of
    characters that a cut went through.  Other columns that have the names of
    these four are replaced.
    """
    counts = {"kept": "string" if whole_characters else "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    others = [c for c in docs.columns if c != text_col and c not in counts]
    rows = keyed(docs.select(*others, F.coalesce(F.col(text_col), F.lit("")).alias("_text")), id_col, "_doc")
    rows = rows.select(F.col("_doc").alias("doc"), F.col("_text").alias("text"), F.struct(*others).alias("others"))
    texts = rows.select("doc", "text")
    runs = texts.mapInArrow(_scan(length), _ROW)
    settled = stored(runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_settle(length), _ROW), "runs")
    # One exchange of the texts serves both joins, as both read the same columns and rows of it.
    by_doc = rows.where(F.col("doc").isNotNull()).repartition("doc")
    unclear = (settled.where(F.col("kind") == _UNCLEAR).groupBy("doc")
               .agg(F.collect_list(F.struct("start", "size")).alias("runs")))
    edges = (by_doc.join(unclear, "doc").mapInArrow(_strings(length), _ROW)
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(length), _ROW))
    cuts = (settled.where(F.col("kind") == _REPEAT).unionByName(edges).groupBy("doc")
            .agg(F.collect_list(F.struct("start", "size")).alias("cuts")))
    return (by_doc.join(cuts, "doc", "left")
            .mapInArrow(_cut(whole_characters), ", ".join([f"others {rows.schema['others'].dataType.simpleString()}", *(f"{c} {t}" for c, t in counts.items())]))
            .select("others.*", *counts))


def repeated_text_removal(spark, sf_dir: str) -> DataFrame:
    """Digest of what is left of every document once earlier text is removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
