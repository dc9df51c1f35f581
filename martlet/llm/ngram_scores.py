"""Score texts with a bigram language model held in log-frequency Bloom filters.

Counts of words and word pairs are gathered over all training documents.  A
count is stored by its logarithm: an n-gram of level q is entered q times, as
(n-gram, 1) to (n-gram, q).  Reading it back probes level after level until one
is missing, so the filter needs no keys and errs only upwards, rarely.

Every n-gram has a place in the model, however large the corpus is.  N-grams are
dealt by hash to shares whose number follows the length of all texts, and each
share becomes a filter of bounded size.  The filters are broadcast in turn, as
many at a time as ``block_bytes`` allows.  Texts ask in chunks, once per distinct
n-gram, and keep one byte for each answer; the texts themselves stay where they
are, only the numbers of their words travel.  A larger cluster can take larger
blocks, and then needs fewer turns.

Pairs and words are mixed in several fixed weights.  A text's probability is the
mean of what each weight gives, so texts made of known phrases lean on pairs and
others on words, with nothing to tune.

A training document is scored as if it had been left out: its own n-grams are
taken off the counts.  So training and held-out documents compare, and only text
that others share scores high.  The word model beside it is exact and leaves
nothing out.

A null text is empty and has only the end token.  A null id counts as the empty
text when documents are dealt to training and held-out rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.bytes_core import LOWER, NOT_SPACE, PrefixHash, groups, mix, slices, word_bounds
from martlet.llm.scratch import stored
from martlet.session import scratch_path

#: Bytes of text for each share of the n-grams, tokens that ask together, and bytes of filters broadcast at a time.
SHARE_BYTES, CHUNK_TOKENS, BLOCK_BYTES = 8 << 20, 1 << 20, 32 << 20
#: Ratio between the counts of two levels, hash functions, and bits per entry (2 % of probes err).
_RATIO, _PROBES, _BITS = 1.5, 4, 9
#: Weights of the pair model; a text's probability is the mean over all of them.
WEIGHTS = (0.0, 0.1, 0.5, 0.9)
#: Rows in a page of the stored questions, so that a turn reads only its own shares.
_PAGE_ROWS = 128
_END = np.uint64(0x5851F42D4C957F2D)


def _tokens(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, an end token after each text, and each text's number of tokens."""
    data = LOWER[data]
    starts, stops = word_bounds(data, ends, NOT_SPACE)
    bounds = np.searchsorted(starts, ends)
    words = PrefixHash(data).of(starts, stops)
    return np.insert(words, bounds[1:], _END), np.diff(bounds) + 1


def _grams(tokens: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct words and pairs, each with every token's place among them; a text starts after an end."""
    before = np.append(_END, tokens[:-1])
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    return [np.unique(grams, return_inverse=True) for grams in (tokens, pairs)]


def _count_of(level: int) -> float:
    """Geometric middle of the whole numbers that a level stands for."""
    low, high = int(np.ceil(_RATIO ** (level - 1) - 1e-9)), int(np.ceil(_RATIO ** level - 1e-9)) - 1
    return (low * high) ** 0.5


_COUNTS = np.array([0.0] + [_count_of(level) for level in range(1, 100)])


class Filter:
    """Levels of n-grams, read by probing packed bits."""

    def __init__(self, bits: bytes):
        self.bits = np.frombuffer(bits, np.uint8)

    @classmethod
    def holding(cls, grams: np.ndarray, counts: np.ndarray) -> Filter:
        levels = np.floor(np.log(counts) / np.log(_RATIO) + 1e-9).astype(np.int64) + 1
        bits = np.zeros(max(8, -(-int(levels.sum()) * _BITS // 8)) * 8, dtype=bool)
        each = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels) + 1
        entries = cls._entry(np.repeat(grams, levels), each)
        for probe in range(_PROBES):
            bits[cls._place(entries, probe, len(bits))] = True
        return cls(np.packbits(bits, bitorder="little").tobytes())

    @staticmethod
    def _entry(gram: np.ndarray, level: np.ndarray) -> np.ndarray:
        return mix(gram + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))

    @staticmethod
    def _place(entry: np.ndarray, probe: int, size: int) -> np.ndarray:
        """An entry's bit for one of the hash functions."""
        step = (entry << np.uint64(32)) | np.uint64(1)
        return ((entry + np.uint64(probe) * step) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The stored level of each n-gram; 0 if absent."""
        level, left = np.zeros(len(grams), dtype=np.uint8), np.arange(len(grams))
        while len(left):
            entries = self._entry(grams[left], level[left] + np.uint8(1))
            for probe in range(_PROBES):  # most absent n-grams fail the first probe
                place = self._place(entries, probe, len(self.bits) * 8)
                there = (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                left, entries = left[there], entries[there]
            left = left[level[left] < len(_COUNTS) - 1]
            level[left] += 1
        return level


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of ``values`` between the bounds as binary values."""
    at = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: Iterable[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _runs(keys: np.ndarray) -> np.ndarray:
    """Bounds of the runs of equal keys."""
    return np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))


def _hashes(column: np.ndarray, share: int) -> np.ndarray:
    """Words are kept as whole hashes; of pairs 32 bits tell those of a share apart."""
    return _unpacked(column, np.uint32 if share % 2 else np.uint64).astype(np.uint64)


def _ask(shares: int, chunk_tokens: int):
    """Texts as numbers of their chunk's distinct words, and each chunk's distinct n-grams with their training counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            tokens, per_text = (np.concatenate(x) for x in list(zip(*held))[:2])
            ids, held_out = (pa.concat_arrays(x) for x in list(zip(*held))[2:])
            ends = np.append(0, np.cumsum(per_text))
            learnt = np.repeat(~held_out.to_numpy(zero_copy_only=False), per_text)
            for size, (gram, where) in enumerate(_grams(tokens)):
                if not size:
                    rows = len(ids)
                    yield pa.RecordBatch.from_pydict({
                        "chunk": np.full(rows, chunk), "id": ids, "held_out": held_out, "words": _packed(where.astype(np.uint32), ends),
                        "share": pa.nulls(rows, pa.int32()), "grams": pa.nulls(rows, pa.binary()), "n": pa.nulls(rows, pa.binary())})
                n = np.bincount(where, weights=learnt).astype(np.uint32)
                share = ((gram >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int32) * 2 + size
                bounds = _runs(share)
                rows = len(bounds) - 1
                yield pa.RecordBatch.from_pydict({
                    "chunk": np.full(rows, chunk), "id": pa.nulls(rows, ids.type), "held_out": pa.nulls(rows, pa.bool_()),
                    "words": pa.nulls(rows, pa.binary()), "share": share[bounds[:-1]],
                    "grams": _packed(gram.astype(np.uint32) if size else gram, bounds), "n": _packed(n, bounds)})

        held: list[tuple] = []
        for batch, data, ends in slices(batches, "text"):
            if not held:
                chunk = batch.column("row")[0].as_py()
            held.append((*_tokens(data, ends), batch.column("id"), batch.column("held_out")))
            if sum(len(x[0]) for x in held) >= chunk_tokens:
                yield from flush()
                held = []
        if held:
            yield from flush()
    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each share's filter, and for every chunk the exact counts of its words."""
    for share, chunk, grams, n in groups(batches, "share"):
        bounds = _runs(share)
        for a, b in zip(bounds[:-1], bounds[1:]):
            gram, where = np.unique(_hashes(grams[a:b], share[a]), return_inverse=True)
            count = np.bincount(where, weights=_unpacked(n[a:b], np.uint32)).astype(np.int64)
            bits = Filter.holding(gram[count > 0], count[count > 0]).bits.tobytes()
            is_word = share[a] % 2 == 0
            yield pa.RecordBatch.from_pydict({
                "share": share[a:a + 1], "chunk": pa.nulls(1, pa.int64()), "counts": pa.nulls(1, pa.binary()),
                "bits": pa.array([bits], pa.binary()), "size": [len(bits)],
                "tokens": [int(count.sum()) if is_word else 0], "distinct": [int((count > 0).sum()) if is_word else 0]})
            if is_word:
                rows = b - a
                ends = np.append(0, np.cumsum([len(x) // 4 for x in n[a:b]]))
                none = pa.nulls(rows, pa.int64())
                yield pa.RecordBatch.from_pydict({
                    "share": share[a:b], "chunk": chunk[a:b], "counts": _packed(count[where], ends),
                    "bits": pa.nulls(rows, pa.binary()), "size": none, "tokens": none, "distinct": none})


def _probe(filters):
    """The levels of the n-grams that chunks ask for, from broadcast filters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = zip(batch.column("share").to_pylist(), batch.column("grams").to_pylist())
            levels = [Filter(filters.value[share]).levels(_hashes([grams], share)).tobytes() for share, grams in asked]
            yield pa.RecordBatch.from_pydict({"chunk": batch.column("chunk"), "share": batch.column("share"), "levels": pa.array(levels, pa.binary())})
    return run


def _levels(asked: DataFrame, counted: DataFrame, block_bytes: int) -> DataFrame:
    """Broadcast the filters in blocks of at most ``block_bytes``, or one filter, and store what each block answers."""
    spark = asked.sparkSession
    path = scratch_path(spark, "ngram-levels")
    blocks, room = [[]], block_bytes
    for share, size in counted.where("size is not null").select("share", "size").orderBy("share").collect():
        if blocks[-1] and size > room:
            blocks.append([])
            room = block_bytes
        blocks[-1].append(share)
        room -= size
    for block in blocks:
        inside = F.col("share").between(*((block[0], block[-1]) if block else (0, 0)))
        filters = spark.sparkContext.broadcast(
            {r.share: bytes(r.bits) for r in counted.where(inside & F.col("size").isNotNull()).select("share", "bits").collect()})
        (asked.where(inside).select("share", "chunk", "grams").mapInArrow(_probe(filters), "chunk long, share int, levels binary")
         .write.mode("append").option("compression", "zstd").parquet(path))
        filters.destroy()
    return spark.read.schema("chunk long, share int, levels binary").parquet(path)


def _others(count: np.ndarray, where: np.ndarray, text: np.ndarray, learnt: np.ndarray) -> np.ndarray:
    """Each token's n-gram count without what its own text added to it."""
    _, at, own = np.unique(text * len(count) + where, return_inverse=True, return_counts=True)
    return np.maximum(count[where] - own[at] * learnt, 0)


def _score(total: int, distinct: int):
    scale = total + 0.5 * (distinct + 1)

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("share")

        def answer(column: str, kind: type, size: int = 0) -> np.ndarray:
            """What a column says of the chunk's distinct words or, for ``size`` 1, pairs."""
            return _unpacked([x for x, share in zip(answers.column(column).to_pylist(), answers.column("share").to_pylist())
                              if x is not None and share % 2 == size], kind)

        word, exact = answer("grams", np.uint64), answer("counts", np.int64)
        packed = texts.column("words").to_numpy()
        per_text = np.array([len(x) // 4 for x in packed])
        first = np.cumsum(per_text) - per_text
        where = _unpacked(packed, np.uint32)
        text = np.repeat(np.arange(len(per_text)), per_text)
        learnt = np.repeat(~texts.column("held_out").to_numpy(), per_text)
        words, pairs = (_others(_COUNTS[answer("levels", np.uint8, size)], at, text, learnt)
                        for size, (_, at) in enumerate(_grams(word[where])))
        # A text starts after an end, whose count without this text is known at its last token.
        before = np.append(0, words[:-1])
        before[first] = words[first + per_text - 1]
        alone = (words + 0.5) / scale
        follows = np.where(before > 0, np.minimum(pairs / np.maximum(before, 1), 1.0), alone)
        scores = np.stack([np.add.reduceat(np.log10(weight * follows + (1 - weight) * alone), first) for weight in WEIGHTS])
        best = scores.max(axis=0)
        known = exact[where]
        return pa.table({
            "id": texts.column("id"), "held_out": texts.column("held_out"), "n_tokens": per_text,
            "n_known": np.add.reduceat((known > 0).astype(np.int64), first), "train_tokens": np.full(len(per_text), total),
            "base_score": np.add.reduceat(np.log10((known + 0.5) / scale), first),
            "score": best + np.log10(np.mean(10.0 ** (scores - best), axis=0))})
    return run


def ngram_scores(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", share_bytes: int = SHARE_BYTES,
                 chunk_tokens: int = CHUNK_TOKENS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row: ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``base_score`` is the exact word model's log10 probability with half a count
    added to every word, ``score`` that of the filters' bigram model.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        (~training).alias("held_out"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    shares = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // share_bytes
    asked = stored(texts.mapInArrow(_ask(shares, chunk_tokens), f"chunk long, id {id_type}, held_out boolean, words binary, "
                                                                "share int, grams binary, n binary"), "ngrams", page_rows=_PAGE_ROWS)
    counted = stored(asked.where("share is not null").select("share", "chunk", "grams", "n")
                     .repartition("share").sortWithinPartitions("share")
                     .mapInArrow(_count, "share int, chunk long, counts binary, bits binary, size long, tokens long, distinct long"),
                     "ngram-counts")
    total, distinct = counted.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    answers = (counted.where("chunk is not null").select("chunk", "share", "counts")
               .unionByName(asked.where("share % 2 = 0").select("chunk", "share", "grams"), allowMissingColumns=True)
               .unionByName(_levels(asked, counted, block_bytes), allowMissingColumns=True))
    return (asked.where("share is null").select("chunk", "id", "held_out", "words").groupBy("chunk")
            .cogroup(answers.groupBy("chunk"))
            .applyInArrow(_score(total, distinct), f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                                   "base_score double, score double")
            .withColumnRenamed("id", id_col))


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents, learnt from four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return ngram_scores(docs, F.crc32(name.cast("binary")) % 5 != 1)
