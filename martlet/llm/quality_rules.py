"""Reject documents that tokenisers of ordinary text read badly.

Two public vocabularies read every text.  A document is measured by its
characters per token in each, the share of tokens that fall back to single
bytes, and the entropy of its tokens.  Prose of one language and length keeps
within narrow bands; upper-case shouting, symbol noise, tables and repetition
fall outside.

The bands come from documents known to be good: per language and length class
(word counts within a power of two) the median, plus or minus a number of
spreads, taken from the quartiles.  Junk cannot widen them, however common it
is.  The quartiles of a class lean on those of its language, or for the entropy,
which grows with length, on those of its length in all languages; these in turn
lean on those of all good text.  The fewer good documents a class has, the more
it leans, so every document is judged and no threshold changes a verdict.
Measures are rounded and quartiles exact, so a rerun gives the same verdicts.

Before that a document fails outright if it has fewer than 20 words, or if more
than 30 % of its words lie in runs of eight words that occur again in it.
A null text has no words; a null language is a language of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.bytes_core import NOT_SPACE, PrefixHash, mix, remembered, slices, word_bounds
from martlet.llm.scratch import stored
from martlet.llm.tokens import PieceTokens, byte_bpe, piece_starts, tokenizer_folder

MIN_WORDS, MAX_REPEATED_PERCENT, REPEAT_WORDS = 20, 30, 8
#: Spreads that a measure may lie from its class's median, and good documents that the wider band counts for.
BAND_WIDTH, WIDER = 4.5, 50
#: Measures, and whether a value under or over the band rejects.
MEASURES = {"chars_per_token": (True, True), "chars_per_piece": (True, False),
            "byte_share": (False, True), "token_entropy": (True, False)}
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _spaced_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces begin that neither vocabulary reads across: at each text, and at white space that a space begins."""
    starts = piece_starts(data, ends)
    return starts[(data[starts] == 32) | np.isin(starts, ends)]


def _table(folder: str) -> PieceTokens:
    """Tokens of one vocabulary, and per text piece the tokens and byte fallbacks of the other.

    The other vocabulary puts a space before whatever it encodes, which stands
    for the piece's own.  At the start of a text one space goes uncounted.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    alone = model.piece_to_id("▁")
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])

    def measure(texts: list[str]) -> np.ndarray:
        ids = [ids or [alone] for ids in model.encode([t.removeprefix(" ") for t in texts], num_threads=1)]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        fallback = np.append(0, np.cumsum(is_byte[np.fromiter((i for x in ids for i in x), np.int64, int(length.sum()))]))
        ends = np.cumsum(length)
        return np.stack([length, fallback[ends] - fallback[ends - length]], axis=1).astype(np.int32)
    return PieceTokens(byte_bpe(folder).encode_ordinary, measure, _spaced_starts)


def counts(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines, and words in repeated runs, per text."""
    n = len(ends) - 1
    per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[ends])
    starts, stops = word_bounds(data, ends, NOT_SPACE)
    bounds = np.searchsorted(starts, ends)
    text = np.repeat(np.arange(n), np.diff(bounds)).astype(np.uint64)
    sums = PrefixHash(data)

    breaks = np.append(np.flatnonzero(data == 10), len(data))
    line_start = np.union1d(breaks[:-1] + 1, ends[:-1])
    line_start = line_start[line_start < len(data)]
    of = np.searchsorted(ends, line_start, "right") - 1
    line_end = np.minimum(breaks[np.searchsorted(breaks, line_start)], ends[of + 1])
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end, of = line_start[has_word], line_end[has_word], of[has_word]
    first = np.unique(mix(sums.of(line_start, line_end) + of.astype(np.uint64)), return_index=True)[1]

    words = sums.of(starts, stops)
    repeated = np.zeros(len(words) + 1, dtype=np.int64)
    if len(words) >= REPEAT_WORDS:
        run = text[:len(words) - REPEAT_WORDS + 1].copy()
        for k in range(REPEAT_WORDS):
            run = run * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - REPEAT_WORDS + 1 + k]
        inside = np.flatnonzero(text[:len(run)] == text[REPEAT_WORDS - 1:])
        _, where, times = np.unique(run[inside], return_inverse=True, return_counts=True)
        again = inside[times[where] > 1]
        repeated[again] += 1
        np.add.at(repeated, again + REPEAT_WORDS, -1)
    covered = np.append(0, np.cumsum(np.cumsum(repeated[:-1]) > 0))
    return {"n_words": np.diff(bounds), "word_chars": per_text(NOT_SPACE[data] & ((data & 0xC0) != 0x80)),
            "n_symbols": per_text(_SYMBOL[data]),
            "n_dup_lines": np.bincount(of, minlength=n) - np.bincount(of[first], minlength=n),
            "n_repeat_words": np.diff(covered[bounds])}


def _entropy(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits per token of each text's own token distribution."""
    n = np.diff(bounds)
    text = np.repeat(np.arange(len(n), dtype=np.int64), n)
    key, times = np.unique(text << 32 | ids, return_counts=True)
    part = np.bincount(key >> 32, times * np.log2(times), minlength=len(n))
    size = np.maximum(n, 1)
    return np.log2(size) - part / size


def _measure(folder: str, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = remembered(f"quality {folder}", lambda: _table(folder))
        for batch, data, ends in slices(batches, text_col):
            found = counts(data, ends)
            ids, bounds, other = table.of(data, ends)
            pieces, fallback = other.T if other is not None else np.zeros((2, len(batch)))
            found |= {"chars_per_token": found["word_chars"] / np.maximum(np.diff(bounds), 1),
                      "chars_per_piece": found["word_chars"] / np.maximum(pieces, 1),
                      "byte_share": fallback / np.maximum(pieces, 1), "token_entropy": _entropy(ids, bounds)}
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names if c != "_text"} | found)
    return run


def measured(docs: DataFrame, text_col: str, lang_col: str, folder: str, returned: list[str]) -> DataFrame:
    """The ``returned`` columns as c0, c1 and so on, ``_lang``, all counts and measures, ``base_failed`` and the length ``_class``."""
    names = {c: f"c{i}" for i, c in enumerate(returned)}
    text = names.get(text_col, "_text")
    rows = docs.select(*(F.col(c).alias(n) for c, n in names.items()), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("_lang"),
                       *([] if text_col in names else [F.col(text_col).alias("_text")]))
    schema = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text"]
    schema += [*(f"{c} long" for c in _COUNTS), *(f"{c} double" for c in MEASURES)]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (rows.mapInArrow(_measure(folder, text), ", ".join(schema)).withColumn("base_failed", failed)
            .withColumn("_class", F.floor(F.log2(F.greatest("n_words", F.lit(1)))).cast("int")))


def _with_quartiles(rows: DataFrame, good: DataFrame) -> DataFrame:
    """``rows`` with three quartiles per measure, as q_ and its name; null if there is no good document at all."""
    quartiles = [F.percentile(F.round(c, 3), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(c) for c in MEASURES]
    found = stored(good.cube("_lang", "_class").agg(F.grouping_id().alias("over"), F.count("*").alias("docs"), *quartiles), "quality-bands")
    every = found.where("over = 3").first()
    for over, level, keys in ((0, "own", ["_lang", "_class"]), (1, "lang", ["_lang"]), (2, "class", ["_class"])):
        rows = rows.join(found.where(F.col("over") == over).select(*keys, *(F.col(c).alias(f"{level}_{c}") for c in ("docs", *MEASURES))), keys, "left")

    def leaning(level: str, name: str, on: Column) -> Column:
        mean = lambda a, b: (a * F.col(f"{level}_docs") + b * WIDER) / (F.col(f"{level}_docs") + WIDER)
        return F.coalesce(F.zip_with(F.col(f"{level}_{name}"), on, mean), on)

    def band(name: str) -> Column:
        if every is None or every[name] is None:
            return F.lit(None).cast("array<double>")
        return leaning("own", name, leaning("class" if name == "token_entropy" else "lang", name, F.array(*map(F.lit, every[name]))))
    return rows.withColumns({f"q_{name}": band(name) for name in MEASURES})


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", folder: str | None = None,
            good: DataFrame | None = None, returned: list[str] | None = None, result: str = "quality") -> DataFrame:
    """The ``returned`` columns (the id alone by default) and a struct: counts, tokeniser measures, ``base_failed`` and ``kept``.

    ``good`` lists the good documents by id.  Without it all documents set the
    bands, which holds only while junk is rare.  If none of the listed documents
    is here, only the base rules judge.  A column that has the struct's name is
    replaced.
    """
    folder, returned = folder or tokenizer_folder(), [c for c in returned or [id_col] if c != result]
    # Good documents are picked from the measures, so that no join has to move texts.
    columns = returned if id_col in returned else [*returned, id_col]
    rows, key = measured(docs, text_col, lang_col, folder, columns), f"c{columns.index(id_col)}"
    if text_col in columns:
        models, key = measured(docs, text_col, lang_col, folder, [id_col]), "c0"
    else:
        rows = models = stored(rows, "quality-measures")
    if good is not None:
        models = models.join(good.select(F.col(id_col).alias(key)), key, "left_semi")
    rows = _with_quartiles(rows, models.where(~F.col("base_failed")))
    outside = F.lit(False)
    for name, (under, over) in MEASURES.items():
        value, (low, middle, high) = F.round(name, 3), (F.col(f"q_{name}")[i] for i in range(3))
        # The quartiles of a normal spread lie 1.35 spreads apart.
        spread = F.greatest((high - low) / 1.35, 0.005 * F.abs(middle), F.lit(0.001)) * BAND_WIDTH
        if under:
            outside = outside | (value < middle - spread)
        if over:
            outside = outside | (value > middle + spread)
    kept = ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))
    return rows.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(returned)),
                       F.struct(*_COUNTS, *MEASURES, "base_failed", kept.alias("kept")).alias(result))


def good_documents(spark, sf_dir: str) -> DataFrame:
    """Ids of the documents that were labelled as good."""
    return spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality counts, measures and verdict of all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return quality(docs, good=good_documents(spark, sf_dir)).select("doc_id", "quality.*")
