"""Measure how far the sources of a corpus differ in their words.

Within each language, the words in enough documents make a vocabulary.  Each
source, and the language as a whole, gives every word of it a share of its
tokens, smoothed and in billionths.  Two sources lie as far apart as the sum of
their differences over all words.  The words that a source uses more than its
language does say what sets it apart.

Strings are left behind until the end:

1.  Tasks count their words under 64-bit digests.  Digests and counts travel as
    packed numbers, one row per share of all digests, and are summed there.  The
    vocabulary is what is in enough documents.
2.  A second reading picks out the vocabulary's words, by a bit map of fixed size
    that every task gets; what else slips through does no harm.  The least and
    the greatest string of each digest show whether it stands for several words.
    Such a digest is split: its words are counted again under their text.
3.  The few words that are reported get their text by their digest.

Distances are summed over blocks of words, each a table of words by sources, so
no row per word and pair of sources arises.  The work still grows with the
square of the number of sources in a language, as the result does.

Null texts, languages and sources are read as empty.  Every row counts as a
document, repeated ones too.  A source without words still gets its distances;
in a language without a vocabulary all of them are 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.bytes_core import LOWER, PrefixHash, mix, ranges, remembered, slices, word_bounds
from martlet.llm.scratch import stored

MIN_DOCS, TOP = 30, 50
#: Share that stands for all tokens, and occurrences added to every word.
SCALE, ADDED = 1_000_000_000, 5
#: Bytes of text that are counted at once, and cells of a block of words by sources.
_COUNTED, _CELLS = 1 << 22, 1 << 20
#: Rows that a task gathers before it adds them up, and bits of the map of the vocabulary.
_HELD, _MAP = 1 << 21, 1 << 24
#: What travels of each word and group, and its number type.
_PACKED = {"digest": np.uint64, "group": np.int64, "lang_id": np.int64, "n": np.uint32, "docs": np.uint32}
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def _strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(data[ranges(starts, sizes)])])


def _distinct(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, digest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One occurrence of each distinct word, and which of them every occurrence equals, to the byte."""
    _, first, where = np.unique(digest, return_index=True, return_inverse=True)
    like = first[where]
    differs = sizes != sizes[like]
    same = np.flatnonzero(~differs)
    unequal = data[ranges(starts[same], sizes[same])] != data[ranges(starts[like[same]], sizes[same])]
    differs[np.repeat(same, sizes[same])[unequal]] = True
    number: dict[bytes, int] = {}  # different words with one digest
    for i in np.flatnonzero(differs).tolist():
        word = data[starts[i]:starts[i] + sizes[i]].tobytes()
        if word not in number:
            number[word] = len(first)
            first = np.append(first, i)
        where[i] = number[word]
    return first, where


class _Words:
    """The distinct words of some texts, and how often each language and source has them."""

    def __init__(self, batch: pa.RecordBatch, data: np.ndarray, ends: np.ndarray, digest_bits: int):
        self.batch, self.data = batch, LOWER[data]
        starts, stops = word_bounds(self.data, ends, _LETTER)
        digest = PrefixHash(self.data).of(starts, stops) >> np.uint64(64 - digest_bits)
        first, self.where = _distinct(self.data, starts, stops - starts, digest)
        self.text = np.repeat(np.arange(len(batch)), np.diff(np.searchsorted(starts, ends)))
        self.digest, self.starts, self.sizes = digest[first], starts[first], (stops - starts)[first]

    def strings(self, words: np.ndarray) -> pa.Array:
        return _strings(self.data, self.starts[words], self.sizes[words])

    def counts(self) -> tuple[np.ndarray, ...]:
        """Per word and group: the word, the group, its language, occurrences and documents."""
        groups, group = np.unique(self.batch.column("group").to_numpy(), return_inverse=True)
        langs = np.zeros(len(groups), np.int64)
        langs[group] = self.batch.column("lang_id").to_numpy()
        in_text, times = np.unique(self.text * len(self.digest) + self.where, return_counts=True)
        text, word = np.divmod(in_text, max(len(self.digest), 1))
        key, at = np.unique(word * len(groups) + group[text], return_inverse=True)
        word, group = np.divmod(key, max(len(groups), 1))
        return word, groups[group], langs[group], np.bincount(at, times, len(key)).astype(np.int64), np.bincount(at, minlength=len(key))


def _count(shares: int, digest_bits: int):
    """Counts of all words, packed by share of the digests."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered("source divergence")
        for batch, data, ends in slices(batches, "text", _COUNTED):
            words = _Words(batch, data, ends, digest_bits)
            word, *columns = words.counts()
            digest = words.digest[word]
            share = (mix(digest) >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)
            order = np.lexsort((columns[0], share))  # runs of one group compress to little
            bounds = np.append(np.flatnonzero(np.diff(share[order], prepend=np.uint64(shares))), len(order))
            packed = {name: [column[order[a:b]].astype(kind).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                      for name, column, kind in zip(_PACKED, (digest, *columns), _PACKED.values())}
            yield pa.RecordBatch.from_pydict({"share": share[order[bounds[:-1]]].astype(np.int64)}
                                             | {name: pa.array(values, pa.binary()) for name, values in packed.items()})
    return run


def _summed(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Rows of one digest and group added up."""
    digest, group, lang, n, docs = (np.concatenate(c) for c in zip(*held))
    order = np.lexsort((group, lang, digest))
    digest, group, lang = digest[order], group[order], lang[order]
    first = np.flatnonzero(np.append(True, (digest[1:] != digest[:-1]) | (group[1:] != group[:-1])))
    return digest[first], group[first], lang[first], np.add.reduceat(n[order], first), np.add.reduceat(docs[order], first)


def _vocabulary(min_docs: int):
    """Counts of the words in at least ``min_docs`` documents of their language."""
    def kept(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        digest, group, lang, n, docs = _summed(held)
        first = np.flatnonzero(np.append(True, (digest[1:] != digest[:-1]) | (lang[1:] != lang[:-1])))
        size = np.diff(np.append(first, len(digest)))
        stays = np.repeat(np.add.reduceat(docs, first) >= min_docs, size)
        leads = np.zeros(len(digest), np.int64)
        leads[first] = 1
        columns = {"group": group, "digest": digest.view(np.int64), "n": n, "lang_n": np.repeat(np.add.reduceat(n, first), size), "leads": leads}
        return pa.RecordBatch.from_pydict({name: column[stays] for name, column in columns.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, here = [], 0, None
        for batch in batches:
            for share, *packed in zip(*(batch.column(c).to_pylist() for c in ("share", *_PACKED))):
                if share != here and held:
                    yield kept(held)
                    held, n = [], 0
                here = share
                held.append(tuple(np.frombuffer(values, kind).astype(np.uint64 if kind is np.uint64 else np.int64)
                                  for values, kind in zip(packed, _PACKED.values())))
                n += len(held[-1][0])
                if n > _HELD:  # a common word has rows from every task
                    held = [_summed(held)]
                    n = len(held[0][0]) // 2
        if held:
            yield kept(held)
    return run


def _spelled(bits: Broadcast, digest_bits: int, counted: bool):
    """Words whose digest is on the bit map, with their text; ``counted`` per language and source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered("source divergence")
        for batch, data, ends in slices(batches, "text", _COUNTED):
            words = _Words(batch, data, ends, digest_bits)
            place = words.digest & np.uint64(_MAP - 1)
            listed = (bits.value[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
            if not counted:
                word = np.flatnonzero(listed)
                yield pa.RecordBatch.from_pydict({"digest": words.digest[word].view(np.int64), "term": words.strings(word)})
                continue
            word, group, lang, n, docs = words.counts()
            word, group, lang, n, docs = (c[listed[word]] for c in (word, group, lang, n, docs))
            yield pa.RecordBatch.from_pydict({"digest": words.digest[word].view(np.int64), "term": words.strings(word),
                                              "group": group, "lang_id": lang, "n": n, "docs": docs})
    return run


def _bit_map(digests: DataFrame) -> Broadcast:
    """A bit for each digest's low end, sent to all tasks; its size does not depend on their number."""
    place = F.col("digest").bitwiseAND(F.lit(_MAP - 1))
    found = digests.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits")).toArrow()
    bits = np.zeros(_MAP >> 6, np.uint64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return digests.sparkSession.sparkContext.broadcast(bits)


def _split(texts: DataFrame, counts: DataFrame, mixed: DataFrame, min_docs: int, digest_bits: int) -> DataFrame:
    """``counts`` with the words of each mixed digest counted by their text."""
    schema = "digest long, term string, group long, lang_id long, n long, docs long"
    again = (texts.mapInArrow(_spelled(_bit_map(mixed), digest_bits, True), schema).join(mixed, "digest", "left_semi")
             .groupBy("lang_id", "group", "digest", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    in_lang = Window.partitionBy("lang_id", "digest", "term")
    again = again.withColumns({"lang_n": F.sum("n").over(in_lang), "_docs": F.sum("docs").over(in_lang),
                               "leads": (F.row_number().over(in_lang.orderBy("group")) == 1).cast("long")}).where(F.col("_docs") >= min_docs)
    return counts.join(mixed, "digest", "left_anti").unionByName(again.withColumn("split", F.col("term")).select(counts.columns))


def _distances(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences of all pairs of sources over one block of words."""
    sources = sources.sort_by("place")
    absent = sources.column("absent").to_numpy()
    split = terms.column("split").combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort((split, terms.column("digest").to_numpy()))
    digest, split, place, share = (c[order] for c in (terms.column("digest").to_numpy(), split, *(terms.column(c).to_numpy() for c in ("place", "share"))))
    word = np.append(0, np.cumsum((digest[1:] != digest[:-1]) | (split[1:] != split[:-1])))[:len(digest)]
    total = np.zeros((len(absent), len(absent)), dtype=np.int64)
    step = max(1, _CELLS // max(len(absent), 1))
    for at in range(0, int(word[-1]) + 1 if len(word) else 0, step):
        a, b = np.searchsorted(word, (at, at + step))
        table = np.tile(absent[:, None], (1, word[b - 1] - at + 1))
        table[place[a:b], word[a:b] - at] = share[a:b]
        for i, row in enumerate(table):
            total[i] += np.abs(table - row).sum(axis=1)
    one, two = np.indices(total.shape).reshape(2, -1)
    return pa.table({"lang": pa.array([key[0].as_py()] * len(one), pa.string()), "place": one, "other": two, "value": total.ravel()})


def _share(n: Column, tokens: Column, words: Column) -> Column:
    """Billionths of all tokens, smoothed; exact for any count."""
    exact = lambda c: c.cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * exact(n + ADDED), exact(tokens + ADDED * words))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = MIN_DOCS, top: int = TOP, digest_bits: int = 64) -> DataFrame:
    """Per language and source: ``part`` ``pair`` with the distance to each other source, and ``part`` ``term`` with its ``top`` words.

    ``rank`` counts from 1 by falling ``value``, then by ``item``.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    texts = texts.withColumns({"group": F.xxhash64("lang", "source"), "lang_id": F.xxhash64("lang")})
    names = texts.select("lang", "source", "group").distinct()
    read = texts.select("group", "lang_id", "text")

    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = read.mapInArrow(_count(parts, digest_bits), ", ".join(["share long", *(f"{c} binary" for c in _PACKED)]))
    counts = stored(packed.repartition("share").sortWithinPartitions("share").mapInArrow(
        _vocabulary(min_docs), "group long, digest long, n long, lang_n long, leads long"), "term-counts").withColumn("split", F.lit(""))
    spelled = stored(read.mapInArrow(_spelled(_bit_map(counts.where("leads = 1")), digest_bits, False), "digest long, term string")
                     .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "term-names")
    mixed = spelled.where("term != last").select("digest")
    if not mixed.isEmpty():
        counts = stored(_split(read, counts, mixed, min_docs, digest_bits), "term-counts")

    totals = names.join(counts.groupBy("group").agg(F.sum("n").alias("tokens"), F.sum("leads").alias("words"), F.sum(F.col("leads") * F.col("lang_n"))
                                                    .alias("lang_tokens")), "group", "left").fillna(0)
    in_lang = Window.partitionBy("lang")
    groups = stored(totals.withColumns({
        "words": F.sum("words").over(in_lang), "lang_tokens": F.sum("lang_tokens").over(in_lang),
        "place": F.row_number().over(in_lang.orderBy("source")).cast("long") - 1})
        .withColumn("absent", F.when(F.col("words") > 0, _share(F.lit(0), F.col("tokens"), F.col("words")))), "sources")
    if groups.select("group").distinct().count() < groups.count():
        raise ValueError("two sources have the same 64-bit hash; rename one")
    shares = counts.join(groups, "group").withColumn("share", _share(F.col("n"), F.col("tokens"), F.col("words")))

    # Blocks hold some thousand words each, so their number follows the vocabulary.
    blocks = 1 + (groups.agg(F.max("words")).first()[0] or 0) // (_CELLS >> 6)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    # Renamed, because both sides of the grouping come from the same table.
    sources = groups.where("words > 0").select(F.col("lang").alias("lang"), F.col("place").alias("place"), F.col("absent").alias("absent"), every.alias("block"))
    apart = (shares.select("lang", F.pmod("digest", F.lit(blocks).cast("long")).alias("block"), "digest", "split", "place", "share")
             .groupBy("lang", "block").cogroup(sources.groupBy("lang", "block"))
             .applyInArrow(_distances, "lang string, place long, other long, value long")
             .groupBy("lang", "place", "other").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = (groups.select("lang", "source", "place").join(others, "lang").where("place != other")
             .join(apart, ["lang", "place", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    leading = (shares.withColumn("value", F.col("share") - _share(F.col("lang_n"), F.col("lang_tokens"), F.col("words")))
               .where("value > 0").select("lang", "source", "digest", "split", "value")
               .withColumn("rank", F.rank().over(by_value)).where(F.col("rank") <= top))
    terms = leading.join(spelled, "digest").select(
        "lang", "source", F.lit("term").alias("part"), F.when(F.col("split") != "", F.col("split")).otherwise(F.col("term")).alias("item"), "value")

    in_order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.unionByName(terms).withColumn("rank", F.row_number().over(in_order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))


def source_audit(spark, sf_dir: str) -> DataFrame:
    """Distances between the sources of all documents, and each source's own words."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
