"""Find benchmark phrases in training text through FM-indexes.

A phrase is any run of ``window`` words of a benchmark item, or the whole item
if it has fewer words.  Each task indexes its documents in shards of bounded
size and searches all phrases at once, last word first: a wavelet tree ranks a
word in the shard's Burrows-Wheeler transform, which narrows the range of
suffixes that start with what was read so far.  Sampled suffix positions turn
the ranges left at the end into places, and overlapping places are merged into
removal spans.

Words outside the benchmark's vocabulary cannot be part of a phrase, so they
only separate stretches of known words; stretches shorter than the shortest
phrase are not indexed.  This keeps the index small and changes no result.

The benchmark may be of any size: its phrases are dealt to blocks of bounded
size, broadcast one at a time.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.bytes_core import ALPHANUMERIC, LOWER, PrefixHash, mix, ranges, remembered, slices, word_bounds
from martlet.llm.scratch import stored

WINDOW = 13
#: Phrases per broadcast block, and indexed words per shard.
_BLOCK, _SHARD = 1 << 20, 1 << 19
_SAMPLE = 8
_SPAN = "array<struct<start:long,end:long>>"


class WaveletTree:
    """Counts of a symbol before any position of a sequence, one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = np.append(0, np.cumsum((symbols >> bit) & 1, dtype=np.int32))
            self.levels.append((bit, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[(symbols >> bit) & 1 == 0], symbols[(symbols >> bit) & 1 == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        low = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            at = np.where(one, zeros + ones[at], at - ones[at])
            low = np.where(one, zeros + ones[low], low - ones[low])
        return at - low


class FMIndex:
    """Backward search over a sequence of symbols from 1 on; 0 ends the sequence."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)
        suffixes = suffix_order(symbols)
        last = symbols[suffixes - 1]
        bits = max(1, int(symbols.max()).bit_length())
        self.tree = WaveletTree(last, bits)
        self.last = last
        self.before = np.append(0, np.cumsum(np.bincount(symbols, minlength=1 << bits)))
        self.sampled = suffixes % _SAMPLE == 0
        self.sample_at = np.append(0, np.cumsum(self.sampled))
        self.samples = suffixes[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase; phrases are right-aligned rows."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for step in range(phrases.shape[1]):
            live = np.flatnonzero((lengths > step) & (low < high))
            symbol = phrases[live, -1 - step]
            unknown = symbol >= len(self.before) - 1
            symbol = np.where(unknown, 0, symbol)
            low[live] = self.before[symbol] + self.tree.rank(symbol, low[live])
            high[live] = np.where(unknown, low[live], self.before[symbol] + self.tree.rank(symbol, high[live]))
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: step back until a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while (left := np.flatnonzero(~self.sampled[rows])).size:
            symbol = self.last[rows[left]]
            rows[left] = self.before[symbol] + self.tree.rank(symbol, rows[left])
            steps[left] += 1
        return self.samples[self.sample_at[rows]] + steps


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; the last symbol must be the only 0."""
    rank, step = symbols.astype(np.int64), 1
    while True:
        after = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))
        key = rank * (int(rank.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.append(0, np.cumsum(key[order][1:] != key[order][:-1]))
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] == len(new) - 1:
            return order
        step *= 2


def _words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, stops = word_bounds(data, ends, ALPHANUMERIC)
    return PrefixHash(data).of(starts, stops), np.searchsorted(starts, ends)


def _phrases(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, ends in slices(batches, "text"):
            words, bounds = _words(data, ends)
            n = np.diff(bounds)
            count = np.where(n == 0, 0, np.maximum(n - window + 1, 1))
            item = np.repeat(np.arange(len(batch)), count)
            start, length = ranges(bounds[:-1], count), np.minimum(n, window)[item]
            yield pa.RecordBatch.from_pydict({
                "item": batch.column("item").take(pa.array(item)),
                "phrase": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)),
                                                   pa.array(words[ranges(start, length)].view(np.int64)))})
    return run


def _find(block, window: int):
    def search(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rows: int) -> tuple[np.ndarray, ...]:
        """(row, start, end, phrase) of all occurrences in a shard."""
        _, phrases, lengths, _ = block.value
        symbol, row, word = (np.concatenate(x) for x in zip(*held))
        index = FMIndex(symbol)
        low, high = index.search(phrases, lengths)
        found = np.repeat(np.arange(len(phrases)), high - low)
        at = index.locate(ranges(low, high - low))
        return row[at], word[at], word[at] + lengths[found], found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered("contamination")
        vocabulary, phrases, lengths, items = block.value
        shortest = int(lengths.min()) if len(lengths) else 1
        names, of_item, item_at = items
        for batch in batches:
            held, hits, n, size, row0 = [], [], [], 0, 0
            for part, data, ends in slices([batch], "text"):
                words, bounds = _words(data, ends)
                n.append(np.diff(bounds))
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[at] == words if len(vocabulary) else np.zeros(len(words), bool)
                row = np.repeat(np.arange(len(part)), n[-1])
                # Stretches of known words inside one text, with a separator after each.
                opens = known & ~np.append(False, known[:-1] & (row[1:] == row[:-1]))[:len(known)]
                first = np.flatnonzero(opens)
                stretch = np.cumsum(opens) - 1
                length = np.bincount(stretch[known], minlength=len(first)) if len(first) else np.zeros(0, np.int64)
                first, length = first[length >= shortest], length[length >= shortest]
                taken = ranges(first, length)
                cut = np.cumsum(length)
                held.append((np.insert(at[taken] + 2, cut, 1), np.insert(row[taken] + row0, cut, -1),
                             np.insert(taken - bounds[row[taken]], cut, 0)))
                row0 += len(part)
                size += len(held[-1][0])
                if size >= _SHARD:
                    hits.append(search(held, row0))
                    held, size = [], 0
            if size:
                hits.append(search(held, row0))
            row, start, end, phrase = (np.concatenate(x) for x in zip(*hits)) if hits else [np.zeros(0, np.int64)] * 4
            order = np.lexsort((start, row))
            row, start, end, phrase = (x[order] for x in (row, start, end, phrase))
            # Merge what overlaps or adjoins: far apart rows keep the running end from leaking.
            reach = np.maximum.accumulate(end + (row << 40)) if len(row) else end
            new = np.append(True, (start + (row << 40))[1:] > reach[:-1])[:len(row)]
            first = np.flatnonzero(new)
            stop = (np.append(reach[first[1:] - 1], reach[-1:]) - (row[first] << 40)) if len(first) else first
            per = np.bincount(row[first], minlength=len(batch))
            pair = np.unique(np.stack([np.repeat(row, item_at[phrase + 1] - item_at[phrase]),
                                       of_item[ranges(item_at[phrase], item_at[phrase + 1] - item_at[phrase])]]), axis=1)
            offsets = lambda counts: pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
            spans = pa.StructArray.from_arrays([pa.array(start[first]), pa.array(stop)], ["start", "end"])
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {"_words": pa.array(np.concatenate(n) if n else np.zeros(0, np.int64)),
                        "_spans": pa.ListArray.from_arrays(offsets(per), spans),
                        "_items": pa.ListArray.from_arrays(offsets(np.bincount(pair[0], minlength=len(batch))), names.take(pa.array(pair[1])))}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[tuple]:
    """The benchmark's phrases in blocks of at most about ``_BLOCK``, each ready to search."""
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text"))
    phrases = stored(items.mapInArrow(_phrases(window), "item string, phrase array<long>").distinct(), "phrases")
    parts = max(1, -(-phrases.count() // _BLOCK))
    for part in range(parts):
        rows = (phrases.where(F.pmod(F.xxhash64("item", "phrase"), F.lit(parts)) == part) if parts > 1 else phrases).toArrow()
        flat = rows.column("phrase").combine_chunks()
        words = flat.flatten().to_numpy().view(np.uint64)
        lengths = flat.value_lengths().to_numpy().astype(np.int64)
        vocabulary, symbol = np.unique(words, return_inverse=True)
        table = np.zeros((len(lengths), window), np.int64)
        table[np.repeat(np.arange(len(lengths)), lengths), ranges(window - lengths, lengths)] = symbol + 2
        table, where = np.unique(table, axis=0, return_inverse=True) if len(table) else (table, np.zeros(0, np.int64))
        names = rows.column("item").combine_chunks().dictionary_encode()
        order = np.argsort(where.ravel(), kind="stable")
        codes = names.indices.to_numpy(zero_copy_only=False)[order] if len(order) else np.zeros(0, np.int64)
        yield (vocabulary, table, (table > 0).sum(axis=1),
               (names.dictionary, codes, np.append(0, np.cumsum(np.bincount(where.ravel(), minlength=len(table))))))


def contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW, result: str = "contamination") -> DataFrame:
    """``docs`` with a struct: ``n_words``, merged word ``spans`` of phrases, and ``items`` that they come from.

    A column of ``docs`` that has the struct's name is replaced.
    """
    out = docs.drop(result)
    names = out.columns
    safe = out.toDF(*(f"c{i}" for i in range(len(names)))).withColumn("text", F.col(f"c{names.index(text_col)}"))
    safe = safe.drop(f"c{names.index(text_col)}")
    spans, items = F.array().cast(_SPAN), F.array().cast("array<string>")
    n_words = F.lit(0).cast("long")
    for block in _blocks(benchmark, item_col, item_text_col, window):
        if "spans" in safe.columns:  # so that blocks are searched one after the other
            safe = stored(safe, "contamination")
            sent.unpersist()
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in safe.schema) + f", _words long, _spans {_SPAN}, _items array<string>"
        sent = docs.sparkSession.sparkContext.broadcast(block)
        found = safe.mapInArrow(_find(sent, window), schema)
        if "spans" in safe.columns:
            found = found.withColumns({"_spans": F.concat("spans", "_spans"), "_items": F.concat("items", "_items")}).drop("spans", "items", "n")
        safe = found.withColumnsRenamed({"_spans": "spans", "_items": "items", "_words": "n"})
    return safe.select(*(F.col("text" if c == text_col else f"c{i}").alias(c) for i, c in enumerate(names)),
                       F.struct(F.col("n").alias("n_words"), merged("spans").alias("spans"),
                                F.array_sort(F.array_distinct("items")).alias("items")).alias(result))


def merged(spans: str) -> Column:
    """Overlapping or adjoining spans joined."""
    return F.expr(f"""aggregate(array_sort({spans}), cast(array() as {_SPAN}), (done, s) ->
        if(size(done) > 0 and s.start <= element_at(done, -1).end,
           concat(slice(done, 1, size(done) - 1),
                  array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
           concat(done, array(s))))""")


def hit_words(result: str = "contamination") -> Column:
    """Words inside any phrase."""
    return F.expr(f"aggregate({result}.spans, 0L, (n, s) -> n + s.end - s.start)")


def is_contaminated(result: str = "contamination") -> Column:
    """At least a twentieth of a text's words come from benchmark phrases."""
    return (hit_words(result) > 0) & (20 * hit_words(result) >= F.col(f"{result}.n_words"))


def benchmark_contamination(spark, sf_dir: str) -> DataFrame:
    """Per document: words, words in benchmark phrases, the items found, and the verdict."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", F.col("contamination.n_words").alias("n_words"), hit_words().alias("n_hit"),
                        F.size("contamination.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("contamination.items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
