"""Group documents whose 64-bit similarity fingerprints differ in a few bits.

A fingerprint sums the hashes of a text's word shingles bit by bit.  Texts with
one fingerprint are folded into one point first, so thousands of copies cost a
single row in the search.

Points are searched by vantage-point trees.  Distances between whole
fingerprints crowd around 32 bits, so a tree over all of them would send most
points down both branches at every level.  Two fingerprints within ``max_bits``
agree entirely in at least one of ``max_bits + 1`` blocks, at distance zero, so
points are first dealt to shards by the leading bits of each block.  No pair
crosses a shard's bound there.  Inside a shard a tree splits the points by
their Hamming distance to a vantage point; a query also visits the far side
where the triangle bound allows a match.

A shard reports one link per point to its group, never all pairs; the links of
all shards are then joined into components.

Null ids count as one id before all others and stay null; a null text has no
words, and texts without words share fingerprint zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.bytes_core import groups, remembered
from martlet.llm.scratch import stored

SHINGLE = 3
MAX_BITS = 3
#: Points that a shard holds on average, and that a leaf compares directly.
_SHARD, _LEAF = 4096, 256
#: Stands for a missing id.
_NO_ID = -(1 << 63)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Each bit is set if more than half of the shingles' XXH64 hashes (seed 42) have it."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    hash_of, join = xxhash.xxh64_intdigest, b" ".join
    total, n = np.zeros(64, dtype=np.int64), len(words) - shingle + 1
    for at in range(0, n, 1 << 16):
        part = words[at:min(at + (1 << 16), n) + shingle - 1]
        hashes = np.array([hash_of(join(s), 42) for s in zip(*(part[k:] for k in range(shingle)))], dtype=np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered("near duplicates")
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(values.view(np.int64))], ["doc", "point"])
    return run


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(doc, point) for every row."""
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_fingerprints(shingle), "doc long, point long")


class Groups:
    """Disjoint groups of 0..n-1, joined pair by pair in bulk; each is named by its smallest member."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def of(self, items: np.ndarray) -> np.ndarray:
        found = self.parent[items]
        while (up := self.parent[found]).size and (up != found).any():
            found = up
        return found

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.of(a), self.of(b)
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def link_close(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each point, the smallest index that it reaches over steps of ``max_bits`` or fewer."""
    found = Groups(len(points))
    todo = [(np.arange(len(points)), np.arange(len(points)))]
    while todo:
        queries, members = todo.pop()
        if len(members) > _LEAF:
            vantage = points[members[len(members) // 2]]
            far = np.bitwise_count(points[members] ^ vantage).astype(np.int64)
            asked = np.bitwise_count(points[queries] ^ vantage).astype(np.int64)
            radius = int(np.partition(far, len(far) // 2)[len(far) // 2])
            inner = far <= radius
            if inner.all():
                inner, radius = far < radius, radius - 1
            if min(inner.sum(), (~inner).sum()) * 16 > len(members):
                todo.append((queries[asked <= radius + max_bits], members[inner]))
                todo.append((queries[asked > radius - max_bits], members[~inner]))
                continue
        for at in range(0, len(queries), 2048):
            part = queries[at:at + 2048]
            for to in range(0, len(members), 2048):
                some = members[to:to + 2048]
                near = np.bitwise_count(points[part][:, None] ^ points[some][None, :]) <= max_bits
                q, m = np.nonzero(near)
                q, m = part[q], some[m]
                found.join(q[q < m], m[q < m])
    return found.of(np.arange(len(points)))


def _links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, point, node in groups(batches, "shard"):
            bounds = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
            for a, b in zip(bounds, np.append(bounds[1:], len(shard))):
                nodes = node[a:b]
                order = np.argsort(nodes)
                to = link_close(point[a:b][order].view(np.uint64), max_bits)
                nodes = nodes[order]
                linked = to != np.arange(len(to))
                yield pa.RecordBatch.from_pydict({"a": nodes[linked], "b": nodes[to[linked]]})
    return run


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches, from (a, b) links.

    Alternates between linking larger neighbours and smaller neighbours to the
    least one, which halves long chains; stops when a round changes nothing.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = seen
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                   F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(smaller.select("e.*").where("a <> b").distinct(), "links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) for every row; the component is named by its smallest id."""
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    points = stored(prints.groupBy("point").agg(F.min("doc").alias("node")), "points")
    blocks = max_bits + 1
    width = 64 // blocks
    lead = min(width, max(0, math.ceil(math.log2(max(1, points.count() / _SHARD)))))
    shard = F.explode(F.array(*(
        F.lit(b << 32) + F.shiftrightunsigned("point", (b + 1) * width - lead).bitwiseAND((1 << lead) - 1) for b in range(blocks))))
    links = (points.select(shard.alias("shard"), "point", "node").repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(_links(max_bits), "a long, b long"))
    named = points.join(components(links), "node", "left").select("point", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "point").select(
        F.nullif("doc", F.lit(_NO_ID)).alias(id_col), F.lpad(F.lower(F.hex("point")), 16, "0").alias("fingerprint"),
        F.nullif("component_id", F.lit(_NO_ID)).alias("component_id"))


def near_duplicate_components(spark, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
