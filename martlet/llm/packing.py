"""Pack documents into training sequences of a fixed length with almost no padding.

Every document is tokenised, closed with an end id, and cut into full sequences
and a rest.  Rests go by the sum-of-squares rule: an array counts the open
sequences at each fill level, and a rest joins the level (or opens a sequence)
that leaves the smallest sum of squared counts.  This keeps all levels thinly
and evenly occupied, so whatever comes next finds a good fit.

When a task has no more documents, its fullest open sequences are filled from
its emptiest, cutting a document where needed, and the last few tokens are laid
out in sequences whose lengths are powers of two.  Nothing is padded.

Tasks pack on their own, in the order in which they read; a sequence id holds
the task's number.  A null text is empty and yields the end id alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.bytes_core import remembered, slices
from martlet.llm.tokens import PieceTokens, byte_bpe, tokenizer_folder

LENGTH = 1024
END_ID = 0
#: (row of the document, first token, number of tokens, all tokens of the document, id of the document)
Piece = tuple[bytes, int, int, object]


class SquarePacker:
    """Places rests of documents into open sequences by the sum-of-squares rule."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.next = length, first_sequence
        self.levels = np.zeros(length + 1, dtype=np.int64)
        self.open: dict[int, list[tuple[int, list[Piece]]]] = defaultdict(list)

    def new_sequence(self) -> int:
        self.next += 1
        return self.next - 1

    def level_for(self, size: int) -> int:
        """The fill level to add ``size`` tokens to; 0 opens a sequence."""
        top = self.length - size
        change = 2 * (self.levels[size:self.length + 1] - self.levels[:top + 1]) + 2
        change[0] -= 1
        change[top] = 1 - 2 * self.levels[top] if top else 0  # a full sequence leaves the array
        change[1:][self.levels[1:top + 1] == 0] = np.iinfo(np.int64).max
        return int(change.argmin())

    def place(self, piece: Piece, size: int) -> tuple[int, list[Piece]] | None:
        """Add a rest; a sequence that it fills is returned."""
        level = self.level_for(size)
        if level:
            sequence, pieces = self.open[level].pop()
            self.levels[level] -= 1
        else:
            sequence, pieces = self.new_sequence(), []
        pieces.append(piece)
        if level + size == self.length:
            return sequence, pieces
        self.open[level + size].append((sequence, pieces))
        self.levels[level + size] += 1
        return None

    def close(self) -> Iterator[tuple[int, list[Piece]]]:
        """Fill the fullest open sequences from the emptiest; end in powers of two."""
        left = [(level, s, pieces) for level in sorted(self.open, reverse=True) for s, pieces in self.open[level]]
        spare: list[Piece] = []
        left.reverse()
        while left:
            level, sequence, pieces = left.pop()
            room = self.length - level
            while room and (spare or left):
                if not spare:
                    spare = left.pop(0)[2]
                taken, rest = cut(spare.pop(), room)
                pieces.append(taken)
                room -= len(taken[0]) // 4
                if rest:
                    spare.append(rest)
            if room:
                yield from self._powers(pieces)
            else:
                yield sequence, pieces
        if spare:
            yield from self._powers(spare)

    def _powers(self, pieces: list[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        pieces = pieces[::-1]
        left = sum(len(p[0]) // 4 for p in pieces)
        while left:
            room = min(self.length, 1 << (left.bit_length() - 1))
            left -= room
            sequence = []
            while room:
                taken, rest = cut(pieces.pop(), room)
                sequence.append(taken)
                room -= len(taken[0]) // 4
                if rest:
                    pieces.append(rest)
            yield self.new_sequence(), sequence


def cut(piece: Piece, room: int) -> tuple[Piece, Piece | None]:
    """The first ``room`` tokens of a piece, and what is left."""
    tokens, start, total, key = piece
    if len(tokens) <= 4 * room:
        return piece, None
    return (tokens[:4 * room], start, total, key), (tokens[4 * room:], start + room, total, key)


def _pack(folder: str, length: int, end_id: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = remembered(f"packing {folder}", lambda: PieceTokens(byte_bpe(folder).encode_ordinary))
        packer = SquarePacker(length, TaskContext.get().partitionId() << 36)
        out: list[tuple] = []

        def add(sequence: int, pieces: list[Piece]) -> None:
            offset = 0
            for tokens, start, total, key in pieces:
                out.append((key, start, len(tokens) // 4, tokens, total, sequence, offset))
                offset += len(tokens) // 4

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 7
            out.clear()
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

        for batch, data, ends in slices(batches, "text"):
            ids, bounds, _ = table.of(data, ends)
            for key, a, b in zip(batch.column("id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                tokens, total = np.append(ids[a:b], np.uint32(end_id)).astype("<u4").tobytes(), b - a + 1
                full = total // length * length
                for at in range(0, full, length):
                    add(packer.new_sequence(), [(tokens[4 * at:4 * (at + length)], at, total, key)])
                if total > full and (done := packer.place((tokens[4 * full:], full, total, key), total - full)):
                    add(*done)
            yield flush()
        for done in packer.close():
            add(*done)
        yield flush()
    return run


def packed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
           end_id: int = END_ID, folder: str | None = None) -> DataFrame:
    """One row per piece: its document, place in it, token ids (little-endian 32-bit), sequence and offset there."""
    from pyspark.sql.pandas.types import to_arrow_type

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType
    return texts.mapInArrow(_pack(folder or tokenizer_folder(), length, end_id, to_arrow_type(kind)),
                            f"id {kind.simpleString()}, start long, length long, tokens binary, doc_tokens long, "
                            "sequence_id long, offset long").withColumnRenamed("id", id_col)


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Where every token of all documents lies, with a checksum per piece."""
    pieces = packed(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
