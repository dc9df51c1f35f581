"""Encode texts with a SentencePiece vocabulary, and decode them again.

SentencePiece writes each space as a marker and puts one before the text.  In a
vocabulary where a marker only ever begins a piece, no piece crosses from one
marked word into the next: a run of markers and the word after it are segmented
alike wherever they stand.  So each worker keeps a table of distinct marked
words, segments a word when it first meets it, and joins the ids back by
position.  The table is kept per worker because a shared one would need all
text to be shuffled, only to save each worker some seconds.

Other vocabularies are refused: those that hold pieces crossing a marker, and
those that normalise text or trim its spaces.

A null text is empty and has no ids.  Repeated rows and rows without an id each
give a row.  A task needs memory for its longest text's ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.bytes_core import remembered, slices
from martlet.llm.tokens import PieceTokens, tokenizer_folder

VOCABULARY = "piece_bpe_32k.model"
MARKER = "▁"
_SPACE, _MARKER_BYTES = 32, MARKER.encode()
#: Texts decoded at a time.
_DECODED = 500


def marked(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before each that is not empty, and their bounds."""
    full = np.diff(ends) > 0
    return np.insert(data, ends[:-1][full], _SPACE), ends + np.append(0, np.cumsum(full))


def marked_word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where marked words begin: at each text, and at a space after anything but a marker."""
    space = data == _SPACE
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    # A text may hold the marker itself, which then continues a run of spaces.
    is_marker = np.ones(len(at), dtype=bool)
    for back, byte in zip((3, 2, 1), _MARKER_BYTES):
        is_marker &= data[np.maximum(at - back, 0)] == byte
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[at[~is_marker]] = True
    starts[ends] = True
    return np.flatnonzero(starts[:-1])


def load(path: str) -> sentencepiece.SentencePieceProcessor:
    """The vocabulary at ``path``, if its marked words can be segmented one by one."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces):
        raise ValueError(f"{path}: a piece crosses from one word into the next")
    if any(model.decode(model.encode(text)) != text for text in (" a", "b  ", "ａ")):
        raise ValueError(f"{path}: the vocabulary changes text before it encodes it")
    return model


def word_encoder(model: sentencepiece.SentencePieceProcessor):
    """Ids of one marked word.  The library adds a marker itself, which stands for the word's first."""
    alone = [model.piece_to_id(MARKER)]
    return lambda word: model.encode(word[1:]) if len(word) > 1 else alone


def _table(path: str) -> tuple[sentencepiece.SentencePieceProcessor, PieceTokens]:
    model = load(path)
    return model, PieceTokens(word_encoder(model), starts=marked_word_starts)


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = remembered(f"sentence pieces {path}", lambda: _table(path))
        for batch, data, ends in slices(batches, "text"):
            ids, bounds, _ = table.of(*marked(data, ends))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "ids": pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))})
    return run


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = remembered(f"sentence pieces {path}", lambda: _table(path))
        for batch in batches:
            for at in range(0, len(batch), _DECODED):
                rows = batch.slice(at, _DECODED)
                texts = model.decode([ids or [] for ids in rows.column("ids").to_pylist()], num_threads=1)
                yield rows.append_column("text", pa.array(texts, pa.string()))
    return run


def encoded(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None) -> DataFrame:
    """Per row its id and the list ``ids``, as the vocabulary's own library gives them without begin and end."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(_encode(path or os.path.join(tokenizer_folder(), VOCABULARY)), f"id {id_type}, ids array<int>")
            .withColumnRenamed("id", id_col))


def decoded(pieces: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", path: str | None = None) -> DataFrame:
    """Per row its id, ``ids``, and the ``text`` that they stand for; null ids give an empty text."""
    lists = pieces.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    id_type = lists.schema["id"].dataType.simpleString()
    return (lists.mapInArrow(_decode(path or os.path.join(tokenizer_folder(), VOCABULARY)), f"id {id_type}, ids array<int>, text string")
            .withColumnRenamed("id", id_col))


def document_pieces(spark, sf_dir: str) -> DataFrame:
    """Digests of all documents' piece ids, and of the texts decoded from them."""
    pieces = decoded(encoded(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("text", 256).alias("decoded_sha256"))
