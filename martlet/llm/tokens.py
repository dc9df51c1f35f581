"""Tokenise by distinct pieces of text.

Byte-level BPE never merges across the start of a run of white space, so a text
splits there into pieces whose tokens do not depend on their surroundings.  A
worker encodes each distinct piece once and looks up all others.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import tiktoken

from martlet.llm.bytes_core import NOT_SPACE, PrefixHash, ranges

#: How the vocabulary splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces that a worker remembers; beyond that it starts anew.
_REMEMBERED = 1 << 20


def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def byte_bpe(folder: str) -> tiktoken.Encoding:
    """The vocabulary ``byte_bpe_50k``, with control strings read as ordinary text."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def piece_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text, and where white space follows anything else."""
    word = NOT_SPACE[data]
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[1:-1] = word[:-1] & ~word[1:]
    # White space beyond ASCII joins a run: do not split after a character that may be one.
    at = np.flatnonzero(starts)
    at = at[data[at - 1] >= 128] if len(at) else at
    two, three = data[at - 2], data[np.maximum(at - 3, 0)]
    starts[at[(two == 0xC2) | np.isin(three, (0xE1, 0xE2, 0xE3))]] = False
    starts[ends] = True
    starts[-1] = False
    return np.flatnonzero(starts)


class PieceTokens:
    """Token ids of pieces, and with ``measure`` a few numbers about each piece.

    Pieces are found by their hash in a sorted array, a tenth of a dict's size.
    ``starts`` says where pieces begin, given the bytes and bounds of texts.
    """

    def __init__(self, encode: Callable[[str], list[int]], measure: Callable[[list[str]], np.ndarray] | None = None,
                 starts: Callable[[np.ndarray, np.ndarray], np.ndarray] = piece_starts):
        self.encode, self.measure, self.starts = encode, measure, starts
        self._forget()

    def _forget(self) -> None:
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.at = np.zeros(1 << 12, np.int64)
        self.measures: np.ndarray | None = None

    @staticmethod
    def _room(array: np.ndarray, n: int) -> np.ndarray:
        if n <= len(array):
            return array
        wider = np.zeros((max(n, 2 * len(array)), *array.shape[1:]), array.dtype)
        wider[:len(array)] = array
        return wider

    def of(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """All token ids, each text's bounds in them, and per text the sum of its pieces' measures."""
        starts = self.starts(data, ends)
        stops = np.append(starts[1:], len(data))[:len(starts)]
        distinct, first, where = np.unique(PrefixHash(data).of(starts, stops), return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > _REMEMBERED:
            self._forget()
        n, place = len(self.keys), np.searchsorted(self.keys, distinct)
        known = place < n
        known[known] = self.keys[place[known]] == distinct[known]
        new, before = np.flatnonzero(~known), place[~known]
        place[known] = self.places[place[known]]
        place[new] = np.arange(n, n + len(new))
        if len(new):
            raw = data.tobytes()
            texts = [raw[starts[i]:stops[i]].decode() for i in first[new].tolist()]
            encoded = [self.encode(t) for t in texts]
            length = np.fromiter(map(len, encoded), np.int64, len(encoded))
            total = int(length.sum())
            self.ids = self._room(self.ids, self.used + total)
            self.ids[self.used:self.used + total] = np.fromiter((i for ids in encoded for i in ids), np.uint32, total)
            self.at = self._room(self.at, n + len(new) + 1)
            self.at[n + 1:n + len(new) + 1] = self.used + np.cumsum(length)
            self.used += total
            if self.measure:
                found = self.measure(texts)
                self.measures = self._room(found if self.measures is None else self.measures, n + len(new))
                self.measures[n:n + len(new)] = found
            self.keys = np.insert(self.keys, before, distinct[new])
            self.places = np.insert(self.places, before, place[new])
        piece = place[where]
        first = self.at[piece]
        length = self.at[piece + 1] - first
        bounds = np.searchsorted(starts, ends)
        sums = lambda x: np.diff(np.append(0, np.cumsum(x))[bounds])
        measured = np.stack([sums(column[piece]) for column in self.measures.T], axis=1) if self.measures is not None else None
        return self.ids[ranges(first, length)], np.append(0, np.cumsum(length))[bounds], measured
