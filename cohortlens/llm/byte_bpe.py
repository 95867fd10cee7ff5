"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the vocabulary's split pattern and each piece is encoded on its
own. Encodings form a monoid: two neighbouring encodings are joined by encoding
again only a window around their boundary. Long pieces are therefore encoded by
halves, and no step looks at a piece as a whole unless its merges really reach
that far.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cohortlens.llm.columns import with_computed

#: How texts are cut before merging, for the rank files this module reads.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of bytes up to this length are leaves of the tree and are merged directly.
LEAF_BYTES = 8

#: Longer windows merge by a queue; the tokens of shorter ones are remembered, since they recur.
SHORT_BYTES = 32

#: Encoded pieces that one Python worker remembers before it starts afresh.
REMEMBERED_PIECES = 450_000


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The rank of each token, which is also its id."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """An encoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes):
        self.ranks = read_ranks(rank_file)
        self._short: dict[bytes, list[bytes]] = {}

    def encode_piece(self, data: bytes) -> list[int]:
        """Ranks of the tokens of one piece."""
        if data in self.ranks:
            return [self.ranks[data]]
        return [self.ranks[token] for token in self._reduce(data)]

    def _reduce(self, data: bytes) -> list[bytes]:
        if len(data) <= LEAF_BYTES:
            return self._merge(data)
        middle = len(data) // 2
        return self.join(self._reduce(data[:middle]), self._reduce(data[middle:]))

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of the bytes of two neighbouring encodings.

        An encoding is right exactly when each two neighbouring tokens are what
        their own bytes encode to. Pairs inside ``left``, ``right`` and the window
        are so already; the window grows until its two outer pairs are as well.
        """
        if not left or not right:
            return left or right
        before = after = 1
        while True:
            window = self._merge(b"".join(chain(left[-before:], right[:after])))
            left_holds = before == len(left) or self._stable(left[-before - 1], window[0])
            right_holds = after == len(right) or self._stable(window[-1], right[after])
            if left_holds and right_holds:
                return left[:-before] + window + right[after:]
            if not left_holds:
                before = min(2 * before, len(left))
            if not right_holds:
                after = min(2 * after, len(right))

    def _stable(self, first: bytes, second: bytes) -> bool:
        return self._merge(first + second) == [first, second]

    def _merge(self, data: bytes) -> list[bytes]:
        """Tokens of ``data``: the neighbours of lowest rank are merged first, the leftmost of equals."""
        if len(data) > SHORT_BYTES:
            return self._merge_queued(data)
        parts = self._short.get(data)
        if parts is None:
            if len(self._short) >= REMEMBERED_PIECES // 2:
                self._short.clear()
            parts = self._short[data] = self._merge_short(data)
        return parts

    def _merge_short(self, data: bytes) -> list[bytes]:
        rank_of = self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [rank_of(data[i : i + 2], 1 << 60) for i in range(len(data) - 1)]
        while ranks:
            lowest = min(ranks)
            if lowest == 1 << 60:
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] + parts[at + 1], 1 << 60)
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] + parts[at], 1 << 60)
        return parts

    def _merge_queued(self, data: bytes) -> list[bytes]:
        """The same with a queue of candidate merges, for long windows."""
        n, rank_of = len(data), self.ranks.get
        end = list(range(1, n + 1))  # where the token that starts at i ends; 0 when i starts none
        start = list(range(-1, n))  # where the token that ends at i starts
        queue = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(data[i : i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, stop = heapq.heappop(queue)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two has been merged since
            end[i], end[middle], start[stop] = stop, 0, i
            if stop < n and (rank := rank_of(data[i : end[stop]])) is not None:
                heapq.heappush(queue, (rank, i, end[stop]))
            if i and (rank := rank_of(data[start[i] : stop])) is not None:
                heapq.heappush(queue, (rank, start[i], stop))
        return [data[i : end[i]] for i in range(n) if end[i]]


class _EncodedPieces(dict):
    """Token ids by piece as the bytes of an int32 array, filled on first use."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        ids = self[piece] = np.array(self.bpe.encode_piece(piece.encode()), np.int32).tobytes()
        return ids


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str):
    return _EncodedPieces(ByteBpe(rank_file)), regex.compile(pattern)


@lru_cache(maxsize=2)
def _token_table(rank_file: bytes) -> pa.Array:
    """The bytes of each token id; null for unused ids."""
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", output: str = "tokens", pattern: str = SPLIT_PATTERN, keep=None) -> DataFrame:
    """``df`` with the token ids of each text as ``output``, an array of int.

    A null text counts as empty and gives an empty array. Special tokens are
    ordinary text. The vocabulary, a file of fixed size, is read on the driver and
    sent to the workers. ``keep`` names the columns to carry along (default: all).
    """
    with open(rank_file, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: pa.Array):
        pieces, split = _encoder(ranks.value, pattern)
        encoded = [b"".join(map(pieces.__getitem__, split.findall(value or ""))) for value in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, encoded)]) // np.dtype(np.int32).itemsize
        return [pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(np.frombuffer(b"".join(encoded), np.int32)))]

    return with_computed(df, [text], f"`{output}` array<int>", compute, keep)


def decode_tokens(df: DataFrame, rank_file: str, tokens: str = "tokens", output: str = "decoded", keep=None) -> DataFrame:
    """``df`` with the bytes of each array of token ids as ``output``.

    A null or empty array gives empty bytes; an id outside the vocabulary is an error.
    """
    with open(rank_file, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def compute(arrays: pa.ListArray):
        parts = _token_table(ranks.value).take(arrays.flatten())  # of this slice alone, unlike arrays.values
        if parts.null_count:
            raise ValueError("token id outside the vocabulary")
        offsets = np.cumsum(np.r_[0, arrays.value_lengths().fill_null(0)], dtype=np.int32)
        return [pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")]

    return with_computed(df, [tokens], f"`{output}` binary", compute, keep)
