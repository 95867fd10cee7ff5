"""Token counts under a lower-casing BPE vocabulary with word ends.

Only the number of tokens is wanted, so no ids are built: the words not seen
before are held together as one ragged array of symbols, and in each round every
word merges its own pair of lowest rank at once.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cohortlens.llm.columns import with_computed

#: Word counts that one Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

NO_PAIR = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others for the characters
    from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(spare)) for byte in range(256)]


class WordBpe:
    """Counts tokens by the vocabulary of a tokenizer file."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.size = len(vocab)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.rank = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.inner = np.array([vocab[symbol] for symbol in byte_symbols()], np.int64)
        self.last = np.array([vocab[symbol + end] for symbol in byte_symbols()], np.int64)
        split = next(part["pattern"]["Regex"] for part in spec["pre_tokenizer"]["pretokenizers"] if part["type"] == "Split")
        self.words = regex.compile(split).findall
        special = [token["content"] for token in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def split(self, text: str) -> tuple[list[str], int]:
        """The words of a text after normalising, and how many special tokens stand among them."""
        parts = self.special.split(text) if self.special and "<" in text else [text]
        words: list[str] = []
        for part in parts:
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")  # lower() would give ς at a word's end
            words += self.words(part.lower())
        return words, len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list({word for words, _ in split for word in words} - self.known.keys())
        self.known.update(zip(new, self.count_words(new).tolist()))
        return [sum(map(self.known.__getitem__, words)) + special for words, special in split]

    def count_words(self, words: list[str]) -> np.ndarray:
        """Symbols left of each word once no pair can be merged."""
        left = np.zeros(len(words), np.int64)
        if not words:
            return left
        encoded = [word.encode() for word in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        owner = np.repeat(np.arange(len(words)), sizes)
        symbols = self.inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        while len(symbols):
            rank = np.full(len(symbols), NO_PAIR)
            pair = symbols[:-1] * self.size + symbols[1:]
            found = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            fits = (self.keys[found] == pair) & (owner[:-1] == owner[1:])
            rank[:-1][fits] = self.rank[found[fits]]
            firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[firsts, len(symbols)])
            lowest = np.minimum.reduceat(rank, firsts)
            done = lowest == NO_PAIR
            left[owner[firsts[done]]] = lengths[done]
            chosen = (rank == np.repeat(lowest, lengths)) & (rank != NO_PAIR)
            # Of overlapping places (a run such as "aaa"), take every other one from the left.
            at = np.flatnonzero(chosen)
            if len(at):
                run = np.r_[True, np.diff(at) != 1]
                at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))) % 2 == 0]
            stay = np.repeat(~done, lengths)
            symbols[at] = self.merged[rank[at]]
            stay[at + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        return left


@lru_cache(maxsize=2)
def _counter(tokenizer: str) -> WordBpe:
    return WordBpe(tokenizer)


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text", output: str = "n_tokens", keep=None) -> DataFrame:
    """``df`` with the number of tokens of each whole text as ``output``.

    A null text counts as empty (0 tokens). Strings of special tokens inside a text
    count as one token each. The tokenizer file, of fixed size, is read on the driver
    and sent to the workers. ``keep`` names the columns to carry along (default: all).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: pa.Array):
        return [pa.array(_counter(spec.value).count([value or "" for value in texts.to_pylist()]), pa.int64())]

    return with_computed(df, [text], f"`{output}` bigint", compute, keep)
