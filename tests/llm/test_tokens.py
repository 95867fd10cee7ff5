"""Token encoding and counting against the public tokenizer libraries."""

import os
import random

import pytest
import tiktoken
import tokenizers

from cohortlens.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_tokens, encode_texts
from cohortlens.llm.word_bpe import count_tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: long runs without a split, many scripts, control characters, special strings."""
    pick = random.Random(7)
    letters = [chr(c) for c in (*range(9, 14), *range(32, 127), *range(160, 600), 0x3A3, 0x130, 0x85, 0x4E2D, 0x1F600)]
    return [
        None,
        "",
        " ",
        "a" * 5000,
        "=" * 3001,
        "".join(pick.choice("ab") for _ in range(2000)),
        "<|startoftext|>Hi<|endoftext|> <|endoftext|",
        "ΑΣ ΣΑΣ İstanbul é we'LL don't\r\n\tend  ",
        *("".join(pick.choice("theingonsr") for _ in range(pick.randrange(20, 200))) for _ in range(60)),
        *("".join(pick.choices(letters, k=pick.randrange(120))) for _ in range(200)),
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "old") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id int, text string, Tokens string")


def test_encoding_equals_the_library_and_decodes_to_the_text(documents, texts):
    ranks = ByteBpe(open(RANKS, "rb").read()).ranks
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode_tokens(encode_texts(documents, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_joining_any_two_encodings_encodes_the_whole():
    bpe = ByteBpe(open(RANKS, "rb").read())
    pick = random.Random(3)
    for _ in range(300):
        data = "".join(pick.choice("aainghte") for _ in range(pick.randrange(2, 70))).encode()
        cut = pick.randrange(len(data) + 1)
        assert bpe.join(bpe._reduce(data[:cut]) if cut else [], bpe._reduce(data[cut:]) if cut < len(data) else []) == bpe._merge_short(data)


def test_counts_equal_the_library(documents, texts):
    library = tokenizers.Tokenizer.from_file(WORDS)
    rows = count_tokens(documents, WORDS).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_empty_tables(documents):
    none = documents.limit(0)
    assert decode_tokens(encode_texts(none, RANKS), RANKS).count() == 0
    assert count_tokens(none, WORDS).count() == 0
