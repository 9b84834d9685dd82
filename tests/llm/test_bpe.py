"""Ids against the tiktoken library, and the round trip."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from reviewlens.llm import bpe
from reviewlens.llm.queries import SPLIT_PATTERN
from tests.llm.samples import ODD, documents, prose

RANKS = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()


def test_ids_equal_tiktoken_and_decode_back(spark):
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    spaces = ["a  b", "a \n b", "a\n\n b  ", "   x   ", "end ", "\n a", "a  b", "aaaaaaaaaaa", "<|endoftext|>",
              "a\u00a0 b", "a\u2003 b", "a\x85 b", "a\x1f b", "a\x0b b", "a \0 b\0 c\0\0"]
    texts = [*ODD, *spaces, *(prose(k, 200) for k in range(5))]
    rows = bpe.encode_documents(documents(spark, texts * 2), RANKS, SPLIT_PATTERN).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        text = texts[row.doc_id % len(texts)] or ""
        assert list(row.ids) == own.encode_ordinary(text), text
        assert bytes(row.decoded) == text.encode()


def test_long_words_equal_tiktoken():
    own = tiktoken.Encoding("own", pat_str=r"[\s\S]+", mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    codec, rng = bpe.Codec(bpe.read_ranks(RANKS)), random.Random(1)
    words = ["".join(rng.choices(letters, k=rng.randrange(bpe.LONG + 1, 300))) for letters in ["ab", "aab", "acgt", "xyzeo", "aeiournst", "語文字"] * 2]
    words += ["".join(filter(str.isalpha, prose(3, 100))), "x" * 100_000, "".join(rng.choices("ACGT", k=20_000))]
    for word, ids in zip(words, codec.encode([word.encode() for word in words]), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == own.encode_ordinary(word), word[:80]


def test_decoding_reads_the_ids_alone(monkeypatch):
    monkeypatch.setattr(bpe, "DECODED", 3)  # rows of ids lie across several queries
    ranks = bpe.read_ranks(RANKS)
    rows = [[b"a", b"b", b"c", b"d"], [], [b"the"], [b"x", b"y", b"z"]]
    ids = pa.array([np.array([ranks[token] for token in row], np.int32).tobytes() for row in rows], pa.large_binary())
    codec = bpe.Codec(ranks)
    assert codec.decode(ids).to_pylist() == [b"abcd", b"", b"the", b"xyz"]
    assert codec.decode(ids.take(pa.array([1, 1]))).to_pylist() == [b"", b""]


def test_empty_table_and_forgotten_words(spark):
    assert bpe.encode_documents(documents(spark, []), RANKS, SPLIT_PATTERN).count() == 0
    chunks = bpe.Chunks(RANKS, SPLIT_PATTERN, 3)
    for text in ["one two three", "two four five", "one six"] * 2:
        assert chunks.encode(pa.array([text]))[1].to_pylist() == [text.encode()]
    assert len(chunks) + len(chunks.old) < 20
