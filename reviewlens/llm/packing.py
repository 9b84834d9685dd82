"""Packing tokenized documents by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the binary digits
of n (and as many pieces of the full length as fit before them). Every piece is
a training sequence of its own. So no sequence crosses documents, none needs
padding, and a batch is drawn from the sequences of one length.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.pieces import distinct, joined

#: Documents whose pieces are sent back together.
GROUP = 1024


def cut_lengths(n: int, max_length: int) -> list[int]:
    """Lengths of the pieces of ``n`` tokens, longest first; ``max_length`` is a power of two."""
    rest = n % max_length
    return [max_length] * (n // max_length) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


class WordIds(dict):
    """Little-endian 32-bit ids of words, encoded in batches and kept up to ``limit`` words.

    The tokenizer must ignore the case of A-Z and treat text on both sides of a blank or
    line feed separately, and a letter or digit apart from a full stop or comma after it.
    """

    def __init__(self, tokenizer_json: str, limit: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer_json), limit
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # tokens that end a word
        self.last[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True

    @staticmethod
    def parts(word: str) -> tuple[str, str]:
        """A word's form that many words share, and the mark after it."""
        word = word.lower() if word.isascii() and "<" not in word else word  # special tokens keep their case
        # The lower case of İ ends in a combining dot, which the tokenizer joins to a mark after it.
        return (word[:-1], word[-1]) if word[-1] in ".," and word[-2:-1].isalnum() and word[-2] != "İ" else (word, "")

    def learn(self, words: list[str]) -> None:
        """Encode words of letters alone in one text, and cut its ids where words end; the others each by themselves."""
        letters = [word for word in words if word.isalpha()]
        ids = np.array(self.tokenizer.encode(" ".join(letters), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == len(letters):
            data, start = ids.tobytes(), 0
            for word, end in zip(letters, (4 * ends).tolist(), strict=True):
                self[word] = data[start:end]
                start = end
        rest = [word for word in words if word not in self]
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: pa.StringArray) -> pa.LargeBinaryArray:
        """Ids of each text; a null text has none."""
        words, forms, bounds = distinct(pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " "))
        if len(self) > self.limit:
            self.clear()
            self[""] = b""
        new = {word: self.parts(word) for word in words if word not in self}
        self.learn(list({part for parts in new.values() for part in parts if part not in self}))
        self.update((word, self[form] + self[mark]) for word, (form, mark) in new.items())
        return joined([self[word] for word in words], forms, bounds)


@functools.lru_cache(maxsize=1)
def known_words(tokenizer_json: str, limit: int) -> WordIds:
    """The words that earlier tasks of this worker process encoded."""
    return WordIds(tokenizer_json, limit)


def pack_documents(docs: DataFrame, tokenizer_json: str, *, id_col: str = "doc_id", text_col: str = "text",
                   max_length: int = 4096, end_id: int = 2, cached_words: int = 700_000) -> DataFrame:
    """Cut every document into sequences of power-of-two lengths up to ``max_length``.

    ``tokenizer_json`` is the tokenizer file's content. ``end_id`` ends each
    document. Returns one row per sequence: the id column, ``start`` (tokens of
    the document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` (unique) and ``offset`` (0: a sequence holds one
    piece). A null text counts as empty and gives the end token alone; repeated
    rows are packed each; an empty table gives no rows.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known_words(shared.value, cached_words)
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP):
                part = batch.slice(at, GROUP)
                rows, starts, lengths, ids, totals = [], [], [], [], []
                for row, encoded in enumerate(words.encode(part.column(1)).to_pylist()):
                    encoded += end
                    start, total = 0, len(encoded) // 4
                    for length in cut_lengths(total, max_length):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        ids.append(encoded[4 * start:4 * (start + length)])
                        totals.append(total)
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array(totals, pa.int64())],
                    names=["id", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint")
            .select(F.col("id").alias(id_col), "start", "length", "ids", "doc_tokens",
                    F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")))
