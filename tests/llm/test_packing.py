"""Packing gives back every token, in pieces of power-of-two lengths."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import packing
from tests.llm.samples import ODD, documents, prose

JSON = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()


def test_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(JSON)
    special = ["a<|endoftext|>b", "<|ENDOFTEXT|> <|endoftext|>, <|endoftext|>", "Aİ. aİ, İ. İi."]
    texts = [*ODD, *ODD[:3], *special, *(prose(k, 40 * k) for k in range(1, 9))]
    docs = documents(spark, texts).withColumn("length", F.lit("clash"))
    rows = packing.pack_documents(docs, JSON, max_length=256).collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for k, text in enumerate(texts):
        own = sorted((row for row in rows if row.doc_id == k), key=lambda row: row.start)
        ids = [int.from_bytes(row.ids[at:at + 4], "little") for row in own for at in range(0, len(row.ids), 4)]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [row.start for row in own] == [sum(r.length for r in own[:j]) for j in range(len(own))]
        assert all(row.length & (row.length - 1) == 0 and row.length <= 256 and row.doc_tokens == len(ids) for row in own)
        short = [row.length for row in own if row.length < 256]
        assert len(set(short)) == len(short)


def test_empty_table_and_bad_length(spark):
    assert packing.pack_documents(documents(spark, []), JSON).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(documents(spark, []), JSON, max_length=1000)
