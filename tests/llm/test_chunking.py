"""Fingerprints of edited and shifted texts."""

import hashlib

from pyspark.sql import functions as F

from reviewlens.llm import chunking
from tests.llm.samples import ODD, documents, prose


def test_likeness_follows_the_shared_text():
    a, b = prose(1, 2000), prose(2, 2000)
    prints = chunking.fingerprint(a), chunking.fingerprint("new words in front " + a), chunking.fingerprint(a[:len(a) // 2] + b), chunking.fingerprint(b)
    assert chunking.likeness(prints[0], prints[1]) > 0.97
    assert 0.4 < chunking.likeness(prints[0], prints[2]) < 0.6
    assert chunking.likeness(prints[0], prints[3]) < 0.02
    assert chunking.likeness(chunking.fingerprint(a[200:3000]), prints[0]) > 0.9  # contained


def test_chunks_cover_the_text_and_spans_do_not_matter(monkeypatch):
    data = prose(3, 3000).encode()
    ends = chunking.chunk_ends(data)
    lengths = [b - a for a, b in zip([0, *ends], ends, strict=False)]
    assert ends[-1] == len(data) and max(lengths) <= chunking.LONGEST and min(lengths[:-1]) >= chunking.SHORTEST
    monkeypatch.setattr(chunking, "SPAN", 1000)
    assert chunking.chunk_ends(data) == ends


def test_rows(spark):
    docs = documents(spark, [*ODD, *ODD]).withColumn("other", F.reverse("text"))
    rows = chunking.fingerprint_texts(docs, ["text", "other"], [("text", "text"), ("text", "other")]).collect()
    assert len(rows) == 2 * len(ODD)
    for row in rows:
        text = ODD[row.doc_id % len(ODD)] or ""
        assert (row.text_chars, row.text_sha256, row.text_text) == (len(text), hashlib.sha256(text.encode()).hexdigest(), 1.0)
        assert 0 <= row.text_other <= 1
    assert chunking.fingerprint_texts(docs.limit(0), ["text"], []).count() == 0
