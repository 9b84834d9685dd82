"""Fingerprints and groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from reviewlens.llm import simhash
from tests.llm.samples import ODD, documents, prose


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate({ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ")
    words = [word for word in words if word]
    pieces = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(piece.encode(), 42) for piece in pieces]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values, most=3):
    group = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= most and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(1)
    texts = [*ODD, "two words"]
    for k in range(40):
        words = prose(k, 300).split(" ")
        texts.append(" ".join(words))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rows = simhash.near_duplicates(documents(spark, texts).withColumn("fp", F.lit("clash"))).collect()
    expected = [plain_fingerprint(text) for text in texts]
    assert {row.doc_id: int(row.fingerprint, 16) for row in rows} == dict(enumerate(expected))
    assert {row.doc_id: row.component_id for row in rows} == dict(enumerate(components(expected)))
    assert len(set(components(expected))) < len(texts) - 20


def test_all_links_are_found_whatever_bits_differ(spark):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(50)]
    for value in values[:50]:
        values += [value ^ sum(1 << bit for bit in rng.sample(range(64), n)) for n in (1, 2, 3, 3, 4)]
    # A dense group: its keys are shared by far more fingerprints than a plain join takes.
    values += [values[0] ^ 1 << a ^ 1 << b for a in range(64) for b in range(a)][:900]
    values = sorted(set(values))
    prints = spark.createDataFrame([(int(np.uint64(value).astype(np.int64)),) for value in values], "fp bigint")
    links = [(row.a % 2 ** 64, row.b % 2 ** 64) for row in simhash.linked_prints(prints, 3, small=16, block=100).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    place, group = {value: k for k, value in enumerate(values)}, list(range(len(values)))
    for a, b in links:
        low, high = sorted((group[place[a]], group[place[b]]))
        group = [low if g == high else g for g in group] if low != high else group
    assert group == components(values)


def test_one_of_each_group_stays(spark):
    docs = documents(spark, [(5, "same text here"), (3, "same text here"), (3, "same text here"), (None, "other words now"), (None, "again something else"), (7, None), (8, "")])
    kept = simhash.keep_first(docs.withColumn("key", F.lit(1)))
    assert kept.columns == [*docs.columns, "key"]
    assert sorted((row.doc_id or 0, row.text or "") for row in kept.collect()) == [(0, "again something else"), (0, "other words now"), (3, "same text here"), (7, "")]
    assert simhash.keep_first(documents(spark, [])).count() == 0
