"""SimHash near-duplicates, found by fuzzy hashing with the Golay code.

Two 64-bit fingerprints with at most three differing bits agree in one of their
four 16-bit segments, and differ by one bit at most in the segment after an agreeing
one (if three bits differ, two agreeing segments cannot both be followed by the same
bad one). So each pair of neighbouring segments gives keys: the first segment as it is,
the second decoded to the nearest codeword of the binary Golay code. One side takes
the codeword of the segment, the other those of all segments one bit away, one to
six in number. Equal keys give candidates, and counting bits verifies them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.session import stored

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the (23, 12) Golay code.
GENERATOR = 0b101011100011
#: Largest number of bits in which linked fingerprints may differ.
MOST_BITS = 3
#: Hashes whose bits are counted together.
HASHES = 1 << 16


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number."""
    import xxhash

    words = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    pieces = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) > shingle else iter([b" ".join(words)])
    n = max(len(words) - shingle + 1, 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES):
        size = min(HASHES, n - at)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(pieces), 42) for _ in range(size)), np.uint64, size)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp) of every row; a null or empty text has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text or "", shingle) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, fp bigint")


@functools.cache
def segment_codewords() -> tuple[np.ndarray, np.ndarray]:
    """For each 16-bit segment: its codeword, and the codewords of the segments up to one bit away.

    Codewords are named by their 12 message bits. The second array has 17
    columns; repeats within a row are -1.
    """

    def remainder(words: np.ndarray) -> np.ndarray:
        for bit in range(22, 10, -1):
            words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - 11)), words)
        return words

    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    nearest = np.zeros(1 << 11, np.int64)
    nearest[remainder(errors)] = errors  # each remainder belongs to one error of up to three bits
    segments = np.arange(1 << 16)
    own = (segments ^ nearest[remainder(segments)]) >> 11
    near = np.sort(own[np.column_stack([segments, *(segments ^ (1 << b) for b in range(16))])], axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    return own, near


def segment_keys(values: np.ndarray, around: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints and the row each belongs to; ``around``: of all segments one bit away too."""
    own, near = segment_codewords()
    keys, rows = [], []
    for k in range(4):
        exact, fuzzy = (values >> np.uint64(16 * j) & np.uint64(0xFFFF) for j in (k, (k + 1) % 4))
        words = near[fuzzy.astype(np.int64)] if around else own[fuzzy.astype(np.int64)][:, None]
        row, column = np.nonzero(words >= 0)
        keys.append(k << 28 | exact.astype(np.int64)[row] << 12 | words[row, column])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def keyed(prints: DataFrame) -> DataFrame:
    """(key, fp, own) for each distinct fingerprint: ``own`` marks keys of the fingerprint's own codewords."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            keys, rows = segment_keys(values, around=True)
            own_keys, own_rows = segment_keys(values, around=False)
            own = np.isin(rows << 30 | keys, own_rows << 30 | own_keys)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values.view(np.int64)[rows]), pa.array(own)], names=["key", "fp", "own"])

    return prints.select("fp").mapInArrow(run, "key bigint, fp bigint, own boolean")


def spanning_links(values: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect what is linked among ``values``, fewer than there are values."""
    left, links = np.sort(values).view(np.uint64), []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            start, reached = reached[0], reached[1:]
            near = np.bitwise_count(left ^ start) <= most
            found = left[near].view(np.int64)
            links += zip(np.maximum(found, start.view(np.int64)).tolist(), np.minimum(found, start.view(np.int64)).tolist(), strict=True)
            reached, left = np.append(reached, left[near]), left[~near]
    return links


def linked_prints(prints: DataFrame, most: int, small: int = 64, block: int = 2048) -> DataFrame:
    """Links (a > b) that connect all distinct fingerprints at most ``most`` bits apart.

    Keys shared by up to ``small`` fingerprints are joined pair by pair. Those of a
    more frequent key are split into blocks, and each two blocks give only
    the links that connect them, so the output stays in proportion to the input.
    """
    keys = keyed(prints)
    counts = stored(keys.groupBy("key").agg(F.count("*").alias("n"), F.max("own").alias("any"))
                    .where((F.col("n") > 1) & F.col("any")).drop("any"), "fingerprint-keys")
    shared = stored(keys.join(counts, "key"), "shared-keys")
    few = shared.where(F.col("n") <= small)
    apart = F.bit_count(F.col("x").bitwiseXOR(F.col("y")))
    pairs = (few.select("key", F.col("fp").alias("x")).join(few.where("own").select("key", F.col("fp").alias("y")), "key")
             .where((F.col("x") != F.col("y")) & (apart <= most)).select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")))
    blocks = F.ceil(F.col("n") / block).cast("int")
    mine = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    many = (shared.where(F.col("n") > small).select("key", "fp", blocks.alias("blocks"))
            .select("key", "fp", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("key", F.least("mine", "other").alias("p"), F.greatest("mine", "other").alias("q"), "fp"))

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(spanning_links(group["fp"].unique(), most), columns=["a", "b"], dtype="int64")

    return pairs.unionByName(many.groupBy("key", "p", "q").applyInPandas(connect, "a bigint, b bigint")).distinct()


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    most_bits: int = MOST_BITS) -> DataFrame:
    """Fingerprint and component of every document.

    Documents are linked when their SimHash fingerprints over shingles of ``shingle``
    words differ by ``most_bits`` (up to 3) bits or fewer. Returns one row for each row of
    ``docs``: the id column, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that links reach (null only if no row reached has an id). Texts
    shorter than a shingle count as one; null and empty texts have fingerprint
    zero and are linked like any other.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError("the keys find up to three differing bits")
    prints = stored(fingerprints(docs, shingle, id_col=id_col, text_col=text_col), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("low")), "distinct-fingerprints")
    roots = connected_components(linked_prints(distinct, most_bits)).select(F.col("a").alias("fp"), F.col("b").alias("root"))
    placed = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = placed.groupBy("root").agg(F.min("low").alias("component"))
    components = stored(placed.join(lowest, "root").select("fp", "component"), "components")
    return prints.join(components, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def keep_first(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """One row of each group of near duplicates: the one with the group's smallest id (null first).

    Among texts that share that id, the one with the smallest hash stays; of rows equal in
    both, one. Returns the columns of ``docs``.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).alias("key")
    found = near_duplicates(docs.select(key, F.col(text_col).alias("text")), id_col="key", shingle=shingle, most_bits=most_bits)
    first = found.select(F.col("component_id").alias("first")).distinct()
    keyed = docs.select(F.struct("*").alias("row"), key)
    return keyed.join(first.hint("shuffle_hash"), F.col("key") == F.col("first"), "left_semi").dropDuplicates(["key"]).select("row.*")
