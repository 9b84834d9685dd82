"""Document fingerprints from content-defined chunks.

A gear hash rolls over a text's bytes, and chunks end where it meets a mask. The
mask is strict up to the usual length and lax beyond it, which keeps lengths
near the usual one. Ends depend on the bytes just before them, so text moved within a
document keeps its chunks. The fingerprint lists the digests of the distinct
chunks with their lengths, and two documents are as alike as the length that they share.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Random numbers for the values of a byte; they only have to stay the same.
GEAR = np.random.Generator(np.random.PCG64(2024)).integers(0, 1 << 32, 256, np.uint32)
#: Shortest, usual and longest chunk in bytes.
SHORTEST, USUAL, LONGEST = 16, 64, 256
#: Bits that must be zero at the end of a chunk before and after the usual length.
STRICT, LAX = np.uint32(0xFE000000), np.uint32(0xF8000000)
#: Bytes hashed together, and how far back the gear hash looks.
SPAN, REACH = 1 << 20, 32


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: the numbers of the last 32 bytes, each shifted by its distance."""
    hashes = GEAR[data]
    step = 1
    while step < REACH:
        hashes[step:] += hashes[:-step] << np.uint32(step)
        step *= 2
    return hashes


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    strict, lax = [], []
    for at in range(0, len(data), SPAN):
        first = max(at - REACH + 1, 0)
        hashes = gear_hashes(np.frombuffer(data, np.uint8, min(at + SPAN, len(data)) - first, first))[at - first:]
        found = np.flatnonzero(hashes & LAX == 0)
        lax += (found + at + 1).tolist()
        strict += (found[hashes[found] & STRICT == 0] + at + 1).tolist()
    ends, start, s, x = [], 0, 0, 0
    lax.append(len(data) + LONGEST)
    strict.append(len(data) + LONGEST)
    while start < len(data):
        while strict[s] < start + SHORTEST:
            s += 1
        end = strict[s]
        if end > start + USUAL:
            while lax[x] <= start + USUAL:
                x += 1
            end = min(lax[x], start + LONGEST, len(data))
        ends.append(end)
        start = end
    return ends


@functools.lru_cache(maxsize=4)
def fingerprint(text: str) -> str:
    """Distinct chunks in order of their digests, 11 hex digits each: 8 of the digest, 3 of the length.

    The last few are remembered, as a text often comes again in the next row.
    """
    import xxhash

    data, start, chunks = text.encode("utf-8", "replace"), 0, set()
    for end in chunk_ends(data):
        chunks.add(f"{xxhash.xxh32_intdigest(data[start:end]):08x}{end - start:03x}")
        start = end
    return "".join(sorted(chunks))


def likeness(a: str, b: str) -> float:
    """Length of the chunks in both fingerprints, as a share of the shorter document's; two empty ones are alike."""
    first, second = ({print_[k:k + 11] for k in range(0, len(print_), 11)} for print_ in (a, b))
    if not first or not second:
        return float(first == second)
    size = lambda chunks: sum(int(chunk[8:], 16) for chunk in chunks)
    return size(first & second) / min(size(first), size(second))


def fingerprint_texts(rows: DataFrame, text_cols: list[str], compare: list[tuple[str, str]], *, id_col: str = "doc_id") -> DataFrame:
    """Fingerprints of one or more texts in each row, and how alike pairs of them are.

    Returns for each row of ``rows`` the id column and, for every column c of ``text_cols``, ``c_chars`` (code
    points), ``c_sha256`` and ``c_fingerprint``; for every pair (a, b) of ``compare`` also ``a_b`` (0 to
    1). A null text counts as empty. Equal texts have equal fingerprints.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, pa.Array] = {"id": batch.column(0)}
            prints = {}
            for k, name in enumerate(text_cols, 1):
                texts = [text or "" for text in batch.column(k).to_pylist()]
                prints[name] = [fingerprint(text) for text in texts]
                columns[f"{name}_chars"] = pa.array(map(len, texts), pa.int64())
                columns[f"{name}_sha256"] = pa.array([hashlib.sha256(text.encode("utf-8", "replace")).hexdigest() for text in texts])
                columns[f"{name}_fingerprint"] = pa.array(prints[name], pa.string())
            for a, b in compare:
                columns[f"{a}_{b}"] = pa.array(map(likeness, prints[a], prints[b]), pa.float64())
            yield pa.RecordBatch.from_pydict(columns)

    kinds = [f"`{name}_chars` bigint, `{name}_sha256` string, `{name}_fingerprint` string" for name in text_cols]
    schema = ", ".join([f"id {rows.schema[id_col].dataType.simpleString()}", *kinds, *(f"`{a}_{b}` double" for a, b in compare)])
    return rows.select(F.col(id_col).alias("id"), *text_cols).mapInArrow(run, schema).withColumnRenamed("id", id_col)
