"""Byte-level BPE encoding and decoding with recursive queries.

Each task splits its texts into words and encodes the distinct ones in an
embedded DuckDB. A table holds one row for each word, position and token. A
recursive query joins neighbouring tokens to the merge table and contracts the leftmost
pair of lowest rank in every word, until no pair of any word can merge. In long words it
contracts many places of that pair at once. Decoding joins the ids to the vocabulary and puts their bytes
together in order.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.pieces import distinct, joined

#: Documents encoded together, and words in one query.
GROUP, WORDS = 1024, 100_000
#: A blank after white space, or a null character (RE2 syntax).
UNEVEN = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}] |\x00"
#: Words longer than this are encoded in a query of their own.
LONG = 64
#: Ids decoded in one query.
DECODED = 1 << 20

MERGES = """
CREATE TABLE merges AS
SELECT l.token AS l, r.token AS r, whole.token AS merged
FROM (SELECT token, hex(bytes) AS h, unnest(range(1, octet_length(bytes))) AS cut FROM vocabulary) whole
JOIN (SELECT token, hex(bytes) AS h FROM vocabulary) l ON l.h = whole.h[1:2 * cut]
JOIN (SELECT token, hex(bytes) AS h FROM vocabulary) r ON r.h = whole.h[2 * cut + 1:]
"""

ENCODE = """
WITH RECURSIVE state(word, pos, token, turn) AS (
  SELECT word, pos, token, 0 FROM start
  UNION ALL
  SELECT * FROM (
    WITH lowest AS (  -- rank first, then position
      SELECT word, min(merged::BIGINT << 32 | here.pos) AS best
      FROM state here JOIN state following USING (word) JOIN merges ON l = here.token AND r = following.token
      WHERE following.pos = here.pos + 1
      GROUP BY word)
    SELECT word, CASE WHEN pos > best & 4294967295 THEN pos - 1 ELSE pos END,
           CASE WHEN pos = best & 4294967295 THEN (best >> 32)::INT ELSE token END, turn + 1
    FROM state JOIN lowest USING (word)
    WHERE pos <> (best & 4294967295) + 1))
SELECT word, list(token ORDER BY pos) AS ids
FROM state JOIN (SELECT word, max(turn) AS turn FROM state GROUP BY word) USING (word, turn)
GROUP BY word ORDER BY word
"""

#: Encodes one long word and keeps only its newest tokens. A turn contracts the places of the lowest pair from left to
#: right, up to the first where a pair of lower rank arises: that one is next. Contracted tokens stay as NULL.
ENCODE_LONG = """
WITH RECURSIVE state(pos, token, following, merged) USING KEY (pos) AS (
  SELECT here.pos, here.token, here.pos + 1, merged
  FROM start here LEFT JOIN start beside ON beside.pos = here.pos + 1 LEFT JOIN merges ON l = here.token AND r = beside.token
  UNION
  SELECT * FROM (
    WITH lowest AS (
      SELECT pos, token, following, merged FROM recurring.state WHERE merged = (SELECT min(merged) FROM recurring.state)),
    runs AS (
      SELECT *, sum(fresh) OVER (ORDER BY pos) AS run
      FROM (SELECT *, (lag(following) OVER (ORDER BY pos) IS DISTINCT FROM pos)::INT AS fresh FROM lowest)),
    places AS (
      SELECT pos, following, merged FROM (SELECT *, row_number() OVER (PARTITION BY run ORDER BY pos) AS nth FROM runs) WHERE nth % 2 = 1),
    pairs AS (
      SELECT places.pos, places.merged AS token, places.following AS gone, second.following AS following,
             lag(second.following) OVER (ORDER BY places.pos) IS NOT DISTINCT FROM places.pos AS joined
      FROM places JOIN recurring.state second ON second.pos = places.following),
    sides AS (
      SELECT pairs.*, ahead.token AS ahead, behind.pos AS behind, behind.token AS behind_token
      FROM pairs LEFT JOIN recurring.state ahead ON ahead.pos = pairs.following
      LEFT JOIN recurring.state behind ON behind.following = pairs.pos),
    ranked AS (
      SELECT sides.*, forward.merged AS forward, back.merged AS back
      FROM sides LEFT JOIN merges forward ON forward.l = sides.token AND forward.r = ahead
      LEFT JOIN merges back ON back.r = sides.token AND back.l = CASE WHEN joined THEN sides.token ELSE behind_token END),
    taken AS (
      SELECT * FROM ranked
      WHERE pos <= (SELECT coalesce(min(pos) FILTER (least(forward, back) < token), 2147483647) FROM ranked)),
    beside AS (
      SELECT *, lead(joined) OVER (ORDER BY pos) AS meets, lead(back) OVER (ORDER BY pos) AS meeting FROM taken)
    SELECT pos, token, following, CASE WHEN meets THEN meeting ELSE forward END FROM beside
    UNION ALL SELECT gone, NULL, NULL, NULL FROM taken
    UNION ALL SELECT behind, behind_token, pos, back FROM taken WHERE behind IS NOT NULL AND NOT joined))
SELECT token FROM state WHERE token IS NOT NULL ORDER BY pos
"""

DECODE = "SELECT bytes FROM tokens JOIN vocabulary USING (token) ORDER BY pos"


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the content of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class Codec:
    """Encodes words with the ranks of a vocabulary, and decodes token ids."""

    def __init__(self, ranks: dict[bytes, int], memory: str = "300MB") -> None:
        import duckdb

        self.ranks = ranks
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": memory})
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db.register("given", pa.table({"token": pa.array(ranks.values(), pa.int32()), "bytes": pa.array(ranks, pa.binary())}))
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        self.db.execute(MERGES)

    @staticmethod
    def rows(lengths: np.ndarray, values: np.ndarray) -> pa.Table:
        """(word, pos, token) of words that have ``lengths`` of the ``values`` each."""
        first = np.repeat(np.cumsum(lengths) - lengths, lengths)
        return pa.table({"word": np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
                         "pos": (np.arange(len(values)) - first).astype(np.int32), "token": values})

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of distinct, non-empty words, as 32-bit numbers."""
        found = {word: np.int32(self.ranks[word]).tobytes() for word in words if word in self.ranks}
        rest = sorted((word for word in words if word not in found), key=len)
        short = sum(len(word) <= LONG for word in rest)
        for word in rest[short:]:
            self.db.register("start", self.rows(np.array([len(word)]), self.bytes[np.frombuffer(word, np.uint8)]))
            found[word] = self.db.sql(ENCODE_LONG).to_arrow_table().column("token").to_numpy().astype(np.int32).tobytes()
        for at in range(0, short, WORDS):
            group = rest[at:min(at + WORDS, short)]
            lengths = np.fromiter(map(len, group), np.int64, len(group))
            self.db.register("start", self.rows(lengths, self.bytes[np.frombuffer(b"".join(group), np.uint8)]))
            ids = self.db.sql(ENCODE).to_arrow_table().column("ids").combine_chunks()
            data, ends = ids.flatten().to_numpy().tobytes(), 4 * np.cumsum(ids.value_lengths().to_numpy())
            found.update((word, data[start:end]) for word, start, end in zip(group, [0, *ends[:-1].tolist()], ends.tolist(), strict=True))
        return [found[word] for word in words]

    def decode(self, ids: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """The bytes that each row's ids stand for."""
        bounds = np.frombuffer(ids.buffers()[1], np.int64) // 4
        tokens = np.frombuffer(ids.buffers()[2], np.int32)[:bounds[-1]]
        data, lengths = [], [np.zeros(1, np.int64)]
        for at in range(0, len(tokens), DECODED):
            part = tokens[at:at + DECODED]
            self.db.register("tokens", pa.table({"pos": np.arange(len(part), dtype=np.int32), "token": part}))
            found = self.db.sql(DECODE).to_arrow_table().column("bytes")
            lengths.append(pc.binary_length(found).to_numpy())
            data += [pc.binary_join(pa.ListArray.from_arrays([0, len(chunk)], chunk), b"")[0].as_py() for chunk in found.chunks]
        ends = np.cumsum(np.concatenate(lengths))[bounds]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(data))])


class Chunks(dict):
    """Ids of words and of chunks of text: a blank and what follows it up to the next.

    Words never cross from one chunk into the next if every blank follows a
    character that is no white space; other texts are one chunk. The pattern must keep
    letters together with one blank before them, and apart from other marks. Up to twice ``limit``
    entries are kept; those not used for longest go first.
    """

    def __init__(self, ranks: bytes, pattern: str, limit: int) -> None:
        import regex

        super().__init__({"": b""})
        self.codec, self.split, self.limit = Codec(read_ranks(ranks)), regex.compile(pattern).findall, limit
        self.old: dict[str, bytes] = {}

    def parts(self, chunk: str) -> list[str]:
        """Words of a chunk; letters after a blank, and a mark after letters, need no pattern."""
        if chunk[:1] == " ":
            if chunk[1:].isalpha():
                return [chunk]
            if chunk[-1] in ".," and chunk[1:-1].isalpha():
                return [chunk[:-1], chunk[-1]]
        return self.split(chunk)

    def missing(self, keys: Iterable[str]) -> list[str]:
        """Those of ``keys`` that are not known; known ones count as used."""
        absent = [key for key in keys if key not in self]
        self.update((key, self.old[key]) for key in absent if key in self.old)
        return [key for key in absent if key not in self.old]

    def learn(self, chunks: list[str]) -> None:
        if len(self) > self.limit:
            self.old = dict(self)
            self.clear()
        parts = {chunk: self.parts(chunk) for chunk in self.missing(chunks)}
        unknown = self.missing({word for row in parts.values() for word in row})
        self.update(zip(unknown, self.codec.encode([word.encode("utf-8", "replace") for word in unknown]), strict=True))
        for chunk, row in parts.items():
            if len(row) != 1:
                self[chunk] = b"".join(self[word] for word in row)

    def encode(self, texts: pa.StringArray) -> tuple[pa.LargeBinaryArray, pa.LargeBinaryArray]:
        """32-bit ids of each text, and the bytes that these ids decode to; a null text has none."""
        texts = texts.fill_null("")
        uneven = pc.match_substring_regex(texts, UNEVEN)
        whole = texts.filter(uneven)
        rows = pa.concat_arrays([pc.split_pattern(pc.replace_substring(texts.filter(pc.invert(uneven)), " ", "\0 "), "\0"),
                                 pa.ListArray.from_arrays(pa.array(range(len(whole) + 1), pa.int32()), whole)])
        order = np.argsort(uneven.to_numpy(zero_copy_only=False), kind="stable")
        chunks, forms, bounds = distinct(rows.take(pa.array(np.argsort(order))))
        self.learn(chunks)
        ids = joined([self[chunk] for chunk in chunks], forms, bounds)
        return ids, self.codec.decode(ids)


@functools.lru_cache(maxsize=1)
def known_chunks(ranks: bytes, pattern: str, limit: int) -> Chunks:
    """The chunks that earlier tasks of this worker process encoded."""
    return Chunks(ranks, pattern, limit)


def encode_documents(docs: DataFrame, ranks: bytes, pattern: str, *, id_col: str = "doc_id", text_col: str = "text",
                     cached: int = 400_000) -> DataFrame:
    """Token ids of every text, and the bytes they decode to.

    ``ranks`` is the content of a .tiktoken file, ``pattern`` splits texts into words. Returns
    the id column, ``ids`` and ``decoded``, one row for each row of ``docs``. A null text
    counts as empty and has no ids. ``cached`` bounds the words that a worker keeps.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = known_chunks(shared.value, pattern, cached)
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP):
                part = batch.slice(at, GROUP)
                ids, decoded = chunks.encode(part.column(1))
                ends, values = np.frombuffer(ids.buffers()[1], np.int64) // 4, np.frombuffer(ids.buffers()[2], np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)),
                                                  decoded.cast(pa.binary())], names=["id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, ids array<int>, decoded binary").withColumnRenamed("id", id_col))
