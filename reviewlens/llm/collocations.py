"""Mining collocations: phrases whose words stand together more often than their frequencies suggest.

Each task counts phrases in a HAT-trie: a shallow trie over word ids with hash tables below it,
which burst into nodes as they grow. When it holds too many phrases, whole subtrees leave it as
sorted runs. Runs of the same prefix meet in one partition, where their counts are added up.

No phrase is more frequent than a part of it. So words and pairs are counted first, and longer phrases
only where every pair in them may be frequent enough.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import stored

#: What each byte is: part of a word (0), a blank between words (1) or the end of a piece (2).
KINDS = np.zeros(256, np.uint8)
KINDS[[0x09, 0x20]] = 1
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
#: Most words of a phrase.
LONGEST = 5
#: About how many bytes of text a task counts at once; the arrays and lists for them take many times that in memory.
COUNTED_BYTES = 1 << 23
RUNS = "lang string, prefix int, phrases array<string>, counts array<bigint>"


class Node(dict):
    """A word that begins many phrases: the next word leads to a node or a container; None to the count of the phrase that ends here."""


class PhraseTrie:
    """Counts of phrases, given as tuples of word ids.

    Each first word has a container, a hash table from the rest of the phrase to its count. When a phrase of three or more words
    meets a container of ``burst`` phrases, it becomes a node, with a container for each next word.
    """

    def __init__(self, burst: int = 4096) -> None:
        self.root, self.burst, self.size = Node(), burst, 0

    def add(self, phrases: Iterable[tuple[int, ...]], counts: Iterable[int]) -> None:
        root = self.root
        for phrase, n in zip(phrases, counts):
            place, rest = root, phrase
            while type(place) is Node:
                node, word, rest = place, rest[0] if rest else None, rest[1:]
                place = node.get(word)
                if place is None:
                    place = node[word] = 0 if word is None else {}
            if word is None:
                node[None] = place + n
                self.size += not place
                continue
            before = len(place)
            place[rest] = place.get(rest, 0) + n
            if len(place) > before:
                self.size += 1
                if before >= self.burst and len(rest) > 1:
                    node[word] = self.split(place)

    @staticmethod
    def split(container: dict[tuple[int, ...], int]) -> Node:
        node = Node()
        for rest, n in container.items():
            if rest:
                node.setdefault(rest[0], {})[rest[1:]] = n
            else:
                node[None] = n
        return node

    def walk(self, place: dict | int, start: tuple[int, ...]) -> Iterator[tuple[tuple[int, ...], int]]:
        if type(place) is Node:
            for word, below in place.items():
                yield from self.walk(below, start if word is None else (*start, word))
        elif type(place) is int:
            yield start, place
        else:
            yield from ((start + rest, n) for rest, n in place.items())

    def spill(self, keep: int) -> Iterator[tuple[tuple[int, ...], int]]:
        """Remove whole subtrees, those with most entries first, until at most ``keep`` phrases are left."""
        for word in sorted(self.root, key=lambda word: len(self.root[word]), reverse=True):
            if self.size <= keep:
                return
            found = list(self.walk(self.root.pop(word), (word,)))
            self.size -= len(found)
            yield from found


def words_of(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts in a row, with A-Z in lower case, and the number of the piece that each stands in."""
    lower = pc.ascii_lower(pc.fill_null(texts, "")).to_pylist()
    data = np.frombuffer("\n".join(lower).encode(), np.uint8)  # a line feed ends a piece
    kinds = KINDS[data]
    inside = kinds == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside].tobytes()))
    return words, np.cumsum(kinds == 2)[starts]


def slices(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``size`` bytes, or one row if it is longer."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def pair_slots(words: np.ndarray, following: np.ndarray, slots: int) -> np.ndarray:
    """Where a filter of ``slots`` bits keeps the pairs of these words, given by their hashes."""
    mixed = (words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + following.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(20)).astype(np.int64) % slots


class Vocabulary(dict):
    """Ids of the words that a task has met, and their hashes."""

    def __init__(self) -> None:
        self.words: list[str] = []
        self.hashes = np.zeros(0, np.uint32)

    def ids(self, words: pa.StringArray) -> np.ndarray:
        forms = words.dictionary_encode()
        found = forms.dictionary.to_pylist()
        new = [word for word in found if word not in self]
        self.update(zip(new, range(len(self), len(self) + len(new))))
        self.words += new
        self.hashes = np.concatenate([self.hashes, np.fromiter((zlib.crc32(word.encode()) for word in new), np.uint32, len(new))])
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))[forms.indices.to_numpy()]


def runs_of(lang: str, vocabulary: Vocabulary, spilled: list[tuple[tuple[int, ...], int]], prefixes: int) -> pa.RecordBatch:
    """Spilled phrases as one sorted run for each prefix partition; phrases that begin with the same two words share one."""
    if not spilled:
        return pa.RecordBatch.from_pylist([], pa.schema([("lang", pa.string()), ("prefix", pa.int32()), ("phrases", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))]))
    phrases, counts = zip(*spilled)
    first = np.fromiter((phrase[0] for phrase in phrases), np.int64, len(phrases))
    second = np.fromiter((phrase[1] if len(phrase) > 1 else phrase[0] for phrase in phrases), np.int64, len(phrases))
    prefix = pair_slots(vocabulary.hashes[first], vocabulary.hashes[second], prefixes)
    texts = pa.array([" ".join(map(vocabulary.words.__getitem__, phrase)) for phrase in phrases], pa.string())
    order = pc.sort_indices(pa.table({"prefix": prefix, "text": texts}), [("prefix", "ascending"), ("text", "ascending")])
    held, starts = np.unique(prefix[order.to_numpy()], return_index=True)
    offsets = pa.array(np.append(starts, len(prefix)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(held), pa.string()), pa.array(held, pa.int32()), pa.ListArray.from_arrays(offsets, texts.take(order)),
         pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()).take(order))], names=["lang", "prefix", "phrases", "counts"])


def count_phrases(texts: DataFrame, frequent: np.ndarray | None, *, most_held: int, prefixes: int) -> DataFrame:
    """(lang, phrase, n) of words and pairs, or with a filter of ``frequent`` pairs, of the longer phrases made of such pairs alone.

    ``texts`` has ``lang`` and ``text``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def found(vocabulary: Vocabulary, texts: pa.StringArray) -> Iterator[tuple[Iterable[tuple[int, ...]], Iterable[int]]]:
        words, pieces = words_of(texts)
        ids = vocabulary.ids(words)
        together = pieces[1:] == pieces[:-1]
        if shared.value is None:
            alone = np.bincount(ids, minlength=1)
            yield ((word,) for word in np.flatnonzero(alone).tolist()), alone[alone > 0].tolist()
            pairs, counts = np.unique((ids[:-1] << 32 | ids[1:])[together], return_counts=True)
            yield zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist()), counts.tolist()
            return
        slots = pair_slots(vocabulary.hashes[ids[:-1]], vocabulary.hashes[ids[1:]], 8 * len(shared.value))
        linked = together & (shared.value[slots >> 3] >> (slots & 7) & 1 == 1)
        whole = linked
        for length in range(3, LONGEST + 1):
            whole = whole[:-1] & linked[length - 2:]
            at = np.flatnonzero(whole)
            phrases = list(zip(*(ids[at + k].tolist() for k in range(length))))
            yield phrases, [1] * len(phrases)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, tuple[Vocabulary, PhraseTrie]] = {}
        for batch in slices(batches, COUNTED_BYTES):
            langs = batch.column(0).dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                vocabulary, trie = tries.setdefault(lang, (Vocabulary(), PhraseTrie()))
                for phrases, counts in found(vocabulary, batch.column(1).filter(pc.equal(langs.indices, k))):
                    trie.add(phrases, counts)
                while sum(trie.size for _, trie in tries.values()) > most_held:
                    largest = max(tries, key=lambda lang: tries[lang][1].size)
                    yield runs_of(largest, tries[largest][0], list(tries[largest][1].spill(tries[largest][1].size // 2)), prefixes)
                if len(vocabulary) > most_held:  # ids of words that have left are of no use
                    yield runs_of(lang, vocabulary, list(trie.spill(0)), prefixes)
                    del tries[lang]
        for lang, (vocabulary, trie) in tries.items():
            yield runs_of(lang, vocabulary, list(trie.spill(0)), prefixes)

    runs = texts.select("lang", "text").mapInArrow(count, RUNS).repartition("prefix")
    return (runs.select("lang", "prefix", F.explode(F.arrays_zip("phrases", "counts")).alias("entry"))
            .groupBy("prefix", "lang", F.col("entry.phrases").alias("phrase")).agg(F.sum("entry.counts").alias("n")).drop("prefix"))


def pair_filter(pairs: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits with one set for every phrase of two words in ``pairs``; its size does not depend on their number."""
    block = min(bits, 1 << 18)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.array([[zlib.crc32(word.encode()) for word in phrase.split(" ")] for phrase in batch.column(0).to_pylist()], np.uint32).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(pair_slots(hashes[:, 0], hashes[:, 1], bits)))], names=["slot"])

    slots = pairs.select("phrase").mapInArrow(mark, "slot bigint")
    filled = np.zeros(bits // 8, np.uint8)
    parts = slots.groupBy(F.floor(F.col("slot") / block).alias("block")).agg(F.collect_set((F.col("slot") % block).cast("int")).alias("set"))
    for row in parts.toLocalIterator():
        held = np.zeros(block, bool)
        held[row["set"]] = True
        at = row["block"] * block // 8
        filled[at:at + block // 8] = np.packbits(held, bitorder="little")
    return filled


def best_phrases(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", least: int = 100, top: int = 2000, inside_share: float = 1.0,
                 most_held: int = 600_000, prefixes: int = 4096, filter_bits: int = 1 << 24) -> DataFrame:
    """The ``top`` collocations of each language.

    Words are split at blanks and tabs, and no phrase crosses a line end or one of ``.,;:!?``. A candidate has 2 to 5 words and
    stands ``least`` times or more. Cut in two, its score is 1000 * a * n / (l * r), rounded down, with its own frequency a, those of both
    parts l and r, and the number n of all words; the lowest score of all cuts counts, then the first cut. Candidates go that lie within
    a longer one which has at least ``inside_share`` of their frequency. Returns lang, rank, phrase, a, l, r, n and score, by score, a
    (both descending) and phrase. A null language is "und"; null and empty texts hold no words.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    bounds = {"most_held": most_held, "prefixes": prefixes}
    short = stored(count_phrases(texts, None, **bounds).withColumn("length", F.size(F.split("phrase", " ")))
                   .where((F.col("n") >= least) | (F.col("length") == 1)), "words-and-pairs")
    totals = short.where("length = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = pair_filter(short.where("length = 2"), filter_bits)
    longer = count_phrases(texts, frequent, **bounds).withColumn("length", F.size(F.split("phrase", " "))).where(F.col("n") >= least)
    counts = stored(short.where(F.col("n") >= least).unionByName(longer).select("lang", "length", F.split("phrase", " ").alias("words"), F.col("n").alias("a")), "frequent-phrases")
    candidates = counts.where("length > 1")

    parts = lambda name: counts.select("lang", F.col("words").alias(f"{name}_words"), F.col("a").alias(name))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = (cuts.withColumn("l_words", F.slice("words", F.lit(1), F.col("k"))).withColumn("r_words", F.slice("words", F.col("k") + 1, F.col("length")))
            .join(parts("l"), ["lang", "l_words"]).join(parts("r"), ["lang", "r_words"]).join(totals, "lang"))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    over, under = F.lit(1000).cast("decimal(4,0)") * wide("a") * wide("n").cast("decimal(15,0)"), wide("l") * wide("r")
    score = ((over - over % under) / under).cast("bigint")
    scored = (cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "words", "a", "n", "cut.*"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda at: F.slice("words", at, size))))
    inside = (counts.where("length > 2").select("lang", F.col("a").alias("outer"), F.explode(spans).alias("words"))
              .groupBy("lang", "words").agg(F.max("outer").alias("outer")))
    kept = scored.join(inside, ["lang", "words"], "left").where(F.col("outer").isNull() | (F.col("outer") < F.col("a") * inside_share))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    found = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "l", "r", "n", "score").withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    # The best of each share come first, so that no task sorts all phrases of a language.
    for by in (["lang", "share"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
