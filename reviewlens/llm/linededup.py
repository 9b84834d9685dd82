"""Removing runs of lines and sentences that stood in the corpus before, by winnowing.

A text is split into units: its lines, and these into sentences. From every unit on, a
window takes the fewest units that hold ``min_chars`` characters. The smallest unit hash of
a window is its fingerprint. Equal windows have equal fingerprints at the same place, so only these minima
are stored and compared at first, and most of them stand once in the corpus. Around those that
stand again, matches are extended to both sides: to all windows with that minimum, and beyond
them over the short units that would not fill a window of their own. Every repeated run is a
union of such matches, so it is found in full, also in the middle of a line. Every later copy of a run
goes; the first copy of each unit stays.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import stored

#: The end of a sentence within a line; blanks after it belong to the next one.
SENTENCE_END = r"""[.!?]["'”’»)\]]{0,2}(?= +[^ \n])"""
#: Further marks that end sentences, and the pattern with all of them, which takes three times as long to search for.
FURTHER_MARKS = "…。！？"
ANY_SENTENCE_END = r"""[.!?…]["'”’»)\]]{0,2}(?= +[^ \n])|[。！？](?= *[^ \n])"""

#: Units added up one by one before a window's end is searched for in all that could fill it.
STEPS = 12


def sentences(text: Column) -> Column:
    """The parts of ``text`` between line breaks and ends of sentences."""
    further = reduce(or_, (F.contains(text, F.lit(mark)) for mark in FURTHER_MARKS))
    return F.split(F.when(further, F.regexp_replace(text, ANY_SENTENCE_END, "$0\n")).otherwise(F.regexp_replace(text, SENTENCE_END, "$0\n")), "\n")


def units(text: Column) -> Column:
    """The sentences of ``text`` as (line, part); joined, the parts of a line give the line."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda line, i: F.transform(
        sentences(line), lambda part: F.struct(i.alias("line"), part.alias("part")))))


def window_end(n: int) -> str:
    """SQL for the first unit from k on at which ``n`` characters are reached; the number of units if none is."""
    sums = [" + ".join(f"get(sizes, k + {i})" for i in range(step + 1)) for step in range(STEPS)]
    near = " ".join(f"WHEN {chars} >= {n} THEN k + {step}" for step, chars in enumerate(sums))
    return f"""CASE {near} ELSE aggregate(
        sequence(k, least(k + {n}, size(sizes)) - 1), named_struct('chars', 0, 'end', size(sizes)),
        (s, j) -> CASE WHEN s.chars >= {n} THEN s ELSE named_struct(
          'chars', s.chars + get(sizes, j), 'end', CASE WHEN s.chars + get(sizes, j) >= {n} THEN j ELSE s.end END) END,
        s -> s.end) END"""


#: The smallest hash in the window from each unit on.
LOWS = """
transform(ends, (e, k) -> CASE e - k WHEN 0 THEN get(hashes, k) WHEN 1 THEN least(get(hashes, k), get(hashes, e))
  ELSE array_min(slice(hashes, k + 1, e - k + 1)) END)
"""
#: The units from which on the minimum is another unit than before: its hash differs, or the one before has left the window.
STARTS = """
filter(transform(lows, (low, k) -> CASE WHEN k = 0 OR low <> get(lows, k - 1) OR low = get(hashes, k - 1) THEN k END), k -> k IS NOT NULL)
"""
#: Each minimum once, with the first and last unit whose window it serves.
MINIMA = """
transform(starts, (k, i) -> named_struct('fingerprint', lows[k], 'since', k, 'until', coalesce(get(starts, i + 1), size(lows)) - 1))
"""
#: Matches around the minima in ``again``: windows from unit k to ends[k], or further but not as far as the next unit's window.
#: A minimum serves the windows from neighbouring units, ``since`` to ``until``.
MATCHES = """
flatten(transform(flatten(transform(again, run -> sequence(run.since, run.until))), k ->
  transform(sequence(ends[k], greatest(ends[k], coalesce(get(ends, k + 1), size(hashes)) - 1)), e ->
    named_struct('start', places[k], 'end', places[e], 'content', CASE WHEN e = k THEN hashes[k]
      ELSE aggregate(sequence(k, e), 0L, (content, j) -> xxhash64(content, get(hashes, j))) END))))
"""


def text_minima(docs: DataFrame, min_chars: int) -> DataFrame:
    """(id, hash, places, hashes, ends, lows, starts) of each text.

    These are the places of its filled units among all and their hashes, the last unit and the smallest hash of the
    window from each unit on, and the units from which on the minimum is another one than before.
    """
    return (docs.where(F.col("text").rlike("[^ \n]")).select("id", "hash", sentences(F.col("text")).alias("parts"))
            .select("id", "hash", F.transform("parts", lambda part: F.trim(part)).alias("parts"))
            .select("id", "hash", F.filter(F.transform("parts", lambda part, i: F.when(part != "", i)), F.isnotnull).alias("places"),
                    F.filter("parts", lambda part: part != "").alias("parts"))
            .select("id", "hash", "places", F.transform("parts", lambda part: F.xxhash64(part)).alias("hashes"), F.transform("parts", F.length).alias("sizes"))
            .select("id", "hash", "places", "hashes", F.expr(
                f"filter(transform(sequence(0, size(sizes) - 1), k -> {window_end(int(min_chars))}), e -> e < size(sizes))").alias("ends"))
            .select("*", F.expr(LOWS).alias("lows")).select("*", F.expr(STARTS).alias("starts")))


def repeated_units(docs: DataFrame, min_chars: int) -> DataFrame:
    """(id, hash, cut): the numbers of each document's units that lie in a run with an earlier copy."""
    texts = stored(text_minima(docs, min_chars), "text-minima")
    minima = texts.select("id", "hash", F.explode(F.expr(MINIMA)).alias("low")).select("id", "hash", "low.*")
    shared = stored(minima.groupBy("fingerprint").count().where(F.col("count") > 1).select("fingerprint"), "shared-fingerprints")
    again = (minima.join(shared, "fingerprint").groupBy(F.col("id").alias("in_id"), F.col("hash").alias("in_hash"))
             .agg(F.collect_list(F.struct("since", "until")).alias("again")))
    matches = stored(texts.join(again, texts["id"].eqNullSafe(again["in_id"]) & (texts["hash"] == again["in_hash"]))
                     .select("id", "hash", F.explode(F.expr(MATCHES)).alias("match")).select("id", "hash", "match.*"), "matches")
    place = F.struct("id", "hash", "start", "end")
    first = stored(matches.groupBy("content").agg(F.min(place).alias("first"), F.count("*").alias("n")).where(F.col("n") > 1).drop("n"), "first-matches")
    same = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("hash") == F.col("first.hash"))
    return (matches.join(first, "content")
            .where(F.when(same, F.col("start") > F.col("first.end")).otherwise(place > F.col("first")))
            .select("id", "hash", F.explode(F.sequence("start", "end")).alias("unit"))
            .groupBy("id", "hash").agg(F.collect_set("unit").alias("cut")))


def remove_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 60) -> DataFrame:
    """Every row of ``docs`` with the later copies of repeated runs cut out of its text.

    A run is one or more sentences or lines with ``min_chars`` characters or more in
    all; it may start and end inside a line. Blanks around them and blank lines between
    them don't count, and blank lines stay. A line goes with its line break when all
    of it is cut. Documents count in the order of their ids (null first), then of a hash
    of the text. Rows with equal id and text are one document. Returns all columns
    of ``docs`` in a struct ``row``, the new ``text`` (null stays null; it is empty
    where every line has an earlier copy) and ``removed_lines``, the number of lines
    that are gone or shorter.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"),
                        F.col(text_col).alias("text"))
    cuts = repeated_units(keyed.select("id", "hash", "text"), min_chars).toDF("cut_id", "cut_hash", "cut")
    joined = keyed.drop("text").join(cuts.hint("shuffle_hash"),
                                     keyed["id"].eqNullSafe(cuts["cut_id"]) & (keyed["hash"] == cuts["cut_hash"]), "left")
    text = F.col("row").getField(text_col)
    blank = lambda i: F.trim(F.get("units", i)["part"]) == ""
    kept = F.array_except(F.sequence(F.lit(0), F.size("units") - 1), F.filter("cut", lambda i: ~blank(i)))
    line_break = lambda unit, k: F.when((k > 0) & (unit["line"] != F.get("kept", k - 1)["line"]), "\n").otherwise("")
    return (joined.select("row", "cut", F.when(F.col("cut").isNotNull(), units(text)).alias("units"))
            .select("row", F.transform(kept, lambda i: F.get("units", i)).alias("kept"),
                    F.size(F.array_distinct(F.transform(F.filter("cut", lambda i: ~blank(i)), lambda i: F.get("units", i)["line"]))).alias("lines"))
            .select("row", F.when(F.col("kept").isNull(), text).otherwise(F.array_join(F.transform(
                "kept", lambda unit, k: F.concat(line_break(unit, k), unit["part"])), "")).alias("text"),
                F.coalesce("lines", F.lit(0)).alias("removed_lines")))
