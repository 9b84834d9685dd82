"""License notices found by an exact set-similarity join with notice templates.

Texts are cut into overlapping passages of words, whatever their line breaks. A
block (a line of the text given) matches a template when it holds at least ``threshold``
of the template's distinct words. Words are ordered by how many blocks hold
them, rarest first. A block that reaches the threshold must share one of the
template's first words in that order (prefix filter), must be large enough
(length filter), and the words left after the first shared one must still
suffice (positional filter). Only the pairs that pass are compared in full.
A match counts as a notice where the words stand close together, with those that
tell the license from others and without those of a more specific one.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import stored

#: A word: letters and digits of ASCII and everything beyond it; a gap: the rest.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label and wording of common license notices.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"),
    ("gpl", "Released under the GPL License"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("agpl", "Licensed under the GNU Affero General Public License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc0", "Dedicated to the public domain under CC0 1.0"),
    ("reserved", "All rights reserved"),
]

#: Words that tell licenses apart, rare ones first. A notice must hold all that its template has.
TELLING = ["mit", "apache", "gpl", "gnu", "mozilla", "cc0", "cc", "redistribution", "permission", "reserved",
           "lesser", "affero", "by", "nc", "sa", "nd"]


def lowered(text: Column) -> Column:
    """A-Z in lower case, everything else as it is; null gives an empty text."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def block_words(block: Column) -> Column:
    """Distinct words of a text block."""
    return F.array_distinct(F.regexp_extract_all(block, F.lit(f"({WORD}+)"), F.lit(1)))


def template_words(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """(template, label, words): the distinct words of each notice."""
    return (spark.createDataFrame([(k, *notice) for k, notice in enumerate(notices)],
                                  "template int, label string, notice string")
            .select("template", "label", block_words(lowered(F.col("notice"))).alias("words")))


def word_frequencies(docs: DataFrame, words: list[str], text_col: str) -> dict[str, int]:
    """In how many documents each of ``words`` stands, counted over all of them."""
    wanted = F.array(*map(F.lit, words))
    counts = (docs.select(F.explode(F.array_intersect(wanted, F.split(lowered(F.col(text_col)), f"{GAP}+"))).alias("word"))
              .groupBy("word").count())
    return {row["word"]: row["count"] for row in counts.collect()}


def prefixes(templates: list, frequency: dict[str, int], threshold: float) -> list[tuple]:
    """A row for each word a matching block may share first with a template.

    (template, label, ordered words, needed, position, word), at most one for
    each word of the templates.
    """
    rows = []
    for row in templates:
        ordered = sorted(row["words"], key=lambda word: (frequency.get(word, 0), word))
        needed = math.ceil(threshold * len(ordered) - 1e-9)
        rows += [(row["template"], row["label"], ordered, needed, at, ordered[at])
                 for at in range(len(ordered) - needed + 1)]
    return rows


def notice_matches(docs: DataFrame, *, key_cols: list[str], text_col: str = "text",
                   notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """Every (block, template) pair at or above the containment threshold.

    Returns the key columns, ``block`` (line number from 0), ``template`` (its number),
    ``label`` and ``containment``. Null and empty texts match nothing. Repeated rows give
    their matches each.
    """
    spark = docs.sparkSession
    templates = template_words(spark, notices).collect()
    vocabulary = sorted({word for row in templates for word in row["words"]})
    rows = prefixes(templates, word_frequencies(docs, vocabulary, text_col), threshold)
    probes = spark.createDataFrame(rows, "template int, label string, ordered array<string>, needed int, at int, word string")
    firsts = sorted({row[5] for row in rows})
    shared = f"(?<!{WORD})(?:{'|'.join(firsts)})(?!{WORD})"
    blocks = (docs.select(*key_cols, F.posexplode(F.split(lowered(F.col(text_col)), "\n")).alias("block", "line"))
              .where(F.col("line").rlike(shared))
              .select(*key_cols, "block", block_words(F.col("line")).alias("words")))
    hits = blocks.select("*", F.explode(F.array_intersect(F.array(*map(F.lit, firsts)), "words")).alias("word"))
    overlap = F.size(F.array_intersect("ordered", "words"))
    # The first shared word alone carries a pair; the words after it must still reach what is needed.
    earlier = F.size(F.array_intersect(F.slice("ordered", F.lit(1), F.col("at")), "words"))
    return (hits.join(F.broadcast(probes), "word")
            .where(F.size("words") >= F.col("needed"))
            .where((F.size("ordered") - F.col("at") >= F.col("needed")) & (earlier == 0))
            .where(overlap >= F.col("needed"))
            .select(*key_cols, "block", "template", "label", (overlap / F.size("ordered")).alias("containment")))


def notice_rules(notices: list[tuple[str, str]], threshold: float) -> list[tuple]:
    """(template, wanted words, needed, span, required, excluded) of each notice.

    ``span`` is the number of words in a row among which the notice must stand: a
    quarter more than it has. ``excluded`` are the words of more specific licenses.
    """
    words = [re.findall(f"{WORD}+", re.sub("[A-Z]", lambda m: m[0].lower(), notice)) for _, notice in notices]
    telling = [[word for word in TELLING if word in own] for own in words]
    return [(k, sorted(set(own)), math.ceil(threshold * len(set(own)) - 1e-9), len(own) + math.ceil(len(own) / 4), telling[k],
             sorted({word for other in telling if telling[k] and set(other) > set(telling[k]) for word in other} - set(telling[k])))
            for k, own in enumerate(words)]


def passages(docs: DataFrame, rules: list[tuple]) -> DataFrame:
    """(id, hash, passage, text): overlapping runs of words of the documents that can hold a notice.

    Each starts as many words after the one before as the longest notice may span, and is twice as long.
    """
    step = max(rule[3] for rule in rules)
    text = lowered(F.col("text"))
    if all(rule[4] for rule in rules):
        docs = docs.where(text.rlike(f"(?<!{WORD})(?:{'|'.join(sorted({rule[4][0] for rule in rules}))})(?!{WORD})"))
    return (docs.select("id", "hash", F.regexp_extract_all(text, F.lit(f"({WORD}+)"), F.lit(1)).alias("all"))
            .where(F.size("all") > 0)
            .select("id", "hash", F.explode(F.transform(F.sequence(F.lit(0), F.size("all") - 1, F.lit(step)), lambda start: F.transform(
                F.sequence(start, F.least(start + 2 * step, F.size("all")) - 1), lambda i: F.get("all", i)))).alias("passage"))
            .select("id", "hash", "passage", F.array_join("passage", " ").alias("text")))


def notices_in_place(docs: DataFrame, notices: list[tuple[str, str]], threshold: float) -> DataFrame:
    """(id, hash, label, containment) of the notices in ``docs`` (id, hash, text)."""
    rules = notice_rules(notices, threshold)
    found = notice_matches(stored(passages(docs, rules), "passages"), key_cols=["id", "hash", "passage"], notices=notices, threshold=threshold)
    details = docs.sparkSession.createDataFrame(
        rules, "template int, wanted array<string>, needed int, span int, required array<string>, excluded array<string>")
    near = F.transform(F.sequence(F.lit(1), F.size("passage")), lambda start: F.slice("passage", start, F.col("span")))
    held = F.filter(near, lambda run: (F.size(F.array_except("required", run)) == 0) & ~F.arrays_overlap(run, F.col("excluded")))
    most = F.array_max(F.transform(held, lambda run: F.size(F.array_intersect("wanted", run))))
    return (found.drop("containment").join(F.broadcast(details), "template").withColumn("most", most).where(F.col("most") >= F.col("needed"))
            .select("id", "hash", "label", (F.col("most") / F.size("wanted")).alias("containment")))


def scan_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES,
                  threshold: float = 0.8) -> DataFrame:
    """License phrases and notices of every document, one row for each input row.

    Returns the id column, ``n_words``, ``n_base`` (places where a phrase's words
    stand in a row), ``first_word`` and ``last_word`` (the smallest and largest word
    number at which one starts, from 0; null without any), ``base_labels``,
    ``labels`` (those of notices too; both distinct, sorted, comma-joined) and
    ``score``: the highest containment of a notice, 1 where a phrase stands. A
    null text counts as empty: no words, no labels, score 0. Phrases must not
    overlap one another.
    """
    named = "|".join(phrase.replace(" ", f"{GAP}+") for phrase in phrases)
    start = f"(?=(?<!{WORD})(?:{named})(?!{WORD}))"
    count = lambda text: F.regexp_count(text, F.lit(f"{WORD}+")).cast("bigint")
    text = F.concat(F.lit(" "), lowered(F.col(text_col)))  # a blank first, so that no phrase starts at 0
    # The parts after the first begin with a phrase each.
    rows = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), count(text).alias("n_words"),
                        F.split(text, start).alias("parts"))
            .select("id", "hash", "n_words", (F.size("parts") - 1).cast("bigint").alias("n_base"),
                    F.when(F.size("parts") > 1, count(F.element_at("parts", 1))).alias("first_word"),
                    F.when(F.size("parts") > 1, F.col("n_words") - count(F.element_at("parts", -1))).alias("last_word"),
                    F.array_sort(F.array_distinct(F.filter(F.transform(
                        F.slice("parts", F.lit(2), F.greatest(F.size("parts") - 1, F.lit(0))),
                        lambda part: F.coalesce(*(F.when(part.rlike(f"^{phrase.replace(' ', GAP + '+')}(?!{WORD})"), label)
                                                  for phrase, label in phrases.items()))),
                        lambda label: label.isNotNull()))).alias("base")))
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    found = (notices_in_place(keyed, notices, threshold)
             .groupBy(F.col("id").alias("match_id"), F.col("hash").alias("match_hash"))
             .agg(F.collect_set("label").alias("found"), F.max("containment").alias("containment")))
    joined = rows.join(found, rows["id"].eqNullSafe(found["match_id"]) & (rows["hash"] == found["match_hash"]), "left")
    return joined.select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
