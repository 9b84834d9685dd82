"""License labels against a plain search of the words."""

import re

from pyspark.sql import functions as F

from reviewlens.llm import licenses
from tests.llm.samples import ODD, documents, prose

TEXTS = [*ODD, *ODD[:2], "MIT license", "mit\n\nLicense! and the mit-license", "permit license; mit licensed; émit license", "Apache License, GENERAL public... license 2 general public license",
         "intro\nThis work is licensed under the GNU General Public License, version 3.\nend", "Licensed under CC BY-NC 4.0.", "All rights reserved.",
         "reserved rights for all", prose(1, 3000) + "\nReleased under the MIT License.\n" + prose(2, 30)]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    found = [(k, label) for k in range(len(words)) for phrase, label in licenses.PHRASES.items() if words[k:k + len(phrase.split())] == phrase.split()]
    return (len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None, ",".join(sorted({label for _, label in found})))


def test_phrases_equal_a_plain_search(spark):
    rows = licenses.scan_licenses(documents(spark, TEXTS).withColumn("label", F.lit(1))).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == plain(TEXTS[row.doc_id]), TEXTS[row.doc_id]
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_notices_equal_comparing_all_pairs(spark):
    split = lambda text: set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)))
    expected = {(k, at, label) for k, text in enumerate(TEXTS) for at, line in enumerate((text or "").split("\n"))
                for label, notice in licenses.NOTICES if len(split(line) & split(notice)) >= 0.6 * len(split(notice))}
    found = licenses.notice_matches(documents(spark, TEXTS), key_cols=["doc_id"], threshold=0.6).collect()
    assert {(row.doc_id, row.block, row.label) for row in found} == expected and len(expected) >= 6


def test_empty_table(spark):
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def test_notices_name_the_right_license_across_line_breaks(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0.": "cc-by,cc-by-sa",
        "Released under the GPL License": "gpl",
        "Licensed under the GNU Lesser General Public License": "gpl,lgpl",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that": "bsd",
        prose(3, 95) + "\n# This program is free software: you can redistribute it\n# and/or modify it under the terms of the GNU\n# licence": "gpl",
        f"Released {prose(4, 30)} under {prose(5, 30)} the {prose(6, 30)} mit {prose(7, 30)} license".replace("\n", " "): "",
    }
    rows = licenses.scan_licenses(documents(spark, list(cases))).collect()
    assert {row.doc_id: row.labels for row in rows} == dict(enumerate(cases.values()))
