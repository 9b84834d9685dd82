"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from reviewlens.llm import collocations
from tests.llm.samples import ODD, documents


def plain(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k:k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    found = []
    for lang, held in counts.items():
        candidates = {words: a for words, a in held.items() if a >= least and len(words) > 1}
        inside = {outer[i:j]: 0 for outer in candidates for i in range(len(outer)) for j in range(i + 2, len(outer) + 1) if j - i < len(outer)}
        for outer, a in candidates.items():
            for i in range(len(outer)):
                for j in range(i + 2, len(outer) + 1):
                    if j - i < len(outer):
                        inside[outer[i:j]] = max(inside[outer[i:j]], a)
        rows = []
        for words, a in candidates.items():
            if inside.get(words, 0) < a:
                score, _, l, r = min((1000 * a * totals[lang] // (held[words[:k]] * held[words[k:]]), k, held[words[:k]], held[words[k:]]) for k in range(1, len(words)))
                rows.append((-score, -a, " ".join(words).encode(), l, r))
        found += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def test_equals_counting_every_phrase(spark):
    rng = random.Random(11)
    words = ["The", "of", "new york", "red tape and ink", "été", "x", "a\tb", "|", "New", "tape"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "\r"]) for _ in range(rng.randrange(60)))
    rows = [(rng.choice(["en", "en", "fr", None]), text()) for _ in range(300)] + [("en", "the " * 3000), *(("und", odd) for odd in ODD)]
    docs = spark.createDataFrame([(k, *row, "clash", 7) for k, row in enumerate(rows)], "doc_id bigint, lang string, text string, phrase string, n int").repartition(6)
    for limits in ({"top": 25}, {"most_held": 40, "prefixes": 5, "filter_bits": 64, "top": 1000}):
        found = collocations.best_phrases(docs, least=6, **limits)
        assert sorted(map(tuple, found.collect())) == plain(rows, 6, limits["top"])
    assert collocations.best_phrases(documents(spark, [])).count() == 0


def test_containers_burst_and_subtrees_leave_whole():
    rng, trie, want, left = random.Random(1), collocations.PhraseTrie(burst=4), Counter(), Counter()
    for turn in range(5):
        phrases = [tuple(rng.choices(range(6), k=rng.randrange(1, 6))) for _ in range(400)]
        trie.add(phrases, [2] * len(phrases))
        want.update(phrases)
        gone = list(trie.spill(trie.size // 2 if turn < 4 else 0))
        assert {phrase[0] for phrase, _ in gone}.isdisjoint(trie.root)
        left.update(dict(gone))
    assert left == Counter({phrase: 2 * n for phrase, n in want.items()}) and trie.size == 0


def test_tasks_count_slices_of_bounded_size():
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 1000, "text": ["some words " * 20] * 1000})
    parts = list(collocations.slices([batch, batch.slice(0, 0)], 10_000))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    assert max(part.num_rows for part in parts) * batch.nbytes <= 10_000 * 1000
