"""Collocations against counts of every phrase. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

from weekledger.llm import collocations as phrases

SCHEMA = "lang string, text string, word string, n int"


def _expected(rows: list[tuple], least: int, absorbed: int, top: int) -> list[tuple]:
    total, counts, found = Counter(), defaultdict(Counter), []
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                if 100 * a >= absorbed * f[p[i:i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in gone:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, b" ".join(p), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def _rows() -> list[tuple]:
    rng = random.Random(8)
    words = ["the", "of", "New", "York", "é", "ä", "one", "two", "a", "b"]
    rows = [(rng.choice(["en", "fr", None, ""]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(80)), "x", 1)
            for _ in range(60)]
    return [*rows, rows[0], rows[0], ("en", None, "x", 1), ("en", "", "x", 1), ("de", "na " * 90, "x", 1), ("und", "new york " * 9, None, None)]


def test_equal_to_counting_every_phrase(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for least, absorbed, top in ((8, 100, 2000), (15, 70, 12)):
        found = phrases.collocations(docs, min_count=least, top=top, absorbed=absorbed)
        assert sorted(map(tuple, found.collect())) == _expected(rows, least, absorbed, top)


def test_nothing_frequent(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert phrases.collocations(spark.createDataFrame([("en", "only once", "x", 1)], SCHEMA)).collect() == []


def test_trie_keeps_counts_when_it_bursts_and_spills():
    rng = random.Random(2)
    trie, expected, spilled = phrases.PhraseTrie(limit=200, burst=8), Counter(), Counter()

    def take(keep: int) -> None:
        for windows, counts in trie.spill(keep):
            assert windows == sorted(windows)
            for found, number in phrases.phrase_counts(windows, counts):
                spilled.update(dict(zip(found, number.tolist(), strict=True)))

    for _ in range(5000):
        words = [rng.randint(1, 5).to_bytes(8) for _ in range(rng.randint(3, 5))]
        trie.add(b"".join(words), 2)
        expected.update({b"".join(words[:k]): 2 for k in range(3, len(words) + 1)})
        if trie.entries > trie.limit:
            take(100)
            assert trie.entries <= 100
    take(0)
    assert trie.entries == 0 and not trie.root and spilled == expected
