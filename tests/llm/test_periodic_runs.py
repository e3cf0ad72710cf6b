"""Periodic runs against a search over every period. All texts are made up."""

import hashlib
import random

import numpy as np

from weekledger.llm import periodic_runs as runs

SCHEMA = "doc_id long, text string, runs string, start int"


def _expected(words: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_equal_to_trying_every_period():
    rng = random.Random(4)
    for _ in range(600):
        symbols = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 30))]
        symbols[5:5] = [rng.randrange(3) for _ in range(rng.randint(1, 5))] * rng.randint(0, 7)
        for least, repeats in ((6, 4), (2, 2)):
            found = zip(*runs.find_runs(np.array(symbols, np.uint64), least, repeats), strict=True)
            assert [tuple(map(int, r)) for r in found] == _expected(symbols, least, repeats)


def test_documents(spark):
    texts = ["a b " * 5 + "c", "x\ty\nx y x y  x y", "A a A a", None, "", "la " * 3000 + "end", "é é é é é é q q q q q q q", "Same same " * 4, "one"]
    rows = [(i, text, "x", i) for i, text in enumerate(texts)]
    found = runs.periodic_runs(spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3))
    result = found.collect()
    assert len(result) == len(texts) + 1
    for row in result:
        words = (texts[row["doc_id"]] or "").split()
        expected = _expected(words, 6, 4)
        assert row["n_words"] == len(words) and [tuple(r) for r in row["runs"]] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    summary = {r["doc_id"]: r for r in runs.run_summary(found).collect()}
    assert summary[6]["n_runs"] == 2 and summary[6][2:6] == (6, 7, 1, 7000)
    assert summary[6]["runs_sha256"] == hashlib.sha256(b"0,6,1\n6,7,1\n").hexdigest()
    assert summary[3][1:6] == (0, None, None, None, None) and summary[3]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    assert runs.run_summary(runs.periodic_runs(spark.createDataFrame([], SCHEMA))).collect() == []
