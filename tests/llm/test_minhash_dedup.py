"""MinHash near-duplicates against a comparison of all pairs. All texts are made up."""

import random
from itertools import combinations

import pytest

from weekledger.llm import minhash_dedup

SCHEMA = "doc_id long, text string, node string, component int"


def _texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(300)]
    base = rng.choices(vocabulary, k=150)
    texts: list[str | None] = [" ".join(base), " ".join(base).encode().upper().decode(), None, "", " \n\t", "one", "ONE", "one two", "a b c", "a b c d"]
    for edits in range(1, 9):
        for _ in range(6):
            words = list(base)
            for at in rng.sample(range(len(words)), edits):
                words[at] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return [*texts, *(" ".join(rng.choices(vocabulary, k=60)) for _ in range(5)), "ab " * 500]


def _set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def test_components_equal_all_pairs(spark):
    texts = _texts()
    rows = [(i, text, "x", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[12]], SCHEMA).repartition(5)
    sets = [_set(t) for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                parent[a] = parent[b] = min(parent[a], parent[b])
    found = sorted(map(tuple, minhash_dedup.near_duplicates(docs).collect()))
    expected = [(i, len(sets[i]), parent[i], parent[i] == i) for i in range(len(texts))]
    assert found == sorted([*expected, expected[12]])


def test_empty_table_and_missing_ids(spark):
    assert minhash_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = minhash_dedup.near_duplicates(spark.createDataFrame([(None, "a b c d", "x", 1), (4, "a b c d", None, None)], SCHEMA)).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows} == {(None, 2, 4), (4, 2, 4)}


def test_lower_similarity_is_refused(spark):
    with pytest.raises(ValueError):
        minhash_dedup.near_duplicates(spark.createDataFrame([], SCHEMA), percent=50)
