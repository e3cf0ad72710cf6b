"""Language-model scores against a plain context tree over made-up texts."""

import random
from collections import Counter, defaultdict
from math import exp, lgamma, log, log10

import pytest

from weekledger.llm import context_tree

DEPTH = context_tree.DEPTH
RNG = random.Random(31)
WORDS = ["tin", "Tin", "tint", "té", "in", "a"]
TEXTS = [*(" ".join(RNG.choices(WORDS, k=n)) for n in (1, 3, 5, 8, 8, 12)), None, "", " \n", "tin tin", "new  tin", "zzz"]
HELD = {3, 9, 10, 11}


def _decisions(text):
    """(bytes before, bits of the byte known so far, next bit), for every bit."""
    data = b"\0" * DEPTH + (text or "").encode() + b"\0"
    for at in range(DEPTH, len(data)):
        bits = f"{data[at]:08b}"
        for i, bit in enumerate(bits):
            yield data[at - DEPTH:at], bits[:i], int(bit)


def _tree_score():
    """A function that gives a text's log10 probability."""
    seen, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for number, text in enumerate(TEXTS):
        for context, known, bit in _decisions(text) if number not in HELD else ():
            for size in range(DEPTH + 1):
                node = context[DEPTH - size:], known
                seen[node][bit] += 1
                if size:
                    longer[node[0][1:], known].add(node)

    def estimate(node):
        zeros, ones = seen[node]
        return lgamma(zeros + 0.5) + lgamma(ones + 0.5) - 2 * lgamma(0.5) - lgamma(zeros + ones + 1)

    def weighted(node):
        if len(node[0]) == DEPTH:
            return estimate(node)
        below = sum(map(weighted, longer.get(node, ())))
        return log((exp(estimate(node)) + exp(below)) / 2)

    def chance(context, known, bit, size=0):
        node = context[DEPTH - size:], known
        own = (seen[node][bit] + 0.5) / (sum(seen[node]) + 1)
        if size == DEPTH:
            return own
        share = exp(estimate(node) - weighted(node)) / 2
        return share * own + (1 - share) * chance(context, known, bit, size + 1)

    return lambda text: sum(log10(chance(*decision)) for decision in _decisions(text))


@pytest.mark.parametrize("broadcast", [1_000_000, 20])
def test_scores_equal_a_plain_tree(spark, monkeypatch, broadcast):
    # With room for few values, most are joined.
    monkeypatch.setattr(context_tree, "BROADCAST_KEYS", broadcast)
    tokens = [[*(text or "").encode().lower().split(), None] for text in TEXTS]
    counts = Counter(t for number, own in enumerate(tokens) if number not in HELD for t in own)
    total, tree = sum(counts.values()), _tree_score()
    docs = spark.createDataFrame([(i, text, i in HELD) for i, text in enumerate(TEXTS)], "doc_id long, text string, held boolean")
    found = {r["doc_id"]: r for r in context_tree.text_scores(docs).collect()}
    assert len(found) == len(TEXTS)
    for number, text in enumerate(TEXTS):
        row, own = found[number], tokens[number]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert row["base_score"] == pytest.approx(sum(log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own))
        assert row["score"] == pytest.approx(tree(text))
        assert row["bits_per_byte"] == pytest.approx(-tree(text) / log10(2) / (len((text or "").encode()) + 1))
