"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and stems shared by
many words, that occur in toxic texts only. Its entries form a trie. The
Levenshtein automata of all entries are intersected with that trie and made
deterministic once, so that scanning a text costs one table lookup a letter
however many entries there are. Each hit is weighed by how well its entry
tells toxic from clean training texts, less inside quotation marks, and the
densest window of a text decides its score: a term in a quotation or a single
odd word in a long text weighs less than a burst of abuse.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.labelled import held_out, training_sample
from weekledger.llm.spans import Words, blocks, encoded, sliced

MAX_TRAINING_ROWS = 10_000
MAX_ENTRIES = 2_000
MIN_STEM = 4
MIN_FUZZY_BYTES = 5
WINDOW_WORDS = 12
QUOTED_WEIGHT = 0.3
_QUOTES = ('"', "“", "”", "„", "«", "»")
_END = "$"


class LexiconAutomaton:
    """A table-driven automaton accepting every word within one edit of an entry.

    An entry ending in ``$`` is a whole word, any other a stem that also
    accepts longer words. Entries shorter than ``MIN_FUZZY_BYTES`` must match
    exactly. ``accept[state]`` is 0, or 1 + 2 * entry + (1 if an edit was
    needed); ``table[state, byte]`` is the next state, 0 being a dead end.
    """

    def __init__(self, entries: list[str]):
        self.entries = entries
        children: list[dict[int, int]] = [{}, {}]
        whole: dict[int, int] = {}
        stem: dict[int, int] = {}
        for number, entry in enumerate(entries):
            word = entry.rstrip(_END).encode()
            node = 1 if len(word) >= MIN_FUZZY_BYTES else 0
            for byte in word:
                if byte not in children[node]:
                    children.append({})
                    children[node][byte] = len(children) - 1
                node = children[node][byte]
            (whole if entry.endswith(_END) else stem)[node] = number
        exact = {0}
        for node in range(len(children)):
            if node in exact:
                exact.update(children[node].values())

        def step(state: frozenset, byte: int) -> frozenset:
            found = set()
            for node, edits in state:
                if node in stem:
                    found.add((node, edits))
                here = children[node]
                if byte in here:
                    found.add((here[byte], edits))
                if edits == 0 and node not in exact:
                    found.add((node, 1))
                    for child in here.values():
                        found.add((child, 1))
                        if byte in children[child]:
                            found.add((children[child][byte], 1))
            return frozenset((n, e) for n, e in found if e == 0 or (n, 0) not in found)

        def accepted(state: frozenset) -> int:
            hits = [(e, ends[n]) for n, e in state for ends in (whole, stem) if n in ends]
            # One letter missing at the end of a whole word.
            hits += [(1, whole[c]) for n, e in state if e == 0 and n not in exact
                     for c in children[n].values() if c in whole]
            return 1 + 2 * min(hits)[1] + min(hits)[0] if hits else 0

        used = sorted({b for here in children for b in here})
        start = frozenset({(0, 0), (1, 0)})
        numbers = {frozenset(): 0, start: 1}
        order = [frozenset(), start]
        rows = [np.zeros(256, np.int32)]
        at = 1
        while at < len(order):
            row = np.zeros(256, np.int32)
            for byte in [-1, *used]:
                target = step(order[at], byte)
                if target not in numbers:
                    numbers[target] = len(order)
                    order.append(target)
                if byte < 0:
                    row[:] = numbers[target]
                else:
                    row[byte] = numbers[target]
            rows.append(row)
            at += 1
        self.table = np.stack(rows)
        self.accept = np.array([accepted(s) for s in order], np.int32)

    def match(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the words that match, and their acceptance codes."""
        at = np.arange(len(words.start))
        state = np.ones(len(at), np.int32)
        result = np.zeros(len(at), np.int32)
        depth = 0
        while len(at):
            done = words.end[at] - words.start[at] == depth
            result[at[done]] = self.accept[state[done]]
            at, state = at[~done], state[~done]
            state = self.table[state, words.data[words.start[at] + depth]]
            at, state = at[state > 0], state[state > 0]
            depth += 1
        found = np.flatnonzero(result)
        return found, result[found]


@dataclass(frozen=True)
class ToxicityModel:
    automaton: LexiconAutomaton
    weights: np.ndarray  # by acceptance code
    coefficients: tuple[float, float, float]

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """For each text: its densest window's weight, its total weight, hits."""
        out = np.zeros((len(texts), 3))
        for first, last in blocks(texts):
            words = Words(texts[first:last], letters=True)
            found, codes = self.automaton.match(words)
            doc = np.searchsorted(words.first, found, "right") - 1
            for i in np.unique(doc):
                own = doc == i
                weight = self.weights[codes[own]].copy()
                begin = sum(len(t) + 1 for t in texts[first:first + i])
                weight[_quoted(texts[first + i], words.start[found[own]] - begin)] *= QUOTED_WEIGHT
                place = found[own]
                total = np.concatenate([[0], np.cumsum(weight)])
                window = total[np.searchsorted(place, place + WINDOW_WORDS)] - total[:-1]
                out[first + i] = window.max(initial=0), total[-1], np.count_nonzero(weight)
        return out

    def score(self, evidence: np.ndarray) -> np.ndarray:
        a, b, c = self.coefficients
        return 1 / (1 + np.exp(-(a + b * np.log1p(evidence[:, 0]) + c * np.log1p(evidence[:, 1]))))


def _quoted(text: bytes, places: np.ndarray) -> np.ndarray:
    """Whether each byte position lies inside quotation marks of its line."""
    marks = [m.encode() for m in _QUOTES]
    if not any(m in text for m in marks):
        return np.zeros(len(places), bool)
    result = []
    for place in places:
        begin = text.rfind(b"\n", 0, place) + 1
        end = text.find(b"\n", place)
        before, after = text[begin:place], text[place:end if end >= 0 else len(text)]
        result.append(sum(before.count(m) for m in marks) % 2 == 1 and any(m in after for m in marks))
    return np.array(result, bool)


def learn_lexicon(sample: DataFrame) -> list[str]:
    """Words and stems that occur in toxic texts of ``sample`` only.

    A word counts once for each different word before it, so that copies of
    one text don't make all its words look toxic. How many such contexts an
    entry needs follows from the number of words that would reach them by
    chance.
    """
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, toxic = encoded(batch.column(0)), batch.column(1).to_pylist()
            for first, last in blocks(texts):
                words = Words(texts[first:last], letters=True)
                before = np.concatenate([np.zeros(1, np.uint64), words.hashes])[:-1]
                doc = np.searchsorted(words.first, np.arange(len(words.start)), "right") - 1
                size = words.end - words.start
                use = np.flatnonzero(size <= 40)
                raw = words.data.tobytes()
                names = [raw[a:b].decode("utf-8", "replace") for a, b in zip(words.start[use], words.end[use], strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array(names), "before": pa.array(before[use].view(np.int64)),
                    "toxic": pa.array(np.array(toxic[first:last], np.int32)[doc[use]])})

    counts = (sample.select("text", "label").mapInArrow(contexts, "word string, before long, toxic int")
              .groupBy("word", "before").agg(F.max("toxic").alias("any"), F.min("toxic").alias("all"))
              .groupBy("word").agg(F.sum("all").alias("toxic"), F.sum(1 - F.col("all")).alias("clean")))
    counts = counts.persist()
    spread = {r["n"]: (r["words"], r["toxic"]) for r in counts.groupBy((F.col("toxic") + F.col("clean")).alias("n"))
              .agg(F.count("*").alias("words"), F.sum("toxic").alias("toxic")).filter("n <= 200").collect()}
    total = sum(n * w for n, (w, _) in spread.items())
    prior = min(0.9, max(1e-4, sum(t for _, t in spread.values()) / max(1, total)))
    needed = 2 + max([0, *(n for n, (words, _) in spread.items() if words * prior ** n > 0.5 and n < 60)])
    # Words shorter than a stem are entries as a whole only.
    prefixes = F.transform(F.filter(F.sequence(F.lit(1), F.least(F.length("word"), F.lit(16))), lambda n: n >= MIN_STEM),
                           lambda n: F.substring(F.col("word"), F.lit(1), n))
    entries = (counts.select(F.explode(F.array_append(prefixes, F.concat("word", F.lit(_END)))).alias("entry"), "toxic", "clean")
               .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .filter((F.col("toxic") >= needed) & (F.col("clean") * 50 <= F.col("toxic")))
               .orderBy(F.desc("toxic"), "entry").limit(MAX_ENTRIES * 16).collect())
    counts.unpersist()
    toxic = {r["entry"]: r["toxic"] for r in entries}
    chosen = []
    for entry in sorted(toxic):
        if entry[:-1] in toxic or (entry.endswith(_END) and entry[:-1] in toxic):
            continue  # a shorter entry covers it
        while longer := [e for e in toxic if e[:-1] == entry and toxic[e] >= 0.95 * toxic[entry]]:
            entry = longer[0]  # nearly all uses go on in the same way
        chosen.append(entry)
    return sorted(chosen, key=lambda e: (-toxic[e], e))[:MAX_ENTRIES]


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn lexicon, weights and score from at most about ``max_rows``
    labelled documents outside the held-out fold."""
    sample = training_sample(docs, labels, "toxic", max_rows)
    automaton = LexiconAutomaton(learn_lexicon(sample))
    codes = 1 + 2 * len(automaton.entries)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, codes + 1), np.int64)
        for batch in batches:
            texts, toxic = encoded(batch.column(0)), np.array(batch.column(1).to_pylist(), np.int64)
            for first, last in blocks(texts):
                words = Words(texts[first:last], letters=True)
                found, code = automaton.match(words)
                doc = np.searchsorted(words.first, found, "right") - 1
                pairs = np.unique(np.stack([doc, code]), axis=1)
                np.add.at(seen, (toxic[first:last][pairs[0]], pairs[1]), 1)
            np.add.at(seen[:, codes], toxic, 1)
        yield pa.RecordBatch.from_pydict({"code": pa.array(np.arange(codes + 1)), "clean": pa.array(seen[0]), "toxic": pa.array(seen[1])})

    seen = np.zeros((2, codes + 1))
    for r in (sample.select("text", "label").mapInArrow(hits, "code long, clean long, toxic long")
              .groupBy("code").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).collect()):
        seen[:, r["code"]] = r["clean"], r["toxic"]
    share = (seen[:, :codes] + 0.5) / (seen[:, codes:] + 1)
    weights = np.maximum(0, np.log(share[1] / share[0]) - math.log(2)) * (seen[1, :codes] > 0)
    model = ToxicityModel(automaton, weights, (0, 0, 0))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = model.evidence(encoded(batch.column(0)))
            yield pa.RecordBatch.from_pydict({"window": pa.array(evidence[:, 0]), "total": pa.array(evidence[:, 1]), "label": batch.column(1)})

    rows = np.array(sample.select("text", "label").mapInArrow(measured, "window double, total double, label int").collect(), float)
    return ToxicityModel(automaton, weights, _logistic(rows))


def _logistic(rows: np.ndarray) -> tuple[float, float, float]:
    """Ridge-penalised logistic regression of the label on both measures."""
    if not len(rows):
        return -3.0, 1.0, 0.0
    x = np.column_stack([np.ones(len(rows)), np.log1p(rows[:, 0]), np.log1p(rows[:, 1])])
    beta, penalty = np.zeros(3), np.diag([0.01, 1.0, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (rows[:, 2] - p) - penalty @ beta
        beta += np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + penalty, slope)
    return tuple(float(b) for b in beta)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, hits) for every document; null and empty texts score as
    texts without any hit. Repeated rows are scored each."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = shared.value.evidence(encoded(batch.column(1)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": pa.array(shared.value.score(evidence)),
                                              "hits": pa.array(evidence[:, 2].astype(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, hits long")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        parts = sliced(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), 0)
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(shared.value.evidence(part)) for _, part in parts)]))

    return docs.filter(toxicity("text") < threshold)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels.toxic`` outside the
    held-out fold: doc_id, held_out, score, predicted (score >= 0.5), hits."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"), "hits")
