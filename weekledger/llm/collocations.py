"""Phrases whose words occur together far more often than their parts suggest.

Words are counted first, then pairs of neighbouring frequent words, then triples
of frequent pairs. A longer phrase can only be frequent if all its triples are, so
at every place of a text the words are followed as long as their triples are
frequent, up to the longest phrase wanted. These windows go into a trie over word ids that is only as deep as needed: its
leaves are hash tables of the remaining words, which burst into a further level
when they grow too large. A phrase's count is the sum over the windows that
start with it. When a task's trie reaches its size limit, whole subtrees leave it
as sorted runs of phrases with their counts; Spark brings runs with the same
first two words together and adds them up.

A word is identified by a 64-bit hash of its language and letters. Word ids turn
into text again by a join with the counted words, so no dictionary has to fit
into a task.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekledger.llm.spans import SpanHash, blocks, mix, ranges, sliced
from weekledger.llm.storage import IdFilter, stored

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
BURST = 4096
TRIE_ENTRIES = 400_000
_U = np.uint64
_BREAK, _GAP = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP[[*b".,;:!? \t", *range(0x0A, 0x0E)]] = True


class Node(dict):
    """A trie node: next word id to a node or a hash table of further words."""


class PhraseTrie:
    """Counts of word windows, given as the bytes of their 8-byte word ids."""

    def __init__(self, limit: int = TRIE_ENTRIES, burst: int = BURST):
        self.root, self.limit, self.burst = Node(), limit, burst
        self.sizes: Counter[bytes] = Counter()  # hash-table entries under each first word
        self.entries = 0

    def add(self, window: bytes, count: int) -> None:
        node, word, at = self.root, window[:8], 8
        while type(below := node.get(word)) is Node:
            node, word, at = below, window[at:at + 8], at + 8
        if below is None:
            below = node[word] = {}
        rest = window[at:]
        if rest in below:
            below[rest] += count
            return
        below[rest] = count
        self.sizes[window[:8]] += 1
        self.entries += 1
        if len(below) > self.burst:
            node[word] = split = Node()
            for rest, number in below.items():
                split.setdefault(rest[:8], {})[rest[8:]] = number

    def spill(self, keep: int = 0) -> Iterator[tuple[list[bytes], list[int]]]:
        """Take out the largest subtrees until at most ``keep`` entries are
        left; each gives its windows in order, and their counts."""
        for word, size in self.sizes.most_common():
            if self.entries <= keep:
                break
            windows, counts = [], []
            _flatten(self.root.pop(word), word, windows, counts)
            self.entries -= size
            del self.sizes[word]
            yield windows, counts


def _flatten(below: dict, prefix: bytes, windows: list[bytes], counts: list[int]) -> None:
    if type(below) is Node:
        for word in sorted(below):
            _flatten(below[word], prefix + word, windows, counts)
    else:
        for rest in sorted(below):
            windows.append(prefix + rest)
            counts.append(below[rest])


def phrase_counts(windows: list[bytes], counts: list[int], max_words: int = MAX_WORDS) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """For each length from three words on, the phrases that ordered ``windows``
    start with, and how often."""
    number, size = np.array(counts, np.int64), np.array([len(w) for w in windows]) // 8
    table = np.frombuffer(b"".join(w.ljust(8 * max_words, b"\0") for w in windows), ">u8").reshape(-1, max_words)
    new = np.append(True, (table[1:, :2] != table[:-1, :2]).any(axis=1))
    for words in range(3, max_words + 1):
        new[1:] |= table[1:, words - 1] != table[:-1, words - 1]
        first = np.flatnonzero(new)
        total = np.add.reduceat(np.where(size >= words, number, 0), first)
        yield [windows[i][:8 * words] for i in first[total > 0]], total[total > 0]


class PhraseWords:
    """The words of a block of texts: their ids and bounds, and whether the
    next word follows in the same piece of the same text."""

    def __init__(self, texts: list[bytes], languages: list[str]):
        self.data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
        gap = np.append(True, _GAP[self.data])
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        self.start, self.end = edges[0::2], edges[1::2]
        codes = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in set(languages)}
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.start, "right")
        self.ids = mix(SpanHash(self.data)(self.start, self.end) ^ np.array([codes[name] for name in languages], _U)[self.text])
        breaks = np.append(0, np.cumsum(_BREAK[self.data]))
        self.goes_on = np.append(breaks[self.start[1:]] == breaks[self.end[:-1]], False)[:len(self.ids)]

    def pairs(self, at: np.ndarray) -> np.ndarray:
        """An id of the word pair that starts at each place ``at``, the same as
        ``pair_id`` gives."""
        after = self.ids[at + 1]
        return self.ids[at] ^ (after << _U(1) | after >> _U(63))

    def triples(self, at: np.ndarray) -> np.ndarray:
        """An id of the three words from each place ``at`` on."""
        return mix(self.pairs(at) * _U(3) + self.ids[at + 2])


def pair_id(first: str, second: str) -> Column:
    return F.col(first).bitwiseXOR(F.shiftleft(second, 1).bitwiseOR(F.shiftrightunsigned(second, 63)))


def id_bytes(column: str) -> Column:
    """The 8 bytes of a word id."""
    return F.to_binary(F.lpad(F.hex(column), 16, "0"), F.lit("hex"))


def _both(at: np.ndarray, size: int) -> np.ndarray:
    """The places of ``at`` whose next place is in it too."""
    there = np.zeros(size + 1, bool)
    there[at] = True
    return at[there[at + 1]]


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[PhraseWords, list[str]]]:
    """The words of (lang, text) rows, and the language of each text."""
    for batch, texts in sliced(batches, 1):
        languages = [NO_LANGUAGE if name is None else name for name in batch.column(0).to_pylist()]
        for low, high in blocks(texts):
            yield PhraseWords(texts[low:high], languages[low:high]), languages[low:high]


def word_counts(docs: DataFrame) -> DataFrame:
    """(id, lang, word, n) of every word of every language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, languages in _word_blocks(batches):
            ids, first, number = np.unique(words.ids, return_index=True, return_counts=True)
            size = (words.end - words.start)[first]
            letters = words.data[ranges(words.start[first], size)]
            offsets = pa.array(np.append(0, np.cumsum(size)).astype(np.int32))
            text = pa.StringArray.from_buffers(len(ids), offsets.buffers()[1], pa.py_buffer(letters.tobytes()))
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids.view(np.int64)), "lang": pa.array([languages[i] for i in words.text[first]], pa.string()),
                                              "word": text, "n": pa.array(number)})

    return (docs.select("lang", "text").mapInArrow(count, "id long, lang string, word string, n long")
            .groupBy("id").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, words: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                     trie_entries: int = TRIE_ENTRIES) -> DataFrame:
    """(phrase, a) of every phrase of two to ``max_words`` words that occurs at
    least ``min_count`` times; phrase holds its 8-byte word ids."""
    spark, texts = docs.sparkSession, docs.select("lang", "text")
    common = spark.sparkContext.broadcast(IdFilter(words, "id"))

    def pairs_at(words: PhraseWords) -> np.ndarray:
        """Places where a frequent word is followed by another."""
        known = common.value.keep(words.ids)
        return np.flatnonzero(words.goes_on & known & np.append(known[1:], False)[:len(known)])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in _word_blocks(batches):
            at = pairs_at(words)
            _, first, number = np.unique(words.pairs(at), return_index=True, return_counts=True)
            ids = words.ids.view(np.int64)
            yield pa.RecordBatch.from_pydict({"first": pa.array(ids[at[first]]), "second": pa.array(ids[at[first] + 1]), "a": pa.array(number)})

    pairs = stored(texts.mapInArrow(count_pairs, "first long, second long, a long").groupBy("first", "second").agg(F.sum("a").alias("a"))
                   .filter(F.col("a") >= min_count), "phrase_pairs")
    found = pairs.select(F.concat(id_bytes("first"), id_bytes("second")).alias("phrase"), "a")
    if max_words < 3:
        return found
    tied = spark.sparkContext.broadcast(IdFilter(pairs.select(pair_id("first", "second").alias("pair")), "pair"))

    def triples_at(words: PhraseWords) -> np.ndarray:
        """Places where a frequent pair overlaps with the next."""
        at = pairs_at(words)
        return _both(at[tied.value.keep(words.pairs(at))], len(words.ids))

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in _word_blocks(batches):
            triples, number = np.unique(words.triples(triples_at(words)), return_counts=True)
            yield pa.RecordBatch.from_pydict({"triple": pa.array(triples.view(np.int64)), "a": pa.array(number)})

    triples = stored(texts.mapInArrow(count_triples, "triple long, a long").groupBy("triple").agg(F.sum("a").alias("a"))
                     .filter(F.col("a") >= min_count).select("triple"), "phrase_triples")
    chained = spark.sparkContext.broadcast(IdFilter(triples, "triple"))

    def runs(trie: PhraseTrie, keep: int) -> Iterator[pa.RecordBatch]:
        for windows, counts in trie.spill(keep):
            for phrases, number in phrase_counts(windows, counts, max_words):
                yield pa.RecordBatch.from_pydict({"phrase": pa.array(phrases, pa.binary()), "a": pa.array(number)})

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(trie_entries)
        for words, _ in _word_blocks(batches):
            at = triples_at(words)
            key = words.triples(at)
            use = chained.value.keep(key)
            at, key = at[use], key[use]
            follows = np.zeros(len(words.ids) + max_words, bool)
            follows[at] = True
            size, more = np.full(len(at), 3), np.ones(len(at), bool)
            for step in range(1, max_words - 2):
                more &= follows[at + step]
                size += more
                key[more] = mix(key[more] * _U(3) + words.ids[at[more] + step + 2])
            # Equal windows of a block go in together.
            _, first, number = np.unique(key, return_index=True, return_counts=True)
            raw = words.ids.astype(">u8").tobytes()
            for start, stop, n in zip((8 * at[first]).tolist(), (8 * (at + size)[first]).tolist(), number.tolist(), strict=True):
                trie.add(raw[start:stop], n)
            if trie.entries > trie_entries:
                yield from runs(trie, trie_entries // 2)
        yield from runs(trie, 0)

    longer = (texts.mapInArrow(count_windows, "phrase binary, a long").withColumn("prefix", F.substring("phrase", 1, 16)).repartition("prefix")
              .groupBy("prefix", "phrase").agg(F.sum("a").alias("a")).filter(F.col("a") >= min_count))
    return found.unionByName(longer.select("phrase", "a"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, absorbed: int = 100) -> DataFrame:
    """The ``top`` phrases of each language whose parts attract each other most.

    Returns lang, rank, phrase, a (its count), l and r (the counts of the two
    parts it is cut into), n (all words of the language) and score, the whole
    part of 1000 * a * n / (l * r): 1000 means that the parts meet as often as
    by chance. Of all ways to cut a phrase the one with the lowest score
    counts, of equal ones that with the shortest first part. A phrase is left
    out if a longer one that contains it is at least ``absorbed`` percent as
    frequent. Ties go to the more frequent phrase, then by text.

    Texts are split at punctuation and line ends, which no phrase crosses, and
    at blanks and tabs into words; A-Z count as a-z. Texts without a language
    belong to 'und'. Null and empty texts have no words, repeated rows count
    repeatedly. Only lang and text of ``docs`` are used.
    """
    words = stored(word_counts(docs), "phrase_words")
    known = words.filter(F.col("n") >= min_count)
    phrases = stored(frequent_phrases(docs, known.select("id"), min_count, max_words), "phrases")
    known = known.select(id_bytes("id").alias("phrase"), "lang", "word", "n")
    size = F.length("phrase")

    # Going one word longer suffices: a phrase is never rarer than a longer one.
    longer = (phrases.filter(size > 16).select("a", F.explode(F.array(F.expr("substring(phrase, 1, length(phrase) - 8)"), F.expr("substring(phrase, 9)"))).alias("phrase"))
              .groupBy("phrase").agg(F.max("a").alias("longer")))
    left = (phrases.join(longer, "phrase", "left").filter(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed))
            .select("phrase", "a"))
    spelled = (left.select("phrase", F.posexplode(F.expr("transform(sequence(1, length(phrase), 8), i -> substring(phrase, i, 8))")).alias("place", "id"))
               .join(known.select(F.col("phrase").alias("id"), "lang", "word"), "id").groupBy("phrase")
               .agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
               .select("phrase", "lang", F.array_join(F.col("words.word"), " ").alias("spelled")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))

    counts = phrases.unionByName(known.select("phrase", F.col("n").alias("a")))
    cuts = (left.select("phrase", "a", F.explode(F.expr("sequence(8, length(phrase) - 8, 8)")).alias("cut"))
            .select("*", F.expr("substring(phrase, 1, cut)").alias("first"), F.expr("substring(phrase, cut + 1)").alias("rest"))
            .join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest").drop("first", "rest"))
    # Decimals keep products beyond 64 bits exact, and div cuts off the fraction.
    score = F.expr("(1000 * cast(a as decimal(16, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0)))")
    scored = (cuts.join(spelled, "phrase").join(totals, "lang").withColumn("score", score)
              .groupBy("lang", F.col("spelled").alias("phrase"), "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    by_score = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The collocations of each language over all ``documents``."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
