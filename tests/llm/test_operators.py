"""Training-data operators against brute-force versions on small rows.

All texts, labels and pages are made up for these tests.
"""

import hashlib
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from weekledger.llm import (
    context_tree, decontamination, jaccard_join, neighbours, paragraph_dedup, pieces, quality, storage, suffix_dedup, toxicity, warc,
)
from weekledger.llm.components import connected_components
from weekledger.llm.spans import sliced
from weekledger.session import job_dir

SCHEMA = "doc_id long, text string, node string, repeats int"
RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefgé", k=RNG.randint(2, 7))) for _ in range(400)]


def _text(words: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=words))


def _upper(text: str) -> str:
    """Capitals for a-z only: other letters are compared as they are."""
    return text.encode().upper().decode()


def _corpus() -> list[str | None]:
    base, passage = _text(120), _text(60)
    near = [base.split() for _ in range(12)]
    for i, words in enumerate(near):
        for at in RNG.sample(range(120), i // 2):
            words[at] = f"edit{i}x{at}"
    return [base, _upper(base), *map(" ".join, near), None, "", "  \n", "one", "one", "ONE two", *(_text(80) for _ in range(6)),
            *(f"{_text(30)}\n{passage}\n{_text(20)}" for _ in range(4)), "ab " * 300, _text(3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", i) for i, text in enumerate(_corpus())]
    # A repeated row, and columns with names that the operators use inside.
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(4).cache()


def _texts(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def _shingles(text: str) -> set:
    words = text.encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components(spark):
    edges = [(1, 2), (3, 2), (5, 4), (9, 9), *((i, i + 1) for i in range(20, 40))]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, **{i: 20 for i in range(20, 41)}}


def test_jaccard_join_equals_all_pairs(docs):
    sets = {i: _shingles(t) for i, t in _texts(docs).items()}
    parent = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[a] = parent[b] = min(parent[a], parent[b])
    found = jaccard_join.link_components(docs).collect()
    assert len(found) == docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), parent[i]) for i, s in sets.items()}
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in sets if parent[i] == i}


def test_sets_too_different_in_size_are_not_compared(spark, monkeypatch):
    # Made-up texts: the third holds the words of both others.
    words = [f"word{i}" for i in range(80)]
    texts = [" ".join(words[:40]), " ".join(words[40:]), " ".join(words)]
    compared, linked = [], jaccard_join._linked
    monkeypatch.setattr(jaccard_join, "_linked", lambda docs, signed, pairs: compared.append(pairs.count()) or linked(docs, signed, pairs))
    found = jaccard_join.link_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(i, i) for i in range(3)}
    assert compared and sum(compared) == 0


def test_keys_are_unpacked_in_small_batches():
    # Made-up keys: 3,000 sets of 50 keys, the last ten of them frequent.
    batch = pa.RecordBatch.from_pydict({"node": pa.array(range(3000)), "n_shingles": pa.array([60] * 3000), "keys": pa.array([np.arange(50).tobytes()] * 3000),
                                        "rare": pa.array([40] * 3000)})
    found = list(jaccard_join.key_rows(iter([batch])))
    assert max(part.num_rows for part in found) <= 50_000
    rows = pa.Table.from_batches(found).to_pydict()
    assert rows["node"] == [i for i in range(3000) for _ in range(50)] and rows["key"] == [*range(50)] * 3000
    assert rows["size"] == [60] * 150_000 and rows["rest"] == ([60] * 40 + [20] * 10) * 3000


def test_id_filter_holds_every_id(spark):
    ids = [*range(-50, 50), 1 << 62, -(1 << 62)]
    kept = storage.IdFilter(spark.createDataFrame([(i,) for i in ids], "id long").repartition(3), "id")
    assert kept.keep(np.array(ids)).all() and kept.keep(np.arange(1000, 101_000)).mean() < 0.01
    assert not storage.IdFilter(spark.createDataFrame([], "id long"), "id").keep(np.arange(100)).any()


def _anonymous_mb() -> int:
    with open("/proc/self/status") as status:
        return next(int(line.split()[1]) for line in status if line.startswith("RssAnon")) // 1024


def test_memory_of_texts_goes_back_to_the_system():
    # Something small that stays above the texts keeps the C library from giving their memory back by itself.
    batch, stays = pa.RecordBatch.from_pydict({"text": ["x" * 900] * 100_000}), []
    before = _anonymous_mb()
    for part, texts in sliced(iter([batch]), 0, 1 << 30):
        stays.append(bytes(900))
        assert _anonymous_mb() - before > 60
        del part, texts
    assert _anonymous_mb() - before < 30


def test_jobs_hand_long_texts_to_python_in_small_batches(spark):
    # Made-up texts: 200 of 100 kB each, in one partition.
    texts = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("made up "), 12_500).alias("text"))
    before = spark.conf.get(storage.BATCH_BYTES)
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"rows": [b.num_rows]}) for b in batches), "rows long")
    rows = [r["rows"] for r in storage.stored(sizes, "batch_sizes").collect()]
    assert sum(rows) == 200 and max(rows) <= 50
    assert spark.conf.get(storage.BATCH_BYTES) == before


def test_rejected_ids_are_left_out_without_sending_texts_through_python(spark):
    docs = spark.range(3000).select(F.when(F.col("id") % 100 > 0, F.col("id") - 1500).alias("doc_id"), F.lit("text").alias("text"))
    rejected = docs.filter("doc_id % 7 = 0").select("doc_id")
    left = storage.without_ids(docs, rejected)
    assert left.columns == docs.columns
    assert left.exceptAll(docs.filter("doc_id is null or doc_id % 7 != 0")).isEmpty()
    assert left.count() == docs.filter("doc_id is null or doc_id % 7 != 0").count()
    assert storage.without_ids(docs, rejected.limit(0)).count() == 3000
    assert "Python" not in left._jdf.queryExecution().executedPlan().toString()


def test_texts_with_one_id_keep_their_own_shingles(spark):
    first, second = _text(60), _text(60)
    rows = [(1, first), (1, second), (2, f"{first} more"), (3, f"{second} more")]
    found = jaccard_join.link_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {1} and len(found) == 4


def test_index_keys_meet_for_linked_sets():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 2, 1 << jaccard_join.COUNTER_BITS) * 1000
    frequencies = jaccard_join.Frequencies(counts)
    frequencies.limit = 500
    for size in (1, 4, 19, 21, 50, 300):
        for _ in range(20):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            b = np.unique(np.concatenate([a[rng.permutation(size)[:size - size // 10]], rng.integers(0, 1 << 63, size // 12, dtype=np.uint64)]))
            if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                assert set(jaccard_join.index_keys(a, frequencies)[0].tolist()) & set(jaccard_join.index_keys(b, frequencies)[0].tolist())


def test_repeated_substrings_equal_brute_force(docs):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen: dict[bytes, int] = {}
    width = suffix_dedup.WIDTH
    for _, text in rows:
        for i in range(len(text) - width + 1):
            seen[text[i:i + width]] = seen.get(text[i:i + width], 0) + 1
    expected = set()
    for name, text in rows:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - width + 1):
            if seen[text[i:i + width]] > 1:
                gone[i:i + width] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
        expected.add((name, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in suffix_dedup.removal_report(docs).collect()} == expected
    assert suffix_dedup.without_repeats(docs).columns == docs.columns


def test_column_order_sorts_suffixes():
    parts = [b"banana", b"ananas", b"", b"nab", b"banana"]
    start, common = suffix_dedup.column_order(parts)
    whole = b"\0".join(parts) + b"\0"
    suffixes = [whole[s:].split(b"\0")[0] for s in start]
    assert suffixes == sorted(suffixes) and len(suffixes) == sum(len(p) + 1 for p in parts)
    assert list(common[1:]) == [len(os.path.commonprefix([a, b])) for a, b in zip(suffixes, suffixes[1:], strict=False)]


def test_folded_anchors_keep_the_repeated_windows():
    rng = np.random.default_rng(5)
    width, anchor = suffix_dedup.WIDTH, suffix_dedup.ANCHOR
    anchors = [rng.integers(97, 123, anchor, np.uint8).tobytes() for _ in range(2)]
    sides = [rng.integers(97, 123, width - anchor, np.uint8).tobytes() for _ in range(3)]
    # Texts around the same or different anchors that share all, some or none of what is beside them.
    places = [72, 72, 40, 72, 0, 72]
    parts = [sides[0] + anchors[0] + sides[1], sides[2][:36] + sides[0][36:] + anchors[0] + sides[1], sides[0][-40:] + anchors[0] + sides[1][:50],
             sides[0] + anchors[1] + sides[1], anchors[0] + sides[2], sides[1] + anchors[1] + sides[1]]
    short = suffix_dedup.folded(parts, places)
    assert max(map(len, short)) == 2 * (width - anchor) + 3
    found = suffix_dedup.repeated_starts(short, width - anchor + 3)
    expected = suffix_dedup.repeated_starts(parts)
    assert [f.tolist() for f in found] == [e.tolist() for e in expected] and any(e.any() for e in expected)


def test_repeated_paragraphs(docs):
    found = paragraph_dedup.paragraph_clusters(docs).collect()
    lines = {}
    for name, text in _texts(docs).items():
        for place, line in enumerate(text.split("\n")):
            if len(line.split()) >= 5:
                lines.setdefault(tuple(line.encode().lower().split()), set()).add((name, place))
    repeated = set().union(*(v for v in lines.values() if len(v) > 1))
    assert repeated <= {(r["doc_id"], r["paragraph"]) for r in found}
    assert all(r["removed"] == (r["doc_id"] != r["kept_doc_id"]) for r in found)


def test_short_repeated_lines_are_paragraphs(spark):
    texts = ["Read more\none two three four", "read  more\nRead\none two three five", "Read\nread more now\nRead more"]
    found = paragraph_dedup.paragraph_clusters(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["paragraph"], r["kept_doc_id"], r["removed"]) for r in found} == {
        (0, 0, 0, False), (1, 0, 0, True), (2, 2, 0, True), (1, 1, 1, False), (2, 0, 1, True)}


def test_benchmark_matches(spark, docs):
    texts = _texts(docs)
    long = texts[max(texts)].split()
    items = [(1, _upper(" ".join(long[40:70]))), (2, " ".join([*long[100:139], "changed"])), (3, _text(25)), (4, None), (5, "")]
    found = decontamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(max(texts), 1, 40), (max(texts), 2, 99)}
    assert not decontamination.benchmark_matches(docs, spark.createDataFrame([], "item_id long, text string")).count()


def test_document_shorter_than_its_benchmark_item(spark):
    words = random.Random(21).choices(VOCABULARY, k=25)
    docs = spark.createDataFrame([(1, " ".join(words[:-1])), (2, " ".join(words[2:])), (3, " ".join(words[:12])), (4, words[0])],
                                 "doc_id long, text string")
    found = decontamination.benchmark_matches(docs, spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["first_word"], r["n_words"], round(21 * r["similarity"])) for r in found} == {(1, 0, 24, 20), (2, 0, 23, 19)}


def test_benchmark_passes_share_their_weights(spark, monkeypatch):
    rng = random.Random(22)
    common, passage = rng.choices(VOCABULARY, k=14), rng.choices(VOCABULARY, k=7)
    items = [common + rng.choices(VOCABULARY, k=10) for _ in range(2)] + [rng.choices(VOCABULARY, k=10) + passage for _ in range(6)]
    items.append(rng.choices(VOCABULARY, k=60))
    # One changed word in an item's own part; an item whose end is a passage of others.
    texts = [items[0][:22] + ["changed"] + items[0][23:], items[8][:53] + passage, items[3]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = []
    for size in (5_000, 1):
        monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", size)
        found.append({(r["doc_id"], r["item_id"], round(r["similarity"], 9)) for r in decontamination.benchmark_matches(docs, table).collect()})
    assert found[0] == found[1]
    assert {pair[:2] for pair in found[0]} == {(1, 8), (2, 3)}


def test_benchmark_matches_equal_brute_force(spark):
    rng = random.Random(23)
    intros, passage = [rng.choices(VOCABULARY, k=14) for _ in range(2)], rng.choices(VOCABULARY, k=6)
    # Items that start with one of two common introductions, some that repeat a passage.
    items = [intros[i % 2] + rng.choices(VOCABULARY, k=rng.choice([60, 80])) + passage * (i % 5 == 0) * 3 for i in range(60)]
    texts = []
    for i, item in enumerate(items):
        copy = intros[(i + i // 2) % 2] + item[14:]
        for at in rng.sample(range(14, len(copy)), i % 4 // 3):
            copy[at] = "changed"
        texts.append(rng.choices(VOCABULARY, k=i % 4 * 9) + copy[:len(copy) - i % 3] + rng.choices(VOCABULARY, k=i % 3 * 8))

    def bag(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    bags = [bag(item) for item in items]
    holders = Counter(shingle for b in bags for shingle in b)
    weight = {shingle: 1 / (1 + np.log(n)) for shingle, n in holders.items()}

    def similarity(a, b):
        both, either = (sum(weight.get(s, 1) * n for s, n in c.items()) for c in (a & b, a | b))
        return both / either

    expected = {}
    for number, text in enumerate(texts):
        for item, words in enumerate(items):
            size = min(len(words), len(text))
            best = max(similarity(bag(text[at:at + size]), bags[item]) for at in range(len(text) - size + 1))
            if best >= 0.8:
                expected[number, item] = round(best, 9)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in decontamination.benchmark_matches(docs, table).collect()}
    assert found == expected
    assert 30 < len(found) < 60


def test_leaks_with_another_common_introduction(spark):
    rng = random.Random(24)
    intros, own = [rng.choices(VOCABULARY, k=40) for _ in range(2)], [rng.choices(VOCABULARY, k=90) for _ in range(300)]
    # An introduction's 36 shingles weigh 1 / (1 + ln 150) each: similarity 0.81.
    items, docs = (spark.createDataFrame([(i, " ".join(intros[(i + other) % 2] + words)) for i, words in enumerate(own)], schema)
                   for other, schema in enumerate(["item_id long, text string", "doc_id long, text string"]))
    found = decontamination.benchmark_matches(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(300)]
    assert all(0.8 <= r["similarity"] < 0.82 for r in found)


def test_classifiers_on_held_out_rows(spark):
    rng, rows, labels = random.Random(9), [], []
    for i in range(500):
        words, toxic, junk = rng.choices(VOCABULARY, k=60), i % 4 == 0, i % 5 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["grumblefox", "snarlweed"])
        rows.append((i, " ".join(w + "###" * junk for w in words)))
        labels.append((i, int(not junk), int(toxic)))
    docs = spark.createDataFrame([*rows, (900, "you grumblfox and snarlweed"), (901, None), (902, "")], "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(500)]) > 0.98
    assert scores[900] >= 0.5 > scores[901] == scores[902]
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i % 5 != 0) for i in range(500)]) > 0.98
    assert 0 <= scores[901] <= 1


def test_toxic_terms_of_two_and_three_letters(spark):
    rng, rows = random.Random(10), []
    for i in range(500):
        words = rng.choices(VOCABULARY, k=60)
        if i % 4 == 0:
            for at in rng.sample(range(60), 3):
                words[at] = rng.choice(["zu", "vok"])
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(500)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*rows, (900, "you zu and vok"), (901, "you zur and voka")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(500)]) > 0.98
    assert scores[900] >= 0.5 > scores[901]


def test_lexicon_automaton_accepts_one_edit():
    automaton = toxicity.LexiconAutomaton(["grumble$", "snarl", "bad$"])
    expected = {"grumble": 1, "grumbl": 2, "grumbble": 2, "grimble": 2, "grumbles": 2, "gruble": 2, "grmbe": 0,
                "snarling": 3, "snorling": 4, "bad": 5, "bat": 0, "bade": 0, "snar": 0}
    found, codes = automaton.match(toxicity.Words([" ".join(expected).encode()], letters=True))
    words = list(expected)
    assert {words[i]: c for i, c in zip(found, codes, strict=True)} == {w: c for w, c in expected.items() if c}


def test_piece_encoding_round_trip(docs):
    model = pieces.read_model()
    coded = pieces.encode(docs, model)
    assert all(r["exact"] for r in coded.collect())
    texts = _texts(docs)
    assert all(r["text"] == texts[r["doc_id"]] for r in pieces.decode(coded, model).collect())


def test_n_best_segmentations_equal_brute_force(spark):
    model, n = pieces.read_model(), 9
    words = pieces.Vocabulary(model)
    known = {words.texts[i]: i for i in [*words.byte_ids.tolist(), *words.ids.tolist()]}

    def ways(text: bytes) -> list[tuple[int, ...]]:
        return [(known[text[:i]], *rest) for i in range(1, len(text) + 1) if text[:i] in known for rest in ways(text[i:])] if text else [()]

    texts = ["the cat the", "a  b\nan é", "in on in on", "another", "a", "\n", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for r in pieces.encode(docs, model, n).collect():
        every = {way: sum(words.scores[list(way)]) for way in ways((texts[r["doc_id"]] or "").encode())}
        found = [(tuple(r["piece_ids"]), r["score"]), *((tuple(o["piece_ids"]), o["score"]) for o in r["others"])]
        assert r["exact"] and len({way for way, _ in found}) == len(found)
        assert np.allclose([score for _, score in found], sorted(every.values(), reverse=True)[:n])
        assert np.allclose([score for _, score in found], [every[way] for way, _ in found])


def test_context_tree_predicts_a_distribution():
    rng = np.random.default_rng(2)
    seen = np.unique(rng.integers(97, 100, (50, context_tree.DEPTH + 1)), axis=0)
    context = seen[0, :-1]
    whole = np.unique(np.concatenate([seen, np.column_stack([np.tile(context, (256, 1)), np.arange(256)])]), axis=0)
    runs = sum(whole[:, i].astype(np.uint64) << np.uint64(8 * (context_tree.DEPTH - i)) for i in range(context_tree.DEPTH + 1))
    counts = np.array([5.0 * any((row == s).all() for s in seen) for row in whole])
    own = (whole[:, :-1] == context).all(axis=1)
    upper = context_tree.upper_levels(*context_tree.top_nodes(runs, counts))
    assert np.isclose((10 ** context_tree.run_scores(runs, counts, upper)[own]).sum(), 1)


def test_nearest_neighbours_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32).astype(float)
    vectors[700:730] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(table, table.filter(F.col("vec_id") % 20 == 0)).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = []
    for query in range(0, 1500, 20):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:20]
        hits.append(len(set(best.tolist()) & set(found[query])) / 20)
    assert np.mean(hits) >= 0.9 and len(found) == 75
    assert found[0] == list(range(700, 720))


def test_archive_round_trip(spark):
    pages = [(i, f"http://example.test/{i}", f"<p>{_text(40)}</p>") for i in range(30)]
    pages += [(40, None, "same"), (41, "u", "same"), (39, "u\r\nv", "same"), (50, "u", None), (51, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(table, f"file://{job_dir(spark, 'warc').removeprefix('file:')}")).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        kept = {39: 41, 40: 41, 50: 51}.get(page_id)
        assert found[page_id]["refers_to"] == kept
        assert found[page_id]["payload"] == (None if kept else (html or "").encode())
        assert (found[page_id]["payload_digest"], found[page_id]["payload_bytes"]) == (warc.digest((html or "").encode()), len((html or "").encode()))


def test_archive_dictionary_reads_pages_in_parallel(spark, tmp_path):
    def noted(batches):
        task = TaskContext.get()
        (tmp_path / f"{task.stageId()}-{task.partitionId()}").touch()
        yield from batches

    pages = spark.range(0, 40, 1, 4).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("page "), "id").alias("html"))
    warc.build_dictionary(pages.mapInArrow(noted, pages.schema))
    tasks = Counter(path.name.split("-")[0] for path in tmp_path.iterdir())
    assert set(tasks.values()) == {4}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (jaccard_join.link_components(empty), suffix_dedup.removal_report(empty), paragraph_dedup.paragraph_clusters(empty),
                   toxicity.score(empty, toxicity.fit(empty, labels)), quality.score(empty, quality.fit(empty, labels)),
                   pieces.encode(empty, pieces.read_model()), context_tree.text_scores(empty.withColumn("held", F.lit(False))),
                   warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"),
                                                          f"file://{job_dir(spark, 'warc').removeprefix('file:')}"))):
        assert result.count() == 0


def test_shared_passages_are_found_inside_lines(spark):
    """A passage that two texts share amid long lines, broken differently."""
    shared = _text(60).split()
    texts = [f"{_text(90)} {' '.join(shared)} {_text(90)}", f"{_text(50)}\n{' '.join(shared[:31])}\n{' '.join(shared[31:])} {_text(120)}",
             _text(200), "ok\n" + _text(40), "ok\n" + _text(40), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = paragraph_dedup.passage_clusters(docs).collect()
    assert {r["doc_id"] for r in found} == {0, 1}
    for r in found:
        words = texts[r["doc_id"]].split()[r["paragraph"]:r["paragraph"] + r["n_words"]]
        assert len(words) >= 12 and any(w in shared for w in words)
        assert (r["kept_doc_id"], r["removed"]) == (0, r["doc_id"] == 1)


def test_paragraph_clusters_equal_all_pairs(spark):
    """Edited copies of two paragraphs, many just below the similarity to the
    original, cluster as a comparison of all pairs does."""
    rng = random.Random(11)
    lines = []
    for _ in range(2):
        base = rng.choices(VOCABULARY, k=100)
        for i in range(20):
            words = list(base)
            for at in rng.sample(range(100), i % 5):
                words[at] = f"edit{rng.randrange(3)}x{at}"
            lines.append(" ".join(words))
    sets = [_shingles(line) for line in lines]
    label = list(range(len(lines)))
    for i, j in combinations(range(len(lines)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    wanted = {i: first for i, first in enumerate(label) if label.count(first) > 1}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r["doc_id"]: r["kept_doc_id"] for r in paragraph_dedup.paragraph_clusters(docs).collect()} == wanted
