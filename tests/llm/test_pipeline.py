"""The whole pipeline, and archives, on odd rows. All texts and labels are made up."""

import random

import corpus_pipeline
from weekledger.llm import warc
from weekledger.session import job_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component int, node string"


def _tables(spark, folder: str, texts: list[str | None]) -> str:
    rows = [(i, text, None if i % 3 else "en", "s", None if text is None else len(text), i, "x") for i, text in enumerate(texts)]
    # A repeated row, and one without any value.
    rows += [*rows[:1], (None,) * 7] if rows else []
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, texts[5] if texts else ""), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents_among_odd_rows(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(8)]
    texts += [texts[1], f"{texts[2]} end", None, "", "two words", "long " * 20_000]
    found = corpus_pipeline.run(spark, _tables(spark, str(tmp_path), texts))
    kept = {r["doc_id"] for r in found.select("doc_id").collect()}
    # 5 is a benchmark item; 8 and 9 are copies of 1 and 2.
    assert kept >= {0, 1, 2, 3, 4, 6, 7, 10, 11, 12, 13} and not kept & {5, 8, 9}


def test_stages_take_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, str(tmp_path), [])).collect() == []


def test_pages_without_an_id_are_left_out(spark):
    pages = spark.createDataFrame([(None, "u", "<p>a</p>"), (7, None, "<p>a</p>"), (8, "u", None)], "page_id long, url string, html string")
    files = warc.write_archives(pages, job_dir(spark, "odd_archive"))
    assert {r["page_id"] for r in warc.read_archives(files).collect()} == {7, 8}
